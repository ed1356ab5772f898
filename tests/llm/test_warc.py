"""Test that WARC archives round-trip exactly and that only corrupted records are lost.

All pages are synthetic, and the corruption is deliberate.
"""

import base64
import gzip
import hashlib
import io
import tracemalloc

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id, substring_index

from shelfcast.llm import jobs, warc, warc_format
from shelfcast.llm.warc_format import format_record, read_entries
from tests.llm.corpus import to_multiset, documents, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:test:1>",
    "WARC-Date": "2020-01-01T00:00:00Z",
}
PAYLOADS = [
    f"{generate_text(seed, 40)}\r\n\r\nWARC/1.1\r\n".encode() + b"\x1f\x8b\x08"
    for seed in range(5)
]


def read_warc_entries(content, **options):
    return list(read_entries(io.BytesIO(content), len(content), **options))


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.floats(0.01, 0.95),
    st.sampled_from(["flip", "cut", "insert"]),
)
def test_corruption_is_isolated_to_one_record_and_entries_cover_all_bytes(
    compress, corrupt_index, relative_offset, corruption_type
):
    records = [format_record(HEADERS, payload, compress) for payload in PAYLOADS]
    offset = int(relative_offset * len(records[corrupt_index]))
    head = records[corrupt_index][:offset]
    tail = records[corrupt_index][offset:]
    corrupt_tails = {
        "flip": bytes([tail[0] ^ 255]) + tail[1:],
        "cut": b"",
        "insert": bytes(20_000) + tail,
    }
    records[corrupt_index] = head + corrupt_tails[corruption_type]
    entries = read_warc_entries(b"".join(records))
    recovered = [entry.payload for entry in entries if not entry.problem]
    assert recovered in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    end_offsets = [entry.offset + entry.length for entry in entries]
    assert [0, *end_offsets] == [
        *(entry.offset for entry in entries),
        sum(map(len, records)),
    ]


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date:", b"WARC-Date", "malformed header"),
        (b"WARC-Date", b"Other-Date", "mandatory field missing"),
        (b"Length: 7", b"Length: 99999999", "impossible content length"),
        (b"Length: 7", b"Length: 30", "record does not end at its content length"),
        (b"payload", b"paXload", "wrong block digest"),
    ],
)
def test_invalid_record_reports_failure_reason(old, new, problem):
    valid_record = format_record(HEADERS, b"payload", compress=False)
    invalid_record = valid_record.replace(old, new)
    actual = [
        (entry.offset, entry.length, entry.problem)
        for entry in read_warc_entries(invalid_record + valid_record)
    ]
    assert actual == [
        (0, len(invalid_record), problem),
        (len(invalid_record), len(valid_record), None),
    ]


def test_reads_third_party_format_variants_and_rejects_decompression_bombs():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:test:2>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        b"Note: folded\r\n\tline\r\nWARC-Payload-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    archive = gzip.compress(record + record.replace(b"body", b"bony") + record)
    first, gap, last = read_warc_entries(archive)
    assert (first.headers["note"], gap.problem, last.payload) == (
        "folded line",
        "wrong payload digest",
        b"body",
    )
    assert [
        entry.problem for entry in read_warc_entries(archive, max_record_bytes=100)
    ] == ["record too large"]


def test_large_gzip_member_is_streamed_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(warc_format, "_KEPT_BYTES", 1000)
    payloads = [generate_text(seed, 300).encode() for seed in range(3000)]
    member = gzip.compress(
        b"".join(
            format_record(HEADERS, payload, compress=False) for payload in payloads
        ),
        1,
    )
    tracemalloc.start()
    entries = read_entries(io.BytesIO(member), len(member), max_record_bytes=5000)
    assert all(
        entry.payload == payload
        for entry, payload in zip(entries, payloads, strict=True)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < sum(map(len, payloads)) / 10


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("following", [[], [b"next"]])
def test_truncated_gzip_member_yields_each_intact_record_once(level, following):
    payloads = [generate_text(seed, 20).encode() for seed in range(1000)]
    truncated = gzip.compress(
        b"".join(
            format_record(HEADERS, payload, compress=False) for payload in payloads
        ),
        level,
    )[:-20]
    entries = read_warc_entries(
        truncated + b"".join(format_record(HEADERS, payload) for payload in following)
    )
    assert [entry.payload for entry in entries] == [*payloads[:-1], None, *following]
    assert [entry.in_damaged_member for entry in entries] == [True] * 1000 + [
        False
    ] * len(following)
    gap = entries[999]
    assert (gap.offset, gap.offset + gap.length) == (
        entries[0].length,
        len(truncated),
    ) and gap.length < 500


def test_record_without_digest_is_dropped_when_gzip_checksum_fails():
    record_with_digest = format_record(HEADERS, b"payload", compress=False)
    for record, expected in (
        (record_with_digest, [b"payload", None]),
        (record_with_digest.replace(b"WARC-Block", b"Other"), [None]),
    ):
        entries = read_warc_entries(gzip.compress(record)[:-8] + bytes(8))
        assert [entry.payload for entry in entries] == expected and entries[
            -1
        ].problem == "corrupt gzip member"


def test_long_url_round_trips_and_record_count_mismatch_fails_job(spark, tmp_path):
    rows = [(1, f"http://a.example/{'u' * (5 << 20)}", "x" * 100), (2, "u", "x" * 100)]
    documents(spark, rows, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = jobs.warc_archive(spark, str(tmp_path)).drop("payload_digest")
    assert to_multiset(result_df) == to_multiset(
        [(1, 100, "response", None), (2, 100, "revisit", 1)]
    )
    with pytest.raises(ValueError, match="2 records were written but 1 read back"):
        jobs.warc_archive(spark, str(tmp_path), max_record_bytes=1 << 20)


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, compress):
    duplicate_html, short_html = "é" * 50, "s" * 99
    rows = [
        (5, "http://a.example/x y\r\nWARC-Type: z", duplicate_html),
        (2, "", duplicate_html),
        (2, "", duplicate_html),
        (None, None, duplicate_html),
    ]
    rows += [
        (6, "u", short_html),
        (7, "u", short_html),
        (8, "u", None),
        (9, "u", ""),
        (10, "u", "\r\n\r\nWARC/1.1\r\n\x00"),
    ]
    rows += [(11, "u", generate_text(1, 400_000))]
    archive_dir = str(tmp_path / "the archives")
    assert warc.write_warc(
        documents(spark, rows, PAGES_SCHEMA), archive_dir, compress=compress
    ) == len(rows)

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == duplicate_html and page_id != 2
        type_and_reference = ("revisit", 2) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert to_multiset(
        warc.resolve_revisits(warc.index_entries(warc.read_warc(spark, archive_dir)))
    ) == to_multiset(expected)
    with pytest.raises(FileExistsError):
        warc.write_warc(documents(spark, rows, PAGES_SCHEMA), archive_dir)


def test_reader_quarantines_corrupt_ranges_and_recovers_subsequent_records(
    spark, tmp_path
):
    records = [format_record(HEADERS, payload) for payload in PAYLOADS]
    (tmp_path / "a.warc.gz").write_bytes(
        records[0] + records[1][:-60] + records[2] + records[3][:30]
    )
    (tmp_path / "empty.warc").touch()
    entries_df = warc.read_warc(spark, str(tmp_path))
    assert [row.payload for row in entries_df.filter("problem is null").collect()] == [
        PAYLOADS[0],
        PAYLOADS[2],
    ]
    assert [row[1:] for row in warc.quarantined_gaps(entries_df).collect()] == [
        (len(records[0]), len(records[1]) - 60, "truncated gzip member"),
        (sum(map(len, records[:3])) - 60, 30, "truncated gzip member"),
    ]


@pytest.mark.parametrize("part_bytes", [450, 3001])
def test_reading_files_in_splits_matches_sequential_read(spark, tmp_path, part_bytes):
    uncompressed, compressed = (
        [format_record(HEADERS, payload, compress) for payload in PAYLOADS]
        for compress in (False, True)
    )
    outer_record = format_record(
        HEADERS, b"".join(uncompressed[:3] + compressed[:3]), compress=False
    )
    contents = {
        "a.warc": b"".join(
            [
                *uncompressed[:2],
                outer_record,
                uncompressed[2][:-9],
                bytes(1500),
                *uncompressed[3:],
                outer_record[:-40],
            ]
        ),
        "b.warc.gz": b"".join(
            [
                b"noise" * 200,
                *compressed[:3],
                gzip.compress(outer_record, 0),
                compressed[3][:50],
                compressed[4],
            ]
        ),
        "cut.warc.gz": b"".join(
            [
                gzip.compress(b"".join(uncompressed), 0)[:-300],
                bytes(2000),
                compressed[0][:-3],
                compressed[1],
            ]
        ),
        "c.warc": format_record(HEADERS, b"small", compress=False),
    }
    expected = []
    for file_name, content in contents.items():
        (tmp_path / file_name).write_bytes(content)
        expected += [
            (file_name, entry.offset, entry.length, entry.problem, entry.payload)
            for entry in read_warc_entries(content)
        ]
    entries_df = warc.read_warc(spark, str(tmp_path), part_bytes=part_bytes)
    file_name, partition_id = substring_index("path", "/", -1), spark_partition_id()
    rows = entries_df.select(
        file_name, "offset", "length", "problem", "payload", partition_id
    ).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected)
    assert len({row[-1] for row in rows if row[0] == "a.warc"}) > 1


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert warc.write_warc(documents(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert warc.read_warc(spark, str(tmp_path)).isEmpty()
