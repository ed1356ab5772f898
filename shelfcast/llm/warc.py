"""Write web pages as WARC archives and read them back, recovering records from corrupt files.

Tasks stream files through Arrow file systems, so a directory may be on a shared local file system, HDFS, S3 or
GCS. Files may be of any size: very large ones are split across tasks at record boundaries.
"""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    materialize_step,
    iter_text_slices,
)
from shelfcast.llm.warc_format import (
    MAX_RECORD_BYTES,
    WarcEntry,
    format_record,
    read_entries,
)
from shelfcast.sources import files

MIN_REVISIT_BYTES = 100
# Splitting a file requires reading it twice, so the threshold is above the typical 1 GB archive size.
PART_BYTES = 2 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_ENTRY_SCHEMA = (
    "path string, offset long, length long, problem string, in_damaged_member boolean, "
    "headers map<string, string>, payload binary"
)
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_OVERHEAD_BYTES = 1000


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compress: bool = True,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response and
    the rest as revisits. Rows tied for the lowest ID are all responses; null IDs sort last. Null HTML is written as
    empty, a null URL as ``about:blank``, and spaces and control characters in URLs are percent-encoded. URLs and
    pages are never truncated. Other columns are ignored, and empty input gives a directory with no archives.

    Each partition is written to one hidden temporary file and then renamed, so a retried task overwrites its own
    output. ``_SUCCESS`` marks the directory as complete.
    """
    spark = pages.sparkSession
    if files.list_directory(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    output_uri = files.qualify_path(spark, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    records = pages.select("page_id", make_valid_utf8("url").alias("url"), payload)
    records = records.withColumn("digest", sha2("payload", 256))
    grouped_by_digest = records.where(length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = grouped_by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")

    def write_partition(batches: Batches) -> Batches:
        slices = iter_text_slices(batches, "payload")
        if (first_slice := next(slices, None)) is None:
            return
        fs, path = _resolve_filesystem(output_uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid4().hex}.draft"
        count = 0
        with fs.open_output_stream(temp_path, compression=None) as stream:
            for batch in chain([first_slice], slices):
                stream.write(
                    b"".join(
                        _format_page_record(page, warc_date, compress)
                        for page in batch.to_pylist()
                    )
                )
                count += len(batch)
        fs.move(
            temp_path,
            f"{path}/part-{TaskContext.get().partitionId():08d}.warc{'.gz' * compress}",
        )
        yield pa.record_batch({"records": [count]})

    records_with_original = records.join(
        materialize_step(duplicates.drop("copies"), "originals"), "digest", "left"
    )
    n_written = (
        map_batches(records_with_original, write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
    )
    files.create_text(spark, f"{output_dir}/_SUCCESS", "")
    return n_written or 0


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a path, with one row per record or gap (unreadable byte range).

    Every row has the ``path``, ``offset`` and ``length`` of its byte range. Records have ``headers`` keyed by
    lowercase name, ``payload`` (without HTTP headers), and for convenience ``record_type``, ``url`` and ``page_id``.
    Bytes that fail gzip checksum, header, length or digest validation are quarantined as a gap with a non-null
    ``problem``, and subsequent records are recovered. An intact archive nested in the payload of a corrupt record is
    also recovered, as are records in a corrupt gzip member that pass their own validation. The latter are flagged
    with ``in_damaged_member`` because no checksum covers their headers. ``max_record_bytes`` limits the size of each
    record including its header; a member may contain any number of records. Empty files and directories give no rows.

    Files larger than ``part_bytes`` are split across tasks and give the same rows as a single-task read.
    """
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_splits(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for entry in _read_part_entries(split, max_record_bytes):
                rows.append({**vars(entry), "path": split["path"]})
                buffered_bytes += len(entry.payload or b"") + _ENTRY_OVERHEAD_BYTES
                if buffered_bytes >= 4 * SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    file_listing = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    headers = col("headers")
    return map_batches(
        _parts(file_listing, part_bytes, max_record_bytes), read_splits, _ENTRY_SCHEMA
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "url": headers["warc-target-uri"],
            "page_id": headers["page-id"].try_cast("long"),
        }
    )


def index_entries(entries: DataFrame) -> DataFrame:
    """Build an index from the output of ``read_warc``, replacing each payload with its size and SHA-256 digest."""
    return entries.withColumns(
        {
            "record_id": col("headers")["warc-record-id"],
            "original_id": col("headers")["warc-refers-to"],
            "payload_bytes": length("payload").cast("long"),
            "payload_digest": sha2("payload", 256),
        }
    ).drop("headers", "payload")


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``path``, ``offset``, ``length`` and ``problem`` of each unreadable byte range."""
    return entries.where(col("problem").isNotNull()).select(
        "path", "offset", "length", "problem"
    )


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Resolve the size and digest of the full payload for every response and revisit in an index.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits, ``refers_to``:
    the ``page_id`` of the original response. If that response is missing, the columns taken from it are null.
    """
    payload_columns = ["payload_bytes", "payload_digest"]
    responses = index.where("record_type = 'response'")
    revisits = index.where("record_type = 'revisit'")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *payload_columns,
    )
    resolved = revisits.select("page_id", "record_type", "original_id").join(
        materialize_step(originals.distinct(), "responses"), "original_id", "left"
    )
    columns = ["page_id", *payload_columns, "record_type"]
    return resolved.select(*columns, "refers_to").unionByName(
        responses.select(*columns), allowMissingColumns=True
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _parts(
    file_listing: DataFrame, part_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Compute input splits (``path``, ``start``, ``stop``) that cover the files without dividing any record or gap.

    A large file is first divided into fixed-size chunks, and each chunk reports the end offset of the last valid
    record that starts in it. A chunk may mistake an archive nested in a payload for a record, but an earlier chunk
    then reports the enclosing record, which ends later. The running maximum thus contains only true record boundaries.
    """
    whole_files = file_listing.select(
        "path", lit(0).cast("long").alias("start"), col("length").alias("stop")
    )
    large_files = file_listing.where(col("length") > part_bytes)
    n_chunks = large_files.agg(F.sum(ceil(col("length") / part_bytes))).first()[0]
    if not n_chunks:
        return whole_files

    def find_end_offset(chunk: dict) -> int:
        if chunk["stop"] >= chunk["length"]:
            return chunk["length"]
        boundary_entries = (
            entry
            for entry in _read_part_entries(chunk, max_record_bytes)
            if entry.in_damaged_member or not entry.problem
        )
        return max(
            (entry.offset + entry.length for entry in boundary_entries), default=0
        )

    def add_end_offsets(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "reach", pa.array(map(find_end_offset, batch.to_pylist()), pa.int64())
            )

    chunk_starts = explode(sequence(lit(0), col("length") - 1, lit(part_bytes))).alias(
        "start"
    )
    chunks = (
        large_files.select("path", "length", chunk_starts)
        .withColumn("stop", col("start") + part_bytes)
        .repartition(n_chunks)
    )
    chunk_ends = materialize_step(
        map_batches(
            chunks,
            add_end_offsets,
            "path string, length long, start long, stop long, reach long",
        ),
        "pieces",
    )
    file_window = Window.partitionBy("path").orderBy("start")
    start = coalesce(
        F.max("reach").over(file_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0),
    )
    splits = chunk_ends.select(
        "path", start.alias("start"), F.max("reach").over(file_window).alias("stop")
    )
    return whole_files.where(col("stop") <= part_bytes).union(
        splits.where("start < stop").repartition(n_chunks)
    )


def _read_part_entries(split: dict, max_record_bytes: int) -> Iterator[WarcEntry]:
    fs, path = _resolve_filesystem(split["path"])
    with fs.open_input_file(path) as file:
        stream = io.BufferedReader(file, SLICE_BYTES)
        yield from read_entries(
            stream, file.size(), max_record_bytes, part=(split["start"], split["stop"])
        )


def _format_page_record(page: dict, warc_date: str, compress: bool) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), page["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers,
        _HTTP_HEADER_TEMPLATE % len(page["payload"])
        + (b"" if is_revisit else page["payload"]),
        compress,
    )
