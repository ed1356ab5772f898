"""Test suffix sorting and substring deduplication against brute-force references."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.substrings import RepeatSettings, find_repeats, remove_repeats
from shelfcast.llm.suffixes import (
    split_into_segments,
    mark_repeated_windows,
    sort_suffixes,
)
from shelfcast.llm.texts import TextBuffer
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_colliding_columns,
)

repetitive_texts = st.lists(
    st.text("ab\n\x00", max_size=60).map(str.encode), min_size=1, max_size=5
)


def get_windows_by_offset(texts, window):
    offsets = (
        offset
        for start, end in zip(texts.starts, texts.ends)
        for offset in range(start, end - window + 1)
    )
    return {offset: texts.raw[offset : offset + window] for offset in offsets}


def brute_force_substring_dedup(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + window]
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for offset in range(len(text) - window + 1):
            if counts[text[offset : offset + window]] > 1:
                duplicate_mask[offset : offset + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(deadline=None)
@given(st.text("abc", max_size=200), st.integers(1, 70))
def test_suffixes_are_sorted_to_given_depth(text, depth):
    texts = TextBuffer(pa.array([text + text[:50]]))
    suffixes, ranks = sort_suffixes(texts, depth)
    prefixes = [
        texts.data[offset : offset + depth].tobytes()
        for offset in range(len(texts.data))
    ]
    assert [prefixes[offset] for offset in suffixes] == sorted(prefixes)
    assert len(set(zip(ranks, prefixes))) == len(set(ranks)) == len(set(prefixes))


@settings(deadline=None)
@given(repetitive_texts, st.integers(1, 20))
def test_repeated_windows_do_not_cross_text_boundaries(values, window):
    texts = TextBuffer(pa.array(values))
    windows = get_windows_by_offset(texts, window)
    counts = Counter(windows.values())
    expected = {offset for offset, value in windows.items() if counts[value] > 1}
    assert set(mark_repeated_windows(texts, window).nonzero()[0]) == expected


@settings(deadline=None)
@given(repetitive_texts, st.integers(1, 12), st.integers(0, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_a_repeated_anchor(
    values, ngram_size, extra_bytes
):
    texts = TextBuffer(pa.array(values))
    window = ngram_size + extra_bytes
    segments = split_into_segments(texts, window, ngram_size)
    windows = get_windows_by_offset(texts, window)
    spans = zip(segments.starts, segments.ends, segments.anchors)
    window_anchors = [
        (offset, anchor)
        for start, end, anchor in spans
        for offset in range(start, end - window + 1)
    ]
    counts = Counter(windows.values())
    assert [offset for offset, _ in window_anchors] == list(windows)
    assert len({(windows[offset], anchor) for offset, anchor in window_anchors}) == len(
        counts
    )
    for offset, anchor in window_anchors:
        assert (
            counts[windows[offset]] == 1
            or segments.occurrences[segments.anchors == anchor].sum() > 1
        )


@pytest.mark.parametrize(
    "chosen",
    [RepeatSettings(), RepeatSettings(segments_per_anchor=2, block_bytes=2000)],
)
def test_find_repeats_matches_brute_force(spark, chosen):
    shared_text = generate_text(0, 100)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {shared_text[n % 7 :]} {generate_text(100 + n, 30)}",
        )
        for n in range(1, 40)
    ]
    rows += [
        (41, f"<{generate_text(41, 99)[:200]}>"),
        (42, f"[{generate_text(41, 99)[:200]}]"),
        (43, f"<{generate_text(43, 99)[:199]}>"),
        (44, f"[{generate_text(43, 99)[:199]}]"),
        (45, f"{generate_text(45, 60, 'cc')} | {generate_text(45, 60, 'cc')}"),
        (46, "y" * 200),
        (47, "z" * 201),
        (48, "abc " * 400),
        (49, generate_text(9007, 12_000)[16_000:40_000]),
        *EDGE_CASE_DOCUMENTS,
    ]
    result = find_repeats(documents(spark, rows), chosen).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(brute_force_substring_dedup(rows, 200))


def test_remove_repeats_preserves_columns_and_multibyte_characters(spark):
    # The first two texts also share the last UTF-8 byte of their first character and the first byte of their last.
    rows = [
        (1, "ä0123456789é"),
        (None, "Ĥ0123456789è"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
        (6, "012345678"),
    ]
    deduplicated_df = remove_repeats(
        documents(spark, rows), RepeatSettings(min_bytes=10)
    )
    assert to_multiset(deduplicated_df) == with_colliding_columns(
        [(1, "äé"), (None, "Ĥè"), (3, ""), *rows[3:]]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).isEmpty()
