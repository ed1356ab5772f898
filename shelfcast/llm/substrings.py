"""Exact substring deduplication: remove every long substring that is repeated in a corpus, using suffix sorting.

A global suffix array would be eight times the size of the corpus. However, only suffixes with a common prefix
need to be compared, and those share an anchor (a minimizer hash, see ``suffixes.split_into_segments``):

1. Count anchors across the corpus. A suffix with a unique anchor cannot be a duplicate and is skipped.
2. Shuffle the remaining segments by anchor, deduplicating identical segments within each block. Skewed anchors,
   typically from boilerplate, are first replaced with longer ones until their segments fit in a task.
3. In each task, sort the segments' suffixes by bucket-pointer refinement and emit those that still share a
   bucket at full depth.
4. Join the emitted ranges back to their documents and remove them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, isnull, struct, when
from pyspark.sql.types import StructType

from shelfcast.functions.text import quote_name
from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    to_struct_array,
    to_binary,
)
from shelfcast.llm.blocks import BLOCK_BYTES, Blocks, decode_totals
from shelfcast.llm.suffixes import split_into_segments, mark_repeated_windows
from shelfcast.llm.tasks import (
    Batches,
    byte_sizes,
    map_batches,
    map_groups_in_batches,
    materialize_step,
    iter_text_slices,
)
from shelfcast.llm.texts import TextBuffer

# Offsets are relative to the block start. Identical segments are all marked ``settled``; only one keeps ``content``.
_RANGE_SCHEMA = "block_id long, start long, end long"
_SEGMENT_SCHEMA = f"{_RANGE_SCHEMA}, anchor long, settled boolean, content binary"
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)
_SORT_BATCH_BYTES = 1 << 17


@dataclass(frozen=True)
class RepeatSettings:
    """The minimum repeat length to remove, plus work-unit sizes that do not affect the result."""

    min_bytes: int = 200
    segments_per_anchor: int = 2000
    block_bytes: int = BLOCK_BYTES

    @property
    def anchor_bytes(self) -> tuple[int, int, int]:
        """The initial anchor length, followed by the two longer lengths used in turn to split skewed anchors."""
        return (
            max(1, self.min_bytes * 8 // 25),
            max(1, self.min_bytes * 23 // 25),
            self.min_bytes,
        )


def find_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Find all bytes covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Every occurrence counts, including overlapping ones and those within one document, but matches never cross
    document boundaries. For each input row, returns ``doc_id``, ``n_bytes``, the maximal repeated ``spans``
    (zero-based ``start``, exclusive ``end``) and the remaining bytes as ``kept``. Null text is treated as empty,
    and duplicate rows count as repeats of each other. Ids may be null or non-unique, other columns are ignored,
    and empty input produces empty output.
    """
    stripped_df = _strip_repeated_spans(
        docs.select("text", struct("doc_id").alias("others")),
        settings,
        whole_characters=False,
    )
    return stripped_df.select("others.doc_id", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Characters only partially covered by a span are kept so that the text remains valid UTF-8. Nulls are
    preserved, and a fully repeated text becomes an empty string.
    """
    passthrough_cols = [
        isnull(name).alias(name) if name == "text" else col(quote_name(name))
        for name in docs.columns
    ]
    stripped_df = _strip_repeated_spans(
        docs.select("text", struct(*passthrough_cols).alias("others")),
        settings,
        whole_characters=True,
    )
    text = when(~col("others.text"), col("kept").cast("string"))
    return stripped_df.select(
        col("others").withField("text", text).alias("row")
    ).select("row.*")


def _strip_repeated_spans(
    rows: DataFrame, settings: RepeatSettings, whole_characters: bool
) -> DataFrame:
    blocks = Blocks.pack(rows, settings.block_bytes)
    ranges_df = _find_repeated_ranges(_find_shared_segments(blocks, settings), settings)
    block_ranges_df = materialize_step(
        ranges_df.groupBy("block_id").agg(
            collect_list(struct("start", "end")).alias("ranges")
        ),
        "repeats",
    )
    schema = StructType([rows.schema["others"], *StructType.fromDDL(_RESULT_SCHEMA)])
    return blocks.map(
        partial(_strip_block_spans, whole_characters=whole_characters),
        schema,
        block_ranges_df,
    )


def _find_shared_segments(blocks: Blocks, settings: RepeatSettings) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus."""
    window = settings.min_bytes
    gram = settings.anchor_bytes[0]

    def count_anchors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        segments = split_into_segments(TextBuffer(rows["text"]), window, gram)
        anchors, anchor_indices = np.unique(segments.anchors, return_inverse=True)
        return anchors, np.bincount(anchor_indices, segments.occurrences)

    def select_shared_segments(
        rows: pa.RecordBatch, block: pa.StructScalar
    ) -> Iterator[pa.RecordBatch]:
        texts = TextBuffer(rows["text"])
        segments = split_into_segments(texts, window, gram)
        is_shared = (
            decode_totals(block["totals"])[
                np.unique(segments.anchors, return_inverse=True)[1]
            ]
            > 1
        )
        starts = segments.starts[is_shared]
        ends = segments.ends[is_shared]
        block_ids = np.full(len(starts), block["block_id"].as_py())
        yield _build_segment_batch(
            block_ids, starts, segments.anchors[is_shared], texts.extract(starts, ends)
        )

    return blocks.map(
        select_shared_segments,
        _SEGMENT_SCHEMA,
        blocks.count(count_anchors, (window - gram + 2) / 2),
    )


def _build_segment_batch(
    block_ids: np.ndarray, starts: np.ndarray, anchors: np.ndarray, content: pa.Array
) -> pa.RecordBatch:
    is_first, has_duplicate = _mark_duplicates(content)
    return pa.record_batch(
        {
            "block_id": block_ids,
            "start": starts,
            "end": starts + pc.binary_length(content).to_numpy(),
            "anchor": anchors.view(np.int64),
            "settled": has_duplicate,
            "content": pc.if_else(is_first, content, None),
        }
    )


def _mark_duplicates(content: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the first occurrence of each distinct value, and all values that occur more than once."""
    codes = content.dictionary_encode().indices.to_numpy()
    is_first = np.zeros(len(codes), bool)
    is_first[np.unique(codes, return_index=True)[1]] = True
    return is_first, np.bincount(codes)[codes] > 1


def _find_repeated_ranges(
    segments_df: DataFrame, settings: RepeatSettings
) -> DataFrame:
    """Return the byte ranges within the segments that are covered by repeated windows. Ranges may overlap."""
    settled_dfs, sortable_dfs = [], []
    for next_gram in (*settings.anchor_bytes[1:], None):
        segments_df = materialize_step(
            segments_df, "segments", {"parquet.block.size": str(16 << 20)}
        )
        settled_dfs.append(segments_df.filter("settled"))
        distinct_df = segments_df.filter(col("content").isNotNull())
        anchor_counts_df = distinct_df.groupBy("anchor").count()
        skewed_anchors_df = materialize_step(
            anchor_counts_df.filter(col("count") > settings.segments_per_anchor),
            "crowded",
        )
        if skewed_anchors_df.isEmpty():
            sortable_dfs.append(distinct_df)
            break
        sortable_dfs.append(distinct_df.join(skewed_anchors_df, "anchor", "left_anti"))
        segments_df = distinct_df.join(skewed_anchors_df, "anchor", "left_semi")
        if next_gram:
            segments_df = map_batches(
                segments_df,
                partial(_refine_segments, window=settings.min_bytes, gram=next_gram),
                _SEGMENT_SCHEMA,
            )
        else:
            # These anchors hash the entire window, so segments that share one are duplicates and need no sorting.
            settled_dfs.append(segments_df)

    ranges_df = map_groups_in_batches(
        reduce(DataFrame.unionByName, sortable_dfs),
        "anchor",
        lambda rows: byte_sizes(rows["content"]),
        _SORT_BATCH_BYTES,
        partial(_find_repeats_in_segments, window=settings.min_bytes),
        _RANGE_SCHEMA,
    )
    return reduce(
        DataFrame.union,
        [df.select(*ranges_df.columns) for df in settled_dfs],
        ranges_df,
    )


def _refine_segments(batches: Batches, window: int, gram: int) -> Batches:
    for rows in iter_text_slices(batches, "content", _SORT_BATCH_BYTES):
        texts = TextBuffer(rows["content"])
        subsegments = split_into_segments(texts, window, gram)
        parent_indices = np.searchsorted(texts.starts, subsegments.starts, "right") - 1
        starts = (
            subsegments.starts
            + (rows["start"].to_numpy() - texts.starts)[parent_indices]
        )
        content = texts.extract(subsegments.starts, subsegments.ends)
        yield _build_segment_batch(
            rows["block_id"].to_numpy()[parent_indices],
            starts,
            subsegments.anchors,
            content,
        )


def _find_repeats_in_segments(rows: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find the repeated ranges in segments not yet marked ``settled``. ``rows`` must hold complete anchor groups."""
    is_first, has_duplicate = _mark_duplicates(rows["content"])
    is_unsettled = ~rows["settled"].to_numpy(zero_copy_only=False)
    exact_duplicates = rows.filter(is_unsettled & has_duplicate).select(
        ["block_id", "start", "end"]
    )

    is_unresolved = is_unsettled & ~has_duplicate
    group_starts, group_sizes = find_equal_runs(rows["anchor"].to_numpy())
    needs_sort = is_first & np.repeat(
        np.logical_or.reduceat(is_unresolved, group_starts), group_sizes
    )
    rows = rows.filter(needs_sort)
    texts = TextBuffer(rows["content"])
    runs = texts.runs(mark_repeated_windows(texts, window))
    shift = (rows["start"].to_numpy() - texts.starts)[runs.owners]
    columns = [
        rows["block_id"].take(runs.owners),
        runs.starts + shift,
        runs.ends + shift + window - 1,
    ]
    return pa.concat_batches(
        [
            exact_duplicates,
            pa.record_batch(columns, exact_duplicates.schema).filter(
                is_unresolved[needs_sort][runs.owners]
            ),
        ]
    )


def _strip_block_spans(
    rows: pa.RecordBatch, block: pa.StructScalar, whole_characters: bool
) -> Iterator[pa.RecordBatch]:
    texts = TextBuffer(rows["text"])
    coverage_deltas = np.zeros(len(texts.data), np.int32)
    if block["ranges"].is_valid:
        starts, ends = block["ranges"].values.flatten()
        np.add.at(coverage_deltas, starts.to_numpy(), 1)
        np.add.at(coverage_deltas, ends.to_numpy(), -1)
    is_removed = np.cumsum(coverage_deltas, out=coverage_deltas) > 0
    if whole_characters:
        is_continuation = ~texts.starts_character()[1:]
        while len(
            mid_char_splits := np.flatnonzero(
                is_continuation & (is_removed[1:] != is_removed[:-1])
            )
        ):
            is_removed[mid_char_splits] = is_removed[mid_char_splits + 1] = False

    spans = texts.runs(is_removed)
    text_starts = texts.starts[spans.owners]
    n_bytes = texts.ends - texts.starts
    n_removed = np.diff(sizes_to_offsets(spans.ends - spans.starts)[spans.bounds])
    is_removed[texts.ends] = True
    yield pa.record_batch(
        {
            "others": rows["others"],
            "n_bytes": n_bytes,
            "spans": pa.ListArray.from_arrays(
                spans.bounds,
                to_struct_array(
                    start=spans.starts - text_starts, end=spans.ends - text_starts
                ),
            ),
            "kept": to_binary(
                texts.data[~is_removed], sizes_to_offsets(n_bytes - n_removed)
            ),
        }
    )
