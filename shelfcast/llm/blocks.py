"""Packing of documents into blocks, and corpus-wide counts for the hashes in each block.

Some operators need a global count for nearly every word of every document. One row per word would shuffle many
times the corpus size, and frequent words would be hot keys. Instead, each block sends its distinct hashes in one
packed request per hash range and receives the totals in the same order. A frequent hash is still sent once per
block, so when there are very many blocks, an intermediate relay stage pre-aggregates the requests.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import null_to_zero
from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    from_binary,
    to_binary,
)
from shelfcast.llm.tasks import (
    Batches,
    byte_sizes,
    map_batches,
    materialize_step,
    iter_text_slices,
)

BlockFunction = Callable[[pa.RecordBatch, pa.StructScalar], Batches]
KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

BLOCK_BYTES = 3 << 20

_MESSAGES = "sender long, key_range long, keys binary, counts binary"
_TOTALS = "totals binary, n_counted long, n_distinct long"
_ANSWERS = f"sender long, key_range long, {_TOTALS}"

_KEYS_PER_RANGE = 1 << 20
_BLOCKS_PER_RELAY = 1 << 16
# Requests store only the low six bytes of each hash, since the key range stands in for the high bytes. The
# collision probability per hash is about 1 in 2**28.
_KEY_BYTES = 6
# Rows are already compressed and megabytes in size, so the Parquet writer must check the page size after every row.
_LARGE_ROWS = {
    "compression": "none",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}


@dataclass(frozen=True)
class Blocks:
    """A materialized table with a few megabytes of documents per row: ``block_id``, ``n_bytes`` and ``rows``."""

    table: DataFrame

    @classmethod
    def pack(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Pack all columns of ``docs`` into blocks, materialized so that they are stable across task retries."""

        def compress(batches: Batches) -> Batches:
            options = pa.ipc.IpcWriteOptions(
                compression=pa.Codec("zstd", 3), use_threads=False
            )
            for rows in iter_text_slices(batches, limit=block_bytes):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                    writer.write_batch(rows)
                size = int(byte_sizes(rows["text"]).sum())
                yield pa.record_batch(
                    {"n_bytes": [size], "rows": [sink.getvalue().to_pybytes()]}
                )

        packed = map_batches(docs, compress, "n_bytes long, rows binary")
        with_ids = packed.withColumn("block_id", monotonically_increasing_id())
        return cls(materialize_step(with_ids, "blocks", _LARGE_ROWS))

    @cached_property
    def size(self) -> tuple[int, int]:
        """The number of blocks and their total text size in bytes."""
        return tuple(
            self.table.agg(F.count("*"), null_to_zero(F.sum("n_bytes"))).first()
        )

    def map(
        self, func: BlockFunction, schema: str | StructType, *side_inputs: DataFrame
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and its row, left-joined with ``side_inputs`` on ``block_id``."""

        def process_blocks(batches: Batches) -> Batches:
            options = pa.ipc.IpcReadOptions(use_threads=False)
            for batch in batches:
                for block in batch.to_struct_array():
                    rows = pa.ipc.open_stream(
                        block["rows"].as_buffer(), options=options
                    ).read_next_batch()
                    yield from func(rows, block)

        joined = self.table
        for side_input in side_inputs:
            # Use a sort-merge join, never a broadcast: a side input can be small on disk but large in memory.
            joined = joined.join(side_input.hint("merge"), "block_id", "left")
        return map_batches(joined, process_blocks, schema)

    def count(self, count_keys: KeyCounter, bytes_per_key: float) -> DataFrame:
        """Sum hash counts over the corpus. ``count_keys`` returns a block's sorted distinct hashes and local counts.

        The materialized result has one row per block with at least one hash; read its ``totals`` with
        ``decode_totals``. Summed over all rows, ``n_counted`` is the total count and ``n_distinct`` is the number of
        hashes with a positive count. ``bytes_per_key`` estimates the text bytes per hash and determines the number
        of key ranges.
        """
        n_blocks, n_bytes = self.size
        n_relays = max(1, math.ceil(n_blocks / _BLOCKS_PER_RELAY))
        n_ranges = max(
            1, math.ceil(n_bytes / n_relays / bytes_per_key / _KEYS_PER_RANGE)
        )

        def emit_requests(
            rows: pa.RecordBatch, block: pa.StructScalar
        ) -> Iterator[pa.RecordBatch]:
            keys, counts = count_keys(rows)
            yield _build_count_requests(
                block["block_id"].as_py(),
                _key_range_ids(keys, 64, n_ranges),
                keys,
                counts.astype(np.uint32),
            )

        requests = self.map(emit_requests, _MESSAGES)
        replies = (
            _aggregate_counts(requests, np.uint32)
            if n_relays == 1
            else _aggregate_counts_via_relays(requests, n_relays)
        )
        block_totals = replies.groupBy("sender").applyInArrow(
            _collect_block_totals, f"block_id long, {_TOTALS}"
        )
        return materialize_step(block_totals, "counts", _LARGE_ROWS)


def decode_totals(totals: pa.BinaryScalar) -> np.ndarray:
    """Decode a block's totals, which are in the same order as its hashes."""
    if not totals.is_valid:
        return np.empty(0, np.int64)
    planes = np.frombuffer(
        pa.input_stream(totals.as_buffer(), compression="zstd").read(), np.uint8
    )
    width = planes[0]
    return (
        planes[1:]
        .reshape(width, -1)
        .T.copy()
        .view(f"<u{width}")
        .ravel()
        .astype(np.int64)
    )


def _key_range_ids(keys: np.ndarray, key_bits: int, n_ranges: int) -> np.ndarray:
    return (
        (keys >> np.uint64(key_bits - 32)) * np.uint64(n_ranges) >> np.uint64(32)
    ).astype(np.int64)


def _build_count_requests(
    sender: int, key_ranges: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    starts, _ = find_equal_runs(key_ranges)
    offsets = np.append(starts, len(keys))
    return pa.record_batch(
        {
            "sender": np.full(len(starts), sender),
            "key_range": key_ranges[starts],
            "keys": to_binary(keys.view("V8").astype(f"V{_KEY_BYTES}"), offsets),
            "counts": to_binary(counts, offsets),
        }
    )


def _decode_request_keys(requests: pa.Table) -> np.ndarray:
    return (
        from_binary(requests["keys"], f"V{_KEY_BYTES}")[0].astype("V8").view(np.uint64)
    )


def _build_count_responses(
    requests: pa.Table, totals: np.ndarray, n_counted: int, n_distinct: int
) -> pa.Table:
    """Build one response per request with its key totals. Only the first carries the range-level sums."""
    offsets = sizes_to_offsets(
        pc.binary_length(requests["keys"]).to_numpy() // _KEY_BYTES
    )
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            "sender": requests["sender"],
            "key_range": requests["key_range"],
            "totals": to_binary(totals, offsets),
            "n_counted": is_first * n_counted,
            "n_distinct": is_first * n_distinct,
        }
    )


def _merge_responses(replies: pa.Table) -> tuple[np.ndarray, int, int]:
    totals, _ = from_binary(replies.sort_by("key_range")["totals"], np.int64)
    return (
        totals,
        replies["n_counted"].to_numpy().sum(),
        replies["n_distinct"].to_numpy().sum(),
    )


def _aggregate_counts(requests_df: DataFrame, count_type: type) -> DataFrame:
    def aggregate_range(requests: pa.Table) -> pa.Table:
        codes, _ = pd.factorize(_decode_request_keys(requests))
        totals = np.bincount(
            codes, from_binary(requests["counts"], count_type)[0]
        ).astype(np.int64)
        return _build_count_responses(
            requests, totals[codes], totals.sum(), np.count_nonzero(totals)
        )

    return requests_df.groupBy("key_range").applyInArrow(aggregate_range, _ANSWERS)


def _aggregate_counts_via_relays(requests_df: DataFrame, n_relays: int) -> DataFrame:
    """Aggregate in two stages: salt each key range by sender, pre-aggregate per relay, then sum by subrange."""

    def pre_aggregate(requests: pa.Table) -> pa.Table:
        keys, codes = np.unique(_decode_request_keys(requests), return_inverse=True)
        counts = np.bincount(
            codes, from_binary(requests["counts"], np.uint32)[0]
        ).astype(np.int64)
        subranges = requests["key_range"][0].as_py() * n_relays + _key_range_ids(
            keys, 8 * _KEY_BYTES, n_relays
        )
        return pa.table(
            _build_count_requests(requests["relay"][0].as_py(), subranges, keys, counts)
        )

    def scatter_totals(requests: pa.Table, replies: pa.Table) -> pa.Table:
        totals, *sums = _merge_responses(replies)
        return _build_count_responses(
            requests,
            totals[np.unique(_decode_request_keys(requests), return_inverse=True)[1]],
            *sums,
        )

    relay = col("key_range") * n_relays + pmod(xxhash64("sender"), lit(n_relays))
    by_relay = materialize_step(
        requests_df.withColumn("relay", relay), "messages"
    ).groupBy("relay")
    replies = materialize_step(
        _aggregate_counts(by_relay.applyInArrow(pre_aggregate, _MESSAGES), np.int64),
        "replies",
    )
    return by_relay.cogroup(replies.groupBy("sender")).applyInArrow(
        scatter_totals, _ANSWERS
    )


def _collect_block_totals(replies: pa.Table) -> pa.Table:
    totals, n_counted, n_distinct = _merge_responses(replies)
    # Most totals are small, so they compress best when downcast to the smallest dtype and split into byte planes.
    downcast = totals.astype(np.min_scalar_type(totals.max()))
    planes = (
        bytes([downcast.itemsize])
        + downcast.view(np.uint8).reshape(len(downcast), -1).T.tobytes()
    )
    row = (
        replies["sender"][:1],
        [pa.compress(planes, "zstd", asbytes=True)],
        [n_counted],
        [n_distinct],
    )
    return pa.table(list(row), ["block_id", "totals", "n_counted", "n_distinct"])
