"""Sort-merge range join that matches keys to their prefixes.

In byte order, the keys with a given prefix form an interval that starts at the prefix itself, and any two such
intervals are either nested or disjoint. Keys and prefixes are therefore sorted together, and a single sweep with a
stack of open intervals finds every match. Neither side is broadcast, and the stack is a task's only state.

The data is range-partitioned into roughly equal parts, and each prefix is replicated to every partition that its
interval overlaps. Partitioning uses only a key's leading bytes, its *sort prefix*, so the range bounds stay small
even for long keys. Equal sort prefixes are salted with a hash of the row, which spreads a hot key over as many
partitions as it needs. The sweep compares full keys.
"""

from bisect import bisect_left, bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnull,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from shelfcast.llm.tasks import Batches, map_batches, unique_column_name

SORT_PREFIX_BYTES = 512

_SAMPLES_PER_RANGE = 30
_SALT_RANGE = 1 << 40


def join_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Replace each row's binary ``key`` with ``matches``, an array of its matching prefixes, shortest first.

    ``prefixes`` must have a unique binary ``key``; each match is a struct of its other columns. Keys must not be null.
    Both inputs are scanned three times, so they should be materialised. Rows with the same key should differ in
    another column, so that salting can spread them.
    """
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = _to_sweep_events(df, "row").unionByName(
        _to_sweep_events(prefixes, "prefix"), allowMissingColumns=True
    )
    broadcast_bounds = df.sparkSession.sparkContext.broadcast(
        _sample_range_bounds(events, n_ranges)
    )

    @arrow_udf("array<int>")
    def assign_ranges(
        sort_prefixes: pa.Array, salts: pa.Array, is_row_flags: pa.Array
    ) -> pa.Array:
        bounds = broadcast_bounds.value

        def find_ranges(sort_prefix: bytes, salt: int, is_row: bool) -> list[int]:
            if is_row:
                return [bisect_left(bounds, (sort_prefix, salt))]
            last = bisect_right(
                bounds, sort_prefix, key=lambda bound: bound[0][: len(sort_prefix)]
            )
            return list(range(bisect_left(bounds, (sort_prefix,)), last + 1))

        range_ids = map(
            find_ranges,
            sort_prefixes.to_pylist(),
            salts.to_pylist(),
            is_row_flags.to_pylist(),
        )
        return pa.array(range_ids, pa.list_(pa.int32()))

    exploded = events.withColumn(
        "range",
        explode(
            assign_ranges.asNondeterministic()(_sort_prefix(), "draw", isnull("prefix"))
        ),
    )
    ordered = (
        exploded.drop("draw")
        .repartitionById(n_ranges, "range")
        .sortWithinPartitions("key", isnull("prefix"))
    )
    schema = events.select("row", array("prefix").alias("matches")).schema.toNullable()
    return map_batches(ordered.drop("range"), _match_sorted_prefixes, schema).select(
        "row.*", "matches"
    )


def _to_sweep_events(df: DataFrame, payload_col: str) -> DataFrame:
    struct_col = unique_column_name(df, "whole")
    salt = pmod(xxhash64(struct_col), lit(_SALT_RANGE)).alias("draw")
    nested = df.select("key", struct("*").alias(struct_col))
    return nested.select(
        "key", salt, col(struct_col).dropFields("key").alias(payload_col)
    )


def _sort_prefix() -> Column:
    return substring("key", 1, SORT_PREFIX_BYTES)


def _sample_range_bounds(events: DataFrame, n_ranges: int) -> list[tuple[bytes, int]]:
    """Return the inclusive upper bound (sort prefix, salt) of every range except the last.

    The bounds come from a sample whose expected size depends only on ``n_ranges``.
    """
    fraction = _SAMPLES_PER_RANGE * n_ranges / max(events.count(), 1)
    sampled = events.filter(
        pmod(xxhash64("draw"), lit(_SALT_RANGE)) < fraction * _SALT_RANGE
    ).select(_sort_prefix(), "draw")
    sample = sorted(
        (bytes(sort_prefix), salt) for sort_prefix, salt in sampled.distinct().collect()
    )
    return (
        [sample[len(sample) * index // n_ranges] for index in range(1, n_ranges)]
        if sample
        else []
    )


def _match_sorted_prefixes(batches: Batches) -> Batches:
    stack: list[tuple[bytes, dict]] = []
    for batch in batches:
        matches = []
        for key, prefix in zip(
            batch["key"].to_pylist(), batch["prefix"].to_pylist(), strict=True
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if prefix is None:
                matches.append([match for _, match in stack])
            else:
                stack.append((key, prefix))
        rows = batch["row"].filter(batch["prefix"].is_null())
        yield pa.record_batch(
            {"row": rows, "matches": pa.array(matches, pa.list_(batch["prefix"].type))}
        )
