"""Tests for consistent-hash sharding: load balance, ring placement and stability when adding a shard."""

from bisect import bisect_right
from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

from shelfcast.llm.sharding import Ring, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    with_colliding_columns,
)

ROWS = [
    (i, f"text {i if i % 10 else i % 300}") for i in range(3000)
] + EDGE_CASE_DOCUMENTS


def assert_shards_balanced_and_contiguous(rows, n_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(n_shards)
    ]
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


@pytest.fixture(scope="module")
def placed(spark):
    return (
        assign_shards(documents(spark, ROWS), "text", 16)
        .withColumn("position", xxhash64("text"))
        .collect()
    )


def test_shards_are_balanced_and_equal_keys_are_colocated(placed):
    assert to_multiset(row[:-3] for row in placed) == with_colliding_columns(ROWS)
    assert_shards_balanced_and_contiguous(placed, 16)
    shards_by_key = defaultdict(set)
    for row in placed:
        shards_by_key[row.text].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_key.values())


def test_rows_overflow_only_when_primary_shard_is_full(placed):
    ring = Ring.of(16)
    primary_shards = ring.shards[
        np.searchsorted(ring.points, [row.position for row in placed], "right")
        % len(ring.points)
    ]
    primary_counts = Counter(
        row.shard
        for row, primary in zip(placed, primary_shards)
        if row.shard == primary
    )
    assert primary_counts == Counter(primary_shards.tolist()) & Counter(
        row.shard for row in placed
    )


def test_assignments_match_sequential_reference(placed):
    ring = Ring.of(16)
    hash_counts = Counter(row.position for row in placed)
    points = ring.points.tolist()
    node_shards = ring.shards.tolist()
    node_rows = [
        (bisect_right(points, row.position) % len(points), row) for row in placed
    ]
    node_rows.sort(
        key=lambda pair: (
            pair[0],
            pair[1].position,
            pair[1].doc_id is not None,
            pair[1].doc_id,
        )
    )
    demand, (base_capacity, remainder) = Counter(
        node_shards[node] for node, _ in node_rows
    ), divmod(len(placed), 16)
    larger_shards = sorted(range(16), key=lambda shard: -demand[shard])[:remainder]
    loads = Counter()
    expected = []
    for is_duplicate_key in (True, False):
        queue = deque(
            pair
            for pair in node_rows
            if (hash_counts[pair[1].position] > 1) == is_duplicate_key
        )
        while queue:
            node, row = queue.popleft()
            if loads[shard := node_shards[node]] < base_capacity + (
                shard in larger_shards
            ):
                expected.append((row.doc_id, row.text, shard, loads[shard]))
                loads[shard] += 1
            else:
                queue.append(((node + 1) % len(points), row))
    assert to_multiset(
        (row.doc_id, row.text, row.shard, row.slot) for row in placed
    ) == to_multiset(expected)


def test_overflow_continues_clockwise():
    ring = Ring(np.array([10, 20, 30, 40]), np.array([1, 2, 0, 0]))
    assert ring.walk(np.array([[1, 0, 8, 0]])).tolist() == [
        [0, 1, 0],
        [1, 0, 0],
        [4, 1, 1],
        [6, 2, 0],
    ]


def test_adding_a_shard_moves_few_rows_and_repartitioning_moves_none(spark, placed):
    before = to_multiset((row.doc_id, row.text, row.shard) for row in placed)
    repartitioned_df, resharded_df = (
        assign_shards(documents(spark, ROWS[::-1]).repartition(5), "text", n_shards)
        for n_shards in (16, 17)
    )
    assert to_multiset(repartitioned_df) == to_multiset(row[:-1] for row in placed)
    assert (
        before - to_multiset(resharded_df.select("doc_id", "text", "shard"))
    ).total() < 2.5 * len(ROWS) / 17


@pytest.mark.parametrize("rows", [[], ROWS[:3], [(1, "hot")] * 200 + ROWS[:400]])
def test_small_and_skewed_inputs_are_balanced(spark, rows):
    result = assign_shards(
        documents(spark, rows).withColumn("shard", lit("old")), "text", 16
    ).collect()
    assert len(result) == len(rows)
    assert_shards_balanced_and_contiguous(result, 16)


@pytest.mark.parametrize("rows", [[], ROWS[-230:]])
def test_manifest_files_have_contiguous_slots_and_cover_all_rows(spark, tmp_path, rows):
    sharded_df = assign_shards(documents(spark, rows), "text", 3)
    written_rows = []
    for entry in write_shards(
        sharded_df, str(tmp_path / "shards"), rows_per_file=20
    ).collect():
        table = pq.ParquetFile(entry.path.removeprefix("file:")).read()
        assert entry.first_slot % 20 == 0 and entry.n_rows <= 20
        assert table["slot"].to_pylist() == list(
            range(entry.first_slot, entry.first_slot + entry.n_rows)
        )
        written_rows += [row.values() for row in table.drop_columns("slot").to_pylist()]
    assert to_multiset(written_rows) == with_colliding_columns(rows)
