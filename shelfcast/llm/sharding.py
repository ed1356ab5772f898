"""Assign rows to balanced shards using consistent hashing with bounded loads (Mirrokni et al. 2018).

Each shard owns many virtual nodes on a hash ring. A row maps to the first node clockwise from the hash of its key,
and overflows to the next node while that node's shard is full. This guarantees balance, and adding a shard or more
rows reassigns only a small fraction of the data.

Rows between two adjacent nodes follow the same path, so the assignment is computed from per-node counts. The key
hashes are then numbered in ring order, and each looks up the run that contains its row number. The row payloads
are not involved in these steps.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import sizes_to_offsets
from shelfcast.llm.tasks import step_function, materialize_step
from shelfcast.operators.ordering import add_row_numbers

VIRTUAL_NODES = 256
ROWS_PER_FILE = 50_000


@dataclass(frozen=True)
class Ring:
    """A consistent-hash ring: sorted signed 64-bit virtual node positions, and the shard that owns each."""

    points: np.ndarray
    shards: np.ndarray

    @classmethod
    def of(cls, n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> "Ring":
        """Build a ring. The positions of a shard's virtual nodes do not depend on the number of shards."""
        if n_shards < 1 or virtual_nodes < 1:
            raise ValueError(
                "A ring needs at least one shard and one virtual node for each"
            )
        node_keys = (
            f"{shard}:{node}".encode()
            for shard in range(n_shards)
            for node in range(virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
            np.int64
        )
        order = np.argsort(points, kind="stable")
        return cls(points[order], order // virtual_nodes)

    def node_after(self, position: Column | str) -> Column:
        """Return the index of the first virtual node clockwise from ``position``."""
        return step_function(
            position, self.points, np.roll(np.arange(len(self.points)), -1)
        )

    def walk(self, row_counts: np.ndarray) -> np.ndarray:
        """Assign rows to shards, given the row count per priority level and virtual node. Earlier levels go first.

        Rows are indexed from 0 by priority level, then node. Returns sorted runs of (first row, shard, first slot).
        If the rows do not divide evenly, the shards with the highest demand each get one extra row.
        """
        demand = np.bincount(self.shards, row_counts.sum(axis=0))
        base_capacity, remainder = divmod(int(row_counts.sum()), len(demand))
        capacity = np.full(len(demand), base_capacity)
        load = np.zeros(len(demand), np.int64)
        capacity[np.argsort(-demand, kind="stable")[:remainder]] += 1

        runs = []
        for counts, offsets in zip(
            row_counts,
            sizes_to_offsets(row_counts.ravel())[:-1].reshape(row_counts.shape),
            strict=True,
        ):
            pending = deque(
                (node, offsets[node], counts[node]) for node in np.flatnonzero(counts)
            )
            while pending:
                node, first_row, count = pending.popleft()
                shard = self.shards[node % len(self.shards)]
                n_assigned = min(count, capacity[shard] - load[shard])
                if n_assigned:
                    runs.append((first_row, shard, load[shard]))
                    load[shard] += n_assigned
                if n_assigned < count:
                    pending.append(
                        (node + 1, first_row + n_assigned, count - n_assigned)
                    )
        return np.array(sorted(runs) or [(0, 0, 0)], np.int64)


def assign_shards(
    df: DataFrame,
    key: Column | str,
    n_shards: int,
    order: Column | str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard. Shard sizes differ by at most one.

    Rows that share a key are assigned first, so they stay co-located unless such rows alone fill their shard.
    Within a key, rows are sorted by ``order``, with ties broken arbitrarily. Null is treated like any other key.
    Existing ``shard`` and ``slot`` columns are overwritten, other columns are preserved, and empty input gives
    empty output.
    """
    ring = Ring.of(n_shards, virtual_nodes)
    hashed = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("hash"),
        struct(order).alias("order"),
    )
    # The unique row id lets the sort split a key across partitions even if all its rows are identical.
    rows = hashed.withColumns(
        {"node": ring.node_after("hash"), "serial": monotonically_increasing_id()}
    )
    rows = materialize_step(rows, "ring")
    duplicate_keys = materialize_step(
        rows.groupBy("hash").count().filter("count > 1"), "shared"
    )
    keys = (
        rows.drop("row")
        .join(duplicate_keys, "hash", "left")
        .withColumn("wave", isnull("count").cast("int"))
    )
    numbered = add_row_numbers(
        keys, ["wave", "node", "hash", "order", "serial"], "number"
    )

    row_counts = np.zeros((2, len(ring.points)), np.int64)
    priorities, nodes, counts = map(
        np.asarray, numbered.groupBy("wave", "node").agg(F.count("*")).toArrow().columns
    )
    row_counts[priorities, nodes] = counts
    run_starts, shards, first_slots = ring.walk(row_counts).T
    row_index = col("number") - 1
    shard = step_function(row_index, run_starts, shards).cast("int")
    slot = step_function(row_index, run_starts, first_slots - run_starts) + row_index
    assignments = numbered.select("serial", shard.alias("shard"), slot.alias("slot"))
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return rows.join(assignments, "serial").select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame, output_dir: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each file holds ``rows_per_file`` consecutive slots in order (a shard's last file may hold fewer), so a large shard
    is written in parallel. Returns a manifest with the ``shard``, ``first_slot``, ``n_rows``, ``path``
    and ``file_bytes`` of every file. Empty shards produce no files. Fails if ``output_dir`` already exists.
    """
    by_file = df.repartition(
        "shard", floor(col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    by_file.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir, partitionBy="shard"
    )
    written = df.sparkSession.read.schema("shard int, slot long").parquet(output_dir)
    slots = written.selectExpr(
        "shard",
        "slot",
        "_metadata.file_path AS path",
        "_metadata.file_size AS file_bytes",
    )
    aggregations = F.min("slot").alias("first_slot"), F.count("*").alias("n_rows")
    manifest = slots.groupBy("shard", "path", "file_bytes").agg(*aggregations)
    return manifest.select("shard", "first_slot", "n_rows", "path", "file_bytes")
