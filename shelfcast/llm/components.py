"""Scalable connected components for large graphs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from shelfcast.llm.tasks import Batches, map_batches, materialize_step

LINKS_PER_BATCH = 500_000


def connected_components(
    input_edges: DataFrame, links_per_batch: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return each connected non-root ``node`` with its ``root``, the smallest node id in its component.

    ``input_edges`` must have two non-null long columns. Each iteration contracts batches of edges locally within
    tasks, then runs a large-star and a small-star step (Kiveris et al. 2014) unless the graph is already a star
    forest. The iteration count is logarithmic in component size. Neighbours are aggregated to their minimum and
    never collected into a list, so node degree is unbounded.
    """
    edges = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("root"),
    )
    # Edges are small, so without an explicit partition count Spark would coalesce them into a single task.
    n_partitions = int(
        input_edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    while True:
        # Every member of a star may emit the same edge, so deduplicate before repartitioning.
        # If the keys were in the same order as in distinct(), Spark would drop the repartition and its explicit count.
        repartitioned = (
            edges.filter("node != root")
            .distinct()
            .repartition(n_partitions, "root", "node")
        )
        contracted = map_batches(
            repartitioned,
            lambda batches: _contract_edges(batches, links_per_batch),
            "node long, root long",
        )
        edges = materialize_step(contracted, "stars")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _contract_edges(batches: Batches, limit: int) -> Batches:
    buffered = []
    for batch in batches:
        for start in range(0, len(batch), limit):
            buffered.append(batch.slice(start, limit))
            if sum(map(len, buffered)) >= limit:
                yield _to_star_edges(pa.concat_batches(buffered))
                buffered = []
    if buffered:
        yield _to_star_edges(pa.concat_batches(buffered))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[leaves], "root": nodes[roots[leaves]]})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    occurrences = edges.select("node").union(edges.select("root").distinct())
    return occurrences.groupBy("node").count().filter("count > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return edges.join(materialize_step(min_neighbours, "least"), "root", "left").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges = materialize_step(edges, "links")
    min_neighbours = materialize_step(
        edges.groupBy("node").agg(F.min("root").alias("least")), "least"
    )
    return min_neighbours.union(
        edges.join(min_neighbours, "node").select("root", "least")
    ).toDF("node", "root")
