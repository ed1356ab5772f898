"""Train gradient-boosted trees for several runs at once, using histograms that Spark aggregates over all rows.

All runs share one Spark job per tree level. Only the smaller child of each split is aggregated; its sibling is
derived by histogram subtraction. Only the histograms reach the driver, and their size is independent of row count.
"""

import gc
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, partial

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, Row, SparkSession

from shelfcast.models.binning import Bins, Block
from shelfcast.models.routing import Forks, leaf_sets, leaf_values, members
from shelfcast.session import temporary_settings
from shelfcast.sources.workspace import (
    new_scratch_path,
    create_small_dataframe,
    ship_library,
)

_ROUNDS_PER_CHECKPOINT = 20
# A task's blocks are cached as one partition, which must stay small relative to executor memory.
_MAX_BLOCKS_PER_TASK = 4
# Sums of multiples of this value are exact, so neither summation order nor subtraction affects ties between splits.
_RESIDUAL_PRECISION = 2.0**-24
# Blocks are already pickled, so serialising them again in the JVM would only add a copy to every read.
_CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# The JVM does not JIT-compile longer methods, and the sampling code for many rounds exceeds this unless Spark splits it.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Node:
    """A tree node's sampled row count and mean residual. If ``split`` is set, its children are ``left`` and ``left + 1``."""

    n_rows: int = 0
    mean: float = 0.0
    split: tuple[int, int] | None = None
    gain: float = 0.0
    left: int = -1

    @classmethod
    def of(cls, total: complex) -> "Node":
        """Create a leaf from a complex total: the residual sum is the real part and the row count the imaginary part."""
        return cls(int(total.imag), float(total.real / max(total.imag, 1)))


Tree = list[Node]
# Row aggregates keyed by (run index, node ID), or by (run index, ``_ERRORS_KEY``) for the squared errors.
NodeSums = dict[tuple[int, int], np.ndarray]
_ERRORS_KEY = -1


@dataclass(frozen=True)
class BoostingRun:
    """Settings for one ensemble: held-out fold, learning rate, maximum depth and minimum rows per leaf."""

    held_out: int
    rate: float
    depth: int
    min_rows: int


@dataclass(frozen=True)
class Progress:
    """A run's state in one block: residuals, rows sampled for the next tree, and training and held-out squared errors.

    Each is a separate record following its block, since small records transfer much faster between the JVM and Python.
    """

    fit: int
    residuals: np.ndarray
    drawn: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(
        cls, block: Block, run_index: int, held_out: int, residuals: np.ndarray
    ) -> "Progress":
        """Compute the squared errors and select the sampled rows for the next tree."""
        squared_errors = np.square(residuals)
        held_out_rows = np.flatnonzero(block.folds == held_out)
        held_out_error, squared_errors[held_out_rows] = (
            squared_errors.take(held_out_rows).sum(),
            0,
        )
        errors = squared_errors.sum(), held_out_error
        # Decimal's extra precision keeps the total independent of how blocks are grouped into tasks.
        return cls(
            run_index,
            residuals,
            block.drawn(held_out),
            np.array(list(map(Decimal, errors))),
        )


TrainingRecords = Iterator[Block | Progress]


@cache
def _freeze_worker_gc() -> None:
    """Exclude imported modules from garbage collection, once per Python worker.

    A reused worker runs GC after every task, and traversing those modules takes longer than computing a tree level.
    """
    gc.collect()
    gc.freeze()


def _get_tree_splits(tree: Tree) -> Forks:
    return {
        node_id: (node.split, node.left, node.left + 1)
        for node_id, node in enumerate(tree)
        if node.split
    }


def _quantize_residuals(residuals: np.ndarray) -> np.ndarray:
    """Round residuals to ``_RESIDUAL_PRECISION`` and add an imaginary 1 as a row count. Overwrites the input."""
    residuals *= 1 / _RESIDUAL_PRECISION
    quantized = np.full(len(residuals), 1j)
    np.multiply(
        np.rint(residuals, out=residuals), _RESIDUAL_PRECISION, out=quantized.real
    )
    return quantized


def _coalesce_blocks(encoded: RDD) -> RDD:
    """Coalesce partitions that would queue for the same core, to reduce per-task overhead at every tree level.

    Block contents are unchanged, so the resulting trees are the same.
    """
    n_blocks = encoded.getNumPartitions()
    blocks_per_task = min(
        math.ceil(n_blocks / encoded.context.defaultParallelism), _MAX_BLOCKS_PER_TASK
    )
    return (
        encoded.coalesce(math.ceil(n_blocks / blocks_per_task))
        if blocks_per_task > 1
        else encoded
    )


def _init_training_records(
    shared: Broadcast, n_rounds: int, encoded: Iterable[Row]
) -> TrainingRecords:
    """Yield each block, followed by the initial ``Progress`` of every run."""
    _, runs = shared.value
    for row in encoded:
        block, labels = Block.of(row.table, n_rounds)
        yield block.after_draw()
        yield from (
            Progress.of(block, run_index, run.held_out, labels)
            for run_index, run in enumerate(runs)
        )


def _update_residuals(
    shared: Broadcast,
    forks: list[Forks],
    steps: list[np.ndarray],
    records: TrainingRecords,
) -> TrainingRecords:
    """Subtract the latest tree's predictions, given per node in ``steps``, from each run's residuals."""
    _freeze_worker_gc()
    bins, runs = shared.value
    for record in records:
        if isinstance(record, Block):
            block, goes_right = record, bins.sides(record)
            yield block.after_draw()
            continue
        run_index = record.fit
        predictions = leaf_values(
            forks[run_index], goes_right, steps[run_index], len(record.residuals)
        )
        yield Progress.of(
            block,
            run_index,
            runs[run_index].held_out,
            np.subtract(record.residuals, predictions, out=predictions),
        )


def _compute_node_sums(
    shared: Broadcast,
    forks: list[Forks],
    wanted: list[list[int]],
    records: TrainingRecords,
) -> Iterator[NodeSums]:
    """Yield each run's errors and the ``left_sums`` of its ``wanted`` nodes. Complex values sum and count in one pass."""
    _freeze_worker_gc()
    bins, _ = shared.value
    for record in records:
        if isinstance(record, Block):
            block, goes_right = record, bins.sides(record)
            continue
        run_index = record.fit
        node_sums = {(record.fit, _ERRORS_KEY): record.errors}
        if wanted[run_index]:
            for node_id, sampled_rows in leaf_sets(
                forks[run_index], goes_right, record.drawn
            ):
                if node_id in wanted[run_index]:
                    row_indices = members(sampled_rows)
                    node_sums[run_index, node_id] = bins.left_sums(
                        block,
                        run_index,
                        row_indices,
                        _quantize_residuals(record.residuals.take(row_indices)),
                    )
        yield node_sums


def _merge_node_sums(one: NodeSums, other: NodeSums) -> NodeSums:
    return one | {
        key: one[key] + sums if key in one else sums for key, sums in other.items()
    }


def _aggregate_node_sums(
    records: RDD, shared: Broadcast, trees: list[Tree], wanted: list[list[int]]
) -> NodeSums:
    """Aggregate ``_compute_node_sums`` over all blocks in one job, with a multi-level reduce for many partitions."""
    reduce_depth = max(1, math.ceil(math.log(records.getNumPartitions(), 32)))
    partial_sums = records.mapPartitions(
        partial(_compute_node_sums, shared, list(map(_get_tree_splits, trees)), wanted)
    )
    return partial_sums.treeReduce(_merge_node_sums, reduce_depth)


def _try_split_leaf(
    tree: Tree,
    node_id: int,
    histogram: np.ndarray,
    candidate_splits: list[tuple[int, int]],
    min_rows: int,
) -> bool:
    """Split a leaf on the first candidate with the largest positive variance reduction; return whether it was split."""
    left, total = histogram[:-1], histogram[-1]
    right = total - left
    mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = (
        mean_diff**2
        * (left.imag * right.imag)
        * (np.minimum(left.imag, right.imag) >= min_rows)
    )
    node = tree[node_id] = Node.of(total)
    if gains.any():
        best_index = gains.argmax()
        node.split, node.gain, node.left = (
            candidate_splits[best_index],
            float(gains[best_index] / total.imag**2),
            len(tree),
        )
        tree += Node.of(left[best_index]), Node.of(right[best_index])
    return node.split is not None


def train_boosted_trees(
    encoded: DataFrame, bins: Bins, runs: Sequence[BoostingRun], n_rounds: int
) -> tuple[list[list[Tree]], np.ndarray]:
    """Train one boosted ensemble per run on the output of ``Bins.encode``. The first tree has full weight.

    Returns each run's trees, and the sums of squared errors indexed by run, round and subset (training, held-out).
    """
    ship_library(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast((bins, runs))
    run_indices = range(len(runs))
    candidate_splits = [bins.splits(run_index) for run_index in run_indices]
    trees_by_round = []
    errors = []

    def grow_next_trees(records: RDD) -> list[Tree]:
        trees = [[Node()] for _ in runs]
        # For each run, map the nodes to aggregate to (sibling ID, parent histogram), or None for the root.
        pending, level = [{0: None} for _ in runs], 0
        while nodes := [
            (run_index, *entry)
            for run_index in run_indices
            for entry in pending[run_index].items()
        ]:
            node_sums = _aggregate_node_sums(
                records, shared, trees, list(map(list, pending))
            )
            if not level:
                errors.append(
                    [node_sums[run_index, _ERRORS_KEY] for run_index in run_indices]
                )
            pending, level = [{} for _ in runs], level + 1
            for run_index, child_id, sibling_info in nodes:
                tree, child_histogram = trees[run_index], node_sums[run_index, child_id]
                for node_id, histogram in (
                    {child_id: child_histogram}
                    | (
                        {sibling_info[0]: sibling_info[1] - child_histogram}
                        if sibling_info
                        else {}
                    )
                ).items():
                    if (
                        _try_split_leaf(
                            tree,
                            node_id,
                            histogram,
                            candidate_splits[run_index],
                            runs[run_index].min_rows,
                        )
                        and level < runs[run_index].depth
                    ):
                        smaller_id, larger_id = sorted(
                            (len(tree) - 2, len(tree) - 1), key=lambda i: tree[i].n_rows
                        )
                        pending[run_index][smaller_id] = larger_id, histogram
        return trees

    with temporary_settings(encoded.sparkSession, _CODEGEN_CONF):
        previous_records = records = (
            _coalesce_blocks(encoded.rdd)
            .mapPartitions(partial(_init_training_records, shared, n_rounds))
            .persist(_CACHE_STORAGE_LEVEL)
        )
    try:
        for round_index in range(n_rounds):
            trees_by_round.append(grow_next_trees(records))
            if round_index:
                previous_records.unpersist()
            learning_rates = [run.rate if round_index else 1.0 for run in runs]
            node_predictions = [
                np.array(
                    [
                        learning_rates[run_index] * node.mean
                        for node in trees_by_round[-1][run_index]
                    ]
                )
                for run_index in run_indices
            ]
            update_partition = partial(
                _update_residuals,
                shared,
                list(map(_get_tree_splits, trees_by_round[-1])),
                node_predictions,
            )
            previous_records, records = records, records.mapPartitions(
                update_partition
            ).persist(_CACHE_STORAGE_LEVEL)
            if (
                len(trees_by_round) % _ROUNDS_PER_CHECKPOINT == 0
                and len(trees_by_round) < n_rounds
            ):
                records.checkpoint()
        final_sums = _aggregate_node_sums(records, shared, [], [[] for _ in runs])
        errors.append([final_sums[run_index, _ERRORS_KEY] for run_index in run_indices])
    finally:
        previous_records.unpersist()
        records.unpersist()
        shared.unpersist()
    return [
        [trees[run_index] for trees in trees_by_round] for run_index in run_indices
    ], np.array(errors[1:], float).swapaxes(0, 1)


def to_mllib_model(
    spark: SparkSession, trees: list[Tree], bins: Bins, estimator: GBTRegressor
) -> GBTRegressionModel:
    """Save trees in MLlib's format and load them as a model fitted by ``estimator``. Impurities are not recorded."""

    def build_metadata_json(
        class_name: str, uid: str, params: dict, **extra_metadata: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": uid, "paramMap": params, "defaultParamMap": {}}
            | extra_metadata
        )

    def serialize_node(node_id: int, node: Node, scale: int) -> tuple:
        prediction = scale * node.mean
        common_fields = (
            node_id,
            prediction,
            math.nan,
            [node.n_rows, prediction * node.n_rows, math.nan],
            node.n_rows,
        )
        if not node.split:
            return *common_fields, -1.0, -1, -1, (-1, [], -1)
        return (
            *common_fields,
            scale**2 * node.gain,
            node.left,
            node.left + 1,
            (node.split[0], [bins.threshold(*node.split)], -1),
        )

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    size_metadata = {
        "numFeatures": len(bins.edges) + bins.n_categories,
        "numTrees": len(trees),
    }
    node_rows = []
    tree_metadata_rows = []
    model_path = new_scratch_path(spark, "trees")
    for tree_id, tree in enumerate(trees):
        # In MLlib, every tree after the first predicts twice the residual, and the step size compensates.
        scale, weight = (2, estimator.getStepSize()) if tree_id else (1, 1.0)
        node_rows += [
            (tree_id, serialize_node(node_id, node, scale))
            for node_id, node in enumerate(tree)
        ]
        tree_metadata_rows.append(
            (
                tree_id,
                build_metadata_json(
                    "DecisionTreeRegressionModel", f"tree_{tree_id}", {}
                ),
                weight,
            )
        )
    model_metadata = build_metadata_json(
        "GBTRegressionModel", estimator.uid, params, **size_metadata
    )
    create_small_dataframe(spark, [(model_metadata,)], "value string").coalesce(
        1
    ).write.text(f"{model_path}/metadata")
    create_small_dataframe(spark, node_rows, _SAVED_NODE_SCHEMA).coalesce(
        1
    ).write.parquet(f"{model_path}/data")
    tree_metadata_df = create_small_dataframe(
        spark, tree_metadata_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{model_path}/treesMetadata")
    return GBTRegressionModel.load(model_path)
