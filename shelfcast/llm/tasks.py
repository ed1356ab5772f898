"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import find_equal_runs, split_by_size, to_binary
from shelfcast.session import temporary_settings
from shelfcast.sources.workspace import materialize, ship_library

Batches = Iterable[pa.RecordBatch]

# Target bytes of text per slice; a single longer text is not split. Intermediate arrays use about 30 times as much.
SLICE_BYTES = 1 << 20

_VALUES_PER_STRIPE = 2048


def materialize_step(
    df: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write an intermediate result to the shared scratch directory and clean up its upstream shuffle files."""
    with temporary_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(df, label, {"compression": "zstd", **(options or {})})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused and would otherwise retain each operator's peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, work: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Ship this library to the executors and apply ``work`` to the Arrow batches of each partition."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from work(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Return each text's byte length plus one, so that empty texts also count towards the slice size limit."""
    return pc.binary_length(column).fill_null(0).to_numpy() + 1


def iter_text_slices(
    batches: Batches, column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices with about ``limit`` bytes in the given column."""
    for batch in batches:
        for start, count in split_by_size(byte_sizes(batch[column]), limit):
            yield batch.slice(start, count)


def make_text_udf(
    spark: SparkSession, work: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``work`` to size-bounded slices of a text column.

    All other columns stay in the JVM. The UDF is marked non-deterministic only to stop Spark from
    evaluating it twice, once for a filter and again for the projection.
    """
    ship_library(spark)

    @arrow_udf(result_type)
    def apply_to_slices(texts: pa.Array) -> pa.Array:
        slices = split_by_size(byte_sizes(texts), SLICE_BYTES) or [(0, 0)]
        results = pa.concat_arrays(
            [work(texts.slice(start, count)) for start, count in slices]
        )
        _release_memory()
        return results

    return apply_to_slices.asNondeterministic()


def map_groups_in_batches(
    df: DataFrame,
    key: str,
    size_fn: Callable[[pa.RecordBatch], np.ndarray],
    limit: int,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Repartition by an integer key and apply ``work`` to batches of complete groups of total size about ``limit``.

    Intended for millions of small groups, where the overhead of one call per group would dominate. The
    caller must ensure that no single group is too large.
    """

    def process_groups(rows: pa.RecordBatch) -> Batches:
        starts, sizes = find_equal_runs(rows[key].to_numpy())
        for first_group, n_groups in split_by_size(
            np.add.reduceat(size_fn(rows), starts), limit
        ):
            yield work(
                rows.slice(
                    starts[first_group],
                    sizes[first_group : first_group + n_groups].sum(),
                )
            )

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            rows = pa.concat_batches([*pending, batch])
            keys = rows[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            pending = [rows.slice(last_group_start)]
            if last_group_start:
                yield from process_groups(rows.slice(0, last_group_start))
        for rows in pending:
            yield from process_groups(rows)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def sum_over_partitions(
    df: DataFrame, work: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the fixed-shape arrays that ``work`` computes for each partition.

    The arrays are split into stripes that are summed in parallel, so only the total is collected to the driver.
    """
    schema = "stripe int, values binary"

    def compute_stripes(batches: Batches) -> Batches:
        values = work(batches).astype(np.float64, copy=False).ravel()
        bounds = np.append(np.arange(0, len(values), _VALUES_PER_STRIPE), len(values))
        stripes = {
            "stripe": np.arange(len(bounds) - 1, dtype=np.int32),
            "values": to_binary(values, bounds),
        }
        if values.any():
            yield pa.record_batch(stripes)

    def sum_stripes(batches: Batches) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, values in zip(
                batch["stripe"].to_pylist(), batch["values"], strict=True
            ):
                sums[stripe] = sums.get(stripe, 0) + np.frombuffer(values.as_buffer())
        if sums:
            totals = [values.tobytes() for values in sums.values()]
            yield pa.record_batch(
                {"stripe": pa.array(list(sums), pa.int32()), "values": totals}
            )

    total = np.zeros(np.prod(shape))
    for stripe, stripe_bytes in map_batches(
        map_batches(df, compute_stripes, schema).repartition("stripe"),
        sum_stripes,
        schema,
    ).collect():
        total[stripe * _VALUES_PER_STRIPE : (stripe + 1) * _VALUES_PER_STRIPE] = (
            np.frombuffer(stripe_bytes)
        )
    return total.reshape(shape)


def step_function(
    position: Column | str, starts: np.ndarray, values: np.ndarray
) -> Column:
    """Look up the value for the largest of the sorted ``starts`` <= ``position``, falling back to the last value."""

    @arrow_udf("long")
    def lookup_values(positions: pa.Array) -> pa.Array:
        return pa.array(
            values[np.searchsorted(starts, positions.to_numpy(), "right") - 1]
        )

    return lookup_values(position)
