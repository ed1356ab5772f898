"""Run streaming queries over all available data, with checkpoints so that later runs can resume."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.changes import plan_update
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import Table
from shelfcast.sources.workspace import new_scratch_path

# Late reports are always accepted, so state is never evicted. RocksDB lets it grow beyond the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

ApplyBatch = Callable[[DataFrame, int], None]
PreAggregate = Callable[[DataFrame], DataFrame] | None

_query_start_lock = Lock()


@contextmanager
def _state_store_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for keys the session has not set. A query copies them at startup."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def process_available_batches(
    stream_df: DataFrame,
    table: Table,
    apply_batch: ApplyBatch,
    output_mode: str,
    pre_aggregate: PreAggregate = None,
) -> None:
    """Call ``apply_batch`` with each new micro-batch and its ID until all available data is processed.

    The checkpoint is stored under the path of ``table``. An incomplete batch is replayed after a restart, so
    ``apply_batch`` must be idempotent. It receives the batch materialized in the caller's session.
    Perform joins there: unlike in a streaming query, Spark has size statistics and can split skewed keys.
    ``pre_aggregate`` reduces a batch before it is materialized.
    """
    spark = stream_df.sparkSession

    def materialize_and_apply(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluating the batch commits the stream's state, which must happen even if its rows are not needed.
        path = new_scratch_path(spark, "batch")
        batch_df = pre_aggregate(batch_df) if pre_aggregate else batch_df
        batch_df.write.parquet(path)
        apply_batch(spark.read.schema(batch_df.schema).parquet(path), batch_id)

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(materialize_and_apply)
        .trigger(availableNow=True)
    )
    checkpoint_path = f"{table.path}/_progress{table.notes().get('source_edition', '')}"
    with _query_start_lock, _state_store_conf(spark):
        query = writer.option("checkpointLocation", checkpoint_path).start()
    query.awaitTermination()


def ingest_incrementally(
    data: RetailData,
    source_name: str,
    table: Table,
    apply_batch: ApplyBatch,
    files_per_batch: int | None = None,
    pre_aggregate: PreAggregate = None,
) -> None:
    """Ingest every current row of an input table into ``table`` exactly once, using ``process_available_batches``.

    ``apply_batch`` must commit the batch ID with its write. Spark tracks files by path only, so it would miss
    rewritten files and retain rows from deleted ones. A manifest of the source files is therefore stored with
    ``table``. If any of them is modified or deleted, ``table`` is truncated and the stream restarts from scratch.
    """
    manifest_table = Table(data.spark, f"{table.path}/_sources")
    update_manifest = plan_update(
        manifest_table, manifest_table.clustered(data.listing(source_name))
    )
    source_edition = str(update_manifest().edition())
    if table.notes().get("source_edition", "0") != source_edition:
        table.overwrite(table.read().limit(0), {"source_edition": source_edition})

    def apply_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            apply_batch(batch_df, batch_id)

    process_available_batches(
        data.stream(source_name, files_per_batch),
        table,
        apply_if_uncommitted,
        "append",
        pre_aggregate,
    )


def upsert_stream(
    totals_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    after_upsert: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table and return the table's contents.

    Rows contain cumulative totals rather than deltas, so replaying a batch is idempotent. ``after_upsert`` is
    called with the updated rows after each upsert, to refresh data derived from the table.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table.upsert(updates_df, keys)
        if after_upsert:
            after_upsert(updates_df)

    process_available_batches(
        totals_df, table.create(totals_df.schema), upsert_batch, "update"
    )
    return table.read()
