"""Incremental jobs that merge sales corrections and new sales reports into stored tables.

The first run in an ``output_dir`` performs the initial load; later runs merge only new records. The jobs
are idempotent: replaying corrections or reports is a no-op, and the next run completes an interrupted one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.domain import (
    BLOCK_COL,
    FORECAST_BLOCK,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    REQUEST_COL,
    SHOP_COL,
)
from shelfcast.operators import updates
from shelfcast.operators.cleaning import parse_dates
from shelfcast.operators.evaluation import fallback_forecast
from shelfcast.operators.panel import attach_request_id
from shelfcast.operators.updates import CORRECTION, DAY_KEY, REPORT
from shelfcast.session import run_concurrently
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder, Table
from shelfcast.sources.workspace import materialize


def _filter_new_rows(table: Table, rows: DataFrame, key: str) -> DataFrame:
    return rows.join(table.read(), key, "left_anti") if table.exists() else rows


def apply_sales_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge replace and void corrections into ``sales_history`` and return the full table.

    The latest correction per date and shop-item pair takes precedence, including those from earlier runs,
    which are tracked in ``applied_corrections``. Only partitions with changed rows are rewritten.
    Corrections with an invalid date or an unknown kind are quarantined in ``ignored_corrections``.
    """
    data = RetailData(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    valid, invalid = updates.screen_corrections(data.table("sales_corrections"))
    history = out.table("sales_history", BLOCK_COL)
    quarantine = out.table("ignored_corrections")
    applied = out.table("applied_corrections").create(valid.schema)
    latest = updates.latest_corrections(valid.unionByName(applied.read()))
    uncorrected = parse_dates(data.sales).withColumn(
        CORRECTION, lit(None).cast("bigint")
    )
    pending, *_ = run_concurrently(
        spark,
        [
            lambda: materialize(
                _filter_new_rows(applied, latest, CORRECTION), "corrections"
            ),
            lambda: history.initialize(uncorrected),
            lambda: quarantine.append(
                _filter_new_rows(quarantine, invalid, CORRECTION)
            ),
        ],
    )

    # Rows for a date can be in any block, so look up the affected partitions in the stored table.
    deleted_row_blocks = (
        history.read().join(pending, DAY_KEY, "left_semi").select(BLOCK_COL)
    )
    if affected_partitions := history.partitions_in(
        deleted_row_blocks.union(updates.replacement_rows(pending).select(BLOCK_COL))
    ):
        history.replace(
            history.clustered(
                updates.apply_corrections(history.read(affected_partitions), pending)
            ),
            affected_partitions,
        )
    # Record the corrections last: if the job fails before this, the next run reapplies them idempotently.
    applied.append(pending)
    return history.read()


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly reported sales into ``monthly_totals`` and return the full table.

    New reports are first appended to ``received_reports`` as a numbered batch. The totals record the last
    merged batch, so each report is counted exactly once. Partitions without new rows are not rewritten.
    """
    data = RetailData(spark, data_dir)
    out = OutputFolder(spark, output_dir)
    totals = out.table("monthly_totals", BLOCK_COL)
    received = out.table("received_reports", "batch")
    batch_id = received.last_batch() + 1
    new_reports = _filter_new_rows(
        received, updates.distinct_reports(data.table("sales_feed")), REPORT
    )
    run_concurrently(
        spark,
        [
            lambda: totals.initialize(updates.monthly_rows(data.sales, "unchanged")),
            lambda: received.append(
                new_reports.withColumn("batch", lit(batch_id)), batch_id
            ),
        ],
    )

    increments = updates.monthly_rows(
        received.read(range(totals.last_batch() + 1, batch_id + 1)), "inserted"
    )
    if affected_partitions := totals.partitions_in(increments):
        totals.replace(
            updates.merge_monthly_rows(totals.read(affected_partitions), increments),
            affected_partitions,
            batch_id,
        )
    return totals.read()


def refresh_stale_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
) -> DataFrame:
    """Update the fallback forecasts affected by reported sales and return the changes.

    ``published_forecasts`` is initialized from the daily sales alone and partitioned by shop. Only requests
    whose published value is stale are upserted.
    """
    data = RetailData(spark, data_dir)
    reported_sales = updates.distinct_reports(data.table("sales_feed")).select(
        *data.sales.columns
    )
    old_forecasts = fallback_forecast(
        data.sales, data.requests, target_month, "old_forecast"
    )
    new_forecasts = fallback_forecast(
        data.sales.union(reported_sales), data.requests, target_month, "new_forecast"
    )
    forecasts = materialize(
        attach_request_id(
            old_forecasts.join(new_forecasts, SHOP_ITEM_KEYS), data.requests
        ),
        "forecasts",
    )

    def to_published_schema(forecast_col: str) -> DataFrame:
        return forecasts.select(
            REQUEST_COL, *SHOP_ITEM_KEYS, col(forecast_col).alias(MONTHLY_UNITS_COL)
        )

    published = OutputFolder(spark, output_dir).table("published_forecasts", SHOP_COL)
    published.initialize(to_published_schema("old_forecast"))
    current = to_published_schema("new_forecast")
    changed = current.join(
        published.read(), [REQUEST_COL, MONTHLY_UNITS_COL], "left_anti"
    ).select(*current.columns)
    published.upsert(materialize(changed, "stale-forecasts"), [REQUEST_COL])
    return forecasts.filter(col("old_forecast") != col("new_forecast"))
