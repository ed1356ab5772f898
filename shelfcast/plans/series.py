"""Monthly time series and additive forecasts at the chain, shop, category and shop-item pair level.

The series are built from the same rows as the sales reports.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    FORECAST_BLOCK,
    LAST_BLOCK,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    SHOP_COL,
    TARGET_MONTH_COL,
)
from shelfcast.functions.history import first_active_block, last_active_block
from shelfcast.functions.statistics import rmse
from shelfcast.models import additive
from shelfcast.operators import series
from shelfcast.operators.hierarchy import rollup_hierarchy
from shelfcast.plans.inputs import read_report_sales
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder


def _read_histories(
    spark: SparkSession, data_dir: str, keys: list[str], last: int
) -> DataFrame:
    return series.build_series_histories(
        read_report_sales(spark, data_dir, [*keys, BLOCK_COL]), keys, last
    )


def total_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Write ``total_forecast``: total monthly units with trend, seasonality, interval and next-month forecast."""
    history = _read_histories(spark, data_dir, [], target_month - 1)
    forecast = additive.forecast_series(history, 0, target_month - 1)
    return OutputFolder(spark, output_dir).save("total_forecast", forecast)


def shop_series_forecast(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Fit trend and seasonality to each shop's units from its first active month, and forecast the next month."""
    histories = _read_histories(spark, data_dir, [SHOP_COL], target_month - 1)
    return additive.forecast_series(histories, first_active_block(), target_month - 1)


def shop_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    target_month: int = LAST_BLOCK,
    months: int = 12
) -> DataFrame:
    """Backtest the per-shop additive forecast over the last ``months`` months.

    Returns one row per month with the shop count, bias, RMSE, RMSE of a naive last-month baseline, and
    coverage of the 80% prediction interval.
    """
    histories = _read_histories(spark, data_dir, [SHOP_COL], target_month)
    predictions = additive.backtest(
        histories, range(target_month - months + 1, target_month + 1)
    )
    y = col("y")
    return predictions.groupBy(TARGET_MONTH_COL).agg(
        count("*").alias("n_shops"),
        avg(y - col("yhat")).alias("bias"),
        rmse(y - col("yhat")).alias("rmse"),
        rmse(y - col("last_month")).alias("last_month_rmse"),
        avg(y.between(col("yhat_lower"), col("yhat_upper")).cast("int")).alias(
            "coverage"
        ),
    )


def shop_trend_changes(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """List the changepoints in each shop's fitted trend, with the slopes before and after."""
    histories = _read_histories(spark, data_dir, [SHOP_COL], target_month - 1)
    return additive.find_trend_changepoints(histories, target_month - 1)


def pair_series_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Fit the additive model to every requested pair, regardless of series length, and forecast the next month.

    Writes ``pair_forecasts``, and its shop-level and chain-level rollups to ``pair_forecast_sums``.
    """
    out = OutputFolder(spark, output_dir)
    requests = RetailData(spark, data_dir).requests
    histories = series.build_requested_series(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL]),
        requests,
        target_month - 1,
    )
    forecasts = out.save(
        "pair_forecasts", additive.forecast_next_month(histories, target_month - 1)
    )
    rollups = rollup_hierarchy(
        forecasts, SHOP_ITEM_KEYS, ["yhat", MONTHLY_UNITS_COL]
    ).filter("level < 2")
    out.save(
        "pair_forecast_sums",
        rollups.select("level", SHOP_COL, "yhat", MONTHLY_UNITS_COL),
    )
    return forecasts


def pair_series_frame(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Build a gap-filled monthly time series for each pair, ending one month after its last sale."""
    histories = _read_histories(spark, data_dir, SHOP_ITEM_KEYS, target_month - 1)
    return series.make_future_frame(
        histories, first_active_block(), last_active_block()
    ).select(*SHOP_ITEM_KEYS, "ds", "y", "is_future")


def category_seasonal_decomposition(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Decompose each category's monthly units into linear trend and seasonality, and extrapolate both."""
    histories = _read_histories(spark, data_dir, [CATEGORY_COL], target_month - 1)
    components = series.decompose_series(
        series.make_future_frame(histories, 0, target_month - 1), [CATEGORY_COL]
    )
    return components.select(CATEGORY_COL, BLOCK_COL, "y", "trend", "seasonal", "yhat")


def shop_category_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly units, revenue and item counts by shop and category, with all subtotals."""
    return series.shop_category_series(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, CATEGORY_COL, BLOCK_COL])
    )
