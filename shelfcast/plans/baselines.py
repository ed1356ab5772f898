"""Baseline forecasts, used as a benchmark for models and as a fallback when no model is available."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.domain import (
    FORECAST_BLOCK,
    LAST_BLOCK,
    MONTHLY_UNITS_COL,
    TARGET_MONTH_COL,
)
from shelfcast.operators import evaluation
from shelfcast.operators.panel import attach_request_id, build_pair_histories
from shelfcast.sources.csv_files import write_submission
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder


def export_baseline_submission(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
    single_file: bool = False,
) -> DataFrame:
    """Write ``baseline_submission``, a CSV of each request's clipped three-month mean, and read it back."""
    data = RetailData(spark, data_dir)
    forecasts = evaluation.fallback_forecast(
        data.sales, data.requests, target_month, MONTHLY_UNITS_COL
    )
    output = OutputFolder(spark, output_dir).output("baseline_submission")
    return write_submission(
        attach_request_id(forecasts, data.requests), output, single_file
    )


def baseline_backtest(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Backtest the last-month, three-month-mean and last-year baselines on every month after the first year."""
    data = RetailData(spark, data_dir)
    histories = build_pair_histories(
        data.sales, data.requests, ["units"], 0, target_month
    )
    metrics = evaluation.backtest_baselines(histories, range(12, target_month + 1))
    return metrics.select(TARGET_MONTH_COL, "method", "n_pairs", "rmse", "r_squared")


def baseline_error_breakdown(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Break down the three-month-mean baseline's error in the validation month by shop and by category."""
    data = RetailData(spark, data_dir)
    scored = evaluation.score_three_month_mean(data.sales, data.requests, target_month)
    metrics = evaluation.error_breakdown(scored, data.items)
    return metrics.select("grain", "group_id", "n_pairs", "bias", "rmse", "r_squared")
