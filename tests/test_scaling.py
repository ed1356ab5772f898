"""Check that the physical plans scale to large inputs on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.operators import enrichment, panel, quantiles
from shelfcast.operators.sketches import find_heavy_hitters
from shelfcast.operators.snapshot import build_requested_lines
from shelfcast.plans import (
    baselines,
    features,
    features_sql,
    hierarchy,
    profiles,
    reports,
    series,
)
from shelfcast.plans.inputs import read_model_rows
from shelfcast.session import temporary_settings
from shelfcast.sources.dataset import RetailData
from tests.support import add_rows, assert_matches_sql, make_dataset, make_sale
from tests.test_sql_agreement import get_job_sql

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.maxMetadataStringLength": "2000",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet during a test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


@pytest.fixture(scope="module")
def hot_pair(spark, tmp_path_factory):
    """Build a skewed dataset where half of all sales belong to one shop-item pair in one month.

    The values vary because Spark measures partition sizes in compressed bytes.
    """
    data_dir = make_dataset(
        tmp_path_factory.mktemp("hot"),
        item_catalog=[(item, None, 1) for item in range(2000)],
    )
    for part in range(4):
        skewed_rows = [
            make_sale(3, 1, 7, 1 + i / 7, float(i), day=1 + i % 28) for i in range(2000)
        ]
        add_rows(
            data_dir,
            "daily_sales",
            skewed_rows
            + [make_sale(part, 2, item, 1 + item / 7, 1.0) for item in range(2000)],
        )
    return RetailData(spark, data_dir)


def shuffles_raw_sales(df) -> bool:
    """Return whether a daily sales scan feeds any exchange without an aggregation in between."""

    def outputs_raw_sales(node) -> bool:
        child_is_raw = [
            outputs_raw_sales(node.children().apply(index))
            for index in range(node.children().size())
        ]
        if "Exchange" in node.nodeName() and any(child_is_raw):
            raw_exchanges.append(node)
        if not child_is_raw:
            return "daily_sales" in node.toString()
        return any(child_is_raw) and not re.search(
            "Aggregate|Exchange", node.nodeName()
        )

    raw_exchanges = []
    outputs_raw_sales(df._jdf.queryExecution().executedPlan().initialPlan())
    return bool(raw_exchanges)


@pytest.mark.parametrize("listed_items", [0, enrichment.MAX_LISTED_ITEMS])
@pytest.mark.parametrize(
    "job",
    [
        reports.units_by_shop,
        reports.revenue_by_category,
        reports.units_by_year_month,
        profiles.calendar_level_counts,
    ],
    ids=lambda job: job.__name__,
)
def test_reports_aggregate_sales_before_shuffle(
    spark, sample, monkeypatch, job, listed_items
):
    monkeypatch.setattr(enrichment, "MAX_LISTED_ITEMS", listed_items)
    with temporary_settings(spark, LARGE_SCALE_CONF):
        result_df = job(spark, sample)
        assert not shuffles_raw_sales(result_df)
        assert_matches_sql(result_df, get_job_sql(job.__name__), sample)


@pytest.mark.parametrize(
    "job",
    [profiles.price_density, series.total_sales_forecast],
    ids=lambda job: job.__name__,
)
def test_materialized_steps_aggregate_sales_before_shuffle(spark, sample, written, job):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        job(spark, sample)
        assert written and not any(map(shuffles_raw_sales, written))


@pytest.mark.parametrize("listed_items", [0, enrichment.MAX_LISTED_ITEMS])
def test_column_summary_scans_sales_twice(
    spark, sample, written, monkeypatch, listed_items
):
    monkeypatch.setattr(enrichment, "MAX_LISTED_ITEMS", listed_items)
    monkeypatch.delattr(enrichment.CatalogMatch, "of")
    with temporary_settings(spark, LARGE_SCALE_CONF):
        result_df = profiles.column_summary(spark, sample)
        assert (
            sum(
                get_executed_plan(df).count("daily_sales.parquet")
                for df in [*written, result_df]
            )
            == 2
        )
        assert_matches_sql(result_df, get_job_sql("column_summary"), sample)


def test_snapshot_scans_materialized_lines_four_times(spark, sample, written):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        model_rows_df = read_model_rows(RetailData(spark, sample), [33])
        assert (
            sum(
                get_executed_plan(df).count("/lines-")
                for df in [*written, model_rows_df]
            )
            == 4
        )


@pytest.mark.parametrize(
    "job",
    [
        baselines.baseline_backtest,
        features.model_input_profile,
        hierarchy.hierarchy_top_down_forecast,
        profiles.correlation_matrix,
        profiles.price_density,
        reports.best_item_per_shop,
        series.pair_series_frame,
    ],
    ids=lambda job: job.__name__,
)
def test_no_cross_join_unguarded_broadcast_or_row_wise_udf(
    spark, sample, monkeypatch, job
):
    monkeypatch.setattr(panel, "MAX_BROADCAST_REQUESTS", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(job(spark, sample))
    assert not re.search("CartesianProduct|Broadcast|BatchEvalPython", plan)


def test_sales_are_aggregated_before_join_when_requests_exceed_broadcast_limit(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(panel, "MAX_BROADCAST_REQUESTS", 0)
    data = RetailData(spark, sample)
    plan = get_executed_plan(build_requested_lines(data.sales, data.requests, 33))
    assert plan.index("Join") < plan.index("partial_sum")


def test_snapshot_matches_sql_on_large_input_code_paths(spark, sample, monkeypatch):
    monkeypatch.setattr(panel, "MAX_BROADCAST_REQUESTS", 0)
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", 16)
    with temporary_settings(spark, LARGE_SCALE_CONF):
        assert_matches_sql(
            features.feature_snapshot(spark, sample),
            features_sql.FEATURE_SNAPSHOT,
            sample,
        )


def test_lag_features_push_down_month_filter_and_prune_columns(spark, sample):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(features.lag_features(spark, sample))
    assert (
        "GreaterThanOrEqual(date_block_num,28), LessThanOrEqual(date_block_num,32)"
        in plan
    )
    assert "sale_date" not in plan
