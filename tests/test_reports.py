"""Tests for the outputs of the report and export jobs."""

import shutil
from pathlib import Path

from shelfcast.plans import (
    baselines,
    preparation,
    profiles,
    profiles_sql,
    reports,
    reports_sql,
)
from tests.support import assert_matches_sql, make_dataset, make_sale, stopped_at
from tests.test_sql_agreement import get_job_sql


def test_exploratory_report_writes_all_tables(spark, sample, out):
    reports.exploratory_sales_report(spark, sample, out.path)
    sql_by_table = {
        "shape_and_missing_cells": profiles_sql.MISSING_CELL_PROFILE,
        "column_summary": profiles_sql.COLUMN_SUMMARY,
        "calendar_levels": profiles_sql.CALENDAR_LEVEL_COUNTS,
        "price_density": profiles_sql.PRICE_DENSITY,
        "monthly_units_density": profiles_sql.MONTHLY_UNITS_DENSITY,
        "entity_counts": profiles_sql.DISTINCT_ENTITY_COUNTS,
        "correlations": profiles_sql.CORRELATION_MATRIX,
        "units_by_shop": reports_sql.UNITS_BY_SHOP,
        "assortment_by_shop": reports_sql.ASSORTMENT_BY_SHOP,
        "revenue_by_category": reports_sql.REVENUE_BY_CATEGORY,
        "best_item_per_shop": reports_sql.BEST_ITEM_PER_SHOP,
        "best_category_per_shop": reports_sql.BEST_CATEGORY_PER_SHOP,
        "units_by_month_day": reports_sql.UNITS_BY_MONTH_DAY,
        "units_by_year_month": reports_sql.UNITS_BY_YEAR_MONTH,
        "units_by_weekday": reports_sql.UNITS_BY_WEEKDAY,
    }
    assert set(out.names()) == {*sql_by_table, "enriched_sales", "headlines"}
    for name, sql in sql_by_table.items():
        assert_matches_sql(out.table(name).read(), sql, sample)


def test_reports_run_from_materialized_tables_without_raw_sales(
    spark, sample, tmp_path, out
):
    preparation.enrich_daily_sales(spark, sample, out.path)
    preparation.dense_monthly_panel(spark, sample, out.path)
    catalog_only_dir = str(
        shutil.copytree(
            f"{sample}/item_catalog.parquet", tmp_path / "item_catalog.parquet"
        ).parent
    )
    for job in (
        reports.revenue_by_category,
        reports.units_by_weekday,
        profiles.sales_variance_by_factor,
    ):
        result = job(spark, catalog_only_dir, enriched=f"{out.path}/enriched_sales")
        assert_matches_sql(result, get_job_sql(job.__name__), sample)
    result = reports.item_life_cycle(
        spark, catalog_only_dir, panel=f"{out.path}/monthly_panel"
    )
    assert_matches_sql(result, reports_sql.ITEM_LIFE_CYCLE, sample)


def test_monthly_preview_contains_first_six_rows(spark, sample, out):
    rows = reports.monthly_pair_sales(spark, sample, out.path).collect()
    rows.sort(key=lambda row: (row.shop_id, row.item_id, row.date_block_num))
    assert out.table("monthly_pair_sales_preview").read().collect() == rows[:6]


def test_baseline_submission_exports_single_csv_when_requested(spark, tmp_path, out):
    data_dir = make_dataset(
        tmp_path,
        daily_sales=[
            make_sale(31, 1, 1, 5.0, 6.0),
            make_sale(33, 1, 2, 5.0, 90.0),
            make_sale(33, 1, 3, 5.0, -3.0),
        ],
        forecast_requests=[(0, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4)],
    )
    with stopped_at("baseline_submission"):
        baselines.export_baseline_submission(spark, data_dir, out.path)
    Path(out.path, "baseline_submission.csv").write_text("an earlier sheet")
    baselines.export_baseline_submission(spark, data_dir, out.path, single_file=True)

    (csv_file,) = Path(out.path).glob("*.csv")
    header, *lines = csv_file.read_text().splitlines()
    assert csv_file.name == "baseline_submission.csv"
    assert [
        backup.read_text() for backup in Path(out.path).glob("_replaced/*/*.csv")
    ] == ["an earlier sheet"]
    assert header == "ID,item_cnt_month"
    assert sorted(lines) == ["0,2.0", "1,2.0", "2,20.0", "3,0.0", "4,0.0"]
