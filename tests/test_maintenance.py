"""Tests that incremental merges match a full rebuild, even after interrupted runs."""

import pytest

from shelfcast.plans import maintenance, maintenance_sql
from tests.odd_rows import make_utc_timestamp
from tests.support import (
    add_rows,
    assert_matches_sql,
    make_dataset,
    collect_sorted_rows,
    make_sale,
    stopped_at,
)

SALES = [
    make_sale(5, 1, 1, 10.0, 1.0),
    make_sale(31, 1, 1, 10.0, 3.0),
    make_sale(31, 1, 1, 10.0, 3.0),
    ("15.08.2015", 32, 1, 1, 10.0, 3.0),
    make_sale(33, 1, 2, 20.0, 90.0),
    make_sale(33, 2, 1, 10.0, 6.0),
]


@pytest.mark.parametrize("stop", ["sales_history", "applied_corrections"])
def test_corrections_recover_from_interruption_and_are_idempotent(
    spark, tmp_path, out, stop
):
    corrections = [
        (1, make_utc_timestamp(2), "replace", "15.8.2015", 31, 1, 1, 11.0, 1.0),
        (2, make_utc_timestamp(3), "review", *make_sale(31, 1, 1, 12.0, 1.0)),
        (3, make_utc_timestamp(3), "void", "31.02.2015", 25, 1, 1, None, None),
    ]
    data_dir = make_dataset(
        tmp_path, daily_sales=SALES, sales_corrections=corrections * 2
    )
    history = out.table("sales_history")
    with stopped_at(stop, occurrence=2):
        maintenance.apply_sales_corrections(spark, data_dir, out.path)
    unaffected_files = history.read([5, 33]).inputFiles()

    result = maintenance.apply_sales_corrections(spark, data_dir, out.path)
    assert_matches_sql(result, maintenance_sql.APPLY_SALES_CORRECTIONS, data_dir)
    assert history.read([5, 33]).inputFiles() == unaffected_files

    folders_after_merge = history.folders()
    maintenance.apply_sales_corrections(spark, data_dir, out.path)
    assert history.folders() == folders_after_merge
    ignored = out.table("ignored_corrections").read().select("correction_id", "reason")
    assert collect_sorted_rows(ignored) == [(2, "unknown_kind"), (3, "bad_date")]


def test_late_arriving_correction_does_not_overwrite_newer_one(spark, tmp_path, out):
    newer = (1, make_utc_timestamp(9), "void", *make_sale(5, 1, 1, None, None))
    older = (2, make_utc_timestamp(1), "replace", *make_sale(5, 1, 1, 99.0, 9.0))
    for batch_id, correction in enumerate([newer, older]):
        data_dir = make_dataset(
            tmp_path / str(batch_id), daily_sales=SALES, sales_corrections=[correction]
        )
        result = maintenance.apply_sales_corrections(spark, data_dir, out.path)
    assert result.filter("date_block_num = 5").isEmpty()


def test_feed_records_are_merged_into_monthly_totals_exactly_once(spark, tmp_path, out):
    first_batch = [
        (1, None, *make_sale(33, 2, 1, 12.0, 1.0)),
        (2, None, *make_sale(33, 3, 1, None, 2.0)),
    ]
    data_dir = make_dataset(tmp_path, daily_sales=SALES, sales_feed=first_batch * 2)
    totals = out.table("monthly_totals")
    with stopped_at("monthly_totals", occurrence=2):
        maintenance.refresh_monthly_totals(spark, data_dir, out.path)
    unaffected_files = totals.read([5, 31, 32]).inputFiles()
    maintenance.refresh_monthly_totals(spark, data_dir, out.path)

    add_rows(
        data_dir,
        "sales_feed",
        [first_batch[0], (3, None, *make_sale(33, 3, 1, 8.0, -5.0))],
    )
    result = maintenance.refresh_monthly_totals(spark, data_dir, out.path)
    assert_matches_sql(result, maintenance_sql.REFRESH_MONTHLY_TOTALS, data_dir)
    assert totals.read([5, 31, 32]).inputFiles() == unaffected_files

    folders_after_merge = totals.folders()
    maintenance.refresh_monthly_totals(spark, data_dir, out.path)
    assert totals.folders() == folders_after_merge


def test_republishes_only_stale_forecasts_and_reverts_after_sales_return(
    spark, tmp_path, out
):
    data_dir = make_dataset(
        tmp_path,
        daily_sales=SALES,
        forecast_requests=[(0, 1, 1), (1, 1, 2), (2, 2, 1)],
        sales_feed=[
            (1, None, *make_sale(33, 2, 1, 10.0, 3.0)),
            (2, None, *make_sale(33, 1, 2, 20.0, 3.0)),
        ],
    )
    published = out.table("published_forecasts")
    with stopped_at("published_forecasts", occurrence=2):
        maintenance.refresh_stale_forecasts(spark, data_dir, out.path)
    assert collect_sorted_rows(published.read()) == [
        (0, 1, 1, 3.0),
        (1, 1, 2, 20.0),
        (2, 2, 1, 2.0),
    ]
    unaffected_files = published.read([1]).inputFiles()

    assert collect_sorted_rows(
        maintenance.refresh_stale_forecasts(spark, data_dir, out.path)
    ) == [(2, 2, 1, 2.0, 3.0)]
    assert collect_sorted_rows(published.read([2])) == [(2, 2, 1, 3.0)]
    assert published.read([1]).inputFiles() == unaffected_files

    add_rows(data_dir, "sales_feed", [(3, None, *make_sale(33, 2, 1, 10.0, -3.0))])
    assert maintenance.refresh_stale_forecasts(spark, data_dir, out.path).isEmpty()
    assert collect_sorted_rows(published.read([2])) == [(2, 2, 1, 2.0)]
