"""Tests that approximate reports stay within their documented error bounds."""

import math

import numpy as np
import pytest

from shelfcast.operators import sketches
from shelfcast.plans import estimates
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import get_sample_dir, run_sql_to_pandas


@pytest.fixture(scope="module", params=["odd rows", "larger sample"])
def data(request, sample):
    return sample if request.param == "odd rows" else get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def sales(data):
    return run_sql_to_pandas("FROM daily_sales", data)


def assert_near_quantile(estimate, sorted_values, p, relative_error):
    n = len(sorted_values)
    min_rank = max(math.floor((p - relative_error) * n), 1)
    max_rank = min(math.ceil((p + relative_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_valid_best_sellers(actual, sales):
    positive_sales = sales[sales.item_cnt_day > 0]
    units = positive_sales.groupby(["shop_id", "item_id"]).item_cnt_day.sum()
    shop_units = units.groupby("shop_id").transform("sum")
    rows_by_pair = {(row.shop_id, row.item_id): row for row in actual.collect()}
    assert set(units[units >= 0.01 * shop_units].index) <= set(rows_by_pair)
    assert set(rows_by_pair) <= set(units[units >= 0.008 * shop_units].index)
    for pair, row in rows_by_pair.items():
        assert row.shop_units == shop_units[pair]
        assert 0 <= units[pair] - row.item_units <= 0.002 * row.shop_units


def test_column_quantiles(spark, data, sales):
    rows = estimates.approx_column_quartiles(spark, data).collect()
    assert len(rows) == 2 * (sales.date_block_num.nunique() + 1)
    for row in rows:
        period_sales = (
            sales
            if row.date_block_num is None
            else sales[sales.date_block_num == row.date_block_num]
        )
        values = np.sort(period_sales[row.column_name].dropna())
        assert (row.n, row.minimum, row.maximum) == (len(values), values[0], values[-1])
        for name, p in sketches.TAIL_QUANTILES.items():
            assert_near_quantile(row[name], values, p, 0.001)


def test_item_medians(spark, data, sales):
    prices = (
        sales[(sales.item_price != -1) & (sales.item_price <= 300000)]
        .groupby("item_id")
        .item_price
    )
    rows = estimates.approx_item_median_price(spark, data).collect()
    assert len(rows) == prices.ngroups
    for row in rows:
        values = np.sort(prices.get_group(row.item_id))
        assert (row.n, row.price_min, row.price_max) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_near_quantile(row.price_median, values, 0.5, 0.01)


def test_assortment_estimates_for_monthly_cumulative_and_custom_ranges(
    spark, data, sales, out
):
    sales_by_shop = dict(list(sales.groupby("shop_id")))

    def approx_item_count(shop_id, start_block, end_block):
        shop_sales = sales_by_shop[shop_id]
        return pytest.approx(
            shop_sales[
                shop_sales.date_block_num.between(start_block, end_block)
            ].item_id.nunique(),
            rel=0.05,
            abs=2,
        )

    rows = estimates.approx_shop_assortment(spark, data, out.path).collect()
    assert {row[:2]: row.n_rows for row in rows} == sales.groupby(
        ["shop_id", "date_block_num"]
    ).size().to_dict()
    for shop_id, block, _, month_items, items_to_date in rows:
        assert month_items == approx_item_count(shop_id, block, block)
        assert items_to_date == approx_item_count(shop_id, -math.inf, block)
    for shop_id, n_items in sketches.estimate_assortment_between(
        out.table("assortment_sketches").read(), 10, 20
    ).collect():
        assert n_items == approx_item_count(shop_id, 10, 20)


def test_best_sellers(spark, data, sales):
    assert_valid_best_sellers(estimates.approx_best_sellers(spark, data), sales)


def test_finds_heavy_hitter_that_is_rare_in_most_of_the_input(spark):
    rows = [(1, 0, 30.0), (1, 5, None), (1, 5, -9.0)]
    for chunk in range(3):
        rows += [
            (1, 0, 1.0),
            *((1, 1000 * chunk + item, 1.0) for item in range(1, 1000)),
        ]
    sales = create_small_dataframe(
        spark, rows, "shop_id bigint, item_id bigint, item_cnt_day double"
    )
    assert_valid_best_sellers(sketches.find_heavy_hitters(sales), sales.toPandas())
