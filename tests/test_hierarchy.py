"""Tests for hierarchical forecast reconciliation against textbook definitions."""

import numpy as np
import pytest

from shelfcast.operators.hierarchy import rollup_hierarchy
from shelfcast.plans import hierarchy, preparation_sql, reports_sql, series
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import collect_sorted_rows, run_sql_to_pandas

PAIR_KEYS = ["shop_id", "item_id"]
NODE_KEYS = ["level", *PAIR_KEYS]


@pytest.fixture(scope="module")
def units(sample):
    panel = run_sql_to_pandas(preparation_sql.DENSE_MONTHLY_PANEL, sample)
    return panel.pivot(
        index=PAIR_KEYS, columns="date_block_num", values="units"
    ).sort_index()


@pytest.fixture(scope="module")
def quarter(units):
    return units[[31, 32, 33]]


def build_summing_matrix(pairs):
    shop_ids = pairs.index.get_level_values("shop_id").to_numpy()
    return np.vstack(
        [
            np.ones(len(shop_ids)),
            np.unique(shop_ids)[:, None] == shop_ids,
            np.eye(len(shop_ids)),
        ]
    )


def test_rollup_sums_child_nodes(spark):
    leaves = create_small_dataframe(
        spark,
        [("AAABB"[n - 1], n, n) for n in range(1, 6)],
        "parent string, leaf int, y int",
    )
    nodes = collect_sorted_rows(rollup_hierarchy(leaves, ["parent", "leaf"], ["y"]))
    assert len(nodes) == 8
    assert nodes[:3] == [
        (0, None, None, 15, 2),
        (1, "A", None, 6, 3),
        (1, "B", None, 9, 2),
    ]


def test_node_table_counts_children_across_all_months(spark, sample, out):
    hierarchy.sales_hierarchy_series(spark, sample, out.path)
    nodes = out.table("hierarchy_nodes").read().toPandas().sort_values(NODE_KEYS)
    item_counts = (
        run_sql_to_pandas(reports_sql.ASSORTMENT_BY_SHOP, sample)
        .sort_values("shop_id")
        .total_items_inshop
    )
    assert list(nodes.n_children) == [
        len(item_counts),
        *item_counts,
        *[0] * item_counts.sum(),
    ]


def test_top_down_disaggregates_total_forecast(spark, sample):
    monthly = run_sql_to_pandas(
        f"FROM ({reports_sql.MONTHLY_PAIR_SALES}) WHERE date_block_num BETWEEN 0 AND 33",
        sample,
    )
    weights = monthly.groupby(PAIR_KEYS).item_sold.sum().clip(lower=0)
    shares = build_summing_matrix(weights) @ weights.to_numpy() / weights.sum()
    total_forecast = (
        series.total_sales_forecast(spark, sample).where("y IS NULL").first().yhat
    )

    actual = (
        hierarchy.hierarchy_top_down_forecast(spark, sample)
        .toPandas()
        .sort_values(NODE_KEYS)
    )
    np.testing.assert_allclose(actual.share, shares)
    np.testing.assert_allclose(actual.forecast, shares * total_forecast)


def test_reconciliation_matches_least_squares_projection(spark, sample, quarter):
    summing_matrix = build_summing_matrix(quarter)
    base_forecast = np.median(summing_matrix @ quarter.to_numpy(), axis=1)
    actual = (
        hierarchy.hierarchy_reconciled_forecast(spark, sample)
        .toPandas()
        .sort_values(NODE_KEYS)
    )
    np.testing.assert_array_equal(actual.base_forecast, base_forecast)
    np.testing.assert_allclose(
        actual.forecast,
        summing_matrix
        @ np.linalg.solve(
            summing_matrix.T @ summing_matrix, summing_matrix.T @ base_forecast
        ),
        atol=1e-9,
    )


def test_backtest_evaluates_each_method_and_level_on_holdout_month(
    spark, sample, units
):
    summing_matrix = build_summing_matrix(units)
    train_units = units[[30, 31, 32]].to_numpy()
    base_forecast = np.median(summing_matrix @ train_units, axis=1)
    weights = train_units.sum(axis=1).clip(min=0)
    pair_forecasts = {
        "bottom_up": base_forecast[-len(units) :],
        "top_down": base_forecast[0] * weights / weights.sum(),
        "reconciled": np.linalg.solve(
            summing_matrix.T @ summing_matrix, summing_matrix.T @ base_forecast
        ),
    }
    rows = hierarchy.hierarchy_method_backtest(spark, sample).collect()
    assert len(rows) == 9
    for row in rows:
        errors = np.split(
            summing_matrix @ (units[33].to_numpy() - pair_forecasts[row.method]),
            [1, -len(units)],
        )[row.level]
        assert row[2:] == pytest.approx(
            (len(errors), errors.mean(), np.sqrt(np.mean(errors**2)))
        )


def test_crossed_reconciliation_matches_ten_proportional_fitting_iterations(
    spark, sample, quarter
):
    base_forecast = expected = (quarter.sum(axis=1) / 3).clip(lower=0.01)
    for key in ["item_id", "shop_id"] * 10:
        target = quarter[33].groupby(key).transform("sum").clip(lower=0.01)
        expected = expected * target / expected.groupby(key).transform("sum")
    actual = (
        hierarchy.crossed_forecast_reconciliation(spark, sample)
        .toPandas()
        .sort_values(PAIR_KEYS)
    )
    np.testing.assert_allclose(actual.base_forecast, base_forecast)
    np.testing.assert_allclose(actual.forecast, expected, rtol=1e-10)


@pytest.mark.parametrize(
    "job",
    [hierarchy.hierarchy_top_down_forecast, hierarchy.hierarchy_reconciled_forecast],
)
def test_empty_input_returns_no_nodes(spark, empty, job):
    assert job(spark, empty).collect() == []
