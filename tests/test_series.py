"""Test the additive model on synthetic series and check the output of the time series jobs."""

from datetime import date

import numpy as np
import pytest

from shelfcast.models import additive_fit
from shelfcast.models.additive_fit import fit_batch
from shelfcast.plans import reports_sql, series
from tests.support import make_dataset, make_sale, run_sql_to_pandas

MONTHS = np.arange(35)
SEASONAL_COMPONENT = 10 * np.sin(2 * np.pi * MONTHS / 12)
PIECEWISE_TREND = 100 + 6 * MONTHS - 10 * np.maximum(MONTHS - 15, 0)


def fit_single_series(values):
    return {
        name: rows[0]
        for name, rows in fit_batch(np.array([values], dtype=float), 1).items()
    }


def sum_units_by_block(monthly_sales, first_block=None):
    totals = monthly_sales.groupby("date_block_num").item_sold.sum()
    return totals.reindex(
        range(totals.index.min() if first_block is None else first_block, 34),
        fill_value=0,
    ).to_numpy()


@pytest.fixture(scope="module")
def monthly(sample):
    return run_sql_to_pandas(
        f"FROM ({reports_sql.MONTHLY_PAIR_SALES}) WHERE date_block_num BETWEEN 0 AND 33",
        sample,
    )


def test_recovers_known_trend_and_seasonality():
    fit = fit_single_series((100 + 2 * MONTHS + SEASONAL_COMPONENT)[:34])
    np.testing.assert_allclose(fit["trend"], 100 + 2 * MONTHS)
    np.testing.assert_allclose(fit["yearly"], SEASONAL_COMPONENT, atol=1e-9)
    assert not fit["bend"].any()


def test_detects_changepoint_in_noisy_series():
    fit = fit_single_series(
        (
            PIECEWISE_TREND
            + SEASONAL_COMPONENT
            + np.random.default_rng(1).normal(0, 2, 35)
        )[:34]
    )
    assert fit["bend"][13:18].sum() == pytest.approx(-10, abs=1)
    assert fit["trend"][-1] + fit["yearly"][-1] == pytest.approx(
        PIECEWISE_TREND[-1] + SEASONAL_COMPONENT[-1], abs=5
    )
    np.testing.assert_allclose(np.diff(fit["trend"], 2), fit["bend"][1:-1], atol=1e-9)


def test_forecast_for_long_closed_shop_is_near_zero(monkeypatch):
    y = np.random.default_rng(5).poisson(2000, (20, 24)) * (MONTHS[:24] < 10.0)
    mae = np.abs(fit_batch(y, 1)["trend"][:, -1]).mean()
    monkeypatch.setattr(additive_fit, "BREAK_ERROR_RATIO", np.inf)
    assert mae < 100 < np.abs(fit_batch(y, 1)["trend"][:, -1]).mean()


def test_small_level_shift_is_not_a_structural_break(monkeypatch):
    low_volume_series = 2.0 * (MONTHS[:24] < 10)
    trend = fit_single_series(low_volume_series)["trend"]
    monkeypatch.setattr(additive_fit, "BREAK_ERROR_RATIO", np.inf)
    np.testing.assert_array_equal(trend, fit_single_series(low_volume_series)["trend"])


def test_shrinkage_reduces_spurious_seasonality(monkeypatch):
    y = 100 + np.random.default_rng(3).normal(0, 10, (500, 30))
    shrunk_seasonality = fit_batch(y, 1)["yearly"]
    monkeypatch.setattr(additive_fit, "_shrink", lambda weights, *_: weights)
    assert shrunk_seasonality.std() < 0.7 * fit_batch(y, 1)["yearly"].std()


def test_lasso_solution_satisfies_kkt_conditions():
    rng = np.random.default_rng(4)
    hinges = np.maximum(MONTHS[:, None] - np.arange(1, 26), 0) / 34
    gram = hinges.T @ hinges
    xty = rng.normal(size=(50, 35)) @ hinges
    penalty = rng.uniform(0.01, 1, (50, 1))
    coefs = additive_fit._solve_lasso(gram, xty, penalty, 1e-8)
    subgradients = (xty - coefs @ gram) / penalty
    assert np.abs(subgradients).max() < 1 + 1e-4
    np.testing.assert_allclose(
        subgradients[coefs != 0], np.sign(coefs[coefs != 0]), atol=1e-4
    )


@pytest.mark.parametrize(
    ("values", "forecast"),
    [([], 0), ([7], 7), ([1, 4], 2.5), ([3] * 34, 3), ([0] * 30, 0)],
)
def test_short_and_constant_series_forecast_their_mean(values, forecast):
    fit = fit_single_series(values)
    assert set(fit["trend"]) == {forecast}
    assert not fit["yearly"].any()


@pytest.mark.parametrize("n", [3, 4, 5, 8, 24, 25, 34, 60])
def test_fit_is_batch_independent_and_no_worse_than_linear_fit(n):
    rng = np.random.default_rng(n)
    y = np.vstack([rng.poisson(0.3, (40, n)), rng.normal(0, 5, (40, n)).cumsum(axis=1)])
    y = np.vstack(
        [y, rng.poisson(900, (20, n)) * (np.arange(n) < rng.integers(1, n, (20, 1)))]
    )
    fit = fit_batch(y, 1)
    trend_design = np.column_stack([np.ones(n), np.arange(n)])
    linear_residuals = y - y @ trend_design @ np.linalg.pinv(trend_design)
    residuals = y - (fit["trend"] + fit["yearly"])[:, :n]

    assert (
        (residuals**2).sum(axis=1) <= (linear_residuals**2).sum(axis=1) + 1e-9
    ).all()
    assert not fit["bend"][:, int(0.8 * n) :].any()
    assert np.count_nonzero(fit["bend"], axis=1).max() <= additive_fit.MAX_BENDS
    assert fit["yearly"].any() == (n > 24)
    for row in (0, 79, 99):
        assert all(
            np.array_equal(values, fit[name][row])
            for name, values in fit_single_series(y[row]).items()
        )


def test_prediction_interval_covers_about_80_percent_of_held_out_months():
    y = (
        100
        + MONTHS
        + SEASONAL_COMPONENT
        + np.random.default_rng(2).normal(0, 12, (2000, 35))
    )
    fit = fit_batch(y[:, :34], 1)
    abs_errors = np.abs(y[:, 34] - fit["trend"][:, 34] - fit["yearly"][:, 34])
    assert np.mean(abs_errors <= fit["margin"][:, 34]) == pytest.approx(0.8, abs=0.04)


def assert_forecast_matches_fit(forecast_pdf, values):
    forecast_pdf = forecast_pdf.sort_values("ds")
    fit = fit_single_series(values)
    assert forecast_pdf.ds.iloc[-1] == date(2015, 11, 1)
    np.testing.assert_array_equal(forecast_pdf.y, [*values, np.nan])
    np.testing.assert_allclose(forecast_pdf.trend, fit["trend"])
    np.testing.assert_allclose(forecast_pdf.yhat, fit["trend"] + fit["yearly"])
    np.testing.assert_allclose(
        forecast_pdf.yhat_upper - forecast_pdf.yhat_lower, 2 * fit["margin"], atol=1e-9
    )


def test_total_forecast(spark, sample, monthly):
    assert_forecast_matches_fit(
        series.total_sales_forecast(spark, sample).toPandas(),
        sum_units_by_block(monthly, 0),
    )


def test_total_forecast_is_zero_for_empty_sales(spark, empty):
    assert_forecast_matches_fit(
        series.total_sales_forecast(spark, empty).toPandas(), np.zeros(34)
    )


def test_each_shop_is_fitted_independently_from_its_first_month(spark, sample, monthly):
    forecast_pdf = series.shop_series_forecast(spark, sample).toPandas()
    assert set(forecast_pdf.shop_id) == set(monthly.shop_id)
    for shop_id, shop_pdf in forecast_pdf.groupby("shop_id"):
        assert_forecast_matches_fit(
            shop_pdf, sum_units_by_block(monthly[monthly.shop_id == shop_id])
        )


def test_backtest_forecasts_each_month_from_prior_months(spark, sample, monthly):
    shop_histories = [
        sum_units_by_block(shop_pdf) for _, shop_pdf in monthly.groupby("shop_id")
    ]
    rows = (
        series.shop_forecast_backtest(spark, sample).orderBy("target_month").collect()
    )
    assert [row.target_month for row in rows] == list(range(22, 34))
    for row in rows:
        holdout_index = row.target_month - 34
        eligible_histories = [
            values for values in shop_histories if len(values) > -holdout_index
        ]
        fits = [
            fit_single_series(values[:holdout_index]) for values in eligible_histories
        ]
        actual, previous = (
            np.array([values[holdout_index - lag] for values in eligible_histories])
            for lag in (0, 1)
        )
        errors = actual - [fit["trend"][-1] + fit["yearly"][-1] for fit in fits]
        covered = np.abs(errors) <= [fit["margin"][-1] for fit in fits]
        rmse, naive_rmse = (
            np.sqrt(np.mean(method_errors**2))
            for method_errors in (errors, actual - previous)
        )
        assert row[1:] == pytest.approx(
            (len(eligible_histories), errors.mean(), rmse, naive_rmse, covered.mean())
        )


def test_forecasts_every_requested_pair_and_writes_sums(spark, sample, monthly, out):
    forecast_pdf = series.pair_series_forecast(spark, sample, out.path).toPandas()
    histories = {
        pair: sum_units_by_block(pair_pdf)
        for pair, pair_pdf in monthly.groupby(["shop_id", "item_id"])
    }
    assert len(forecast_pdf) == len(
        run_sql_to_pandas(
            "SELECT DISTINCT shop_id, item_id FROM forecast_requests", sample
        )
    )
    assert not forecast_pdf.isna().any(axis=None)
    for row in forecast_pdf.itertuples():
        values = histories.get((row.shop_id, row.item_id), [])
        fit = fit_single_series(values)
        yhat = fit["trend"][-1] + fit["yearly"][-1]
        assert (row.n_months, row.history_mean) == (
            len(values),
            pytest.approx(sum(values) / max(len(values), 1)),
        )
        assert (row.yhat, row.item_cnt_month) == (yhat, min(max(yhat, 0), 20))
        assert row.yhat_lower <= row.yhat <= row.yhat_upper

    sums_pdf = (
        out.table("pair_forecast_sums")
        .read()
        .toPandas()
        .sort_values(["level", "shop_id"])
    )
    np.testing.assert_allclose(
        sums_pdf.yhat,
        [forecast_pdf.yhat.sum(), *forecast_pdf.groupby("shop_id").yhat.sum()],
    )


def test_trend_changes_report_month_of_known_changepoint(spark, tmp_path):
    price_outliers = [make_sale(0, 1, 1, 1.0, 1.0), make_sale(0, 1, 1, 9.0, 1.0)]
    piecewise_sales = [
        make_sale(block, 1, 1, 5.0, float(PIECEWISE_TREND[block]))
        for block in range(34)
    ]
    linear_sales = [make_sale(block, 2, 1, 5.0, 50.0 + block) for block in range(4, 34)]
    data_dir = make_dataset(
        tmp_path,
        daily_sales=price_outliers + piecewise_sales + linear_sales,
        item_catalog=[(1, "kite", 0)],
    )
    (change,) = series.shop_trend_changes(spark, data_dir).collect()
    assert (change.shop_id, change.ds) == (1, date(2014, 4, 1))
    assert (
        change.slope_before,
        change.slope_after,
        change.slope_change,
    ) == pytest.approx((6, -4, -10), abs=0.01)


def test_seasonal_decomposition_matches_least_squares_fit(spark, sample, monthly):
    categories_pdf = run_sql_to_pandas(
        "SELECT item_id, coalesce(item_category_id, -1) AS category FROM item_catalog",
        sample,
    )
    history_pdf = monthly.merge(categories_pdf)
    result_pdf = (
        series.category_seasonal_decomposition(spark, sample)
        .fillna(-1, ["item_category_id"])
        .toPandas()
    )
    assert set(result_pdf.item_category_id) == set(history_pdf.category)

    trend_design = np.column_stack([np.ones(35), MONTHS])
    seasonal_design = np.column_stack(
        [(MONTHS % 12 == month) * 1.0 - (MONTHS % 12 == 11) for month in range(11)]
    )
    for category, group_pdf in result_pdf.sort_values("date_block_num").groupby(
        "item_category_id"
    ):
        y = sum_units_by_block(history_pdf[history_pdf.category == category], 0)
        coefs = np.linalg.lstsq(np.hstack([trend_design, seasonal_design])[:34], y)[0]
        np.testing.assert_array_equal(group_pdf.y, [*y, np.nan])
        np.testing.assert_allclose(group_pdf.trend, trend_design @ coefs[:2], atol=1e-9)
        np.testing.assert_allclose(
            group_pdf.seasonal, seasonal_design @ coefs[2:], atol=1e-9
        )
        np.testing.assert_allclose(group_pdf.yhat, group_pdf.trend + group_pdf.seasonal)
