"""Tests for the linear model against ordinary least squares on the full design matrix."""

import math

import numpy as np
import pytest

from shelfcast.models.linear import fit_linear
from shelfcast.plans import linear, reports_sql
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import run_sql_to_pandas

KEYS = ["date_block_num", "shop_id", "item_id"]
MONTHLY_SCHEMA = "date_block_num int, shop_id bigint, item_id bigint, item_sold double"


class ReferenceOLS:
    """Reference ordinary least squares fit with one design matrix column per term."""

    def __init__(self, monthly, power):
        self.power = power
        self.rows = monthly[monthly.item_sold > -30].sort_values(KEYS)
        self.months = sorted(set(self.rows.date_block_num % 12 + 1))[1:]
        self.terms = [
            "intercept",
            "shop_id",
            "item_id",
            "date_block_num",
            *(f"month{m}" for m in self.months),
        ]
        x = self.rows.item_sold.to_numpy() + 30
        self.y = np.log(x) if power == 0 else (x**power - 1) / power
        pseudoinverse = np.linalg.pinv(self.design(self.rows))
        self.estimates = pseudoinverse @ self.y
        self.residuals = self.y - self.design(self.rows) @ self.estimates
        self.degrees = len(x) - len(self.terms)
        self.variance = self.residuals @ self.residuals / self.degrees
        self.errors = np.sqrt(self.variance * (pseudoinverse**2).sum(axis=1))

    def design(self, df):
        indicators = [df.date_block_num % 12 + 1 == month for month in self.months]
        return np.column_stack(
            [np.ones(len(df)), df.shop_id, df.item_id, df.date_block_num, *indicators]
        )


def two_sided_p_value(t_value, dof):
    t = np.linspace(0, abs(t_value), 200_001)
    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)
    return 1 - 2 * np.trapezoid(norm_constant * (1 + t**2 / dof) ** (-(dof + 1) / 2), t)


def assert_same_coefficients(coefficients, expected):
    actual = coefficients.toPandas().set_index("term")
    assert sorted(actual.index) == sorted(expected.terms)
    actual = actual.loc[expected.terms]
    t_values = expected.estimates / expected.errors
    np.testing.assert_allclose(actual.estimate, expected.estimates, rtol=1e-7)
    np.testing.assert_allclose(actual.std_error, expected.errors, rtol=1e-7)
    np.testing.assert_allclose(actual.t_value, t_values, rtol=1e-7)
    np.testing.assert_allclose(
        actual.p_value,
        [two_sided_p_value(t, expected.degrees) for t in t_values],
        atol=1e-7,
    )
    assert actual.p_value.min() >= 1e-9
    assert set(actual.box_cox_lambda) == {expected.power}


def coefficient_of_variation(monthly, power):
    x = monthly[monthly.item_sold > -30].sort_values(KEYS).item_sold.to_numpy() + 30
    pairs = x[len(x) % 2 :].reshape(-1, 2)
    ratios = pairs.std(axis=1, ddof=1) / pairs.mean(axis=1) ** (1 - power)
    return ratios.std(ddof=1) / ratios.mean()


@pytest.fixture(scope="module")
def expected(sample):
    monthly = run_sql_to_pandas(reports_sql.MONTHLY_PAIR_SALES, sample)
    return ReferenceOLS(
        monthly,
        min(
            np.arange(-100, 201) / 100,
            key=lambda power: coefficient_of_variation(monthly, power),
        ),
    )


def test_box_cox_search_scores_every_lambda(spark, sample, expected):
    actual = linear.box_cox_lambda_search(spark, sample).toPandas()
    np.testing.assert_allclose(
        actual.cv,
        [
            coefficient_of_variation(expected.rows, power)
            for power in actual.box_cox_lambda
        ],
    )
    assert actual[actual.is_best].box_cox_lambda.item() == expected.power


def test_coefficients(spark, sample, out, expected):
    assert_same_coefficients(
        linear.box_cox_linear_model(spark, sample, out.path), expected
    )
    assert out.table("linear_coefficients").read().first().shift == 30
    assert (
        out.table("linear_fit_summary").read().first().df_residual == expected.degrees
    )


def test_fit_summary(spark, sample, expected):
    n, n_terms = len(expected.y), len(expected.terms)
    r_squared = 1 - expected.residuals.var() / expected.y.var()
    assert list(linear.linear_fit_summary(spark, sample).first()) == pytest.approx(
        [
            n,
            expected.degrees,
            *np.quantile(expected.residuals, [0, 0.25, 0.5, 0.75, 1]),
            math.sqrt(expected.variance),
            r_squared,
            1 - (1 - r_squared) * (n - 1) / expected.degrees,
            r_squared / (n_terms - 1) / ((1 - r_squared) / expected.degrees),
        ]
    )


def test_fitted_values_and_chart_data(spark, sample, out, expected):
    actual = (
        linear.linear_fitted_values(spark, sample, out.path)
        .toPandas()
        .sort_values(KEYS, ignore_index=True)
    )
    valid_mask = actual.item_sold > -30
    assert not valid_mask.all()
    assert (
        actual[~valid_mask][["item_sold_transformed", "fitted"]].isna().all(axis=None)
    )
    np.testing.assert_allclose(
        actual[valid_mask].item_sold_transformed, expected.y, atol=1e-12
    )
    np.testing.assert_allclose(
        actual[valid_mask].fitted, expected.y - expected.residuals
    )
    assert out.table("linear_fit_chart").read().toPandas().equals(actual.head(500))


def test_request_forecast(spark, sample, expected):
    requests = run_sql_to_pandas(
        "SELECT *, 34 AS date_block_num FROM forecast_requests ORDER BY request_id",
        sample,
    )
    predicted = expected.design(requests) @ expected.estimates
    actual = (
        linear.linear_request_forecast(spark, sample)
        .toPandas()
        .sort_values("request_id")
    )
    np.testing.assert_allclose(actual.pred_transformed, predicted)
    units = (1 + expected.power * predicted) ** (1 / expected.power) - 30
    np.testing.assert_allclose(actual.item_cnt_month, units.clip(0, 20), atol=1e-9)


def test_fit_omits_missing_months_and_preserves_precision_with_large_ids(spark):
    rng = np.random.default_rng(5)
    rows = [
        (block, shop, item, float(rng.integers(0, 9) + item))
        for block in (2, 5, 14, 17, 22)
        for shop in (1, 4)
        for item in (1, 2, 7)
    ]
    monthly = create_small_dataframe(spark, rows, MONTHLY_SCHEMA)
    model = fit_linear(monthly, power=0)
    assert_same_coefficients(
        model.coefficients(spark), ReferenceOLS(monthly.toPandas(), 0)
    )
    shifted_model = fit_linear(
        monthly.withColumn("item_id", monthly.item_id + 10**9), power=0
    )
    assert shifted_model.estimates["item_id"] == pytest.approx(
        model.estimates["item_id"]
    )


@pytest.mark.parametrize(
    "rows", [[], [(0, 1, 1, 4.0)], [(block, 1, 1, 4.0) for block in range(30)]]
)
def test_degenerate_input_returns_nulls_without_raising(spark, rows):
    monthly = create_small_dataframe(spark, rows, MONTHLY_SCHEMA)
    model = fit_linear(monthly, power=0.3)
    summary = model.summary(monthly).first()
    assert (summary.n, summary.r_squared, summary.f_statistic) == (
        len(rows),
        None,
        None,
    )
    assert all(row.p_value is None for row in model.coefficients(spark).collect())
