"""Ordinary least squares regression on Box-Cox transformed monthly units.

The input has one row per block and shop-item pair, with its ``item_sold``. Shop, item and block are numeric
predictors, and the calendar month is categorical.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    shiftright,
    sqrt,
    try_divide,
    when,
)

from shelfcast.domain import BLOCK_COL, ITEM_COL, SHOP_ITEM_KEYS, SHOP_COL
from shelfcast.functions.dates import block_to_month
from shelfcast.functions.numeric import box_cox, inverse_box_cox
from shelfcast.functions.statistics import has_multiple_values
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.quantiles import describe, value_counts
from shelfcast.operators.reports import monthly_pair_sales
from shelfcast.sources.workspace import materialize, create_small_dataframe

# Added to monthly units before the transform, so that months with net returns stay positive.
BOX_COX_SHIFT = 30.0

# Bounds of the Box-Cox lambda search grid, in hundredths, and the lambda that preserves the distribution's shape.
FIRST_STEP = -100
LAST_STEP = 200
NEUTRAL_STEP = 100

NUMERIC_TERMS = (SHOP_COL, ITEM_COL, BLOCK_COL)


def _calendar_month() -> Column:
    return block_to_month(col(BLOCK_COL), base=1)


def build_training_data(sales: DataFrame) -> DataFrame:
    """Aggregate report sales to monthly units, materialized because lambda selection and fitting both read them."""
    return materialize(
        monthly_pair_sales(sales).select(BLOCK_COL, *SHOP_ITEM_KEYS, "item_sold"),
        "monthly-units",
    )


def guerrero_scores(
    monthly_df: DataFrame, shift: float = BOX_COX_SHIFT
) -> dict[int, float | None]:
    """Compute Guerrero's criterion for each Box-Cox lambda, in hundredths. Lower means more stable variance.

    The shifted values are grouped into consecutive pairs in block, shop and item order. The criterion is the
    coefficient of variation of sd / mean^(1 - lambda) across the pairs. Identical pairs are pre-aggregated,
    so only distinct pairs are exploded over the lambda grid.
    """
    shifted_df = monthly_df.select(
        BLOCK_COL, *SHOP_ITEM_KEYS, (col("item_sold") + shift).alias("x")
    ).filter(col("x") > 0)
    # Number rows in descending order so that, with an odd row count, the first value is unpaired and dropped.
    numbered_df = add_row_numbers(
        shifted_df, [f"-{key}" for key in (BLOCK_COL, *SHOP_ITEM_KEYS)]
    )
    value_pairs_df = (
        numbered_df.groupBy(shiftright(col("position") - 1, 1))
        .agg(
            F.min("x").alias("low"), F.max("x").alias("high"), count("*").alias("size")
        )
        .filter(col("size") == 2)
        .groupBy("low", "high")
        .count()
        .withColumn("step", explode(sequence(lit(FIRST_STEP), lit(LAST_STEP))))
    )
    low = col("low")
    high = col("high")
    weight = col("count")
    ratio = (high - low) / math.sqrt(2) / F.pow((low + high) / 2, 1 - col("step") / 100)
    n, total = F.sum(weight), F.sum(weight * ratio)
    sum_of_squares = when(
        has_multiple_values(ratio), F.sum(weight * ratio * ratio) - total * total / n
    ).otherwise(0.0)
    sd = sqrt(try_divide(greatest(sum_of_squares, lit(0.0)), n - 1))
    scores = dict(
        value_pairs_df.groupBy("step").agg(try_divide(sd, total / n)).collect()
    )
    return {step: scores.get(step) for step in range(FIRST_STEP, LAST_STEP + 1)}


def select_best_step(scores: dict[int, float | None]) -> int:
    """Return the smallest step with the minimum score, or ``NEUTRAL_STEP`` if no score is defined."""
    candidates = [(score, step) for step, score in scores.items() if score is not None]
    return min(candidates)[1] if candidates else NEUTRAL_STEP


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. ``unit_variances`` are the coefficient variances per unit of residual variance."""

    power: float
    shift: float
    estimates: dict[str, float]
    unit_variances: dict[str, float]
    n: int
    residual_squares: float
    total_squares: float

    @property
    def df_residual(self) -> int:
        """The residual degrees of freedom."""
        return self.n - len(self.estimates)

    @property
    def residual_variance(self) -> float | None:
        """The unbiased estimate of the error variance."""
        return _safe_divide(self.residual_squares, self.df_residual)

    def prediction(self) -> Column:
        """Return the prediction on the transformed scale. Months unseen in training are treated as the baseline."""
        month_effects = lit(
            [self.estimates.get(f"month{month}", 0.0) for month in range(1, 13)]
        )
        month_intercept = element_at(
            month_effects, _calendar_month()
        ) + self.estimates.get("intercept", 0.0)
        return sum(
            (col(term) * self.estimates.get(term, 0.0) for term in NUMERIC_TERMS),
            month_intercept,
        )

    def predict(self, pairs_df: DataFrame, block: int) -> DataFrame:
        """Add ``pred_transformed`` for one block, and ``pred``, its unclipped inverse transform in units."""
        scored_df = pairs_df.withColumn(BLOCK_COL, lit(block)).withColumn(
            "pred_transformed", self.prediction()
        )
        predicted_units = inverse_box_cox(
            col("pred_transformed"), self.power, self.shift
        )
        return scored_df.withColumn("pred", predicted_units).drop(BLOCK_COL)

    def fitted_values(self, monthly_df: DataFrame) -> DataFrame:
        """Add ``item_sold_transformed`` and ``fitted``; both are null on rows that could not be transformed."""
        actual = box_cox(col("item_sold"), self.power, self.shift)
        return monthly_df.withColumns(
            {
                "item_sold_transformed": actual,
                "fitted": when(actual.isNotNull(), self.prediction()),
            }
        )

    def coefficients(self, spark: SparkSession, min_p_value: float = 1e-9) -> DataFrame:
        """Return one row per term with its estimate, classical standard error, t-value and two-sided p-value."""
        rows = []
        for term, estimate in self.estimates.items():
            std_error = t_value = p_value = None
            if self.residual_variance and self.unit_variances[term] > 0:
                std_error = math.sqrt(
                    self.residual_variance * self.unit_variances[term]
                )
                t_value = estimate / std_error
                p_value = max(
                    _two_sided_p_value(spark, t_value, self.df_residual), min_p_value
                )
            rows.append(
                (term, estimate, std_error, t_value, p_value, self.power, self.shift)
            )
        schema = (
            "term string, estimate double, std_error double, t_value double, p_value double, "
            "box_cox_lambda double, shift double"
        )
        return create_small_dataframe(spark, rows, schema)

    def summary(self, monthly_df: DataFrame) -> DataFrame:
        """Return a one-row summary: exact residual quartiles, residual standard error, R-squared and F-statistic."""
        residual = col("item_sold_transformed") - col("fitted")
        residual_stats_df = describe(
            value_counts(self.fitted_values(monthly_df), residual), most_values=self.n
        )
        unexplained_fraction = _safe_divide(self.residual_squares, self.total_squares)
        adj_unexplained_fraction = _safe_divide(
            self.residual_variance, _safe_divide(self.total_squares, self.n - 1)
        )
        explained_variance = _safe_divide(
            self.total_squares - self.residual_squares, len(self.estimates) - 1
        )
        quantile_columns = {
            "min": "minimum",
            "q1": "q1",
            "median": "median",
            "q3": "q3",
            "max": "maximum",
        }
        return residual_stats_df.select(
            "n",
            lit(self.df_residual).cast("bigint").alias("df_residual"),
            *(
                col(source).alias(f"residual_{name}")
                for name, source in quantile_columns.items()
            ),
            sqrt(_double_lit(self.residual_variance)).alias("sigma"),
            (1 - _double_lit(unexplained_fraction)).alias("r_squared"),
            (1 - _double_lit(adj_unexplained_fraction)).alias("adj_r_squared"),
            _double_lit(_safe_divide(explained_variance, self.residual_variance)).alias(
                "f_statistic"
            ),
        )


def fit_linear(
    monthly_df: DataFrame, power: float | None = None, shift: float = BOX_COX_SHIFT
) -> LinearModel:
    """Fit the model, first selecting the Box-Cox lambda unless ``power`` is given.

    A single aggregation computes the means and covariances for each calendar month, which are sufficient
    statistics for least squares. Centred moments avoid precision loss from large IDs.
    """
    if power is None:
        power = select_best_step(guerrero_scores(monthly_df, shift)) / 100
    variables = [*NUMERIC_TERMS, "y"]
    moments = (
        monthly_df.withColumn("y", box_cox(col("item_sold"), power, shift))
        .filter(col("item_sold") + shift > 0)
        .groupBy(_calendar_month().alias("month"))
        .agg(
            count("*").alias("n"),
            array(*map(avg, variables)).alias("means"),
            array(
                *(covar_pop(*sorted(pair)) for pair in product(variables, repeat=2))
            ).alias("covariances"),
        )
        .collect()
    )
    if not moments:
        return LinearModel(power, shift, {}, {}, 0, 0.0, 0.0)
    months, counts, means, covariances = map(
        np.array, zip(*sorted(moments), strict=True)
    )
    within_scatter = (counts @ covariances).reshape(len(variables), -1)
    return LinearModel(
        power, shift, *_solve_least_squares(months, counts, means, within_scatter)
    )


def _solve_least_squares(
    months: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    within_scatter: np.ndarray,
) -> tuple:
    """Estimate slopes from the within-month scatter matrix, then derive each month's intercept from its means."""
    x_means, y_means = means[:, :-1], means[:, -1]
    scale = np.sqrt(np.diag(within_scatter)[:-1])
    # A predictor that is constant within months varies only by rounding error, so its slope is set to zero.
    scale = np.divide(1, scale, out=np.zeros_like(scale), where=scale > 1e-3)
    scale_matrix = np.outer(scale, scale)
    inverse_scatter = (
        np.linalg.pinv(within_scatter[:-1, :-1] * scale_matrix, 1e-12, hermitian=True)
        * scale_matrix
    )
    slopes = inverse_scatter @ within_scatter[:-1, -1]
    intercepts = y_means - x_means @ slopes

    terms = {
        "intercept": (
            intercepts[0],
            1 / counts[0] + x_means[0] @ inverse_scatter @ x_means[0],
        )
    }
    terms |= {
        term: (slopes[i], inverse_scatter[i, i]) for i, term in enumerate(NUMERIC_TERMS)
    }
    for i in range(1, len(months)):
        mean_diff = x_means[i] - x_means[0]
        terms[f"month{months[i]}"] = (
            intercepts[i] - intercepts[0],
            1 / counts[i] + 1 / counts[0] + mean_diff @ inverse_scatter @ mean_diff,
        )

    ss_between = counts @ (y_means - np.average(y_means, weights=counts)) ** 2
    ss_total = within_scatter[-1, -1] + ss_between
    ss_residual = within_scatter[-1, -1] - slopes @ within_scatter[:-1, -1]
    tolerance = max(1e-24 * (counts @ y_means**2), 1e-13 * ss_total)
    return (
        {term: float(estimate) for term, (estimate, _) in terms.items()},
        {term: float(variance) for term, (_, variance) in terms.items()},
        int(counts.sum()),
        float(ss_residual) if ss_residual > tolerance else 0.0,
        float(ss_total) if ss_total > tolerance else 0.0,
    )


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return (
        numerator / denominator
        if numerator is not None and (denominator or 0) > 0
        else None
    )


def _double_lit(value: float | None) -> Column:
    return lit(value).cast("double")


def _two_sided_p_value(
    spark: SparkSession, t_value: float, degrees_of_freedom: int
) -> float:
    """Compute a two-sided p-value using Student's t-distribution from Commons Math, which is bundled with Spark."""
    distribution = spark._jvm.org.apache.commons.math3.distribution.TDistribution(
        float(degrees_of_freedom)
    )
    return 2 * distribution.cumulativeProbability(-abs(t_value))
