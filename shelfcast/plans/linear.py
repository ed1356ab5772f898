"""Jobs for the linear model of Box-Cox transformed monthly units, fitted on the same rows as the sales reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.domain import (
    BLOCK_COL,
    FORECAST_BLOCK,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    REQUEST_COL,
)
from shelfcast.functions.numeric import as_forecast
from shelfcast.models.linear import (
    select_best_step,
    fit_linear,
    guerrero_scores,
    build_training_data,
)
from shelfcast.operators.ordering import get_first_n_rows
from shelfcast.operators.reports import monthly_pair_sales
from shelfcast.plans.inputs import read_report_sales
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.workspace import create_small_dataframe

CHART_ROWS = 500


def box_cox_lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each Box-Cox lambda from -1 to 2 on variance stabilization (Guerrero's method) and flag the best."""
    cv_by_step = guerrero_scores(
        monthly_pair_sales(
            read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
        )
    )
    best_step = select_best_step(cv_by_step)
    rows = [
        (step, step / 100, cv, step == best_step) for step, cv in cv_by_step.items()
    ]
    return create_small_dataframe(
        spark, rows, "step int, box_cox_lambda double, cv double, is_best boolean"
    )


def box_cox_linear_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the linear model from the daily sales and return its coefficient table.

    Writes ``linear_coefficients``, which includes the Box-Cox lambda and shift, and ``linear_fit_summary``.
    """
    training_data = build_training_data(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
    )
    model = fit_linear(training_data)
    saved_outputs = OutputFolder(spark, output_dir).save_all(
        linear_coefficients=model.coefficients(spark),
        linear_fit_summary=lambda: model.summary(training_data),
    )
    return saved_outputs["linear_coefficients"].drop("shift")


def linear_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's goodness of fit: residual quartiles, standard error, R-squared and F-statistic."""
    training_data = build_training_data(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
    )
    return fit_linear(training_data).summary(training_data)


def linear_fitted_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all transformed monthly units with their fitted values, and write the first 500 rows for a chart."""
    training_data = build_training_data(
        read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
    )
    fitted = fit_linear(training_data).fitted_values(training_data)
    OutputFolder(spark, output_dir).save(
        "linear_fit_chart",
        get_first_n_rows(fitted, [BLOCK_COL, *SHOP_ITEM_KEYS], CHART_ROWS),
    )
    return fitted


def linear_request_forecast(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Forecast every request with the linear model, on the transformed scale and as clipped units."""
    model = fit_linear(
        build_training_data(
            read_report_sales(spark, data_dir, [*SHOP_ITEM_KEYS, BLOCK_COL])
        )
    )
    predictions = model.predict(RetailData(spark, data_dir).requests, target_month)
    return predictions.select(
        REQUEST_COL,
        "pred_transformed",
        as_forecast(col("pred")).alias(MONTHLY_UNITS_COL),
    )
