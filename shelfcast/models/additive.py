"""Additive forecasting (piecewise-linear trend plus yearly seasonality) for any number of monthly series.

Each series is one row with a packed history of ``y``. Spark distributes the rows across the cluster, and
each task buffers several Arrow batches and fits all series of equal length together.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    get,
    lit,
    size,
    try_divide,
)

from shelfcast.domain import BLOCK_COL, LAST_BLOCK, MONTHLY_UNITS_COL, TARGET_MONTH_COL
from shelfcast.functions.history import (
    MONTHS_COL,
    array_sum,
    dense_values,
    first_active_block,
    month_value,
)
from shelfcast.functions.numeric import as_forecast, null_to_zero
from shelfcast.models import additive_fit
from shelfcast.operators.features import explode_target_months
from shelfcast.operators.series import make_future_frame

# Pickle the fitting module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(additive_fit)

FORECAST_COLUMNS = ["trend", "yearly", "yhat", "yhat_lower", "yhat_upper"]

# Buffer batches: a solver iteration costs nearly as much for a few series as for a thousand, and a single
# Arrow batch has few series of each length.
_MONTHS_PER_FIT = 500_000


def _fit_components(values: Column, horizon: int, with_history: bool) -> Column:
    """Fit each series and return a struct of component arrays over the horizon and, optionally, the history."""
    component_names = additive_fit.COMPONENTS

    def fit_series(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        observed = series.flatten().to_numpy()
        input_offsets = np.cumsum(lengths) - lengths
        output_lengths = lengths * with_history + horizon
        output_offsets = np.concatenate([[0], np.cumsum(output_lengths)])
        flat_components = {
            name: np.empty(output_offsets[-1]) for name in component_names
        }
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            output_length = output_lengths[rows[0]]
            components = additive_fit.fit_batch(
                observed[input_offsets[rows, None] + np.arange(length)], horizon
            )
            for name in component_names:
                flat_components[name][
                    output_offsets[rows, None] + np.arange(output_length)
                ] = components[name][:, -output_length:]
        arrays = [
            pa.ListArray.from_arrays(
                pa.array(output_offsets, pa.int32()), flat_components[name]
            )
            for name in component_names
        ]
        return pa.StructArray.from_arrays(arrays, component_names)

    @arrow_udf(
        f"struct<{', '.join(f'{name}: array<double>' for name in component_names)}>"
    )
    def fit_buffered_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        buffer, n_months = [], 0
        for batch in batches:
            buffer.append(batch)
            n_months += len(batch.flatten()) + len(batch) * horizon
            if n_months >= _MONTHS_PER_FIT:
                yield fit_series(pa.concat_arrays(buffer))
                buffer, n_months = [], 0
        if buffer:
            yield fit_series(pa.concat_arrays(buffer))

    return fit_buffered_batches(values)


def _forecast_columns(index: Column | int) -> dict[str, Column]:
    trend, yearly, margin = (
        get(f"fit.{name}", index) for name in ("trend", "yearly", "margin")
    )
    yhat = trend + yearly
    return dict(
        zip(
            FORECAST_COLUMNS,
            (trend, yearly, yhat, yhat - margin, yhat + margin),
            strict=True,
        )
    )


def _build_fitted_frame(
    histories: DataFrame, first_block: Column | int, last_block: int, horizon: int
) -> DataFrame:
    """Return the ``make_future_frame`` output with each series' ``fit`` and each row's ``index`` into its arrays."""
    fitted_df = histories.withColumns(
        {
            "start_block": lit(first_block),
            "fit": _fit_components(
                dense_values("y", first_block, last_block), horizon, with_history=True
            ),
        }
    )
    return make_future_frame(fitted_df, first_block, last_block, horizon).withColumn(
        "index", col(BLOCK_COL) - col("start_block")
    )


def _series_key_columns(histories: DataFrame) -> list[str]:
    return [name for name in histories.columns if name != MONTHS_COL]


def forecast_series(
    histories: DataFrame,
    first_block: Column | int,
    last_block: int = LAST_BLOCK,
    horizon: int = 1,
) -> DataFrame:
    """Fit each series from ``first_block`` to ``last_block`` and return its history and forecast, one row per month."""
    forecast_df = _build_fitted_frame(
        histories, first_block, last_block, horizon
    ).withColumns(_forecast_columns(col("index")))
    return forecast_df.select(
        *_series_key_columns(histories), "ds", "y", *FORECAST_COLUMNS
    )


def forecast_next_month(
    histories: DataFrame, last_block: int = LAST_BLOCK
) -> DataFrame:
    """Fit each series from its first active block to ``last_block`` and return one row for the next month.

    The forecast for a series with no history is 0.
    """
    values = col("values")
    fitted_df = histories.withColumn(
        "values", coalesce(dense_values("y", first_active_block(), last_block), array())
    )
    fitted_df = fitted_df.withColumn(
        "fit", _fit_components(values, horizon=1, with_history=False)
    )
    return fitted_df.withColumns(_forecast_columns(0)).select(
        *_series_key_columns(histories),
        size(values).alias("n_months"),
        null_to_zero(try_divide(array_sum(values), size(values))).alias("history_mean"),
        *FORECAST_COLUMNS,
        as_forecast(col("yhat")).alias(MONTHLY_UNITS_COL),
    )


def backtest(histories: DataFrame, target_months: Sequence[int]) -> DataFrame:
    """Return the actual ``y`` and a forecast fitted only on earlier months, per series and target month.

    ``last_month`` is the naive forecast. A series that starts in or after a target month has no row for it.
    """
    target_month = col(TARGET_MONTH_COL)
    eligible_df = explode_target_months(histories, target_months).filter(
        first_active_block() < target_month
    )
    fitted_df = eligible_df.withColumn(
        "fit",
        _fit_components(
            dense_values("y", first_active_block(), target_month - 1),
            1,
            with_history=False,
        ),
    )
    return fitted_df.withColumns(_forecast_columns(0)).select(
        *_series_key_columns(histories),
        TARGET_MONTH_COL,
        month_value("y", target_month).alias("y"),
        month_value("y", target_month - 1).alias("last_month"),
        *FORECAST_COLUMNS,
    )


def find_trend_changepoints(
    histories: DataFrame, last_block: int = LAST_BLOCK
) -> DataFrame:
    """Return the changepoints of each series' fitted trend, with the trend level and the slopes before and after.

    Slopes are in units per month.
    """
    index = col("index")
    previous_trend, current_trend, next_trend = (
        get("fit.trend", index + offset) for offset in (-1, 0, 1)
    )
    slope_change = get("fit.bend", index)
    return (
        _build_fitted_frame(histories, first_active_block(), last_block, horizon=1)
        .filter(slope_change != 0)
        .select(
            *_series_key_columns(histories),
            BLOCK_COL,
            "ds",
            current_trend.alias("trend"),
            (current_trend - previous_trend).alias("slope_before"),
            (next_trend - current_trend).alias("slope_after"),
            slope_change.alias("slope_change"),
        )
    )
