"""Tests for column expressions and row-level cleaning against hand-computed values."""

import math
import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions import dates, history, numeric
from shelfcast.functions.statistics import pearson_corr, r_squared, rmse, sample_stddev
from shelfcast.operators import cleaning, columns
from shelfcast.session import temporary_settings
from shelfcast.sources.workspace import create_small_dataframe
from tests.odd_rows import DATES
from tests.support import collect_sorted_rows


def evaluate_expression(spark, expression, values, data_type="double"):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(col("x"))).collect()]


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parses_only_valid_day_first_dates(spark, policy):
    with temporary_settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        parsed = dict(
            zip(
                DATES,
                evaluate_expression(spark, dates.parse_day, DATES, "string"),
                strict=True,
            )
        )
    assert {text: day for text, day in parsed.items() if day} == {
        "5.1.2013": date(2013, 1, 5),
        " 05.01.2013  ": date(2013, 1, 5),
        "29.02.2012": date(2012, 2, 29),
        "05.10.1582": date(1582, 10, 5),
    }


def test_block_and_date_conversions_round_trip(spark):
    blocks = [-1, 0, 34]
    assert evaluate_expression(spark, dates.block_start, blocks, "int") == [
        date(2012, 12, 1),
        date(2013, 1, 1),
        date(2015, 11, 1),
    ]
    assert (
        evaluate_expression(
            spark, lambda x: dates.date_to_block(dates.block_start(x)), blocks, "int"
        )
        == blocks
    )
    assert evaluate_expression(
        spark, lambda x: dates.block_to_month(x, base=1), blocks, "int"
    ) == [12, 1, 11]


def test_clips_labels_to_upper_bound_and_forecasts_to_both_bounds(spark):
    values = [-3.0, 5.0, 25.0, None]
    assert evaluate_expression(spark, numeric.as_label, values) == [-3, 5, 20, None]
    assert evaluate_expression(spark, numeric.as_forecast, values) == [0, 5, 20, None]


@pytest.mark.parametrize(
    ("power", "expected"), [(0.5, 10), (0, math.log(36)), (-1, 35 / 36)]
)
def test_box_cox_and_its_inverse(spark, power, expected):
    assert evaluate_expression(
        spark, lambda x: numeric.box_cox(x, power, 30), [6.0, -30.0]
    ) == [pytest.approx(expected), None]
    assert evaluate_expression(
        spark, lambda x: numeric.inverse_box_cox(x, power, 30), [float(expected)]
    ) == [pytest.approx(6)]


def test_inverse_box_cox_returns_null_outside_domain(spark):
    assert evaluate_expression(
        spark, lambda x: numeric.inverse_box_cox(x, -1), [1.0, 2.0]
    ) == [None, None]


def test_zero_padded_statistics_match_explicit_padding(spark):
    rng = random.Random(1)
    cases = [
        (sorted(float(rng.randint(-4, 4)) for _ in range(size)), length)
        for length in range(1, 9)
        for size in range(length + 1)
        for _ in range(5)
    ]
    values, length = col("values"), col("length")
    actual = create_small_dataframe(
        spark, cases, "values array<double>, length int"
    ).select(
        history.zero_padded_nth(values, length, 0),
        history.zero_padded_median(values, length),
        history.zero_padded_nth(values, length, length - 1),
    )
    padded_arrays = [observed + [0] * (n - len(observed)) for observed, n in cases]
    assert list(map(tuple, actual.collect())) == [
        (min(padded), statistics.median(padded), max(padded))
        for padded in padded_arrays
    ]


def test_r_squared_uses_sample_variance(spark):
    predictions = create_small_dataframe(
        spark, [(0, 1), (2, 2), (4, 3), (6, 8)], "label int, pred int"
    )
    error = col("label") - col("pred")
    assert predictions.agg(
        rmse(error), r_squared(error, col("label"))
    ).first() == pytest.approx((1.5**0.5, 0.775))


def test_constant_column_has_zero_stddev_and_null_correlation(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("flat", lit(0.1))
    assert tuple(
        df.agg(sample_stddev(col("flat")), pearson_corr(col("flat"), col("id"))).first()
    ) == (0, None)


@pytest.mark.parametrize(
    ("clean", "prices", "kept"),
    [
        (cleaning.drop_extremes, [1.0, 1.0, 5.0, 9.0, None], [5]),
        (cleaning.drop_extremes, [1.0, 2.0], []),
        (
            cleaning.drop_price_outliers,
            [-2.0, -1.0, 300000.0, 300001.0, None],
            [-2, 300000, None],
        ),
    ],
)
def test_price_filters(spark, clean, prices, kept):
    sales = create_small_dataframe(
        spark, [(price,) for price in prices], "item_price double"
    )
    assert collect_sorted_rows(clean(sales)) == [(price,) for price in kept]


def test_column_rules_apply_in_order():
    names = ["a1", "b", "a2", "a3"]
    assert columns.select_column_names(names, ["a3", "b", "a*", "-a2", "-absent"]) == [
        "a3",
        "b",
        "a1",
    ]
    with pytest.raises(ValueError, match="absent"):
        columns.select_column_names(names, ["absent"])


def test_projection_and_null_fill_support_dotted_column_names(spark):
    df = create_small_dataframe(
        spark, [(1, None, None)], "id int, `last.week` double, other double"
    )
    result = columns.project(
        columns.fill_by_prefix(df, ["last"]), ["*", "-id"], {"other": "kept"}
    )
    assert result.first().asDict() == {"last.week": 0, "kept": None}
