"""Table profiling: column metadata, summary statistics, factor levels, correlations and distributions."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import combinations_with_replacement, product
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    ceil,
    col,
    count,
    count_distinct,
    exp,
    explode,
    floor,
    get,
    greatest,
    inline,
    isnan,
    kurtosis,
    least,
    length,
    lit,
    posexplode,
    row_number,
    sequence,
    skewness,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from shelfcast.domain import BLOCK_COL, CATEGORY_COL, ITEM_COL, SHOP_ITEM_KEYS, SHOP_COL
from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.statistics import row_count, sample_stddev, has_multiple_values
from shelfcast.functions.text import quote_name
from shelfcast.operators.cleaning import drop_extremes
from shelfcast.operators.quantiles import describe, value_counts
from shelfcast.session import run_concurrently
from shelfcast.sources.workspace import (
    materialize,
    create_small_dataframe,
    ship_library,
)

DENSITY_POINTS = 512
MIN_DENSITY = 1e-15

# Beyond this many bandwidths a Gaussian kernel is below 1e-42, too small to affect a reported density.
_KERNEL_CUTOFF = 14

_MOMENTS = ["min_a", "max_a", "mean_a", "aa", "min_b", "max_b", "mean_b", "bb", "ab"]


def explode_records(records: Sequence[Mapping[str, Column | str | int]]) -> Column:
    """Explode records with the same schema into rows, so that a single aggregation can cover many columns."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))


def _describe_columns(df: DataFrame) -> list[tuple[Column, dict]]:
    return [
        (
            col(quote_name(name)),
            {"column_name": name, "position": position, "data_type": data_type},
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]


def profile_table(df: DataFrame) -> DataFrame:
    """Return each column's position, type, row count, null count, exact distinct count and total string length."""
    records = []
    for column, record in _describe_columns(df):
        is_string = record["data_type"] == "string"
        metrics = {
            "row_count": count("*"),
            "null_count": count("*") - count(column),
            "distinct_count": count_distinct(column),
            "text_length": (
                null_to_zero(F.sum(length(column)))
                if is_string
                else lit(None).cast("bigint")
            ),
        }
        records.append(record | metrics)
    return df.agg(explode_records(records))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``profile_table`` results of several tables, labeled by ``table_name``."""
    profiles = [
        profile_table(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def _is_missing(name: str, data_type: str) -> Column:
    column = col(quote_name(name))
    return column.isNull() | isnan(column) if data_type == "double" else column.isNull()


def aggregate_missing_patterns(df: DataFrame, key: str) -> DataFrame:
    """Aggregate to one row per key and missing-value pattern, weighted by ``n_rows``, for ``count_missing_cells``."""
    non_key_dtypes = [(name, data_type) for name, data_type in df.dtypes if name != key]
    sample_values = [F.max(name).alias(name) for name, _ in non_key_dtypes]
    patterns = df.groupBy(key, *(_is_missing(*column) for column in non_key_dtypes))
    return patterns.agg(*sample_values, count("*").alias("n_rows")).select(
        *df.columns, "n_rows"
    )


def count_missing_cells(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each column's position, type, row count and missing (null or NaN) count, plus the table total."""
    row_weight = col(weight) if weight else lit(1)
    records = []
    for _, record in _describe_columns(df.drop(weight) if weight else df):
        missing = when(
            _is_missing(record["column_name"], record["data_type"]), row_weight
        )
        records.append(
            record
            | {
                "n_rows": null_to_zero(F.sum(row_weight)),
                "n_missing": null_to_zero(F.sum(missing)),
            }
        )
    total_missing = reduce(add, (record["n_missing"] for record in records))
    return df.agg(explode_records(records), total_missing.alias("total_missing"))


def count_column_values(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``value_counts`` for several numeric columns in one pass, optionally grouped by ``keys``.

    Dates are converted to days since the Unix epoch.
    """
    dtypes = dict(df.dtypes)
    numeric_cols = [
        (unix_date(name) if dtypes[name] == "date" else col(name)).cast("double")
        for name in columns
    ]
    unpivoted = df.select("*", posexplode(array(*numeric_cols)).alias("slot", "cell"))
    return value_counts(unpivoted, "cell", [*keys, "slot"], weight).select(
        *keys, get(lit(list(columns)), "slot").alias("column_name"), "value", "weight"
    )


def summarize_value_counts(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, min, max, exact quartiles and mean from ``count_column_values`` output."""
    summary = describe(materialize(counts, "value-counts"), ["column_name"])
    names_df = create_small_dataframe(
        counts.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(summary, "column_name", "left").select(
        "column_name",
        null_to_zero("n").alias("n"),
        "minimum",
        "q1",
        "median",
        "mean",
        "q3",
        "maximum",
    )


def column_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, exact quartiles and mean of numeric and date columns, ignoring nulls."""
    return summarize_value_counts(count_column_values(df, columns), columns)


def count_factor_levels(
    df: DataFrame, factors: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per level of low-cardinality columns, assigning 1-based codes in each column's natural order.

    Nulls are counted under the level ``NA``, which has no code.
    """
    dtypes = dict(df.dtypes)
    records = [
        {
            "factor": name,
            "level": col(name).cast("string"),
            "number": (lit(None) if dtypes[name] == "string" else col(name)).cast(
                "double"
            ),
        }
        for name in factors
    ]
    combinations = (
        df.groupBy(*factors)
        .agg(row_count(weight).alias("n_rows"))
        .select("n_rows", explode_records(records))
    )
    counts = combinations.groupBy("factor", "level", "number").agg(
        F.sum("n_rows").alias("n_rows")
    )
    window = Window.partitionBy("factor").orderBy(
        asc_nulls_last("number"), asc_nulls_last("level")
    )
    level_code = when(col("level").isNotNull(), row_number().over(window))
    return counts.select(
        "factor", "level", level_code.alias("level_code"), "n_rows"
    ).fillna("NA", ["level"])


def entity_counts(sales: DataFrame) -> DataFrame:
    """Return exact counts of rows, shops, items, categories, pairs and pair-months from ``prepare_report_sales``."""
    pairs = sales.groupBy(*SHOP_ITEM_KEYS, CATEGORY_COL).agg(
        F.sum("n_rows").alias("n_rows"), count_distinct(BLOCK_COL).alias("n_months")
    )
    return pairs.agg(
        null_to_zero(F.sum("n_rows")).alias("n_rows"),
        count_distinct(SHOP_COL).alias("n_shops"),
        count_distinct(ITEM_COL).alias("n_items"),
        count_distinct(CATEGORY_COL).alias("n_categories"),
        count("*").alias("n_pairs"),
        null_to_zero(F.sum("n_months")).alias("n_pair_months"),
    )


def _compute_batch_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the ``_MOMENTS`` of each batch and column pair, over the rows where both columns are non-null."""

    def center_and_summarize(values: np.ndarray) -> tuple[np.ndarray, list[float]]:
        deviations = values - (mean := values.mean())
        return deviations, [
            np.fmin.reduce(values),
            values.max(),
            mean,
            (deviations * deviations).sum(),
        ]

    for batch in batches:
        values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        valid_masks = [
            column.is_valid().to_numpy(zero_copy_only=False) for column in batch.columns
        ]
        rows = []
        for i, j in combinations_with_replacement(range(len(values)), 2):
            if (mask := valid_masks[i] & valid_masks[j]).any():
                (a, stats_a), (b, stats_b) = center_and_summarize(
                    values[i][mask]
                ), center_and_summarize(values[j][mask])
                rows.append([i, j, len(a), *stats_a, *stats_b, (a * b).sum()])
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))),
                names=["low", "high", "n", *_MOMENTS],
            )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for every column pair in a single pass, over the ``n`` rows where both are non-null.

    Each batch yields centered sums of squares and cross products for every column pair. These are merged by
    adding the between-batch terms, derived from the batch means, to the within-batch sums.
    """
    ship_library(df.sparkSession)
    indexed_cols = list(enumerate(columns))
    n = col("n")
    pair_window = Window.partitionBy("low", "high")
    values = df.select(
        *(
            col(name).cast("double").alias(f"value{index}")
            for index, name in indexed_cols
        )
    )
    schema = ", ".join(
        ["low long, high long, n long", *(f"{name} double" for name in _MOMENTS)]
    )
    means = {
        side: F.sum(n * col(f"mean_{side}")).over(pair_window)
        / F.sum(n).over(pair_window)
        for side in "ab"
    }
    deviations = {side: col(f"mean_{side}") - mean for side, mean in means.items()}
    aa, bb, ab = (
        F.sum(col(left + right) + n * col(left) * col(right))
        for left, right in ("aa", "bb", "ab")
    )
    both_vary = (F.min("min_a") < F.max("max_a")) & (F.min("min_b") < F.max("max_b"))
    correlations = (
        values.mapInArrow(_compute_batch_moments, schema)
        .withColumns(deviations)
        .groupBy("low", "high")
        .agg(
            F.sum(n).alias("n"),
            when(both_vary, try_divide(ab, sqrt(aa) * sqrt(bb))).alias("r"),
        )
    )
    names_df = create_small_dataframe(
        df.sparkSession,
        [
            (col_a, col_b, min(i, j), max(i, j))
            for (i, col_a), (j, col_b) in product(indexed_cols, repeat=2)
        ],
        "col_a string, col_b string, low int, high int",
    )
    return (
        names_df.join(correlations, ["low", "high"], "left")
        .drop("low", "high")
        .fillna(0, ["n"])
    )


def compute_variance_by_factor(
    df: DataFrame, column: str, factors: Sequence[str]
) -> DataFrame:
    """Compute a column's between-group sum of squares and the share of variance explained by each factor.

    Null counts as a factor level, but ``column`` must not contain nulls. All factors are computed in one pass.
    """
    levels = posexplode(array(*(col(name).cast("string") for name in factors))).alias(
        "slot", "level"
    )
    y, n = col("y"), col("n")
    by_level = df.select(col(column).alias("y"), levels).groupBy("slot", "level")
    moments = count("*").alias("n"), avg(y).alias("mean"), var_pop(y).alias("variance")
    by_level = materialize(
        by_level.agg(*moments, F.min(y).alias("low"), F.max(y).alias("high")), "levels"
    )

    grand_mean = by_level.agg(F.sum(n * col("mean")) / F.sum(n)).first()[0]
    between_ss = F.sum(n * (col("mean") - lit(grand_mean)) ** 2)
    share = when(
        F.min("low") < F.max("high"),
        between_ss / (between_ss + F.sum(n * col("variance"))),
    )
    aggs = {"n_levels": count("*"), "n_rows": F.sum(n), "between_ss": between_ss}
    by_factor = by_level.groupBy("slot").agg(
        *(v.alias(name) for name, v in aggs.items()), share.alias("explained_share")
    )
    names_df = create_small_dataframe(
        df.sparkSession, enumerate(factors), "slot int, factor string"
    )
    return names_df.join(by_factor, "slot", "left").drop("slot").fillna(0, list(aggs))


def distribution_shape(
    df: DataFrame, columns: Sequence[str], stages: Mapping[str, Column]
) -> DataFrame:
    """Compute each column's mean, standard deviation, skewness and excess kurtosis under each stage's filter."""
    flagged = df.select(
        *columns,
        *(condition.alias(f"in_{stage}") for stage, condition in stages.items()),
    )
    records = []
    for stage, name in product(stages, columns):
        value = when(col(f"in_{stage}"), col(name))
        records.append(
            {
                "stage": stage,
                "column_name": name,
                "n": count(value),
                "mean": avg(value),
                "sd": sample_stddev(value),
                "skewness": when(has_multiple_values(value), skewness(value)),
                "excess_kurtosis": when(has_multiple_values(value), kurtosis(value)),
            }
        )
    return flagged.agg(explode_records(records))


def density_curve(counts: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Compute a Gaussian kernel density estimate from ``value_counts`` on an evenly spaced grid from min to max.

    The bandwidth follows Silverman's rule of thumb. Values are not binned: each contributes exactly to
    the grid points within the kernel cutoff. The result is empty if there are fewer than two distinct
    values. ``counts`` is scanned several times, so pass a materialized DataFrame.
    """
    spark = counts.sparkSession
    stats = describe(counts).first()
    if not stats.sd:
        return create_small_dataframe(spark, [], "point int, x double, density double")
    bandwidth = (
        0.9 * (min(stats.sd, (stats.q3 - stats.q1) / 1.34) or stats.sd) * stats.n**-0.2
    )
    step = (stats.maximum - stats.minimum) / (points - 1)
    x = stats.minimum + col("point") * step

    position = (col("value") - stats.minimum) / step
    radius = _KERNEL_CUTOFF * bandwidth / step
    nearby_points = sequence(
        greatest(floor(position - radius), lit(0)),
        least(ceil(position + radius), lit(points - 1)),
    )
    distance = (x - col("value")) / bandwidth
    contributions = counts.withColumn("point", explode(nearby_points)).select(
        "point", (col("weight") * exp(-0.5 * distance * distance)).alias("share")
    )
    grid = spark.range(points).select(col("id").alias("point"), lit(0.0).alias("share"))
    density = F.sum("share") / (stats.n * bandwidth * math.sqrt(2 * math.pi))
    return (
        contributions.unionByName(grid)
        .groupBy("point")
        .agg(when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .select(col("point").cast("int"), x.alias("x"), "density")
    )


def compare_trimmed_density(
    df: DataFrame, column: str, weight: str | None = None
) -> DataFrame:
    """Compute a column's ``density_curve`` with extreme values (stage ``all``) and without (stage ``trimmed``)."""
    counts = materialize(value_counts(df, column, weight=weight), "value-counts")
    stages = {"all": counts, "trimmed": drop_extremes(counts, "value")}
    curves = run_concurrently(
        df.sparkSession, [partial(density_curve, values) for values in stages.values()]
    )
    labeled = [
        curve.select(lit(stage).alias("stage"), "*")
        for stage, curve in zip(stages, curves, strict=True)
    ]
    return reduce(DataFrame.unionByName, labeled)
