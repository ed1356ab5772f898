"""Hierarchical rollups and forecast reconciliation across the chain (level 0), shops (1) and shop-item pairs (2)."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    sort_array,
    try_divide,
)

from shelfcast.domain import ITEM_COL, SHOP_ITEM_KEYS, SHOP_COL
from shelfcast.functions.numeric import null_to_zero
from shelfcast.functions.statistics import rmse
from shelfcast.operators.joins import lookup
from shelfcast.operators.panel import QUARTER
from shelfcast.sources.workspace import materialize

MIN_FORECAST = 0.01
SCALING_ITERATIONS = 10


def _union_levels(level_dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_dfs
    )


def rollup_hierarchy(
    leaves: DataFrame,
    hierarchy_cols: Sequence[str],
    measures: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the leaves and all their ancestors, each with its summed measures and number of direct children.

    ``hierarchy_cols`` lists the id columns from the top down; ids below a node's level are null. ``leaves`` must
    be unique on ``hierarchy_cols`` and ``by``, and each ``by`` group is rolled up separately. Each level is
    aggregated from the one below it, so the leaves are shuffled only once.
    """
    nodes = leaves.select(
        *hierarchy_cols, *by, *measures, lit(0).cast("bigint").alias("n_children")
    )
    level_dfs = [nodes.select(lit(len(hierarchy_cols)).alias("level"), "*")]
    for depth in reversed(range(len(hierarchy_cols))):
        sum_exprs = [F.sum(measure).alias(measure) for measure in measures]
        nodes = nodes.groupBy(*hierarchy_cols[:depth], *by).agg(
            *sum_exprs, count("*").alias("n_children")
        )
        level_dfs.append(
            nodes.filter(col("n_children") > 0).withColumn("level", lit(depth))
        )
    return _union_levels(level_dfs)


def top_down(pair_units: DataFrame, chain_forecast: Column) -> DataFrame:
    """Allocate the chain forecast to shops and pairs in proportion to ``units``, clipping negative totals to 0."""
    weights_df = pair_units.select(
        *SHOP_ITEM_KEYS, greatest("units", lit(0.0)).alias("weight")
    )
    share = try_divide("weight", weights_df.agg(F.sum("weight")).scalar())
    return rollup_hierarchy(weights_df, SHOP_ITEM_KEYS, ["weight"]).select(
        "level",
        *SHOP_ITEM_KEYS,
        share.alias("share"),
        (share * chain_forecast).alias("forecast")
    )


def compute_median_forecasts(quarter_df: DataFrame) -> DataFrame:
    """Compute each node's ``base_forecast`` as the median of its three monthly totals from ``build_last_quarter``."""
    median = sort_array(array(*QUARTER))[1]
    return rollup_hierarchy(quarter_df, SHOP_ITEM_KEYS, QUARTER).select(
        "level", *SHOP_ITEM_KEYS, median.alias("base_forecast")
    )


def reconcile_forecasts(nodes: DataFrame) -> DataFrame:
    """Add a ``forecast`` that is coherent across levels and closest to ``base_forecast`` in least squares (OLS).

    The standard formula inverts a matrix as wide as the number of pairs. With three levels the optimum has
    a closed form: all n pairs of a shop get the same adjustment, (shop base - sum of pair bases - excess) /
    (n + 1), where excess is the reconciled chain forecast minus its base forecast. ``nodes`` is read
    several times, so pass a materialized DataFrame.
    """
    base_forecast = col("base_forecast")
    chain, shops, pairs = (nodes.filter(col("level") == level) for level in range(3))
    pair_totals_df = pairs.groupBy(SHOP_COL).agg(
        count("*").alias("n"), F.sum(base_forecast).alias("pairs_base")
    )
    shops = shops.join(pair_totals_df, SHOP_COL)

    n_pairs = col("n")
    discrepancy = base_forecast - col("pairs_base")
    shop_weight = n_pairs / (n_pairs + 1)
    chain_base = chain.select(base_forecast).scalar()
    excess = shops.agg(
        (F.sum(col("pairs_base") + shop_weight * discrepancy) - chain_base)
        / (1 + F.sum(shop_weight))
    ).scalar()
    shops = materialize(
        shops.withColumn("step", (discrepancy - excess) / (n_pairs + 1)), "shop-steps"
    )
    shop_forecast = col("pairs_base") + n_pairs * col("step")

    level_dfs = [
        chain.withColumn("forecast", shops.agg(F.sum(shop_forecast)).scalar()),
        shops.withColumn("forecast", shop_forecast),
        lookup(pairs, shops.select(SHOP_COL, "step"), [SHOP_COL]).withColumn(
            "forecast", base_forecast + col("step")
        ),
    ]
    return _union_levels(
        [level_df.select(*nodes.columns, "forecast") for level_df in level_dfs]
    )


def compare_reconciliation_methods(quarter_df: DataFrame) -> DataFrame:
    """Compute bias and RMSE per level for three methods of reconciling the ``compute_median_forecasts`` output.

    ``bottom_up`` sums the pair forecasts, ``top_down`` allocates the chain forecast by each pair's units in the
    quarter, and ``reconciled`` adjusts all levels. ``quarter_df`` is read several times, so pass a materialized
    DataFrame.
    """
    nodes = materialize(compute_median_forecasts(quarter_df), "base-forecasts")
    is_pair = col("level") == len(SHOP_ITEM_KEYS)
    chain_forecast = nodes.filter(col("level") == 0).select("base_forecast").scalar()
    top_down_df = top_down(
        quarter_df.withColumnRenamed("recent_mean", "units"), chain_forecast
    ).filter(is_pair)
    pairs = (
        reconcile_forecasts(nodes)
        .filter(is_pair)
        .withColumnsRenamed({"base_forecast": "bottom_up", "forecast": "reconciled"})
        .join(
            top_down_df.select(
                *SHOP_ITEM_KEYS, null_to_zero("forecast").alias("top_down")
            ),
            SHOP_ITEM_KEYS,
        )
        .join(quarter_df, SHOP_ITEM_KEYS)
    )
    methods = ["bottom_up", "top_down", "reconciled"]
    error = col("units_0") - col("forecast")
    return (
        rollup_hierarchy(pairs, SHOP_ITEM_KEYS, ["units_0", *methods])
        .unpivot(["level", "units_0"], methods, "method", "forecast")
        .groupBy("level", "method")
        .agg(
            count("*").alias("n_nodes"),
            avg(error).alias("bias"),
            rmse(error).alias("rmse"),
        )
    )


def scale_to_margins(
    pairs: DataFrame, n_iterations: int = SCALING_ITERATIONS
) -> DataFrame:
    """Scale each pair's ``base_forecast`` alternately toward the item and shop totals of ``target``.

    This is iterative proportional fitting. Forecasts and target totals are first floored at
    ``MIN_FORECAST``. A forecast is always base * item factor * shop factor, so the pairs
    are materialized once and each iteration writes only the shop factors.
    """
    min_forecast = lit(MIN_FORECAST)
    base_forecast = col("base_forecast")
    pairs = materialize(
        pairs.withColumn("base_forecast", greatest(base_forecast, min_forecast)),
        "base-forecasts",
    )

    def compute_scaling_factors(scaled_df: DataFrame, key: str) -> DataFrame:
        factor = greatest(F.sum("target"), min_forecast) / F.sum(
            base_forecast * col("factor")
        )
        return scaled_df.groupBy(key).agg(factor.alias("factor"))

    scaled_df = pairs.withColumn("factor", lit(1.0))
    for _ in range(n_iterations):
        item_scaled_df = lookup(
            pairs, compute_scaling_factors(scaled_df, ITEM_COL), [ITEM_COL]
        )
        shop_factors_df = materialize(
            compute_scaling_factors(item_scaled_df, SHOP_COL), "shop-factors"
        )
        scaled_df = lookup(pairs, shop_factors_df, [SHOP_COL])
    pair_factors_df = lookup(
        item_scaled_df,
        shop_factors_df.withColumnRenamed("factor", "shop_factor"),
        [SHOP_COL],
    )
    return pair_factors_df.select(
        *SHOP_ITEM_KEYS,
        base_forecast,
        (base_forecast * col("factor") * col("shop_factor")).alias("forecast")
    )
