"""Estimates from small summaries that combine, for where the exact answer needs a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from shelfcast.domain import (
    BLOCK_COL,
    ITEM_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.operators.cleaning import filter_block_range
from shelfcast.operators.joins import lookup

TAIL_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}

# 2^14 HyperLogLog registers: at most 16 KB a sketch, for a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_column_quantiles(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.0002
) -> DataFrame:
    """Estimated quartiles and 99th percentile with exact count and extremes, per block and (null) overall."""
    cells = df.unpivot([BLOCK_COL], list(columns), "column_name", "value").filter(
        col("value").isNotNull()
    )
    estimates = percentile_approx(
        "value", list(TAIL_QUANTILES.values()), round(1 / rank_error)
    )
    return cells.groupingSets(
        [["column_name", BLOCK_COL], ["column_name"]], "column_name", BLOCK_COL
    ).agg(
        count("*").alias("n"),
        F.min("value").alias("minimum"),
        *(estimates[index].alias(name) for index, name in enumerate(TAIL_QUANTILES)),
        F.max("value").alias("maximum"),
    )


def estimate_item_median_prices(
    sales: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Each item's estimated median price, with the exact count and extremes of its prices."""
    return (
        sales.filter(col(PRICE_COL).isNotNull())
        .groupBy(ITEM_COL)
        .agg(
            count("*").alias("n"),
            F.min(PRICE_COL).alias("price_min"),
            percentile_approx(PRICE_COL, 0.5, round(1 / rank_error)).alias(
                "price_median"
            ),
            F.max(PRICE_COL).alias("price_max"),
        )
    )


def assortment_sketches(sales: DataFrame) -> DataFrame:
    """Per shop and block, the number of rows and a HyperLogLog ``sketch`` of the items."""
    return sales.groupBy(SHOP_COL, BLOCK_COL).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(ITEM_COL, SKETCH_BITS).alias("sketch"),
    )


def estimate_assortment_between(
    sketches: DataFrame, first: int, last: int
) -> DataFrame:
    """Each shop's estimated number of different items over a range of blocks."""
    merged = hll_sketch_estimate(hll_union_agg("sketch"))
    return (
        filter_block_range(sketches, first, last)
        .groupBy(SHOP_COL)
        .agg(merged.alias("n_items"))
    )


def estimate_cumulative_assortment(sketches: DataFrame) -> DataFrame:
    """Each shop's estimated number of different items in every block, and up to that block."""
    so_far = hll_union_agg("sketch").over(
        Window.partitionBy(SHOP_COL).orderBy(BLOCK_COL)
    )
    return sketches.select(
        SHOP_COL,
        BLOCK_COL,
        "n_rows",
        hll_sketch_estimate("sketch").alias("month_items"),
        hll_sketch_estimate(so_far).alias("items_to_date"),
    )


def find_heavy_hitters(sales: DataFrame, share: float = 0.01) -> DataFrame:
    """The items that hold at least ``share`` of their shop's positive units.

    The partial sums of each task are already a summary that combines, and they cost less than a sketch
    outside the JVM would. So this answer is exact.
    """
    pairs = (
        sales.filter(col(DAILY_UNITS_COL) > 0)
        .groupBy(*SHOP_ITEM_KEYS)
        .agg(F.sum(DAILY_UNITS_COL).alias("item_units"))
    )
    shops = pairs.groupBy(SHOP_COL).agg(F.sum("item_units").alias("shop_units"))
    return lookup(pairs, shops, [SHOP_COL]).filter(
        col("item_units") / col("shop_units") >= share
    )
