"""Monthly time series of units sold. Input sales come from ``prepare_report_sales``, with the block as a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    try_divide,
    when,
)

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    ITEM_COL,
    LAST_BLOCK,
    SHOP_ITEM_KEYS,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.functions.dates import block_start, block_to_month
from shelfcast.operators.cleaning import filter_block_range
from shelfcast.operators.panel import (
    attach_history,
    pack_months,
    filter_requested_pairs,
    get_requested_pairs,
    unpack_months,
)


def build_monthly_series(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum units as ``y`` per key and block, with the block's start date as ``ds``. Gaps are not filled."""
    totals = sales.groupBy(*keys, BLOCK_COL).agg(F.sum(DAILY_UNITS_COL).alias("y"))
    return totals.select(*keys, BLOCK_COL, block_start(col(BLOCK_COL)).alias("ds"), "y")


def build_series_histories(
    sales: DataFrame, keys: Sequence[str] = (), last: int = LAST_BLOCK
) -> DataFrame:
    """Build one packed history of ``y`` per key, covering blocks 0 to ``last``."""
    return pack_months(
        build_monthly_series(filter_block_range(sales, 0, last), keys), keys, ["y"]
    )


def build_requested_series(
    sales: DataFrame, requests: DataFrame, last: int = LAST_BLOCK
) -> DataFrame:
    """Build a packed history of ``y`` for each requested shop-item pair, empty if the pair has no sales."""
    monthly = filter_requested_pairs(
        build_monthly_series(filter_block_range(sales, 0, last), SHOP_ITEM_KEYS),
        requests,
    )
    return attach_history(get_requested_pairs(requests), monthly, ["y"])


def make_future_frame(
    histories: DataFrame, first: Column | int, last: Column | int, horizon: int = 1
) -> DataFrame:
    """Return a dated, zero-filled row per block from ``first`` to ``last``, plus ``horizon`` rows with null ``y``."""
    unpacked = unpack_months(
        histories.withColumn("end_block", lit(last)), ["y"], first, last + horizon
    )
    is_future = col(BLOCK_COL) > col("end_block")
    return unpacked.withColumns(
        {
            "ds": block_start(col(BLOCK_COL)),
            "y": when(~is_future, col("y")),
            "is_future": is_future,
        }
    ).drop("end_block")


def decompose_series(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decompose each series from ``make_future_frame`` into a linear ``trend`` and twelve ``seasonal`` effects.

    The least-squares slope is fitted on values demeaned by calendar month, so no matrix algebra is
    needed. The seasonal effects sum to 0. Each series needs more than twelve months of data.
    """
    series_window = Window.partitionBy(*keys)
    month_window = Window.partitionBy(*keys, block_to_month(col(BLOCK_COL)))
    time_index = when(col("y").isNotNull(), col(BLOCK_COL))
    with_means = df.withColumns(
        {
            "month_time": avg(time_index).over(month_window),
            "month_y": avg("y").over(month_window),
            "month_rows": count("*").over(month_window),
        }
    )
    dt = time_index - col("month_time")
    dy = col("y") - col("month_y")
    with_slope = with_means.withColumn(
        "slope",
        try_divide(
            F.sum(dt * dy).over(series_window), F.sum(dt * dt).over(series_window)
        ),
    )
    month_intercept = col("month_y") - col("slope") * col("month_time")
    intercept = F.sum(month_intercept / col("month_rows")).over(series_window) / 12
    components = {
        "trend": intercept + col("slope") * col(BLOCK_COL),
        "seasonal": month_intercept - intercept,
    }
    fitted = with_slope.withColumns(components).select(*df.columns, *components)
    return fitted.withColumn("yhat", col("trend") + col("seasonal"))


def shop_category_series(sales: DataFrame) -> DataFrame:
    """Aggregate monthly units, net revenue and distinct items in total, by shop, by category and by both.

    Each item belongs to one category, so distinct counts are additive across categories. Only the two grains
    that include the category are aggregated from the input rows; the others are rolled up from them.
    """

    def aggregate_with_subtotal(
        keys: list[str], grain: str, subtotal_grain: str
    ) -> DataFrame:
        by_category = sales.groupBy(*keys, CATEGORY_COL).agg(
            F.sum(DAILY_UNITS_COL).alias("units"),
            F.sum("net_revenue").alias("revenue"),
            count_distinct(ITEM_COL).alias("n_items"),
        )
        return by_category.groupingSets(
            [[*keys, CATEGORY_COL], keys], *keys, CATEGORY_COL
        ).agg(
            when(grouping(CATEGORY_COL) == 0, grain)
            .otherwise(subtotal_grain)
            .alias("grain"),
            *(
                F.sum(metric).alias(metric)
                for metric in ("units", "revenue", "n_items")
            ),
        )

    by_shop = aggregate_with_subtotal([BLOCK_COL, SHOP_COL], "shop_category", "shop")
    all_shops = aggregate_with_subtotal([BLOCK_COL], "category", "total")
    return by_shop.unionByName(all_shops, allowMissingColumns=True).select(
        "grain", SHOP_COL, CATEGORY_COL, BLOCK_COL, "units", "revenue", "n_items"
    )
