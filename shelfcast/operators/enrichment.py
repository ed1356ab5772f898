"""Enrich sales rows with categories, names, calendar columns and monthly totals."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofmonth, isnull, lit, month, when, year

from shelfcast.domain import (
    CATEGORY_COL,
    DATE_COL,
    ITEM_COL,
    MONTHLY_UNITS_COL,
    SHOP_ITEM_KEYS,
    PRICE_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.functions.dates import weekday_name
from shelfcast.functions.numeric import null_to_zero
from shelfcast.operators.cleaning import parse_dates
from shelfcast.operators.joins import lookup

CALENDAR_PARTS = ["year", "month", "day", "weekday"]
CALENDAR_MONTH = [*SHOP_ITEM_KEYS, "year", "month"]

# Maximum number of unknown items (sold but not in the catalog) to exclude with NOT IN. Above this, a join is used.
MAX_LISTED_ITEMS = 10_000


def attach_category(
    sales: DataFrame, items: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each item's category. The default inner join drops sales of items missing from the catalog."""
    return lookup(sales, items.select(ITEM_COL, CATEGORY_COL), [ITEM_COL], how)


def attach_dimensions(
    df: DataFrame,
    shops: DataFrame | None = None,
    items: DataFrame | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Left join the given dimension tables. All rows are kept, with nulls for unmatched ids."""
    for dimension_df, join_key in (
        (items, ITEM_COL),
        (categories, CATEGORY_COL),
        (shops, SHOP_COL),
    ):
        if dimension_df is not None:
            df = lookup(df, dimension_df, [join_key])
    return df


def add_calendar_columns(df: DataFrame, date_col: str = DATE_COL) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and ``weekday`` columns derived from a date column."""
    date = col(date_col)
    return df.withColumns(
        {
            "year": year(date),
            "month": month(date),
            "day": dayofmonth(date),
            "weekday": weekday_name(date),
        }
    )


def parse_sale_dates(sales: DataFrame) -> DataFrame:
    """Parse the sale date and add the calendar columns."""
    return add_calendar_columns(parse_dates(sales))


def aggregate_by_calendar_month(sales: DataFrame) -> DataFrame:
    """Sum units and count rows per shop-item pair and calendar month. Null dates are grouped as one month."""
    agg_exprs = F.sum(null_to_zero(DAILY_UNITS_COL)).alias(MONTHLY_UNITS_COL), count(
        "*"
    ).alias("n_rows")
    return parse_sale_dates(sales).groupBy(*CALENDAR_MONTH).agg(*agg_exprs)


def aggregate_catalog_sales_by_month(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ``aggregate_by_calendar_month`` totals for catalog items, with their category."""
    return attach_category(aggregate_by_calendar_month(sales), items)


def flag_unknown_items(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the category and an ``unknown`` column: the item id if it is missing from the catalog, otherwise null."""
    joined_df = lookup(
        df, items.select(ITEM_COL, CATEGORY_COL, lit(True).alias("found")), [ITEM_COL]
    )
    return joined_df.withColumn("unknown", when(isnull("found"), col(ITEM_COL))).drop(
        "found"
    )


def collect_unknown_items(flagged_df: DataFrame) -> list[int] | None:
    """Collect the distinct ``unknown`` item ids, or return None if there are more than ``MAX_LISTED_ITEMS``."""
    rows = flagged_df.select("unknown").dropna().distinct().take(MAX_LISTED_ITEMS + 1)
    return [row.unknown for row in rows] if len(rows) <= MAX_LISTED_ITEMS else None


def drop_unknown_items(
    sales: DataFrame, items: DataFrame, unknown_items: list[int] | None
) -> DataFrame:
    """Keep only catalog items, using a filter if ``unknown_items`` is given and an inner join otherwise."""
    if unknown_items is None:
        return lookup(sales, items.select(ITEM_COL), [ITEM_COL], "inner")
    excluded_ids_sql = ", ".join(f"{item_id}L" for item_id in unknown_items)
    return (
        sales.filter(f"{ITEM_COL} NOT IN ({excluded_ids_sql})")
        if excluded_ids_sql
        else sales
    )


def enrich_sales(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Build the twelve-column analysis table: catalog item sales with category, calendar columns and monthly units.

    A window function would send all rows of a skewed pair and month to one task. Instead, the monthly totals are
    partially aggregated before the shuffle and include the category, so the daily rows need only one join, whose
    skewed partitions adaptive query execution (AQE) can split.
    """
    enriched_df = lookup(
        parse_sale_dates(sales),
        aggregate_catalog_sales_by_month(sales, items),
        CALENDAR_MONTH,
        "inner",
    )
    return enriched_df.select(
        *sales.columns, CATEGORY_COL, *CALENDAR_PARTS, MONTHLY_UNITS_COL
    )


def add_report_measures(sales: DataFrame) -> DataFrame:
    """Add the measures described in ``prepare_report_sales`` to unaggregated sales rows."""
    units = null_to_zero(DAILY_UNITS_COL)
    price = col(PRICE_COL)
    return sales.withColumns(
        {
            DAILY_UNITS_COL: units,
            "net_revenue": units * price,
            "max_price": price,
            "n_rows": lit(1).cast("bigint"),
        }
    )


def aggregate_item_sales(
    sales: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate sales by item and the remaining keys before joining the catalog to add the category."""
    group_keys = [
        ITEM_COL,
        *(key for key in keys if key not in (ITEM_COL, CATEGORY_COL)),
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in (DAILY_UNITS_COL, "net_revenue", "n_rows")
    ]
    totals_df = (
        add_report_measures(sales)
        .groupBy(*group_keys)
        .agg(*sum_exprs, F.max("max_price").alias("max_price"))
    )
    return attach_category(totals_df, items)


@dataclass(frozen=True)
class CatalogMatch:
    """Result of one scan of the sales: the price range of catalog items, and the unknown item ids if few enough."""

    items: DataFrame
    lowest: float | None
    highest: float | None
    unknown_items: list[int] | None

    @classmethod
    def of(cls, sales: DataFrame, items: DataFrame) -> "CatalogMatch":
        """Aggregate the sales to one row per item and match the result against the catalog."""
        min_max_exprs = F.min("lowest").alias("lowest"), F.max("highest").alias(
            "highest"
        )
        item_prices_df = sales.groupBy(ITEM_COL).agg(
            F.min(PRICE_COL).alias("lowest"), F.max(PRICE_COL).alias("highest")
        )
        joined_df = item_prices_df.join(
            items.select(ITEM_COL, lit(True).alias("found")), ITEM_COL, "left"
        )
        # Catalog items share the null group key, which sorts first. Each unknown item gets its own group.
        grouped_df = joined_df.groupBy(
            when(isnull("found"), col(ITEM_COL)).alias("unknown")
        ).agg(*min_max_exprs)
        price_ranges = {
            row.unknown: row[1:]
            for row in grouped_df.orderBy("unknown").take(MAX_LISTED_ITEMS + 2)
        }
        min_price, max_price = price_ranges.pop(None, (None, None))
        return cls(
            items,
            min_price,
            max_price,
            list(price_ranges) if len(price_ranges) <= MAX_LISTED_ITEMS else None,
        )

    @property
    def has_ordinary_price(self) -> Column:
        """Whether a row's price lies strictly between the minimum and maximum price."""
        return (col(PRICE_COL) > lit(self.lowest)) & (
            col(PRICE_COL) < lit(self.highest)
        )

    def known_only(self, sales: DataFrame) -> DataFrame:
        """Keep only the rows of catalog items."""
        return drop_unknown_items(sales, self.items, self.unknown_items)

    def measures_by(self, sales: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the keys and report measures of catalog items. Daily rows are filtered or aggregated, never joined."""
        if CATEGORY_COL in keys or self.unknown_items is None:
            return aggregate_item_sales(sales, self.items, keys)
        return add_report_measures(self.known_only(sales))


def prepare_report_sales(
    sales: DataFrame, items: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the input for reports and time series: catalog item sales priced strictly between the min and max.

    ``keys`` are the report's grouping columns, which may include the category and the date as a string.
    A row may aggregate several sales. Its measures are units (null counts as 0), ``net_revenue`` (net of
    returns), ``max_price`` and the source row count ``n_rows``.
    """
    catalog_match = CatalogMatch.of(sales, items)
    measures_df = catalog_match.measures_by(
        sales.filter(catalog_match.has_ordinary_price), keys
    )
    return measures_df.select(
        *keys, DAILY_UNITS_COL, "net_revenue", "max_price", "n_rows"
    )
