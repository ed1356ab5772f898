"""Point-in-time features for the requested shop-item pairs.

All features, including item and shop statistics, use only the sales of requested pairs. Unless the clamped
variant is chosen, price outliers are dropped and returns are subtracted. Null prices and units are treated
as 0. Only the label uses data from the target month or later.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from shelfcast.domain import (
    CATEGORY_COL,
    FORECAST_BLOCK,
    ITEM_COL,
    LAST_BLOCK,
    SHOP_ITEM_KEYS,
    TARGET_MONTH_COL,
)
from shelfcast.functions.history import MONTHS_COL
from shelfcast.models.design import NUMERIC_INPUTS, Design, profile_inputs
from shelfcast.operators import encoding, features, snapshot
from shelfcast.operators.cleaning import CleaningVariant
from shelfcast.operators.columns import fill_by_prefix, project
from shelfcast.operators.enrichment import attach_category, attach_dimensions
from shelfcast.operators.joins import lookup
from shelfcast.operators.panel import (
    attach_history,
    monthly_totals,
    build_pair_histories,
    get_requested_pairs,
)
from shelfcast.plans.feature_history import MONTHS_PER_WRITE, FeatureHistory
from shelfcast.plans.inputs import read_model_rows
from shelfcast.session import run_concurrently
from shelfcast.sources.dataset import RetailData
from shelfcast.sources.outputs import OutputFolder
from shelfcast.sources.workspace import materialize, create_small_dataframe

ENCODED_COLUMNS = [CATEGORY_COL, "item_category_name", "shop_name"]
SPLITS = ("train", "valid", "predict")


def _read_histories(
    data: RetailData, measures: Sequence[str], first: int, last: int, target_month: int
) -> DataFrame:
    return features.explode_target_months(
        build_pair_histories(data.sales, data.requests, measures, first, last),
        [target_month],
    )


def _read_lines_before_target(data: RetailData, target_month: int) -> DataFrame:
    return snapshot.materialize_feature_lines(
        data.sales, data.requests, target_month - 1
    )


def _build_histories(
    data: RetailData, lines: DataFrame, measures: Sequence[str], target_month: int
) -> DataFrame:
    histories = attach_history(
        get_requested_pairs(data.requests), monthly_totals(lines), measures
    )
    return features.explode_target_months(histories, [target_month])


def target_labels(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute each requested pair's units and mean price in the target month, and the label capped at 20."""
    data = RetailData(spark, data_dir)
    histories = _read_histories(
        data, ["units", "mean_price"], target_month, target_month, target_month
    )
    return features.add_target_label(histories).drop(TARGET_MONTH_COL, MONTHS_COL)


def lag_features(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute five monthly lags of units and maximum price, and three-month mean units, per requested pair."""
    data = RetailData(spark, data_dir)
    first = max(target_month - features.LAG_DEPTH, 0)
    histories = _read_histories(
        data, ["units", "max_price"], first, target_month - 1, target_month
    )
    return features.add_lags(histories).drop(TARGET_MONTH_COL, MONTHS_COL)


def pair_sales_stats(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute monthly unit statistics over each requested pair's full history, including months without sales."""
    data = RetailData(spark, data_dir)
    histories = _read_histories(
        data, ["units", "units_missing"], 0, target_month - 1, target_month
    )
    return features.add_sales_stats(histories).drop(TARGET_MONTH_COL, MONTHS_COL)


def pair_price_stats(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute price statistics for each requested pair; pairs with no sales history are omitted."""
    lines = _read_lines_before_target(RetailData(spark, data_dir), target_month)
    max_pair_lines, _ = features.estimate_max_line_counts(lines)
    return features.compute_pair_price_stats(
        lines, [target_month], max_pair_lines
    ).drop(TARGET_MONTH_COL)


def item_price_stats(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute each item's price statistics and first sales month across its requested shops."""
    lines = _read_lines_before_target(RetailData(spark, data_dir), target_month)
    _, max_item_lines = features.estimate_max_line_counts(lines)
    return features.compute_item_price_stats(
        lines, [target_month], max_item_lines
    ).drop(TARGET_MONTH_COL)


def shop_history_stats(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute monthly revenue statistics and the number of distinct items sold for each requested shop."""
    data = RetailData(spark, data_dir)
    lines = _read_lines_before_target(data, target_month)
    return features.build_shop_features(
        lines, features.compute_pair_launches(lines), data.requests, [target_month]
    ).drop(TARGET_MONTH_COL)


def launch_sales_max(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute the maximum launch-month units per shop and category, used as a cold-start value for new items."""
    data = RetailData(spark, data_dir)
    lines = snapshot.build_requested_lines(data.sales, data.requests, target_month - 1)
    return features.compute_launch_sales_max(
        features.compute_pair_launches(lines), data.items, [target_month]
    ).drop(TARGET_MONTH_COL)


def imputed_price_features(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Impute each requested pair's price features from pair-level or item-level history, and add price trends."""
    data = RetailData(spark, data_dir)
    lines = _read_lines_before_target(data, target_month)
    max_pair_lines, max_item_lines = features.estimate_max_line_counts(lines)
    return (
        features.add_lags(
            _build_histories(data, lines, ["units", "max_price"], target_month)
        )
        .join(
            features.compute_pair_price_stats(lines, [target_month], max_pair_lines),
            [TARGET_MONTH_COL, *SHOP_ITEM_KEYS],
            "left",
        )
        .transform(
            lookup,
            features.compute_item_price_stats(lines, [target_month], max_item_lines),
            [TARGET_MONTH_COL, ITEM_COL],
        )
        .transform(snapshot.impute_prices)
        .transform(snapshot.add_price_trends)
        .transform(
            project,
            [
                *SHOP_ITEM_KEYS,
                *(f"price_{stat}" for stat in features.STATS),
                "last_price*",
                "diff_price*",
            ],
        )
        .transform(fill_by_prefix, snapshot.ZERO_FILLED_PREFIXES)
    )


def item_age_features(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compute the item age, number of months without sales and new-item flag for each requested pair."""
    data = RetailData(spark, data_dir)
    lines = _read_lines_before_target(data, target_month)
    return (
        features.add_sales_stats(
            _build_histories(data, lines, ["units", "units_missing"], target_month)
        )
        .transform(
            lookup,
            features.compute_item_first_month(lines, [target_month]),
            [TARGET_MONTH_COL, ITEM_COL],
        )
        .transform(snapshot.add_item_age)
        .select(
            *SHOP_ITEM_KEYS, "first_month", "duration", "no_sales", "is_release_month"
        )
    )


def sales_trend_features(
    spark: SparkSession, data_dir: str, *, target_month: int = LAST_BLOCK
) -> DataFrame:
    """Compare each requested pair's previous-month units with its history, and impute cold-start values for new items."""
    data = RetailData(spark, data_dir)
    lines = _read_lines_before_target(data, target_month)
    max_launch_sales = features.compute_launch_sales_max(
        features.compute_pair_launches(lines), data.items, [target_month]
    )
    return (
        _build_histories(
            data, lines, ["units", "max_price", "units_missing"], target_month
        )
        .transform(features.add_lags)
        .transform(features.add_sales_stats)
        .transform(
            lookup,
            features.compute_item_first_month(lines, [target_month]),
            [TARGET_MONTH_COL, ITEM_COL],
        )
        .transform(attach_category, data.items, "left")
        .transform(snapshot.attach_launch_sales, max_launch_sales)
        .transform(snapshot.add_item_age)
        .transform(snapshot.add_sales_trends)
        .transform(snapshot.apply_cold_start)
        .transform(
            project,
            [*SHOP_ITEM_KEYS, "is_release_month", "last_sales1", "diff_sales_*"],
        )
        .transform(fill_by_prefix, snapshot.ZERO_FILLED_PREFIXES)
    )


def one_hot_indicators(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_indicators: int = encoding.MAX_INDICATOR_COLUMNS,
) -> DataFrame:
    """One-hot encode each requested pair's category id, category name and shop name.

    Writes ``indicator_levels``, which later snapshots in the same folder reuse, and ``pair_indicators``, with one
    column per level. Fails if there are more than ``max_indicators`` levels. Returns the active (value 1) indicators.
    """
    data = RetailData(spark, data_dir)
    output_folder = OutputFolder(spark, output_dir)
    enriched_pairs = attach_dimensions(
        get_requested_pairs(data.requests), data.shops, data.items, data.categories
    )
    pairs = materialize(
        enriched_pairs.select(*SHOP_ITEM_KEYS, *ENCODED_COLUMNS), "pairs"
    )
    levels = output_folder.save(
        "indicator_levels", encoding.fit_levels(pairs, ENCODED_COLUMNS)
    )
    output_folder.table("pair_indicators").overwrite(
        encoding.one_hot(pairs, encoding.list_levels(levels, max_indicators))
    )
    return encoding.active_indicators(pairs, SHOP_ITEM_KEYS, ENCODED_COLUMNS, levels)


def feature_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = LAST_BLOCK,
    variant: CleaningVariant = CleaningVariant.FILTERED,
    max_indicators: int = encoding.MAX_INDICATOR_COLUMNS,
) -> DataFrame:
    """Build the 56-column feature row of every requested pair for one target month.

    Writes the rows and their one-hot indicators to ``snapshots_<variant>``, overwriting only that month's
    partition. The levels fitted for the first snapshot are reused so that all months share one schema.
    Fails if there are more than ``max_indicators`` levels.
    """
    data = RetailData(spark, data_dir)
    output_folder = OutputFolder(spark, output_dir)
    dimensions = {
        "shops": data.shops,
        "items": data.items,
        "categories": data.categories,
    }
    levels_table = output_folder.table("indicator_levels")
    fitted_levels = encoding.fit_levels(
        attach_dimensions(data.requests, **dimensions), ENCODED_COLUMNS
    )
    lines, _ = run_concurrently(
        spark,
        [
            lambda: snapshot.materialize_feature_lines(
                data.sales, data.requests, target_month, variant
            ),
            lambda: levels_table.initialize(fitted_levels),
        ],
    )
    feature_rows = snapshot.build_snapshot(
        lines, get_requested_pairs(data.requests), months=[target_month], **dimensions
    )
    snapshot_table = output_folder.table(f"snapshots_{variant}", TARGET_MONTH_COL)
    snapshot_table.replace(
        encoding.one_hot(
            feature_rows, encoding.list_levels(levels_table.read(), max_indicators)
        ),
        [target_month],
    )
    return snapshot_table.read([target_month]).select(*snapshot.SNAPSHOT_COLUMNS)


def feature_snapshot_clamped(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = LAST_BLOCK,
    max_indicators: int = encoding.MAX_INDICATOR_COLUMNS,
) -> DataFrame:
    """Build the feature snapshot with price outliers kept and returns clamped to zero."""
    return feature_snapshot(
        spark,
        data_dir,
        output_dir,
        target_month=target_month,
        variant=CleaningVariant.CLAMPED,
        max_indicators=max_indicators,
    )


def _get_split_months(forecast_month: int) -> range:
    return range(forecast_month - len(SPLITS) + 1, forecast_month + 1)


def model_design_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
) -> DataFrame:
    """Build the training, validation and prediction matrices for the three months ending at the target month.

    Writes ``design_matrix``, partitioned by month, with each pair's label and feature vector, and
    ``design_inputs``, with the feature names in vector order. Returns the features as scalar columns.
    """
    output_folder = OutputFolder(spark, output_dir)
    months = _get_split_months(target_month)
    rows = materialize(
        read_model_rows(RetailData(spark, data_dir), months), "model-rows"
    )
    rows = rows.withColumn(
        "split", get(lit(list(SPLITS)), col(TARGET_MONTH_COL) - months[0])
    )
    design = Design.fit(rows)
    base_columns = [TARGET_MONTH_COL, *SHOP_ITEM_KEYS, "split", "label"]
    output_folder.table("design_matrix", TARGET_MONTH_COL).overwrite(
        design.with_vectors(rows, compact=True).select(*base_columns, "features")
    )
    feature_names = create_small_dataframe(
        spark, enumerate(design.inputs, start=1), "position int, feature string"
    )
    output_folder.table("design_inputs").overwrite(feature_names)
    return design.with_category_slot(rows).select(
        *base_columns, *NUMERIC_INPUTS, "category_slot"
    )


def model_input_profile(
    spark: SparkSession, data_dir: str, *, target_month: int = FORECAST_BLOCK
) -> DataFrame:
    """Profile every numeric model feature across the training, validation and prediction months."""
    rows = read_model_rows(RetailData(spark, data_dir), _get_split_months(target_month))
    return profile_inputs(rows, last_labelled=target_month - 1)


def feature_history_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    target_month: int = FORECAST_BLOCK,
    months_per_write: int = MONTHS_PER_WRITE,
) -> DataFrame:
    """Backfill features and labels from the first month with five lags available through ``target_month``.

    Writes ``feature_history``, partitioned by target month. Months whose input checksums are unchanged are
    skipped, so an interrupted run resumes, a later target month only adds partitions, and the result always
    matches a full rebuild.
    """
    history = FeatureHistory(
        RetailData(spark, data_dir), OutputFolder(spark, output_dir), target_month
    )
    return history.update(months_per_write)
