"""A skew-tolerant lookup join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table`` to ``rows`` with a null-safe join. ``table`` must be unique on ``keys``.

    Spark broadcasts the table if it is known to be small. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only when no aggregation before or after the join shares its
    partitioning. Null-safe join keys get their own partitioning, so the split is always allowed.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
