"""Helpers for building small test datasets and comparing tables."""

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources import files
from shelfcast.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_sample_table(table_name: str, scale_factor: str = "sf0.001") -> pa.Table:
    """Read a sample table as an Arrow table."""
    return pq.read_table(f"{get_sample_dir(scale_factor)}/{table_name}.parquet")


def add_rows(
    data_dir: Path | str, table_name: str, rows: Sequence[Sequence] | pa.Table
) -> None:
    """Append rows to an input table as a new Parquet part file."""
    if not isinstance(rows, pa.Table):
        fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_dataset(data_dir: Path, **tables: Sequence[Sequence] | pa.Table) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_sale(
    month_block: int,
    shop_id: int,
    item_id: int,
    price: float | None,
    units: float | None,
    day: int = 15,
) -> tuple:
    """Build a ``daily_sales`` row dated within the given month block."""
    return (
        f"{day:02d}.{month_block % 12 + 1:02d}.{2013 + month_block // 12}",
        month_block,
        shop_id,
        item_id,
        price,
        units,
    )


def run_sql_to_arrow(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(query))


def run_sql_to_pandas(query: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_sql_to_arrow`` as a pandas DataFrame."""
    return run_sql_to_arrow(query, data_dir).to_pandas()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def assert_same_table(actual: pa.Table, expected: pa.Table, atol: float = 1e-9) -> None:
    """Assert equal columns, types and rows, ignoring row order and comparing floats within a tolerance."""
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                atol,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"{field.name} differs"


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a job's result matches the result of its reference SQL query."""
    assert_same_table(result_df.toArrow(), run_sql_to_arrow(query, data_dir))


@contextmanager
def stopped_at(output: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a failure into the enclosed job after it writes an output's files but before it commits them."""
    original_create_text = files.create_text
    commit_counter = count(1)

    def create_text_or_fail(spark: SparkSession, path: str, text: str) -> None:
        if f"/{output}/_commits/" in path and next(commit_counter) == occurrence:
            raise RuntimeError("stopped by the test")
        original_create_text(spark, path, text)

    with patch.object(files, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield
