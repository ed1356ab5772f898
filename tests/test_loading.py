"""Tests for CSV loading: round trips, schema inference and input partitioning."""

import csv
import json
from pathlib import Path

import pytest
from shelfcast.session import temporary_settings
from shelfcast.sources.csv_files import read_csv, write_csv
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import collect_sorted_rows, make_sale

# Synthetic names covering CSV parsing edge cases.
NAMES = [
    'Город ТЦ "А", 5',
    "  spaced  ",
    "back\\slash\\",
    'ends in a backslash and a quote\\"',
    '"',
    "#hash",
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "\n",
    "e\u0301 🎁",
    "NA",
    "null",
    "x" * 50_000,
    None,
]

TABLES = {
    "daily_sales": [
        *(make_sale(0, 1, 1, price, 2.0) for price in (1.0, 2.5, 2.5, 1e7)),
        ("not\na date", 1, 1, 1, None, None),
        (None, 0, 1, 1, None, None),
    ],
    "forecast_requests": [(1, 1, 1), (2, 1, 1)],
    "item_catalog": [(item_id, name, None) for item_id, name in enumerate(NAMES)],
    "item_categories": [(0, "toys")],
    "shops": [(1, "north")],
    "submission_template": [(1, 0.5), (1, 0.5)],
}


def write_input_files(folder: Path, headers=None, **overrides) -> str:
    for name, rows in (TABLES | overrides).items():
        if rows is not None:
            header = (headers or {}).get(name) or [
                field.split()[0] for field in SCHEMAS[name].split(", ")
            ]
            with open(
                folder / f"{name}.csv", "w", newline="", encoding="utf-8"
            ) as file:
                csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(folder)


@pytest.mark.parametrize("multi_line", [False, True])
def test_round_trip_preserves_text_and_converts_empty_strings_to_null(
    spark, tmp_path, multi_line
):
    schema = "name string, id int"
    write_csv(
        create_small_dataframe(
            spark, [(name, i) for i, name in enumerate([*NAMES, ""])], schema
        ),
        f"{tmp_path}/t",
    )
    df = read_csv(spark, f"{tmp_path}/t", schema, multi_line)
    assert [row.name for row in df.orderBy("id").collect()] == [*NAMES, None]


def test_infers_types_without_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_bytes(
        '\ufeffname,id,price\r\n"Город ТЦ ""А"", 5",1,2.5\r\n'.encode()
    )
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert df.dtypes == [("name", "string"), ("id", "int"), ("price", "double")]
    assert collect_sorted_rows(df) == [('Город ТЦ "А", 5', 1, 2.5)]


def test_large_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text("name,id\n" + '"a, b",1\n' * 1000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv(spark, f"{tmp_path}/t.csv", "name string, id int")
        assert df.rdd.getNumPartitions() > 1
        assert collect_sorted_rows(df) == [("a, b", 1)] * 1000
