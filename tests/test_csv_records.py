"""Tests that parallel reads of multiline CSV files match a sequential parse."""

import csv
import gzip
import io
import json
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.session import temporary_settings
from shelfcast.sources.csv_files import read_csv, read_layouts
from tests.support import collect_sorted_rows
from tests.test_loading import NAMES

SCHEMA = "id int, name string, note string"
# Synthetic field values that mimic record boundaries and a header row.
FALSE_BOUNDARY_VALUES = [
    '",1\n2,"',
    "id,name,note\n7,a,b",
    "\r\n\r\n",
    "\n".join(["3,a,b"] * 2000),
    '"\n"',
    "a\r",
]


def to_csv_bytes(rows, ending="\n", header=("id", "name", "note"), separator=","):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=ending, delimiter=separator).writerows(
        [header, *rows]
    )
    return buffer.getvalue().encode()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_file_is_partitioned_without_data_loss(spark, tmp_path, ending):
    rng = random.Random(ending)
    short_values = [
        text for text in NAMES + FALSE_BOUNDARY_VALUES if len(text or "") < 100
    ]
    field_pairs = [
        *zip(NAMES + FALSE_BOUNDARY_VALUES, FALSE_BOUNDARY_VALUES + NAMES, strict=True),
        *(rng.sample(short_values, 2) for _ in range(600)),
    ]
    rows = [(row_id, *pair) for row_id, pair in enumerate(field_pairs)]
    (tmp_path / "t.csv").write_bytes(to_csv_bytes(rows, ending))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4099"}):
        df = read_csv(spark, f"{tmp_path}/t.csv", SCHEMA)
        actual = collect_sorted_rows(df.select("*", spark_partition_id()))
    assert [row[:3] for row in actual] == rows
    assert len({row[3] for row in actual}) > 4
    if ending == "\n":
        assert (
            collect_sorted_rows(
                read_csv(spark, f"{tmp_path}/t.csv", SCHEMA, multi_line=True)
            )
            == rows
        )


@pytest.mark.parametrize("piece_bytes", [257, 4099])
def test_quotes_in_unquoted_fields_are_literal_regardless_of_split_size(
    spark, tmp_path, piece_bytes
):
    rng = random.Random(piece_bytes)

    def make_random_field():
        if rng.random() < 0.5:
            return "a" + "".join(rng.choices('b" ', k=rng.randrange(4)))
        return (
            '"'
            + "".join(rng.choices(["c", '""', ",", "\n"], k=rng.randrange(1, 7)))
            + '"'
        )

    records = [
        f"{row_id},{make_random_field()},{make_random_field()}" for row_id in range(500)
    ]
    records[250] = '250,7" reel,"' + "no quote here\n" * 700 + '"'
    text = "\n".join(["id,name,note", *records])
    (tmp_path / "t.csv").write_text(text)
    expected = [
        (int(row_id), *rest)
        for row_id, *rest in list(csv.reader(io.StringIO(text)))[1:]
    ]
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(piece_bytes)}
    ):
        actual = collect_sorted_rows(
            read_csv(spark, f"{tmp_path}/t.csv", SCHEMA).select(
                "*", spark_partition_id()
            )
        )
    assert [row[:3] for row in actual] == expected
    assert len({row[3] for row in actual}) > 2
    assert (
        collect_sorted_rows(
            read_csv(spark, f"{tmp_path}/t.csv", SCHEMA, multi_line=True)
        )
        == expected
    )


@pytest.mark.parametrize(("separator", "schema"), [("\t", SCHEMA), ("|", None)])
def test_partitioned_read_supports_custom_separators(
    spark, tmp_path, separator, schema
):
    rng = random.Random(separator)
    rows = [
        (n, *("a" + "".join(rng.choices(f'b,"\n{separator}', k=4)) for _ in range(2)))
        for n in range(200)
    ]
    (tmp_path / "t.csv").write_bytes(to_csv_bytes(rows, separator=separator))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        assert (
            collect_sorted_rows(
                read_csv(spark, f"{tmp_path}/t.csv", schema, separator=separator)
            )
            == rows
        )


def test_layout_configures_separator(spark, tmp_path):
    (tmp_path / "shops.csv").write_text('shop_name;shop_id\nNorth,"Gate;1\n"a;b";2\n')
    (tmp_path / "layout.json").write_text(json.dumps({"shops": {"separator": ";"}}))
    layout = read_layouts(spark, f"{tmp_path}/layout.json")["shops"]
    shops = layout.read(spark, str(tmp_path), "shop_id bigint, shop_name string")
    assert collect_sorted_rows(shops) == [(1, 'North,"Gate'), (2, "a;b")]
    with pytest.raises(ValueError, match="cannot separate"):
        read_csv(spark, f"{tmp_path}/shops.csv", separator='"')


def test_directory_read_tracks_header_and_quote_state_per_file(spark, tmp_path):
    (tmp_path / "marked.csv").write_bytes(
        "﻿".encode() + to_csv_bytes([(1, "a\nb", "c")]).rstrip()
    )
    (tmp_path / "spaced.csv").write_bytes(
        b"\n"
        + to_csv_bytes([(2, "d", "e\n")], header=("ID", "name", "note"))
        + b"\r\n\n"
    )
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([(3, "\n", "\n")] * 2))
    )
    (tmp_path / "bare.csv").write_bytes(to_csv_bytes([]))
    (tmp_path / "empty.csv").touch()
    expected = [(1, "a\nb", "c"), (2, "d", "e\n"), (3, "\n", "\n"), (3, "\n", "\n")]
    assert collect_sorted_rows(read_csv(spark, str(tmp_path), SCHEMA)) == expected

    (tmp_path / "other.csv").write_bytes(
        to_csv_bytes([], header=("id", "note", "name"))
    )
    with pytest.raises(ValueError, match="other.csv, the header does not conform"):
        read_csv(spark, str(tmp_path), SCHEMA)


def test_infers_schema_with_multiline_header(spark, tmp_path):
    rows = [("a\n1", 1, 2), ("b", None, 2.5)]
    (tmp_path / "t.csv").write_bytes(
        to_csv_bytes(rows, header=("long\nname", "n", "price.net"))
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("long\nname", "string"),
        ("n", "int"),
        ("price.net", "double"),
    ]
    assert collect_sorted_rows(df) == [("a\n1", 1, 2.0), ("b", None, 2.5)]


@pytest.mark.parametrize(
    ("lines", "message"),
    [
        # These inputs are intentionally malformed.
        ('1,"never closed,x\n2,a,b\n', 'Unpaired quote.*1,"never closed'),
        ('1,"never closed,x\n2,"a",b\n', 'Unpaired quote.*1,"never closed'),
        ('1,"never closed,x\n2,a,b\n3,3" disk,x\n', 'Unpaired quote.*1,"never closed'),
        ('1,"a\nb",c,too many\n', "MALFORMED_RECORD"),
    ],
)
def test_malformed_csv_raises_instead_of_dropping_records(
    spark, tmp_path, lines, message
):
    (tmp_path / "t.csv").write_text(f"id,name,note\n{lines}")
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), SCHEMA).collect()
