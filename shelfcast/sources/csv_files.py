"""Read and write UTF-8 CSV files with a header row and embedded quotes escaped by doubling."""

import csv
import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import zip_longest
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    url_decode,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from shelfcast.domain import (
    BLOCK_COL,
    CATEGORY_COL,
    DATE_COL,
    ITEM_COL,
    MONTHLY_UNITS_COL,
    PRICE_COL,
    REQUEST_COL,
    SHOP_COL,
    DAILY_UNITS_COL,
)
from shelfcast.sources import files
from shelfcast.sources.csv_records import has_broken_records, read_records
from shelfcast.sources.outputs import Output
from shelfcast.sources.workspace import materialize

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

SUBMISSION_SCHEMA = "ID bigint, item_cnt_month double"

_RECORD_OPTIONS = {
    name: str(value)
    for name, value in (CSV_OPTIONS | {"header": False, "mode": "FAILFAST"}).items()
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    multi_line: bool = False,
    separator: str = ",",
) -> DataFrame:
    """Read a CSV file or directory, inferring the schema unless one is provided.

    Large files are split across tasks even when quoted fields contain line breaks (see ``csv_records``). A quote
    inside an unquoted field is treated as a literal. The read fails on a malformed record, an unclosed quote, or
    any file whose header does not match the schema. With ``multi_line``, each file is parsed by a single task
    and unclosed quotes are not detected. ``separator`` is the single-character field delimiter.
    """
    if len(separator) != 1 or separator in '"\\\r\n':
        raise ValueError(f"{separator!r} cannot separate the fields of {path}")
    if multi_line or not has_broken_records(spark, path, separator):
        reader = spark.read.options(
            **CSV_OPTIONS,
            mode="FAILFAST",
            enforceSchema=False,
            inferSchema=schema is None,
            multiLine=multi_line,
        )
        return reader.csv(path, schema=schema, sep=separator)
    headers_df, records_df = read_records(spark, path, separator)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema or _infer_schema(headers_df, records_df, separator)
    expected_header = separator.join(schema.names).replace('"', "").lower()
    if mismatch := headers_df.filter(
        lower(F.replace("record", lit('"'))) != expected_header
    ).first():
        raise ValueError(
            f"In {mismatch.file}, the header does not conform to the schema: {mismatch.record[:200]}"
        )
    parsed_row = from_csv(
        "record", schema.toDDL(), _RECORD_OPTIONS | {"sep": separator}
    )
    return records_df.select(parsed_row.alias("row")).select("row.*")


def _infer_schema(
    headers_df: DataFrame, records_df: DataFrame, separator: str
) -> StructType:
    """Build a schema from the header's column names and the types Spark infers from all records.

    Uses the JVM CSV reader because the Python reader does not accept a Dataset.
    """
    spark = records_df.sparkSession
    string_dataset = getattr(records_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    jvm_reader = spark.read.options(
        **_RECORD_OPTIONS, sep=separator, inferSchema=True
    )._jreader
    inferred_schema = StructType.fromJson(
        json.loads(jvm_reader.csv(string_dataset).schema().json())
    )
    (names,) = csv.reader([headers_df.first().record], delimiter=separator)
    types = [field.dataType for field in inferred_schema][: len(names)]
    return StructType(
        [
            StructField(*column)
            for column in zip_longest(names, types, fillvalue=StringType())
        ]
    )


@dataclass(frozen=True)
class CsvLayout:
    """A table's CSV source: its file or directory name, header mapping and ``read_csv`` parsing options.

    ``header`` maps source column names, in file order, to table column names. Omit it if they are the same.
    """

    file_name: str
    header: Mapping[str, str] | None = None
    multi_line: bool = False
    separator: str = ","

    def read(self, spark: SparkSession, directory: str, schema: str) -> DataFrame:
        """Read the CSV source and map its columns to the given schema."""
        target_schema = StructType.fromDDL(schema)
        column_mapping = self.header or {name: name for name in target_schema.names}
        source_schema = StructType(
            [
                StructField(name, target_schema[column].dataType)
                for name, column in column_mapping.items()
            ]
        )
        df = read_csv(
            spark,
            f"{directory}/{self.file_name}",
            source_schema,
            self.multi_line,
            self.separator,
        )
        return df.toDF(*column_mapping.values()).select(target_schema.names)


def _identity_mapping(*columns: str) -> dict[str, str]:
    return {name: name for name in columns}


# Default file names and headers of the six source files.
SOURCE_LAYOUTS = {
    "daily_sales": CsvLayout(
        "sales_train.csv",
        {
            "date": DATE_COL,
            **_identity_mapping(
                BLOCK_COL, SHOP_COL, ITEM_COL, PRICE_COL, DAILY_UNITS_COL
            ),
        },
    ),
    "forecast_requests": CsvLayout(
        "test.csv", {"ID": REQUEST_COL, **_identity_mapping(SHOP_COL, ITEM_COL)}
    ),
    "item_catalog": CsvLayout(
        "items.csv", _identity_mapping("item_name", ITEM_COL, CATEGORY_COL)
    ),
    "item_categories": CsvLayout(
        "item_categories.csv", _identity_mapping("item_category_name", CATEGORY_COL)
    ),
    "shops": CsvLayout("shops.csv", _identity_mapping("shop_name", SHOP_COL)),
    "submission_template": CsvLayout(
        "sample_submission.csv",
        {"ID": REQUEST_COL, **_identity_mapping(MONTHLY_UNITS_COL)},
    ),
}
# Layouts for the same files when file names and headers match the table and column names.
TABLE_LAYOUTS = {name: CsvLayout(f"{name}.csv") for name in SOURCE_LAYOUTS}


def read_layouts(spark: SparkSession, path: str) -> dict[str, CsvLayout]:
    """Read per-table ``CsvLayout`` overrides from a JSON file and apply them to the default layouts."""
    overrides = json.loads(files.read_text(spark, path))
    if unknown_tables := overrides.keys() - SOURCE_LAYOUTS.keys():
        raise ValueError(
            f"{path} names unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    return {
        name: replace(default, **overrides.get(name, {}))
        for name, default in SOURCE_LAYOUTS.items()
    }


def _relative_path(spark: SparkSession, base_path: str) -> Column:
    """Return each row's source file path relative to ``base_path``, or the file name if ``base_path`` is a file."""
    depth = files.qualify_path(spark, base_path).split("://")[-1].count("/")
    encoded_path = regexp_extract(
        "_metadata.file_path", rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.+)", 1
    )
    decoded_path = url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))
    return coalesce(nullif(decoded_path, lit("")), "_metadata.file_name")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line: ``line_id``, ``file_name``, 1-based ``line_no`` and ``line_text``.

    ``file_name`` includes any subdirectories. Large files are read in splits, with line numbers offset by the
    line count of the preceding splits. ``line_id`` is a hash of the file name and line number, so it is stable
    across reads.
    """
    row_id = monotonically_increasing_id().alias("serial")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        _relative_path(spark, path).alias("file_name"),
        "_metadata.file_block_start",
        row_id,
        "value",
    )
    lines_df = materialize(text_df, "text-lines")
    split_keys = ["file_name", "file_block_start"]
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("file_block_start")
    ) - col("size")
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("size"), F.min("serial").alias("first_serial"))
        .select(
            *split_keys, (preceding_line_count + 1 - col("first_serial")).alias("shift")
        )
    )
    numbered_df = lines_df.join(offsets_df, split_keys).withColumn(
        "line_no", (col("serial") + col("shift")).cast("int")
    )
    line_id = xxhash64("file_name", "line_no")
    return numbered_df.select(
        line_id.alias("line_id"),
        "file_name",
        "line_no",
        col("value").alias("line_text"),
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, quoting only where needed."""
    df.write.options(**CSV_OPTIONS, emptyValue="").csv(path)


def write_csv_file(df: DataFrame, path: str) -> str:
    """Atomically write a single CSV file and return its path.

    The write runs in a single task, so it is only suitable for moderately sized results. An existing file is
    moved to the sibling ``_replaced`` directory rather than deleted.
    """
    spark, (parent_dir, _, file_name) = df.sparkSession, path.rpartition("/")
    staging_dir = f"{parent_dir}/_replaced/{uuid4().hex[:12]}"
    write_csv(df.repartition(1), staging_dir)
    (part_file,) = (
        name
        for name in files.list_directory(spark, staging_dir)
        if name.endswith(".csv")
    )
    if files.exists(spark, path):
        files.move(spark, path, f"{staging_dir}/{file_name}")
    files.move(spark, f"{staging_dir}/{part_file}", path)
    return path


def write_submission(
    forecasts_df: DataFrame, output: Output, single_file: bool = False
) -> DataFrame:
    """Publish forecasts as CSV with the header ``ID,item_cnt_month`` and return the rows read back.

    With ``single_file`` they go into one file, whose path is the output's with ``.csv`` added.
    """
    submission_df = forecasts_df.select(col(REQUEST_COL).alias("ID"), MONTHLY_UNITS_COL)
    if single_file:
        path = write_csv_file(submission_df, f"{output.path}.csv")
    else:
        path = output.publish(lambda directory: write_csv(submission_df, directory))
    saved_df = output.spark.read.options(**CSV_OPTIONS).csv(
        path, schema=SUBMISSION_SCHEMA
    )
    return saved_df.withColumnRenamed("ID", REQUEST_COL)
