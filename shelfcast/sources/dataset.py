"""Batch and streaming access to a retail chain's input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast.sources import files
from shelfcast.sources.csv_files import read_lines
from shelfcast.sources.outputs import Table
from shelfcast.sources.schemas import SCHEMAS
from shelfcast.sources.workspace import create_small_dataframe

# Process a backlog in micro-batches of this many files, so a restart repeats at most one batch.
DEFAULT_FILES_PER_BATCH = 1000

_FILE_LISTING_SCHEMA = "path string, length bigint, modificationTime timestamp"


@dataclass(frozen=True)
class RetailData:
    """A directory of input tables.

    Each table is either a Parquet file or directory named ``<name>.parquet``, or a ``Table`` written by the CSV loader.
    """

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        loaded_table = self._loaded(name)
        return (
            loaded_table.read()
            if loaded_table
            else self.spark.read.schema(SCHEMAS[name]).parquet(
                f"{self.path}/{name}.parquet"
            )
        )

    def lines(self, name: str) -> DataFrame:
        """Read raw lines from the text files in directory ``<name>``, falling back to the table ``<name>_lines``."""
        directory = f"{self.path}/{name}"
        return (
            read_lines(self.spark, directory)
            if files.exists(self.spark, directory)
            else self.table(f"{name}_lines")
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream with its declared schema.

        The stream's checkpoint is only valid while the table's ``listing`` remains append-only.
        """
        schema = StructType.fromDDL(SCHEMAS[name])
        reader = self.spark.readStream.schema(schema).options(
            maxFilesPerTrigger=files_per_batch or DEFAULT_FILES_PER_BATCH,
            # By default, Spark skips new files with a timestamp more than a week older than the latest file's.
            maxFileAge="36500d",
        )
        if loaded_table := self._loaded(name):
            return loaded_table.stream(reader).select(schema.names)
        # Use a glob, which can also match a single file; a literal path would have to be a directory.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}")

    def listing(self, name: str) -> DataFrame:
        """List the path, size and modification time of a table's current data files without opening them."""
        loaded_table = self._loaded(name)
        empty_df = create_small_dataframe(self.spark, [], _FILE_LISTING_SCHEMA)
        paths = (
            loaded_table.folders() if loaded_table else [f"{self.path}/{name}.parquet"]
        )
        if not paths:
            return empty_df
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).select(empty_df.columns)

    def _loaded(self, name: str) -> Table | None:
        is_plain_parquet = files.exists(self.spark, f"{self.path}/{name}.parquet")
        return None if is_plain_parquet else Table(self.spark, f"{self.path}/{name}")

    @cached_property
    def sales(self) -> DataFrame:
        """The daily sales history."""
        return self.table("daily_sales")

    @cached_property
    def items(self) -> DataFrame:
        """The item catalog."""
        return self.table("item_catalog")

    @cached_property
    def categories(self) -> DataFrame:
        """The item categories."""
        return self.table("item_categories")

    @cached_property
    def shops(self) -> DataFrame:
        """The shops."""
        return self.table("shops")

    @cached_property
    def requests(self) -> DataFrame:
        """The forecast requests. Multiple requests may refer to the same shop-item pair."""
        return self.table("forecast_requests")
