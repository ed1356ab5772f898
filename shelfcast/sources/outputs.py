"""Job outputs with atomic writes, backed by a commit log.

Spark's overwrite mode deletes the old files before the new ones are committed, so a failure mid-write
can lose a table, and a merge cannot read from its own target. Here, every write goes to a new directory
under ``_data``, and a small commit file in ``_commits`` then lists the current directories. Incomplete
writes are never committed, and nothing is ever deleted. Reading the output root directly would mix stale
and current data, so it fails by design: readers skip ``_data`` and find only a non-Parquet README file.
"""

import json
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfcast.functions.text import quote_name
from shelfcast.session import run_concurrently, temporary_settings
from shelfcast.sources import files
from shelfcast.sources.workspace import new_scratch_path, create_small_dataframe

MIN_BUCKETS = 8
ROWS_PER_BUCKET = 1_000_000

# Each task keeps one writer open per partition; otherwise Spark would sort, and spill, all output rows.
# Small row groups bound the writers' memory use. Partitions beyond the writer limit fall back to sorting.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "40"}
_PARTITIONED_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20), "compression": "zstd"}

CommitMetadata = Mapping[str, str] | None

_README_TEXT = "The current content is in those folders of _data that the last file in _commits lists.\n"


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch: int = -1
    edition: int = 0
    notes: dict[str, str] = field(default_factory=dict)


class Output:
    """A named job output in any format, such as a saved model or a CSV export."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = f"{self.path}/_data"

    def exists(self) -> bool:
        """Return whether the output has at least one commit."""
        return self._current().number > 0

    def folders(self) -> list[str]:
        """Return the data directories referenced by the latest commit."""
        return [f"{self._data}/{directory}" for directory in self._current().folders]

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted write directories, which can be deleted when no job is using them."""
        active_dirs = {
            directory.partition("/")[0] for directory in self._current().folders
        }
        return [
            f"{self._data}/{name}"
            for name in files.list_directory(self.spark, self._data)
            if name not in active_dirs
        ]

    def publish(self, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` with a new directory, commit it as the current version and return its path."""
        base_commit = self._current()
        write_dir = self._new_folder(base_commit)
        write_fn(f"{self._data}/{write_dir}")
        self._commit(base_commit, folders=[write_dir])
        return f"{self._data}/{write_dir}"

    def _current(self) -> _Commit:
        log_dir = f"{self.path}/_commits"
        commit_files = [
            name
            for name in files.list_directory(self.spark, log_dir)
            if name.endswith(".json")
        ]
        if not commit_files:
            return _Commit()
        return _Commit(
            **json.loads(files.read_text(self.spark, f"{log_dir}/{commit_files[-1]}"))
        )

    def _commit(self, base_commit: _Commit, **changes) -> None:
        if not base_commit.number and not files.exists(
            self.spark, readme_path := f"{self.path}/HOW_TO_READ.txt"
        ):
            files.create_text(self.spark, readme_path, _README_TEXT)
        commit = replace(base_commit, number=base_commit.number + 1, **changes)
        path = f"{self.path}/_commits/{commit.number:08d}.json"
        files.create_text(self.spark, path, json.dumps(asdict(commit)))

    @staticmethod
    def _new_folder(base_commit: _Commit) -> str:
        return f"write={base_commit.number + 1:08d}-{uuid4().hex[:8]}"


class Table(Output):
    """A Parquet table, optionally partitioned by a single non-null integer column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        super().__init__(spark, path)
        self.partition_by = partition_by

    def partitions(self) -> set[int]:
        """Return the values of the non-empty partitions."""
        return {
            parse_partition_value(directory) for directory in self._current().folders
        }

    def partitions_in(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return {row[0] for row in df.select(self.partition_by).distinct().collect()}

    def bucket_of(
        self, keys: Sequence[str], estimate_row_count: Callable[[], int]
    ) -> Column:
        """Return a hash bucket of the keys to partition by. The first call permanently sets the bucket count."""
        path = f"{self.path}/_buckets"
        if not files.exists(self.spark, path):
            files.create_text(
                self.spark,
                path,
                str(
                    max(MIN_BUCKETS, math.ceil(estimate_row_count() / ROWS_PER_BUCKET))
                ),
            )
        return pmod(F.hash(*keys), lit(int(files.read_text(self.spark, path))))

    def last_batch(self) -> int:
        """Return the last committed batch ID, or -1 if there is none."""
        return self._current().batch

    def edition(self) -> int:
        """Return the number of commits that replaced existing data. The table is append-only within an edition."""
        return self._current().edition

    def notes(self) -> dict[str, str]:
        """Return the commit metadata, with the latest value for each key."""
        return self._current().notes

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to some partitions. Later writes do not affect the result."""
        commit = self._current()
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(commit.schema)
        paths = [
            f"{self._data}/{directory}"
            for directory in commit.folders
            if partitions is None or parse_partition_value(directory) in partitions
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
        )
        return df.selectExpr(*map(quote_name, schema.names))

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream the files in the current snapshot, excluding superseded and uncommitted writes."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        glob_alternatives = ",".join(self._current().folders) or "none"
        return reader.option("basePath", self._data).parquet(
            f"{self._data}/{{{glob_alternatives}}}"
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Commit(), schema=schema.jsonValue())
        return self

    def initialize(self, df: DataFrame) -> "Table":
        """Create the table from ``df`` if it does not exist."""
        return self if self.exists() else self.overwrite(self.clustered(df))

    def overwrite(self, df: DataFrame, notes: CommitMetadata = None) -> "Table":
        """Replace all rows and reset the last committed batch ID."""
        return self._write(df, lambda directory: False, -1, notes)

    def append(self, df: DataFrame, batch: int | None = None) -> "Table":
        """Append rows. With a batch ID the write is idempotent: already committed batches are skipped."""
        if batch is not None and batch <= self.last_batch():
            return self
        return self._write(df, lambda directory: True, batch, None)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int],
        batch: int | None = None,
        notes: CommitMetadata = None,
    ) -> "Table":
        """Overwrite the given partitions with ``df``, leaving the files of other partitions untouched."""
        return self._write(
            df,
            lambda directory: parse_partition_value(directory) not in partitions,
            batch,
            notes,
        )

    def upsert(self, updates_df: DataFrame, keys: Sequence[str]) -> "Table":
        """Upsert rows by key, rewriting only the affected partitions.

        ``updates_df`` is evaluated multiple times, and a key must not move between partitions.
        """
        affected_partitions = (
            self.partitions_in(updates_df) if self.partition_by else None
        )
        unchanged_df = self.read(affected_partitions).join(
            updates_df, list(keys), "left_anti"
        )
        merged_df = self.clustered(
            unchanged_df.unionByName(updates_df).select(*updates_df.columns)
        )
        return (
            self.overwrite(merged_df)
            if affected_partitions is None
            else self.replace(merged_df, affected_partitions)
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows for evenly sized files, coalescing small partitions and splitting skewed ones."""
        return (
            df.hint("rebalance", self.partition_by)
            if self.partition_by
            else df.hint("rebalance")
        )

    def _write(
        self,
        df: DataFrame,
        should_retain: Callable[[str], bool],
        batch: int | None,
        notes: CommitMetadata,
    ) -> "Table":
        base_commit = self._current()
        retained_dirs = list(filter(should_retain, base_commit.folders))
        if retained_dirs and (
            schema_diff := _column_signatures(df.schema)
            ^ _column_signatures(StructType.fromJson(base_commit.schema))
        ):
            raise ValueError(
                f"The rows do not fit the table at {self.path}; they differ in {sorted(schema_diff)}"
            )
        write_dir = self._new_folder(base_commit)
        if self.partition_by:
            with temporary_settings(df.sparkSession, _CONCURRENT_WRITERS_CONF):
                df.write.options(**_PARTITIONED_WRITE_OPTIONS).parquet(
                    f"{self._data}/{write_dir}", partitionBy=self.partition_by
                )
            names = files.list_directory(self.spark, f"{self._data}/{write_dir}")
            new_dirs = [
                f"{write_dir}/{name}"
                for name in names
                if name.startswith(f"{self.partition_by}=")
            ]
        else:
            df.write.parquet(f"{self._data}/{write_dir}")
            new_dirs = [write_dir]
        self._commit(
            base_commit,
            folders=retained_dirs + new_dirs,
            schema=df.schema.jsonValue(),
            batch=base_commit.batch if batch is None else batch,
            edition=base_commit.edition + (retained_dirs != base_commit.folders),
            notes={**base_commit.notes, **(notes or {})},
        )
        return self


def _column_signatures(schema: StructType) -> set[str]:
    return {column.simpleString() for column in schema}


def parse_partition_value(partition_dir: str) -> int:
    """Parse the partition value from a partition directory path."""
    return int(partition_dir.rpartition("=")[2])


class OutputFolder:
    """A job's output directory. Defaults to a new scratch directory if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/") if path else new_scratch_path(spark, "output")

    def names(self) -> list[str]:
        """Return the names of the committed outputs."""
        return [
            name
            for name in files.list_directory(self.spark, self.path)
            if self.output(name).exists()
        ]

    def output(self, name: str) -> Output:
        """Return the model or export with the given name."""
        return Output(self.spark, f"{self.path}/{name}")

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.path}/{name}", partition_by)

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and read it back."""
        return self.table(name, partition_by).overwrite(df).read()

    def save_all(
        self, **tables: DataFrame | Callable[[], DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently and read them back.

        Pass a callable if building a DataFrame triggers Spark jobs, so that those jobs also run concurrently.
        """

        def save_table(name: str) -> DataFrame:
            table = tables[name]
            return self.save(name, table() if callable(table) else table)

        saved_dfs = run_concurrently(
            self.spark, [partial(save_table, name) for name in tables]
        )
        return dict(zip(tables, saved_dfs, strict=True))
