"""Scratch storage that is shared by all executors and survives executor loss.

It is located under the shared directory set by ``spark.checkpoint.dir``. That setting is optional only
in local mode, which falls back to a temporary directory.
"""

import io
import tempfile
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from threading import Lock
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources import files

_scratch_folders: dict[tuple[str, str | None], str] = {}
_apps_with_library: set[str] = set()
_ship_library_lock = Lock()


def ensure_scratch_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, and set Spark's checkpoint directory if unset."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    cache_key = (sc.applicationId, configured_dir)
    if cache_key not in _scratch_folders:
        shared_dir = (
            configured_dir or sc.getCheckpointDir() or _get_local_temp_uri(spark)
        )
        _scratch_folders[cache_key] = files.create_temporary_folder(
            spark, shared_dir.rstrip("/")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_scratch_folders[cache_key])
    return _scratch_folders[cache_key]


def _get_local_temp_uri(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{ensure_scratch_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors, so they can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    app_id = spark.sparkContext.applicationId
    with _ship_library_lock:
        if app_id in _apps_with_library or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source_file in package_dir.rglob("*.py"):
                archive.writestr(
                    source_file.relative_to(package_dir.parent).as_posix(),
                    source_file.read_bytes(),
                )
        path = f"{new_scratch_path(spark, package_dir.name)}.zip"
        files.write_bytes_atomic(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _apps_with_library.add(app_id)


def materialize(
    df: DataFrame, prefix: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back, so downstream steps do not recompute it.

    Unlike caching, this survives executor loss and gives the planner accurate size statistics. ``options``
    are passed to the Parquet writer.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that every later read returns the same rows in the same partitions."""
    ensure_scratch_folder(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few local rows, such as model coefficients."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
