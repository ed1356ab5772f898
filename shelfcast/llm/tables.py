"""Input tables and tokenizer paths for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

TOKENIZER_NAME = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents marked as high quality and not flagged as toxic in the ``labels`` table."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def default_tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """Return the path of a tokenizer file under ``$TOKENIZER_DIR``, defaulting to the one used for packing."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
