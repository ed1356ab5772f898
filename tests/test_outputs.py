"""Tests that output writes are atomic and scratch data uses the configured checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from shelfcast.sources import files, workspace
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import collect_sorted_rows, stopped_at


def make_df(spark, *rows):
    return create_small_dataframe(spark, rows, "part int, key int, value string")


def test_interrupted_write_is_not_visible_and_retry_adds_no_duplicates(spark, out):
    table = out.table("t").overwrite(make_df(spark, (1, 1, "old")))
    with stopped_at("t"):
        table.overwrite(make_df(spark, (1, 1, "new")))
    assert collect_sorted_rows(table.read()) == [(1, 1, "old")]
    assert collect_sorted_rows(
        table.overwrite(make_df(spark, (1, 1, "new"))).read()
    ) == [(1, 1, "new")]
    assert len(table.unused_folders()) == 2
    assert set(table.unused_folders()).isdisjoint(table.folders())


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_direct_parquet_read_raises_instead_of_mixing_versions(
    spark, out, partition_by
):
    for _ in range(2):
        saved_df = out.save("t", make_df(spark, (1, 1, "a")), partition_by)
    with pytest.raises(Exception, match="HOW_TO_READ"):
        spark.read.schema(saved_df.schema).parquet(f"{out.path}/t").collect()
    with pytest.raises(Exception, match="HOW_TO_READ"):
        pq.read_table(f"{out.path}/t")


def test_task_failure_does_not_commit_table(spark, out):
    with pytest.raises(Exception, match="broken row"):
        out.save(
            "t",
            spark.range(100).filter(
                when(col("id") == 99, raise_error("broken row")).otherwise(True)
            ),
        )
    with pytest.raises(FileNotFoundError):
        out.table("t").read()


def test_save_preserves_unrelated_files_and_previous_versions(spark, out):
    unrelated_file = Path(out.path, "t", "notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    previous_df = out.save("t", make_df(spark, (1, 1, "old")))
    out.save("t", make_df(spark, (1, 1, "new")))
    assert unrelated_file.exists()
    assert collect_sorted_rows(previous_df) == [(1, 1, "old")]


def test_append_is_idempotent_per_batch_id(spark, out):
    table = out.table("t")
    for batch_id, value in [(0, "a"), (0, "a"), (1, "b")]:
        table.append(make_df(spark, (1, 1, value)), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, 1, "a"), (1, 1, "b")]


def test_upsert_rewrites_only_affected_partitions(spark, out):
    table = out.table("t", "part").overwrite(
        make_df(spark, (-1, 1, "a"), (2, 2, "b"), (2, 3, "c"))
    )
    unaffected_files = table.read([-1]).inputFiles()
    table.upsert(make_df(spark, (2, 2, "B"), (3, 4, "D")), ["key"])
    assert collect_sorted_rows(table.read()) == [
        (-1, 1, "a"),
        (2, 2, "B"),
        (2, 3, "c"),
        (3, 4, "D"),
    ]
    assert table.read([-1]).inputFiles() == unaffected_files


def test_replace_rejects_schema_mismatch(spark, out):
    table = out.table("t", "part").overwrite(make_df(spark, (1, 1, "a")))
    with pytest.raises(ValueError, match="extra:int"):
        table.replace(make_df(spark, (2, 2, "b")).withColumn("extra", lit(1)), [2])


def test_replace_with_empty_dataframe_drops_partition(spark, out):
    table = (
        out.table("t", "part")
        .overwrite(make_df(spark, (1, 1, "a")))
        .replace(make_df(spark), [1])
    )
    assert table.partitions() == set()
    assert table.read().columns == ["part", "key", "value"]
    assert table.read().isEmpty()


def test_create_text_raises_if_file_exists(spark, tmp_path):
    files.create_text(spark, f"{tmp_path}/commit", "первый")
    with pytest.raises(FileExistsError):
        files.create_text(spark, f"{tmp_path}/commit", "second")
    assert files.read_text(spark, f"{tmp_path}/commit") == "первый"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
