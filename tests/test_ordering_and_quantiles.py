"""Tests that row numbers and exact quantiles match brute-force results regardless of range partitioning."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfcast.operators import ordering, quantiles
from shelfcast.plans.preparation import sorted_sales_history
from shelfcast.session import temporary_settings
from shelfcast.sources.workspace import create_small_dataframe
from tests.support import make_dataset, collect_sorted_rows, make_sale

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("values_per_task", [1, 7, quantiles.MAX_VALUES_PER_TASK])
def test_quartiles_match_numpy(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(3)
    groups = {
        "hot": rng.normal(1e9, 1, 2000),
        "tied": rng.integers(-2, 3, 500).astype(float),
        "four": np.array([1.0, 2, 4, 10]),
        "flat": np.full(3, 0.1),
        "single": np.array([5.0]),
    }
    rows = [
        (key, value)
        for key, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    counts = quantiles.value_counts(
        create_small_dataframe(spark, rows, "key string, x double"), "x", ["key"]
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        stats_by_key = {
            row.key: row for row in quantiles.describe(counts, ["key"]).collect()
        }

    for key, values in groups.items():
        row = stats_by_key[key]
        assert row.n == len(values)
        five_number_summary = [row.minimum, row.q1, row.median, row.q3, row.maximum]
        assert five_number_summary == pytest.approx(
            np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), rel=1e-15
        )
        assert row.mean == pytest.approx(values.mean(), rel=1e-12)
        assert row.sd == (
            pytest.approx(values.std(ddof=1)) if len(values) > 1 else None
        )


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(0, 5000, 1, 5).select((col("id") * 7919 % 5000).alias("x"))
    with temporary_settings(spark, NO_COALESCE_CONF):
        numbered_df = ordering.add_row_numbers(df, ["-x"])
    assert numbered_df.rdd.getNumPartitions() > 1
    assert list(map(tuple, numbered_df.collect())) == [
        (4999 - index, index + 1) for index in range(5000)
    ]


def test_sorted_output_follows_filename_order_and_splits_duplicates_across_files(
    spark, tmp_path, out
):
    duplicates = [make_sale(0, 1, 1, 5.0, 1.0)] * 3000
    data_dir = make_dataset(
        tmp_path,
        daily_sales=[
            *duplicates,
            *(make_sale(0, 1, item, 5.0, 1.0) for item in range(1000)),
        ],
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        paths = sorted(sorted_sales_history(spark, data_dir, out.path).inputFiles())
    positions_per_file = [pq.read_table(path)["position"].to_pylist() for path in paths]
    assert sum(positions_per_file, []) == list(range(1, 4001))
    assert max(map(len, positions_per_file)) < 1500


def test_top_k_and_per_key_row_selection(spark):
    scores = create_small_dataframe(
        spark,
        [(1, 3, 5), (1, None, 5), (1, 2, 5), (1, 4, 2), (2, 9, -1)],
        "shop int, item int, units int",
    )
    assert collect_sorted_rows(
        ordering.get_max_rows_per_key(scores, ["shop"], "units")
    ) == [(1, 2, 5), (1, 3, 5), (1, None, 5), (2, 9, -1)]
    ranked_df = ordering.rank_top_k(scores, "item", "units", 4)
    assert collect_sorted_rows(ranked_df.select("position", "item")) == [
        (1, 2),
        (2, 3),
        (3, None),
        (4, 4),
    ]
    assert collect_sorted_rows(
        ordering.get_first_row_per_key(scores, ["shop"], ["units"])
    ) == [(1, 4, 2), (2, 9, -1)]
    assert collect_sorted_rows(
        ordering.get_last_row_per_key(scores, ["shop"], ["units", "item"])
    ) == [(1, 3, 5), (2, 9, -1)]
