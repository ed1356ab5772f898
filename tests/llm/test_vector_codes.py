"""Test product quantization against a brute-force reference that uses integer arithmetic."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfcast.llm.jobs import export_vector_codes
from shelfcast.llm.orchard import Codebook
from shelfcast.llm.vector_codes import ProductQuantizer, QuantizerSettings
from tests.llm.corpus import COLLIDING_COLUMNS, to_multiset, documents

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
SMALL_QUANTIZER_SETTINGS = QuantizerSettings(n_parts=2, n_entries=4, rounds=3, scale=8)


def brute_force_quantize(rows, options):
    """Return the trained codebooks and an (id, code, error) tuple for each row."""

    def to_subvectors(vector):
        scaled, width = [math.floor(options.scale * x) for x in vector], -(
            -len(vector) // options.n_parts
        )
        scaled += [0] * (width * options.n_parts - len(scaled))
        return [
            scaled[offset : offset + width] for offset in range(0, len(scaled), width)
        ]

    def find_nearest_centroid(subvector, codebook):
        return min(
            (sum((x - y) ** 2 for x, y in zip(subvector, centroid, strict=True)), i)
            for i, centroid in enumerate(codebook)
        )

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    split_vectors = [to_subvectors(vector) for _, vector in rows]
    codebooks = [
        list(codebook)
        for codebook in zip(*split_vectors[: options.n_entries], strict=True)
    ]
    for _ in range(options.rounds):
        for codebook, subvectors in zip(
            codebooks, zip(*split_vectors, strict=True), strict=True
        ):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for cluster_id in set(assignments):
                members = [
                    subvector
                    for subvector, index in zip(subvectors, assignments, strict=True)
                    if index == cluster_id
                ]
                codebook[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members, strict=True)
                ]
    encodings = [
        zip(*map(find_nearest_centroid, vector, codebooks), strict=True)
        for vector in split_vectors
    ]
    return codebooks, [
        (row[0], bytes(code), sum(errors))
        for row, (errors, code) in zip(rows, encodings, strict=True)
    ]


def random_rows(n_rows, dimension):
    rng = random.Random(dimension)
    return [
        (vec_id, [rng.uniform(-1, 1) for _ in range(dimension)])
        for vec_id in range(n_rows, 0, -1)
    ]


def grid_points(min_points):
    return arrays(
        np.int64,
        st.tuples(st.integers(min_points, 20), st.just(2)),
        elements=st.integers(-3, 3),
    )


@settings(deadline=None, max_examples=300)
@given(grid_points(1), grid_points(0))
def test_nearest_centroid_search_is_exact_with_ties(centroids, points):
    distances = np.square(points[:, None] - centroids).sum(axis=2)
    result = Codebook(centroids).nearest(points)
    assert result.entries.tolist() == distances.argmin(axis=1).tolist()
    assert result.errors.tolist() == distances.min(axis=1).tolist()


def test_search_prunes_most_candidates_for_points_near_a_centroid():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-4096, 4096, (256, 4))
    assert (
        Codebook(centroids)
        .nearest(centroids + rng.integers(-99, 99, centroids.shape))
        .n_distances.mean()
        < 40
    )


@pytest.mark.parametrize(
    ("dimension", "options"), [(16, QuantizerSettings()), (3, SMALL_QUANTIZER_SETTINGS)]
)
def test_codes_match_brute_force_with_edge_case_rows(spark, dimension, options):
    rows = random_rows(120, dimension)
    padding = [0.5] * (dimension - 1)
    rows += [
        rows[-1],
        (2, [0.0] * dimension),
        (None, [-0.0, *padding]),
        (500, [-1e-9, *padding]),
        (501, [1e5, *padding]),
    ]
    dropped_rows = [
        (-1, None),
        *((-2, [x, *padding]) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    unencodable_rows = [
        (-3, []),
        (-4, padding),
        (-5, [1e300, *padding]),
        (-6, [0.1] * 100_000),
    ]
    vectors_df = documents(
        spark, rows + dropped_rows + unencodable_rows, VECTORS_SCHEMA
    ).withColumnRenamed("kept", "code")

    quantizer, (codebooks, expected) = ProductQuantizer.fit(
        vectors_df, options
    ), brute_force_quantize(rows, options)
    encoded_df = quantizer.encode(vectors_df)
    assert quantizer.codebooks.tolist() == codebooks
    assert to_multiset(encoded_df.select("vec_id", "code", "error")) == to_multiset(
        expected + [(row[0], None, None) for row in unencodable_rows]
    )
    assert encoded_df.columns == [*vectors_df.columns, "error", "n_distances"]


def test_round_trip_with_fewer_vectors_than_centroids(spark):
    rows = random_rows(5, 12)
    vectors_df = documents(spark, [*rows, (9, [1.0])], VECTORS_SCHEMA)
    quantizer = ProductQuantizer.fit(vectors_df, QuantizerSettings(rounds=1))
    decoded = dict(
        quantizer.decode(quantizer.encode(vectors_df))
        .select("vec_id", "embedding")
        .collect()
    )
    assert quantizer.codebooks.shape == (8, 5, 2)
    assert decoded == {
        vec_id: pytest.approx(vector, abs=0.51 / 4096) for vec_id, vector in rows
    } | {9: None}


def test_later_batch_is_encoded_with_saved_codebooks(spark, tmp_path, out):
    rows = random_rows(60, 16)
    for name, batch in (("first", rows), ("later", rows[:7])):
        documents(spark, batch, VECTORS_SCHEMA).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    codebooks_output, (codebooks, expected) = out.output(
        "codebooks"
    ), brute_force_quantize(rows, QuantizerSettings())
    with pytest.raises(FileNotFoundError, match="No codebooks"):
        ProductQuantizer.load(codebooks_output)

    first_codes = to_multiset(export_vector_codes(spark, f"{tmp_path}/first", out.path))
    later_codes = to_multiset(
        export_vector_codes(spark, f"{tmp_path}/later", codebooks=codebooks_output.path)
    )
    quantizer = ProductQuantizer.load(codebooks_output)
    assert quantizer.codebooks.tolist() == codebooks
    assert first_codes == to_multiset((*row, quantizer.sha256) for row in expected)
    assert later_codes.total() == 7 and later_codes < first_codes


def test_quantizer_fitted_on_empty_input_returns_null_codes(spark):
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    quantizer = ProductQuantizer.fit(empty_df)
    assert quantizer.encode(empty_df).isEmpty()
    assert to_multiset(
        quantizer.encode(documents(spark, [(1, [1.0])], VECTORS_SCHEMA)).drop(
            "embedding"
        )
    ) == to_multiset([(1, *COLLIDING_COLUMNS, None, None, None)])
