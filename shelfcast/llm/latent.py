"""Latent semantic analysis (LSA) embeddings of passages, using a distributed randomised SVD of their TF-IDF matrix.

Terms are lower-cased alphanumeric tokens. Texts are split into strips (fixed-size chunks) of ``TERMS_PER_STRIP``
terms. A passage is a sliding window of two consecutive strips, so adjacent passages overlap by half.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    hash_pairs,
    sizes_to_group_ids,
    ranges,
)
from shelfcast.llm.tasks import Batches, sum_over_partitions, iter_text_slices
from shelfcast.llm.texts import DIGIT, TextBuffer

TERMS_PER_STRIP = 16

_BUCKET_BITS = 20
# Sentinel bucket used to pad the last strip of a text.
_BLANK_BUCKET = 1 << _BUCKET_BITS
_OVERSAMPLING = 16
_PASSAGES_PER_BATCH = 512
# Above this vocabulary size, rarer terms share columns, which keeps a rank-128 basis under 20 MB.
MAX_COLUMNS = 1 << 15


@dataclass(frozen=True)
class Passages:
    """A batch of tokenised texts, split into overlapping passages.

    ``terms`` holds the term hashes, with text ``i`` starting at ``bounds[i]``, and ``strips`` holds their hash
    buckets. Passage ``p`` belongs to text ``owners[p]``, starts at term offset ``offsets[p]`` within it, and spans
    strip ``first_strips[p]`` and the next. Every text with at least one term has at least two strips.
    """

    terms: np.ndarray
    bounds: np.ndarray
    strips: np.ndarray
    first_strips: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Passages":
        """Tokenise a column of valid UTF-8 texts and split them into passages."""
        texts = TextBuffer(pc.utf8_lower(column))
        spans = texts.runs(texts.kinds() >= DIGIT)
        terms = texts.hashes(spans.starts, spans.ends)
        n_strips = np.maximum(-(-spans.counts // TERMS_PER_STRIP), 2) * (
            spans.counts > 0
        )
        strip_bounds = sizes_to_offsets(n_strips)
        n_passages = np.maximum(n_strips - 1, 0)
        buckets = np.full(strip_bounds[-1] * TERMS_PER_STRIP, _BLANK_BUCKET)
        buckets[ranges(strip_bounds[:-1] * TERMS_PER_STRIP, spans.counts)] = (
            terms >> np.uint64(64 - _BUCKET_BITS)
        )
        strips = buckets.reshape(-1, TERMS_PER_STRIP)
        first_strips = ranges(strip_bounds[:-1], n_passages)
        offsets = ranges(0, n_passages) * TERMS_PER_STRIP
        return cls(
            terms,
            spans.bounds,
            strips,
            first_strips,
            sizes_to_group_ids(n_passages),
            offsets,
        )

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every n-gram of ``size`` terms within a text, and its start position in ``terms``."""
        hashes, width = self.terms, 1
        while step := min(width, size - width):
            hashes = hash_pairs(hashes[:-step], hashes[step:])
            width = width + step
        starts = ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - size + 1, 0)
        )
        return hashes[starts], starts

    def texts_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each term position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def passages_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the last passage containing each term position."""
        return (
            np.searchsorted(self.bounds[self.owners] + self.offsets, positions, "right")
            - 1
        )

    def surprisals(self, idf: np.ndarray) -> np.ndarray:
        """Estimate each term's surprisal (negative natural log of its corpus probability) from its strip-level IDF."""
        return idf[self.strips[self.strips != _BLANK_BUCKET]] + np.float32(
            np.log(TERMS_PER_STRIP) - 1
        )

    def in_strips(self, values: np.ndarray) -> np.ndarray:
        """Arrange per-term values in the shape of ``strips``, padded with zeros."""
        padded = np.zeros(self.strips.shape, values.dtype)
        padded[self.strips != _BLANK_BUCKET] = values
        return padded

    def add_strips(self, values: np.ndarray) -> np.ndarray:
        """Sum per-strip values into per-passage totals."""
        return values[self.first_strips] + values[self.first_strips + 1]

    @cached_property
    def parts(self) -> list[slice]:
        """Slices that split the passages into batches whose vectors fit in the CPU cache."""
        return [
            slice(start, start + _PASSAGES_PER_BATCH)
            for start in range(0, len(self.owners), _PASSAGES_PER_BATCH)
        ]


def compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket over the strips of all documents. Padding has zero weight."""

    def count_strip_frequencies(batches: Batches) -> np.ndarray:
        counts = np.zeros(_BLANK_BUCKET + 1, np.int64)
        for batch in iter_text_slices(batches):
            strips = np.sort(Passages.of(batch["text"]).strips.astype(np.int32), axis=1)
            first_in_strip = np.diff(strips, axis=1, prepend=np.int32(-1)) != 0
            np.add.at(counts, strips[first_in_strip & (strips != _BLANK_BUCKET)], 1)
            counts[_BLANK_BUCKET] += len(strips)
        return counts

    counts = sum_over_partitions(
        docs.select(make_valid_utf8("text").alias("text")),
        count_strip_frequencies,
        (_BLANK_BUCKET + 1,),
    )
    return np.append(
        1 + np.log((1 + counts[_BLANK_BUCKET]) / (1 + counts[:_BLANK_BUCKET])), 0
    ).astype(np.float32)


@dataclass(frozen=True)
class LatentSpace:
    """Term embedding table. One occurrence of a term contributes ``vectors[rows[bucket]]``.

    Out-of-vocabulary terms map to row 0, which is the zero vector.
    """

    rows: np.ndarray
    vectors: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        idf: np.ndarray,
        buckets: np.ndarray,
        rank: int,
        passes: int,
        seed: int,
    ) -> Self:
        """Find the leading right singular vectors of the passage matrix A by subspace iteration (Halko et al. 2011).

        A has one row per passage of ``text``, scaled to the L2 norm ``weight``, and the given ``buckets`` as
        columns. Each pass is one Spark job that multiplies the basis by A'A, so A is never materialised. Only
        term-by-rank matrices are collected to the driver.
        """
        buckets = np.union1d(buckets, _BLANK_BUCKET)
        buckets, positions = buckets[
            np.argsort(idf[buckets], kind="stable")
        ], np.arange(len(buckets))
        # Terms that share a column are adjacent in IDF order, so they can use the same weight.
        n_dedicated = MAX_COLUMNS // 2
        bucket_to_row = np.zeros(len(idf), np.int32)
        weights = np.zeros(min(len(buckets), MAX_COLUMNS), np.float32)
        bucket_to_row[buckets] = np.minimum(
            positions,
            n_dedicated
            + (positions - n_dedicated)
            * n_dedicated
            // max(len(buckets) - n_dedicated, n_dedicated),
        )
        weights[bucket_to_row[buckets]] = idf[buckets]
        basis = np.random.default_rng(seed).standard_normal(
            (len(weights), rank + _OVERSAMPLING), np.float32
        )
        for _ in range(passes):
            basis = _left_singular_vectors(
                _gram_product(texts, idf, bucket_to_row, basis)
            )
        return cls(bucket_to_row, basis[:, :rank] * weights[:, None])

    def with_residuals(self, idf: np.ndarray, weight: float, seed: int) -> Self:
        """Add a random projection of each term's truncated-SVD residual, scaled by ``weight``.

        In a large matrix, frequent terms dominate the leading singular vectors, so rare terms would otherwise
        contribute nothing.
        """
        full_norms = np.zeros(len(self.vectors), np.float32)
        full_norms[self.rows] = idf * (self.rows > 0)
        residual_scales = np.sqrt(
            (full_norms**2 - np.square(self.vectors).sum(axis=1)).clip(0)
            / self.vectors.shape[1]
        )
        directions = np.random.default_rng(seed).standard_normal(
            self.vectors.shape, np.float32
        )
        return replace(
            self, vectors=self.vectors + weight * residual_scales[:, None] * directions
        )

    def embed(
        self, passages: Passages, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Project each passage's TF-IDF vector, applying optional per-term ``weights`` shaped like ``strips``."""
        vectors = np.empty((len(passages.owners), self.vectors.shape[1]), np.float32)
        for passage_slice in passages.parts:
            first_strips = passages.first_strips[passage_slice]
            strip_slice = slice(first_strips[0], first_strips[-1] + 2)
            strip_vectors = np.zeros(
                (strip_slice.stop - strip_slice.start, vectors.shape[1]), np.float32
            )
            for position, rows in enumerate(self.rows[passages.strips[strip_slice]].T):
                term_vectors = self.vectors.take(rows, axis=0)
                strip_vectors += (
                    term_vectors
                    if weights is None
                    else term_vectors * weights[strip_slice, position, None]
                )
            vectors[passage_slice] = (
                strip_vectors[first_strips - first_strips[0]]
                + strip_vectors[first_strips - first_strips[0] + 1]
            )
        return vectors


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value, with zero columns beyond its rank."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    scales = (
        np.where(eigenvalues > 1e-10 * eigenvalues[-1], eigenvalues, np.inf) ** -0.5
    )
    return (matrix @ (eigenvectors * scales))[:, ::-1].astype(np.float32)


def _gram_product(
    texts: DataFrame, idf: np.ndarray, rows: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast((idf, rows, basis))

    def multiply_partition(batches: Batches) -> np.ndarray:
        weights, bucket_to_row, vectors = broadcast_arrays.value
        product = np.zeros_like(vectors)
        for batch in iter_text_slices(batches):
            passages = Passages.of(batch["text"])
            for passage_slice in passages.parts:
                first_strips = passages.first_strips[passage_slice]
                buckets = np.hstack(
                    [passages.strips[first_strips], passages.strips[first_strips + 1]]
                )
                flat_indices = buckets + np.arange(len(first_strips))[:, None] * len(
                    weights
                )
                flat_indices, frequencies = np.unique(flat_indices, return_counts=True)
                passage_ids, bucket_ids = np.divmod(flat_indices, len(weights))
                tfidf = frequencies * weights[bucket_ids]
                scales = batch["weight"].to_numpy()[
                    passages.owners[passage_slice]
                ] / np.sqrt(np.bincount(passage_ids, tfidf**2))
                active_rows, columns = np.unique(
                    bucket_to_row[bucket_ids], return_inverse=True
                )
                matrix = np.zeros((len(first_strips), len(active_rows)), np.float32)
                np.add.at(
                    matrix,
                    (passage_ids, columns),
                    tfidf * scales[passage_ids] * (bucket_to_row[bucket_ids] > 0),
                )
                product[active_rows] += matrix.T @ (matrix @ vectors[active_rows])
        return product

    total = sum_over_partitions(texts, multiply_partition, basis.shape)
    broadcast_arrays.destroy()
    return total
