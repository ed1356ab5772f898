"""Compress embeddings to a few bytes each with product quantization (Jegou et al. 2011).

Each vector is split into subvectors, and each subvector is replaced by the index of the nearest centroid in its
subspace's codebook, found with Orchard's algorithm. Components are converted to fixed-point integers first, so sums
are order-independent and the same vectors produce the same codes on any cluster.

Each training iteration scans all vectors once. Tasks compute partial sums of the subvectors assigned to each centroid.
Only those sums are shuffled and collected, never the vectors, so unbalanced clusters do not cause data skew.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lit,
    size,
)

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    to_struct_array,
    to_binary,
)
from shelfcast.llm.orchard import Codebook, NearestMatches
from shelfcast.llm.tasks import Batches, map_batches, unique_column_name
from shelfcast.sources import files
from shelfcast.sources.outputs import Output
from shelfcast.sources.workspace import ship_library

_CODE_SCHEMA = "code binary, error long, n_distances long"
_CODEBOOKS_FILE_NAME = "codebooks.json"


@dataclass(frozen=True)
class QuantizerSettings:
    """Subvectors per vector, centroids per codebook, training iterations, and the fixed-point scale factor."""

    n_parts: int = 8
    n_entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self):
        if not 1 <= self.n_entries <= 256:
            raise ValueError(
                "A code has one byte for each part, so a codebook holds 1 to 256 entries."
            )

    @property
    def max_squared_length(self) -> float:
        """The squared norm limit on fixed-point vectors that keeps distances and errors from overflowing 64 bits."""
        return 2.0**61 / max(self.n_parts + 1, 8)


@dataclass(frozen=True)
class ProductQuantizer:
    """A quantizer for vectors of size ``dimension``, with integer ``codebooks`` indexed by subspace, centroid and component."""

    codebooks: np.ndarray
    dimension: int
    settings: QuantizerSettings

    @classmethod
    def fit(
        cls, vectors: DataFrame, settings: QuantizerSettings = QuantizerSettings()
    ) -> Self:
        """Train on every ``embedding`` that ``encode`` can encode. ``vectors`` is scanned once per iteration.

        The dimension is the most common nonzero length, with ties going to the larger one. Vectors are zero-padded
        if it is not divisible by ``n_parts``. Centroids are initialized from the vectors with the lowest ``vec_id``
        (nulls last, ties broken by embedding), so codebooks are smaller if there are too few vectors. Each iteration
        moves a centroid to the mean of its subvectors, rounded down, and leaves unused centroids unchanged. Duplicate
        rows all count, other columns are ignored, and empty input gives empty codebooks.
        """
        training_df = vectors.select("vec_id", _embedding_as_doubles())
        grouped_by_length = training_df.filter(
            _is_valid_embedding() & (size("embedding") > 0)
        ).groupBy(size("embedding").alias("length"))
        most_common = (
            grouped_by_length.count().orderBy(desc("count"), desc("length")).first()
        )
        dimension = most_common["length"] if most_common else 0
        empty_codebooks = np.zeros(
            (settings.n_parts, 0, -(-dimension // settings.n_parts)), np.int64
        )
        quantizer = cls(empty_codebooks, dimension, settings)._started(training_df)
        for _ in range(settings.rounds if quantizer.codebooks.size else 0):
            quantizer = quantizer._refined(training_df.select("embedding"))
        return quantizer

    @classmethod
    def load(cls, source: Output) -> Self:
        """Load a quantizer written by ``save``, to decode stored codes or encode new vectors with the same codebooks."""
        if not source.exists():
            raise FileNotFoundError(f"No codebooks have been saved at {source.path}")
        state = json.loads(
            files.read_text(
                source.spark, f"{source.folders()[0]}/{_CODEBOOKS_FILE_NAME}"
            )
        )
        codebooks = np.array(state["components"], np.int64).reshape(state["shape"])
        return cls(
            codebooks, state["dimension"], QuantizerSettings(**state["settings"])
        )

    def save(self, target: Output) -> None:
        """Publish the codebooks and their settings as one JSON file."""
        state = {
            "dimension": self.dimension,
            "settings": asdict(self.settings),
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        target.publish(
            lambda folder: files.create_text(
                target.spark, f"{folder}/{_CODEBOOKS_FILE_NAME}", json.dumps(state)
            )
        )

    @property
    def sha256(self) -> str:
        """A fingerprint of the codebooks: the hex digest of all components as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.ravel().tolist())).encode()
        ).hexdigest()

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Add ``code`` (one byte per subvector), its squared ``error`` in fixed-point units, and ``n_distances`` computed.

        Rows whose ``embedding`` is null or has a null or non-finite component are dropped. If an embedding has the
        wrong dimension or is too large for exact arithmetic (by default, a norm above 120,000), the row is kept with
        nulls in all three columns. Ties go to the lower centroid index. Existing columns with these names are
        overwritten and all others are preserved. Empty input gives an empty result.
        """
        ship_library(vectors.sparkSession)
        broadcast_quantizer = vectors.sparkSession.sparkContext.broadcast(self)
        temp_col_name = unique_column_name(vectors, "encoded")

        @arrow_udf(_CODE_SCHEMA)
        def encode(embeddings: pa.Array) -> pa.Array:
            return broadcast_quantizer.value._codes(embeddings)

        encoded = vectors.filter(_is_valid_embedding()).withColumn(
            temp_col_name, encode.asNondeterministic()(_embedding_as_doubles())
        )
        fields = encoded.schema[temp_col_name].dataType.names
        return encoded.withColumns(
            {field: col(temp_col_name)[field] for field in fields}
        ).drop(temp_col_name)

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add or replace ``embedding`` with the vector reconstructed from each ``code``, or null for a null code."""
        ship_library(codes.sparkSession)
        broadcast_quantizer = codes.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("array<float>")
        def decode(code_array: pa.Array) -> pa.Array:
            return broadcast_quantizer.value._vectors(code_array)

        return codes.withColumn("embedding", decode("code"))

    def _started(self, training_df: DataFrame) -> Self:
        def add_subvectors(batches: Batches) -> Batches:
            for batch in batches:
                is_encodable, subvectors = self._parts(batch["embedding"])
                offsets = (
                    np.arange(len(subvectors) + 1)
                    * self.codebooks.shape[0]
                    * self.codebooks.shape[2]
                )
                yield batch.filter(is_encodable).append_column(
                    "parts", to_binary(subvectors.ravel(), offsets)
                )

        subvectors_df = map_batches(
            training_df, add_subvectors, f"{training_df.schema.toDDL()}, parts binary"
        )
        seed_rows = (
            subvectors_df.orderBy(asc_nulls_last("vec_id"), "embedding")
            .select("parts")
            .take(self.settings.n_entries)
        )
        n_parts, _, subvector_dim = self.codebooks.shape
        centroids = np.frombuffer(
            b"".join(row.parts for row in seed_rows), np.int64
        ).reshape(len(seed_rows), n_parts, subvector_dim)
        return replace(self, codebooks=centroids.swapaxes(0, 1).copy())

    def _refined(self, training_df: DataFrame) -> Self:
        # An extra slot after each centroid's components holds the number of subvectors assigned to it.
        shape = *self.codebooks.shape[:2], self.codebooks.shape[2] + 1

        def compute_partial_sums(batches: Batches) -> Batches:
            partial_sums = np.zeros(shape, np.int64)
            for batch in batches:
                _, subvectors = self._parts(batch["embedding"])
                for subspace, matches in enumerate(self._search(subvectors)):
                    np.add.at(
                        partial_sums[subspace, :, :-1],
                        matches.entries,
                        subvectors[:, subspace],
                    )
                    partial_sums[subspace, :, -1] += np.bincount(
                        matches.entries, minlength=shape[1]
                    )
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(partial_sums),
                    "total": partial_sums[partial_sums != 0],
                }
            )

        cell_totals = (
            map_batches(training_df, compute_partial_sums, "cell long, total long")
            .groupBy("cell")
            .sum("total")
            .toArrow()
        )
        totals = np.zeros(shape, np.int64)
        totals.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        return replace(
            self, codebooks=np.where(counts > 0, sums // counts.clip(1), self.codebooks)
        )

    @cached_property
    def _searchable(self) -> list[Codebook]:
        return [Codebook(centroids) for centroids in self.codebooks]

    def _search(self, subvectors: np.ndarray) -> Iterator[NearestMatches]:
        return (
            codebook.nearest(subvectors[:, subspace])
            for subspace, codebook in enumerate(self._searchable)
        )

    def _parts(self, embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of encodable vectors and their fixed-point values, indexed by vector, subspace and component."""
        n_parts, _, subvector_dim = self.codebooks.shape
        lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
        is_encodable = (lengths == self.dimension) & (lengths > 0)
        values = (
            embeddings.filter(is_encodable)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(is_encodable.sum(), self.dimension)
        )
        with np.errstate(over="ignore", invalid="ignore"):
            scaled = np.floor(values * self.settings.scale)
            in_range = np.square(scaled).sum(axis=1) <= self.settings.max_squared_length
        is_encodable[is_encodable] = in_range
        padded = np.pad(
            scaled[in_range].astype(np.int64),
            ((0, 0), (0, n_parts * subvector_dim - self.dimension)),
        )
        return is_encodable, padded.reshape(len(padded), n_parts, subvector_dim)

    def _codes(self, embeddings: pa.Array) -> pa.Array:
        is_encodable, subvectors = self._parts(embeddings)
        search_results = np.zeros((3, len(subvectors), self.settings.n_parts), np.int64)
        for subspace, matches in enumerate(
            self._search(subvectors) if self.codebooks.size else ()
        ):
            search_results[:, :, subspace] = (
                matches.entries,
                matches.errors,
                matches.n_distances,
            )
        centroid_ids, errors, n_distances = search_results
        codes = to_binary(
            centroid_ids.astype(np.uint8).ravel(),
            np.arange(len(subvectors) + 1) * self.settings.n_parts,
        )
        row_indices = pa.array(
            np.cumsum(is_encodable) - 1, mask=~is_encodable | (self.codebooks.size == 0)
        )
        return to_struct_array(
            code=codes, error=errors.sum(axis=1), n_distances=n_distances.sum(axis=1)
        ).take(row_indices)

    def _vectors(self, codes: pa.Array) -> pa.Array:
        n_parts, _, subvector_dim = self.codebooks.shape
        centroid_ids = from_binary(codes.drop_null(), np.uint8)[0].reshape(-1, n_parts)
        scaled = self.codebooks[np.arange(n_parts), centroid_ids].reshape(
            len(centroid_ids), n_parts * subvector_dim
        )[:, : self.dimension]
        # Values were rounded down, so the midpoint of each quantization interval is the best estimate.
        values = ((scaled + 0.5) / self.settings.scale).astype(np.float32).ravel()
        offsets = sizes_to_offsets(
            codes.is_valid().to_numpy(zero_copy_only=False) * self.dimension
        )
        return pa.ListArray.from_arrays(offsets, values, mask=codes.is_null())


def _embedding_as_doubles() -> Column:
    return col("embedding").cast("array<double>").alias("embedding")


def _is_valid_embedding() -> Column:
    """Check that the embedding is not null and all its components are finite. Spark orders NaN above infinity."""
    has_no_nulls = array_contains(_embedding_as_doubles(), float("nan")).isNotNull()
    max_abs_value = greatest(array_max("embedding"), -array_min("embedding"), lit(0.0))
    return has_no_nulls & (max_abs_value < float("inf"))
