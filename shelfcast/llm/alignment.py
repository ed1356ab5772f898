"""Token alignment between two tokenizers over a corpus, for cross-tokenizer model distillation.

``TokenAligner.tokenize`` encodes each text once and materializes the token ids. The other steps scan that table and
align its rows within each task (see ``token_groups``), so neither texts nor tokens are shuffled. Id pair counts are
pre-aggregated map-side, so frequent pairs do not become hot keys.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    struct,
    try_validate_utf8,
)

from shelfcast.llm.arrays import sizes_to_offsets, sizes_to_group_ids, ranges
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    materialize_step,
    iter_text_slices,
)
from shelfcast.llm.token_groups import Side, TokenGroups
from shelfcast.llm.tokenizer_pair import tokenizer_pair

# At this limit, the broadcast is about 35 MB and uses about 100 MB of memory per worker.
MAX_BROADCAST_PAIRS = 2_000_000

_MAX_BUFFERED_PAIRS = 1 << 20
_ID_BITS = 32

AlignedBatches = Iterator[tuple[pa.RecordBatch, TokenGroups]]


class TokenAligner:
    """Aligns tokenizer A (a byte-level ``tokenizers`` JSON file) with tokenizer B (a SentencePiece model file).

    Both files are read on the driver and broadcast. Offsets are UTF-8 byte offsets into the space-prefixed text.
    """

    def __init__(self, spark: SparkSession, a_file: str, b_file: str):
        vocabularies = (
            Path(a_file).read_text(encoding="utf-8"),
            Path(b_file).read_bytes(),
        )
        self._vocabularies = spark.sparkContext.broadcast(vocabularies)
        pair = tokenizer_pair(*vocabularies)
        self.id_type = pair.id_type
        self._sizes = pair.sizes
        self._spellings = pair.spellings

    def tokenize(self, docs: DataFrame) -> DataFrame:
        """Materialize and return the tokens table: a unique ``row_id``, ``doc_id``, ``a_ids`` and ``b_ids``.

        Token ids are packed as ``id_type``. A text yields no tokens if it is null, empty or invalid UTF-8, or if
        either tokenizer fails to round-trip it byte for byte. Texts are never truncated. Each row is treated as a
        document, even if its id is null or duplicated. Other columns are ignored; empty input gives empty output.
        """
        vocabularies = self._vocabularies

        def encode(batches: Batches) -> Batches:
            pair = tokenizer_pair(*vocabularies.value)
            for rows in iter_text_slices(batches, limit=3 * SLICE_BYTES):
                a_ids, b_ids = pair.encode(rows["text"])
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "a_ids": a_ids, "b_ids": b_ids}
                )

        texts = docs.select("doc_id", try_validate_utf8("text").alias("text"))
        encoded = map_batches(
            texts, encode, f"{_doc_id_ddl(docs)}, a_ids binary, b_ids binary"
        )
        return materialize_step(
            encoded.select(monotonically_increasing_id().alias("row_id"), "*"), "tokens"
        )

    def groups(self, tokens: DataFrame) -> DataFrame:
        """Return one row per aligned token group.

        Each row has the document ids, a 0-based ``group_no``, byte offsets ``start`` and ``end``, and both id lists.
        """

        def explode_groups(aligned: AlignedBatches) -> Batches:
            for rows, groups in aligned:
                counts = np.diff(groups.bounds)
                offsets = np.append(0, groups.ends)
                doc_starts = np.repeat(offsets[groups.bounds[:-1]], counts)
                yield _append_columns(
                    rows.take(sizes_to_group_ids(counts)),
                    group_no=ranges(0, counts),
                    start=offsets[:-1] - doc_starts,
                    end=offsets[1:] - doc_starts,
                    a_ids=pa.ListArray.from_arrays(
                        groups.a_cuts, groups.a.ids.astype(np.int32)
                    ),
                    b_ids=pa.ListArray.from_arrays(
                        groups.b_cuts, groups.b.ids.astype(np.int32)
                    ),
                )

        fields = (
            "group_no long, start long, end long, a_ids array<int>, b_ids array<int>"
        )
        return self._map(
            tokens, explode_groups, f"row_id long, {_doc_id_ddl(tokens)}, {fields}"
        )

    def links(self, tokens: DataFrame) -> DataFrame:
        """Return one row per alignment link, with its document and the 0-based positions and ids of both tokens."""

        def explode_links(aligned: AlignedBatches) -> Batches:
            for rows, groups in aligned:
                a_indices, b_indices, offsets = groups.links()
                doc_indices = sizes_to_group_ids(np.diff(offsets))
                yield _append_columns(
                    rows.take(doc_indices),
                    a_position=a_indices - groups.a.bounds[doc_indices],
                    b_position=b_indices - groups.b.bounds[doc_indices],
                    a_id=groups.a.ids[a_indices].astype(np.int32),
                    b_id=groups.b.ids[b_indices].astype(np.int32),
                )

        fields = "a_position long, b_position long, a_id int, b_id int"
        return self._map(
            tokens, explode_links, f"row_id long, {_doc_id_ddl(tokens)}, {fields}"
        )

    def examples(self, tokens: DataFrame) -> DataFrame:
        """Return one training example per document: ``a_ids``, ``b_ids`` and the group index of each token.

        ``a_groups`` and ``b_groups`` are 0-based, so they can be used to sum token losses by group. A document
        without tokens has empty lists.
        """

        def build_examples(aligned: AlignedBatches) -> Batches:
            for rows, groups in aligned:
                group_ids = ranges(0, np.diff(groups.bounds)).astype(np.int32)
                columns = {}
                for name, side, splits in (
                    ("a", groups.a, groups.a_cuts),
                    ("b", groups.b, groups.b_cuts),
                ):
                    columns[f"{name}_ids"] = pa.ListArray.from_arrays(
                        side.bounds, side.ids.astype(np.int32)
                    )
                    columns[f"{name}_groups"] = pa.ListArray.from_arrays(
                        side.bounds, group_ids.repeat(np.diff(splits))
                    )
                yield _append_columns(rows, **columns)

        fields = "a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>"
        return self._map(
            tokens, build_examples, f"row_id long, {_doc_id_ddl(tokens)}, {fields}"
        )

    def describe(self, tokens: DataFrame) -> DataFrame:
        """Summarize each document: token counts ``n_a`` and ``n_b``, ``n_groups``, and a ``groups`` string.

        ``groups`` is formatted as ``1,2|7;3|8,9``. A document without tokens has zero counts and an empty string.
        """

        def summarize(aligned: AlignedBatches) -> Batches:
            for rows, groups in aligned:
                n_a, n_b, n_groups = (
                    np.diff(part.bounds) for part in (groups.a, groups.b, groups)
                )
                yield _append_columns(
                    rows, n_a=n_a, n_b=n_b, n_groups=n_groups, groups=groups.spelled()
                )

        fields = "n_a long, n_b long, n_groups long, groups string"
        return self._map(
            tokens, summarize, f"row_id long, {_doc_id_ddl(tokens)}, {fields}"
        )

    def count_pairs(self, tokens: DataFrame) -> DataFrame:
        """Materialize and return the link ``count`` of each linked (``a_id``, ``b_id``) pair.

        ``is_best`` flags the highest count per ``b_id``, including ties. Those rows map B's vocabulary to A's.
        """

        def pre_aggregate(aligned: AlignedBatches) -> Batches:
            partial_counts = []
            for _, groups in aligned:
                pairs, counts = np.unique(
                    _linked_pair_keys(groups)[0], return_counts=True
                )
                partial_counts.append(pa.table({"pair": pairs, "count": counts}))
                if sum(map(len, partial_counts)) > _MAX_BUFFERED_PAIRS:
                    partial_counts = [_merge_pair_counts(partial_counts)]
                    if 2 * len(partial_counts[0]) > _MAX_BUFFERED_PAIRS:
                        yield from partial_counts.pop().to_batches()
            if partial_counts:
                yield from _merge_pair_counts(partial_counts).to_batches()

        totals = (
            self._map(tokens, pre_aggregate, "pair long, count long")
            .groupBy("pair")
            .agg(F.sum("count").alias("count"))
        )
        a_id = shiftright("pair", _ID_BITS)
        b_id = F.col("pair") % (1 << _ID_BITS)
        counts = totals.select(
            a_id.cast("int").alias("a_id"), b_id.cast("int").alias("b_id"), "count"
        )
        # Each window partition is bounded by the size of A's vocabulary.
        is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        return materialize_step(counts.withColumn("is_best", is_best), "pair-counts")

    def map_vocabulary(self, counts: DataFrame) -> DataFrame:
        """Map each ``b_id`` to its most frequently linked ``a_id`` in ``counts``, breaking ties by lowest id.

        Also returns the bytes of both tokens, the B id's ``n_links``, and the ``share`` of those links that go to
        the selected A id. A B id that is absent from the corpus has zero links and a null A id and share.
        """
        a_vocab, b_vocab = (
            counts.sparkSession.createDataFrame(
                pa.table(
                    {
                        f"{name}_id": np.arange(len(side), dtype=np.int32),
                        f"{name}_bytes": side.cast(pa.binary()),
                    }
                )
            )
            for name, side in zip("ab", self._spellings, strict=True)
        )
        best_matches = counts.groupBy("b_id").agg(
            max_by("a_id", struct("count", -F.col("a_id"))).alias("a_id"),
            F.sum("count").alias("n_links"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        mapped = b_vocab.join(
            best_matches.join(a_vocab, "a_id"), "b_id", "left"
        ).fillna(0, ["n_links"])
        return mapped.select("b_id", "b_bytes", "a_id", "a_bytes", "n_links", "share")

    def score(
        self,
        tokens: DataFrame,
        counts: DataFrame,
        max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
    ) -> DataFrame:
        """Return per ``row_id`` the ``n_links``, ``n_best`` (``is_best`` links) and ``count_sum`` (sum of pair counts).

        ``counts`` is the output of ``count_pairs`` for this or another corpus; missing pairs count as 0. The most
        frequent pairs are broadcast to avoid join skew, and the rest are looked up with a join.
        The result does not depend on ``max_broadcast_pairs``.
        """
        counts = counts.select(
            _pair_key().alias("pair"), "count", F.col("is_best").cast("byte")
        )
        broadcast_all = counts.count() <= max_broadcast_pairs
        frequent = (
            counts
            if broadcast_all
            else counts.orderBy(desc("count"), "pair").limit(max_broadcast_pairs)
        )
        lookup = tokens.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in frequent.toArrow()]
        )

        def score_links(aligned: AlignedBatches) -> Batches:
            # get_indexer returns -1 for missing pairs, so append a zero for that index to select.
            pair_index, (totals, is_best) = pd.Index(lookup.value[0]), (
                np.append(col, 0) for col in lookup.value[1:]
            )
            for rows, groups in aligned:
                pairs, offsets = _linked_pair_keys(groups)
                indices = pair_index.get_indexer(pairs)
                misses = np.flatnonzero(indices < 0)
                yield _append_columns(
                    rows.select(["row_id"]),
                    n_links=np.diff(offsets),
                    n_best=np.diff(sizes_to_offsets(is_best[indices])[offsets]),
                    count_sum=np.diff(sizes_to_offsets(totals[indices])[offsets]),
                    rare=pa.ListArray.from_arrays(
                        np.searchsorted(misses, offsets), pairs[misses]
                    ),
                )

        scores = self._map(
            tokens,
            score_links,
            "row_id long, n_links long, n_best long, count_sum long, rare array<long>",
        )
        if broadcast_all:
            return scores.drop("rare")
        scores = materialize_step(scores, "link-scores")
        rare_counts = scores.select("row_id", explode("rare").alias("pair")).join(
            counts, "pair"
        )
        partial_scores = scores.drop("rare").union(
            rare_counts.select("row_id", lit(0), "is_best", "count")
        )
        return partial_scores.groupBy("row_id").agg(
            *(F.sum(name).alias(name) for name in partial_scores.columns[1:])
        )

    def _map(
        self, tokens: DataFrame, func: Callable[[AlignedBatches], Batches], schema: str
    ) -> DataFrame:
        """Apply ``func`` to batches of ``row_id`` and ``doc_id``, each paired with its aligned token groups."""
        id_type, (a_sizes, b_sizes) = self.id_type, self._sizes

        def align(batches: Batches) -> AlignedBatches:
            for rows in iter_text_slices(batches, "a_ids", SLICE_BYTES // 8):
                a = Side.of(rows["a_ids"], id_type, a_sizes)
                b = Side.of(rows["b_ids"], id_type, b_sizes)
                yield rows.select(["row_id", "doc_id"]), TokenGroups(a, b)

        ids = tokens.select("row_id", "doc_id", "a_ids", "b_ids")
        return map_batches(ids, lambda batches: func(align(batches)), schema)


def _doc_id_ddl(df: DataFrame) -> str:
    return f"doc_id {df.select('doc_id').schema[0].dataType.simpleString()}"


def _append_columns(
    rows: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(rows.schema.names, rows.columns, strict=True)) | columns
    )


def _pair_key() -> Column:
    return shiftleft(F.col("a_id").cast("long"), _ID_BITS) + F.col("b_id")


def _linked_pair_keys(groups: TokenGroups) -> tuple[np.ndarray, np.ndarray]:
    """Return each link's two ids packed into one key, as in ``_pair_key``, and the link offsets per document."""
    a_indices, b_indices, offsets = groups.links()
    return (
        groups.a.ids[a_indices].astype(np.int64) << _ID_BITS | groups.b.ids[b_indices],
        offsets,
    )


def _merge_pair_counts(partial_counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"pair": totals["pair"], "count": totals["count_sum"]})
