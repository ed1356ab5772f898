"""Language identification from words, with backoff to character n-grams for out-of-vocabulary words.

Implements the word-first backoff method of Jauhiainen et al. (2016). A word seen in any training language is
scored by its log frequency in each language. Any other word gets the mean score of its longest character
n-grams that are in the model. A language is penalised for each known feature it lacks, and the language with
the highest total over all words is predicted.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    log10,
    log2,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    rank,
    struct,
    transform,
    try_element_at,
    when,
)

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    hash_pairs,
    sizes_to_group_ids,
    ranges,
    to_struct_array,
)
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    materialize_step,
    make_text_udf,
    iter_text_slices,
)
from shelfcast.llm.texts import LETTER, MARK, TextBuffer
from shelfcast.sources.workspace import create_small_dataframe

UNDETERMINED = "und"

# Feature types are keyed by size: the character length for an n-gram, or this sentinel for a whole word.
_WORD_FEATURE_SIZE = 0
# A missing feature scores this far (in log10 frequency) below the model's rarest feature of the same size.
_PENALTY = 0.5

_PARTIAL_SCORES_SCHEMA = "decided boolean, sums array<double>, others array<struct<word: long, spelled: binary, uses: long>>"


@dataclass(frozen=True)
class LanguageSettings:
    """The maximum character n-gram length and the maximum number of features to broadcast across all languages.

    Training does not sample text or prune features. ``max_features`` is split evenly across feature sizes and filled
    in descending frequency order. The remaining features are looked up with joins, so it does not affect predictions.
    """

    max_ngram: int = 5
    max_features: int = 2_000_000


@dataclass(frozen=True)
class _FeatureTable:
    """Sparse lookup from feature hash to the languages it occurs in and their gains (score above the penalty)."""

    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, languages: np.ndarray, gains: np.ndarray
    ) -> "_FeatureTable":
        order = np.argsort(features)
        run_starts, run_lengths = find_equal_runs(features[order])
        return cls(
            pd.Index(features[order][run_starts]),
            sizes_to_offsets(run_lengths),
            languages[order],
            gains[order],
        )

    def mean_gains(
        self, hashes: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or zeros if it has none."""
        feature_ids = self.features.get_indexer(hashes)
        feature_ids, word_ids = (
            feature_ids[feature_ids >= 0],
            word_ids[feature_ids >= 0],
        )
        entry_counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
        entries = ranges(self.bounds[feature_ids], entry_counts)
        flat_indices = (
            np.repeat(word_ids, entry_counts) * shape[1] + self.languages[entries]
        )
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.bincount(word_ids, minlength=shape[0]).clip(1)[:, None]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: languages in descending order of training word count, and one lookup table per feature size.

    If the tables contain only the frequent features, ``all_features`` holds the full materialized model.
    """

    languages: list[str]
    tables: list[_FeatureTable]
    all_features: DataFrame | None = None

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns, skipping rows where either is null."""
        train_docs = labelled_docs.select(
            make_valid_utf8("text").alias("text"), "lang"
        ).where(col("lang").isNotNull())
        total_count = F.sum("count").alias("count")
        word_counts = map_batches(
            train_docs, _count_words, "lang string, word binary, count long"
        )
        word_counts = word_counts.groupBy("lang", "word").agg(total_count)
        count_features = partial(_count_features, max_ngram=settings.max_ngram)
        partial_counts = map_batches(
            word_counts,
            count_features,
            "lang string, size int, feature long, count long",
        )
        feature_counts = materialize_step(
            partial_counts.groupBy("lang", "size", "feature").agg(total_count),
            "features",
        )

        languages, model = _compute_feature_gains(feature_counts)
        top_features, is_complete = _select_top_features(
            model, settings.max_features // (settings.max_ngram + 1)
        )
        entries = top_features.select("size", "feature", explode("gains")).toArrow()
        sizes, hashes, lang_ids, gains = (
            column.to_numpy() for column in entries.columns
        )
        size_masks = (sizes == size for size in range(settings.max_ngram + 1))
        tables = [
            _FeatureTable.of(hashes[mask].view(np.uint64), lang_ids[mask], gains[mask])
            for mask in size_masks
        ]
        return cls(languages, tables, None if is_complete else model)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred`` and ``score`` (that language's normalised likelihood) for every row.

        Predictions depend only on the text. Text that is null or has no letters gets ``und`` with score 0, as
        does all text if the model is empty. Ties are broken by higher training word count, then by language
        name. Ids may be null or duplicated, and empty input produces empty output.
        """
        if self.all_features is not None:
            return self._predict_with_joins(docs)
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        identify_udf = make_text_udf(
            spark,
            lambda column: broadcast_model.value.identify(column),
            "lang_pred string, score double",
        )
        return docs.select(
            "doc_id", identify_udf(make_valid_utf8("text")).alias("found")
        ).select("doc_id", "found.*")

    def identify(self, column: pa.Array) -> pa.Array:
        """Predict languages for one slice of texts using only ``tables``. Unlike ``predict``, ignores ``all_features``."""
        texts = TextBuffer(pc.utf8_lower(column))
        char_classes = texts.kinds()
        words = texts.runs(char_classes >= MARK)
        codes, hashes = pd.factorize(texts.hashes(words.starts, words.ends))
        representatives = _representative_indices(codes, len(hashes))
        n_languages = max(len(self.languages), 1)

        gains = self.tables[_WORD_FEATURE_SIZE].mean_gains(
            hashes, np.arange(len(hashes)), (len(hashes), n_languages)
        )
        unknown = np.arange(len(hashes))
        for size in range(len(self.tables) - 1, _WORD_FEATURE_SIZE, -1):
            unknown = unknown[~gains[unknown].any(axis=1)]
            padded_words = _pad_words(
                texts.extract(
                    words.starts[representatives[unknown]],
                    words.ends[representatives[unknown]],
                )
            )
            gains[unknown] = self.tables[size].mean_gains(
                *_hash_char_ngrams(padded_words, size), (len(unknown), n_languages)
            )

        scores = np.stack(
            [
                np.bincount(words.owners, gain[codes], len(texts))
                for gain in gains.T.copy()
            ],
            axis=1,
        )
        confidence = 1 / (10.0 ** (scores - scores.max(axis=1, keepdims=True))).sum(
            axis=1
        )
        has_prediction = np.logical_or.reduceat(
            char_classes == LETTER, texts.starts
        ) & bool(self.languages)
        labels = pa.array([UNDETERMINED, *self.languages])
        return to_struct_array(
            lang_pred=labels.take((scores.argmax(axis=1) + 1) * has_prediction),
            score=confidence * has_prediction,
        )

    def _predict_with_joins(self, docs: DataFrame) -> DataFrame:
        """Score frequent words in one scan using the broadcast tables, and shuffle only the remaining words."""
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(replace(self, all_features=None))
        score_udf = make_text_udf(
            spark,
            lambda column: broadcast_model.value._score_frequent_words(column),
            _PARTIAL_SCORES_SCHEMA,
        )
        partial_scores = docs.select(
            "doc_id", score_udf(make_valid_utf8("text")).alias("found")
        ).select("doc_id", "found.*")
        partial_scores = materialize_step(
            partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_words = partial_scores.select("row", inline("others"))

        known_words = self.all_features.where(col("size") == _WORD_FEATURE_SIZE).select(
            col("feature").alias("word"), "gains"
        )
        unknown_words = (
            rare_words.select("word", "spelled")
            .distinct()
            .join(known_words, "word", "left_anti")
        )
        ngrams = map_batches(
            unknown_words,
            lambda batches: broadcast_model.value._back_off(batches),
            "word long, size int, feature long",
        )
        gains = materialize_step(
            known_words.union(_mean_ngram_gains(ngrams, self.all_features)), "gains"
        )
        # Force a sort-merge join: the gains are small on disk but too large in memory to broadcast.
        joined = rare_words.join(gains.hint("merge"), "word")
        rare_gains = joined.select(
            "row", "uses", explode("gains").alias("number", "gain")
        ).groupBy("row", "number")
        rare_gains = (
            rare_gains.agg(F.sum(col("uses") * col("gain")).alias("gain"))
            .groupBy("row")
            .agg(_gain_map())
        )

        sums = transform(
            "sums",
            lambda score, lang_id: score
            + coalesce(try_element_at("gains", lang_id), lit(0.0)),
        )
        total_scores = partial_scores.join(
            rare_gains.hint("merge"), "row", "left"
        ).select("doc_id", "decided", sums.alias("sums"))
        best_lang = get(
            lit(self.languages), array_position("sums", col("best")).cast("int") - 1
        )
        confidence = 1 / aggregate(
            "sums", lit(0.0), lambda acc, score: acc + F.pow(10.0, score - col("best"))
        )
        return total_scores.withColumn("best", array_max("sums")).select(
            "doc_id",
            when(col("decided"), best_lang).otherwise(UNDETERMINED).alias("lang_pred"),
            when(col("decided"), confidence).otherwise(0.0).alias("score"),
        )

    def _score_frequent_words(self, column: pa.Array) -> pa.Array:
        """Return each text's per-language score over the words in the table, and its remaining words with counts."""
        texts = TextBuffer(pc.utf8_lower(column))
        char_classes = texts.kinds()
        words = texts.runs(char_classes >= MARK)
        codes, hashes = pd.factorize(texts.hashes(words.starts, words.ends))
        gains = self.tables[_WORD_FEATURE_SIZE].mean_gains(
            hashes, np.arange(len(hashes)), (len(hashes), len(self.languages))
        )
        scores = np.stack(
            [
                np.bincount(words.owners, gain[codes], len(texts))
                for gain in gains.T.copy()
            ],
            axis=1,
        )

        missing = np.flatnonzero(~gains.any(axis=1)[codes])
        text_word_keys = words.owners[missing] * len(hashes) + codes[missing]
        _, first_indices, counts = np.unique(
            text_word_keys, return_index=True, return_counts=True
        )
        indices = missing[first_indices]
        word_bytes = texts.extract(words.starts[indices], words.ends[indices])
        rare_words = to_struct_array(
            word=hashes[codes[indices]].view(np.int64), spelled=word_bytes, uses=counts
        )
        return to_struct_array(
            decided=np.logical_or.reduceat(char_classes == LETTER, texts.starts),
            sums=pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * len(self.languages),
                scores.ravel().astype(float),
            ),
            others=pa.ListArray.from_arrays(
                sizes_to_offsets(
                    np.bincount(words.owners[indices], minlength=len(texts))
                ),
                rare_words,
            ),
        )

    def _back_off(self, batches: Batches) -> Batches:
        """Yield each word's n-grams from longest to shortest, stopping after the first size with a match in ``tables``."""
        for batch in iter_text_slices(batches, "spelled"):
            for size in range(len(self.tables) - 1, _WORD_FEATURE_SIZE, -1):
                hashes, row_indices = _hash_char_ngrams(
                    _pad_words(batch["spelled"]), size
                )
                words = batch["word"].take(row_indices)
                sizes = np.full(len(row_indices), size, np.int32)
                yield pa.record_batch(
                    {"word": words, "size": sizes, "feature": hashes.view(np.int64)}
                )
                matched_rows = row_indices[
                    self.tables[size].features.get_indexer(hashes) >= 0
                ]
                batch = batch.filter(
                    np.bincount(matched_rows, minlength=len(batch)) == 0
                )


def _representative_indices(codes: np.ndarray, n_distinct: int) -> np.ndarray:
    """Return the index of one occurrence of each distinct code."""
    indices = np.empty(n_distinct, np.int64)
    indices[codes] = np.arange(len(codes))
    return indices


def _pad_words(words: pa.Array) -> TextBuffer:
    """Pad each word with spaces so that n-grams capture word boundaries."""
    return TextBuffer(
        pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
    )


def _hash_char_ngrams(words: TextBuffer, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and word index of every n-gram of ``size`` characters, excluding padding-only unigrams."""
    char_offsets = np.flatnonzero(words.starts_character())
    bounds = np.searchsorted(char_offsets, words.offsets)
    margin = int(size == 1)
    counts = np.maximum(np.diff(bounds) - size - 2 * margin, 0)
    ngram_starts = ranges(bounds[:-1] + margin, counts)
    return words.hashes(
        char_offsets[ngram_starts], char_offsets[ngram_starts + size]
    ), sizes_to_group_ids(counts)


def _factorize_by_language(
    lang: pa.Array, row_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (language, hash) pairs, returning their codes and the index of one occurrence of each distinct pair."""
    lang_ids = lang.dictionary_encode().indices.to_numpy().astype(np.uint64)
    codes, distinct = pd.factorize(hash_pairs(lang_ids[row_indices], hashes))
    return codes, _representative_indices(codes, len(distinct))


def _count_words(batches: Batches) -> Batches:
    for batch in iter_text_slices(batches, limit=4 * SLICE_BYTES):
        texts = TextBuffer(pc.utf8_lower(batch["text"]))
        words = texts.runs(texts.kinds() >= MARK)
        codes, indices = _factorize_by_language(
            batch["lang"], words.owners, texts.hashes(words.starts, words.ends)
        )
        lang = batch["lang"].take(words.owners[indices])
        word_bytes = texts.extract(words.starts[indices], words.ends[indices])
        yield pa.record_batch(
            {"lang": lang, "word": word_bytes, "count": np.bincount(codes)}
        )


def _count_features(batches: Batches, max_ngram: int) -> Batches:
    for batch in iter_text_slices(batches, "word"):
        words = _pad_words(batch["word"])
        word_features = words.hashes(words.starts + 1, words.ends - 1), np.arange(
            len(words)
        )
        for size in range(max_ngram + 1):
            hashes, row_indices = (
                word_features
                if size == _WORD_FEATURE_SIZE
                else _hash_char_ngrams(words, size)
            )
            codes, indices = _factorize_by_language(batch["lang"], row_indices, hashes)
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(row_indices[indices]),
                    "size": np.full(len(indices), size, np.int32),
                    "feature": hashes[indices].view(np.int64),
                    "count": np.bincount(
                        codes, batch["count"].to_numpy()[row_indices]
                    ).astype(np.int64),
                }
            )


def _gain_map() -> Column:
    """Aggregate a group into a map from language id (``number``) to ``gain``."""
    return map_from_entries(collect_list(struct("number", "gain"))).alias("gains")


def _compute_feature_gains(counts: DataFrame) -> tuple[list[str], DataFrame]:
    """Return the languages by descending word count, and a materialized model of each feature's ``gains`` and ``level``.

    ``level`` is a log-scale bucket of the feature's total count, with eight buckets per doubling.
    """
    count_stats = (
        counts.groupBy("lang", "size")
        .agg(F.sum("count").alias("total"), F.min("count").alias("least"))
        .collect()
    )
    n_words = {
        row.lang: row.total for row in count_stats if row.size == _WORD_FEATURE_SIZE
    }
    languages = sorted(n_words, key=lambda lang: (-n_words[lang], lang))
    min_frequency = {}
    for row in count_stats:
        min_frequency[row.size] = min(
            min_frequency.get(row.size, 1.0), row.least / row.total
        )

    scales = [
        (
            row.lang,
            row.size,
            languages.index(row.lang),
            row.total * min_frequency[row.size],
        )
        for row in count_stats
    ]
    scales = create_small_dataframe(
        counts.sparkSession, scales, "lang string, size int, number int, scale double"
    )
    gain = (log10(col("count") / col("scale")) + _PENALTY).cast("float")
    features = (
        counts.join(broadcast(scales), ["lang", "size"])
        .withColumn("gain", gain)
        .groupBy("size", "feature")
    )
    return languages, materialize_step(
        features.agg(floor(8 * log2(F.sum("count"))).alias("level"), _gain_map()),
        "model",
    )


def _select_top_features(model: DataFrame, max_entries: int) -> tuple[DataFrame, bool]:
    """Return the most frequent features, up to ``max_entries`` (feature, language) pairs per size, and whether all fit.

    A selected feature keeps all its languages. The cutoff level comes from a histogram, which avoids sorting the model.
    """
    histogram = (
        model.groupBy("size", "level").agg(F.sum(F.size("gains")).alias("n")).collect()
    )
    cumulative_entries, cutoff_levels = Counter(), {}
    for row in sorted(histogram, key=lambda row: -row.level):
        cumulative_entries[row.size] += row.n
        if cumulative_entries[row.size] > max_entries:
            cutoff_levels.setdefault(row.size, row.level)
    for size, level in cutoff_levels.items():
        model = model.where((col("size") != size) | (col("level") > level))
    return model, not cutoff_levels


def _mean_ngram_gains(ngrams: DataFrame, model: DataFrame) -> DataFrame:
    """Return the mean ``gains`` of each ``word`` over its longest n-grams that are in the model."""
    known_ngrams = ngrams.join(model.hint("merge"), ["size", "feature"])
    known_ngrams = known_ngrams.select(
        "word", "size", posexplode("gains").alias("place", "number", "gain")
    )
    n_known = count_if(col("place") == 0).alias("n_known")
    gain_sums = known_ngrams.groupBy("word", "size", "number").agg(
        F.sum("gain").alias("gain"), n_known
    )
    longest_first = Window.partitionBy("word").orderBy(desc("size"))
    mean_gain = col("gain") / F.sum("n_known").over(longest_first)
    ranked = gain_sums.select(
        "word",
        "number",
        mean_gain.alias("gain"),
        rank().over(longest_first).alias("rank"),
    )
    return ranked.where("rank = 1").groupBy("word").agg(_gain_map())
