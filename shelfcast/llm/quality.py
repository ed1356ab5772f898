"""Score document quality using heuristic rules and similarity to trusted text.

Two multinomials over hashed unigrams and bigrams are estimated, one from trusted documents and one from the
raw corpus (as in Xie et al. 2023). A document's score is its log-likelihood ratio between them, divided by
its number of n-grams. Ordinary text scores near zero or above. Content that is common in the raw corpus but absent
from trusted text, such as symbol runs or menus, scores far lower.

A few insults in fluent prose barely affect that mean, so the same ratio is also computed for individual words.
Independently of its score, a document is flagged as ``abusive`` if it has too many *penalised* words: words that are
far more frequent in the raw corpus than in trusted text.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from shelfcast.llm.arrays import hash_pairs, ranges, to_struct_array
from shelfcast.llm.tasks import (
    Batches,
    sum_over_partitions,
    make_text_udf,
    iter_text_slices,
    unique_column_name,
)
from shelfcast.llm.texts import DIGIT, WHITESPACE, Spans, TextBuffer

SYMBOLS = "#*$%&|<>"

_QUALITY_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double, n_shunned long, abusive boolean"
)


@dataclass(frozen=True)
class QualitySettings:
    """Heuristic rule thresholds, model hyperparameters, and the minimum score needed to keep a document.

    Training uses at most ``max_trusted`` trusted documents, sampled by a hash of their id; the raw multinomial
    uses the whole corpus. ``smoothing`` is added to every bucket of both after the raw counts are scaled to the
    trusted total, so a bucket with little evidence is neutral.

    Words use more hash buckets, so that collisions do not mask rare words, and are counted once per document, so that
    no single document can cause a word to be penalised. A word is penalised if its log ratio is at most
    ``shunned_log_ratio``. A document's ``free_shunned_words`` most frequent penalised words are exempt. The rest may
    make up at most ``max_shunned_share`` of both its distinct words and its total words, since long texts tend to
    repeat insults rather than add new ones. A share of 1 disables this rule.
    """

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    bucket_bits: int = 16
    max_trusted: int = 100_000
    smoothing: float = 10.0
    min_log_ratio: float = -0.25
    word_bucket_bits: int = 20
    word_smoothing: float = 1.0
    shunned_log_ratio: float = -2.0
    free_shunned_words: int = 1
    max_shunned_share: float = 0.002


@dataclass(frozen=True)
class QualityModel:
    """Natural log of the trusted-to-raw probability ratio per n-gram bucket, and a mask of penalised word buckets."""

    log_ratios: np.ndarray
    shunned: np.ndarray
    settings: QualitySettings

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        settings: QualitySettings = QualitySettings(),
    ) -> "QualityModel":
        """Fit both multinomials in one pass over ``docs``; ``trusted`` lists the ``doc_id`` of high-quality documents.

        These should cover every language and topic to be kept. Null, duplicate and unknown trusted ids are tolerated.
        Without trusted text, every score is 0, no word is penalised, and only the heuristic rules apply.
        """
        ids = (
            trusted.select("doc_id")
            .dropna()
            .distinct()
            .orderBy(xxhash64("doc_id"), "doc_id")
        )
        trusted_sample = broadcast(
            ids.limit(settings.max_trusted).withColumn("trusted", lit(True))
        )
        labeled = docs.select("doc_id", "text").join(trusted_sample, "doc_id", "left")
        labeled = labeled.select(
            make_valid_utf8("text").alias("text"), isnotnull("trusted").alias("trusted")
        )
        word_offset = 1 << settings.bucket_bits
        n_buckets = word_offset + (1 << settings.word_bucket_bits)

        def count_buckets(batches: Batches) -> np.ndarray:
            counts = np.zeros(2 * n_buckets)
            for batch in iter_text_slices(batches):
                label_offsets = (
                    batch["trusted"].to_numpy(zero_copy_only=False) * n_buckets
                )
                buckets, doc_indices = _ngram_buckets(
                    TextBuffer(batch["text"]), settings.bucket_bits
                )
                np.add.at(counts, label_offsets[doc_indices] + buckets, 1.0)
                buckets, doc_indices, _ = _word_buckets(
                    batch["text"], settings.word_bucket_bits
                )
                np.add.at(
                    counts, label_offsets[doc_indices] + word_offset + buckets, 1.0
                )
            return counts

        ngram_counts, word_counts = np.hsplit(
            sum_over_partitions(labeled, count_buckets, (2, n_buckets)), [word_offset]
        )
        is_penalized = (
            _log_ratios(*word_counts, settings.word_smoothing)
            <= settings.shunned_log_ratio
        )
        return cls(
            _log_ratios(*ngram_counts, settings.smoothing), is_penalized, settings
        )

    def verdict(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the quality columns of ``assess`` as a single struct column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        quality_udf = make_text_udf(
            spark,
            lambda column: _evaluate_quality(column, broadcast_model.value),
            _QUALITY_RESULT_SCHEMA,
        )
        return quality_udf(make_valid_utf8(text))

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the quality metrics and flags for every row.

        Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
        characters in ``SYMBOLS``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
        ``n_repeat_words`` the words in any window that occurs more than once. ``base_failed`` means too few
        words or too many repeated ones. Any other text is ``kept`` if its ``log_ratio`` is at least ``min_log_ratio``.
        ``abusive`` means that the distinct penalised words (``n_shunned``) or their occurrences exceed the limits.

        A null or blank text has all counts 0 and fails. A value exactly at a threshold passes. Rows are evaluated
        independently of each other and of their ids, so duplicate rows get the same result. Other columns are ignored,
        and empty input gives empty output.
        """
        return docs.select(
            "doc_id", self.verdict(docs.sparkSession).alias("verdict")
        ).select("doc_id", "verdict.*")

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``assess`` marks as ``kept`` and not ``abusive``, preserving all columns."""
        result_col = unique_column_name(docs, "verdict")
        scored = docs.withColumn(result_col, self.verdict(docs.sparkSession))
        return scored.where(col(result_col)["kept"] & ~col(result_col)["abusive"]).drop(
            result_col
        )


def _log_ratios(
    untrusted_counts: np.ndarray, trusted_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Return each bucket's smoothed log ratio of its trusted count to the count expected from the whole corpus."""
    raw_counts = untrusted_counts + trusted_counts
    expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((trusted_counts + smoothing) / (expected_counts + smoothing))


def _ngram_buckets(texts: TextBuffer, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket and document index of each unigram and bigram. Tokens are alphanumeric or symbol runs."""
    tokens = texts.runs(np.minimum(texts.kinds(), DIGIT))
    unigrams = texts.hashes(tokens.starts, tokens.ends)
    same_doc = tokens.owners[1:] == tokens.owners[:-1]
    hashes = np.concatenate(
        [unigrams, hash_pairs(unigrams[:-1], unigrams[1:])[same_doc]]
    )
    return (hashes >> np.uint64(64 - bits)).view(np.int64), np.concatenate(
        [tokens.owners, tokens.owners[1:][same_doc]]
    )


def _word_buckets(
    column: pa.Array, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash lower-cased alphanumeric words and return the bucket, document index and count of each distinct pair."""
    texts = TextBuffer(pc.utf8_lower(column))
    words = texts.runs(texts.kinds() >= DIGIT)
    buckets = (texts.hashes(words.starts, words.ends) >> np.uint64(64 - bits)).view(
        np.int64
    )
    codes, unique_keys = pd.factorize(words.owners << bits | buckets)
    return unique_keys & (1 << bits) - 1, unique_keys >> bits, np.bincount(codes)


def _check_penalized_words(
    column: pa.Array, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct penalised word count, and whether it meets the distinct and total limits."""
    settings, n_docs = model.settings, len(column)
    buckets, doc_indices, counts = _word_buckets(column, settings.word_bucket_bits)
    max_distinct = (
        settings.free_shunned_words
        + settings.max_shunned_share * np.bincount(doc_indices, minlength=n_docs)
    )
    max_total = settings.max_shunned_share * np.bincount(doc_indices, counts, n_docs)
    penalized = np.flatnonzero(model.shunned[buckets])
    n_penalized = np.bincount(doc_indices[penalized], minlength=n_docs)
    by_count_desc = penalized[np.lexsort((-counts[penalized], doc_indices[penalized]))]
    non_exempt = by_count_desc[ranges(0, n_penalized) >= settings.free_shunned_words]
    return n_penalized, (n_penalized <= max_distinct) & (
        np.bincount(doc_indices[non_exempt], counts[non_exempt], n_docs) <= max_total
    )


def _evaluate_quality(column: pa.Array, model: QualityModel) -> pa.Array:
    texts = TextBuffer(column)
    settings = model.settings
    words = texts.words()
    n_repeated = _count_repeated_words(texts, words, settings.repeat_window)
    failed = (words.counts < settings.min_words) | (
        100 * n_repeated > settings.max_repeat_percent * words.counts
    )
    buckets, doc_indices = _ngram_buckets(texts, settings.bucket_bits)
    n_ngrams = np.bincount(doc_indices, minlength=len(texts))
    scores = np.bincount(
        doc_indices, model.log_ratios[buckets], len(texts)
    ) / n_ngrams.clip(1)
    n_penalized, within_limits = _check_penalized_words(column, model)
    return to_struct_array(
        n_words=words.counts,
        word_chars=np.diff(texts.offsets)
        - texts.count(texts.is_any_of(WHITESPACE) | ~texts.starts_character()),
        n_symbols=texts.count(texts.is_any_of(SYMBOLS)),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=n_repeated,
        base_failed=failed,
        kept=~failed & (scores >= settings.min_log_ratio),
        log_ratio=scores,
        n_shunned=n_penalized,
        abusive=~within_limits,
    )


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.runs(~texts.is_any_of("\n"))
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    keys = hash_pairs(
        lines.owners.view(np.uint64), texts.hashes(lines.starts, lines.ends)
    )
    return np.bincount(
        lines.owners[has_word & pd.Index(keys).duplicated()], minlength=len(texts)
    )


def _count_repeated_words(texts: TextBuffer, words: Spans, window: int) -> np.ndarray:
    hashes = texts.hashes(words.starts, words.ends)
    window_starts = ranges(words.bounds[:-1], np.maximum(words.counts - window + 1, 0))
    keys = words.owners[window_starts].view(np.uint64)
    for offset in range(window):
        keys = hash_pairs(keys, hashes[window_starts + offset])
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[
        window_starts[pd.Index(keys).duplicated(keep=False), None] + np.arange(window)
    ] = True
    return np.bincount(words.owners[is_repeated], minlength=len(texts))
