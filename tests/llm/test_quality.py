"""Test that quality counts match a brute-force reference and that the model separates junk from unseen good text."""

import re
import unicodedata
from collections import Counter
from dataclasses import replace
from itertools import groupby, pairwise
from math import log

import pytest
import xxhash

from shelfcast.llm.quality import QualityModel, QualitySettings
from shelfcast.sources.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)

GOOD_DOCUMENTS = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(200)]
# Synthetic documents that resemble menus and spam.
JUNK_DOCUMENTS = [
    (
        doc_id,
        generate_text(doc_id, 150).replace(" ", (" | ", "$$$ ", "!! ")[doc_id % 3]),
    )
    for doc_id in range(200, 230)
]
# Synthetic abusive documents: good prose with two made-up insults each.
INSULTS = ["gnarf", "blorp", "skuzz"]
ABUSIVE_DOCUMENTS = [
    (n, f"{INSULTS[n % 3].title()}, {generate_text(n, 150)} {INSULTS[n % 3 - 1]}")
    for n in range(300, 345)
]
CORPUS = GOOD_DOCUMENTS + JUNK_DOCUMENTS + ABUSIVE_DOCUMENTS + EDGE_CASE_DOCUMENTS


def expected_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def mix_hashes(left, right):
    value = (left * 0x9E3779B97F4A7C15 + right) % 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value


def expected_ngram_buckets(text):
    """Return the hash buckets of all unigrams and bigrams. A token is a run of either alphanumerics or symbols."""
    hashes = []
    for word in split_words(text):
        for _, run in groupby(
            word, lambda char: unicodedata.category(char)[0] in "LMN"
        ):
            value = len(token := "".join(run).encode())
            for offset in range(0, len(token), 8):
                value = mix_hashes(
                    value, int.from_bytes(token[offset : offset + 8], "little")
                )
            hashes.append(value if len(token) <= 64 else xxhash.xxh64_intdigest(token))
    return [
        value >> 48
        for value in hashes + [mix_hashes(*pair) for pair in pairwise(hashes)]
    ]


@pytest.fixture(scope="module")
def model(spark):
    trusted_ids_df = create_small_dataframe(
        spark, zip([*range(100), 5, None, 777]), "doc_id long"
    )
    return QualityModel.fit(documents(spark, CORPUS), trusted_ids_df)


def test_quality_counts_match_reference(spark, model):
    fillers = [" ".join(f"w{i}" for i in range(count)) for count in (9, 10, 39, 40)]
    texts = [
        *fillers,
        *(f"a b c d e {filler} a b c d e" for filler in fillers),
        "a\n\n \n \na\na\r\n a\na",
        "o " * 6,
    ]
    rows = [*enumerate(texts), *JUNK_DOCUMENTS[:3], *EDGE_CASE_DOCUMENTS]
    results = model.assess(documents(spark, rows)).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (doc_id, *expected_quality_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in results)


def test_scores_and_filter_decisions_match_reference(spark, model):
    buckets = [expected_ngram_buckets(text) for _, text in CORPUS]
    raw_counts, trusted_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (buckets, buckets[:100])
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row in model.assess(
        documents(spark, enumerate(text for _, text in CORPUS))
    ).collect():
        log_ratios = [
            log((trusted_counts[bucket] + 10) / (raw_counts[bucket] * scale + 10))
            for bucket in buckets[row.doc_id]
        ]
        score = sum(log_ratios) / max(len(log_ratios), 1)
        assert row.log_ratio == pytest.approx(score)
        assert row.kept == (
            score >= -0.25 and not expected_quality_counts(CORPUS[row.doc_id][1])[-1]
        )


def test_drops_junk_and_keeps_trusted_and_untrusted_good_text(spark, model):
    assert not any(expected_quality_counts(text)[-1] for _, text in JUNK_DOCUMENTS)
    valid_edge_cases = [
        row for row in EDGE_CASE_DOCUMENTS if not expected_quality_counts(row[1])[-1]
    ]
    assert to_multiset(
        model.keep(
            documents(spark, GOOD_DOCUMENTS + JUNK_DOCUMENTS + EDGE_CASE_DOCUMENTS)
        )
    ) == with_colliding_columns(GOOD_DOCUMENTS + valid_edge_cases)


def test_drops_abusive_text_despite_passing_mean_score(spark, model):
    results = model.assess(documents(spark, ABUSIVE_DOCUMENTS)).collect()
    assert all(
        row.log_ratio > model.settings.min_log_ratio and not row.base_failed
        for row in results
    )
    assert (
        all(row.abusive for row in results)
        and model.keep(documents(spark, ABUSIVE_DOCUMENTS)).isEmpty()
    )
    lenient_model = replace(model, settings=QualitySettings(max_shunned_share=1))
    assert to_multiset(
        lenient_model.keep(documents(spark, ABUSIVE_DOCUMENTS))
    ) == with_colliding_columns(ABUSIVE_DOCUMENTS)


def test_flagged_word_counts_match_unhashed_reference(spark, model):
    vocabularies = [
        (doc_id, set(re.findall(r"\w+", (text or "").lower())))
        for doc_id, text in CORPUS
    ]
    raw_counts = Counter(word for _, words in vocabularies for word in words)
    trusted_counts = Counter(
        word for doc_id, words in vocabularies if doc_id in range(100) for word in words
    )
    scale = trusted_counts.total() / raw_counts.total()
    flagged_words = {
        word
        for word in raw_counts
        if log((trusted_counts[word] + 1) / (raw_counts[word] * scale + 1)) <= -2
    }
    assert flagged_words >= set(INSULTS)
    expected = to_multiset(
        (doc_id, len(words & flagged_words)) for doc_id, words in vocabularies
    )
    assert (
        to_multiset(
            model.assess(documents(spark, CORPUS)).select("doc_id", "n_shunned")
        )
        == expected
    )


def test_allows_one_distinct_flagged_word_and_more_in_long_text(spark, model):
    rows = [
        (1, f"gnarf {generate_text(1, 150)} Gnarf GNARF"),
        (2, f"gnarf {generate_text(2, 5000)} blorp"),
    ]
    assert to_multiset(model.keep(documents(spark, rows))) == with_colliding_columns(
        rows
    )


def test_filters_very_long_text_by_flagged_word_frequency(spark, model):
    # Synthetic texts of several hundred kilobytes; the abusive ones have a made-up insult after every sixty words.
    lines = [generate_text(1000 + i, 60) for i in range(1500)]
    clean = " ".join(lines)
    abusive = " ".join(f"{line} {INSULTS[i % 3]}" for i, line in enumerate(lines))
    two_insults = " ".join(f"{line} {INSULTS[i % 2]}" for i, line in enumerate(lines))
    one_frequent_insult = f"blorp {' gnarf '.join(lines)}"
    assert len(clean) > 300_000
    rows = list(
        enumerate(
            [
                clean,
                f"{clean} {' '.join(INSULTS)}",
                one_frequent_insult,
                abusive,
                two_insults,
            ]
        )
    )
    results = model.assess(documents(spark, rows)).collect()
    assert all(
        row.log_ratio > model.settings.min_log_ratio and not row.base_failed
        for row in results
    )
    assert {row.doc_id for row in results if not row.abusive} == {0, 1, 2}
    assert to_multiset(model.keep(documents(spark, rows))) == with_colliding_columns(
        rows[:3]
    )


def test_score_is_length_normalized(spark, model):
    rows = [(1, JUNK_DOCUMENTS[0][1]), (2, " ".join([JUNK_DOCUMENTS[0][1]] * 2000))]
    short_row, long_row = model.assess(documents(spark, rows)).collect()
    assert short_row.log_ratio == pytest.approx(long_row.log_ratio, abs=0.01)


@pytest.mark.parametrize("rows", [[], JUNK_DOCUMENTS])
def test_only_base_rules_apply_without_trusted_documents(spark, rows):
    docs_df = documents(spark, rows)
    assert to_multiset(
        QualityModel.fit(
            docs_df, create_small_dataframe(spark, [], "doc_id long")
        ).keep(docs_df)
    ) == with_colliding_columns(rows)
