"""Test language identification on held-out text, using whole words first and backing off to shorter n-grams."""

from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm.language_id import LanguageIdentifier, LanguageSettings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
)

SCHEMA = "doc_id long, text string, lang string"
LANGUAGES = list(SYLLABLES)
MAX_FEATURES = 9000


def make_labelled_documents(doc_ids, n_words):
    return [
        (
            doc_id,
            generate_text(doc_id, n_words, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in doc_ids
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    loanword_row = (99, "schschschsch " * 2, "aa")
    rows = [
        *make_labelled_documents(range(60), 200),
        loanword_row,
        loanword_row,
        (None, None, "dd"),
        (98, "日本語", None),
        (97, "12", "ee"),
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows, SCHEMA), LanguageSettings(max_features=MAX_FEATURES)
    )


def test_model_respects_max_features_and_excludes_languages_without_words(identifier):
    assert identifier.languages == LANGUAGES
    assert (
        MAX_FEATURES / 4
        < sum(len(table.gains) for table in identifier.tables)
        <= MAX_FEATURES
    )


def test_classifies_short_held_out_texts_ignoring_input_labels(spark, identifier):
    rows = make_labelled_documents(range(100, 400), 8)
    mislabelled_df = documents(
        spark, [(doc_id, text.upper(), "aa") for doc_id, text, _ in rows], SCHEMA
    )
    predictions = to_multiset(
        identifier.predict(mislabelled_df).select("doc_id", "lang_pred")
    )
    assert len(
        predictions & to_multiset((doc_id, lang) for doc_id, _, lang in rows)
    ) >= 0.99 * len(rows)


def test_known_words_take_precedence_and_unknown_words_back_off_to_ngrams(identifier):
    predictions = identifier.identify(
        pa.array(["schschschsch", "schschungschsch", "qqыqq", "日本語"])
    ).to_pylist()
    assert [row["lang_pred"] for row in predictions] == ["aa", "bb", "cc", "aa"]
    assert predictions[-1]["score"] == pytest.approx(1 / 3)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "́ ² _")]
    predictions = identifier.predict(documents(spark, rows)).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(expected)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1
        for row in predictions
    )


@pytest.mark.parametrize("max_features", [0, 900])
def test_predictions_are_independent_of_broadcast_limit(spark, max_features):
    train_df = documents(
        spark,
        [*make_labelled_documents(range(30), 200), (99, "schungkeitsch ка", "aa")],
        SCHEMA,
    )
    rows = [
        (1, "schungkeitsch"),
        (2, "ка qqыqq"),
        *(row[:2] for row in make_labelled_documents(range(100, 190), 2)),
        *EDGE_CASE_DOCUMENTS,
    ]

    def fit_and_predict(settings):
        predictions = (
            LanguageIdentifier.fit(train_df, settings)
            .predict(documents(spark, rows))
            .collect()
        )
        return sorted(
            predictions, key=lambda row: (row.doc_id or 0, row.lang_pred, row.score)
        )

    broadcast_rows = fit_and_predict(LanguageSettings())
    joined_rows = fit_and_predict(LanguageSettings(max_features=max_features))
    assert (1, "aa") in [row[:2] for row in joined_rows]
    assert [row[:2] for row in joined_rows] == [row[:2] for row in broadcast_rows]
    assert [row.score for row in joined_rows] == pytest.approx(
        [row.score for row in broadcast_rows], abs=1e-9
    )


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    identifier = LanguageIdentifier.fit(empty_df)
    assert identifier.predict(empty_df).isEmpty()
    assert to_multiset(
        identifier.predict(documents(spark, [(1, "word")]))
    ) == to_multiset([(1, "und", 0)])


def extract_features(word):
    """Return features by size in backoff order: the whole word as size 0, then character n-grams from 5 down to 1."""
    ngrams = {
        size: [f" {word} "[i : i + size] for i in range(len(word) + 3 - size)]
        for size in range(5, 1, -1)
    }
    return {0: [word], **ngrams, 1: list(word)}


def test_predictions_match_reference_model(spark, identifier):
    counts = defaultdict(Counter)
    for _, text, lang in [
        *make_labelled_documents(range(60), 200),
        (99, "schschschsch " * 4, "aa"),
    ]:
        for word in text.split():
            for size, features in extract_features(word).items():
                counts[size, lang].update(features)
    totals = {key: counter.total() for key, counter in counts.items()}
    min_freqs = {
        key: min(counter.values()) / totals[key] for key, counter in counts.items()
    }

    def score_feature(size, feature):
        unseen_score = log10(min(min_freqs[size, lang] for lang in LANGUAGES)) - 0.5
        freqs = [counts[size, lang][feature] / totals[size, lang] for lang in LANGUAGES]
        return (
            [log10(freq) if freq else unseen_score for freq in freqs]
            if any(freqs)
            else None
        )

    def score_word(word):
        features_by_size = extract_features(word).items()
        scores_by_size = (
            [scores for ngram in ngrams if (scores := score_feature(size, ngram))]
            for size, ngrams in features_by_size
        )
        return np.mean(next(filter(None, scores_by_size), [[0] * 3]), axis=0)

    texts = [
        f"{generate_text(seed, 1)} {generate_text(seed, 1, 'bb')[::-1]} q{generate_text(seed, 1, 'bb')}"
        for seed in range(200)
    ]
    for row in identifier.predict(documents(spark, enumerate(texts))).collect():
        lang_scores = sum(map(score_word, texts[row.doc_id].split()))
        assert row.lang_pred == LANGUAGES[lang_scores.argmax()]
        assert row.score == pytest.approx(
            1 / (10 ** (lang_scores - lang_scores.max())).sum(), rel=1e-4
        )
