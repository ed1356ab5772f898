"""Test that the automaton reproduces the probabilities of the equivalent interpolated n-gram model."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.llm import blocks
from shelfcast.llm.language_model import NgramSettings, score_documents
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    lower_ascii,
    generate_text,
    split_words,
)

BEGIN, END = " begin", " end"


class ReferenceModel:
    """Pure-Python interpolated n-gram model that computes probabilities recursively from n-gram counts."""

    def __init__(self, texts, settings):
        self.settings, self.counts = settings, Counter()
        for tokens in map(self.tokens_of, texts):
            for order in range(1, settings.order + 1):
                self.counts.update(
                    tokens[i : i + order] for i in range(len(tokens) - order + 1)
                )
        self.vocabulary = [
            ngram[0] for ngram in self.counts if len(ngram) == 1 and ngram != (BEGIN,)
        ]
        self.total = sum(self.counts[(word,)] for word in self.vocabulary)

    @staticmethod
    def tokens_of(text):
        return (BEGIN, *split_words(lower_ascii(text)), END)

    def probability(self, context, word):
        if not context:
            return (self.counts[(word,)] + 1) / (self.total + len(self.vocabulary) + 1)
        context_count = self.counts[context]
        weight = (
            self.settings.max_trust
            * context_count
            / (context_count + self.settings.half_trust_count)
        )
        return weight * self.counts[(*context, word)] / max(context_count, 1) + (
            1 - weight
        ) * self.probability(context[1:], word)

    def score(self, text, order):
        tokens = self.tokens_of(text)
        transitions = (
            (tokens[max(i - order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        )
        return sum(
            math.log10(self.probability(*transition)) for transition in transitions
        )


def test_reference_probabilities_sum_to_one_in_every_context():
    model = ReferenceModel(["a b a b c", "b a", ""], NgramSettings(half_trust_count=1))
    for context in [(), (BEGIN,), ("a", "b"), ("c", "a"), ("new", "new")]:
        assert sum(
            model.probability(context, word) for word in [*model.vocabulary, "new"]
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "blocks_per_relay"), [(3, 1000), (1, 3)])
def test_scores_match_reference_model(spark, monkeypatch, order, blocks_per_relay):
    monkeypatch.setattr(blocks, "_KEYS_PER_RANGE", 2000)
    monkeypatch.setattr(blocks, "_BLOCKS_PER_RELAY", blocks_per_relay)
    settings = NgramSettings(order=order, block_bytes=3000)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 60)} The SAME old\tending {'again ' * doc_id}",
        )
        for doc_id in range(40)
    ]
    rows += EDGE_CASE_DOCUMENTS
    held_out_mask = [doc_id is None or doc_id % 4 == 0 for doc_id, _ in rows]
    model = ReferenceModel(
        [
            text
            for (_, text), is_held_out in zip(rows, held_out_mask)
            if not is_held_out
        ],
        settings,
    )
    expected = []
    for (doc_id, text), is_held_out in zip(rows, held_out_mask):
        tokens, scores = model.tokens_of(text)[1:], [
            model.score(text, order) for order in (1, settings.order)
        ]
        n_known = sum(model.counts[(token,)] > 0 for token in tokens)
        expected.append(
            (
                doc_id,
                is_held_out,
                len(tokens),
                n_known,
                model.total,
                *scores,
                10 ** (-scores[1] / len(tokens)),
            )
        )

    actual = score_documents(
        documents(spark, rows), col("doc_id") % 4 == 0, settings
    ).collect()
    sorted_tables = (
        sorted(table, key=lambda row: (str(row[0]), row[5]))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables, strict=True):
        assert actual_row[:5] == expected_row[:5]
        assert actual_row[5:] == pytest.approx(expected_row[5:], rel=1e-9)


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_all_tokens_are_unknown_without_training_data(spark, rows):
    scored_rows = score_documents(
        documents(spark, rows), lit(True), NgramSettings(order=2)
    ).collect()
    assert [
        (row.n_known, row.train_tokens, row.base_score, row.score)
        for row in scored_rows
    ] == [(0, 0, 0, 0)] * len(rows)
