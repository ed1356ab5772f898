"""Test that packed sequences contain every token exactly once and that the plan solves its least-squares problem."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import tokens
from shelfcast.llm.packing import (
    ID_TYPE,
    build_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from shelfcast.llm.packing_plan import (
    best_fit_decreasing,
    enumerate_exact_patterns,
    least_squares_plan,
    non_negative_least_squares,
    plan_layout,
)
from shelfcast.llm.tables import default_tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    with_colliding_columns,
)

PIECES_SCHEMA = "doc_id long, start long, length long"


@pytest.mark.parametrize(
    ("name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_batch_encoder_matches_tokenizer(monkeypatch, name, word_by_word):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_IDS", 300)
    path = Path(os.environ["TOKENIZER_DIR"], name)
    encoder = tokens.BatchEncoder(path.read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(str(path))
    assert encoder.word_by_word == word_by_word
    edge_case_strings = st.sampled_from(
        [*" \n\t\x0b\x1c ́'sİΣ1.", "<|endoftext|>", "word"]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.none() | st.text() | st.lists(edge_case_strings).map("".join), min_size=1
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == expected

    assert_ids_match()


def test_enumerates_all_exact_patterns_up_to_max_depth():
    sizes = [12, 9, 6, 5, 4, 3, 1]
    combinations = (
        pattern
        for depth in (1, 2, 3)
        for pattern in combinations_with_replacement(sizes, depth)
    )
    assert sorted(enumerate_exact_patterns(sizes, 12, 3)) == sorted(
        pattern for pattern in combinations if sum(pattern) == 12
    )


@pytest.mark.parametrize("shape", [(8, 30), (30, 8), (5, 0)])
def test_non_negative_least_squares_satisfies_kkt_conditions(shape):
    rng = np.random.default_rng(0)
    matrix = rng.random(shape)
    target = rng.random(shape[0])
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        (solution >= 0).all()
        and (neg_gradient < 1e-8).all()
        and np.allclose(neg_gradient * solution, 0)
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_plan_uses_every_chunk_exactly_once(counts):
    plan = least_squares_plan(np.array([0, *counts]), 3)
    remaining = np.array([0, *counts])
    used = Counter()
    for pattern, repeats in plan.items():
        np.subtract.at(remaining, list(pattern), repeats)
    for pattern, repeats in (plan + best_fit_decreasing(remaining)).items():
        assert 0 < sum(pattern) <= len(counts) and repeats > 0
        for size in pattern:
            used[size] += repeats
    assert used == Counter(dict(enumerate(counts, 1)))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 12), min_size=8, max_size=40),
    st.integers(1, 8),
    st.integers(0, 3),
)
def test_layout_never_overflows_and_bounds_padding_except_in_last_sequence(
    counts, n_classes, max_padding
):
    seq_length = len(counts)
    lengths = np.repeat(np.arange(1, len(counts) + 1), counts)
    run_starts, positions, strides = plan_layout(
        np.array([0, *counts]), n_classes, 3, max_padding
    ).T
    token_counts = Counter()
    for chunk_index, length in enumerate(lengths):
        run = np.searchsorted(run_starts, chunk_index, "right") - 1
        position = positions[run] + (chunk_index - run_starts[run]) * strides[run]
        token_counts.update(
            token_pos // seq_length for token_pos in range(position, position + length)
        )
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and max(token_counts.values(), default=0) <= seq_length
    )
    padding_limit = max(max_padding, 3 * -(-seq_length // n_classes))
    assert all(
        seq_length - token_counts[sequence_id] <= padding_limit
        for sequence_id in range(len(token_counts) - 1)
    )


@pytest.mark.parametrize(("shortest", "longest"), [(1030, 1200), (3, 20)])
def test_packs_long_and_short_chunks_with_little_padding(spark, shortest, longest):
    lengths = np.random.default_rng(1).integers(shortest, longest + 1, 10_000)
    packed_df = pack_chunks(
        documents(
            spark, [(n, 0, length) for n, length in enumerate(lengths)], PIECES_SCHEMA
        )
    )
    chunks_pdf = packed_df.select(
        "doc_id", "start", "length", "sequence_id", "offset"
    ).toPandas()
    for group_col, offset_col in (("doc_id", "start"), ("sequence_id", "offset")):
        sorted_pdf = chunks_pdf.sort_values([group_col, offset_col])
        assert (
            sorted_pdf.groupby(group_col).length.cumsum() - sorted_pdf.length
            == sorted_pdf[offset_col]
        ).all()
    token_counts = chunks_pdf.groupby("sequence_id").length.sum()
    assert list(chunks_pdf.groupby("doc_id").length.sum()) == list(lengths)
    assert (
        token_counts.max() == 2048
        and token_counts.mean() > 0.98 * 2048
        and len(chunks_pdf) < len(lengths) + len(token_counts)
    )


def test_least_squares_finds_optimal_packing_missed_by_best_fit_decreasing():
    histogram = np.bincount([4, 3, 3], minlength=11) * 600
    assert least_squares_plan(histogram, 3) == {(4, 3, 3): 600}
    assert best_fit_decreasing(histogram).total() == 700


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id * 37 % 900)) for doc_id in range(150)
    ] + EDGE_CASE_DOCUMENTS
    rows += [(200, "a " * 2047), (201, "a " * 2048)]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), default_tokenizer_file())
    )
    sequences = {row.sequence_id: row for row in build_sequences(packed_df).collect()}
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(row.n_tokens for row in sequences.values()) > 0.96 * 2048 * len(
        sequences
    )

    actual, next_offsets = [], defaultdict(int)
    for chunk in packed_df.orderBy("offset").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id].ids, ID_TYPE)
        assert len(ids) == 2048 and chunk.offset == next_offsets[chunk.sequence_id]
        next_offsets[chunk.sequence_id] += chunk.length
        chunk_token_ids = ids[chunk.offset : chunk.offset + chunk.length]
        assert zlib.crc32(chunk_token_ids) == chunk.ids_crc32
        actual += [
            (chunk.doc_id, chunk.doc_tokens, *token)
            for token in enumerate(chunk_token_ids.tolist(), chunk.start)
        ]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, len(ids), *token) for token in enumerate(ids)]
    assert to_multiset(actual) == to_multiset(expected)


def test_duplicate_chunks_fill_sequences_and_preserve_input_columns(spark):
    rows = [(1, 0, 512)] * 12
    packed_rows = pack_chunks(documents(spark, rows, PIECES_SCHEMA)).collect()
    assert to_multiset(row[:-2] for row in packed_rows) == with_colliding_columns(rows)
    assert sorted(row[-2:] for row in packed_rows) == [
        (i // 4, i % 4 * 512) for i in range(12)
    ]


def test_handles_empty_input_and_rejects_invalid_chunk_lengths(spark):
    empty_df = pack_chunks(
        tokenize_and_chunk(documents(spark, []), default_tokenizer_file())
    )
    assert empty_df.isEmpty() and build_sequences(empty_df).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            documents(
                spark,
                [(1, 0, None), (2, 0, 0), (3, 0, 2049), (4, 0, 2048)],
                PIECES_SCHEMA,
            )
        )
