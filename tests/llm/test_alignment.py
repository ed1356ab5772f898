"""Test alignment groups, links and counts against a reference that encodes whole texts and maps each byte to a token."""

import hashlib
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, sha2, when
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfcast.llm.alignment import TokenAligner
from shelfcast.llm.jobs import ALIGNED_TOKENIZERS, export_alignment
from shelfcast.llm.tables import default_tokenizer_file
from shelfcast.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

A_FILE, B_FILE = map(default_tokenizer_file, ALIGNED_TOKENIZERS)
TEXTS = [
    " ",
    "end ",
    "a  b   c",
    "<|endoftext|> <s> </s> <unk> <0x41>",
    "low\u2581bar",
    generate_text(1, 300, "cc"),
]
ALPHABET = " \n\r\t\x1c\x85\xa0\u3000\u2581\u0301\x00'stheA1.;é語🙂"
ROWS = [*enumerate(TEXTS), *EDGE_CASE_DOCUMENTS]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(A_FILE)
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=B_FILE)


def tokens_of(text):
    """Return each tokenizer's token ids and byte lengths. A byte-level token has one character per byte."""
    tokenizer_a, tokenizer_b = tokenizers()
    a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("\u2581", " ").encode()
        )
        for piece in map(tokenizer_b.id_to_piece, b_ids)
    ]
    if b"".join(pieces) != f" {text}".encode():
        return ([], []), ([], [])
    return (a_encoding.ids, [len(token) for token in a_encoding.tokens]), (
        b_ids,
        [len(piece) for piece in pieces],
    )


def reference_align(text):
    """Return the groups as (start, end, A ids, B ids) and the links as (A position, B position, A id, B id)."""
    (a_ids, a_sizes), (b_ids, b_sizes) = tokens_of(text)
    a_index, b_index = (
        [n for n, size in enumerate(sizes) for _ in range(size)]
        for sizes in (a_sizes, b_sizes)
    )
    groups = [
        (
            start,
            end,
            tuple(a_ids[a_index[start] : a_index[end - 1] + 1]),
            tuple(b_ids[b_index[start] : b_index[end - 1] + 1]),
        )
        for start, end in pairwise(
            [0, *sorted(set(accumulate(a_sizes)) & set(accumulate(b_sizes)))]
        )
    ]
    return groups, [
        (i, j, a_ids[i], b_ids[j]) for i, j in set(zip(a_index, b_index, strict=True))
    ]


def expected_summaries(rows):
    """Yield each row's id, counts (A tokens, B tokens, groups, links, best links), pair count sum and group digest."""
    aligned = [(doc_id, *reference_align(text)) for doc_id, text in rows]
    pair_counts = Counter(link[2:] for *_, links in aligned for link in links)
    max_counts = {
        b_id: count for (_, b_id), count in reversed(pair_counts.most_common())
    }
    for doc_id, groups, links in aligned:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[2:]) for group in groups
        )
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (2, 3)),
            len(groups),
            len(links),
        )
        n_best = sum(pair_counts[link[2:]] == max_counts[link[3]] for link in links)
        digest = serialized and hashlib.sha256(serialized.encode()).hexdigest()
        yield doc_id, *sizes, n_best, sum(
            pair_counts[link[2:]] for link in links
        ), digest


@pytest.fixture(scope="module")
def pair():
    return TokenizerPair(Path(A_FILE).read_text(), Path(B_FILE).read_bytes())


@pytest.fixture(scope="module")
def aligner(spark):
    return TokenAligner(spark, A_FILE, B_FILE)


@pytest.fixture(scope="module")
def tokens(spark, aligner):
    return aligner.tokenize(documents(spark, ROWS))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.none() | st.text(ALPHABET), min_size=1, max_size=5))
def test_per_word_encoding_matches_whole_text_encoding(pair, texts):
    assert pair.word_by_word
    for side, column in enumerate(pair.encode(pa.array(texts, pa.string()))):
        actual = [
            np.frombuffer(ids, pair.id_type).tolist() for ids in column.to_pylist()
        ]
        assert actual == [tokens_of(text)[side][0] for text in texts]


def test_groups_and_links_match_reference(aligner, tokens):
    groups = (
        (*row[1:5], tuple(row.a_ids), tuple(row.b_ids))
        for row in aligner.groups(tokens).collect()
    )
    assert to_multiset(groups) == to_multiset(
        (doc_id, n, *group)
        for doc_id, text in ROWS
        for n, group in enumerate(reference_align(text)[0])
    )
    links_df = aligner.links(tokens).drop("row_id")
    assert to_multiset(links_df) == to_multiset(
        (doc_id, *link) for doc_id, text in ROWS for link in reference_align(text)[1]
    )


@pytest.mark.parametrize("max_broadcast_pairs", [0, 50, 1_000_000])
def test_scores_are_independent_of_broadcast_limit(
    aligner, tokens, max_broadcast_pairs
):
    scores_df = aligner.score(tokens, aligner.count_pairs(tokens), max_broadcast_pairs)
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    actual_df = (
        aligner.describe(tokens)
        .join(scores_df, "row_id")
        .withColumn("digest", digest)
        .drop("row_id", "groups")
    )
    assert to_multiset(actual_df) == to_multiset(expected_summaries(ROWS))


def test_handles_invalid_utf8_and_empty_input(spark, aligner):
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").cast("string").alias("text")
    )
    assert to_multiset(
        aligner.describe(aligner.tokenize(invalid_df)).drop("row_id")
    ) == to_multiset([(0, 0, 0, 0, "")])
    empty_df = aligner.tokenize(documents(spark, []))
    assert (
        aligner.score(empty_df, aligner.count_pairs(empty_df)).isEmpty()
        and aligner.groups(empty_df).isEmpty()
    )


def test_exported_documents_and_vocabulary_map_match_reference(spark, tmp_path, out):
    documents(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    vocab_map = {
        row.b_id: row
        for row in export_alignment(spark, str(tmp_path), out.path).collect()
    }

    expected, link_counts = [], defaultdict(Counter)
    for doc_id, text in ROWS:
        groups, links = reference_align(text)
        sides = [
            [
                (token, group_id)
                for group_id, group in enumerate(groups)
                for token in group[i]
            ]
            for i in (2, 3)
        ]
        expected.append(
            (
                doc_id,
                *(tuple(token[i] for token in side) for side in sides for i in (0, 1)),
            )
        )
        for *_, a_id, b_id in links:
            link_counts[b_id][a_id] += 1
    exported_rows = out.table("aligned_documents").read().collect()
    assert to_multiset(
        (doc_id, *map(tuple, arrays)) for doc_id, *arrays in exported_rows
    ) == to_multiset(expected)

    assert len(vocab_map) == tokenizers()[1].get_piece_size()
    for b_id, row in vocab_map.items():
        counts = link_counts[b_id]
        a_id = max(sorted(counts), key=counts.get, default=None)
        assert (row.a_id, row.n_links) == (a_id, counts.total())
        assert row.share == (counts[a_id] / counts.total() if counts else None)
    word_row = vocab_map[tokenizers()[1].piece_to_id("\u2581One")]
    assert word_row.a_bytes == word_row.b_bytes == b" One"
