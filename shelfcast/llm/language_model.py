"""Document scoring with an n-gram language model trained on the corpus and run as a weighted backoff automaton.

Each context seen in training is a state. Each observed n-gram is an arc from its context, and a failure arc backs
off from each context to the next shorter one. The model grows with the corpus and is never pruned, collected or
broadcast: each block of documents looks up the corpus-wide counts of its own n-grams, builds the reachable part
of the automaton, and traverses it once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from shelfcast.llm.arrays import sizes_to_offsets, hash_pairs, ranges
from shelfcast.llm.blocks import BLOCK_BYTES, Blocks, decode_totals
from shelfcast.llm.texts import TextBuffer

# Sentinel hashes for the begin (BOS) and end (EOS) tokens of a text. BOS is context only and is never scored.
_BEGIN = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0xB7E151628AED2A6A)
_ROOT_CONTEXT = 0
_BYTES_PER_WORD = 6
_TOKENS_PER_LANE = 48


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order and smoothing parameters. Each context is interpolated with the next shorter one.

    A context seen ``c`` times has interpolation weight ``max_trust * c / (c + half_trust_count)``. The empty
    context is a unigram model with add-one smoothing and one extra token for all out-of-vocabulary words.
    """

    order: int = 3
    max_trust: float = 0.5
    half_trust_count: float = 50.0
    block_bytes: int = BLOCK_BYTES

    def trust(self, counts: np.ndarray) -> np.ndarray:
        """Return the interpolation weights for the given context counts."""
        return self.max_trust * counts / (counts + self.half_trust_count)


def score_documents(
    docs: DataFrame, held_out: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    Tokens are whitespace-separated, ASCII-lowercased words followed by one EOS token. Returns ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the text's log10
    probability under the unigram model (``base_score``) and the automaton (``score``), and ``perplexity``.

    Null or blank text is scored as EOS alone. A null ``held_out`` is treated as true. Duplicate rows are each
    counted and returned. With no training data, every token is out of vocabulary and the scores are 0.
    Other columns are ignored, and empty input produces empty output.
    """
    rows = docs.select(
        "doc_id", "text", coalesce(held_out, lit(True)).alias("held_out")
    )
    blocks = Blocks.pack(rows, settings.block_bytes)
    orders = range(1, settings.order + 1)
    counts = [
        blocks.count(partial(_count_ngrams, order=order), _BYTES_PER_WORD)
        for order in orders
    ]
    n_unigrams, n_distinct = (
        counts[0].agg(F.sum("n_counted"), F.sum("n_distinct")).first()
    )
    n_bos_tokens = rows.where(~col("held_out")).count()
    train_tokens = (n_unigrams or 0) - n_bos_tokens
    vocab_size = (n_distinct or 0) - (n_bos_tokens > 0)

    def score_block(
        block_rows: pa.RecordBatch, block: pa.StructScalar
    ) -> Iterator[pa.RecordBatch]:
        tokens = _Tokens.of(block_rows)
        totals = [decode_totals(block[f"totals_{order}"]) for order in orders]
        automaton, word_ids = _Automaton.build(
            tokens, totals, train_tokens + vocab_size + 1, settings
        )
        yield pa.record_batch(
            {
                "doc_id": block_rows["doc_id"],
                "held_out": block_rows["held_out"],
                "n_tokens": np.diff(tokens.bounds) - 1,
                "n_known": tokens.sum_by_text(
                    (totals[0] > 0).astype(np.int64)[word_ids]
                ),
                "train_tokens": np.full(len(block_rows), train_tokens),
                "base_score": tokens.sum_by_text(automaton.arc_weights[word_ids]),
                "score": tokens.sum_by_text(automaton.traverse(word_ids)),
            }
        )

    schema = (
        f"doc_id {rows.schema[0].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double"
    )
    side_inputs = [
        counts[order - 1].select("block_id", col("totals").alias(f"totals_{order}"))
        for order in orders
    ]
    return blocks.map(score_block, schema, *side_inputs).withColumn(
        "perplexity", F.pow(10, -col("score") / col("n_tokens"))
    )


@dataclass(frozen=True)
class _Tokens:
    """The concatenated token hashes of a block, with each text wrapped in BOS and EOS tokens."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Tokens":
        texts = TextBuffer(pc.ascii_lower(rows["text"]))
        words = texts.words()
        bounds = sizes_to_offsets(words.counts + 2)
        hashes = np.full(bounds[-1], _END)
        hashes[bounds[:-1]] = _BEGIN
        hashes[ranges(bounds[:-1] + 1, words.counts)] = texts.hashes(
            words.starts, words.ends
        )
        return cls(hashes, bounds)

    def ngrams(self, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes, and each occurrence's last token position and n-gram id."""
        end_positions = ranges(
            self.bounds[:-1] + order - 1,
            np.maximum(np.diff(self.bounds) - order + 1, 0),
        )
        keys = self.hashes
        for offset in range(1, order):
            keys = hash_pairs(keys[:-1], self.hashes[offset:])
        distinct, ngram_ids = np.unique(
            keys[end_positions - order + 1], return_inverse=True
        )
        return distinct, end_positions, ngram_ids

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text, excluding BOS tokens. Modifies ``values`` in place."""
        values[self.bounds[:-1]] = 0
        return np.add.reduceat(values, self.bounds[:-1])


def _count_ngrams(rows: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    tokens = _Tokens.of(rows)
    distinct, end_positions, ngram_ids = tokens.ngrams(order)
    train_mask = np.repeat(
        ~rows["held_out"].to_numpy(zero_copy_only=False), np.diff(tokens.bounds)
    )
    return distinct, np.bincount(
        ngram_ids[train_mask[end_positions]], minlength=len(distinct)
    )


@dataclass(frozen=True)
class _Automaton:
    """Backoff automaton with arcs keyed by ``state * n_words + word_id``. The first ``n_words`` arcs start at the root."""

    order: int
    n_words: int
    arcs: pd.Index
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: _Tokens,
        totals: Sequence[np.ndarray],
        unigram_mass: int,
        settings: NgramSettings,
    ) -> tuple["_Automaton", np.ndarray]:
        """Build the automaton from the corpus counts of a block's n-grams, and return it with the block's word ids."""
        _, _, word_ids = tokens.ngrams(1)
        n_words = len(totals[0])
        arc_keys, weights, targets = [], [], []
        failure_weights = [np.zeros(1)]
        failure_targets = [np.array([_ROOT_CONTEXT])]

        # For each n-gram of the current order, track its last word, its context state and its backoff (suffix) state.
        ngram_ending_at = word_ids
        last_word = np.arange(n_words)
        source_state = backoff_state = np.full(n_words, _ROOT_CONTEXT)
        counts = totals[0]
        probability = (totals[0] + 1) / unigram_mass
        for order in range(1, settings.order + 1):
            seen, state = counts > 0, backoff_state.copy()
            if order < settings.order:
                state[seen] = sum(map(len, failure_targets)) + np.arange(
                    np.count_nonzero(seen)
                )
                failure_weights.append(np.log10(1 - settings.trust(counts[seen])))
                failure_targets.append(backoff_state[seen])
            has_arc = seen | (order == 1)
            arc_keys.append((source_state * n_words + last_word)[has_arc])
            weights.append(np.log10(probability[has_arc]))
            targets.append(state[has_arc])
            if order == settings.order:
                break

            distinct, end_positions, ngram_ids = tokens.ngrams(order + 1)
            representatives = np.empty(len(distinct), np.int64)
            representatives[ngram_ids] = end_positions
            context = ngram_ending_at[representatives - 1]
            suffix = ngram_ending_at[representatives]
            context_counts = counts[context]
            # Cap at the context count, which an n-gram can exceed only through a hash collision.
            counts = np.minimum(totals[order], context_counts)
            context_weight = settings.trust(context_counts)
            probability = (
                context_weight * counts / np.maximum(context_counts, 1)
                + (1 - context_weight) * probability[suffix]
            )
            last_word = word_ids[representatives]
            source_state = state[context]
            backoff_state = state[suffix]
            ngram_ending_at = np.zeros(len(word_ids), np.int64)
            ngram_ending_at[end_positions] = ngram_ids

        tables = map(
            np.concatenate, (weights, targets, failure_weights, failure_targets)
        )
        return (
            cls(settings.order, n_words, pd.Index(np.concatenate(arc_keys)), *tables),
            word_ids,
        )

    def traverse(self, word_ids: np.ndarray) -> np.ndarray:
        """Run the automaton from left to right and return the log10 probability of each word.

        The input is split into lanes that advance in lockstep for vectorization. A state depends only on the last
        ``order - 1`` words, so starting each lane that many words early puts it in the correct state for its first word.
        """
        overlap = self.order - 1
        n_lanes = -(-len(word_ids) // _TOKENS_PER_LANE)
        padded = np.pad(word_ids, (overlap, n_lanes * _TOKENS_PER_LANE - len(word_ids)))
        states = np.full(n_lanes, _ROOT_CONTEXT)
        scores = np.zeros((overlap + _TOKENS_PER_LANE, n_lanes))
        for step, step_scores in enumerate(scores):
            step_words = padded[step::_TOKENS_PER_LANE]
            pending_lanes = np.arange(n_lanes)
            while len(pending_lanes):
                arcs = self.arcs.get_indexer(
                    states[pending_lanes] * self.n_words + step_words[pending_lanes]
                )
                matched_lanes = pending_lanes[arcs >= 0]
                matched_arcs = arcs[arcs >= 0]
                pending_lanes = pending_lanes[arcs < 0]
                step_scores[matched_lanes] += self.arc_weights[matched_arcs]
                states[matched_lanes] = self.arc_targets[matched_arcs]
                step_scores[pending_lanes] += self.failure_weights[
                    states[pending_lanes]
                ]
                states[pending_lanes] = self.failure_targets[states[pending_lanes]]
        return scores[overlap:].T.ravel()[: len(word_ids)]
