"""A block of benchmark items as the tasks search it: cosine candidates, and the checks that make one a leak."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.llm.arrays import (
    sizes_to_offsets,
    find_equal_runs,
    hash_pairs,
    sizes_to_group_ids,
    ranges,
    split_by_size,
    to_struct_array,
)
from shelfcast.llm.cells import IvfIndex
from shelfcast.llm.latent import TERMS_PER_STRIP, LatentSpace, Passages

_SIGNATURE_BITS = 1024
_CANDIDATES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class LeakSettings:
    """How the latent space and its index are fitted, what makes a candidate, and what makes a leak.

    **Space.** IDF comes from the whole corpus. The SVD is fitted to a block of about ``block_bytes`` of the
    benchmark and at most ``sample_documents`` documents, over the block's terms and the ``common_terms`` of the
    corpus; what it misses of a term counts with ``residual_weight``. A task holds ``blocks_per_scan`` blocks, each
    some fifteen times its size.

    **Candidates.** An item's passage is listed in ``copies`` cells and a corpus passage ``probes`` some, unless
    the block has no more passages than a ``single_cell`` holds. Cells often part passages that are only loosely
    alike, so two also meet if they share one of the ``anchors``, the rarest pairs of neighbouring terms in each
    strip. Two that meet are a candidate if they have ``min_cosine``, and the corpus passage reaches ``min_share`` of
    the other's length in its direction. A short item is diluted by the words around it, and needs a lower cosine.

    **Weights.** A term in a run of ``template_terms`` that k different items share, such as an instruction,
    weighs 1/k in all that follows, and any other term 1.

    **Leaks.** The overlap is the share of the item's weight that occurs in order around the candidate. A leak has
    ``min_overlap``, or the answer and ``min_overlap_with_answer``. An item without a stated answer has its
    last ``answer_terms`` as one, and the lesser share then applies to its other terms, so that a stock ending
    does not count twice. Two parts that have changed places need the higher ``min_reordered_overlap``.

    Whatever its length, an item must also occur as it stands or leave ``min_evidence``: the surprisal in nats of
    its terms in their best local alignment and of a stated answer, less ``gap_cost`` for each term that is changed,
    added or left out. Any ``copied_terms`` in a row with half their full weight are a leak on their own.
    """

    rank: int = 128
    passes: int = 3
    seed: int = 17
    block_bytes: int = 12 << 20
    blocks_per_scan: int = 1
    sample_documents: int = 1000
    common_terms: int = 2048
    residual_weight: float = 0.5
    copies: int = 4
    probes: int = 8
    single_cell: int = 4096
    anchors: int = 6
    min_cosine: float = 0.4
    min_share: float = 0.3
    template_terms: int = 8
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_reordered_overlap: float = 0.9
    answer_terms: int = 4
    min_evidence: float = 32.0
    gap_cost: float = 1.5
    copied_terms: int = 2 * TERMS_PER_STRIP


def lcs_length(item: Sequence[int], region: Sequence[int]) -> int:
    """The length of the longest common subsequence, with one bit for each term of the item (Hyyrö 2004)."""
    places: dict[int, int] = {}
    for place, term in enumerate(item):
        places[term] = places.get(term, 0) | 1 << place
    unmatched = everything = (1 << len(item)) - 1
    for mask in filter(None, map(places.get, region)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & everything
    return len(item) - unmatched.bit_count()


def local_alignment_score(
    item: np.ndarray,
    gains: np.ndarray,
    region: np.ndarray,
    gap_cost: float,
    enough: float = np.inf,
) -> float:
    """The best score of a local alignment (Smith and Waterman 1981), or the first that is ``enough``.

    Without a cost for gaps this is the heaviest common subsequence.
    """
    row = np.zeros(len(region) + 1)
    slope = gap_cost * np.arange(len(region) + 1)
    best = 0.0
    for term, gain in zip(item, gains, strict=True):
        row[1:] = np.maximum(
            row[:-1] + np.where(region == term, gain, -gap_cost), row[1:] - gap_cost
        ).clip(0)
        row = np.maximum.accumulate(row + slope) - slope
        if (best := max(best, row.max())) >= enough:
            break
    return best


def _bit_signatures(terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each group of hashed terms, a row of bits in which every term sets one."""
    bits = np.zeros((len(bounds) - 1, _SIGNATURE_BITS), bool)
    bits[sizes_to_group_ids(np.diff(bounds)), terms % np.uint64(_SIGNATURE_BITS)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class LeakVerifier:
    """Decides whether a region of terms holds an item. ``sharing`` counts the items that each shared run is in."""

    def __init__(
        self,
        items: Passages,
        answers: Passages,
        idf: np.ndarray,
        sharing: pd.Series,
        settings: LeakSettings,
    ):
        self.settings = settings
        self.terms = items.terms
        self.bounds = items.bounds
        hashes, firsts = items.runs(settings.template_terms)
        shares = 1 / sharing.reindex(hashes, fill_value=1).to_numpy()
        self.weights = np.ones(len(items.terms), "f4")
        for step in range(settings.template_terms):
            self.weights[firsts + step] = np.minimum(
                self.weights[firsts + step], shares
            )
        self.gains = self.weights * items.surprisals(idf)

        self.sizes = np.diff(items.bounds)
        self.answer_sizes = np.diff(answers.bounds)
        self.answer_gains = np.bincount(
            sizes_to_group_ids(self.answer_sizes),
            answers.surprisals(idf),
            len(self.sizes),
        )
        endings = np.minimum(settings.answer_terms, self.sizes) * (
            self.answer_sizes == 0
        )
        starts = np.where(
            endings, items.bounds[1:] - endings, len(items.terms) + answers.bounds[:-1]
        )
        self.answers = np.append(items.terms, answers.terms)[
            ranges(starts, endings + self.answer_sizes)
        ]
        self.answer_bounds = sizes_to_offsets(endings + self.answer_sizes)

        running = np.append(0, np.cumsum(self.weights, dtype=float))
        self.totals = np.diff(running[items.bounds]).clip(1e-9)
        in_ending = running[items.bounds[1:]] - running[items.bounds[1:] - endings]
        needed = (
            in_ending + settings.min_overlap_with_answer * (self.totals - in_ending)
        ) / self.totals
        self.overlaps_with_answer = np.minimum(needed, settings.min_overlap)
        is_own = self.weights == 1
        self.own_bits = _bit_signatures(
            items.terms[is_own], sizes_to_offsets(is_own)[items.bounds]
        )
        self.answer_bits = _bit_signatures(self.answers, self.answer_bounds)

    def could_leak(self, region_bits: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Rule out regions that surely lack too much. Each bit that a region lacks is a missing term."""
        absent = ~region_bits
        totals = self.totals[items]
        missing = np.bitwise_count(self.own_bits[items] & absent).sum(axis=1)
        maybe_answered = ~(self.answer_bits[items] & absent).any(axis=1)
        return (totals - missing) / totals >= self._needed_overlap(
            items, maybe_answered
        )

    def verify(
        self, region: np.ndarray, item: int, copied: bool = False
    ) -> tuple[float, bool] | None:
        """The overlap and whether the answer is there, if they make a leak or a long run is known to be ``copied``."""
        settings = self.settings
        own = slice(*self.bounds[item : item + 2])
        around = region.tobytes()
        terms, gains = self.terms[own], self.gains[own]
        answered = (
            self.answers[slice(*self.answer_bounds[item : item + 2])].tobytes()
            in around
        )
        if terms.tobytes() in around:
            return 1.0, answered
        overlap = self._overlap(item, region)
        if copied:
            return overlap, answered
        if overlap < self._needed_overlap(item, answered):
            # Read twice over, a text holds two exchanged parts in order. That at most doubles the overlap.
            needed = settings.min_reordered_overlap
            if 2 * overlap < needed or self._overlap(item, np.tile(region, 2)) < needed:
                return None
            terms = np.tile(terms, 2)
            gains = np.tile(gains, 2)
        needed = settings.min_evidence - answered * self.answer_gains[item]
        is_evident = (
            local_alignment_score(terms, gains, region, settings.gap_cost, needed)
            >= needed
        )
        return (overlap, answered) if is_evident else None

    def _overlap(self, item: int, region: np.ndarray) -> float:
        own = slice(*self.bounds[item : item + 2])
        if self.weights[own].min() == 1:
            return (
                lcs_length(self.terms[own].tolist(), region.tolist()) / self.sizes[item]
            )
        return min(
            local_alignment_score(self.terms[own], self.weights[own], region, 0.0)
            / self.totals[item],
            1.0,
        )

    def _needed_overlap(
        self, items: np.ndarray | int, answered: np.ndarray | bool
    ) -> np.ndarray:
        return np.where(
            answered, self.overlaps_with_answer[items], self.settings.min_overlap
        )


class _InvertedIndex:
    """The passages of items that are listed under the hashes of some runs of ``size`` terms."""

    def __init__(
        self, items: Passages, size: int, hashes: np.ndarray, firsts: np.ndarray
    ):
        _, once = np.unique(
            hash_pairs(hashes, items.texts_of(firsts).view(np.uint64)),
            return_index=True,
        )
        order = once[np.argsort(hashes[once])]
        heads, counts = find_equal_runs(hashes[order])
        self.size = size
        self.hashes = pd.Index(hashes[order][heads])
        self.bounds = sizes_to_offsets(counts).astype(np.int32)
        self.passages = items.passages_of(firsts[order]).astype(np.int32)

    def meetings(self, corpus: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ordered batches of the two corpus passages around each listed run, paired with the passages under it."""
        if self.hashes.empty:
            return
        hashes, firsts = corpus.runs(self.size)
        lists = self.hashes.get_indexer(hashes)
        later = corpus.passages_of(firsts[lists >= 0])
        lists = lists[lists >= 0]
        around = np.array([later - (corpus.offsets[later] > 0), later])
        counts = np.diff(self.bounds)[lists]
        for first, count in split_by_size(counts, _CANDIDATES_PER_BATCH):
            part = slice(first, first + count)
            queries = self.passages[ranges(self.bounds[lists[part]], counts[part])]
            pairs = np.sort(
                (
                    np.repeat(around[:, part], counts[part], axis=1) << 32 | queries
                ).ravel()
            )
            yield np.divmod(pairs[find_equal_runs(pairs)[0]], 1 << 32)


class LeakIndex:
    """The passages of some items, by cell, by anchor and by their long runs. ``names`` has a row for each item."""

    def __init__(
        self,
        names: pa.RecordBatch,
        items: Passages,
        checks: LeakVerifier,
        space: LatentSpace,
    ):
        self.names = names
        self.checks = checks
        self.space = space
        self.settings = checks.settings
        self.owners = items.owners
        self.offsets = items.offsets
        settings = checks.settings
        weights = items.in_strips(checks.weights)
        vectors = space.embed(items, weights)
        lengths = np.linalg.norm(vectors, axis=1).clip(1e-12)
        self.directions = vectors / lengths[:, None]
        self.min_reaches = settings.min_share * lengths

        masses, squares = (
            items.add_strips(values.sum(axis=1)) for values in (weights, weights**2)
        )
        fullness = np.minimum(masses**2 / squares / TERMS_PER_STRIP, 1)
        self.min_cosines = settings.min_cosine * np.sqrt(fullness)
        # Passages with little but a template in them would crowd one cell, and could decide nothing.
        self.listed = np.flatnonzero(4 * masses >= _max_mass_per_item(masses, items))
        self.cells = IvfIndex(
            self.directions[self.listed],
            settings.copies,
            settings.probes,
            settings.single_cell,
            settings.seed,
        )

        hashes, firsts = items.runs(2)
        gains = np.zeros_like(checks.gains)
        gains[firsts] = (
            checks.gains[firsts] + checks.gains[firsts + 1]
        ) * _is_distinctive_run(checks.weights, firsts, 2)
        laid = items.in_strips(gains)
        is_rarest = (laid > 0) & (
            laid >= np.sort(laid, axis=1)[:, -settings.anchors, None]
        )
        chosen = is_rarest[weights > 0][firsts] & (self.cells.centres is not None)
        self.anchors = _InvertedIndex(items, 2, hashes[chosen], firsts[chosen])

        hashes, firsts = items.runs(settings.copied_terms)
        chosen = _is_distinctive_run(checks.weights, firsts, settings.copied_terms)
        self.long_runs = _InvertedIndex(
            items, settings.copied_terms, hashes[chosen], firsts[chosen]
        )

    def search(self, corpus: Passages) -> tuple[np.ndarray, pa.Array]:
        """The text of every leak among some passages, and its item's names with the best evidence for it."""
        vectors = self.space.embed(corpus)
        n_terms = len(corpus.terms)
        lengths = np.sqrt(np.einsum("ij,ij->i", vectors, vectors)).clip(1e-12)
        bits = _bit_signatures(
            corpus.terms,
            np.arange(0, n_terms + 2 * TERMS_PER_STRIP, TERMS_PER_STRIP).clip(
                max=n_terms
            ),
        )
        best: dict[tuple[int, int], tuple[float, bool, float]] = {}

        def check(found: np.ndarray, queries: np.ndarray, copied: bool) -> None:
            texts = corpus.owners[found]
            items = self.owners[queries]
            starts, ends = self._regions(corpus, found, queries)
            edges = np.column_stack(
                [starts // TERMS_PER_STRIP, -(-ends // TERMS_PER_STRIP)]
            ).ravel()
            for at in np.flatnonzero(
                copied
                | self.checks.could_leak(
                    np.bitwise_or.reduceat(bits, edges)[::2], items
                )
            ):
                if evidence := self.checks.verify(
                    corpus.terms[starts[at] : ends[at]], items[at], copied
                ):
                    cosine = min(
                        vectors[found[at]]
                        @ self.directions[queries[at]]
                        / lengths[found[at]],
                        1,
                    )
                    pair = texts[at], items[at]
                    best[pair] = max(best.get(pair, ()), (*evidence, cosine))

        for found, queries in self._candidates(vectors, lengths):
            check(found, queries, copied=False)
        for found, queries in self.anchors.meetings(corpus):
            along = np.einsum("ij,ij->i", vectors[found], self.directions[queries])
            close = (along >= self.min_reaches[queries]) & (
                along >= self.min_cosines[queries] * lengths[found]
            )
            check(found[close], queries[close], copied=False)
        for found, queries in self.long_runs.meetings(corpus):
            check(found, queries, copied=True)

        pairs = sorted(best)
        texts, items = np.array(pairs, np.int64).reshape(-1, 2).T
        overlaps, answered, cosines = (
            np.array([best[pair] for pair in pairs], float).reshape(-1, 3).T
        )
        names = dict(
            zip(self.names.schema.names, self.names.take(items).columns, strict=True)
        )
        return texts, to_struct_array(
            **names, cosine=cosines, overlap=overlaps, answer_found=answered > 0
        )

    def _candidates(
        self, vectors: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Batches of close pairs of a corpus passage and an item's passage, each in the order of the corpus."""
        waiting, n_waiting = [], 0
        for rows, members in self.cells.meetings(vectors):
            queries = self.listed[members]
            along = vectors[rows] @ self.directions[queries].T
            reached = np.flatnonzero(along >= self.min_reaches[queries])
            found = rows[reached // len(queries)]
            queries = queries[reached % len(queries)]
            close = along.ravel()[reached] >= self.min_cosines[queries] * lengths[found]
            waiting.append(np.array([found[close], queries[close]]))
            if (n_waiting := n_waiting + close.sum()) >= _CANDIDATES_PER_BATCH:
                yield from _sorted_candidate_batches(waiting)
                waiting, n_waiting = [], 0
        if n_waiting:
            yield from _sorted_candidate_batches(waiting)

    def _regions(
        self, corpus: Passages, found: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The terms among which each item would lie, with room for a paraphrase that is half as long again."""
        texts = corpus.owners[found]
        items = self.owners[queries]
        before = self.offsets[queries]
        after = self.checks.sizes[items] + self.checks.answer_sizes[items] - before
        at = corpus.bounds[texts] + corpus.offsets[found]
        starts = at - 3 * before // 2 - 2 * TERMS_PER_STRIP
        ends = at + 3 * after // 2 + 2 * TERMS_PER_STRIP
        return np.maximum(starts, corpus.bounds[texts]), np.minimum(
            ends, corpus.bounds[texts + 1]
        )


def _is_distinctive_run(
    weights: np.ndarray, firsts: np.ndarray, size: int
) -> np.ndarray:
    """Whether each run has at least half of its full weight."""
    running = np.append(0, np.cumsum(weights, dtype=float))
    return 2 * (running[firsts + size] - running[firsts]) >= size


def _max_mass_per_item(masses: np.ndarray, items: Passages) -> np.ndarray:
    """For each passage, the greatest mass among those of its item."""
    heads, counts = find_equal_runs(items.owners)
    return np.repeat(np.maximum.reduceat(masses, heads), counts)


def _sorted_candidate_batches(parts: list[np.ndarray]) -> list[np.ndarray]:
    pairs = np.hstack(parts)
    return np.array_split(
        pairs[:, np.argsort(pairs[0])],
        -(-pairs.shape[1] // _CANDIDATES_PER_BATCH),
        axis=1,
    )
