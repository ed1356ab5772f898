"""Detect near-duplicate documents using SimHash and a meet-in-the-middle search.

Two fingerprints are within Hamming distance ``d`` only if some variant lies within ``ceil(d / 2)`` bits of both.
Each distinct fingerprint therefore emits every variant in its Hamming ball of that radius. Equal variants are
grouped, and the colliding fingerprints are verified and linked.

A ball of radius 2 has 2,081 variants, so they are shuffled in compact form: one row represents all variants of
a fingerprint that share a bit prefix, and the receiving task enumerates the remaining bits. A prefix with too many
variants is extended first, which keeps groups small even when the fingerprints are skewed.
"""

import math
from dataclasses import dataclass
from functools import cache, partial, reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfcast.llm.arrays import find_equal_runs, sizes_to_group_ids, ranges
from shelfcast.llm.components import connected_components
from shelfcast.llm.tasks import (
    map_groups_in_batches,
    materialize_step,
    make_text_udf,
    unique_column_name,
)
from shelfcast.llm.texts import TextBuffer

_HASH_SEED = 42
_PREFIX_STEP = 12
_SHINGLES_PER_BATCH = 1 << 14
_VARIANTS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words, maximum Hamming distance for a match, and two limits that affect only the query plan.

    ``variants_per_group`` limits the variants held in memory at once. Broadcasting the keys of
    ``max_broadcast_copies`` rows takes about 80 MB.
    """

    shingle_words: int = 4
    max_distance: int = 4
    variants_per_group: int = 2_000_000
    max_broadcast_copies: int = 1_000_000


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Shingles are n-grams of whitespace-separated words, with A-Z lower-cased. Each fingerprint bit is a majority vote
    over their XXH64 hashes, and a tie gives 0. A text shorter than the shingle size is a single shingle.
    Null and blank texts have fingerprint zero and are matched like any other. ``component_id`` is the minimum
    ``doc_id`` in the connected component, or null if all its ids are null. Duplicate rows are preserved,
    other columns are ignored, and empty input gives empty output.
    """
    members = _assign_components(docs, settings)
    component_ids = materialize_step(
        members.groupBy("root").agg(F.min("doc_id").alias("component_id")), "components"
    )
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return members.join(component_ids, "root").select(
        "doc_id", fingerprint, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per group of ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by the smaller text hash, then
    arbitrarily among rows with the same id and text. Duplicates are identified by id and text hash, so the full
    corpus text is shuffled only if there are too many duplicate keys to broadcast.
    """
    key_col = unique_column_name(docs, "identity")
    rank_col = unique_column_name(docs, "copy")
    members = _assign_components(docs, settings).withColumn(
        key_col, concat_ws(" ", "doc_id", "text_hash")
    )
    canonical_key = min_by(
        key_col, struct(isnull("doc_id"), "doc_id", "text_hash")
    ).alias("first")
    groups = materialize_step(
        members.groupBy("root")
        .agg(canonical_key, F.count("*").alias("size"))
        .where("size > 1"),
        "groups",
    )
    is_canonical = (col(key_col) == col("first")).alias("stays")
    key_counts = members.join(groups, "root").groupBy(key_col, is_canonical).count()
    duplicate_keys = materialize_step(
        key_counts.where("count > 1 OR NOT stays"), "contested"
    )

    n_keys_by_canonical = dict(duplicate_keys.groupBy("stays").count().collect())
    if sum(n_keys_by_canonical.values()) <= settings.max_broadcast_copies:
        duplicate_keys = broadcast(duplicate_keys)
    join_condition = concat_ws(" ", "doc_id", _text_hash()) == col(key_col)
    unique_docs = docs.join(duplicate_keys.select(key_col), join_condition, "left_anti")
    if True not in n_keys_by_canonical:
        return unique_docs
    exact_duplicates = docs.join(
        duplicate_keys.where("stays").select(key_col), join_condition
    )
    ranked = exact_duplicates.withColumn(
        rank_col, row_number().over(Window.partitionBy(key_col).orderBy("doc_id"))
    )
    return unique_docs.union(ranked.where(col(rank_col) == 1).drop(key_col, rank_col))


def find_candidate_pairs(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (``left``, ``right``) pairs of distinct long ``fingerprint`` values within the maximum Hamming distance.

    Fingerprints that share a variant are paired only with the one nearest to that variant. This yields the same
    connected components as emitting all pairs. The result may contain duplicate pairs.
    """
    radius = math.ceil(settings.max_distance / 2)
    edge_dfs = []
    df = fingerprints.select(
        "fingerprint", lit(0).cast("long").alias("prefix"), lit(radius).alias("flips")
    )
    for prefix_bits in range(0, 64, _PREFIX_STEP):
        step_bits = min(_PREFIX_STEP, 64 - prefix_bits)
        suffix_bits = 64 - prefix_bits - step_bits
        df = _extend_prefix(df, step_bits, suffix_bits, radius)
        n_variants = F.sum(
            get(lit(_hamming_ball_sizes(suffix_bits, radius)), col("flips"))
        )
        group_sizes = df.groupBy("prefix").agg(n_variants.alias("variants"))
        hot_prefixes = materialize_step(
            group_sizes.where(col("variants") > settings.variants_per_group), "crowded"
        )
        if not suffix_bits or hot_prefixes.isEmpty():
            break
        edge_dfs.append(
            _link_matching_variants(
                df.join(hot_prefixes, "prefix", "left_anti"),
                suffix_bits,
                settings.max_distance,
            )
        )
        df = df.join(hot_prefixes, "prefix", "left_semi")
    return reduce(
        DataFrame.union,
        edge_dfs,
        _link_matching_variants(df, suffix_bits, settings.max_distance),
    )


def _text_hash() -> Column:
    return xxhash64("text").alias("text_hash")


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's id, text hash, fingerprint and ``root``, the minimum fingerprint in its component."""
    simhash_udf = make_text_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, width=settings.shingle_words),
        "long",
    )
    hashed = materialize_step(
        docs.select("doc_id", _text_hash(), simhash_udf("text").alias("fingerprint")),
        "fingerprints",
    )
    # This data is small but expensive to process later, so its partitions must not be coalesced by size.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = hashed.select("fingerprint").distinct().repartition(n_partitions)
    roots = connected_components(
        find_candidate_pairs(fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    return hashed.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprints(column: pa.Array, width: int) -> pa.Array:
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(pc.ascii_lower(column))
    )
    texts = TextBuffer(pc.binary_join(word_lists, pa.scalar(" ", column.type)))
    words = texts.words()
    n_shingles = np.maximum(words.counts - width + 1, words.counts > 0)
    first_words = ranges(words.bounds[:-1], n_shingles)
    doc_indices = sizes_to_group_ids(n_shingles)
    starts = words.starts[first_words]
    ends = words.ends[
        np.minimum(first_words + width, words.bounds[doc_indices + 1]) - 1
    ]

    bit_counts = np.zeros((len(texts), 64), np.int64)
    raw = texts.raw
    digest = xxhash.xxh64_intdigest
    for offset in range(0, len(starts), _SHINGLES_PER_BATCH):
        batch = slice(offset, offset + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist(), strict=True)
        hashes = np.array(
            [digest(raw[start:end], _HASH_SEED) for start, end in spans], "<u8"
        )
        bits = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .astype(np.uint16)
            .reshape(-1, 64)
        )
        run_starts, _ = find_equal_runs(doc_indices[batch])
        # Sum four 16-bit counters at a time as one uint64; a batch is too small to overflow any of them.
        bit_counts[doc_indices[batch][run_starts]] += np.add.reduceat(
            bits.view(np.uint64), run_starts
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


@cache
def _hamming_ball_masks(bits: int, radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the lowest ``bits`` bits."""
    bit_subsets = (
        subset
        for count in range(radius + 1)
        for subset in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in bit_subsets], np.int64
    )


def _hamming_ball_sizes(bits: int, radius: int) -> np.ndarray:
    return np.cumsum([math.comb(bits, count) for count in range(radius + 1)])


def _extend_prefix(
    df: DataFrame, step_bits: int, suffix_bits: int, radius: int
) -> DataFrame:
    """Extend each prefix by ``step_bits`` bits, emitting one row per extension within its remaining ``flips``."""
    masks = array(
        *[lit(_hamming_ball_masks(step_bits, flips)) for flips in range(radius + 1)]
    )
    next_bits = shiftrightunsigned("fingerprint", suffix_bits).bitwiseAND(
        (1 << step_bits) - 1
    )
    return df.select("*", explode(get(masks, col("flips"))).alias("mask")).select(
        "fingerprint",
        shiftleft("prefix", step_bits)
        .bitwiseOR(next_bits.bitwiseXOR(col("mask")))
        .alias("prefix"),
        (col("flips") - bit_count("mask")).alias("flips"),
    )


def _link_matching_variants(
    df: DataFrame, suffix_bits: int, max_distance: int
) -> DataFrame:
    """Shuffle by prefix, enumerate the remaining ``suffix_bits`` bits, and link fingerprints that share a variant."""
    ball_sizes = _hamming_ball_sizes(suffix_bits, math.ceil(max_distance / 2))

    def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right).view(np.uint64))

    def find_edges(group: pa.RecordBatch) -> pa.RecordBatch:
        fingerprints, prefixes, flips = (
            group[name].to_numpy() for name in ("fingerprint", "prefix", "flips")
        )
        centers = prefixes << suffix_bits | fingerprints & ((1 << suffix_bits) - 1)
        by_flips = [np.flatnonzero(flips == count) for count in range(len(ball_sizes))]
        variants = np.concatenate(
            [
                (centers[idx, None] ^ _hamming_ball_masks(suffix_bits, n)).ravel()
                for n, idx in enumerate(by_flips)
            ]
        )
        sources = np.concatenate(
            [
                np.repeat(fingerprints[idx], ball_sizes[n])
                for n, idx in enumerate(by_flips)
            ]
        )
        is_collision = pd.Index(variants).duplicated(keep=False)
        variants = variants[is_collision]
        sources = sources[is_collision]
        order = np.lexsort((sources, hamming_distance(variants, sources), variants))
        run_starts, run_lengths = find_equal_runs(variants[order])
        members = sources[order]
        nearest = np.repeat(members[run_starts], run_lengths)
        is_match = (members != nearest) & (
            hamming_distance(members, nearest) <= max_distance
        )
        left, right = nearest[is_match], members[is_match]
        order = np.lexsort((right, left))
        unique_indices = order[
            np.union1d(
                find_equal_runs(left[order])[0], find_equal_runs(right[order])[0]
            )
        ]
        return pa.record_batch(
            {"left": left[unique_indices], "right": right[unique_indices]}
        )

    def count_variants(group: pa.RecordBatch) -> np.ndarray:
        return ball_sizes[group["flips"].to_numpy()]

    return map_groups_in_batches(
        df,
        "prefix",
        count_variants,
        _VARIANTS_PER_BATCH,
        find_edges,
        "left long, right long",
    )
