"""Pack tokenised documents into fixed-length training sequences with minimal padding.

``tokenize_and_chunk`` tokenises, ``pack_chunks`` assigns each chunk a sequence and an offset, and ``build_sequences``
concatenates the token ids. Only the histogram of chunk lengths is collected to the driver, as input to ``packing_plan``.
"""

from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    explode,
    expr,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import sizes_to_offsets, sizes_to_group_ids, ranges, to_binary
from shelfcast.llm.packing_plan import plan_layout
from shelfcast.llm.tasks import (
    SLICE_BYTES,
    Batches,
    map_batches,
    step_function,
    materialize_step,
    iter_text_slices,
)
from shelfcast.llm.tokens import encoder_for
from shelfcast.operators.ordering import add_row_numbers

ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingSettings:
    """Sequence length, end-of-document and padding token ids, and limits for the packing planner.

    The least-squares step rounds lengths up into at most ``size_classes`` classes and uses patterns of at most
    ``depth`` chunks, so by default its sequences have at most 21 padding tokens. The remaining chunks are packed
    by exact length, and are split if a sequence would otherwise have more than ``max_padding`` padding tokens.
    """

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    size_classes: int = 256
    depth: int = 3
    max_padding: int = 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenise each document, append the end token, and split it only if it exceeds the sequence length.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, which is broadcast to the executors. Returns ``doc_id``, ``start``
    (the chunk's token offset in the document), ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit
    integers) and ``ids_crc32``. A null or empty text yields only the end token. Each row is treated as a document,
    even if its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def chunk_batches(batches: Batches) -> Batches:
        for batch in iter_text_slices(batches, limit=3 * SLICE_BYTES):
            token_ids, doc_offsets = encoder_for(tokenizer_json.value).encode(
                batch["text"]
            )
            doc_tokens = np.diff(doc_offsets) + 1
            n_chunks = -(-doc_tokens // settings.window)
            doc_indices = sizes_to_group_ids(n_chunks)
            starts = ranges(0, n_chunks) * settings.window
            lengths = np.minimum(doc_tokens[doc_indices] - starts, settings.window)
            ids_with_eos = np.insert(
                token_ids.astype(ID_TYPE), doc_offsets[1:], settings.end_id
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": to_binary(ids_with_eos, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    id_type = texts.schema[0].dataType.simpleString()
    chunks = map_batches(
        texts,
        chunk_batches,
        f"doc_id {id_type}, start long, length long, doc_tokens long, ids binary",
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def pack_chunks(
    chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, both zero-based and without gaps.

    For any length distribution, only the last sequence can exceed the configured padding. A chunk that is split to
    achieve this becomes two rows, each with its own ``start``, ``length`` and, if present, ``ids`` and ``ids_crc32``.
    Chunks of equal length are ordered by a hash of ``doc_id`` and ``start``; ties, such as duplicate rows, are broken
    arbitrarily. Existing ``sequence_id`` and ``offset`` columns are overwritten, other columns are preserved, and
    empty input gives empty output. Raises ``ValueError`` if a ``length`` is null or not from 1 to ``settings.window``.
    """
    sort_key = xxhash64("doc_id", "start").alias("order")
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize_step(
        chunks.select(struct("*").alias("row"), "length", sort_key, row_id), "pieces"
    )
    # Compute placements from the lengths alone, so that the token ids are shuffled at most once.
    placements = materialize_step(
        _compute_placements(rows.drop("row"), settings), "places"
    )
    rows, splits = rows.select("row", "serial"), materialize_step(
        placements.filter("is_cut"), "cuts"
    )

    intact_cols = {name: col("row")[name] for name in chunks.columns}
    intact_cols |= {name: col(name) for name in ("sequence_id", "offset")}
    split_cols = intact_cols | {
        "start": intact_cols["start"] + col("skipped"),
        "length": col("length"),
    }
    if (
        "ids" in chunks.columns
        and chunks.schema["ids"].dataType.simpleString() == "binary"
    ):
        first_byte = col("skipped") * ID_TYPE.itemsize + 1
        n_bytes = col("length") * ID_TYPE.itemsize
        split_cols["ids"] = substring(
            intact_cols["ids"], first_byte.cast("int"), n_bytes.cast("int")
        )
        split_cols["ids_crc32"] = crc32(split_cols["ids"])

    def join_rows(parts: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return rows.join(parts, "serial").select(
            *(columns[name].alias(name) for name in intact_cols)
        )

    # Force a sort-merge join: there is a placement for every chunk in the corpus, too many to broadcast.
    return join_rows(placements.filter("NOT is_cut").hint("merge"), intact_cols).union(
        join_rows(splits, split_cols)
    )


def build_sequences(
    packed_chunks: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Concatenate packed chunks into one row per ``sequence_id``.

    Each row has the padded ``ids``, the unpadded length ``n_tokens``, and the ``doc_ids`` and ``offsets`` of
    its chunks, from which attention masks can be derived. Null and duplicate document ids are listed like any others.
    Other columns are ignored, and empty input gives empty output.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(np.array(settings.pad_id, ID_TYPE).tobytes())
    sequences = packed_chunks.groupBy("sequence_id").agg(
        sorted_chunks, F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        rpad(concatenated_ids, settings.window * ID_TYPE.itemsize, padding).alias(
            "ids"
        ),
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _compute_placements(chunks: DataFrame, settings: PackingSettings) -> DataFrame:
    """Return the length, sequence and offset of each chunk's one or two parts, keyed by ``serial``.

    ``skipped`` is the token offset of the part within its chunk.
    """
    seq_len, length = settings.window, col("length")
    histogram = np.zeros(seq_len + 1, np.int64)
    for size, count in (
        chunks.groupBy(when(length.between(1, seq_len), length)).count().collect()
    ):
        if size is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {seq_len}")
        histogram[size] = count
    n_classes = min(settings.size_classes, seq_len)
    starts, positions, strides = plan_layout(
        histogram, n_classes, settings.depth, settings.max_padding
    ).T

    index = col("number") - 1
    position = step_function(
        index, starts, positions - starts * strides
    ) + index * step_function(index, starts, strides)
    positioned = add_row_numbers(
        chunks, ["length", "order", "serial"], "number"
    ).withColumn("position", position)
    head_length = least(length, seq_len - col("position") % seq_len)
    parts = positioned.withColumns(
        {"head": head_length, "is_cut": head_length < length}
    ).select(
        "*",
        explode(
            when(col("is_cut"), array(lit(0), "head")).otherwise(array(lit(0)))
        ).alias("skipped"),
    )
    assigned = parts.withColumns(
        {
            "length": when(col("skipped") == 0, col("head")).otherwise(
                length - col("head")
            ),
            "sequence_id": expr(f"(position + skipped) DIV {seq_len}"),
        }
    )
    offset = (
        F.sum(length).over(
            Window.partitionBy("sequence_id").orderBy("position", desc("number"))
        )
        - length
    )
    return assigned.select(
        "serial", "is_cut", "skipped", length, "sequence_id", offset.alias("offset")
    )
