"""Jobs that run the corpus operators with default settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings`` (``vec_id``,
``embedding``, ``label``), each stored as ``<name>.parquet``. A job requires only the tables it reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    length,
    lit,
    lower,
    sha2,
    size,
    try_sum,
    when,
    xxhash64,
)

from shelfcast.llm import warc
from shelfcast.llm.alignment import TokenAligner
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.language_id import LanguageIdentifier
from shelfcast.llm.language_model import score_documents
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.packing import tokenize_and_chunk, pack_chunks
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.sharding import assign_shards, write_shards
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.substrings import find_repeats
from shelfcast.llm.tables import default_tokenizer_file, read_table, read_trusted_ids
from shelfcast.llm.tasks import materialize_step
from shelfcast.llm.url_filter import (
    ALLOW,
    UrlSettings,
    classify_urls,
    parse_rules,
    filter_pages,
)
from shelfcast.llm.vector_codes import ProductQuantizer
from shelfcast.operators.joins import lookup
from shelfcast.sources.outputs import Output, OutputFolder
from shelfcast.sources.workspace import create_small_dataframe

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
DEFAULT_URL_RULES = (
    "allow com/",
    "block example.com/en/",
    "allow www.example.com/en/",
    "block net/es/",
    "block net/fr/",
)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, how restrictive they are, and the matching sentences."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    return pack_chunks(chunks).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect benchmark contamination, returning one row per document and leaked item with the match evidence."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def shard_layout(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Return each document's shard, slot, size and checksum, co-locating identical texts.

    ``law`` names the balance guarantee, here ``rows``: shard row counts differ by at most one. With bounded loads,
    adding a shard can move a few rows between existing shards, so ``grown_shard`` is left null. Null text is
    treated as empty.
    """
    text = _text_bytes()
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(text).alias("text_hash"),
    )
    sharded = assign_shards(doc_stats, "text_hash", n_shards)
    return sharded.drop("text_hash").withColumn("grown_shard", lit(None).cast("int"))


def export_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write the documents using the same layout as ``shard_layout`` and return the file manifest.

    Writes ``shards`` and ``shard_manifest``.
    """
    out = OutputFolder(spark, output_dir)
    sharded = assign_shards(
        read_table(spark, data_dir, "documents"), xxhash64(_text_bytes()), n_shards
    )
    out.output("shards").publish(
        lambda path: out.save("shard_manifest", write_shards(sharded, path))
    )
    return out.table("shard_manifest").read()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6/7 of the corpus."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out=_fold_id(7) == 2
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to the documents labelled good, verdict and toxicity."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs, read_trusted_ids(spark, data_dir)).assess(docs)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document fall in repeated 200-byte substrings, and a digest of the rest."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 80% of the corpus. Rows with null ids are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(_fold_id(5) == 0, lit(True))
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def warc_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_record_bytes: int = warc.MAX_RECORD_BYTES,
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return the archived record for each page.

    Writes ``archives``, ``archive_index`` (the record index) and ``quarantined_gaps``. The job fails if any record
    cannot be read back, for example because it exceeds ``max_record_bytes``.
    """
    out = OutputFolder(spark, output_dir)
    pages = read_table(spark, data_dir, "pages")
    written_counts = []
    archive_dir = out.output("archives").publish(
        lambda path: written_counts.append(warc.write_warc(pages, path))
    )
    index = out.save(
        "archive_index",
        warc.index_entries(warc.read_warc(spark, archive_dir, max_record_bytes)),
    )
    out.save("quarantined_gaps", warc.quarantined_gaps(index))
    if (n_read := index.filter(isnull("problem")).count()) != written_counts[0]:
        raise ValueError(
            f"{written_counts[0]} records were written but {n_read} read back; see {out.path}/quarantined_gaps"
        )
    return warc.resolve_revisits(index)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete embedding's product quantization code in hex, its squared error and its label's total error.

    Null labels form a single group. ``codebooks_sha256`` identifies the codebooks used for encoding.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(vectors)
    codes = materialize_step(
        quantizer.encode(vectors).select("vec_id", "label", "code", "error"), "codes"
    )
    label_errors = materialize_step(
        codes.groupBy("label").agg(try_sum("error").alias("label_error")),
        "label-errors",
    )
    return lookup(codes, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        _codebooks_digest(quantizer),
    )


def export_vector_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    codebooks: str | None = None,
) -> DataFrame:
    """Quantize the embeddings, write the ``codes`` and the ``codebooks`` that decode them, and return the codes.

    If ``codebooks`` points to saved codebooks, training is skipped and the new codes are compatible with those
    previously encoded with them.
    """
    out = OutputFolder(spark, output_dir)
    vectors = read_table(spark, data_dir, "embeddings")
    quantizer = (
        ProductQuantizer.load(Output(spark, codebooks))
        if codebooks
        else ProductQuantizer.fit(vectors)
    )
    codes = out.save(
        "codes",
        quantizer.encode(vectors).select(
            "vec_id", "code", "error", _codebooks_digest(quantizer)
        ),
    )
    quantizer.save(out.output("codebooks"))
    return codes


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, including the corpus frequency of aligned pairs.

    ``groups_sha256`` is a digest of the aligned groups, or an empty string if the document has no tokens.
    """
    aligner = TokenAligner(spark, *map(default_tokenizer_file, ALIGNED_TOKENIZERS))
    tokens = aligner.tokenize(read_table(spark, data_dir, "documents"))
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    alignment_stats = aligner.describe(tokens).withColumn("groups_sha256", digest)
    return alignment_stats.join(
        aligner.score(tokens, aligner.count_pairs(tokens)), "row_id"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def export_alignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as aligned token ids and return the mapping from the second vocabulary to the first.

    Writes ``aligned_documents``, ``token_pairs`` (with counts) and ``vocabulary_map``.
    """
    out = OutputFolder(spark, output_dir)
    aligner = TokenAligner(spark, *map(default_tokenizer_file, ALIGNED_TOKENIZERS))
    tokens = aligner.tokenize(read_table(spark, data_dir, "documents"))
    out.save("aligned_documents", aligner.examples(tokens).drop("row_id"))
    return out.save(
        "vocabulary_map",
        aligner.map_vocabulary(out.save("token_pairs", aligner.count_pairs(tokens))),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules: str | None = None
) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, and the matching rule.

    ``rules`` is the path to a text file or directory with lines in the format of ``DEFAULT_URL_RULES``.
    """
    return classify_urls(
        read_table(spark, data_dir, "pages"), _load_url_rules(spark, rules)
    )


def export_allowed_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rules: str | None = None,
    default_verdict: str = ALLOW,
) -> DataFrame:
    """Write the pages allowed by the rules and return the number of pages decided by each rule.

    Writes ``allowed_pages`` and ``rule_usage``. Unlike ``url_verdicts``, this normalises URLs first, so a port,
    percent-encoding or ``..`` path segment cannot be used to bypass a rule.
    """
    out = OutputFolder(spark, output_dir)
    settings = UrlSettings(default_verdict, normalize=True)
    filter_result = filter_pages(
        read_table(spark, data_dir, "pages"), _load_url_rules(spark, rules), settings
    )
    return out.save_all(
        allowed_pages=filter_result.kept, rule_usage=filter_result.usage
    )["rule_usage"]


def _load_url_rules(spark: SparkSession, path: str | None) -> DataFrame:
    return parse_rules(
        spark.read.text(path)
        if path
        else create_small_dataframe(spark, zip(DEFAULT_URL_RULES), "line string")
    )


def _codebooks_digest(quantizer: ProductQuantizer) -> Column:
    return lit(quantizer.sha256).alias("codebooks_sha256")


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
