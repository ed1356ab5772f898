"""Test the corpus jobs on the sample tables against brute-force references or held-out labels."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfcast.cli import discover_jobs
from shelfcast.llm import jobs, jobs_sql
from shelfcast.llm.language_model import NgramSettings
from shelfcast.llm.tables import default_tokenizer_file
from tests.llm.corpus import to_multiset
from tests.llm.test_alignment import expected_summaries
from tests.llm.test_language_model import ReferenceModel
from tests.llm.test_quality import expected_quality_counts
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_simhash import (
    brute_force_near_duplicate_pairs,
    reference_simhash,
    reference_connected_components,
)
from tests.llm.test_substrings import brute_force_substring_dedup
from tests.support import get_sample_dir, read_sample_table, run_sql_to_arrow

SCALE = "sf0.01"


def read_column_by_id(table_name, column):
    table = read_sample_table(table_name, SCALE)
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def texts():
    return {
        doc_id: text or ""
        for doc_id, text in read_column_by_id("documents", "text").items()
    }


@pytest.fixture(scope="module")
def result(spark):
    """Run the jobs concurrently, since query planning dominates their runtime on such a small dataset."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda job: job(spark, get_sample_dir(SCALE)).collect(), job
            )
            for name, job in discover_jobs([jobs]).items()
        }
    return lambda name: futures[name].result()


def test_simhash_groups(result, texts):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    roots = reference_connected_components(
        fingerprints.values(),
        brute_force_near_duplicate_pairs(set(fingerprints.values()), 4),
    )
    min_id_by_root = {roots[value]: doc_id for doc_id, value in fingerprints.items()}
    expected = (
        (doc_id, f"{value:016x}", min_id_by_root[roots[value]])
        for doc_id, value in fingerprints.items()
    )
    assert to_multiset(result("simhash_groups")) == to_multiset(expected)


def test_license_scan(result, texts):
    phrases = {
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
        "GPL-3.0": "GNU General",
        "CC-BY-NC-4.0": "CC BY-NC",
    }
    rows = result("license_scan")
    assert len(rows) == len(texts)
    for license_id, phrase in phrases.items():
        expected = {
            doc_id
            for doc_id, text in texts.items()
            if phrase.lower() in " ".join(text.lower().split())
        }
        actual = {row.doc_id for row in rows if license_id in row.licenses}
        assert actual <= expected and len(actual) >= 0.9 * len(expected) > 0


def test_packing_layout(result, texts):
    rows = result("packing_layout")
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        starts = sorted({0} | {row.start for row in rows if row[0] == doc_id})
        chunks = dict(zip(starts, np.split(ids, starts[1:]), strict=True))
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert to_multiset(row[:5] for row in rows) == to_multiset(expected)
    assert max(row.offset + row.length for row in rows) == 2048
    assert sum(row.length for row in rows) > 0.98 * 2048 * len(
        {row.sequence_id for row in rows}
    )


def test_benchmark_leaks(result, texts):
    def normalize(texts_by_id):
        return {
            key: " ".join(re.findall(r"\w+", text.lower()))
            for key, text in texts_by_id.items()
        }

    items = normalize(read_column_by_id("benchmark", "text"))
    exact_matches = {
        (doc_id, item)
        for doc_id, text in normalize(texts).items()
        for item in items
        if items[item] in text
    }
    actual = {row[:2] for row in result("benchmark_leaks")}
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) <= 1.1 * len(exact_matches)
    )


def test_shard_layout(result, texts):
    rows = result("shard_layout")
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    )
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    assert_shards_balanced_and_contiguous(rows, 16)


def test_export_shards(spark, result):
    manifest = result("export_shards")
    exported_df = spark.read.parquet(*(entry.path for entry in manifest)).select(
        "doc_id", "_metadata.file_path", "slot"
    )
    shard_by_path = {entry.path: entry.shard for entry in manifest}
    expected = to_multiset(
        (row.doc_id, row.shard, row.slot) for row in result("shard_layout")
    )
    assert (
        to_multiset(
            (doc_id, shard_by_path[path], slot)
            for doc_id, path, slot in exported_df.collect()
        )
        == expected
    )


def test_language_model_scores(result, texts):
    rows = result("language_model_scores")
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 7) != 2],
        NgramSettings(),
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, assign_fold(doc_id, 7) == 2) for doc_id in texts
    )
    for row in rows:
        expected = model.total, *(
            model.score(texts[row.doc_id], order) for order in (1, 3)
        )
        assert (row.train_tokens, row.base_score, row.score) == pytest.approx(
            expected, rel=1e-9
        )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9


def test_quality_verdicts(result, texts):
    rows = result("quality_verdicts")
    quality = read_column_by_id("labels", "quality")
    toxic = read_column_by_id("labels", "toxic")
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        (doc_id, *expected_quality_counts(text)) for doc_id, text in texts.items()
    )
    is_retained = {
        row.doc_id: row.kept and not row.abusive
        for row in rows
        if row.doc_id in quality and not row.base_failed
    }
    assert (
        np.mean([is_retained[doc_id] for doc_id in is_retained if not quality[doc_id]])
        <= 0.03
    )
    assert (
        np.mean(
            [
                is_retained[doc_id]
                for doc_id in is_retained
                if quality[doc_id] and not toxic[doc_id]
            ]
        )
        >= 0.99
    )
    # The threshold is loose because a thousand documents are too few to detect the rarer insults.
    assert (
        np.mean(
            [
                is_retained[doc_id]
                for doc_id in is_retained
                if quality[doc_id] and toxic[doc_id]
            ]
        )
        <= 0.3
    )
    assert all(
        row.kept == (row.log_ratio >= -0.25 and not row.base_failed) for row in rows
    )


def test_repeated_substrings(result, texts):
    expected = (
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(
            texts.items(), 200
        )
    )
    assert to_multiset(result("repeated_substrings")) == to_multiset(expected)


def test_language_predictions(result, texts):
    rows = result("language_predictions")
    langs = read_column_by_id("documents", "lang")
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id in texts
    )
    eval_rows = [
        row for row in rows if row.held_out and langs[row.doc_id] and texts[row.doc_id]
    ]
    assert np.mean([row.lang_pred == langs[row.doc_id] for row in eval_rows]) > 0.97


def test_warc_archive(result):
    payloads = {
        page_id: (html or "").encode()
        for page_id, html in read_column_by_id("pages", "html").items()
    }
    expected = (
        (page_id, len(payload), hashlib.sha256(payload).hexdigest())
        for page_id, payload in payloads.items()
    )
    assert to_multiset(row[:3] for row in result("warc_archive")) == to_multiset(
        expected
    )


def test_token_alignment(result, texts):
    assert to_multiset(result("token_alignment")) == to_multiset(
        expected_summaries(texts.items())
    )


def test_export_allowed_pages(result):
    page_counts = {
        (row.rule, row.verdict): row.n_pages
        for row in result("export_allowed_pages")
        if row.n_pages
    }
    assert page_counts == to_multiset(
        (row.rule, row.verdict) for row in result("url_verdicts")
    )


@pytest.mark.parametrize("name", ["vector_codes", "url_verdicts"])
def test_jobs_match_reference_sql(result, name):
    expected = run_sql_to_arrow(getattr(jobs_sql, name.upper()), get_sample_dir(SCALE))
    assert list(result(name)[0].asDict()) == expected.schema.names
    assert to_multiset(result(name)) == to_multiset(
        row.values() for row in expected.to_pylist()
    )
