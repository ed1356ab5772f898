"""Test URL filtering and the prefix join against brute-force rule matching. All URLs are synthetic."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql.functions import concat, lit, spark_partition_id

from shelfcast.llm.prefix_join import SORT_PREFIX_BYTES, join_prefixes
from shelfcast.llm.url_filter import (
    UrlSettings,
    drop_blocked,
    classify_urls,
    parse_rules,
    filter_pages,
)
from shelfcast.session import temporary_settings
from shelfcast.sources.workspace import create_small_dataframe
from tests.llm.corpus import to_multiset, documents, lower_ascii, with_colliding_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x",
    "://",
    "http://a.com",
    "http://a.com?q=/x",
    "HTTP://B.A.COM/X#/x",
    "http://É.a.com/é\n/x",
    "http://a.com./x",
    "http://user@a.com:80/x",
    "/go?to=http://a.com/x://b.net/",
    "http://" + "a." * 20_000 + "com/" + "x" * 2_000_000,
]


def reference_url_decision(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def random_host_and_path(rng):
    labels = [
        *rng.choices(["a", "ab", "a-", "b"], k=rng.randrange(4)),
        rng.choice(["com", "co", "net"]),
    ]
    return ".".join(labels), "/" + "".join(rng.choices("x/é", k=rng.randrange(5)))


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_nested_rules_match_reference_regardless_of_partition_count(spark, n_ranges):
    rng = random.Random(1)
    rules = [
        (*random_host_and_path(rng), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    rules += [("", "/xx", "block"), ("a.com", "", "block")]
    pages = [
        (page_id, "https://" + "".join(random_host_and_path(rng)))
        for page_id in range(1500)
    ]
    pages += [*pages[:5], (None, pages[0][1]), *((7, url) for url in EDGE_CASE_URLS)]
    raw_rules = [
        *rules[:-1],
        ("A.com", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
        ("com", "/", "maybe"),
    ]
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(n_ranges)}):
        actual = to_multiset(
            classify_urls(
                documents(spark, pages, PAGES), documents(spark, raw_rules, RULES)
            )
        )
    assert actual == to_multiset(
        (page_id, *reference_url_decision(url, rules)) for page_id, url in pages
    )


def test_hot_key_is_spread_across_partitions_and_matched_in_each(spark):
    keys_df = spark.range(8000).withColumn("key", lit(b"hot"))
    prefixes_df = create_small_dataframe(
        spark,
        [(b"h", 1), (b"hot", 2), (b"hott", 3), (b"ha", 4)],
        "key binary, number int",
    )
    result = (
        join_prefixes(keys_df, prefixes_df)
        .select(spark_partition_id(), "matches.number")
        .collect()
    )
    assert [numbers for _, numbers in result] == [[1, 2]] * 8000
    assert max(Counter(partition_id for partition_id, _ in result).values()) < 2000


def test_long_keys_are_distributed_and_fully_matched_but_truncated_for_broadcast(spark):
    common_prefix = "x" * 2 * SORT_PREFIX_BYTES
    keys_df = spark.range(2000).withColumn(
        "key", concat(lit(common_prefix), "id").cast("binary")
    )
    prefixes = [
        "x",
        common_prefix,
        f"{common_prefix}1",
        f"{common_prefix}19",
        f"{common_prefix}7",
    ]
    prefixes_df = create_small_dataframe(
        spark,
        [(prefix.encode(), n) for n, prefix in enumerate(prefixes)],
        "key binary, number int",
    )
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        result = (
            join_prefixes(keys_df, prefixes_df)
            .select("id", "matches.number", spark_partition_id())
            .collect()
        )
    expected = [
        (
            row_id,
            [
                n
                for n, prefix in enumerate(prefixes)
                if f"{common_prefix}{row_id}".startswith(prefix)
            ],
        )
        for row_id in range(2000)
    ]
    assert sorted(row[:2] for row in result) == expected
    assert max(Counter(row[2] for row in result).values()) < 600
    assert {len(sort_prefix) for sort_prefix, _ in broadcast_spy.call_args.args[0]} == {
        SORT_PREFIX_BYTES
    }


def test_percent_encoding_and_dot_segments_do_not_bypass_rules(spark):
    rules_df = documents(
        spark, [("a.com", "/%C3%A9/", "block"), ("a.com", "/.", "block")], RULES
    )
    cases = {
        "/é/x": ("/é/x", "block"),
        "/%c3%a9/%78": ("/é/x", "block"),
        "/open/%2E%2e//é/./": ("/é/", "block"),
        "/../../é/x/..": ("/é/", "block"),
        "/x/.." * 50_000 + "/.git": ("/.git", "block"),
        "/é/../open": ("/open", "allow"),
        "/a+b%/100%25%zz%2541%ff": ("/a+b%/100%%zz%41\ufffd", "allow"),
        "": ("/", "allow"),
    }
    pages_df = documents(
        spark, enumerate(f"http://a.com{path}" for path in cases), PAGES
    )
    classified_df = classify_urls(
        pages_df, rules_df, UrlSettings(normalize=True)
    ).select("page_id", "path", "verdict")
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *expected) for page_id, expected in enumerate(cases.values())
    )


def test_rule_usage_counts_duplicate_pages_and_includes_unused_rules(spark):
    rules = [
        ("com", "/", "allow"),
        ("a.com", "/", "block"),
        ("A.com", "/", "allow"),
        ("org", "/", "block"),
    ]
    pages = [
        (1, "http://a.com/x"),
        (1, "http://a.com/x"),
        (2, "http://b.net/"),
        (None, None),
    ]
    result = filter_pages(
        documents(spark, pages, PAGES), documents(spark, rules, RULES)
    )
    assert to_multiset(result.kept) == with_colliding_columns(pages[2:])
    expected = [
        ("a.com/", "block", 2),
        ("com/", "allow", 0),
        ("org/", "block", 0),
        (None, "allow", 2),
    ]
    assert to_multiset(result.usage) == to_multiset(expected)


def test_drops_blocked_pages_after_host_normalization(spark):
    lines = ["# a comment", "", None, "block a.com/", "  allow b.a.com/open  "]
    rules_df = parse_rules(create_small_dataframe(spark, zip(lines), "value string"))
    allowed = [
        (1, "http://b.a.com/open"),
        (1, "http://b.a.com/open"),
        (None, None),
        (3, "http://a.com@b.net/"),
    ]
    blocked = [
        (1, "http://a.com"),
        (4, "http://me:pw@A.com.:8080/x"),
        (None, "http://b.a.com/"),
    ]
    pages_df = documents(spark, allowed + blocked, PAGES)
    assert to_multiset(
        drop_blocked(pages_df, rules_df, UrlSettings(normalize=True))
    ) == with_colliding_columns(allowed)


def test_parse_rules_rejects_invalid_line(spark):
    with pytest.raises(Exception, match="Not a URL rule: deny a.com"):
        parse_rules(
            create_small_dataframe(spark, [("deny a.com",)], "value string")
        ).collect()


def test_empty_tables(spark):
    pages_df = documents(spark, [(1, "ftp://a/b")], PAGES)
    rules_df = documents(spark, [("a", "/", "allow")], RULES)
    assert to_multiset(
        classify_urls(pages_df, rules_df.limit(0), UrlSettings("block"))
    ) == to_multiset([(1, "a", "/b", None, "block")])
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
