"""Filter web pages using an arbitrarily large table of allow/block rules on hosts and paths.

A rule matches its host and all subdomains when the URL path starts with the rule's path. With its labels reversed,
as in ``com.example.``, a host is a prefix of its subdomains, so both conditions are ranges of sorted keys (see
``prefix_join``). One prefix join matches each distinct host to the domains that have rules. A second finds the rule
with the longest matching path under each of those domains. Only URLs are shuffled, never page content.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    sha2,
    split,
    substring_index,
    translate,
    try_element_at,
    unhex,
    url_decode,
    when,
)

from shelfcast.llm.prefix_join import join_prefixes
from shelfcast.llm.tasks import materialize_step, make_text_udf, unique_column_name

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_LINE_PATTERN = r"^\s*(allow|block)\s+([^/\s]*)(\S*)\s*$"


@dataclass(frozen=True)
class UrlSettings:
    """The default verdict for URLs that match no rule, and whether to normalize URLs before matching.

    ``normalize`` prevents alternative spellings of a URL from bypassing a rule. User info, port and trailing dots
    are stripped from the host. Page and rule paths are percent-decoded once. Then the ``.``, ``..`` and empty
    segments of a page's path are resolved, and an empty path becomes ``/``.
    """

    default_verdict: str = ALLOW
    normalize: bool = False


@dataclass(frozen=True)
class UrlFilterResult:
    """The pages that passed the filter (``kept``) and per-rule match counts (``usage``).

    ``usage`` lists every distinct ``rule`` with its ``verdict`` and ``n_pages``, the number of pages it decided. That
    is 0 for a rule that never matches or is always overridden. Unmatched pages are counted under a null rule.
    """

    kept: DataFrame
    usage: DataFrame


def parse_rules(lines: DataFrame) -> DataFrame:
    """Parse a single column of lines such as ``block example.com/ads/`` into ``host``, ``path`` and ``verdict``.

    Null lines, blank lines and ``#`` comments are skipped. Any other line that is not a valid rule fails the job.
    """
    line = col("line")
    validated_line = when(line.rlike(_RULE_LINE_PATTERN), line).otherwise(
        raise_error(concat(lit("Not a URL rule: "), line))
    )
    verdict, host, path = (
        regexp_extract(validated_line, _RULE_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    rule_lines = lines.toDF("line").filter(line.rlike(r"^\s*[^#\s]"))
    return rule_lines.select(
        host.alias("host"), path.alias("path"), verdict.alias("verdict")
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, settings: UrlSettings = UrlSettings()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the best matching ``rule`` or null, and the ``verdict`` for every row.

    The host follows the first ``://`` of ``url``, with A-Z lowercased. The path runs from there to the query or
    fragment and keeps its case. Both are empty if the URL is null or has no ``://``. URLs may be of any length.

    ``rules`` has ``host``, ``path`` and ``verdict``. The rule with the longest combined host and path takes
    precedence, then the one with the longer host, then ``block`` if duplicate rules conflict. An empty host matches
    every host, and a null or empty path matches every path. Rules with a null host or unknown verdict are ignored.

    Rows are classified independently, even if their IDs are null or duplicated. Other columns are ignored. Empty
    input gives an empty result, and with no rules every page gets the default verdict.
    """
    rules = materialize_step(_deduplicate_rules(rules, settings), "rules")
    row_id = monotonically_increasing_id().alias("serial")
    parsed_urls = materialize_step(
        pages.select(row_id, "page_id", *_host_and_path(pages.sparkSession, settings)),
        "addresses",
    )

    hosts = materialize_step(parsed_urls.select("host").distinct(), "hosts").withColumn(
        "key", _to_join_key(_reverse_host_labels(col("host")))
    )
    domains = (
        rules.select("domain").distinct().withColumn("key", _to_join_key(col("domain")))
    )
    matched_hosts = materialize_step(
        join_prefixes(hosts, domains).select("host", inline("matches")), "ruled-hosts"
    )

    # A URL with no matching domain gets an empty join key, which falls outside every rule's key range.
    path_key = _to_join_key(concat("domain", lit("#"), "path"))
    candidates = materialize_step(
        parsed_urls.join(matched_hosts, "host", "left")
        .withColumn("key", path_key)
        .drop("domain"),
        "candidates",
    )
    keyed_rules = rules.select(
        path_key.alias("key"), "length", "host_length", "rule", "verdict"
    )
    longest_match = try_element_at("matches", lit(-1))
    best_matches = (
        join_prefixes(candidates, keyed_rules)
        .groupBy(*parsed_urls.columns)
        .agg(F.max(longest_match).alias("winner"))
    )
    verdict = coalesce("winner.verdict", lit(settings.default_verdict)).alias("verdict")
    return best_matches.select("page_id", "host", "path", "winner.rule", verdict)


def filter_pages(
    pages: DataFrame, rules: DataFrame, settings: UrlSettings = UrlSettings()
) -> UrlFilterResult:
    """Run ``classify_urls`` once and return the unblocked rows, with all their columns, and page counts per rule."""
    hash_col_name = unique_column_name(pages, "blocked")
    url_hash = unhex(sha2(coalesce("url", lit("")), 256))
    verdicts = classify_urls(
        pages.select(url_hash.alias("page_id"), "url"), rules, settings
    )
    verdicts = materialize_step(
        verdicts.select(col("page_id").alias(hash_col_name), "rule", "verdict"),
        "verdicts",
    )
    blocked_hashes = materialize_step(
        verdicts.filter(col("verdict") == BLOCK).select(hash_col_name).distinct(),
        "blocked",
    )
    distinct_rules = _deduplicate_rules(rules, settings).select("rule", "verdict")
    grouped_by_rule = verdicts.unionByName(
        distinct_rules, allowMissingColumns=True
    ).groupBy("rule", "verdict")
    allowed_pages = pages.join(
        blocked_hashes, url_hash == col(hash_col_name), "left_anti"
    )
    return UrlFilterResult(
        allowed_pages, grouped_by_rule.agg(count(hash_col_name).alias("n_pages"))
    )


def drop_blocked(
    pages: DataFrame, rules: DataFrame, settings: UrlSettings = UrlSettings()
) -> DataFrame:
    """Return the rows whose ``url`` is not blocked by ``classify_urls``, with all their columns."""
    return filter_pages(pages, rules, settings).kept


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _host_and_path(spark: SparkSession, settings: UrlSettings) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group)
        for group in (1, 2)
    )
    if settings.normalize:
        host = rtrim(
            regexp_replace(substring_index(host, "@", -1), r":[0-9]*\z", ""), lit(".")
        )
        path = make_text_udf(spark, _normalize_paths, "string")(_percent_decode(path))
    return _lower_ascii(host).alias("host"), path.alias("path")


def _percent_decode(path: Column) -> Column:
    """Decode percent escapes, preserving plus signs and percent signs that do not start a valid escape."""
    escaped_path = regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped_path, lit("+"), lit("%2B")))


def _normalize_paths(paths: pa.Array) -> pa.Array:
    needs_normalization = pc.match_substring_regex(paths, r"^$|//|/\.\.?(/|$)")
    normalized = pa.array(
        map(_normalize_path, paths.filter(needs_normalization).to_pylist()), paths.type
    )
    return pc.replace_with_mask(paths, needs_normalization, normalized)


def _normalize_path(path: str) -> str:
    segments, resolved = path.split("/"), []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    is_directory = segments[-1] in ("", ".", "..")
    return "/".join(["", *resolved, ""] if is_directory else ["", *resolved])


def _reverse_host_labels(host: Column) -> Column:
    """Reverse the host's labels and end each with a dot, so that prefixes only match on label boundaries."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _to_join_key(text: Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def _deduplicate_rules(rules: DataFrame, settings: UrlSettings) -> DataFrame:
    host, path = col("host"), col("path")
    rule_path = coalesce(make_valid_utf8(path), lit(""))
    valid_rules = rules.filter(
        host.isNotNull() & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _lower_ascii(make_valid_utf8(host)).alias("host"),
        (_percent_decode(rule_path) if settings.normalize else rule_path).alias("path"),
        (col("verdict") == BLOCK).alias("blocks"),
    )
    return valid_rules.groupBy("host", "path").agg(
        when(host == "", "").otherwise(_reverse_host_labels(host)).alias("domain"),
        length(concat(host, path)).alias("length"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        when(bool_or("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
    )
