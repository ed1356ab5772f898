"""Licence detection by sentence matching (German et al. 2010), using only native Spark expressions.

Each text is split into sentences, which are normalised and mapped to the ids of the known licence sentences they
contain. Ordered rules are then matched against that id sequence, so a licence is not reported if it is only
mentioned, or if its clauses are incomplete or out of order. An SPDX tag is treated as a separate sentence whose
id includes the licence expression (see ``spdx``).
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    nullif,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    trim,
    when,
)

from shelfcast.llm import spdx
from shelfcast.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    LICENSE_KEYWORDS,
    NEGATED_GRANT,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
    TAGGED_LICENSES,
    LicenseRule,
)

# A sentence ends at ".", "!" or "?" before whitespace (except in "v. 2"), or at a blank or comment-marker-only line.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r*#/;%-]*\n"
_TAG_LINE = rf"({spdx.TAG}[^\n]*)"
_SPDX_PREFIX = "spdx:"
_UNKNOWN_MARKER = "?"
# Allow up to two unrecognised sentences between consecutive sentences of a rule.
_UNKNOWN_GAP_PATTERN = rf"(?:<{re.escape(_UNKNOWN_MARKER)}>){{0,2}}"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = LICENSE_RULES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``licenses``, ``category`` and ``sentence_ids`` for every row.

    ``licenses`` is deduplicated and in order of appearance. A grant of an unknown licence is reported as
    ``LicenseRef-Unknown``, and an unknown SPDX id is returned in lower case. "All rights reserved" is reported unless
    it starts a notice that grants a licence.

    ``category`` is the most restrictive category found, with an SPDX ``OR`` counting as its least restrictive option.
    It is ``unknown`` for an unknown licence or for licence sentences that match no rule, and ``none`` if there are no
    licence sentences, as in null or empty text.

    Each row is scanned independently and in full, regardless of its id. Other columns are ignored, and empty input
    produces empty output.
    """
    lowercased_df = docs.select("doc_id", lower("text").alias("text"))
    segments = split(regexp_replace("text", _TAG_LINE, "\n\n$1\n\n"), _SENTENCE_END)
    sentences = F.filter(segments, lambda sentence: sentence.rlike(r"\p{L}{2}"))
    normalised = transform(
        sentences,
        lambda sentence: when(
            _contains_any(sentence, keywords), _normalise_sentence(sentence)
        ),
    )
    matched_ids = flatten(
        transform(
            normalised,
            lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
        )
    )
    ids = when(_contains_any(col("text"), keywords), matched_ids).otherwise(array())
    sequences_df = lowercased_df.select("doc_id", ids.alias("ids"))

    known_ids = array_remove("ids", _UNKNOWN_MARKER)
    stated = when(size(known_ids) > 0, _apply_rules(col("ids"), rules)).otherwise(
        array()
    )
    matched_df = sequences_df.select(
        "doc_id", stated.alias("stated"), known_ids.alias("sentence_ids")
    )

    categories = {
        name: category
        for category, names in TAGGED_LICENSES.items()
        for name in names.split()
    }
    categories |= {rule.license: rule.category for rule in rules}
    lower_ids = lit([name.lower() for name in categories])
    canonical_ids = map_from_arrays(lower_ids, lit(list(categories)))
    ranks = map_from_arrays(
        lower_ids, lit(list(map(CATEGORIES.index, categories.values())))
    )

    def get_rank(name: Column) -> Column:
        return coalesce(ranks[name], lit(CATEGORIES.index("unknown")))

    parsed_df = matched_df.withColumn("stated", transform("stated", _license_tokens))
    licenses = transform(
        spdx.license_ids(flatten("stated")),
        lambda name: coalesce(canonical_ids[name], name),
    )
    max_rank = array_max(
        transform("stated", lambda tokens: spdx.restrictiveness_rank(tokens, get_rank))
    )
    fallback_category = when(size("sentence_ids") > 0, "unknown").otherwise("none")
    category = coalesce(get(lit(list(CATEGORIES)), max_rank), fallback_category).alias(
        "category"
    )
    return parsed_df.select(
        "doc_id", array_distinct(licenses).alias("licenses"), category, "sentence_ids"
    )


def _license_tokens(stated: Column) -> Column:
    expression = substr(stated, lit(len(_SPDX_PREFIX) + 1))
    return when(stated.startswith(_SPDX_PREFIX), spdx.tokens_of(expression)).otherwise(
        array(lower(stated))
    )


def _contains_any(text: Column, keywords: Sequence[str]) -> Column:
    return reduce(or_, [text.contains(keyword) for keyword in keywords])


def _normalise_sentence(sentence: Column) -> Column:
    """Return the normalised sentence with negated grants masked, or the sentence id if it is an SPDX tag."""
    words = replace(
        trim(regexp_replace(sentence, r"[^\p{L}\p{N}+]+", " ")),
        lit("licenc"),
        lit("licens"),
    )
    spdx_sentence_id = concat(
        lit(_SPDX_PREFIX), nullif(spdx.extract_expression(sentence), lit(""))
    )
    return coalesce(spdx_sentence_id, regexp_replace(words, NEGATED_GRANT, "denied"))


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns matching a normalised sentence in position order, or else the unknown marker."""
    matches = [
        struct(
            regexp_instr(sentence, lit(rf"\b{pattern}\b")).alias("place"),
            lit(name).alias("name"),
        )
        for name, pattern in sentence_patterns.items()
    ]
    matched_ids = sort_array(
        F.filter(array(*matches), lambda match: match["place"] > 0)
    )["name"]
    ids = (
        when(sentence.isNull(), array())
        .when(sentence.startswith(_SPDX_PREFIX), array(sentence))
        .otherwise(matched_ids)
    )
    return F.filter(
        array_append(ids, _UNKNOWN_MARKER),
        lambda name, index: (name != _UNKNOWN_MARKER) | (index == 0),
    )


def _apply_rules(ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Serialise the ids as "<a><b>", replace each rule match with "[licence]", and extract the distinct licences."""
    sequence = concat(lit("<"), array_join(ids, "><"), lit(">"))
    for rule in rules:
        pattern = _UNKNOWN_GAP_PATTERN.join(
            f"<{re.escape(name)}>" for name in rule.sentences
        )
        sequence = regexp_replace(sequence, pattern, f"[{rule.license}]")
    sequence = regexp_replace(sequence, f"<({_SPDX_PREFIX}[^>]*)>", "[$1]")
    reserved = re.escape(f"[{ALL_RIGHTS_RESERVED}]")
    reserved_before_grant = rf"{reserved}(?=(?:<copyright>|{reserved}){{0,20}}{_UNKNOWN_GAP_PATTERN}(?!{reserved})\[)"
    sequence = regexp_replace(sequence, reserved_before_grant, "")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]"), 1))
