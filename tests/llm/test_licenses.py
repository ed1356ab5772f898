"""Test license detection from ordered, whole-sentence matches. Notices are abridged and their holders are fictional."""

import random

import pytest
import regex

from shelfcast.llm.license_catalog import (
    ALL_RIGHTS_RESERVED,
    CATEGORIES,
    NEGATED_GRANT,
    LICENSE_RULES,
    SENTENCE_PATTERNS,
)
from shelfcast.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, to_multiset, documents, generate_text

BSD_HEADER = """/* Copyright (c) 2020 Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in it. The above copyright notice and this permission notice
shall be included in all copies."""
GPL = """# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
GPL_2 = "Licensed under the GNU General Public License version 2"

CASES = [
    ("Released under the MIT License.", ["MIT"], "permissive"),
    ("LICENCED   UNDER THE\nMIT LICENCE", ["MIT"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "Distributed under the GNU General Public License (GPL) v2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("Released under GPLv3+.", ["GPL-3.0-or-later"], "copyleft"),
    ("Released under the GPL.", ["GPL"], "copyleft"),
    (GPL.format("", "2"), ["GPL-2.0-or-later"], "copyleft"),
    (GPL.format("Lesser ", "2.1"), ["LGPL-2.1-or-later"], "weak-copyleft"),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"], "restricted"),
    (
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "weak-copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "This is free and unencumbered software released into the public domain.",
        ["Unlicense"],
        "public-domain",
    ),
    (
        "Released under the MIT License. Images are licensed under CC BY-ND 3.0.",
        ["MIT", "CC-BY-ND-3.0"],
        "restricted",
    ),
    ("All rights reserved. All rights reserved.", [ALL_RIGHTS_RESERVED], "proprietary"),
    (MIT, ["MIT"], "permissive"),
    (BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_HEADER + SOURCE_CLAUSE + BINARY_CLAUSE + ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_HEADER + BINARY_CLAUSE + SOURCE_CLAUSE, [ALL_RIGHTS_RESERVED], "proprietary"),
    (SOURCE_CLAUSE + BINARY_CLAUSE, [], "unknown"),
    (MIT.replace("in it.", "in it. One more. Two more. Three more."), [], "unknown"),
    ("This is not licensed under the MIT License.", [], "none"),
    ("We compared the MIT License with the Apache License 2.0.", [], "none"),
    ("SPDX-License-Identifier: MIT AND BUSL-1.1", ["MIT", "BUSL-1.1"], "restricted"),
    ("<!-- SPDX-License-Identifier: SSPL-1.0-->", ["SSPL-1.0"], "restricted"),
    (
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Font-exception OR MIT */",
        ["GPL-2.0-or-later", "MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: (GPL-3.0-only OR MIT) AND Home-1",
        ["GPL-3.0", "MIT", "home-1"],
        "unknown",
    ),
    ("SPDX-License-Identifier: (MIT OR SSPL-1.0", ["MIT", "SSPL-1.0"], "restricted"),
    ("Licensed under the EUPL, Version 1.2.", ["EUPL-1.2"], "copyleft"),
    ("Licensed under the Apache License.", ["Apache"], "permissive"),
    ("Licensed under the XYZ, Version 4.", ["LicenseRef-Unknown"], "unknown"),
    (
        "Released under the MIT License and the Example Research License.",
        ["MIT", "LicenseRef-Unknown"],
        "unknown",
    ),
    ("We are licensed under the Example Trading Act.", [], "none"),
    (f"{GPL_2} only, and not any later version.", ["GPL-2.0"], "copyleft"),
    (f"{GPL_2}. This software needs Python 3 or later.", ["GPL-2.0"], "copyleft"),
    (f"{GPL_2} or later.", ["GPL-2.0-or-later"], "copyleft"),
    (
        "No part of this book is licensed under CC BY 4.0. All rights reserved.",
        [ALL_RIGHTS_RESERVED],
        "proprietary",
    ),
    ("It isn't currently released under the MIT License.", [], "none"),
    (
        f"All rights reserved. {'Some more. ' * 5}{MIT}",
        [ALL_RIGHTS_RESERVED, "MIT"],
        "proprietary",
    ),
    (
        f"All rights reserved. Copyright 2020 Example. All rights reserved. {MIT}",
        ["MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License, unlike its GPL v3 predecessor.",
        ["MIT"],
        "permissive",
    ),
    (
        "Released under the MIT License, but its maps under CC BY-NC 4.0.",
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    ),
    (
        f"{generate_text(1, 200_000)}\nReleased under the ISC license.",
        ["ISC"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES)]
    return scan_licenses(documents(spark, rows + EDGE_CASE_DOCUMENTS)).collect()


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_category(scanned, number):
    (row,) = (row for row in scanned if row.doc_id == number)
    assert (row.licenses, row.category) == CASES[number][1:]


def test_edge_cases_and_empty_input_have_no_licenses(spark, scanned):
    edge_case_rows = [row for row in scanned if row.doc_id not in range(len(CASES))]
    assert to_multiset((row.doc_id,) for row in edge_case_rows) == to_multiset(
        (doc_id,) for doc_id, _ in EDGE_CASE_DOCUMENTS
    )
    assert all(row[1:] == ([], "none", []) for row in edge_case_rows)
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rules_use_known_sentences_and_categories():
    assert all(
        set(rule.sentences) <= SENTENCE_PATTERNS.keys() and rule.category in CATEGORIES
        for rule in LICENSE_RULES
    )


def extract_license_ids(text):
    for sentence in regex.split(
        r"(?<!\bv)\.\s|[!?]\s|\n[ \t\r*#/;%-]*\n", text.lower()
    ):
        if regex.search(r"\p{L}{2}", sentence):
            normalized = " ".join(regex.findall(r"[\p{L}\p{N}+]+", sentence)).replace(
                "licenc", "licens"
            )
            normalized = regex.sub(NEGATED_GRANT, "denied", normalized)
            matches = (
                (regex.search(rf"\b{pattern}\b", normalized), name)
                for name, pattern in SENTENCE_PATTERNS.items()
            )
            yield from [
                name
                for _, name in sorted(
                    (match.start(), name) for match, name in matches if match
                )
            ] or ["?"]


def licenses_of(text):
    """Return the expected licenses and category, applying each rule in order to replace the sentence ids it matches."""
    sequence = list(extract_license_ids(text))

    def skip_unmatched(pos):
        return next(
            (end for end in (pos, pos + 1) if sequence[end : end + 1] != ["?"]), pos + 2
        )

    for rule in LICENSE_RULES:
        for start in range(len(sequence)):
            positions = [start]
            for _ in rule.sentences[1:]:
                positions.append(skip_unmatched(positions[-1] + 1))
            if all(
                sequence[pos : pos + 1] == [name]
                for pos, name in zip(positions, rule.sentences, strict=True)
            ):
                sequence[start : positions[-1] + 1] = [rule]

    matched_rules, rights_reserved_rule = [], LICENSE_RULES[-1]
    for pos, rule in enumerate(sequence):
        end = pos + 1
        while sequence[end : end + 1] in (["copyright"], [rights_reserved_rule]):
            end += 1
        precedes_grant = rule == rights_reserved_rule and any(
            other in LICENSE_RULES[:-1] for other in sequence[skip_unmatched(end) :][:1]
        )
        matched_rules += [rule] * (rule in LICENSE_RULES and not precedes_grant)
    default_category = "unknown" if set(sequence) - {"?"} else "none"
    category = max(
        (rule.category for rule in matched_rules),
        key=CATEGORIES.index,
        default=default_category,
    )
    return list(dict.fromkeys(rule.license for rule in matched_rules)), category


def random_spdx_expression(rng, depth):
    """Return a random SPDX expression, its category rank, and whether its outermost operator is OR."""
    if not depth or rng.random() < 0.2:
        rule = rng.choice(LICENSE_RULES)
        return rule.license, CATEGORIES.index(rule.category), False
    is_or = rng.random() < 0.5
    operands = [random_spdx_expression(rng, depth - 1) for _ in range(2)]
    texts = [
        f"({text})" if operand_is_or and not is_or or rng.random() < 0.2 else text
        for text, _, operand_is_or in operands
    ]
    operator, combine = (" OR ", min) if is_or else (" AND ", max)
    return operator.join(texts), combine(rank for _, rank, _ in operands), is_or


def test_random_notices_and_spdx_expressions_match_reference(spark):
    rng = random.Random(5)
    fragments = [text for text, *_ in CASES if len(text) < 300 and "SPDX" not in text]
    fragments += [
        BSD_HEADER,
        SOURCE_CLAUSE,
        BINARY_CLAUSE,
        ENDORSEMENT_CLAUSE,
        SOURCE_CLAUSE + BINARY_CLAUSE,
        "All rights reserved.",
        "Some more.",
        "One. Two.",
    ] * 4
    notices = [
        "\n\n".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)
    ]
    expressions = [random_spdx_expression(rng, 3) for _ in range(200)]
    texts = notices + [f"# SPDX-License-Identifier: {text}" for text, *_ in expressions]
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    assert [(row.licenses, row.category) for row in rows[:300]] == list(
        map(licenses_of, notices)
    )
    assert [row.category for row in rows[300:]] == [
        CATEGORIES[rank] for _, rank, _ in expressions
    ]
