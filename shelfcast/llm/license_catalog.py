"""Regex patterns for known licence sentences, and the rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower-cased, with "licence" respelled as "license", and each run
of characters other than letters, digits and "+" replaced by one space. The wording follows the public licence texts.
"""

from typing import NamedTuple

# Prefilter: a sentence is matched against the patterns only if its lower-cased text contains one of these keywords.
LICENSE_KEYWORDS = "licen copyright reserved permission redistribut warrant liable public software under governed terms".split()

# Ordered from least to most restrictive. An unknown licence may forbid anything, so it ranks above all open ones.
CATEGORIES = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
UNKNOWN_LICENSE = "LicenseRef-Unknown"

# Additional licences that are recognised only by their SPDX ids, grouped by category.
TAGGED_LICENSES = {
    "permissive": "0BSD AFL-3.0 Apache-1.1 Artistic-2.0 MIT-0 NCSA PostgreSQL PSF-2.0 Python-2.0 UPL-1.0 WTFPL X11",
    "weak-copyleft": "CDDL-1.0 CDDL-1.1 MPL-1.1 MS-PL OFL-1.1",
    "copyleft": "GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-1.0-or-later ODbL-1.0 OSL-3.0",
    "restricted": "PolyForm-Noncommercial-1.0.0",
}

# Phrases that introduce a licence grant.
_GRANT_VERB = (
    r"(?:(?:licensed|released|distributed|published|available|provided|shared|offered|modify it) under"
    r"|governed by|subject to the terms of)"
)
# A grant's scope is at most twelve words. It ends at a contrast word, unless that word introduces another grant.
_CONTRAST_WORD = (
    r"(?:not|unlike|instead|rather|than|versus|formerly|previously|(?:in)?compatible"
    r"|(?:but|whereas|while|although|though|except)(?!(?: \S+){0,5} under\b))\b"
)
_WORD_GAP = rf"(?: (?!{_CONTRAST_WORD})\S+){{0,12}}? "
_GRANT = rf"(?:{_GRANT_VERB}|^license){_WORD_GAP}"

# Matches a grant whose verb or subject is negated. These are removed from a sentence before pattern matching.
NEGATED_GRANT = (
    r"\b(?:(?:not|never|no longer|cannot|\w{2,6}n t|neither|nor)(?: (?:be|been|being|yet|(?!only)\w+ly)){0,3}"
    rf"|(?:no (?:part|portion|content|file)s?|none|nothing)(?: (?!(?:and|but|it)\b)\S+){{0,10}}?) {_GRANT_VERB}"
)

_PUBLISHER = r"(?: as published by the free software foundation)?(?: either)?"
# Lookahead for an "or later" clause, which must immediately follow the version number.
_OR_LATER = rf"(?=\+|(?: of the license)?{_PUBLISHER} or(?: at your option)?(?: any)? (?:later|newer|higher)\b)"
_GNU_NAME_PATTERNS = {
    "GPL": r"(?:(?<!lesser )(?<!library )(?<!affero )general public license(?: gpl)?|gpl)",
    "LGPL": r"(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)",
    "AGPL": r"(?:affero general public license(?: agpl)?|agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_CC_TERM_PATTERNS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv(?:ative)?s",
    "SA": "sa|share ?alike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}


class LicenseRule(NamedTuple):
    """A licence, its category, and the ordered sequence of sentence ids that identifies it."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf" ?(?:version |v ?)?{major}" + (
        r"(?: 0|(?! \d\b))" if minor == "0" else f" {minor}"
    )


def _cc_name_pattern(terms: str) -> str:
    required_terms = "".join(
        f" (?:{_CC_TERM_PATTERNS[term]})" for term in terms.split("-")[1:]
    )
    return rf"(?:cc|creative commons) (?:by|attribution){required_terms}(?! (?:{'|'.join(_CC_TERM_PATTERNS.values())})\b)"


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence that can be granted in a single sentence to its category and name pattern."""
    licenses = {
        "MIT": ("permissive", r"(?:mit|expat)(?= (?:style )?licenses?| or | and |$)"),
        "ISC": ("permissive", r"isc(?= licenses?| or | and |$)"),
        "Apache-2.0": (
            "permissive",
            r"apache(?: software)?(?: license)?" + _version_pattern("2.0"),
        ),
        "Apache": (
            "permissive",
            r"apache(?: software)? license(?! ?(?:version |v ?)?2)",
        ),
        "BSD-2-Clause": ("permissive", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        "BSD-3-Clause": (
            "permissive",
            r"(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
        ),
        "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1 0)"),
        "Zlib": ("permissive", r"zlib(?= licenses?| or | and |$)"),
        "MPL-2.0": (
            "weak-copyleft",
            r"(?:mozilla public license|mpl)" + _version_pattern("2.0"),
        ),
        "EPL-1.0": (
            "weak-copyleft",
            r"(?:eclipse public license|epl)" + _version_pattern("1.0"),
        ),
        "EPL-2.0": (
            "weak-copyleft",
            r"(?:eclipse public license|epl)" + _version_pattern("2.0"),
        ),
        "GFDL": ("copyleft", r"(?:gnu free documentation license|gfdl)"),
        "EUPL-1.1": (
            "copyleft",
            r"(?:european union public license|eupl)" + _version_pattern("1.1"),
        ),
        "EUPL-1.2": (
            "copyleft",
            r"(?:european union public license|eupl)" + _version_pattern("1.2"),
        ),
        "BUSL-1.1": ("restricted", r"(?:business source license|busl)"),
        "SSPL-1.0": ("restricted", r"(?:server side public license|sspl)"),
        "Elastic-2.0": (
            "restricted",
            r"elastic(?: license)?" + _version_pattern("2.0"),
        ),
        "CC0-1.0": ("public-domain", r"(?:cc0|creative commons zero)"),
        "Unlicense": ("public-domain", r"unlicense"),
    }
    for family, name_pattern in _GNU_NAME_PATTERNS.items():
        category = "weak-copyleft" if family == "LGPL" else "copyleft"
        licenses[family] = (
            category,
            rf"{name_pattern}(?!(?: \w?gpl)?{_PUBLISHER} ?(?:version |v ?)?\d)",
        )
        for version in _GNU_VERSIONS[family]:
            versioned_pattern = name_pattern + _PUBLISHER + _version_pattern(version)
            licenses[f"{family}-{version}"] = (
                category,
                f"{versioned_pattern}(?!{_OR_LATER})",
            )
            licenses[f"{family}-{version}-or-later"] = (
                category,
                versioned_pattern + _OR_LATER,
            )
    for terms, category in _CC_CATEGORIES.items():
        name_pattern = _cc_name_pattern(terms)
        licenses[f"CC-{terms}"] = (
            category,
            rf"{name_pattern}(?!(?: license)? ?(?:version |v ?)?[34])",
        )
        for version in ("3.0", "4.0"):
            licenses[f"CC-{terms}-{version}"] = (
                category,
                rf"{name_pattern}(?: license)?" + _version_pattern(version),
            )
    return licenses


_NAMED_LICENSES = _build_named_licenses()
_NO_KNOWN_NAME = rf"(?!{_WORD_GAP}(?:{'|'.join(pattern for _, pattern in _NAMED_LICENSES.values())})\b)"
# Matches a grant that names no known licence, or adds an unknown one. "Licensed under" an act or law is excluded,
# since it refers to a person or company.
_UNKNOWN_GRANT = (
    rf"(?:(?:licensed under(?!{_WORD_GAP}(?:act|laws?|statutes?|section|regulations?)\b)|{_GRANT_VERB}(?={_WORD_GAP}license\b)"
    rf"|{_GRANT_VERB}{_WORD_GAP}and(?= the(?: \S+){{1,4}} license\b)){_NO_KNOWN_NAME})"
)

SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": r"all rights reserved",
    "as-is": r"(?:software is provided (?:by .{1,80} )?as is|distributed on an as is basis|without any warranty)",
    "no-liability": r"in no event (?:shall|will) .{1,80} be (?:held )?liable",
    "mit-permission": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-permission": (
        r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"
    ),
    "bsd-permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software",
    "zlib-permission": r"permission is granted to anyone to use this software for any purpose including commercial",
    "zlib-origin": r"the origin of this software must not be misrepresented",
    "zlib-altered": r"altered source versions must be plainly marked as such",
    "unlicense-release": r"this is free and unencumbered software",
    "public-domain": r"(?<!not )(?:released|dedicated|placed) (?:in|into|to) the public domain",
    **{
        f"grant:{name}": _GRANT + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    "grant:unknown": _UNKNOWN_GRANT,
}

_BSD_CLAUSES = ("bsd-permission", "bsd-source", "bsd-binary")

# Rules apply in order and consume the sentences they match, so a licence must precede any shorter one it contains.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_CLAUSES, "bsd-advertising", "bsd-endorsement"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD_CLAUSES, "bsd-endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenseRule("MIT", "permissive", ("mit-permission", "mit-notice")),
    LicenseRule("ISC", "permissive", ("isc-permission", "as-is")),
    LicenseRule(
        "Zlib", "permissive", ("zlib-permission", "zlib-origin", "zlib-altered")
    ),
    LicenseRule("Unlicense", "public-domain", ("unlicense-release", "public-domain")),
    *(
        LicenseRule(name, category, (f"grant:{name}",))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule(UNKNOWN_LICENSE, "unknown", ("grant:unknown",)),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", ("public-domain",)),
    LicenseRule(ALL_RIGHTS_RESERVED, "proprietary", ("rights-reserved",)),
)
