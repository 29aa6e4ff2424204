"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Identifies a licence by the consecutive identifiers in ``sentences``. A trailing ``?`` marks one as optional."""

    license: str
    terms: str
    sentences: str


# Case-insensitive prefilter: every known sentence contains a keyword, so texts and sentences without one are skipped.
KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "warrant",
    "domain",
    "promote",
    "under",
    "advertising",
)

_UNDER = (
    r"(?<!\bnot )(?<!\bnever )(?<!\bno longer )(?<!n t )"
    r"(?:licensed|released|distributed|available|published|provided) under"
)

# The grant phrase preceding a licence name. Also covers additional licences, as in "under MIT or the GPL".
_GRANT = (
    rf"(?:{_UNDER}(?: the terms of)?(?: either| both)?(?: the| an?)?"
    r"|modify (?:it|this document) under the terms of(?: the)?|subject to the terms of the"
    r"|spdx license identifier|^license"
    rf"|(?:or|and)(?<=(?:{_UNDER}|spdx license identifier) .{{1,60}})(?: the)?)"
)
_VERSION = (
    r"(?: license)?(?: [a-z]{1,2}[pd]l)?(?: as published by the free software foundation)?"
    r"(?: either)? ?(?:version |v ?)?"
)
_CC_VERSIONS = {"4.0": "cc_4", "3.0": "cc_3", "2.5": "cc_2_5", "2.0": "cc_2"}
_CC_ELEMENT = r"(?:by|sa|nd|nc|attribution|\w*alike|\w*commercial|\w*deriv\w*)"


def _gnu_pattern(name: str, acronym: str, version: str) -> str:
    title = f"(?:gnu )?(?:{name}|{acronym})"
    return rf"{_GRANT} (?:{title}{_VERSION}{version}|version {version} of the {title})"


def _creative_commons_pattern(*elements: str) -> str:
    element_patterns = {
        "nc": "non ?commercial",
        "sa": "share ?alike",
        "nd": "no ?deriv(?:ative)?s",
    }
    required_elements = "".join(
        f" (?:{element}|{element_patterns[element]})" for element in elements
    )
    any_element = "|".join([*element_patterns, *element_patterns.values()])
    return rf"{_GRANT} (?:cc by|creative commons attribution){required_elements}(?! (?:{any_element})\b)"


# Patterns match normalised sentences: lower case, American spelling, and each run of non-alphanumeric characters
# collapsed to one space. The wording is taken from each licence's standard notice.
SENTENCE_PATTERNS = {
    "all_rights": r"all rights reserved",
    "apache_2": rf"{_GRANT} apache(?: software)?{_VERSION}2",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "mit": rf"{_GRANT} (?:mit|expat)",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice(?: \w+){0,4} shall be included in all",
    "as_is": r"provided(?: \w+){0,8} as is(?: \w+){0,6} warrant(?:y|ies)",
    "isc": rf"{_GRANT} isc",
    "isc_permission": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or",
    "bsd_2": rf"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "bsd_3": rf"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "bsd_permission": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "boost": rf"{_GRANT} (?:boost software license|bsl 1 0)",
    "zlib": rf"{_GRANT} zlib",
    "gpl_any": rf"{_GRANT} (?:gnu )?(?:general public license|gpl)(?!\D{{0,80}}\d)",
    "gpl_2": _gnu_pattern("general public", "gpl", "2"),
    "gpl_3": _gnu_pattern("general public", "gpl", "3"),
    "lgpl_2_1": _gnu_pattern("lesser general public", "lgpl", "2 1"),
    "lgpl_3": _gnu_pattern("lesser general public", "lgpl", "3"),
    "agpl_3": _gnu_pattern("affero general public", "agpl", "3"),
    "gfdl_1_2": _gnu_pattern("free documentation", "gfdl", "1 2"),
    "gfdl_1_3": _gnu_pattern("free documentation", "gfdl", "1 3"),
    "or_later": r"or(?: at your option)?(?: any)? later",
    "mpl_2": rf"{_GRANT} (?:mozilla public|mpl){_VERSION}2",
    "epl_2": rf"{_GRANT} (?:eclipse public|epl){_VERSION}2",
    "eupl_1_2": rf"{_GRANT} (?:european union public|eupl){_VERSION}1 2",
    "odbl": rf"{_GRANT} (?:(?:open data commons )?open database license|odbl)",
    "cc_by": _creative_commons_pattern(),
    "cc_by_sa": _creative_commons_pattern("sa"),
    "cc_by_nd": _creative_commons_pattern("nd"),
    "cc_by_nc": _creative_commons_pattern("nc"),
    "cc_by_nc_sa": _creative_commons_pattern("nc", "sa"),
    "cc_by_nc_nd": _creative_commons_pattern("nc", "nd"),
    **{
        name: f"{_CC_ELEMENT} {version.replace('.', ' ')}"
        for version, name in _CC_VERSIONS.items()
    },
    "cc0": rf"{_GRANT} (?:creative commons )?(?:cc0|cc zero)",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"this \w+ is (?:in|dedicated to|released into) the public domain",
}

_GNU = {
    "AGPL-3.0": "agpl_3",
    "GPL-3.0": "gpl_3",
    "GPL-2.0": "gpl_2",
    "LGPL-3.0": "lgpl_3",
    "LGPL-2.1": "lgpl_2_1",
    "GFDL-1.3": "gfdl_1_3",
    "GFDL-1.2": "gfdl_1_2",
}
_BSD_OPENING = "all_rights? bsd_permission bsd_source bsd_binary"


def _build_version_rules(license_id: str, terms: str) -> list[LicenseRule]:
    sentence_id = license_id.lower().replace("-", "_")
    versioned_rules = (
        LicenseRule(f"{license_id}-{version}", terms, f"{sentence_id} {name}")
        for version, name in _CC_VERSIONS.items()
    )
    return [*versioned_rules, LicenseRule(license_id, terms, sentence_id)]


# Licences use SPDX identifiers. A rule consumes the sentences it matches, so the more specific rule must come first.
RULES = (
    *_build_version_rules("CC-BY-NC-ND", "noncommercial"),
    *_build_version_rules("CC-BY-NC-SA", "noncommercial"),
    *_build_version_rules("CC-BY-NC", "noncommercial"),
    *_build_version_rules("CC-BY-ND", "no derivatives"),
    *_build_version_rules("CC-BY-SA", "copyleft"),
    *_build_version_rules("CC-BY", "permissive"),
    *(
        LicenseRule(f"{name}-or-later", "copyleft", f"all_rights? {sentence} or_later")
        for name, sentence in _GNU.items()
    ),
    *(
        LicenseRule(f"{name}-only", "copyleft", f"all_rights? {sentence}")
        for name, sentence in _GNU.items()
    ),
    LicenseRule("GPL-1.0-or-later", "copyleft", "all_rights? gpl_any"),
    LicenseRule("EUPL-1.2", "copyleft", "all_rights? eupl_1_2"),
    LicenseRule("ODbL-1.0", "copyleft", "odbl"),
    LicenseRule("MPL-2.0", "copyleft", "all_rights? mpl_2"),
    LicenseRule("EPL-2.0", "copyleft", "all_rights? epl_2"),
    LicenseRule(
        "Apache-2.0",
        "permissive",
        "all_rights? apache_2 apache_compliance? apache_copy?",
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_OPENING} bsd_advertising bsd_endorsement as_is?",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_OPENING} bsd_endorsement as_is?"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_OPENING} as_is"),
    LicenseRule("BSD-3-Clause", "permissive", "all_rights? bsd_3"),
    LicenseRule("BSD-2-Clause", "permissive", "all_rights? bsd_2"),
    LicenseRule("MIT", "permissive", "all_rights? mit_permission mit_notice as_is?"),
    LicenseRule("MIT", "permissive", "all_rights? mit"),
    LicenseRule("ISC", "permissive", "all_rights? isc_permission as_is?"),
    LicenseRule("ISC", "permissive", "all_rights? isc"),
    LicenseRule("BSL-1.0", "permissive", "all_rights? boost"),
    LicenseRule("Zlib", "permissive", "all_rights? zlib"),
    LicenseRule("CC0-1.0", "public domain", "cc0"),
    LicenseRule("Unlicense", "public domain", "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", "public domain", "public_domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "all_rights"),
)

# Ordered from most to least restrictive.
TERMS = (
    "proprietary",
    "noncommercial",
    "no derivatives",
    "copyleft",
    "permissive",
    "public domain",
)
