import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tripflow.llm import queries
from tripflow.llm.license_rules import LicenseRule
from tripflow.llm.licenses import scan_licenses

BSD = """/* Copyright (c) 2020, Example Ltd. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions.
 * 2. Redistributions in binary form must reproduce the above copyright
 *    notice, this list of conditions.
 * {}
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. */"""
ENDORSEMENT = "3. The name of Example may not be used to endorse or promote products derived from this software."
ADVERTISING = "3. All advertising materials mentioning features or use of this software must display a credit.\n * "
PERMISSION = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software. "
NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General\n"
    "Public License as published by the Free Software Foundation, either version 3 of the License{}."
)

NOTICES = {
    BSD.format(ENDORSEMENT): ["BSD-3-Clause"],
    BSD.format(ADVERTISING + ENDORSEMENT): ["BSD-4-Clause"],
    BSD.format(""): ["BSD-2-Clause"],
    BSD.format("3. You must pay for every use."): ["LicenseRef-All-Rights-Reserved"],
    PERMISSION + NOTICE: ["MIT"],
    NOTICE + PERMISSION: [],
    PERMISSION + "Only on Sundays. " + NOTICE: [],
    GNU.format("", ", or (at your option) any later version"): ["GPL-3.0-or-later"],
    GNU.format("Lesser ", ""): ["LGPL-3.0-only"],
    GNU.format("Affero ", ""): ["AGPL-3.0-only"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT AND GPL-3.0-only": ["GPL-3.0-only", "MIT"],
    "// SPDX-License-Identifier: (GPL-2.0-or-later OR BSD-3-Clause)": [
        "GPL-2.0-or-later",
        "BSD-3-Clause",
    ],
    "Licensed under either the MIT License or the Apache License, Version 2.0.": [
        "Apache-2.0",
        "MIT",
    ],
    "This is not licensed under the MIT License or the GPL.": [],
    "You have the right to apply to Harvard and MIT.": [],
    "You may modify it under the terms of version 2 of the GNU General Public License.": [
        "GPL-2.0-only"
    ],
    "Released under the GNU General Public License (GPL), version 2.": ["GPL-2.0-only"],
    "Released under the GNU GPL.": ["GPL-1.0-or-later"],
    "You may modify this document under the terms of the GNU Free Documentation License, Version 1.3 or any later.": [
        "GFDL-1.3-or-later"
    ],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "Released under the zlib licence.": ["Zlib"],
    "Licensed under the EUPL-1.2": ["EUPL-1.2"],
    "The map is made available under the Open Database License.": ["ODbL-1.0"],
    "The photo is licensed under CC BY-NC-ND 2.0.": ["CC-BY-NC-ND-2.0"],
    "LICENCED   UNDER the\nApache Licence v2": ["Apache-2.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": [
        "CC-BY-NC-SA-4.0"
    ],
    "Text is available under CC BY-SA 3.0.": ["CC-BY-SA-3.0"],
    "Published under CC BY.": ["CC-BY"],
    "Released under the MIT License. Some prose. Licensed under CC BY-NC 4.0.": [
        "CC-BY-NC-4.0",
        "MIT",
    ],
    "Released under the MIT License. Released under the MIT License.": ["MIT"],
    "a | b | c |\nAll rights reserved": ["LicenseRef-All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "They studied at MIT and have a driving licence. The Apache License is popular.": [],
    "Distributed under Mitchell's supervision.": [],
    samples.LONG_TEXT + " Released under the ISC license.": ["ISC"],
}


def test_detects_licenses_from_ordered_notice_sentences(spark):
    rows = (
        scan_licenses(samples.documents(spark, list(NOTICES)))
        .select("doc_id", "licenses")
        .collect()
    )
    assert [licenses for _, licenses in sorted(rows)] == list(NOTICES.values())


def test_incomplete_notice_reports_matched_sentences_but_no_license(spark):
    row = scan_licenses(
        samples.documents(spark, [NOTICE + "So. " + PERMISSION])
    ).first()
    assert (row.license, row.terms, row.license_sentences) == (
        None,
        None,
        ["mit_notice", "mit_permission"],
    )


def test_query_detects_all_license_notices_without_python_udfs(spark, corpus):
    notices = {
        "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "noncommercial"),
        "This work is licensed under the GNU General Public License, version 3.": (
            "GPL-3.0-only",
            "copyleft",
        ),
        "Licensed under the Apache License, Version 2.0.": ("Apache-2.0", "permissive"),
        "Released under the MIT License.": ("MIT", "permissive"),
        "All rights reserved.": ("LicenseRef-All-Rights-Reserved", "proprietary"),
    }
    expected = [
        (
            row.doc_id,
            *next(
                (
                    license_info
                    for notice, license_info in notices.items()
                    if notice in row.text
                ),
                (None, None),
            ),
        )
        for row in corpus.documents().collect()
    ]
    result = queries.stated_licenses(spark, corpus.folder)
    assert_same_rows(result.select("doc_id", "license", "terms"), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


def test_applies_and_validates_custom_rules(spark):
    docs = samples.documents(
        spark, ["For staff only. Do not forward.", "Do not forward. For staff only."]
    )
    sentences = {"staff": "for staff only", "keep": "do not forward"}
    result = scan_licenses(
        docs,
        [LicenseRule("Staff", "proprietary", "staff keep")],
        sentences,
        ["staff", "forward"],
    )
    assert_same_rows(result.select("doc_id", "license"), [(0, "Staff"), (1, None)])
    with pytest.raises(ValueError):
        scan_licenses(docs, [LicenseRule("Staff", "proprietary", "missing")])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = scan_licenses(odd_docs).select(
        "doc_id", "license", "licenses", "license_sentences", "sequence", "stated"
    )
    assert_same_rows(
        result,
        [(row[0], None, [], [], "mine", "mine") for row in samples.EDGE_CASE_ROWS],
    )
    assert scan_licenses(no_docs).collect() == []
