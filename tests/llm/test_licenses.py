"""The license notices in this module are abridged or synthetic test data and grant no rights."""

import pytest

from pursewatch.llm import jobs, licenses
from pursewatch.llm.license_rules import COMMON_LICENSES, LicenseRuleSet, Rule
from tests.builders import rows
from tests.llm.made_up import create_documents_df, get_executed_plan, read_sample_rows

BSD_GRANT = (
    " * Redistribution and use in source and binary\n * forms are permitted if:\n *\n"
)
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above notice.\n"
)
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must\n *    reproduce the above notice.\n"
)
BSD_ENDORSEMENT_CLAUSE = (
    " * 3. No name may be used to endorse or promote products derived from it.\n"
)
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "

LICENSES_BY_NOTICE = {
    f"Copyright Example. All rights reserved.\n{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_ENDORSEMENT_CLAUSE}": [
        "BSD-3-Clause"
    ],
    f"{BSD_GRANT}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{WARRANTY_DISCLAIMER}": [
        "BSD-2-Clause"
    ],
    f"{BSD_GRANT}{BSD_BINARY_CLAUSE}{BSD_SOURCE_CLAUSE}": [],
    f"{MIT}This permission notice shall be included in all copies. {WARRANTY_DISCLAIMER}": [
        "MIT"
    ],
    f"{MIT}{WARRANTY_DISCLAIMER}": ["MIT-0"],
    "# You can redistribute it and/or modify\n# it under the terms of the GNU General Public "
    "License as published by\n# the Free Software Foundation; either version 2 of the License, or\n"
    "# (at your option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public Licence v2.1": ["LGPL-2.1"],
    "This is released under GPLv3!": ["GPL-3.0"],
    "// SPDX-License-Identifier: AGPL-3.0-or-later": ["AGPL-3.0-or-later"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
    "This Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If": [
        "MPL-2.0"
    ],
    "no full stop\nLICENSED UNDER THE APACHE LICENSE, VERSION 2.0\nnor here": [
        "Apache-2.0"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "CC-BY-SA"
    ],
    "Photo: Someone, CC BY-NC-ND 4.0. The rest is licensed under CC BY.": [
        "CC-BY-NC-ND",
        "CC-BY",
    ],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "Released under the MIT License. Words. Released under the MIT License.": ["MIT"],
    "This work is not licensed under the MIT License.": [],
    "She studied at MIT and lost her driving licence.": [],
}


@pytest.fixture(scope="module")
def scanned(spark):
    return {
        row.text: row
        for row in licenses.scan(
            create_documents_df(spark, LICENSES_BY_NOTICE)
        ).collect()
    }


@pytest.mark.parametrize("text", LICENSES_BY_NOTICE, ids=range(len(LICENSES_BY_NOTICE)))
def test_detects_licenses_from_sentence_sequences(scanned, text):
    assert scanned[text].licenses == LICENSES_BY_NOTICE[text]


def test_terms_are_most_restrictive_match_or_unknown_or_none(scanned):
    terms = [scanned[text].terms for text in LICENSES_BY_NOTICE]
    assert terms[:3] == ["permissive", "permissive", "unknown"]
    assert terms[-5:] == ["non-commercial", "public", "permissive", "unknown", "none"]


def test_rules_reference_exactly_the_defined_sentence_patterns():
    pattern_names = {
        step.rstrip("?")
        for rule in COMMON_LICENSES.rules
        for step in rule.sequence.split()
    }
    assert pattern_names == set(COMMON_LICENSES.sentences)


def test_earlier_rule_takes_precedence_on_overlapping_sentences(spark):
    rules = [Rule("Both", "copyleft", "use share"), Rule("Use", "permissive", "use")]
    rule_set = LicenseRuleSet(
        "may", {"use": " may use ", "share": " may share "}, rules
    )
    docs_df = create_documents_df(
        spark, ["You may use it. You may share it.", "You may share. You may use."]
    )
    assert [row[3] for row in rows(licenses.scan(docs_df, rule_set))] == [
        ["Both"],
        ["Use"],
    ]


def test_job_detects_licenses_using_only_builtin_functions(spark, samples):
    license_by_phrase = {
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "All-Rights-Reserved",
        "the MIT License": "MIT",
        "CC BY-NC 4.0": "CC-BY-NC",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    expected = {
        doc[0]: {
            license_id
            for phrase, license_id in license_by_phrase.items()
            if phrase in doc[1]
        }
        for doc in read_sample_rows(samples / "sf0.001", "documents")
    }
    result_df = jobs.stated_licenses(spark, str(samples / "sf0.001"))
    assert {row.doc_id: set(row.licenses) for row in result_df.collect()} == expected
    assert any(expected.values())
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange", "Join")
    )
