"""Test licence scanning. The notices and tags are synthetic test data and do not apply to this file."""

import pytest

from cohortcast.llm.license_expressions import USAGE_CATEGORIES, evaluate, to_postfix
from cohortcast.llm.licenses import NOTICES, scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_mixed_texts,
    plain_words,
)


def test_finds_every_notice_without_matching_across_documents(spark):
    fragments = [
        "CC ",
        "cc-",
        "BY",
        " by ",
        "-NC ",
        "nc",
        " sa ",
        "é",
        "under the MIT\nLicense",
        "x",
        ", ",
        "ccbync",
    ]
    texts = [*EDGE_CASE_TEXTS, "cc by", "nc", *generate_mixed_texts(fragments, 1500)]
    n_matches = 0
    for row in scan_licenses(make_documents(spark, texts)).collect():
        words = plain_words(row.text)
        expected = [
            (start, phrase)
            for start in range(len(words))
            for phrase in sorted(NOTICES)
            if words[start : start + len(phrase.split())] == plain_words(phrase)
        ]
        assert [(finding.word, finding.wording) for finding in row.findings] == expected
        assert row.n_words == len(words) and row.licenses == sorted(
            {NOTICES[phrase] for _, phrase in expected}
        )
        n_matches += len(expected)
    assert n_matches > 100


def test_usage_combines_spdx_tags_and_notices(spark):
    expected = {
        "nothing here": ([], "unknown", 0.0),
        "All rights reserved.": (["all-rights-reserved"], "reserved", 0.8),
        "All rights reserved. Under the MIT License.": (
            ["all-rights-reserved", "mit"],
            "permissive",
            0.8,
        ),
        "/* SPDX-License-Identifier: GPL-2.0+ OR Apache-2.0 */\nAND x": (
            ["apache-2", "gpl-2"],
            "permissive",
            1.0,
        ),
        "SPDX-License-Identifier: MIT. Photos: CC BY-NC 4.0": (
            ["cc-by-nc", "mit"],
            "restricted",
            1.0,
        ),
        "SPDX-License-Identifier: (MIT OR": ([], "unknown", 0.0),
        "what an SPDX license identifier is": ([], "unknown", 0.0),
    }
    scanned = collect_sorted(scan_licenses(make_documents(spark, expected)))
    assert {
        row.text: (row.licenses, row.usage, row.confidence) for row in scanned
    } == expected


@pytest.mark.parametrize(
    "expression, postfix, usage",
    [
        ("mit or gpl-3.0 and sspl-1.0", "mit gpl-3.0 sspl-1.0 and or", "permissive"),
        ("(mit or gpl-3.0) and sspl-1.0", "mit gpl-3.0 or sspl-1.0 and", "restricted"),
        (
            "isc and gpl-2.0 with gcc-exception",
            "isc gpl-2.0 gcc-exception with and",
            "weak-copyleft",
        ),
        ("gpl-2.0 with font-exception", "gpl-2.0 font-exception with", "copyleft"),
        ("licenseref-own and mit, thanks", "licenseref-own mit and", "unknown"),
        pytest.param(
            "(" * 5000 + "cc0-1.0" + ")" * 5000, "cc0-1.0", "public-domain", id="deep"
        ),
    ],
)
def test_expression_operator_precedence(expression, postfix, usage):
    assert to_postfix(expression) == postfix.split()
    assert USAGE_CATEGORIES[evaluate(expression).usage] == usage


@pytest.mark.parametrize(
    "expression",
    ["", "or", "mit and", "(mit", "()", "mit and or isc", "mit with (a or b)"],
)
def test_malformed_expression_evaluates_to_none(expression):
    assert evaluate(expression) is None
