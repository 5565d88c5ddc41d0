"""Detect licence notices and SPDX identifier tags in text, with one Aho-Corasick pass and no shuffle."""

import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from cohortcast.llm.license_expressions import (
    RESERVED,
    UNKNOWN,
    USAGE_CATEGORIES,
    LicenseTerms,
    evaluate,
    get_usage_category,
)
from cohortcast.llm.texts import Texts, add_text_columns

# Maps common licence notice phrases to their licence labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "under the isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_SPDX_TAG = "spdx license identifier"
_SPDX_VALUE_PATTERN = re.compile(
    rb"[ \t]*:((?:(?!spdx.license)[\w \t().:+-])*)", re.IGNORECASE
)

# Confidence that a finding declares the text's licence: tags are machine-readable, while a phrase may just be prose.
_CONFIDENCE = {"tag": 1.0, "notice": 0.8}

_RESULT_SCHEMA = (
    "n_words bigint, findings array<struct<word: bigint, kind: string, wording: string, labels: array<string>>>, "
    "licenses array<string>, usage string, confidence double"
)


def scan_licenses(
    docs: DataFrame, text: str = "text", notices: Mapping[str, str] = NOTICES
) -> DataFrame:
    """Scan the full text of each document and add licence detection columns.

    ``findings`` lists, ordered by starting word index, every match of a notice phrase (ignoring case and
    punctuation) and every ``SPDX-License-Identifier:`` tag with a well-formed expression. Overlapping matches are
    all reported. ``licenses`` holds their sorted labels. ``usage`` is the most restrictive of the findings'
    ``USAGE_CATEGORIES``, except that any licence overrides "all rights reserved". ``confidence`` ranges from 0
    (no findings) to 1.

    Null or empty text has no words and no findings, and its usage is unknown. All rows are preserved, including
    duplicates, as are all input columns that do not share a name with an output column. Empty input gives an empty
    result.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _SPDX_TAG: None}.items():
        words = Texts.of([phrase]).words().lowered
        automaton.add_word(_join_space_padded(words), (phrase, label, len(words)))
    automaton.make_automaton()

    def scan_batch(texts: Texts) -> list:
        words = texts.words()
        padded_offsets = words.lowered.bounds + np.arange(len(words.lowered) + 1)
        findings = [[] for _ in range(len(texts))]
        for match_end, (phrase, label, n_words) in automaton.iter(
            _join_space_padded(words.lowered)
        ):
            end_word = padded_offsets.searchsorted(match_end)
            doc_idx = words.bounds.searchsorted(end_word) - 1
            start_word = int(end_word - n_words - words.bounds[doc_idx])
            if start_word < 0:
                continue
            if label is not None:
                findings[doc_idx].append(
                    (
                        start_word,
                        "notice",
                        phrase,
                        LicenseTerms(frozenset([label]), get_usage_category(label)),
                    )
                )
            elif tag := _SPDX_VALUE_PATTERN.match(
                texts.data, words.ends[end_word - 1], texts.bounds[doc_idx + 1]
            ):
                expression = tag[1].decode().strip()
                if terms := evaluate(expression.lower()):
                    findings[doc_idx].append((start_word, "tag", expression, terms))
        return [np.diff(words.bounds), *zip(*map(_summarize_findings, findings))]

    return add_text_columns(docs, text, _RESULT_SCHEMA, scan_batch)


def _join_space_padded(words: Texts) -> str:
    """Join words with spaces and pad both ends. Decoding as Latin-1 keeps one character per byte."""
    return " " + words.framed(b"", b" ").data.decode("latin-1")


def _summarize_findings(findings: list[tuple[int, str, str, LicenseTerms]]) -> tuple:
    sorted_findings = sorted(
        (start_word, kind, phrase, sorted(terms.labels))
        for start_word, kind, phrase, terms in findings
    )
    usages = {terms.usage for *_, terms in findings}
    licensed_usages = usages - {RESERVED}
    return (
        sorted_findings,
        sorted({label for *_, labels in sorted_findings for label in labels}),
        USAGE_CATEGORIES[min(licensed_usages or usages, default=UNKNOWN)],
        max((_CONFIDENCE[kind] for _, kind, *_ in findings), default=0.0),
    )
