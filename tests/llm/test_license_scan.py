"""Test license phrase matching against a brute-force search, and license rules against hand-labeled notices."""

import re

import pytest

from tests.helpers import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    write_documents,
    ascii_lower,
    generate_text,
    read_document_rows,
)
from wattmill.llm import queries
from wattmill.llm.license_scan import (
    PHRASES,
    LicenseRule,
    scan_licenses,
    load_default_rules,
)

NOTICES = {
    "# Licensed under the Apache\n# License, Version 2.0.": "apache-2.0",
    "the GNU Lesser General Public License": "lgpl",
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2"
    " of the License, or (at your option) any later version.": "gpl-2.0-or-later",
    "SPDX-License-Identifier: MIT OR BSD-3-Clause": "bsd-3-clause,mit",
    "Photo: CC BY-NC-SA 4.0, https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    "This text is not in the public domain. All rights reserved.": "all-rights-reserved",
    "It is not licensed under the MIT License.": "",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
    "Tous droits réservés": "all-rights-reserved",
    "Submit licenses by mail; the apache flew mit dem Wind; ÉCC by night": "",
    "cc by cc by " * 3_000: "cc-by",
}


def test_license_report_matches_reference(spark, documents, typical, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *read_document_rows(typical),
        *enumerate(NOTICES, 10**6),
        (-10, f"{generate_text(50_000, 1)} MİT license, Mit_License"),
    ]
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
        matches = [
            (i, label)
            for i in range(len(words))
            for tokens, label in phrases
            if words[i : i + len(tokens)] == tokens
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                min(starts, default=None),
                max(starts, default=None),
                labels,
            )
        )

    report_df = queries.licenses(spark, write_documents(documents(rows), tmp_path))
    assert not re.search("Exchange|Python", get_executed_plan(report_df))
    results = report_df.collect()
    assert_same_rows([row[:6] for row in results], expected)
    assert all(
        {*row.base_labels.split(",")} - {""} <= {*row.labels.split(",")}
        for row in results
    )
    assert all(
        0 <= row.score <= 1 and (row.score > 0) == bool(row.resolved_labels)
        for row in results
    )
    resolved_labels = {row.doc_id: row.resolved_labels for row in results}
    assert [
        resolved_labels[doc_id] for doc_id, _ in enumerate(NOTICES, 10**6)
    ] == list(NOTICES.values())


def test_resolves_overlaps_by_containment_then_priority_then_order(documents):
    rules = [
        LicenseRule("long", 10, "a", "a b c"),
        LicenseRule("inner", 90, "b", "b"),
        LicenseRule("left", 50, "x", "x y"),
    ]
    rules += [
        LicenseRule("right", 60, "z", "y z"),
        LicenseRule("first", 50, "p", "p q"),
        LicenseRule("second", 50, "q", "q r"),
    ]
    result_df = scan_licenses(documents([(1, "A b c. x y z; p q r b")]), rules).select(
        "detections", "score"
    )
    ((detections, score),) = collect_rows(result_df)
    assert [tuple(detection.values())[:3] for detection in detections] == [
        ("long", 0, 3),
        ("right", 4, 6),
        ("first", 6, 8),
        ("inner", 9, 10),
    ]
    assert score == pytest.approx(0.9)


def test_default_rules_compile_and_contain_their_keywords():
    assert len(load_default_rules()) > 200
    for rule in load_default_rules():
        assert re.search(rf"(?<!\w){rule.keyword}(?!\w)", rule.pattern), rule
        assert "<" not in rule.pattern
        assert not re.fullmatch(rule.pattern, "")
