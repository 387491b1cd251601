"""Tests for licence detection, using notices embedded in synthetic text."""

import textwrap

import pytest

from shelfscope.llm import queries
from shelfscope.llm.license_templates import Template, build_standard_templates
from shelfscope.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, random_text, read_texts_by_id

NOTICES = {
    "Distributed under the terms of the MIT licence.": ["MIT"],
    ' * Licensed under the Apache License,\n * Version 2.0 (the "License");': [
        "Apache-2.0"
    ],
    "This code is licensed under GPLv3.": ["GPL-3.0"],
    "Available under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
    "ALL RIGHTS RESERVED. SPDX-License-Identifier: ISC": [
        "ISC",
        "LicenseRef-All-Rights-Reserved",
    ],
    "This is not licensed under the MIT License.": [],
    "Licensed under the Apache License, Version 1.1.": [],
    "The pilot studied at MIT and flew under a foreign license.": [],
    "Some rights reserved, all the same.": [],
}


def collect_license_results(spark, texts, **options):
    rows = scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    return sorted(rows, key=lambda row: row.doc_id)


def make_terms_page(notice, seed):
    """Build a synthetic page with the notice after 2,000 characters that contain a cue word every 300."""
    cues = ["license", "permission", "commons"] * 2 + ["license"]
    filler = " ".join(
        f"{cue} {random_text(60, 7 * seed + i)}"[:299] for i, cue in enumerate(cues)
    )
    return f"{filler[:2000]}\n{notice}\n{random_text(50, -seed)}"


def test_query_detects_all_licenses_without_false_positives(spark, shop):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    texts = read_texts_by_id(shop)
    expected = [
        (doc_id, [name for name in markers if markers[name] in text])
        for doc_id, text in texts.items()
    ]
    assert any(names for _, names in expected)
    result = queries.document_licenses(spark, shop).select("doc_id", "licenses")
    assert_same_rows(result.collect(), expected)


def test_each_template_is_best_match_for_its_own_wording(spark):
    templates = build_standard_templates() * 3
    notices = [
        template.wording.replace("{", "").replace("}", "") for template in templates
    ]
    texts = [
        f"{random_text(i % 70, i)}\n{notice}\n{random_text(50, -i)}"
        for i, notice in enumerate(notices)
    ]
    for row, template, notice in zip(
        collect_license_results(spark, texts), templates, notices, strict=True
    ):
        assert (row.licenses, row.usage) == ([template.license], template.usage)
        (finding,) = row.findings
        assert texts[row.doc_id][finding.start : finding.end] == notice
        assert finding.bytes_saved > 0 and finding.missing == finding.added == []


def test_detects_notice_after_many_cue_words(spark):
    templates = build_standard_templates() * 3
    notices = [
        template.wording.replace("{", "").replace("}", "") for template in templates
    ]
    texts = [make_terms_page(notice, i) for i, notice in enumerate(notices)]
    actual = [
        [(f.license, texts[row.doc_id][f.start : f.end]) for f in row.findings]
        for row in collect_license_results(spark, texts)
    ]
    assert actual == [
        [(t.license, notice)] for t, notice in zip(templates, notices, strict=True)
    ]


def test_selects_closest_template_after_many_cue_words(spark):
    notices = [
        "Licensed under GPL 3.0. 2. Other",
        "Licensed under GPL 2.0. 3. Other",
    ] * 20
    rows = collect_license_results(
        spark, [make_terms_page(notice, i) for i, notice in enumerate(notices)]
    )
    assert [row.licenses for row in rows] == [["GPL-3.0"], ["GPL-2.0"]] * 20


def test_accepts_wording_variants_and_rejects_near_misses(spark):
    rows = collect_license_results(
        spark,
        [f"{random_text(30, 1)}. {notice} {random_text(30, 2)}" for notice in NOTICES],
    )
    assert [row.licenses for row in rows] == list(NOTICES.values())
    assert (rows[0].findings[0].missing, len(rows[0].findings[0].added)) == (
        ["licensed"],
        3,
    )
    assert rows[4].usage == "reserved"


def test_detects_source_header_with_custom_copyright_holder_and_bullets(spark):
    (bsd_template,) = (
        t for t in build_standard_templates() if "3. Neither" in t.wording
    )
    wording = bsd_template.wording.replace("the copyright holder", "Example Works")
    notice = wording.translate(str.maketrans("123", "***", "{}"))
    header = textwrap.indent(textwrap.fill(notice), "// ")
    (row,) = collect_license_results(spark, [f"{header}\n{random_text(300, 3)}"])
    assert (row.licenses, row.findings[0].added) == (
        ["BSD-3-Clause"],
        ["example", "works"],
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, None), (2, ""), (3, random_text(200_000, 0) + " All rights reserved")],
        *[(None, "Released under the MIT License. " * 500)] * 2,
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    expected = [(1, "unstated", 0), (2, "unstated", 0), (3, "reserved", 1)]
    expected += [(None, "permissive", 500)] * 2
    assert_same_rows(
        [(row.doc_id, row.usage, len(row.findings)) for row in actual], expected
    )
    assert collect_license_results(spark, []) == []


def test_supports_custom_template(spark):
    custom_template = Template(
        "LicenseRef-Staff", "restricted", "This page is {for staff only}"
    )
    (row,) = collect_license_results(
        spark,
        ["Note: this document is for staff only."],
        templates=[custom_template],
        cues="staff",
    )
    assert (row.findings[0].missing, row.findings[0].added) == (["page"], ["document"])
    with pytest.raises(ValueError, match="LicenseRef-Staff"):
        collect_license_results(spark, [], templates=[custom_template])
