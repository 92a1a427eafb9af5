"""Tests for detecting license notices embedded in synthetic documents."""

import re
import textwrap

import pytest

from cartlens.llm.license_texts import TEMPLATES, Template
from cartlens.llm.licenses import LicenseScanConfig, LicenseScanner, scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

find = LicenseScanner().find


def wording(template):
    return " ".join(re.sub(r"[\[\]]", "", template.wording).split())


def licenses(text):
    return [finding["license"] for finding in find(text)]


def test_distinguishes_each_template_from_similar_licenses_in_block_comment():
    for seed, template in enumerate(TEMPLATES):
        notice = "\n * ".join(
            textwrap.wrap(wording(template), 50, break_on_hyphens=False)
        )
        text = f"{generate_text(seed, 400)}\n{notice}\n{generate_text(-seed, 400)}"
        findings = [
            (f["license"], text[f["start"] : f["end"]], f["similarity"])
            for f in find(text)
        ]
        assert findings == [(template.license, notice.rstrip("."), 1)]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Released under the MIT License.", ["MIT"]),
        (
            "This work is licenced under the GNU General Public Licence v3.0",
            ["GPL-3.0"],
        ),
        (
            "(c) Someone. ALL RIGHTS RESERVED. Photos: licensed under CC BY-NC 4.0.",
            ["LicenseRef-All-Rights-Reserved", "CC-BY-NC-4.0"],
        ),
        ("This is not licensed under the MIT License.", []),
        ("Licensed under the Apache License, Version 1.1.", []),
        (
            "They lost a driving license under the bridge near MIT, without permission.",
            [],
        ),
    ],
)
def test_classifies_short_notices(text, expected):
    assert (
        licenses(f"{generate_text(0, 300)}\n{text}\n{generate_text(1, 300)}")
        == licenses(text)
        == expected
    )


def test_reports_missing_and_added_words_in_modified_license():
    modified_text = (
        wording(TEMPLATES[0]).replace("sublicense, ", "").replace("any ", "any good ")
    )
    [finding] = find(modified_text)
    assert finding["license"] == "MIT"
    assert (finding["missing"], finding["added"]) == (["sublicense"], ["good"])
    assert 0.95 < finding["similarity"] < 1 and finding["bytes_saved"] > 100


def test_detects_each_notice_exactly_once_in_long_sequence():
    templates = [TEMPLATES[n * 7 % len(TEMPLATES)] for n in range(150)]
    text = "\n".join(
        f"{wording(template)} {generate_text(n, n % 40)}"
        for n, template in enumerate(templates)
    )
    assert licenses(text) == [template.license for template in templates]


def test_detects_every_occurrence_of_repeated_notice():
    assert licenses("Licensed under the MIT License.\n" * 50_000) == ["MIT"] * 50_000


def test_breaks_ties_between_custom_templates():
    tied_templates = [
        Template(name, "shared on [friendly] terms only")
        for name in ("first", "second")
    ]
    [finding] = LicenseScanner(LicenseScanConfig(tied_templates, "friendly")).find(
        "It is shared on friendly terms only."
    )
    assert finding["license"] == "first"


def test_handles_edge_case_rows_long_text_and_empty_table(spark):
    notice = "🙂 Licensed under the MIT License"
    rows = [
        (1, None),
        (2, ""),
        (None, notice),
        *[(3, f"{generate_text(0, 200_000)} {notice}")] * 2,
    ]
    result_df = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "findings", "licenses")
    )
    expected = [(1, []), (2, []), (None, ["MIT"]), (3, ["MIT"]), (3, ["MIT"])]
    assert_rows(result_df.select("doc_id", "licenses"), expected)
    assert scan_licenses(documents(spark, [])).isEmpty()
