"""Tests for license detection."""

import pytest

from fleetlens.llm import queries
from fleetlens.llm.license_templates import LICENSES, License
from fleetlens.llm.licenses import min_bands_required, scan_licenses
from tests.llm.texts import (
    replace_random_words,
    create_df,
    edge_case_rows,
    random_text,
    read_parquet_rows,
)


def test_detects_every_notice_at_varying_offsets(spark):
    cases = [
        (
            entry.name,
            notice,
            f"é {random_text(offset, offset)} {notice.upper()}. {random_text(notice, offset % 3 * 40)}",
        )
        for entry in LICENSES
        for notice in entry.notices
        for offset in range(0, 70, 3)
    ]
    actual = sorted(
        scan_licenses(create_df(spark, enumerate(text for *_, text in cases))).collect()
    )
    for (name, notice, text), row in zip(cases, actual, strict=True):
        [match] = row.matches
        assert (row.licenses, match.containment) == ([name], 1.0)
        assert (
            text.encode()[match.start_byte : match.end_byte].decode() == notice.upper()
        )


def test_applies_containment_threshold_to_edited_long_templates(spark):
    template = " ".join(f"clause{n}" for n in range(201))
    rows = [
        (
            n,
            f"{random_text(n, 300 + n)} {replace_random_words(template, n % 30, n)} {random_text(-n, 300)}",
        )
        for n in range(90)
    ]
    actual = scan_licenses(
        create_df(spark, rows), [License("Made-Up", "copyleft", (template,))]
    ).collect()
    for row in actual:
        containment = (
            sum(f" clause{n} clause{n + 1} " in row.text for n in range(200)) / 200
        )
        assert [match.containment for match in row.matches] == [containment] * (
            containment >= 0.85
        )
    assert 20 < sum(row.category == "copyleft" for row in actual) < 70


def test_handles_adjacent_notices_and_edge_case_rows(spark):
    rows = [
        (
            1,
            "Released under the MIT License. Licensed under CC BY-NC 4.0. under the MIT License",
        ),
        (2, "the Apache License, Version 1.1; all rights"),
        (3, "reserved"),
    ]
    actual = scan_licenses(create_df(spark, rows + edge_case_rows(), parts=1)).collect()
    [matched_row] = [row for row in actual if row.matches]
    assert (matched_row.licenses, matched_row.category) == (
        ["CC-BY-NC-4.0", "MIT"],
        "non-commercial",
    )
    assert [match.license for match in matched_row.matches] == [
        "MIT",
        "CC-BY-NC-4.0",
        "MIT",
    ]
    assert sum(row[2:] == ([], None, []) for row in actual) == len(edge_case_rows()) + 2


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.6])
def test_band_count_is_minimal_for_target_false_negative_rate(similarity):
    bands = min_bands_required(similarity, 1e-4)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_job_matches_substring_search(spark, corpus):
    phrases = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    expected = {
        row["doc_id"]: [
            name for name, phrase in phrases.items() if phrase in row["text"]
        ]
        for row in read_parquet_rows(corpus)
    }
    assert {
        row.doc_id: row.licenses
        for row in queries.license_notices(spark, corpus).collect()
    } == expected
    assert any(expected.values())
