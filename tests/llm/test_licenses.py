"""Test license scanning on injected notices, and banded alignment against full Smith-Waterman."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskfold.llm.license_templates import MIT_TEXT, TEMPLATES, LicenseTemplate
from riskfold.llm.licenses import LicenseIndex, banded_local_align, scan_licenses
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, generate_text

SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def find_license_matches(*texts):
    return LicenseIndex().matches(pa.array(texts)).to_pylist()


def best_local_alignment_score(pattern, words):
    scores = np.zeros((len(pattern) + 1, len(words) + 1), int)
    for row, column in np.ndindex(len(pattern), len(words)):
        diagonal_score = scores[row, column] + (
            2 if pattern[row] == words[column] else -1
        )
        gap_score = max(scores[row, column + 1], scores[row + 1, column]) - 1
        scores[row + 1, column + 1] = max(diagonal_score, gap_score, 0)
    return scores.max()


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_wide_band_finds_optimal_local_alignment_and_span(pattern, words):
    bounds = np.array([0]), np.array([len(words)])
    (alignment,) = banded_local_align(
        np.array(pattern), np.array(words), np.array([0]), bounds, band=12
    )
    score, num_matched, start, end = alignment
    assert score == best_local_alignment_score(pattern, words)
    if score:
        assert score == best_local_alignment_score(pattern, words[start:end])
        assert score <= 2 * num_matched <= 2 * min(end - start, len(pattern))


def test_each_template_matches_itself_with_full_coverage():
    texts = [
        f"{generate_text(i, 30)}\n{template.text}\n{generate_text(-i, i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    for template, text, (match,) in zip(TEMPLATES, texts, find_license_matches(*texts)):
        assert (match["license"], match["coverage"]) == (template.license, 1)
        assert text[match["start"] : match["end"]] == template.text.rstrip("./")


def test_coverage_of_edited_license_in_comment_counts_unchanged_words():
    # The license is deliberately corrupted: 3 words deleted, 2 substituted and 5 inserted.
    words = MIT_TEXT.upper().replace("/", " ").split()
    edited = (
        words[:10] + words[13:30] + ["x", "y"] + words[32:50] + ["new"] * 5 + words[50:]
    )
    ((match,),) = find_license_matches("/* " + "\n * ".join(edited) + " */")
    assert (match["license"], match["first_word"], match["end_word"]) == (
        "MIT",
        0,
        len(edited),
    )
    assert match["coverage"] == (len(words) - 5) / len(words)


def test_ignores_fragments_other_versions_and_cross_document_notices():
    texts = [MIT_TEXT[:150], "Apache License, Version 1.1", "under the MIT", "License"]
    assert find_license_matches(*texts) == [[]] * 4


def test_scans_every_document_without_truncation(spark):
    notices = "All rights reserved. All rights reserved. Licensed under CC BY-NC 4.0."
    docs_df = documents(
        spark, [*EDGE_CASE_DOCUMENTS, (1, f"{generate_text(1, 400_000)} {notices}")]
    )
    *unmatched_rows, matched_row = sorted(
        scan_licenses(docs_df).collect(), key=lambda row: row.coverage
    )
    assert [row[1:] for row in unmatched_rows] == [([], 0, [])] * len(
        EDGE_CASE_DOCUMENTS
    )
    assert matched_row[:3] == (1, ["All-Rights-Reserved", "CC-BY-NC-4.0"], 1)
    assert [match.first_word for match in matched_row.matches] == [
        400_000,
        400_003,
        400_008,
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseIndex([LicenseTemplate("Short", "two words")])


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Apache License 2.0", "Apache-2.0"),
        ("Apache Licence, v. 2", "Apache-2.0"),
        ("Mozilla Public License 2.0", "MPL-2.0"),
        ("GNU General Public License v3.0", "GPL-3.0"),
        ("GNU General Public License, version 2", "GPL-2.0"),
        ("GPLv3", "GPL-3.0"),
        ("LGPLv2.1", "LGPL-2.1"),
        ("MIT license", "MIT"),
    ],
)
def test_matches_spelling_variants_of_license_name_and_version(notice, name):
    text = f"Version 7, licensed under the {notice}. Enjoy."
    (match,), wrong_version_matches = find_license_matches(
        text, "GNU General Public License, version 2.1"
    )
    assert (match["license"], match["coverage"], match["first_word"]) == (name, 1, 5)
    assert text[match["start"] : match["end"]] == notice and not wrong_version_matches


def test_coverage_and_span_are_based_on_full_license_text():
    grant, separator, rest = MIT_TEXT.partition("THE SOFTWARE IS PROVIDED")
    (full_match,), (grant_match,), disclaimer_matches = find_license_matches(
        MIT_TEXT, grant, separator + rest
    )
    assert full_match["coverage"] == 1 and MIT_TEXT[: full_match["end"]].endswith(
        "DEALINGS IN THE SOFTWARE"
    )
    assert (grant_match["license"], grant_match["coverage"]) == (
        "MIT",
        grant_match["end_word"] / full_match["end_word"],
    )
    assert not disclaimer_matches


def test_long_license_without_appendix_is_single_partial_match():
    text = max(
        (template.text for template in TEMPLATES if template.license == "GPL-3.0"),
        key=len,
    )
    terms = text[: text.index("END OF TERMS AND CONDITIONS")].rstrip(" \n.")
    ((match,),) = find_license_matches(terms)
    assert (match["license"], match["start"], match["end"]) == (
        "GPL-3.0",
        0,
        len(terms),
    )
    assert 0.9 < match["coverage"] < 0.95
