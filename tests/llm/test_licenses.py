"""Tests for winnowing, alignment and end-to-end license scans.

The notices here are deliberately altered test data and do not grant any license.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.texts import (
    collect_by_id,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_words,
)
from tillcast.llm.license_templates import TEMPLATES, LicenseTemplate
from tillcast.llm.licenses import align, scan_licenses, winnow


def collect_license_matches(spark, texts, **options):
    rows = scan_licenses(documents(spark, texts), **options).collect()
    return [row.matches for row in sorted(rows)]


def test_winnow_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).permutation(200)
    assert set(winnow(hashes)) == {i + hashes[i : i + 4].argmin() for i in range(197)}


def test_banded_alignment_matches_full_score_matrix_within_band():
    rng = random.Random(7)
    for _ in range(200):
        template, text = (rng.choices(range(4), k=rng.randint(1, 14)) for _ in range(2))
        low, high = rng.choice([(-14, 14), (-1, 2), (3, 3)])
        scores = np.zeros((len(template) + 1, len(text) + 1))
        for i, j in np.ndindex(len(template), len(text)):
            if low <= j - i <= high:
                diagonal = scores[i, j] + (2 if template[i] == text[j] else -1)
                scores[i + 1, j + 1] = max(
                    0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
                )
        assert align(template, text, low, high).score == scores.max()


def test_each_template_matches_only_its_license_with_correct_offsets(spark):
    prefix = f"Ünrelated 梦 {generate_words(random.Random(8), 3000)}\n"
    texts = [
        f"{prefix}{template.text.upper()} trailing words" for template in TEMPLATES
    ]
    for template, matches in zip(
        TEMPLATES, collect_license_matches(spark, texts), strict=True
    ):
        end = len(prefix + template.text.rstrip("."))
        assert matches == [(template.license, 1.0, len(prefix), end)]


def test_coverage_reports_matched_fraction_of_altered_notice(spark):
    rng = random.Random(9)
    notice = generate_words(rng, 100)
    words = notice.split()
    texts = [
        apply_random_edits(rng, notice, 12),
        " ".join(words[:40] + ["by", "Made", "Up", "Ltd"] + words[40:70] + words[75:]),
        " ".join(words[:60]),
        " ".join(rng.sample(words, 100)),
    ]
    actual = collect_license_matches(
        spark, texts, templates=[LicenseTemplate("Own", notice)]
    )
    assert [[match.coverage for match in matches] for matches in actual] == [
        [0.88],
        [0.95],
        [],
        [],
    ]


def test_requires_keywords_and_finds_repeated_and_adjacent_notices(spark):
    texts = [
        "Released under the XYZ License. Licensed under the Apache License, Version 1.1.",
        "All rights reserved. " * 500,
        "Released under the MIT License. Licensed under CC BY-SA 4.0. All rights",
        "reserved",
    ]
    unknown, repeated, adjacent, truncated = collect_license_matches(spark, texts)
    assert unknown == truncated == []
    assert [match.start for match in repeated] == list(range(0, 21 * 500, 21))
    assert [match.license for match in adjacent] == ["MIT", "CC-BY-SA-4.0"]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_by_id(scan_licenses(docs, keep=docs.columns))
    assert all(row.matches == row.licenses == [] for row in rows.values())
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(docs, [LicenseTemplate("Short", "two words")])
