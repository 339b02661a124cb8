"""Tests for passage deduplication against a brute-force reference that tracks every word window."""

from __future__ import annotations

import random

import pytest

from tests.conftest import limited
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_words,
)
from tillcast.limits import LOOKUP_BYTES, Limit
from tillcast.llm import repeats
from tillcast.llm.packing import DIRECT_BUCKETS
from tillcast.llm.repeats import BUCKET_TEXT_BYTES, drop_repeats, remove_repeats

ARROW_BATCH_ROWS = Limit("spark.sql.execution.arrow.maxRecordsPerBatch", 0)


def brute_force_remove_repeats(texts, width):
    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        words = WORD_PATTERN.findall(text or "")
        windows = [
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed = {
            i
            for start, window in enumerate(windows)
            if window in seen
            for i in range(start, start + width)
        }
        seen.update(windows)
        bounds = sorted(removed ^ {i + 1 for i in removed})
        kept_text = " ".join(word for i, word in enumerate(words) if i not in removed)
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                list(zip(bounds[::2], bounds[1::2])),
                kept_text,
            )
        )
    return results


@pytest.mark.parametrize(
    "width, limits",
    [
        (50, {}),
        (4, {BUCKET_TEXT_BYTES: 9000, LOOKUP_BYTES: 0, ARROW_BATCH_ROWS: 7}),
        (4, {BUCKET_TEXT_BYTES: 70_000, DIRECT_BUCKETS: 8, ARROW_BATCH_ROWS: 7}),
    ],
)
def test_remove_repeats_matches_brute_force(spark, monkeypatch, width, limits):
    monkeypatch.setattr(repeats, "LEAST_SETTLED_WINDOWS", 50)
    rng = random.Random(16)
    passages = [
        generate_words(rng, n) for n in (width - 1, width, width + 1, 3 * width)
    ]
    parts = [
        *passages,
        passages[3].upper(),
        passages[3].replace(" ", " \n"),
        "",
        "x",
        "a " * 99,
    ]
    texts = [" ".join(rng.choices(parts, k=rng.randrange(6))) for _ in range(150)]
    texts += [
        apply_random_edits(rng, passages[3], 1) for _ in range(20)
    ] + EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    with limited(spark, limits):
        actual = remove_repeats(
            documents(spark, texts), width, single_spaced=True
        ).collect()
    assert sorted(actual) == brute_force_remove_repeats(texts, width)


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    docs = documents(spark, [" a b c\n", "x\n\ny a  b c z\tw ", "a b c", "a b"])
    deduplicated_df = drop_repeats(docs, window_words=3, length_column="n_chars")
    assert sorted(deduplicated_df.collect()) == [
        (0, " a b c\n", 7),
        (1, "x\n\ny z\tw", 8),
        (3, "a b", 3),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    rows = collect_by_id(remove_repeats(docs, window_words=2, keep=docs.columns))
    assert all((row.n_removed, row.kept_text) == (0, row.text) for row in rows.values())
    assert remove_repeats(documents(spark, [])).isEmpty()
