"""Tests for containment search against a brute-force comparison of all item-document pairs."""

from __future__ import annotations

import random
import re

import pytest

from tests.conftest import limited
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_words,
)
from tillcast.llm.decontamination import (
    INDEX_TEXT_BYTES,
    drop_contaminated,
    find_contamination,
)


def benchmark(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000])
def test_finds_full_partial_and_edited_items_in_long_texts(spark, index_bytes):
    rng = random.Random(5)
    items = [
        generate_words(rng, n)
        for n in (5, 6, 14, 20, 21, 36, 37, 60, 150, 700)
        for _ in range(2)
    ]
    texts = []
    for item in items:
        words = item.split()
        prefix = " ".join(words[: len(words) // 2 + rng.randint(1, 3)])
        for passage in (
            item.upper().replace(" ", ",\n"),
            prefix,
            apply_random_edits(rng, item, len(words) // 9),
        ):
            texts.append(
                f"{generate_words(rng, rng.choice([0, 7, 9000]))} ({passage}) {generate_words(rng, 3)}"
            )
    expected = {
        (doc_id, item_id, len(item_shingles & doc_shingles), len(item_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(map(shingles, items))
        if 2 * len(item_shingles & doc_shingles) >= len(item_shingles)
    }
    with limited(spark, {INDEX_TEXT_BYTES: index_bytes}):
        actual = find_contamination(
            documents(spark, texts), benchmark(spark, items)
        ).collect()
    assert len(items) < len(expected) < len(texts)
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert all(row.containment == row.n_shared / row.n_item_shingles for row in actual)


def test_handles_edge_cases_and_empty_input(spark):
    passage = " ".join(EDGE_CASE_TEXTS[-1].split()[-30:])
    docs = create_edge_case_documents(spark)
    items = benchmark(spark, [None, "", "one", "again " * 9, passage])
    leaks = find_contamination(docs, items.union(items)).select(
        "doc_id", "item_id", "containment"
    )
    assert sorted(leaks.collect()) == [(8, 3, 1.0), (9, 4, 1.0)]
    assert find_contamination(docs, benchmark(spark, [])).isEmpty()
    assert find_contamination(docs, benchmark(spark, ["too short"])).isEmpty()
    assert find_contamination(documents(spark, []), items).isEmpty()

    duplicate_ids_df = documents(spark, {None: passage, 1: passage}).union(
        documents(spark, {1: "clean"})
    )
    assert drop_contaminated(duplicate_ids_df, items).collect() == [(1, "clean", 5)]
