"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import limited
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    create_edge_case_documents,
    generate_words,
)
from tillcast.limits import LOOKUP_BYTES
from tillcast.llm.arrays import unpack_binary_column
from tillcast.llm.linking import MAX_UNMATCHED_BLOCKS, find_match_components
from tillcast.llm.near_duplicates import (
    SKETCHES_PER_BLOCK,
    TEXTS_PER_BLOCK,
    SimilarityRule,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tillcast.llm.queries import near_duplicates
from tillcast.llm.rare_shingles import group_by_rare_shingles
from tillcast.llm.tables import DOCUMENTS
from tillcast.sources.storage import create_small_dataframe


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(sets, 2):
        n_shared = len(sets[a] & sets[b])
        if n_shared and 100 * n_shared >= 80 * (len(sets[a]) + len(sets[b]) - n_shared):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted((n, len(sets[n]), min(groups[n]), n == min(groups[n])) for n in texts)


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng = random.Random(11)
    rule = SimilarityRule(shingle_words=2)
    errors = []
    for n_edits in [*range(25)] * 4:
        texts = [
            text := generate_words(rng, 400),
            apply_random_edits(rng, text, n_edits),
        ]
        sketch_a, sketch_b = unpack_binary_column(rule.signatures(pa.array(texts))[3])[
            0
        ].reshape(2, -1)
        a, b = (shingles(text, 2) for text in texts)
        estimate = rule.estimate(np.bitwise_count(sketch_a ^ sketch_b).sum())
        errors.append(estimate - len(a & b) / len(a | b))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.03 and errors[0] == 0


@pytest.mark.parametrize(
    "width, limits",
    [(5, {}), (2, {SKETCHES_PER_BLOCK: 12, TEXTS_PER_BLOCK: 9, LOOKUP_BYTES: 0})],
)
def test_groups_match_brute_force(spark, width, limits):
    rng = random.Random(12)
    chain = [generate_words(rng, 200)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 16 // width))
    original = generate_words(rng, 150)
    passage = generate_words(rng, 80)
    boundary_words = generate_words(rng, 39 + width).split()
    texts = [
        *chain,
        *[
            apply_random_edits(rng, original, rng.randint(0, 24 // width))
            for _ in range(90)
        ],
        *[f"{passage} {generate_words(rng, rng.randint(5, 40))}" for _ in range(60)],
        *[" ".join(boundary_words[:n]) for n in (39 + width, 31 + width, 24 + width)],
        *[original.upper(), original.replace(" ", "\n\t"), "É", "é", "One", "one"],
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    with limited(spark, limits):
        actual = find_near_duplicate_groups(
            documents(spark, texts), SimilarityRule(width)
        ).collect()
    assert sorted(row[:4] for row in actual) == brute_force_duplicate_groups(
        texts, width
    )


def test_templated_page_groups_match_brute_force(spark):
    rng = random.Random(13)
    template = generate_words(rng, 104)
    texts = [
        f"{template} {generate_words(rng, rng.randint(14, 60))}" for _ in range(200)
    ]
    texts += [apply_random_edits(rng, text, rng.randint(1, 4)) for text in texts[:40]]
    texts += [f"{template} {generate_words(rng, 5)}", *EDGE_CASE_TEXTS[:-1]]
    texts = dict(zip(rng.sample(range(10**6), len(texts)), texts))
    docs = documents(spark, texts)
    with limited(
        spark, {SKETCHES_PER_BLOCK: 6, TEXTS_PER_BLOCK: 4, MAX_UNMATCHED_BLOCKS: 2}
    ):
        actual = find_near_duplicate_groups(docs.union(docs)).collect()
    assert sorted(row[:4] for row in actual) == brute_force_duplicate_groups(texts, 5)


def collect_candidate_pairs(spark, sets):
    records = [
        {"set_id": n, "node": n, "shingles": list(hashes)}
        for n, hashes in enumerate(sets)
    ]
    df = create_small_dataframe(
        spark, records, "set_id bigint, node bigint, shingles array<bigint>"
    )
    groups = {}
    for group, node, _ in sorted(group_by_rare_shingles(df, 80).collect()):
        groups.setdefault(group, []).append(node)
    return {pair for nodes in groups.values() for pair in combinations(nodes, 2)}


def test_rare_shingle_candidates_include_all_similar_pairs(spark):
    rng = random.Random(14)
    sets = [set(rng.sample(range(14), rng.randrange(12))) for _ in range(300)]
    jaccard_pct = {
        (a, b): 100 * len(sets[a] & sets[b]) / max(len(sets[a] | sets[b]), 1)
        for a, b in combinations(range(len(sets)), 2)
    }
    assert 80 in jaccard_pct.values()
    assert {
        pair for pair in jaccard_pct if jaccard_pct[pair] >= 80
    } <= collect_candidate_pairs(spark, sets)


def test_shared_template_alone_yields_no_candidate_pairs(spark):
    sets = [{*range(-85, 0), *range(15 * n, 15 * n + 15)} for n in range(300)]
    assert collect_candidate_pairs(spark, sets) == set()


def test_pairs_only_near_duplicates_among_templated_sets(spark):
    sets = [{*range(-85, 0), *range(15 * n, 15 * n + 15)} for n in range(300)]
    variants = [hashes | {-100 - n} for n, hashes in enumerate(sets[:20])]
    assert collect_candidate_pairs(spark, sets + variants) == {
        (n, n + 300) for n in range(20)
    }


def test_finds_components_of_oversized_group_in_bounded_tiles(spark):
    def assign_single_group(df):
        return df.selectExpr("1L AS group", "node", "0 AS rank")

    def build_adjacency_matcher(payloads):
        assert len(payloads) < 100
        values = payloads.to_numpy()
        return lambda i, candidates: np.abs(values[candidates] - values[i]) <= 1

    nodes = spark.range(500).selectExpr("id AS node", "0L AS group", "1 AS weight")
    payloads = nodes.selectExpr(
        "node", "if(node < 200, 200, node + node div 400) AS payload"
    )
    actual = find_match_components(
        nodes,
        payloads,
        build_adjacency_matcher,
        block_weight=25,
        regroup=assign_single_group,
    )
    assert sorted(actual.collect()) == [
        (node, node // 400 * 400) for node in range(500)
    ]


def test_deduplicates_identical_rows_before_comparison(spark):
    class SizeCheckingRule(SimilarityRule):
        def by_sketch(self, sketches):
            assert len(sketches) == 2
            return super().by_sketch(sketches)

        def by_full_set(self, texts):
            assert len(texts) == 2
            return super().by_full_set(texts)

    text = generate_words(random.Random(15), 104)
    docs = documents(spark, [text, f"{text} more"])
    duplicated_df = docs.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(500))))
    actual = find_near_duplicate_groups(duplicated_df, SizeCheckingRule()).collect()
    assert sorted(actual) == [(0, 100, 0, True, 500), (1, 101, 0, False, 500)]


def test_sample_document_groups_match_brute_force(spark, small_dir):
    texts = dict(DOCUMENTS.load(spark, small_dir).select("doc_id", "text").collect())
    assert sorted(
        near_duplicates(spark, small_dir).collect()
    ) == brute_force_duplicate_groups(texts, 2)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.collect(), key=repr) == sorted(
        set(docs.collect()), key=repr
    )
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_comparisons_do_not_rescan_corpus_when_ids_cannot_be_broadcast(spark):
    rng = random.Random(8)
    rows_read = spark.sparkContext.accumulator(0)
    template = generate_words(rng, 170)
    pages = [f"{template} {generate_words(rng, 30)}" for _ in range(60)]
    docs = documents(
        spark, pages + [apply_random_edits(rng, page, 1) for page in pages[:5]]
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with limited(spark, {LOOKUP_BYTES: 0, TEXTS_PER_BLOCK: 4, MAX_UNMATCHED_BLOCKS: 1}):
        groups = find_near_duplicate_groups(
            docs.mapInArrow(count_rows, docs.schema)
        ).collect()
    assert {row.doc_id: row.component_id for row in groups} == {
        n: n % 60 for n in range(65)
    }
    # One scan computes the signatures, and another fetches the candidate texts.
    assert rows_read.value / 65 == 2
