"""Tests for the built-in queries on the sample tables: SQL parity and held-out accuracy."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from tillcast.llm import queries
from tillcast.llm.neighbours import build_index, measure_recall
from tillcast.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        (queries.chat_perspectives, queries.CHAT_PERSPECTIVES_SQL),
    ],
    ids=["leaks", "passages", "perspectives"],
)
def test_query_matches_reference_sql(spark, small_dir, query, statement):
    expected = run_sql(statement, small_dir)
    assert len(expected)
    assert_same_rows(query(spark, small_dir).select(*expected.column_names), expected)


def held_out_rows(spark, query, data_dir, n_folds, fold):
    labelled_docs = DOCUMENTS.load(spark, data_dir).join(
        LABELS.load(spark, data_dir), "doc_id", "left"
    )
    rows = (
        query(spark, data_dir)
        .join(labelled_docs.drop("text"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        rows.doc_id.is_unique
        and len(rows) == labelled_docs.count()
        and rows.score.between(0, 1).all()
    )
    folds = rows.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)
    assert (rows.held_out == (folds == fold)).all()
    return rows[rows.held_out]


@pytest.mark.parametrize(
    "query, label, least",
    [(queries.toxic_spans, "toxic", 0.9), (queries.quality_scores, "quality", 0.99)],
)
def test_held_out_recall_meets_threshold_for_both_classes(
    spark, large_dir, query, label, least
):
    rows = held_out_rows(spark, query, large_dir, n_folds=5, fold=0)
    recalls = (rows.predicted == rows[label]).groupby(rows[label]).mean()
    assert len(recalls) == 2 and recalls.min() >= least


def test_held_out_recall_meets_threshold_for_each_language(spark, large_dir):
    rows = held_out_rows(
        spark, queries.document_languages, large_dir, n_folds=4, fold=2
    )
    assert (rows.lang_pred == rows.lang).groupby(rows.lang).mean().min() >= 0.98


def test_held_out_labels_and_source_column_do_not_leak_into_scores(
    spark, small_dir, tmp_path
):
    checksum = F.crc32(F.col("doc_id").cast("string"))
    modified_dir = str(tmp_path)
    masked = {
        "lang": F.when(checksum % 4 == 2, "xx").otherwise(F.col("lang")),
        "source": F.lit(""),
    }
    flipped = {
        c: F.abs(F.col(c) - (checksum % 5 == 0).cast("int"))
        for c in ("quality", "toxic")
    }
    for table, overrides in ((DOCUMENTS, masked), (LABELS, flipped)):
        table.load(spark, small_dir).withColumns(overrides).write.parquet(
            table.path_in(modified_dir)
        )
    for query in (
        queries.toxic_spans,
        queries.quality_scores,
        queries.document_languages,
    ):
        scores = (
            query(spark, path).select("doc_id", "score")
            for path in (small_dir, modified_dir)
        )
        assert_same_rows(*scores, tolerance=1e-5)


def test_detects_declared_licenses(spark, large_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "the MIT License",
    }
    docs = DOCUMENTS.load(spark, large_dir)
    rows = queries.license_notices(spark, large_dir).join(docs, "doc_id").collect()
    expected = [
        [name for name, notice in notices.items() if notice in row.text] for row in rows
    ]
    # Some near-duplicates contain edited notices, on which alignment and substring search disagree.
    n_mismatches = sum(row.licenses != names for row, names in zip(rows, expected))
    assert sum(map(bool, expected)) > 100 and n_mismatches <= 0.05 * sum(
        map(bool, expected)
    )


def test_sample_embedding_index_meets_target_recall(spark, large_dir):
    vectors = EMBEDDINGS.load(spark, large_dir)
    query_vectors = vectors.where("vec_id % 20 = 0")
    assert measure_recall(build_index(vectors), query_vectors) >= 0.9
    assert (
        queries.nearest_neighbours(spark, large_dir).count()
        == 20 * query_vectors.count()
    )
