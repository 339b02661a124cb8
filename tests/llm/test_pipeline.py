"""End-to-end pipeline tests on a synthetic corpus containing each type of data quality issue."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.texts import (
    documents,
    apply_random_edits,
    labels,
    create_edge_case_documents,
    generate_sentences,
)
from tillcast.llm.piece_vocabulary import load_vocabulary
from tillcast.llm.pieces import decode_pieces
from tillcast.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tillcast.sources.storage import materialize

RNG = random.Random(17)
CLEAN_TEXTS = [generate_sentences(RNG, 30) for _ in range(60)]
LOW_QUALITY_TEXTS = [
    generate_sentences(RNG, 30).upper().replace(" ", "!! ") for _ in range(30)
]
PASSAGE, ITEM, FIRST, SECOND = (
    generate_sentences(RNG, count) for count in (9, 3, 30, 30)
)
DIRTY_TEXTS = [
    CLEAN_TEXTS[0],
    apply_random_edits(RNG, CLEAN_TEXTS[1], 2),
    f"{FIRST}\n{PASSAGE}",
    f"{SECOND}\n{PASSAGE}",
    f"{generate_sentences(RNG, 30)} {ITEM}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels_df = labels(spark, [1] * len(CLEAN_TEXTS) + [0] * len(LOW_QUALITY_TEXTS))
    for table, df in (
        (DOCUMENTS, documents(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + DIRTY_TEXTS)),
        (LABELS, labels_df.selectExpr("doc_id", "label AS quality", "0 AS toxic")),
        (BENCHMARK, documents(spark, [ITEM]).selectExpr("doc_id AS item_id", "text")),
    ):
        df.write.parquet(table.path_in(data_dir))
    return data_dir


def test_pipeline_removes_dirty_text_and_encodes_the_rest_losslessly(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    assert encoded_df.filter("NOT lossless").isEmpty()
    decoded_df = decode_pieces(encoded_df, load_vocabulary())
    assert sorted(decoded_df.collect()) == [
        *enumerate(CLEAN_TEXTS),
        (92, DIRTY_TEXTS[2]),
        (93, SECOND),
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs = materialize(create_edge_case_documents(spark), "odd")
    result_df = materialize(stage(spark, docs, corpus_dir), name)
    if stage is corpus_pipeline.encode:
        assert result_df.filter("lossless").count() == docs.count()
    else:
        input_rows = set(docs.collect())
        output_rows = set(result_df.collect())
        assert result_df.schema == docs.schema
        assert (
            output_rows <= input_rows
            if stage is corpus_pipeline.filter_quality
            else output_rows == input_rows
        )
    empty_result_df = stage(spark, materialize(docs.limit(0), "empty"), corpus_dir)
    assert empty_result_df.columns == result_df.columns and empty_result_df.isEmpty()
