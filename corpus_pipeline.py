"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage consumes the full output of the previous one. Every stage except the last preserves its
input columns, including extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillcast.llm.decontamination import drop_contaminated
from tillcast.llm.near_duplicates import drop_near_duplicates
from tillcast.llm.piece_vocabulary import load_vocabulary
from tillcast.llm.pieces import encode_pieces
from tillcast.llm.quality import drop_low_quality
from tillcast.llm.queries import QUALITY_THRESHOLD, quality_model
from tillcast.llm.repeats import drop_repeats
from tillcast.llm.tables import BENCHMARK, DOCUMENTS
from tillcast.sources.storage import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored independently, and null text is treated as an empty string.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (Jaccard >= 0.8 on five-word shingles).

    Identical rows are deduplicated. Rows with no words or a null id are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a lower id, and update ``n_chars``.

    A document is dropped if all its words are removed. Documents with nothing to remove, including
    those with null, empty or short text or a null id, pass through unchanged.
    """
    return drop_repeats(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, sampled ``piece_ids`` and ``lossless``.

    ``lossless`` indicates whether the pieces decode back to the original text. ``piece_ids`` is
    null for null text and empty for empty text.
    """
    return encode_pieces(docs, load_vocabulary(), verify=True)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
