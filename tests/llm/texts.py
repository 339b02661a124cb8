"""Synthetic texts and DataFrames for the corpus tests, including deliberate edge cases."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.storage import create_small_dataframe

WORD_PATTERN = re.compile("[^\x20\x09-\x0d]+")

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score Score_ kept cuts copy others intervals spans node group label draw n_bytes payload "
    "n_words kept_text matches piece_ids lang_pred c0 a.b"
).split()


def generate_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def generate_sentences(rng: random.Random, n_sentences: int) -> str:
    return " ".join(
        generate_words(rng, rng.randint(6, 14)).capitalize() + "."
        for _ in range(n_sentences)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_words(rng, 1)
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "?! 123 ...",
    "  Zwei  Wörter\n",
    "nul\x00 byte, no\xa0break, ▁ sign, ﬁ, é, é, İ, 梦里 and \U0001f600\U0010ffff",
    "x" * 3000,
    "again " * 400,
    generate_words(random.Random(0), 120_000),
]


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in rows
    ]
    return create_small_dataframe(
        spark, records, "doc_id bigint, text string, n_chars bigint"
    )


def labels(spark: SparkSession, values: list, label_type: str = "int") -> DataFrame:
    records = [
        {"doc_id": doc_id, "label": value} for doc_id, value in enumerate(values)
    ]
    return create_small_dataframe(spark, records, f"doc_id bigint, label {label_type}")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` as documents, using the list index as ``doc_id``.

    Also includes a duplicate of row 5, an all-null row and ``CONFLICTING_COLUMNS``.
    """
    docs = documents(spark, EDGE_CASE_TEXTS).union(
        documents(spark, {5: EDGE_CASE_TEXTS[5]})
    )
    return with_conflicting_columns(docs.union(spark.sql("SELECT NULL, NULL, NULL")))


def collect_by_id(rows: DataFrame) -> dict:
    """Collect an operator's output for :func:`create_edge_case_documents`, keyed by ``doc_id``.

    Asserts that the operator preserved the input row count.
    """
    rows = rows.collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    return {row.doc_id: row for row in rows}
