"""Queries that run each corpus operator on its full input table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.chat import rotate_perspectives
from tillcast.llm.decontamination import find_contamination
from tillcast.llm.language import fit_language, identify_language
from tillcast.llm.licenses import scan_licenses
from tillcast.llm.near_duplicates import SimilarityRule, find_near_duplicate_groups
from tillcast.llm.neighbours import build_index, search
from tillcast.llm.piece_vocabulary import load_vocabulary
from tillcast.llm.pieces import encode_pieces
from tillcast.llm.quality import QualityModel, fit_quality, score_quality
from tillcast.llm.repeats import remove_repeats
from tillcast.llm.tables import BENCHMARK, CONVERSATIONS, DOCUMENTS, EMBEDDINGS, LABELS
from tillcast.llm.toxicity import fit_toxicity, score_toxicity

TOXICITY_THRESHOLD = 0.5

# Below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3


def _held_out(n_folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the held-out fold, whose labels are excluded from training."""
    checksum = F.crc32(F.col("doc_id").cast("string"))
    return (checksum % n_folds == fold).alias("held_out")


def _training_labels(df: DataFrame, label_column: str, held_out: Column) -> DataFrame:
    return df.filter(~held_out).select("doc_id", F.col(label_column).alias("label"))


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", _held_out(), "score", predicted, *extra_columns)


def toxic_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, training on 80% of the labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = fit_toxicity(
        docs, _training_labels(LABELS.load(spark, data_dir), "toxic", _held_out())
    )
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "toxic_share", "spans"
    )


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT 'item' AS kind, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
    UNION ALL SELECT 'doc', doc_id, text FROM documents
), words AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS w FROM texts
), shingles AS (
    SELECT DISTINCT kind, id,
        unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
    FROM words
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n_item_shingles
    FROM shingles WHERE kind = 'item'
)
SELECT id AS doc_id, item_id, count(*) AS n_shared, n_item_shingles,
    count(*) / n_item_shingles AS containment
FROM shingles JOIN items USING (shingle)
WHERE kind = 'doc'
GROUP BY id, item_id, n_item_shingles
HAVING 2 * count(*) >= n_item_shingles
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain at least half of a benchmark item's five-word shingles."""
    return find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents."""
    docs = DOCUMENTS.load(spark, data_dir)
    held_out = _held_out(n_folds=4, fold=2)
    model = fit_language(docs, _training_labels(docs, "lang", held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "shares"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences, with the location and coverage of each notice."""
    return scan_licenses(DOCUMENTS.load(spark, data_dir))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on 80% of the labels, with ``n_chars`` as a metadata feature."""
    labels = _training_labels(LABELS.load(spark, data_dir), "quality", _held_out())
    return fit_quality(DOCUMENTS.load(spark, data_dir), labels, metadata=["n_chars"])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality and whether it meets the threshold."""
    scored = score_quality(
        DOCUMENTS.load(spark, data_dir), quality_model(spark, data_dir)
    )
    return _select_predictions(scored, QUALITY_THRESHOLD)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every twentieth embedding."""
    vectors = EMBEDDINGS.load(spark, data_dir)
    return search(build_index(vectors, k=20), vectors.filter("vec_id % 20 = 0"), k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 0.8 Jaccard similarity of word bigrams."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), SimilarityRule(shingle_words=2)
    )
    return groups.drop("n_rows")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample each document's piece ids and check that they decode to the original text."""
    encoded = encode_pieces(
        DOCUMENTS.load(spark, data_dir), load_vocabulary(), verify=True
    )
    return encoded.withColumn("n_pieces", F.array_size("piece_ids"))


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, unnest(w) AS word, unnest(range(len(w))) AS place,
        unnest([md5(array_to_string(w[i:i + 49], ' ')) FOR i IN range(1, len(w) - 48)]) AS passage
    FROM texts
), starts AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM words
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, returning word counts and a digest of each remaining text."""
    deduplicated = remove_repeats(
        DOCUMENTS.load(spark, data_dir), window_words=50, single_spaced=True
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


CHAT_PERSPECTIVES_SQL = r"""
WITH turns AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') AS text FROM conversations
), perspectives AS (
    SELECT DISTINCT conv_id, role AS perspective FROM turns WHERE role <> 'system'
)
SELECT conv_id, perspective,
    string_agg(
        '<|im_start|>'
        || CASE role WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
            ELSE 'user name=' || coalesce(role, 'unknown') END
        || chr(10) || text || '<|im_end|>' || chr(10),
        '' ORDER BY turn NULLS LAST, role NULLS FIRST, text || '<|im_end|>'
    ) AS text
FROM turns JOIN perspectives USING (conv_id)
GROUP BY conv_id, perspective
"""


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with their turns' loss mask."""
    return rotate_perspectives(CONVERSATIONS.load(spark, data_dir))
