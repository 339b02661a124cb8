"""Near-duplicate detection using MinHash LSH, odd sketches and exact Jaccard verification.

1. A single pass computes each document's shingle set digest, band keys and odd sketch
   (Mitzenmacher, Pagh and Pham, 2014), which is a parity bitmap of its MinHash samples.
2. Documents with identical shingle sets are represented by the one with the smallest id.
3. Representatives that share a band are candidates. The population count of the XOR of their
   sketches estimates their similarity, and those that may reach the threshold form clusters.
4. The texts in those clusters are fetched from the corpus and verified on their full shingle sets.

Buckets or clusters with many dissimilar texts are split by the texts' rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillcast.limits import Limit
from tillcast.llm.arrays import (
    binary_column,
    unpack_binary_column,
    counts_to_offsets,
    list_column,
    mix64,
    ranges,
    reduce_rows,
)
from tillcast.llm.frames import (
    Columns,
    with_computed_columns,
    broadcast_if_small,
    named,
    picked,
    as_string,
    unique_column_name,
)
from tillcast.llm.linking import find_match_components
from tillcast.llm.rare_shingles import group_by_rare_shingles
from tillcast.llm.words import (
    lower_ascii,
    compute_minhash_signatures,
    hash_shingles,
    tokenize,
)
from tillcast.parallel import most_shuffle_tasks, spread
from tillcast.sources.storage import materialize

# Number of sketches or texts per block when splitting a large bucket or cluster.
SKETCHES_PER_BLOCK = Limit("spark.tillcast.llm.blockSketches", 1024)
TEXTS_PER_BLOCK = Limit("spark.tillcast.llm.blockTexts", 128)

# Shingles per unit of block weight, so that long texts fill a block sooner.
SHINGLES_PER_TEXT = 4096

# A candidate is pruned only if its estimate is this many standard errors below the threshold.
SKETCH_MARGIN = 5


@dataclass(frozen=True)
class SimilarityRule:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    The number of bands (38 by default) keeps the probability that a pair exactly at the threshold
    shares no band below ``miss_rate``. With the defaults, a pair at 0.85 is missed with a
    probability of 1 in 60 million.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    sketch_words: int = 8
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or min(self.shingle_words, self.band_rows) < 1:
            raise ValueError(
                "percent must be in 1..100, and shingles and bands at least 1 wide"
            )

    @property
    def n_bands(self) -> int:
        band_miss_rate = max(1 - (self.percent / 100) ** self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate) / math.log(band_miss_rate))

    @property
    def n_samples(self) -> int:
        return self.n_bands * self.band_rows

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return hash_shingles(
            tokenize(texts, lower_ascii), self.shingle_words, short_as_one=True
        )

    def shingles(self, texts: pa.Array) -> Columns:
        """Return each text's shingle set as a list of hashes."""
        shingles, offsets = self._sets(texts)
        return [list_column(offsets, shingles.view(np.int64))]

    def signatures(self, texts: pa.Array) -> Columns:
        """Return each text's shingle count, 128-bit set digest, band keys and odd sketch."""
        shingles, offsets = self._sets(texts)
        digests = np.stack(
            [reduce_rows(np.add, h, offsets) for h in (shingles, mix64(shingles))], 1
        )
        samples = compute_minhash_signatures(shingles, offsets, self.n_samples)
        samples = mix64(samples + (np.arange(self.n_samples) << 32))
        bands = samples.reshape(-1, self.band_rows).sum(axis=1).view(np.int64)

        rows = np.arange(len(texts) + 1)
        n_bits = 64 * self.sketch_words
        bits = (samples % n_bits).view(np.int64) + rows[:-1, None] * n_bits
        parities = np.bincount(bits.ravel(), minlength=len(texts) * n_bits) & 1
        return (
            np.diff(offsets),
            binary_column(rows * 16, digests),
            list_column(rows * self.n_bands, bands),
            binary_column(rows * n_bits // 8, np.packbits(parities)),
        )

    def estimate(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distances between sketches."""
        n_bits = 64 * self.sketch_words
        agreement = np.maximum(1 - 2 * hamming_distances / n_bits, 1e-12)
        return np.maximum(1 + n_bits / (4 * self.n_samples) * np.log(agreement), 0)

    def by_sketch(self, sketches: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        bitmaps = (
            unpack_binary_column(sketches)[0].view(np.uint64).reshape(len(sketches), -1)
        )
        threshold = self.percent / 100
        # MinHash sampling variance, plus the variance from differing samples colliding in one bit.
        load = 8 * self.n_samples * (1 - threshold) / (64 * self.sketch_words)
        variance = threshold * (1 - threshold) / self.n_samples
        variance += (
            4 * self.sketch_words * (math.expm1(load) - load) / self.n_samples**2
        )
        min_similarity = threshold - SKETCH_MARGIN * math.sqrt(variance)

        def matches(i: int, candidates: np.ndarray) -> np.ndarray:
            hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1
            )
            return self.estimate(hamming_distances) >= min_similarity

        return matches

    def by_full_set(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        shingles, offsets = self._sets(texts)
        vocabulary, codes = np.unique(shingles, return_inverse=True)
        sizes = np.diff(offsets)

        def matches(i: int, candidates: np.ndarray) -> np.ndarray:
            in_probe = np.zeros(len(vocabulary), np.int64)
            in_probe[codes[offsets[i] : offsets[i + 1]]] = 1
            hits = in_probe[codes[ranges(offsets[candidates], sizes[candidates])]]
            intersection = reduce_rows(
                np.add, hits, counts_to_offsets(sizes[candidates])
            )
            union = sizes[i] + sizes[candidates] - intersection
            return (intersection > 0) & (100 * intersection >= self.percent * union)

        return matches


def _deduplicate_rows(df: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Deduplicate ``df``, shuffling only the rows whose node is in ``duplicate_ids``."""
    duplicates = df.join(duplicate_ids, "node", "left_semi")
    return df.join(duplicate_ids, "node", "left_anti").union(duplicates.distinct())


def _regroup_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityRule, nodes: DataFrame
) -> DataFrame:
    """Group ``nodes`` by the rarest shingles in their ``texts``."""
    texts = picked(texts, nodes).withColumn("set_id", F.xxhash64("node", "payload"))
    texts = texts.repartition(most_shuffle_tasks(texts.sparkSession), "set_id")
    added_schema = "shingles array<bigint>"
    keep_cols = ["set_id", "node"]
    shingle_sets = with_computed_columns(
        texts, [as_string("payload")], similarity.shingles, added_schema, keep_cols
    )
    return group_by_rare_shingles(shingle_sets, similarity.percent)


def _find_duplicate_components(
    docs: DataFrame,
    signatures: DataFrame,
    duplicate_ids: DataFrame,
    similarity: SimilarityRule,
) -> DataFrame:
    """Return the connected components of the representative documents in ``signatures``.

    ``duplicate_ids`` lists nodes with multiple rows, which are deduplicated so that copies cannot
    fill a block.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text").alias("payload"))
    if not duplicate_ids.isEmpty():
        duplicate_ids = broadcast_if_small(duplicate_ids)
        texts = _deduplicate_rows(texts, duplicate_ids)
        signatures = _deduplicate_rows(signatures, duplicate_ids)

    banded = signatures.selectExpr("explode(bands) AS group", "node", "1 AS weight")
    shared_bands = banded.groupBy("group").count().filter("count > 1").select("group")
    shared_bands = broadcast_if_small(materialize(shared_bands, "shared-bands"))
    buckets = materialize(
        banded.join(shared_bands, "group", "left_semi").distinct(), "buckets"
    )
    sketches = signatures.selectExpr("node", "sketch AS payload")
    regroup = partial(_regroup_by_rare_shingles, texts, similarity)
    block_weight = SKETCHES_PER_BLOCK.of(spark)
    clusters = find_match_components(
        buckets, sketches, similarity.by_sketch, block_weight, regroup
    )

    members = clusters.join(signatures, "node").groupBy(
        F.col("component").alias("group"), "node"
    )
    members = members.agg(
        F.ceil(F.max("n_shingles") / SHINGLES_PER_TEXT).alias("weight")
    )
    members = materialize(members, "clusters")
    texts = picked(texts, members.select("node"))
    regroup = partial(_regroup_by_rare_shingles, texts, similarity)
    block_weight = TEXTS_PER_BLOCK.of(spark)
    return find_match_components(
        members, texts, similarity.by_full_set, block_weight, regroup
    )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id``, ``kept`` and ``n_rows`` for each ``doc_id``.

    Text is split on whitespace and ASCII letters are lowercased. A text shorter than one shingle
    counts as a single shingle; null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is marked
    ``kept``. Rows with a null id are excluded. Rows that share an id count as one document; if
    their texts differ, it gets the largest shingle count and the smallest component id among them.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), as_string().alias("text"))
    docs = docs.filter("doc_id IS NOT NULL")
    added_schema = (
        "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
    )
    signatures = with_computed_columns(
        spread(docs), [as_string()], similarity.signatures, added_schema, ["doc_id"]
    )
    signatures = materialize(signatures, "signatures")
    duplicate_ids = (
        signatures.groupBy(F.col("doc_id").alias("node")).count().filter("count > 1")
    )
    duplicate_ids = materialize(duplicate_ids.select("node"), "repeated-ids")

    by_digest = signatures.filter("n_shingles > 0").groupBy("digest")
    duplicate_sets = by_digest.agg(
        F.min("doc_id").alias("node"), F.count("*").alias("n")
    ).filter("n > 1")
    duplicate_sets = broadcast_if_small(
        materialize(duplicate_sets.drop("n"), "copied-sets")
    )
    signatures = signatures.join(duplicate_sets, "digest", "left").withColumn(
        "node", F.coalesce("node", "doc_id")
    )
    representatives = signatures.filter("n_shingles > 0 AND node = doc_id")
    components = _find_duplicate_components(
        docs, representatives, duplicate_ids, similarity
    )

    labelled = signatures.join(components, "node", "left")
    component = F.min(F.coalesce("component", "node"))
    return labelled.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        F.count("*").alias("n_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row, with all columns, for each group's smallest id. Null-id rows are retained."""
    groups = find_near_duplicate_groups(docs, similarity).filter(
        "NOT kept OR n_rows > 1"
    )
    duplicates = broadcast_if_small(
        materialize(groups.select("doc_id", "kept"), "surplus")
    )
    deduplicated = docs.join(duplicates, "doc_id", "left_anti")
    duplicate_ids = duplicates.filter("kept")
    if not duplicate_ids.isEmpty():
        row_number_col = unique_column_name(docs, "copy")
        ranked = docs.join(duplicate_ids, "doc_id", "left_semi").withColumn(
            row_number_col,
            F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("text"))),
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
        )
    return deduplicated.select(*map(named, docs.columns))
