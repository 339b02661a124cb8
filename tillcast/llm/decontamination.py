"""Detect benchmark items in documents using size-partitioned MinHash containment search.

MinHash measures Jaccard similarity, which is near zero between a short item and a long document.
As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and each
partition's bounds convert the containment threshold into a Jaccard threshold that determines its
signature length. Documents are queried in overlapping windows sized for the partition. Items that
share a MinHash value with a window are verified by exact shingle containment in the full document.

The benchmark is indexed in blocks of bounded size, and the corpus is scanned without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.limits import Limit
from tillcast.llm.arrays import (
    InvertedIndex,
    counts_to_offsets,
    distinct,
    offsets_to_row_indices,
    ranges,
)
from tillcast.llm.frames import (
    Columns,
    broadcast_if_small,
    map_batches,
    named,
    chunk_batches,
    as_string,
)
from tillcast.llm.words import (
    fold,
    compute_minhash_signatures,
    permute_hashes,
    hash_shingles,
    tokenize,
    build_ngrams,
)
from tillcast.parallel import spread
from tillcast.sources.storage import materialize

# Bytes of benchmark text per index block. Each block requires one scan of the corpus.
INDEX_TEXT_BYTES = Limit("spark.tillcast.llm.indexTextBytes", 8 << 20)

MIN_STRIDE = 16


@dataclass(frozen=True)
class ContainmentRule:
    """Flags documents that contain at least ``percent`` percent of an item's distinct shingles.

    If those shingles occur in a single passage no longer than the item, the false negative rate
    is at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 50
    miss_rate: float = 1e-4

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError("percent must be in 1..100, and shingles at least 1 wide")

    def n_samples(self, min_item_size: int, window_size: int) -> int:
        """Return the signature length needed for the worst-case item-window Jaccard similarity."""
        min_shared = math.ceil(min_item_size * self.percent / 100)
        jaccard = min_shared / (window_size + min_item_size - min_shared)
        return math.ceil(math.log(self.miss_rate) / math.log1p(-jaccard))


def _sample_keys(signatures: np.ndarray) -> np.ndarray:
    """Build flat index keys by tagging each MinHash value with its permutation index."""
    return (
        signatures + (np.arange(signatures.shape[1], dtype=np.uint64) << 32)
    ).ravel()


class _IndexPartition:
    """MinHash index of the items that span at most ``stride`` shingles."""

    def __init__(
        self, items: np.ndarray, texts: pa.Array, stride: int, rule: ContainmentRule
    ):
        shingles, offsets = hash_shingles(tokenize(texts, fold), rule.shingle_words)
        self.items, self.stride = items, stride
        self.n_samples = rule.n_samples(int(np.diff(offsets).min()), 2 * stride)
        self.samples = InvertedIndex(
            _sample_keys(compute_minhash_signatures(shingles, offsets, self.n_samples))
        )

    def candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return document and item indices where a window shares a MinHash value with the item.

        Each window covers two consecutive strides.
        """
        n_strides = -(-np.diff(offsets) // self.stride)
        doc_idx = offsets_to_row_indices(counts_to_offsets(n_strides))
        positions = (
            offsets[doc_idx]
            + self.stride * ranges(0, n_strides)
            + np.arange(self.stride)[:, None]
        )
        stride_shingles = shingles[np.minimum(positions, offsets[doc_idx + 1] - 1)]
        signatures = np.stack(
            [
                hashes.min(axis=0)
                for hashes in permute_hashes(stride_shingles, self.n_samples)
            ],
            1,
        )
        next_idx = np.arange(len(doc_idx)) + (doc_idx == np.append(doc_idx[1:], -1))
        query_idx, entry_idx = self.samples.find(
            _sample_keys(np.minimum(signatures, signatures[next_idx]))
        )
        return (
            doc_idx[query_idx // self.n_samples],
            self.items[entry_idx // self.n_samples],
        )


class _BenchmarkIndex:
    def __init__(self, item_ids: pa.Array, texts: pa.Array, rule: ContainmentRule):
        words = tokenize(texts, fold)
        shingles, offsets = hash_shingles(words, rule.shingle_words)
        self.rule = rule
        self.item_ids = item_ids
        self.sizes = np.diff(offsets)
        self.shingles = InvertedIndex(shingles)
        self.item_of_shingle = offsets_to_row_indices(offsets)

        span_lengths = np.maximum(words.counts - rule.shingle_words + 1, MIN_STRIDE)
        strides = np.where(
            self.sizes > 0, 2 ** np.ceil(np.log2(span_lengths)).astype(np.int64), 0
        )
        items_by_stride = {
            stride: np.flatnonzero(strides == stride) for stride in set(strides) - {0}
        }
        self.partitions = [
            _IndexPartition(i, texts.take(i), s, rule)
            for s, i in items_by_stride.items()
        ]

    def _leaks(self, docs: pa.RecordBatch) -> Columns:
        words = tokenize(docs["text"], fold)
        ngrams = build_ngrams(words, self.rule.shingle_words)
        shingles = ngrams.hashes(words.hashes())
        n_items = len(self.sizes)
        partition_hits = (
            partition.candidates(shingles, ngrams.bounds)
            for partition in self.partitions
        )
        candidate_keys = distinct(
            np.concatenate(
                [doc_idx * n_items + item_idx for doc_idx, item_idx in partition_hits]
            )
        )

        candidate_docs = distinct(candidate_keys // n_items)
        doc_shingles, offsets = hash_shingles(
            tokenize(docs["text"].take(candidate_docs), fold), self.rule.shingle_words
        )
        query_idx, entry_idx = self.shingles.find(doc_shingles)
        match_keys = np.sort(
            candidate_docs[offsets_to_row_indices(offsets)[query_idx]] * n_items
            + self.item_of_shingle[entry_idx]
        )
        n_shared = np.searchsorted(
            match_keys, candidate_keys, "right"
        ) - np.searchsorted(match_keys, candidate_keys)
        is_contaminated = (
            100 * n_shared >= self.rule.percent * self.sizes[candidate_keys % n_items]
        )
        (doc_idx, item_idx), n_shared = (
            np.divmod(candidate_keys[is_contaminated], n_items),
            n_shared[is_contaminated],
        )
        item_sizes = self.sizes[item_idx]
        return (
            docs["doc_id"].take(doc_idx),
            self.item_ids.take(item_idx),
            n_shared,
            item_sizes,
            n_shared / item_sizes,
        )

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (self._leaks(docs) for docs in chunk_batches(batches) if self.partitions)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return one row for each pair of a document row and a benchmark item it contains.

    The output columns are ``doc_id, item_id, n_shared, n_item_shingles, containment``.

    Words are case-insensitive runs of letters and digits. Documents and items whose text is null
    or shorter than one shingle never match. Benchmark rows are deduplicated, while duplicate
    document rows are each reported. Null IDs are preserved.
    """
    texts_df = spread(docs.select(as_string().alias("text"), "doc_id"))
    items_df = benchmark.select("item_id", as_string().alias("text")).distinct()
    n_bytes = benchmark.agg(F.sum(F.octet_length(as_string()))).first()[0] or 1
    n_blocks = math.ceil(n_bytes / INDEX_TEXT_BYTES.of(docs.sparkSession))
    schema = (
        f"doc_id {texts_df.dtypes[1][1]}, item_id {items_df.dtypes[0][1]}, "
        "n_shared bigint, n_item_shingles bigint, containment double"
    )

    def search_block(block_id: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        block_items = items_df.filter(in_block & (F.col("text") != "")).toArrow()
        index = _BenchmarkIndex(
            *(column.combine_chunks() for column in block_items), rule
        )
        return materialize(map_batches(texts_df, index.search, schema), "leaks")

    return reduce(lambda acc, df: acc.union(df), map(search_block, range(n_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns.

    The join key is a hash of the text, so null and duplicate IDs do not affect the result.
    """
    text_hash = F.xxhash64(as_string())
    matches_df = find_contamination(
        docs.select(text_hash.alias("doc_id"), "text"), benchmark, rule
    )
    contaminated_df = broadcast_if_small(
        materialize(matches_df.select("doc_id").distinct(), "leaked")
    )
    clean_df = docs.join(
        contaminated_df, text_hash == contaminated_df["doc_id"], "left_anti"
    )
    return clean_df.select(*map(named, docs.columns))
