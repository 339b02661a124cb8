"""Deduplicate passages across documents, keeping them in the document with the smallest id.

Each sliding window of a fixed number of words gets two Rabin-Karp hashes. One selects its bucket,
and the other is shuffled there with the window's position, packed many windows per row. Within a
bucket, windows are grouped by hash, and those outside the first document are repeats. A second
shuffle groups the repeats by document, where they are merged into maximal intervals.

The bucket count scales with the corpus to keep bucket size constant, so the per-window collision
probability stays near 1e-13 at any scale. To limit skew, a window shared by many documents is
resolved map-side for all but one document per chunk. Each bucket also flushes repeats from its
buffer as batches stream in.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.batches import group_batches_by_key
from tillcast.limits import Limit
from tillcast.llm.arrays import (
    binary_column,
    counts_to_offsets,
    unpack_list_column,
    mix64,
    offsets_to_row_indices,
    ranges,
    reduce_rows,
    find_run_offsets,
    struct_list_column,
)
from tillcast.llm.frames import (
    Columns,
    with_computed_columns,
    broadcast_if_small,
    map_batches,
    named,
    chunk_batches,
    as_string,
    unique_column_name,
)
from tillcast.llm.packing import BucketPartitioner, unpack_field
from tillcast.llm.words import SPACE_BYTE, tokenize, build_ngrams
from tillcast.parallel import core_count, spread
from tillcast.sources.storage import materialize

# Target bytes of input text per bucket.
BUCKET_TEXT_BYTES = Limit("spark.tillcast.llm.bucketTextBytes", 8 << 20)

HASHED_PORTION_BYTES = 2 << 20
LEAST_SETTLED_WINDOWS = 2 << 20

# Sentinel hash for a window already known to be a repeat. Real hashes are odd, so it cannot collide.
SETTLED = 0

FIELDS = ("hash", "doc_id", "start")
INTERVALS = "array<struct<start: bigint, end: bigint>>"


def _flag_repeats(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Flag windows marked ``SETTLED`` or whose hash also occurs in the input with a smaller doc id."""
    order = np.argsort(hashes)
    counts = np.diff(find_run_offsets(hashes[order]))
    shared = order[np.repeat(counts > 1, counts)]
    counts = counts[counts > 1]
    min_doc_ids = reduce_rows(np.minimum, doc_ids[shared], counts_to_offsets(counts))
    is_repeat = hashes == SETTLED
    is_repeat[shared[doc_ids[shared] > np.repeat(min_doc_ids, counts)]] = True
    return is_repeat


def _hash_windows(
    batches: Iterator[pa.RecordBatch], width: int, route: BucketPartitioner
) -> Iterator[Columns]:
    for batch in chunk_batches(batches, HASHED_PORTION_BYTES):
        words = tokenize(batch["text"])
        ngrams = build_ngrams(words, width)
        word_hashes = words.hashes()
        if not len(ngrams.first):
            continue
        counts = np.diff(ngrams.bounds)
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        hashes = ngrams.hashes(word_hashes).view(np.int64) | 1
        bucket_keys = ngrams.hashes(word_hashes, stream=1)
        is_repeat = _flag_repeats(hashes, doc_ids)
        hashes[is_repeat], bucket_keys[is_repeat] = SETTLED, mix64(doc_ids[is_repeat])
        yield route.pack(bucket_keys, hashes, doc_ids, ranges(0, counts))


def _resolve_repeats(
    records: list[np.ndarray], route: BucketPartitioner
) -> tuple[Columns, np.ndarray]:
    """Split the records into repeats, packed into buckets by document, and unresolved records."""
    hashes, doc_ids, starts = combined = np.hstack(records)
    is_repeat = _flag_repeats(hashes, doc_ids)
    packed = route.pack(
        mix64(doc_ids[is_repeat]), doc_ids[is_repeat], starts[is_repeat]
    )
    return packed, combined.compress(~is_repeat, axis=1)


def _find_repeats(
    batches: Iterator[pa.RecordBatch], route: BucketPartitioner
) -> Iterator[Columns]:
    for bucket in group_batches_by_key(batches, "bucket"):
        records = []
        remaining_capacity = LEAST_SETTLED_WINDOWS
        for batch in bucket:
            records.append(np.stack([unpack_field(batch, field) for field in FIELDS]))
            remaining_capacity -= records[-1].shape[1]
            if remaining_capacity < 0:
                repeats, unresolved = _resolve_repeats(records, route)
                records = [unresolved]
                remaining_capacity = LEAST_SETTLED_WINDOWS
                yield repeats
        yield _resolve_repeats(records, route)[0]


def _merge_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[Columns]:
    """Merge each document's overlapping or adjacent repeated windows into intervals."""
    for bucket in group_batches_by_key(batches, "bucket"):
        batch = pa.concat_batches(list(bucket))
        doc_ids = pa.array(unpack_field(batch, "doc_id")).dictionary_encode()
        positions = np.sort(
            doc_ids.indices.to_numpy().astype(np.int64) << 32
            | unpack_field(batch, "start")
        )
        first_windows = np.flatnonzero(np.diff(positions, prepend=-width - 1) > width)
        last_windows = np.append(first_windows[1:], len(positions)) - 1
        starts = positions & 0xFFFFFFFF
        doc_offsets = find_run_offsets(positions[first_windows] >> 32)
        intervals = struct_list_column(
            doc_offsets, start=starts[first_windows], end=starts[last_windows] + width
        )
        yield doc_ids.dictionary, intervals


def find_repeated_intervals(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Return ``doc_id`` and ``intervals`` for documents that repeat a window from a smaller id.

    Intervals are maximal, ascending, half-open ranges of zero-based word positions. Words are split
    on whitespace and compared without normalisation. A window that recurs only within one document,
    or in rows with the same id, does not count as a repeat. Rows with a null id are ignored.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    docs = docs.select(as_string().alias("text"), F.col("doc_id").cast("bigint"))
    docs = docs.filter("doc_id IS NOT NULL")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(core_count(spark), math.ceil(n_bytes / BUCKET_TEXT_BYTES.of(spark)))

    hash_partitioner = BucketPartitioner.to(spark, n_buckets, *FIELDS)
    hash_windows = partial(_hash_windows, width=window_words, route=hash_partitioner)
    hashed = hash_partitioner.deliver(
        map_batches(spread(docs), hash_windows, hash_partitioner.schema)
    )
    doc_partitioner = BucketPartitioner.to(spark, n_buckets, "doc_id", "start")
    find_repeats = partial(_find_repeats, route=doc_partitioner)
    repeats = doc_partitioner.deliver(
        map_batches(hashed, find_repeats, doc_partitioner.schema)
    )
    merge_windows = partial(_merge_windows, width=window_words)
    return map_batches(repeats, merge_windows, f"doc_id bigint, intervals {INTERVALS}")


def _remove_intervals(
    texts: pa.Array, intervals: pa.Array, single_spaced: bool
) -> Columns:
    words = tokenize(texts)
    spans, span_offsets = unpack_list_column(intervals)
    row_indices = offsets_to_row_indices(span_offsets)
    start, end = (
        np.minimum(spans.field(f).to_numpy(), words.counts[row_indices])
        for f in ("start", "end")
    )
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[ranges(words.bounds[row_indices] + start, end - start)] = False
    kept_indices = np.flatnonzero(keep_mask)
    kept_offsets = np.searchsorted(kept_indices, words.bounds)

    # Retain the whitespace after each kept word, except the last one in each text.
    data = words.data
    starts = words.starts[kept_indices]
    ends = words.ends[kept_indices]
    if single_spaced:
        data[ends] = SPACE_BYTE
    slice_ends = (
        ends + 1 if single_spaced else words.starts.take(kept_indices + 1, mode="clip")
    )
    last_words = kept_offsets[1:][np.diff(kept_offsets) > 0] - 1
    slice_ends[last_words] = ends[last_words]
    lengths = np.diff(
        np.stack([starts, slice_ends], axis=1).ravel(), prepend=0, append=len(data)
    )
    byte_mask = np.repeat(np.arange(len(lengths)) & 1 == 1, lengths)
    kept_texts = binary_column(
        counts_to_offsets(slice_ends - starts)[kept_offsets], data[byte_mask]
    ).view(pa.string())

    n_removed = words.counts - np.diff(kept_offsets)
    if not single_spaced:
        kept_texts = pc.if_else(n_removed > 0, kept_texts, texts.cast(pa.string()))
    return (
        words.counts,
        n_removed,
        struct_list_column(span_offsets, start=start, end=end),
        kept_texts,
    )


def remove_repeats(
    docs: DataFrame,
    window_words: int = 50,
    keep: Sequence[str] = ("doc_id",),
    single_spaced: bool = False,
) -> DataFrame:
    """Remove repeated passages from each text and report what was removed.

    Returns the ``keep`` columns, ``n_words``, ``n_removed``, the ``removed`` intervals and
    ``kept_text``. Repeats are detected on the original input, as in :func:`find_repeated_intervals`.
    Texts with nothing to remove, such as null, blank or short ones, are returned unchanged. Others
    retain the whitespace after each kept word but the last. With ``single_spaced``, every text is
    rebuilt by joining its kept words with single spaces. Rows that share an id have the same word
    positions removed.
    """
    intervals = materialize(find_repeated_intervals(docs, window_words), "intervals")
    intervals = broadcast_if_small(intervals, 32 * F.size("intervals"))
    intervals_column = unique_column_name(docs, "cuts")
    joined = spread(docs).join(
        intervals.withColumnRenamed("intervals", intervals_column), "doc_id", "left"
    )
    added_schema = (
        f"n_words bigint, n_removed bigint, removed {INTERVALS}, kept_text string"
    )
    remove = partial(_remove_intervals, single_spaced=single_spaced)
    return with_computed_columns(
        joined, [as_string(), named(intervals_column)], remove, added_schema, keep
    )


def drop_repeats(
    docs: DataFrame, window_words: int = 50, length_column: str | None = None
) -> DataFrame:
    """Remove repeated passages and drop fully duplicated rows, preserving all columns.

    Where a text changes, ``length_column`` is updated to its new character count.
    """
    passthrough = F.struct(*map(named, docs.drop("text").columns)).alias("others")
    deduplicated = remove_repeats(
        docs.select("doc_id", "text", passthrough), window_words, ["others"]
    )
    is_changed = F.col("n_removed") > 0
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("kept_text")
    }
    if length_column:
        original_length = columns[length_column]
        columns[length_column] = F.when(is_changed, F.length("kept_text")).otherwise(
            original_length
        )
    remaining = deduplicated.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    return remaining.select(*(column.alias(name) for name, column in columns.items()))
