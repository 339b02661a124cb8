"""Tests for tokenization, hashing, record packing, training samples and connected components."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.conftest import limited
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    labels,
    generate_words,
)
from tillcast.llm import packing
from tillcast.llm.arrays import mix64
from tillcast.llm.components import MAX_EDGES_PER_TASK, connected_components
from tillcast.llm.fitting import SampleLimits, collect_labelled_sample
from tillcast.llm.frames import map_batches
from tillcast.llm.packing import DIRECT_BUCKETS, BucketPartitioner, pack, unpack_field
from tillcast.llm.words import fold, tokenize, build_ngrams
from tillcast.sources.storage import create_small_dataframe


def decode_words(words):
    return [
        bytes(words.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]


def test_tokenize_splits_on_whitespace_and_hashes_full_words():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a\x00 abcdefgh abcdefghi abcdefghj 12345678abcdefgh abcdefgh12345678",
    ]
    words = tokenize(pa.array(["left out", *texts])[1:])
    expected = [WORD_PATTERN.findall(text or "") for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert decode_words(words) == sum(expected, [])
    pairs = set(zip(decode_words(words), words.hashes().tolist()))
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


def test_fold_normalizes_case_and_punctuation_and_preserves_offsets():
    text = "«ÉTÉ»—Ωmega’s\xa0X-2 梦。里"
    words = tokenize(pa.array(["ünrelated", text]), fold)
    assert decode_words(words)[1:] == ["été", "ωmega", "s", "x", "2", "梦", "里"]
    spans = zip(*words.character_spans(np.array([1, 2, 7]), np.array([1, 5, 7])))
    assert [text[start:end] for start, end in spans] == ["ÉTÉ", "Ωmega’s\xa0X-2", "里"]


def test_ngram_hashes_match_iff_words_match():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(200)]
    words = tokenize(pa.array(texts))
    expected = [text[i : i + 15] for text in texts for i in range(0, len(text) - 14, 2)]
    for stream in (0, 1):
        hashes = build_ngrams(words, 8).hashes(words.hashes(), stream).tolist()
        assert len(set(zip(expected, hashes, strict=True))) == len(set(hashes)) == 256


def test_pack_round_trips_any_value_range():
    columns = [[-(2**63), 2**63 - 1, 0], [7, 7, 7], [-300, 0, 70_000]]
    names = ["bucket", "n_records", "x_least", "x"]
    batches = [
        pa.record_batch(pack(np.array([9, 2, 9]), np.array(x)), names) for x in columns
    ]
    expected = [
        value for first, second, third in columns for value in (second, first, third)
    ]
    assert unpack_field(pa.concat_batches(batches), "x").tolist() == expected


def test_partitioner_keeps_rows_densely_packed_with_many_buckets(spark, monkeypatch):
    monkeypatch.setattr(packing, "OWN_TASKS", 1)
    monkeypatch.setattr(packing, "most_shuffle_tasks", lambda _: 40)
    with limited(spark, {DIRECT_BUCKETS: 100}):
        partitioner = BucketPartitioner.to(spark, 1000, "x")

    def pack_batches(batches):
        for start in (n for batch in batches for n in batch["id"].to_pylist()):
            values = np.arange(start, start + 500)
            yield partitioner.pack(mix64(values), values)

    packed_df = map_batches(
        spark.range(0, 50_000, 500), pack_batches, partitioner.schema
    )
    rows = pa.concat_batches(partitioner.deliver(packed_df).toArrow().to_batches())
    values = unpack_field(rows, "x")
    assert sorted(values) == list(range(50_000))
    assert (np.repeat(rows["bucket"], rows["n_records"]) == mix64(values) % 1000).all()
    # Shuffling these records directly to their buckets would take about 39,000 rows.
    assert packed_df.count() + len(rows) < 6000


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    texts = [generate_words(rng, 20) for _ in range(100)] + ["long " * 1000]
    docs = documents(spark, texts)
    labels_df = labels(spark, [None] * 10 + [1] * 91)
    sample = collect_labelled_sample(
        docs, labels_df, SampleLimits(rows=60, text_bytes=4000)
    )
    assert 3800 < sum(map(len, sample["text"].to_pylist())) <= 4000
    assert set(sample["text"].to_pylist()) <= set(texts[10:100])
    small_sample = collect_labelled_sample(
        docs.repartition(7), labels_df, SampleLimits(rows=5, text_bytes=4000)
    )
    assert 4 <= len(small_sample) <= 5 and small_sample == sample[: len(small_sample)]


def test_balanced_sample_includes_minority_class(spark):
    docs = documents(spark, ["text"] * 2000)
    labels_df = labels(spark, [1] * 3 + [0] * 1997)
    sample = collect_labelled_sample(
        docs, labels_df, SampleLimits(rows=20, text_bytes=4000), balanced=True
    )
    assert sorted(sample["label"].to_pylist()) == [0] * 17 + [1] * 3


@pytest.mark.parametrize("task_links", [10_000, 60])
def test_connected_components_of_chain_star_and_pairs(spark, task_links):
    nodes = random.Random(3).sample(range(-(10**6), 10**6), 700)
    chain = nodes[:300]
    star = nodes[300:600]
    paired = nodes[600:]
    pairs = list(zip(paired[::2], paired[1::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
    ]
    edges_df = create_small_dataframe(
        spark, [dict(zip("ab", edge)) for edge in edges], "a bigint, b bigint"
    )
    with limited(spark, {MAX_EDGES_PER_TASK: task_links}):
        actual = connected_components(edges_df).collect()
    assert sorted(actual) == sorted(
        (n, min(g)) for g in (chain, star, *pairs) for n in g
    )
