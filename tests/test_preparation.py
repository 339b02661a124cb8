"""Test round trips and statistical properties of splits, shuffles and written datasets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparing import assert_same_rows
from tests.conftest import limited
from tests.made_up import N_CLASSES, read_rows
from tests.stopping import stopped_at
from tillcast import limits
from tillcast.columns import CATEGORY_COLUMNS, SPLIT_WEIGHTS
from tillcast.operators.shuffling import with_shard_positions
from tillcast.operators.splits import assign_splits
from tillcast.params import Params
from tillcast.plans import prepare
from tillcast.plans.dataset import open_dataset
from tillcast.queries import preparation
from tillcast.sources.tables import EXAMPLE_SHARDS, JOINED_FEATURES, MERCHANT_INDEX


def assert_matches_distribution(values, probabilities):
    counts, n = Counter(values), len(values)
    assert set(counts) <= set(probabilities)
    for value, p in probabilities.items():
        assert abs(counts[value] - n * p) <= 5 * math.sqrt(n * p * (1 - p))


def read_parquet_column(path, name):
    return pq.ParquetFile(urlparse(str(path)).path).read([name])[name].to_pylist()


def test_split_proportions_hold_across_subsets(spark, large_dir):
    pdf = (
        preparation.split_dataset(spark, large_dir)
        .toArrow()
        .to_pandas()
        .sort_values("idx")
    )
    assert (
        pdf.idx.is_unique and len(pdf) == JOINED_FEATURES.load(spark, large_dir).count()
    )
    midpoint = len(pdf) // 2
    label_groups = [group for _, group in pdf.groupby("label") if len(group) >= 1000]
    for subset in [pdf, pdf[:midpoint], pdf[midpoint:], *label_groups]:
        assert_matches_distribution(list(subset.split), SPLIT_WEIGHTS)


def test_split_assignment_depends_only_on_key_seed_and_weights(spark):
    ids_df = spark.range(4000).toDF("idx")
    splits = dict(assign_splits(ids_df).collect())
    subset_df = ids_df.where("idx > 99").repartition(5)
    assert dict(assign_splits(subset_df).collect()).items() < splits.items()
    assert dict(assign_splits(ids_df, seed=1).collect()) != splits
    weighted_df = assign_splits(ids_df, {"a": 1, "never": 0, "b": 3})
    assert_matches_distribution(
        [row.split for row in weighted_df.collect()], {"a": 0.25, "b": 0.75}
    )
    with pytest.raises(ValueError, match="negative"):
        assign_splits(ids_df, {"a": -1, "b": 2})


def test_each_epoch_is_an_independent_permutation(spark, tmp_path):
    n = 6000
    stored_df = prepare.write_split(
        spark.range(n).toDF("idx"), str(tmp_path), "train", 6, epochs=3
    )
    pdf = with_shard_positions(stored_df).toArrow().to_pandas()
    for _, epoch_pdf in pdf.groupby("epoch"):
        assert sorted(epoch_pdf.idx) == list(range(n))
        assert_matches_distribution(
            list(epoch_pdf.shard), dict.fromkeys(range(6), 1 / 6)
        )
    positions_pdf = pdf.pivot(
        index="idx", columns="epoch", values="position"
    ).reset_index()
    correlations = positions_pdf.rank().corr().to_numpy()
    assert all(
        abs(correlations[a, b]) < 5 / math.sqrt(n) for a in range(4) for b in range(a)
    )


def test_shard_positions_are_independent_of_input_order_and_file_size(
    spark, odd_dir, tmp_path
):
    expected_df = preparation.write_epoch_shards(spark, odd_dir)
    joined_df = JOINED_FEATURES.load(spark, odd_dir)
    with limited(spark, {limits.FILE_ROWS: 20}):
        stored_df = prepare.write_split(
            joined_df.repartition(3), str(tmp_path), "train", 6, epochs=3
        )
    assert_same_rows(
        with_shard_positions(stored_df).select(*expected_df.columns), expected_df
    )
    assert (
        stored_df.where("epoch = 2")
        .select(*joined_df.columns)
        .exceptAll(joined_df)
        .isEmpty()
    )
    assert len(stored_df.inputFiles()) == 3 * 6 * 2
    for path in stored_df.inputFiles():
        row_numbers = read_parquet_column(path, "row_no")
        assert row_numbers == list(range(len(row_numbers)))

    shuffled_df = preparation.shuffle_epoch(spark, odd_dir)
    first_epoch_df = expected_df.where("epoch = 0").select(
        "idx", "shard", F.col("position").alias("row_no")
    )
    assert_same_rows(shuffled_df.drop("file_no"), first_epoch_df)


def test_unshuffled_split_is_sorted_by_id_within_each_file(spark, odd_dir):
    stored_df = preparation.write_split(spark, odd_dir)
    joined_df = JOINED_FEATURES.load(spark, odd_dir)
    assert_same_rows(stored_df.select("idx", "label"), joined_df.select("idx", "label"))
    assert len(stored_df.inputFiles()) == 2
    for path in stored_df.inputFiles():
        assert read_parquet_column(path, "idx") == sorted(
            read_parquet_column(path, "idx")
        )


def test_manifest_matches_written_files(spark, odd_dir):
    rows = read_rows(EXAMPLE_SHARDS, odd_dir)
    manifest = preparation.shard_manifest(spark, odd_dir).collect()
    assert len({entry.path for entry in manifest}) == len(manifest)
    assert sum(entry.n_rows for entry in manifest) == len(rows)
    for entry in manifest:
        ordered_rows = brute_force.get_ordered_rows(rows, entry.split, entry.epoch)
        assert entry.position == sorted({row["file_no"] for row in ordered_rows}).index(
            entry.file_no
        )
        expected_ids = [
            row["idx"] for row in ordered_rows if row["file_no"] == entry.file_no
        ]
        assert read_parquet_column(
            entry.path, "idx"
        ) == expected_ids and entry.n_rows == len(expected_ids)


def test_prepared_dataset_preserves_all_valid_rows(spark, odd_dir, tiny_limits):
    expected = brute_force.get_valid_rows(read_rows(JOINED_FEATURES, odd_dir))
    rows = preparation.prepare_dataset(spark, odd_dir).collect()
    assert sorted(row.idx for row in rows) == sorted(expected)
    positions_by_shard = defaultdict(list)
    for row in rows:
        source = expected[row.idx]
        assert row.codes == [source[name] for name in CATEGORY_COLUMNS]
        for name in ("merchant_set", "label", "numeric_features"):
            assert row[name] == source[name]
        assert len(row.shards) == (3 if row.split == "train" else 1)
        assert max(row.shards) < (6 if row.split == "train" else 2)
        for epoch, (shard, position) in enumerate(
            zip(row.shards, row.positions, strict=True)
        ):
            positions_by_shard[row.split, epoch, shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_rerun_after_interruption_writes_metadata_and_quarantine(
    spark, odd_dir, tmp_path
):
    paths = (
        JOINED_FEATURES.path_in(odd_dir),
        MERCHANT_INDEX.path_in(odd_dir),
        str(tmp_path),
    )
    prepare.prepare_dataset(spark, *paths)
    with stopped_at(prepare, "save_metadata"):
        prepare.prepare_dataset(spark, *paths, Params(seed=1))
    with pytest.raises(FileNotFoundError, match="did not finish"):
        open_dataset(spark, str(tmp_path))

    params = Params(num_epochs=2, batch_size=8)
    dataset = prepare.prepare_dataset(spark, *paths, params)
    metadata = dataset.metadata
    rows = dataset.examples.toArrow().to_pylist()
    train = brute_force.get_ordered_rows(rows, "train")
    assert metadata.params == params
    assert metadata.pass_sizes == Counter((row["split"], row["epoch"]) for row in rows)
    assert dataset.epoch_shapes == {0: (len(train), 6), 1: (len(train), 6)}
    assert metadata.network.layer_shapes()["fc1_weight"] == (N_CLASSES, 128)
    for feature in metadata.network.categories:
        assert feature.size == len({row[feature.name] for row in train} - {None}) + 1
    item_ids = [
        item for row in train for item in row["merchant_set"] or [] if item is not None
    ]
    assert dict(metadata.class_weights.select("item_id", "n").collect()) == Counter(
        item_ids
    )
    manifest_paths = {
        urlparse(entry.path).path for entry in metadata.manifest.collect()
    }
    assert manifest_paths == {
        str(path) for path in tmp_path.glob("examples/**/*.parquet")
    }

    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    all_ids = {row["idx"] for row in read_rows(JOINED_FEATURES, odd_dir)}
    assert {row.idx for row in quarantined_rows} == all_ids - {
        row["idx"] for row in rows
    }
    assert quarantined_rows and all(row.missing_columns for row in quarantined_rows)


def test_empty_input_produces_empty_dataset(spark, empty_dir):
    assert preparation.prepare_dataset(spark, empty_dir).isEmpty()
    assert preparation.shard_manifest(spark, empty_dir).isEmpty()


def test_missing_column_raises(spark, odd_dir, tmp_path):
    JOINED_FEATURES.load(spark, odd_dir).drop("label").write.parquet(
        str(tmp_path / "joined")
    )
    with pytest.raises(
        ValueError, match="lacks declared columns of joined_features: label"
    ):
        JOINED_FEATURES.read(spark, str(tmp_path / "joined"))
