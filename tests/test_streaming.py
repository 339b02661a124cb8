"""Check that incremental jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests import brute_force
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import read_rows, write_table
from tests.stopping import stopped_at
from tillcast.operators.assembly import select_valid_examples
from tillcast.operators.splits import assign_splits
from tillcast.plans.merge_sets import merge_item_sets, read_item_sets
from tillcast.queries import features, streams
from tillcast.sources import keyed_table, tables
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.storage import get_shared_root
from tillcast.streaming import aggregates, best_epochs, examples
from tillcast.streaming.copies import deduplicate_within_batches
from tillcast.streaming.runner import ROCKSDB_STATE_STORE_CONF


class IncrementalFileSource:
    """A streaming source directory that receives a table's rows one third at a time."""

    def __init__(self, spark, table, data_dir, tmp_path):
        self.spark = spark
        self.table = table
        self.rows = read_rows(table, data_dir)
        self.folder = tmp_path / "inbox"
        self.output_dir = str(tmp_path / "output")
        self.folder.mkdir()

    def deliver(self, *chunk_indices):
        for chunk_index in chunk_indices:
            self.add(self.rows[chunk_index::3])

    def add(self, rows):
        write_table(
            self.table,
            rows,
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )

    def stream(self):
        return self.table.stream(self.spark, str(self.folder), files_per_delivery=1)


AGGREGATE_CASES = {
    "pass_metrics": (
        tables.BATCH_SCORES,
        aggregates.track_pass_metrics,
        aggregates.pass_metrics_table,
        streams.STREAM_RUNNING_METRICS_SQL,
    ),
    "class_weights": (
        tables.EXAMPLE_SHARDS,
        aggregates.track_class_weights,
        aggregates.class_weights_table,
        streams.STREAM_CLASS_WEIGHTS_SQL,
    ),
    "user_features": (
        tables.APPLICATIONS,
        aggregates.track_user_features,
        aggregates.user_features_table,
        streams.STREAM_USER_FEATURES_SQL,
    ),
    "best_epochs": (
        tables.STEP_LOGS,
        best_epochs.track_best_epochs,
        best_epochs.best_epochs_table,
        streams.STREAM_BEST_EPOCH_SQL,
    ),
}


@pytest.mark.parametrize(
    "table, track, output, statement", AGGREGATE_CASES.values(), ids=AGGREGATE_CASES
)
def test_aggregates_recover_from_failures(
    spark, odd_dir, tmp_path, table, track, output, statement
):
    source = IncrementalFileSource(spark, table, odd_dir, tmp_path)

    def run_query():
        track(source.stream(), source.output_dir).awaitTermination()

    source.deliver(2, 0)
    with stopped_at(keyed_table, "write_json", call=1, after=True):
        run_query()
    with stopped_at(keyed_table, "write_json", call=1):
        run_query()
    source.deliver(1)
    run_query()
    expected = run_sql(statement, odd_dir)
    output_table = output(spark, source.output_dir)
    assert_same_rows(output_table.read().select(*expected.column_names), expected)
    assert output_table.versions()[-1] == 2
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_relogged_step_can_revert_best_epoch(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(spark, tables.STEP_LOGS, odd_dir, tmp_path)
    early_ts, middle_ts, late_ts = sorted({row["logged_at"] for row in source.rows})[:3]

    def make_record(run_id, epoch, accuracy, logged_at):
        key = {"run_id": run_id, "phase": "validation", "epoch": epoch, "step": 0}
        return {**key, "accuracy": accuracy, "logged_at": logged_at}

    source.add(
        [
            make_record(1, 0, 0.5, middle_ts),
            make_record(1, 1, 0.75, middle_ts),
            make_record(2, 0, 0.1, middle_ts),
        ]
    )
    best_epochs.track_best_epochs(source.stream(), source.output_dir).awaitTermination()
    source.add([make_record(1, 1, 0.25, late_ts), make_record(1, 0, 0.0, early_ts)])
    best_epochs.track_best_epochs(source.stream(), source.output_dir).awaitTermination()
    best_epochs_df = best_epochs.best_epochs_table(spark, source.output_dir).read()
    assert sorted(best_epochs_df.collect()) == [
        (1, 0, 0.5, 1, 0.25, 1),
        (2, 0, 0.1, 0, 0.1, 0),
    ]


def test_deduplication_within_batches_preserves_distinct_rows(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS id",
        "if(id % 3 = 0, double('NaN'), id % 7) AS value",
    )
    deduplicated_df = deduplicate_within_batches(df)
    assert deduplicated_df.filter("id IS NULL").count() == 3
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


def test_scoring_writes_rows_exactly_once_across_restarts(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(spark, tables.EXAMPLE_SHARDS, odd_dir, tmp_path)
    checkpoint = load_checkpoint(spark, tables.MODEL_WEIGHTS.path_in(odd_dir), "best")
    source.deliver(1, 2)
    with stopped_at(examples, "replace_table", call=2, after=True):
        examples.score_examples(
            source.stream(), checkpoint, source.output_dir
        ).awaitTermination()
    source.deliver(0)
    examples.score_examples(
        source.stream(), checkpoint, source.output_dir
    ).awaitTermination()
    predictions = examples.read_predictions(spark, source.output_dir)
    expected = run_sql(streams.STREAM_EXAMPLES_SQL, odd_dir)
    assert_same_rows(predictions.select(*expected.column_names), expected)


def test_streaming_split_assignment_matches_batch_job(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(spark, tables.JOINED_FEATURES, odd_dir, tmp_path)
    source.deliver(1)
    examples.prepare_examples(source.stream(), source.output_dir).awaitTermination()
    initial_files = set(Path(source.output_dir).glob("examples/**/*.parquet"))
    source.deliver(0, 2)
    examples.prepare_examples(source.stream(), source.output_dir).awaitTermination()
    assert initial_files and initial_files < set(
        Path(source.output_dir).glob("examples/**/*.parquet")
    )

    expected = assign_splits(
        select_valid_examples(tables.JOINED_FEATURES.load(spark, odd_dir))
    )
    assert_same_rows(
        examples.read_prepared_examples(spark, source.output_dir), expected
    )
    single_run_df = streams.stream_prepare_examples(spark, odd_dir).drop("codes")
    assert_same_rows(single_run_df, expected.select(*single_run_df.columns))
    quarantine_df = spark.read.parquet(f"{source.output_dir}/quarantine")
    invalid_ids = {row["idx"] for row in source.rows} - set(
        brute_force.get_valid_rows(source.rows)
    )
    quarantined_rows = quarantine_df.filter("size(missing_columns) > 0").collect()
    assert sorted(row.idx for row in quarantined_rows) == sorted(invalid_ids)


def test_scoring_with_joined_embeddings_cleans_up_scratch_tables(
    spark, odd_dir, tiny_limits, tmp_path
):
    source = IncrementalFileSource(spark, tables.EXAMPLE_SHARDS, odd_dir, tmp_path)
    checkpoint = load_checkpoint(spark, tables.MODEL_WEIGHTS.path_in(odd_dir), "best")
    shared_root = Path(get_shared_root(spark).removeprefix("file:"))
    initial_dirs = set(shared_root.glob("slices-*"))
    source.deliver(0, 1)
    examples.score_examples(
        source.stream(), checkpoint, source.output_dir
    ).awaitTermination()
    assert set(shared_root.glob("slices-*")) == initial_dirs


def test_restart_fails_when_streaming_checkpoint_is_missing(spark, odd_dir, tmp_path):
    source = IncrementalFileSource(spark, tables.BATCH_SCORES, odd_dir, tmp_path)
    source.deliver(0)
    aggregates.track_pass_metrics(source.stream(), source.output_dir).awaitTermination()
    shutil.copytree(
        source.output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    with pytest.raises(FileNotFoundError, match="progress is gone"):
        aggregates.track_pass_metrics(source.stream(), str(tmp_path / "copy"))


def test_batches_can_be_merged_out_of_order(spark, odd_dir, tmp_path):
    log, dictionary = (
        t.load(spark, odd_dir) for t in (tables.APPLICATIONS, tables.MERCHANT_INDEX)
    )
    for batch_id in (0, 2, 1):
        batch_df = log.filter(f"application_id % 3 = {batch_id}")
        merge_item_sets(batch_df, dictionary, str(tmp_path), batch_id)
    expected = run_sql(features.MERGE_ITEM_SETS_SQL, odd_dir).drop_columns("status")
    assert_same_rows(read_item_sets(spark, str(tmp_path)).drop("status"), expected)


def test_merge_item_sets_handles_late_data_replays_and_failures(
    spark, odd_dir, tmp_path
):
    log = tables.APPLICATIONS.load(spark, odd_dir)
    path = str(tmp_path)
    dictionary = tables.MERCHANT_INDEX.load(spark, odd_dir)
    newer_df = log.filter("started_at >= '2024-07-01'")
    older_df = log.filter("started_at < '2024-07-01'")
    merge_item_sets(newer_df, dictionary, path, delivery=0)
    with stopped_at(keyed_table, "write_json"):
        merge_item_sets(older_df, dictionary, path, delivery=1)
    merge_item_sets(older_df, dictionary, path, delivery=1)
    before_replay = read_item_sets(spark, path).toArrow()
    merge_item_sets(older_df, dictionary, path, delivery=1)
    assert_same_rows(read_item_sets(spark, path), before_replay)

    merge_item_sets(older_df, dictionary, path, delivery=2)
    expected = run_sql(features.MERGE_ITEM_SETS_SQL, odd_dir).drop_columns("status")
    assert_same_rows(read_item_sets(spark, path).drop("status"), expected)
