"""CLI integration tests that run each job on the output of its upstream jobs."""

from __future__ import annotations

import json
import pkgutil

import pytest

from tests.comparing import assert_same_rows, run_sql
from tests.stopping import stopped_at
from tillcast import cli
from tillcast.plans import end_to_end
from tillcast.plans.merge_sets import read_item_sets
from tillcast.queries import features
from tillcast.sources import tables
from tillcast.sources.model_folder import load_checkpoint


def run(*args):
    cli.main([str(arg) for arg in args])


def run_from_applications(data_dir, output_dir, dictionary_size=20):
    raw_tables = tables.APPLICATIONS, tables.APPLICANTS, tables.MERCHANTS
    inputs = [table.path_in(data_dir) for table in raw_tables]
    options = [
        "--params",
        output_dir / "params.json",
        "--dictionary-size",
        dictionary_size,
    ]
    run("from-applications", *inputs, output_dir, *options)


@pytest.fixture(scope="module")
def stopped_run(spark, small_dir, tmp_path_factory):
    """Interrupt a run before training and return its directory and the Parquet files it wrote."""
    output_dir = tmp_path_factory.mktemp("run")
    (output_dir / "params.json").write_text('{"num_epochs": 1}')
    with stopped_at(end_to_end, "train_model"):
        run_from_applications(small_dir, output_dir)
    return output_dir, set(output_dir.glob("*/**/*.parquet"))


@pytest.fixture(scope="module")
def run_dir(small_dir, stopped_run):
    run_from_applications(small_dir, stopped_run[0])
    return stopped_run[0]


def test_run_resumes_after_completed_stages(run_dir, stopped_run):
    _, existing_files = stopped_run
    assert existing_files and existing_files < set(run_dir.glob("*/**/*.parquet"))
    assert (
        json.loads((run_dir / "model/metrics/test_best.json").read_text())["n_rows"] > 0
    )


def test_existing_run_rejects_changed_arguments(small_dir, run_dir):
    with pytest.raises(ValueError, match="other dictionary_size"):
        run_from_applications(small_dir, run_dir, dictionary_size=21)
    inputs = run_dir / "features/joined_features", run_dir / "features/merchant_index"
    with pytest.raises(ValueError, match="other params"):
        run("from-features", *inputs, run_dir)


def test_exported_checkpoints_reproduce_model_metrics(run_dir, tmp_path):
    run("export", run_dir / "model", tmp_path)
    run("evaluate", run_dir / "dataset", tmp_path / "model_weights.parquet", tmp_path)
    metrics_by_file = {
        path.name: json.loads(path.read_text())
        for path in tmp_path.glob("metrics/*.json")
    }
    assert set(metrics_by_file) == {"test_best.json", "test_last.json"}
    expected = json.loads((run_dir / "model/metrics/test_best.json").read_text())
    assert metrics_by_file["test_best.json"] == pytest.approx(expected)


def test_every_user_is_scored_or_quarantined(spark, run_dir, tmp_path):
    inputs = run_dir / "features/joined_features", run_dir / "features/merchant_index"
    run("score", *inputs, run_dir / "model", tmp_path)
    n_scored, n_quarantined, n_users = (
        spark.read.parquet(str(path)).count()
        for path in (
            tmp_path / "predictions",
            tmp_path / "quarantine",
            run_dir / "features/users",
        )
    )
    assert n_scored + n_quarantined == n_users and n_scored > n_quarantined > 0


@pytest.mark.parametrize(
    "job", ["finetune-full-batch --n-updates 1", "finetune-weighted"]
)
def test_finetune_updates_trained_model(spark, run_dir, tmp_path, job):
    run(*job.split(), run_dir / "dataset", run_dir / "model", tmp_path)
    before, after = (
        load_checkpoint(spark, str(p), "last") for p in (run_dir / "model", tmp_path)
    )
    assert after.updates_done > before.updates_done


@pytest.mark.parametrize("name", ["statistics.split_sizes", "features.minmax_scale"])
def test_report_overwrites_previous_output(spark, odd_dir, tmp_path, name):
    module, function = name.split(".")
    run("report", name, odd_dir, tmp_path)
    previous_files = set(tmp_path.glob("**/*.parquet"))
    run("report", name, odd_dir, tmp_path)
    assert not any(path.exists() for path in previous_files)
    statement = pkgutil.resolve_name(
        f"tillcast.queries.{module}.{function.upper()}_SQL"
    )
    result_df = spark.read.parquet(str(tmp_path / function / "result"))
    assert_same_rows(result_df, run_sql(statement, odd_dir))


def test_merges_merchant_sets(spark, odd_dir, tmp_path):
    inputs = tables.APPLICATIONS.path_in(odd_dir), tables.MERCHANT_INDEX.path_in(
        odd_dir
    )
    run("merge-sets", *inputs, tmp_path, 0)
    expected = run_sql(features.MERGE_ITEM_SETS_SQL, odd_dir).drop_columns("status")
    assert_same_rows(read_item_sets(spark, str(tmp_path)).drop("status"), expected)


@pytest.mark.parametrize("kind", cli.STREAMING_JOBS)
def test_stream_processes_available_files_and_terminates(odd_dir, tmp_path, kind):
    table, _ = cli.STREAMING_JOBS[kind]
    run("stream", kind, table.path_in(odd_dir), tmp_path)
    assert any(tmp_path.glob("**/*.parquet"))


def test_streaming_inference_scores_all_rows(spark, odd_dir, tmp_path):
    inputs = tables.EXAMPLE_SHARDS.path_in(odd_dir), tables.MODEL_WEIGHTS.path_in(
        odd_dir
    )
    run("stream-scores", *inputs, tmp_path, "--checkpoint-name", "last")
    n_rows = tables.EXAMPLE_SHARDS.load(spark, odd_dir).count()
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == n_rows
