"""Command-line entry point. Each job's arguments are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from tillcast.model.spec import Network
from tillcast.params import Params
from tillcast.plans import finetune, merge_sets
from tillcast.plans.dataset import open_dataset
from tillcast.plans.end_to_end import (
    backtest,
    next_merchant_from_applications,
    prepare_train_evaluate,
)
from tillcast.plans.evaluate import evaluate_complete_passes, evaluate_model
from tillcast.plans.features import apply_feature_table, build_feature_table
from tillcast.plans.predict import score_table
from tillcast.plans.prepare import prepare_dataset
from tillcast.plans.train import compare_pooling, train_model
from tillcast.session import create_session_builder
from tillcast.sources import tables
from tillcast.sources.checkpoints import BEST, LAST, write_checkpoints
from tillcast.sources.model_folder import load_checkpoint, load_checkpoints
from tillcast.sources.storage import read_json, replace_table
from tillcast.streaming import aggregates, best_epochs, examples

# Maps each streaming job to its source table and the function that starts its query.
STREAMING_JOBS = {
    "prepare": (tables.JOINED_FEATURES, examples.prepare_examples),
    "pass-metrics": (tables.BATCH_SCORES, aggregates.track_pass_metrics),
    "class-weights": (tables.EXAMPLE_SHARDS, aggregates.track_class_weights),
    "user-features": (tables.APPLICATIONS, aggregates.track_user_features),
    "best-epochs": (tables.STEP_LOGS, best_epochs.track_best_epochs),
}


def _finetune_full_batch(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    model_dir: str,
    n_updates: int = 5,
) -> None:
    """Fine-tune a model's last checkpoint with full-batch updates on the training split."""
    checkpoint = load_checkpoint(spark, model_path, LAST)
    finetune.finetune_full_batch(
        open_dataset(spark, data_path), checkpoint, model_dir, n_updates
    )


def _finetune_weighted(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    model_dir: str,
    params: Params = Params(),
) -> None:
    """Fine-tune a model's last checkpoint for one epoch, upweighting rare merchants."""
    checkpoint = load_checkpoint(spark, model_path, LAST)
    finetune.finetune_class_weighted(
        open_dataset(spark, data_path), checkpoint, model_dir, params
    )


def _compare_pooling(
    spark: SparkSession,
    data_path: str,
    output_dir: str,
    params: Params = Params(),
    dictionary_path: str | None = None,
) -> None:
    """Train one model per merchant-set pooling strategy and select the best."""
    compare_pooling(open_dataset(spark, data_path, dictionary_path), output_dir, params)


def _check_dataset(
    spark: SparkSession,
    data_path: str,
    model_path: str,
    output_dir: str,
    checkpoint_name: str = BEST,
) -> None:
    """Report a dataset's missing and unexpected files, and evaluate every complete pass."""
    passes_df = evaluate_complete_passes(spark, data_path, model_path, checkpoint_name)
    replace_table(passes_df, f"{output_dir}/passes")


def _export(spark: SparkSession, model_path: str, output_dir: str) -> None:
    """Export a model's checkpoints as one table of plain arrays for use by other tools."""
    write_checkpoints(
        load_checkpoints(spark, model_path), tables.MODEL_WEIGHTS.path_in(output_dir)
    )


def _merge_sets(
    spark: SparkSession,
    applications_path: str,
    dictionary_path: str,
    table_dir: str,
    delivery: int,
) -> None:
    """Merge newly received applications into the stored merchant sets."""
    applications_df = tables.APPLICATIONS.read(spark, applications_path)
    dictionary_df = tables.MERCHANT_INDEX.read(spark, dictionary_path)
    merge_sets.merge_item_sets(applications_df, dictionary_df, table_dir, delivery)


def _stream(
    spark: SparkSession,
    kind: str,
    inbox_dir: str,
    output_dir: str,
    interval: str | None = None,
) -> None:
    """Run a streaming job that prepares examples or updates a table as files arrive."""
    table, start_query = STREAMING_JOBS[kind]
    start_query(
        table.stream(spark, inbox_dir), output_dir, interval=interval
    ).awaitTermination()


def _stream_scores(
    spark: SparkSession,
    inbox_dir: str,
    model_path: str,
    output_dir: str,
    checkpoint_name: str = BEST,
    interval: str | None = None,
) -> None:
    """Score prepared files as they arrive."""
    examples_df = tables.EXAMPLE_SHARDS.stream(spark, inbox_dir)
    checkpoint = load_checkpoint(spark, model_path, checkpoint_name)
    examples.score_examples(
        examples_df, checkpoint, output_dir, interval
    ).awaitTermination()


def _report(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a built-in report and write its result to ``<function>/result``."""
    report = pkgutil.resolve_name(f"tillcast.queries.{name}")
    report_dir = f"{output_dir}/{report.__name__}"
    options = (
        {"output_dir": report_dir}
        if "output_dir" in inspect.signature(report).parameters
        else {}
    )
    replace_table(report(spark, data_dir, **options), f"{report_dir}/result")


JOBS = {
    "features": build_feature_table,
    "apply-features": apply_feature_table,
    "prepare": prepare_dataset,
    "train": train_model,
    "evaluate": evaluate_model,
    "score": score_table,
    "from-features": prepare_train_evaluate,
    "from-applications": next_merchant_from_applications,
    "backtest": backtest,
    "check-dataset": _check_dataset,
    "finetune-full-batch": _finetune_full_batch,
    "finetune-weighted": _finetune_weighted,
    "compare-pooling": _compare_pooling,
    "export": _export,
    "merge-sets": _merge_sets,
    "stream": _stream,
    "stream-scores": _stream_scores,
    "report": _report,
}

# argparse options for the job parameters exposed on the command line.
ARGUMENTS = {
    "applications_path": {"help": "the application log"},
    "applicants_path": {"help": "the table of user accounts"},
    "merchants_path": {"help": "the table of merchants"},
    "fitted_dir": {
        "help": "the output of the features job that the model was trained on"
    },
    "joined_path": {"help": "the joined feature table"},
    "dictionary_path": {"help": "the merchant dictionary"},
    "data_path": {"help": "a prepared dataset, or a bare table of examples"},
    "model_path": {"help": "a model folder, or a table of checkpoints, to read"},
    "model_dir": {"help": "the model folder to write"},
    "inbox_dir": {"help": "the folder in which files arrive"},
    "output_dir": {"help": "the folder for the results"},
    "table_dir": {"help": "the stored table, which the first delivery creates"},
    "data_dir": {
        "help": "a folder that holds the input tables under their usual names"
    },
    "name": {
        "help": "a function of tillcast.queries, such as preparation.audit_epoch_shards"
    },
    "kind": {"choices": STREAMING_JOBS},
    "delivery": {
        "type": int,
        "help": "the delivery's number; each is merged once, in any order",
    },
    "params": {"help": "a JSON file of parameters"},
    "network": {"help": "a JSON file of features and layers"},
    "dictionary_size": {"type": int, "help": "how many merchants can be predicted"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "one day for all users, such as 2024-07-01",
    },
    "n_updates": {"type": int, "help": "5 unless given"},
    "stop_after": {"type": int, "help": "the most epochs to train in this call"},
    "restore": {"help": "the checkpoint to go on from"},
    "restore_from": {"help": "another model folder, or a table of checkpoints"},
    "checkpoint_name": {"help": "best unless given"},
    "checkpoint_names": {"nargs": "+", "help": "all unless given"},
    "split": {"help": "test unless given"},
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillcast")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        for argument, parameter in inspect.signature(job).parameters.items():
            if argument in ARGUMENTS:
                is_required = parameter.default is parameter.empty
                flag = argument if is_required else "--" + argument.replace("_", "-")
                subparser.add_argument(flag, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = create_session_builder().getOrCreate()
    if "params" in arguments:
        arguments["params"] = Params(**read_json(spark, arguments["params"]))
    if "network" in arguments:
        arguments["network"] = Network.from_dict(read_json(spark, arguments["network"]))
    arguments.pop("job")(spark, **arguments)
