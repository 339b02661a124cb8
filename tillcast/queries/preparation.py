"""Queries that validate, assemble, split and write the joined feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    CATEGORY_COLUMNS,
    JOINED_COLUMNS,
    SET_COLUMN,
    SPLIT_SHARDS,
    TEST,
    TRAIN,
    VALIDATION,
    VECTOR_COLUMNS,
)
from tillcast.model.spec import Network
from tillcast.operators import assembly
from tillcast.operators.audits import audit_passes, profile_columns
from tillcast.operators.shuffling import (
    SplitLayout,
    assign_shards,
    with_shard_positions,
)
from tillcast.operators.splits import assign_splits
from tillcast.params import Params
from tillcast.plans import prepare
from tillcast.plans.dataset import load_metadata, save_metadata
from tillcast.queries import sql_parts as sql
from tillcast.sources.shards import copy_shards, build_shard_manifest
from tillcast.sources.storage import (
    resolve_output_dir,
    replace_table,
    create_small_dataframe,
)
from tillcast.sources.tables import (
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MERCHANT_INDEX,
    count_classes,
)


def scan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and invalid values per declared column to check data quality before preparation.

    Returns one row per column, even for an empty table. Invalid values are non-finite numbers,
    negative codes, and labels or set entries outside the merchant index and its "other" class.
    """
    return profile_columns(
        JOINED_FEATURES.load(spark, data_dir), count_classes(spark, data_dir)
    )


_INVALID_PREDICATES = {
    "idx": "false",
    **{
        name: f"{name} IS NOT NULL AND {sql.number(name)} IS NULL"
        for name in VECTOR_COLUMNS
    },
    **{name: f"{name} < 0" for name in CATEGORY_COLUMNS},
    "merchant_set": "len(list_filter(merchant_set, lambda e: e IS NULL OR e < 0 OR e > v)) > 0",
    "label": "label NOT BETWEEN 0 AND v",
}
SCAN_FEATURES_SQL = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, {position} AS position, count(*) AS n_rows,
       count(*) - count({name}) AS n_null, count(*) FILTER ({_INVALID_PREDICATES[name]}) AS n_invalid
FROM (SELECT *, {sql.V} AS v FROM joined_features)
""" for position, name in enumerate(JOINED_COLUMNS))


def assemble_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each example's 13 numeric features into an array and list any missing columns.

    A sparse vector with no stored values represents 0. A null vector, NaN or infinity makes the
    whole array null, since the model cannot accept such a row.
    """
    assembled_df = assembly.assemble_numeric(JOINED_FEATURES.load(spark, data_dir))
    return assembled_df.select("idx", "numeric_features", "missing_columns")


ASSEMBLE_NUMERIC_SQL = f"""
SELECT idx, CASE WHEN list_count(numbers) = 13 THEN numbers END AS numeric_features,
       list_filter({list(VECTOR_COLUMNS)}, lambda name, i: numbers[i] IS NULL) AS missing_columns
FROM (SELECT idx, {sql.NUMERIC_FEATURES} AS numbers FROM joined_features)
"""


def vectors_to_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert dense and sparse vectors to arrays for consumers without Spark ML support.

    Returns one row per example. Sparse vectors are densified and nulls are preserved.
    """
    arrays_df = assembly.vectors_to_arrays(JOINED_FEATURES.load(spark, data_dir))
    return arrays_df.select("idx", *VECTOR_COLUMNS)


_ARRAY_COLUMNS_SQL = ", ".join(
    f"""CASE WHEN {name}.type = 1 THEN {name}."values" ELSE list_transform(range({name}.size),
        lambda i: CASE WHEN list_contains({name}.indices, i)
                       THEN {name}."values"[list_position({name}.indices, i)] ELSE 0 END)
        END AS {name}"""
    for name in VECTOR_COLUMNS
)
VECTORS_TO_ARRAYS_SQL = f"SELECT idx, {_ARRAY_COLUMNS_SQL} FROM joined_features"


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign examples to a deterministic 70/15/15 train/validation/test split.

    The split is based on a hash of ``idx``, so an example never moves from training to a held-out
    split when the table is rebuilt or grows.
    """
    return assign_splits(JOINED_FEATURES.load(spark, data_dir)).select(
        "idx", "label", "split"
    )


def shuffle_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each example's shuffled position in the first epoch without writing any data.

    The order matches what ``write_epoch_shards`` writes for epoch 0.
    """
    train_df = JOINED_FEATURES.load(spark, data_dir).select(
        "idx", F.lit(TRAIN).alias("split")
    )
    layout = SplitLayout.for_size(spark, train_df.count(), SPLIT_SHARDS[TRAIN])
    return assign_shards(train_df, {TRAIN: layout}).select(
        "idx", "shard", "file_no", "row_no"
    )


def write_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the whole table as a held-out split, sorted by id within each file, and read it back.

    Evaluation needs evenly sized shards but no random ordering. Returns one row per example.
    """
    features_df = JOINED_FEATURES.load(spark, data_dir)
    output_path = resolve_output_dir(spark, "split", output_dir)
    written_df = prepare.write_split(
        features_df, output_path, TEST, SPLIT_SHARDS[TEST], shuffled=False
    )
    return written_df.select("idx", "label", "shard", "file_no", "row_no")


def write_epoch_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a separately shuffled copy of the table per epoch and read back the row positions.

    This lets the trainer read files sequentially and still see a different order in each epoch.
    Returns one row per epoch and example; ``position`` is the zero-based index within the shard.
    """
    features_df = JOINED_FEATURES.load(spark, data_dir)
    output_path = resolve_output_dir(spark, "epochs", output_dir)
    written_df = prepare.write_split(
        features_df, output_path, TRAIN, SPLIT_SHARDS[TRAIN], Params().num_epochs
    )
    return with_shard_positions(written_df).select(
        "epoch", "idx", "label", "shard", "position"
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write prepared rows to their assigned files and save a file manifest for readers.

    Returns one row per data file, with its row count and ``position`` within its split and epoch.
    The manifest is built by reading the output, so it lists only files that were written.
    """
    output_path = resolve_output_dir(spark, "shards", output_dir)
    written_df = copy_shards(
        EXAMPLE_SHARDS.load(spark, data_dir), f"{output_path}/examples"
    )
    return replace_table(
        build_shard_manifest(written_df).drop("shard"), f"{output_path}/manifest"
    )


def dataset_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the dataset metadata, and return it as ``section, name, value`` rows.

    The sections are ``param``, ``vocab_size``, ``file_count`` and ``class_weight``. They let the
    trainer size the model and plan its epochs without rescanning the data.
    """
    output_path = resolve_output_dir(spark, "metadata", output_dir)
    examples_df = EXAMPLE_SHARDS.load(spark, data_dir)
    save_metadata(
        examples_df, count_classes(spark, data_dir), Params(), Network(), output_path
    )
    metadata = load_metadata(spark, output_path)

    param_names = (
        "learning_rate",
        "batch_size",
        "num_workers",
        "num_epochs",
        "save_summary_steps",
    )
    sections = {
        "param": {
            **{name: getattr(metadata.params, name) for name in param_names},
            "input_size": metadata.network.input_size,
            "merchant_count": metadata.network.n_classes,
            "training_size": metadata.split_sizes[TRAIN],
            "validation_size": metadata.split_sizes[VALIDATION],
            "test_size": metadata.split_sizes[TEST],
        },
        "vocab_size": {
            feature.name: feature.size for feature in metadata.network.embeddings
        },
        "file_count": {
            f"{split}/{epoch}": n for (split, epoch), n in metadata.file_counts.items()
        },
    }
    metadata_rows = [
        {"section": section, "name": name, "value": float(value)}
        for section, values in sections.items()
        for name, value in values.items()
    ]
    class_weights_df = metadata.class_weights.select(
        F.lit("class_weight"), F.col("item_id").cast("string"), "normalized_weight"
    )
    schema = "section string, name string, value double"
    return create_small_dataframe(spark, metadata_rows, schema).union(class_weights_df)


_VOCAB_SIZE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT 'vocab_size', '{name}', count(DISTINCT {name}) + 1 FROM {sql.TRAINING_ROWS}"
    for name in CATEGORY_COLUMNS
)
DATASET_METADATA_SQL = f"""
WITH {sql.CLASS_WEIGHTS_CTES}
SELECT 'class_weight' AS section, item_id::VARCHAR AS name, normalized_weight AS value
FROM class_weights
UNION ALL SELECT 'param', * FROM (VALUES
    ('learning_rate', 0.001::DOUBLE), ('batch_size', 4), ('num_workers', 4), ('num_epochs', 3),
    ('save_summary_steps', 100), ('input_size', 645), ('merchant_count', {sql.V}),
    ('training_size', (SELECT count(*) FROM {sql.TRAINING_ROWS})),
    ('validation_size', (SELECT count(*) FROM example_shards WHERE split = 'validation')),
    ('test_size', (SELECT count(*) FROM example_shards WHERE split = 'test')))
UNION ALL {_VOCAB_SIZE_ROWS_SQL}
UNION ALL SELECT 'vocab_size', 'merchant_set', {sql.V} + 1
UNION ALL SELECT 'file_count', split || '/' || epoch, count(DISTINCT file_no)
FROM example_shards GROUP BY split, epoch
"""


def audit_epoch_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each epoch for duplicate examples, missing examples and leakage between splits.

    Returns one row per split and epoch. ``n_missing`` counts examples found only in other epochs
    of the split. ``n_leaked`` counts examples that also appear in another split, which would
    inflate the held-out metrics.
    """
    return audit_passes(EXAMPLE_SHARDS.load(spark, data_dir))


AUDIT_EPOCH_SHARDS_SQL = """
WITH splits AS (SELECT split, count(DISTINCT idx) AS n_in_split FROM example_shards GROUP BY split),
homes AS (SELECT idx, count(DISTINCT split) AS n_splits FROM example_shards GROUP BY idx)
SELECT split, epoch, count(*) AS n_rows, count(DISTINCT idx) AS n_examples,
       max(n_in_split) - n_examples AS n_missing,
       count(DISTINCT idx) FILTER (n_splits > 1) AS n_leaked,
       n_rows = n_examples AND n_missing = 0 AND n_leaked = 0 AS is_clean
FROM example_shards JOIN splits USING (split) JOIN homes USING (idx) GROUP BY split, epoch
"""


def prepare_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the joined table and read back each example with its shard and position per epoch.

    Returns one row per valid example. ``shards`` and ``positions`` have one entry per epoch: three
    for a training example and one for a held-out example.
    """
    output_path = resolve_output_dir(spark, "dataset", output_dir)
    dataset = prepare.prepare_dataset(
        spark,
        JOINED_FEATURES.path_in(data_dir),
        MERCHANT_INDEX.path_in(data_dir),
        output_path,
    )
    window = Window.partitionBy("idx").orderBy("epoch")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Keep the payload only on the epoch 0 row to reduce shuffle size.
    codes = F.array(*CATEGORY_COLUMNS).alias("codes")
    payload = F.struct(codes, SET_COLUMN, "label", "numeric_features")
    positioned_df = with_shard_positions(dataset.examples, dataset.metadata.manifest)
    return (
        positioned_df.withColumn("content", F.when(F.col("epoch") == 0, payload))
        .withColumns(
            {f"{c}s": F.collect_list(c).over(window) for c in ("shard", "position")}
        )
        .filter("epoch = 0")
        .select("idx", "split", "shards", "positions", "content.*")
    )
