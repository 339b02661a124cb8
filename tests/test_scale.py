"""Scalability tests for large and skewed tables: physical plans and partition balance."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.conftest import limited
from tillcast import limits
from tillcast.columns import ROW_KEY
from tillcast.model.scoring import Scorer
from tillcast.operators import hot_keys
from tillcast.operators.assembly import select_valid_examples
from tillcast.operators.batching import assign_steps
from tillcast.operators.dictionary import merchant_sets
from tillcast.operators.history import UserLog, profiles, visits
from tillcast.operators.lookup import lookup_join
from tillcast.operators.ordering import BLOCK_COLUMN, rank_rows, with_running_aggregates
from tillcast.operators.shuffling import SplitLayout, assign_shards
from tillcast.operators.splits import assign_splits
from tillcast.operators.step_logs import metric_log
from tillcast.parallel import core_count, spread
from tillcast.queries import features, preparation, statistics, training
from tillcast.sources.model_folder import load_checkpoint
from tillcast.sources.shards import copy_shards, build_shard_manifest
from tillcast.sources.storage import can_read_in_parallel, replace_table
from tillcast.sources.tables import (
    APPLICATIONS,
    EXAMPLE_SHARDS,
    JOINED_FEATURES,
    MODEL_WEIGHTS,
    STEP_LOGS,
)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df) -> float:
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_sizes.field("counts").to_pylist()
    return max(counts) / sum(counts)


@pytest.fixture
def unmerged_tasks(spark):
    """Lower the row limits and disable AQE partition coalescing, which would hide the row distribution."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    with limited(spark, {limits.BLOCK_ROWS: 50, limits.FILE_ROWS: 100}):
        yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_lookup_join_splits_hot_keys_across_partitions(spark, unmerged_tasks):
    join_key = F.expr(
        "CASE WHEN id % 5 < 2 THEN 7 WHEN id % 5 < 4 THEN NULL ELSE id END"
    )
    df = spark.range(10_000).withColumn("key", join_key)
    lookup_df = spark.range(5000).selectExpr("int(id) AS key", "-id AS v")
    broadcast_join_df = lookup_join(df, lookup_df, "key")
    with limited(spark, {limits.LOOKUP_BYTES: 100_000}):
        shuffle_join_df = lookup_join(df, lookup_df, "key")
    assert "SortMergeJoin" not in get_physical_plan(broadcast_join_df)
    assert "SortMergeJoin" in get_physical_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, broadcast_join_df)
    assert max_partition_fraction(shuffle_join_df) < 0.25


def generate_application_log(spark, user_id_expr, application_id_expr="id"):
    return spark.range(6000, numPartitions=8).selectExpr(
        f"{application_id_expr} AS application_id",
        f"{user_id_expr} AS user_id",
        "application_id % 40 AS merchant_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(int(application_id % 9)) AS started_at",
    )


def test_merchant_sets_use_one_shuffle_without_skew(spark):
    dictionary = spark.range(30).selectExpr("id AS merchant_id", "id AS merchant_idx")
    log = UserLog(generate_application_log(spark, "id % 500"))
    sets_df = log.summarize(lambda df: merchant_sets(visits(df), dictionary))
    assert get_physical_plan(sets_df).count("Exchange hashpartitioning") == 1


def test_profiles_and_visits_share_one_scan_and_shuffle(spark, small_dir):
    log = UserLog(APPLICATIONS.load(spark, small_dir))
    profiles_df = log.summarize(lambda df: profiles(df, with_visits=True))
    assert (
        get_physical_plan(profiles_df).count("Exchange"),
        get_physical_plan(profiles_df).count("FileScan"),
    ) == (1, 1)
    visits_df = profiles_df.select("user_id", F.inline("visits"))
    assert_same_rows(visits_df.drop("latest"), log.summarize(visits).drop("latest"))


def test_prepared_dataset_is_read_without_self_join(spark, small_dir):
    plan = get_physical_plan(preparation.prepare_dataset(spark, small_dir))
    assert len(re.findall("ReadSchema: struct<idx:", plan)) == 1
    assert "SortMergeJoin" not in plan


def test_metric_log_computes_all_series_in_one_scan(spark, small_dir):
    assert (
        get_physical_plan(metric_log(STEP_LOGS.load(spark, small_dir), 100)).count(
            "FileScan"
        )
        == 1
    )


def test_hot_user_rows_stay_distributed_across_partitions(spark, unmerged_tasks):
    log = UserLog(
        generate_application_log(spark, "if(id % 2 = 0, -1, id % 500)")
    ).summarize(lambda df: df.select("application_id", "user_id", "cutoff_date"))
    assert log.count() == 6000
    assert log.filter("user_id = -1 AND cutoff_date = date'2024-01-09'").count() == 3000
    assert max_partition_fraction(log) < 0.25


def test_heavily_duplicated_application_is_counted_once(spark, unmerged_tasks):
    duplicated_df = generate_application_log(
        spark, "application_id % 500", "if(id % 2 = 0, 0, id)"
    )
    distinct_df = duplicated_df.distinct()
    assert_same_rows(
        UserLog(duplicated_df).summarize(visits), UserLog(distinct_df).summarize(visits)
    )


def test_exceeding_hot_key_limit_does_not_change_result(spark, odd_dir, monkeypatch):
    expected = features.join_examples(spark, odd_dir)
    monkeypatch.setattr(hot_keys, "MOST_HOT_KEYS", 3)
    with limited(spark, {limits.BLOCK_ROWS: 2}):
        assert_same_rows(features.join_examples(spark, odd_dir), expected)


def test_running_aggregates_split_large_group_across_partitions(spark, unmerged_tasks):
    df = spark.range(-1000, 9000, 2).selectExpr(
        "id * 0 AS run", "id AS step", "id % 7 AS x"
    )
    peak = F.when(F.col("step") % 330 == 0, F.col("step") * F.col("x"))
    aggregate_exprs = {"total": F.col("x")}, {"peak": peak}
    actual = with_running_aggregates(
        df, ["run"], [F.col("step")], 5000, *aggregate_exprs
    )
    window = Window.partitionBy("run").orderBy("step")
    expected = df.withColumns(
        {"total": F.sum("x").over(window), "peak": F.max(peak).over(window)}
    )
    assert_same_rows(actual, expected)
    assert max_partition_fraction(actual) < 0.25


def test_ranking_splits_large_group_across_partitions(spark, unmerged_tasks):
    df = spark.range(4000).selectExpr("id > 50 AS kind", "id", "id % 3 AS n")
    order_by = [F.desc("n"), F.asc("id")]
    ranked_df = rank_rows(df, ["kind"], order_by, "place", 4000)
    expected_rank = (
        F.row_number().over(Window.partitionBy("kind").orderBy(*order_by)).cast("long")
        - 1
    )
    assert_same_rows(ranked_df, df.withColumn("place", expected_rank))
    assert max_partition_fraction(ranked_df) < 0.3


def test_chained_large_lookups_scan_input_once(spark, tiny_limits):
    df = spark.range(777).selectExpr("id % 2 AS a", "id % 3 AS b", "id % 5 AS c")
    for key in "abc":
        df = lookup_join(
            df, spark.range(5).selectExpr(f"id AS {key}", f"-id AS minus_{key}"), key
        )
    assert get_physical_plan(df).count("Range (0, 777") == 1


def test_lookup_join_splits_duplicate_rows_across_partitions(spark, unmerged_tasks):
    duplicated_df = spark.range(6400, numPartitions=64).selectExpr(
        "id div 10000 AS key"
    )
    with limited(spark, {limits.LOOKUP_BYTES: 0}):
        joined_df = lookup_join(
            duplicated_df, spark.range(10).selectExpr("id AS key", "id + 5 AS v"), "key"
        )
    assert joined_df.groupBy("v").count().collect() == [(5, 6400)]
    assert max_partition_fraction(joined_df) < 0.35


def test_large_file_is_batched_without_shuffle(spark, unmerged_tasks):
    ids = spark.range(5000, numPartitions=8)
    df = ids.selectExpr("'train' split", "0 epoch", "id div 5000 file_no", "id row_no")
    batched_df = assign_steps(df, 4, 4)
    assert batched_df.filter("step <> row_no div 4").isEmpty()
    assert "Exchange hashpartitioning" not in get_physical_plan(batched_df)
    assert max_partition_fraction(batched_df) < 0.25


def test_large_file_with_row_number_gaps_is_batched_across_partitions(
    spark, unmerged_tasks
):
    df = spark.range(5000).selectExpr(
        "'train' split", "0 epoch", "0L file_no", "3 * id row_no"
    )
    batched_df = assign_steps(df, 4, 4)
    assert batched_df.filter("step <> row_no div 12").isEmpty()
    assert max_partition_fraction(batched_df) < 0.25


def test_sparse_row_numbers_produce_few_balanced_blocks(spark, unmerged_tasks):
    key_exprs = "'train' split", "0 epoch", "0L file_no", "40000 * id row_no"
    batched_df = assign_steps(spark.range(2000).selectExpr(*key_exprs), 4, 4)
    assert batched_df.filter("step <> row_no div 160000").isEmpty()
    blocks_df = spark.read.parquet(
        *[path for path in batched_df.inputFiles() if "/ranges-" in path]
    )
    block_sizes = dict(blocks_df.groupBy(BLOCK_COLUMN).count().collect())
    assert len(block_sizes) == 20 and max(block_sizes.values()) < 200


def test_copy_shards_writes_one_sorted_file_per_shard_of_any_size(
    spark, tiny_limits, tmp_path
):
    key_exprs = (
        "'train' split",
        "0 epoch",
        "if(id % 2 = 0, 4, id % 10) file_no",
        "-7 * id row_no",
    )
    stored_df = copy_shards(spark.range(6000).selectExpr(*key_exprs), str(tmp_path))
    manifest = sorted(
        build_shard_manifest(stored_df).select("file_no", "n_rows").collect()
    )
    assert manifest == [(1, 600), (3, 600), (4, 3000), (5, 600), (7, 600), (9, 600)]
    assert len(list(tmp_path.glob("**/*.parquet"))) == 6
    (largest_file,) = tmp_path.glob("*/*/file_no=4/*.parquet")
    assert pq.ParquetFile(largest_file).read()["row_no"].to_pylist() == sorted(
        range(0, -42_000, -14)
    )


def test_only_tables_with_few_files_are_repartitioned(spark, tmp_path):
    num_cores = core_count(spark)
    df = spark.range(1000)
    single_file_df = replace_table(df.coalesce(1), str(tmp_path / "one file"))
    multi_file_df = replace_table(df.repartition(num_cores), str(tmp_path / "many"))
    assert (spread(single_file_df) is single_file_df) == (num_cores == 1)
    assert spread(single_file_df, n_rows=1000) is single_file_df
    assert spread(multi_file_df) is multi_file_df


def test_parallel_read_of_large_file_requires_multiple_row_groups(spark, tmp_path):
    random_table = pa.table({"x": np.random.default_rng(0).random(2_000_000)})
    for row_groups in (1, 4):
        path = str(tmp_path / f"{row_groups} groups.parquet")
        pq.write_table(
            random_table, path, row_group_size=len(random_table) // row_groups
        )
        assert can_read_in_parallel(spark.read.parquet(path), tasks=3) == (
            row_groups == 4
        )


def test_sharding_all_splits_and_epochs_uses_one_shuffle_and_no_python_udfs(
    spark, small_dir
):
    examples = assign_splits(
        select_valid_examples(JOINED_FEATURES.load(spark, small_dir))
    )
    layouts = {
        "train": SplitLayout(6, 2, 3),
        "validation": SplitLayout(2),
        "test": SplitLayout(2),
    }
    plan = get_physical_plan(assign_shards(examples, layouts))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)
    assert "Python" not in plan and "Arrow" not in plan


def test_scoring_multi_file_table_does_not_shuffle(spark, odd_dir, tmp_path):
    examples = EXAMPLE_SHARDS.load(spark, odd_dir).repartition(core_count(spark))
    scorer = Scorer(load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "best"))
    stored_df = replace_table(examples, str(tmp_path / "examples"))
    predictions = scorer.predict(spread(stored_df), ["idx"])
    assert "Exchange" not in get_physical_plan(predictions)


@pytest.mark.parametrize("model_bytes", [0, 5000, 20_000])
def test_embeddings_over_size_limit_are_joined_to_examples(spark, odd_dir, model_bytes):
    checkpoint = load_checkpoint(spark, MODEL_WEIGHTS.path_in(odd_dir), "best")
    examples = EXAMPLE_SHARDS.load(spark, odd_dir)
    with limited(spark, {limits.MODEL_BYTES: model_bytes, limits.BLOCK_ROWS: 100}):
        predictions = Scorer(checkpoint).predict(examples, ROW_KEY)
    assert "CoGroups" in get_physical_plan(predictions)
    assert_same_rows(predictions, Scorer(checkpoint).predict(examples, ROW_KEY))


def test_per_user_tables_are_never_broadcast(spark, odd_dir, tmp_path, monkeypatch):
    joins_by_table = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        if join_strategies := re.findall(
            r"(\w+Join) \[user_id#", get_physical_plan(writer._df)
        ):
            joins_by_table[path.rpartition("/")[2]] = set(join_strategies)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    training.next_merchant_from_applications(spark, odd_dir, str(tmp_path))
    assert joins_by_table == dict.fromkeys(
        ["users", "joined_features", "next_merchants"], {"SortMergeJoin"}
    )


def test_class_weights_push_down_filters_and_prune_columns(spark, small_dir):
    plan = get_physical_plan(statistics.normalized_class_weights(spark, small_dir))
    assert "EqualTo(split,train), EqualTo(epoch,0)" in plan
    assert (
        "ReadSchema: struct<split:string,epoch:int,merchant_set:array<bigint>>" in plan
    )


def test_recency_days_reads_only_required_columns(spark, small_dir):
    plan = get_physical_plan(features.recency_days(spark, small_dir))
    assert "ReadSchema: struct<user_id:bigint,started_at:timestamp_ntz>" in plan


def test_item_frequency_totals_reuse_exchange(spark, small_dir):
    result = statistics.item_frequencies(spark, small_dir)
    result.collect()
    assert "ReusedExchange" in get_physical_plan(result)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(result))
