"""Encoding a log with the ranges, codebooks and dictionary saved by a previous fit."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.conftest import limited
from tests.made_up import MIDYEAR_TIMESTAMP, read_rows
from tillcast import cli, limits
from tillcast.plans.features import apply_features, fit_features
from tillcast.queries.features import features_as_of
from tillcast.sources.tables import APPLICANTS, APPLICATIONS, JOINED_FEATURES, MERCHANTS

INPUT_TABLES = (APPLICATIONS, APPLICANTS, MERCHANTS)
DICTIONARY_SIZE = 5


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return [table.load(spark, odd_dir) for table in INPUT_TABLES]


@pytest.fixture(scope="module")
def fitted_dir(tables, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("fitted"))
    fit_features(*tables, output_dir, DICTIONARY_SIZE)
    return output_dir


def test_apply_features_reproduces_fit_output(spark, tables, fitted_dir):
    fitted = JOINED_FEATURES.read(spark, f"{fitted_dir}/joined_features").collect()
    assert fitted and sorted(apply_features(*tables, fitted_dir).collect()) == sorted(
        fitted
    )


def test_cutoff_is_equivalent_to_final_application_per_user(spark, tables, fitted_dir):
    log, *lookup_tables = tables
    before_cutoff_df = log.filter(F.to_date("started_at") < MIDYEAR_TIMESTAMP.date())
    at_cutoff_df = before_cutoff_df.withColumns(
        {
            "application_id": -1 - F.col("application_id"),
            "started_at": F.lit(MIDYEAR_TIMESTAMP.date()).cast("timestamp_ntz"),
        }
    )
    expected = (
        apply_features(before_cutoff_df.union(at_cutoff_df), *lookup_tables, fitted_dir)
        .drop("label")
        .collect()
    )
    with limited(spark, {limits.BLOCK_ROWS: 16}):
        actual = (
            apply_features(*tables, fitted_dir, MIDYEAR_TIMESTAMP.date())
            .drop("label")
            .collect()
        )
    assert expected and sorted(actual) == sorted(expected)


def test_label_is_first_merchant_on_or_after_cutoff(spark, odd_dir, tmp_path):
    actual = features_as_of(spark, odd_dir, str(tmp_path)).select("idx", "label")
    dictionary = spark.read.parquet(str(tmp_path / "features" / "merchant_index"))
    merchant_to_idx = dict(dictionary.select("merchant_id", "merchant_idx").collect())
    log = [
        row for row in read_rows(APPLICATIONS, odd_dir) if row["user_id"] is not None
    ]
    labels = {
        row["user_id"]: len(merchant_to_idx)
        for row in log
        if row["started_at"] < MIDYEAR_TIMESTAMP
    }
    for row in sorted(
        log, key=lambda r: (r["started_at"], r["application_id"]), reverse=True
    ):
        if row["started_at"] >= MIDYEAR_TIMESTAMP and row["user_id"] in labels:
            labels[row["user_id"]] = merchant_to_idx.get(
                row["merchant_id"], len(merchant_to_idx)
            )
    assert len(set(labels.values())) > 2
    assert_same_rows(
        actual, spark.createDataFrame(labels.items(), "idx bigint, label bigint")
    )


def test_future_cutoff_yields_one_inference_row_per_user(
    spark, odd_dir, fitted_dir, tmp_path
):
    paths = [table.path_in(odd_dir) for table in INPUT_TABLES]
    cli.main(
        ["apply-features", *paths, fitted_dir, str(tmp_path), "--cutoff", "2030-01-01"]
    )
    features_df = JOINED_FEATURES.read(spark, str(tmp_path / "joined_features"))
    user_ids = {row["user_id"] for row in read_rows(APPLICATIONS, odd_dir)} - {None}
    expected = [(user_id, DICTIONARY_SIZE) for user_id in sorted(user_ids)]
    assert sorted(features_df.select("idx", "label").collect()) == expected


def test_empty_log_returns_no_rows(spark, empty_dir):
    assert features_as_of(spark, empty_dir).isEmpty()


def test_apply_features_requires_completed_fit(tables, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished feature table"):
        apply_features(*tables, str(tmp_path), date(2024, 1, 1))
