"""Input table definitions and their schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillcast.columns import CATEGORY_COLUMNS, SET_COLUMN, VECTOR_COLUMNS
from tillcast.functions.vectors import VECTOR_TYPE
from tillcast.parallel import core_count
from tillcast.sources.storage import is_file


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: its default name and required columns."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def path_in(self, data_dir: str) -> str:
        return posixpath.join(data_dir, f"{self.name}.parquet")

    def read(
        self, spark: SparkSession, path: str, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table at ``path``, raising if a required column is missing.

        ``columns`` overrides the default required columns.
        """
        df = spark.read.parquet(path)
        actual_columns = set(df.columns)
        missing = [
            name for name in columns or self.columns if name not in actual_columns
        ]
        if missing:
            raise ValueError(
                f"{path} lacks declared columns of {self.name}: {', '.join(missing)}"
            )
        return df

    def count(self, spark: SparkSession, path: str) -> int:
        """Count the rows at ``path`` from the Parquet footers, without scanning column data."""
        return spark.read.schema(self.schema).parquet(path).count()

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path_in(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_delivery: int | None = None
    ) -> DataFrame:
        """Stream the files at ``path``, by default up to one file per core in each micro-batch."""
        if is_file(spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            directory, name = posixpath.split(path)
            path = posixpath.join(directory, "{" + name + "}")
        max_files = files_per_delivery or core_count(spark)
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(path)


_MODEL_COLUMNS = {
    **dict.fromkeys(CATEGORY_COLUMNS, "bigint"),
    SET_COLUMN: "array<bigint>",
    "label": "bigint",
}

APPLICATIONS = Table(
    "applications",
    {
        "application_id": "bigint",
        "user_id": "bigint",
        "merchant_id": "bigint",
        "started_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "captured": "boolean",
        "product_type": "string",
        "amount_requested": "bigint",
        "downpayment_amount": "bigint",
        "loan_amount": "bigint",
        "term": "int",
        "annual_income": "bigint",
        "fico": "int",
        "email": "string",
        "billing_address": "struct<city: string, region: string>",
    },
)
APPLICANTS = Table("applicants", {"user_id": "bigint", "birth_date": "date"})
MERCHANTS = Table(
    "merchants",
    {"merchant_id": "bigint", "merchant_name": "string", "industry": "string"},
)
MERCHANT_INDEX = Table(
    "merchant_index", {"merchant_id": "bigint", "merchant_idx": "bigint"}
)
JOINED_FEATURES = Table(
    "joined_features",
    {"idx": "bigint", **dict.fromkeys(VECTOR_COLUMNS, VECTOR_TYPE), **_MODEL_COLUMNS},
)
EXAMPLE_SHARDS = Table(
    "example_shards",
    {
        "idx": "bigint",
        "split": "string",
        "epoch": "int",
        "file_no": "bigint",
        "row_no": "bigint",
        **_MODEL_COLUMNS,
        "numeric_features": "array<double>",
    },
)
MODEL_WEIGHTS = Table(
    "model_weights",
    {
        "checkpoint_name": "string",
        "tensor": "string",
        "row_no": "bigint",
        "vec": "array<float>",
        "moment1": "array<float>",
        "moment2": "array<float>",
        "epochs_done": "int",
        "updates_done": "bigint",
    },
)
# A joined feature table with user-defined columns, and the networks configured for it.
CUSTOM_FEATURES = Table("custom_features", {"idx": "bigint", "label": "bigint"})
NETWORK_FEATURES = Table(
    "network_features",
    {
        "network_id": "bigint",
        "position": "bigint",
        "feature": "string",
        "kind": "string",
        "width": "int",
        "pooling": "string",
    },
)
NETWORK_LAYERS = Table(
    "network_layers",
    {
        "network_id": "bigint",
        "position": "bigint",
        "layer": "string",
        "kind": "string",
        "width": "int",
        "bias": "boolean",
        "dropout": "double",
    },
)
NETWORK_WEIGHTS = Table(
    "network_weights", {"network_id": "bigint", **MODEL_WEIGHTS.columns}
)
BATCH_SCORES = Table(
    "batch_scores",
    {
        "run_id": "bigint",
        "epoch": "int",
        "step": "bigint",
        "idx": "bigint",
        "label": "bigint",
        "scores": "array<float>",
    },
)
STEP_LOGS = Table(
    "step_logs",
    {
        "run_id": "bigint",
        "phase": "string",
        "epoch": "int",
        "step": "bigint",
        "loss": "double",
        "accuracy": "double",
        "logged_at": "timestamp_ntz",
    },
)


def count_classes(spark: SparkSession, data_dir: str) -> int:
    """Return the size of the merchant index, which is also the class ID for unknown merchants."""
    return MERCHANT_INDEX.count(spark, MERCHANT_INDEX.path_in(data_dir))
