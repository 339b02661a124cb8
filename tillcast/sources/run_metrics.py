"""Read and write each run's best and last validation accuracy as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.sources.checkpoints import BEST, LAST
from tillcast.sources.storage import require_safe_to_overwrite


def write_run_metrics(summaries: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``slot=best`` and ``slot=last`` partitions.

    Each partition has one record per run, omitting runs that have no epoch for that slot.
    """
    require_safe_to_overwrite(summaries.sparkSession, path)
    slot_structs = [
        F.struct(
            F.lit(slot).alias("slot"),
            F.col(f"{slot}_epoch").alias("epoch"),
            F.col(f"{slot}_accuracy").alias("accuracy"),
        )
        for slot in (BEST, LAST)
    ]
    metrics_df = summaries.select("run_id", F.inline(F.array(*slot_structs))).dropna(
        subset="epoch"
    )
    writer = metrics_df.write.partitionBy("slot").option(
        "partitionOverwriteMode", "static"
    )
    writer.json(path, mode="overwrite", ignoreNullFields=False)


def read_run_metrics(spark: SparkSession, path: str) -> DataFrame:
    metrics_df = spark.read.json(
        path, schema="run_id bigint, epoch int, accuracy double, slot string"
    )
    return metrics_df.select("run_id", "slot", "epoch", "accuracy")
