"""Size limits that control how work is partitioned. Each can be overridden in the Spark config."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Broadcast threshold for lookup tables. Larger tables use a salted shuffle join.
LOOKUP_BYTES = Limit("spark.tillcast.lookupBytes", 64 << 20)

# Per-task memory budget for model embeddings. Those that do not fit are joined to the examples.
MODEL_BYTES = Limit("spark.tillcast.modelBytes", 256 << 20)

# Maximum total state collected by a training or held-out pass when tasks cannot open its files.
PASS_BYTES = Limit("spark.tillcast.passBytes", 32 << 20)

# Maximum size of the linear layers, since every task needs all of their weights.
LAYER_BYTES = Limit("spark.tillcast.layerBytes", 768 << 20)

# Maximum rows per non-skewed user, and per slice that is joined with its embedding rows.
BLOCK_ROWS = Limit("spark.tillcast.blockRows", 32_768)

# Target row count per output file, salted join task, and block of a long sequence.
FILE_ROWS = Limit("spark.tillcast.fileRows", 1_000_000)
