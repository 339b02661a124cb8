"""Spark session settings tuned for these jobs. The jobs also run with any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Training repeats the same few dozen plans, so cache their generated code to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder() -> SparkSession.Builder:
    return SparkSession.builder.appName("tillcast").config(map=SPARK_CONF)
