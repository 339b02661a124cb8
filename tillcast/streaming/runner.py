"""Shared helpers for starting streaming queries and writing their output."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillcast.sources.keyed_table import KeyedTable
from tillcast.sources.storage import exists, write_json

# These jobs accept arbitrarily late data, so state is never evicted. State that grows with the
# input is kept on disk in RocksDB, and only its changelog is uploaded after each micro-batch.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    interval: str | None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start ``writer`` without overriding any state store settings already set on the session.

    Raises if a previously started job has lost its checkpoint: batch IDs would restart from zero,
    and new micro-batches would be mistaken for those already committed.
    """
    checkpoint_dir = f"{output_dir}/progress"
    marker_path = f"{output_dir}/stream.json"
    if exists(spark, marker_path) and not exists(spark, checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone: start the job in a new folder"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)
    # A query copies the session config on start, so the settings can be reverted right after.
    with _query_start_lock:
        unset_keys = [
            key
            for key in ROCKSDB_STATE_STORE_CONF
            if large_state and spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, ROCKSDB_STATE_STORE_CONF[key])
            query = writer.start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
    write_json(spark, marker_path, {"id": query.id})
    return query


def upsert_changes(table: KeyedTable, changed: DataFrame, delivery: int) -> None:
    """Upsert a stateful operator's output for a micro-batch exactly once."""
    if table.holds(delivery):
        # This batch was committed before a restart, but state only advances if it is evaluated.
        changed.write.format("noop").mode("append").save()
    else:
        table.upsert(changed, delivery)
