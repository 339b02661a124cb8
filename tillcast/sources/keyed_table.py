"""A versioned Parquet table with one current row per key and idempotent upserts by batch ID."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.sources.storage import (
    read_json,
    delete_owned_dir,
    replace_table,
    write_json,
)


def _add_to_ranges(ranges: list[list[int]], value: int) -> list[list[int]]:
    """Add ``value`` to a set of integers stored as inclusive ranges, merging adjacent ranges."""
    merged = []
    for start, end in sorted([*ranges, [value, value]]):
        if merged and start == merged[-1][1] + 1:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


class KeyedTable:
    """A merge-on-read table that stores each batch's changed rows as a new version.

    Reads return the latest row per key. A version is committed once ``versions.json`` lists it, so
    readers never see a partial write. That file also records committed batch IDs (``delivery``).
    Batches may arrive in any order, and replaying one is a no-op, so retries are safe.

    The table is compacted after ``max_versions`` versions. A writer deletes only its own superseded
    versions, and waits one batch before doing so to let in-flight reads finish.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_versions: int = 16
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.max_versions = max_versions
        self._own_versions: set[int] = set()

    def versions(self) -> list[int]:
        return self._index()["versions"]

    def holds(self, delivery: int) -> bool:
        return any(
            start <= delivery <= end for start, end in self._index()["deliveries"]
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, with the ``version`` that last changed it.

        If given, ``matching`` filters the result by a semi join on the key columns it contains.
        """
        version_dirs = [self._folder(version) for version in self.versions()]
        if not version_dirs:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        rows = self.spark.read.parquet(*version_dirs)
        if matching is not None:
            rows = rows.join(matching.distinct(), matching.columns, "left_semi")
        return rows if len(version_dirs) == 1 else self._newest(rows)

    def latest_changes(self) -> DataFrame:
        """Return the rows written by the most recent batch."""
        version = self.versions()[-1]
        return self.spark.read.parquet(self._folder(version)).filter(
            F.col("version") == version
        )

    def replace(self, rows: DataFrame, delivery: int) -> None:
        """Overwrite the table with ``rows``."""
        self._take(rows, delivery, is_whole=True)

    def upsert(self, rows: DataFrame, delivery: int) -> None:
        """Insert or update ``rows`` by key. Keys must be unique within ``rows``."""
        self._take(rows, delivery, is_whole=False)

    def _take(self, rows: DataFrame, delivery: int, is_whole: bool) -> None:
        if self.holds(delivery):
            return
        index = self._index()
        previous_versions = index["versions"]
        version = max(previous_versions, default=-1) + 1
        rows = rows.withColumn("version", F.lit(version).cast("long"))
        if not is_whole and len(previous_versions) >= self.max_versions:
            rows = self._newest(rows.unionByName(self.read()))
            is_whole = True
        replace_table(rows, self._folder(version))
        index["versions"] = [version] if is_whole else [*previous_versions, version]
        index["deliveries"] = _add_to_ranges(index["deliveries"], delivery)
        write_json(self.spark, f"{self.path}/versions.json", index)

        for superseded in self._own_versions - set(previous_versions):
            delete_owned_dir(self.spark, self._folder(superseded))
        self._own_versions = self._own_versions & set(previous_versions) | {version}

    def _index(self) -> dict:
        empty_index = {"versions": [], "deliveries": []}
        return read_json(self.spark, f"{self.path}/versions.json", default=empty_index)

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:08d}"

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
