"""Directory, table and small JSON file helpers for any file system Spark is configured to use."""

from __future__ import annotations

import json
import math
import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark does not divide a file into splits smaller than this.
MIN_SPLIT_BYTES = 4 << 20

# Entries Spark writes to a table directory: data files, partitions, markers and their checksums.
TABLE_ENTRIES_GLOB = "{part-*,*=*,_*,.spark-staging-*,.*.crc}"

_scratch_dirs_to_delete: ContextVar[list[str] | None] = ContextVar(
    "scratch_to_release", default=None
)


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _resolve_document_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Resolve a path, bypassing Hadoop checksums for local files so they can be edited by hand."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.getUri().getScheme() == "file" and "getRawFileSystem" in dir(
        file_system
    ):
        file_system = file_system.getRawFileSystem()
    return file_system, hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def input_files(rows: DataFrame) -> Sequence[str]:
    """Like ``rows.inputFiles()``, but counting the files does not need one JVM call per file."""
    return rows._jdf.inputFiles()


def list_local_input_files(rows: DataFrame) -> list[str]:
    """Return the input files of ``rows`` as local paths, or an empty list if any is not local."""
    uris = [urlsplit(uri) for uri in input_files(rows)]
    all_local = all(uri.scheme == "file" for uri in uris)
    return [unquote(uri.path) for uri in uris] if all_local else []


def _count_file_splits(spark: SparkSession, uri: str) -> int:
    """Return the maximum number of splits for a file. A Parquet row group cannot be split."""
    file_system, path = _resolve_path(spark, unquote(uri))
    n_splits = math.ceil(file_system.getFileStatus(path).getLen() / MIN_SPLIT_BYTES)
    if n_splits <= 1 or not uri.endswith(".parquet"):
        return n_splits
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return min(
        n_splits, reader.readFooter(file_system.getConf(), path).getBlocks().size()
    )


def can_read_in_parallel(rows: DataFrame, tasks: int) -> bool:
    """Return whether the input files of ``rows`` can be split across at least ``tasks`` tasks."""
    uris = input_files(rows)
    return (
        len(uris) >= tasks
        or sum(_count_file_splits(rows.sparkSession, u) for u in uris) >= tasks
    )


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a temporary folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillcast-"))
    return context.getCheckpointDir()


def _new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared root."""
    return posixpath.join(get_shared_root(spark), f"{name}-{uuid.uuid4().hex}")


def resolve_output_dir(spark: SparkSession, name: str, parent: str | None) -> str:
    """Return ``parent/name``, or a unique path under the shared root if no parent is given."""
    return posixpath.join(parent, name) if parent else _new_shared_path(spark, name)


def _create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a directory for intermediate data that is deleted when the application exits."""
    scratch_dir = _new_shared_path(spark, name)
    file_system, hadoop_path = _resolve_path(spark, scratch_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def delete_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Only use on one the caller named and wrote in this run."""
    file_system, hadoop_path = _resolve_path(spark, directory)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_space(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new directory for large intermediate data, and delete it when the block exits."""
    scratch_dir = _create_scratch_dir(spark, name)
    try:
        yield scratch_dir
    finally:
        delete_owned_dir(spark, scratch_dir)


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all data that the current thread materialized inside the block."""
    token = _scratch_dirs_to_delete.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scratch_dirs_to_delete.reset(token)
        for scratch_dir in scratch_dirs:
            delete_owned_dir(spark, scratch_dir)


def require_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a complete or partial Spark-written table.

    Overwriting clears the directory first, so a mistyped path would delete unrelated data.
    """
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    table_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        TABLE_ENTRIES_GLOB
    )
    n_entries = len(file_system.listStatus(hadoop_path, table_filter))
    if file_system.isFile(hadoop_path) or n_entries < len(
        file_system.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{path} holds more than an earlier output, and is not replaced"
        )


def replace_table(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Overwrite a Parquet table with ``rows``, and return a DataFrame that reads it back."""
    require_safe_to_overwrite(rows.sparkSession, path)
    writer = rows.write.option("partitionOverwriteMode", "static").options(
        **options or {}
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Compute ``rows`` once and write it to shared storage, so it survives executor loss."""
    return materialize_result(rows.sparkSession, lambda: rows, name)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``job``, then delete any intermediate data it materialized."""
    scratch_dir = _create_scratch_dir(spark, name)
    outer_scope_dirs = _scratch_dirs_to_delete.get()
    if outer_scope_dirs is not None:
        outer_scope_dirs.append(scratch_dir)
    with releasing_scratch(spark):
        return replace_table(job(), f"{scratch_dir}/rows")


def create_small_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, such as per-checkpoint metrics."""
    struct_type = StructType.fromDDL(schema)
    records = pa.Table.from_pylist(list(records), to_arrow_schema(struct_type))
    return spark.createDataFrame(records, struct_type)


def _backup_path(path: str) -> str:
    directory, name = posixpath.split(path)
    return posixpath.join(directory, f".{name}.copy")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Overwrite a JSON file so that either the old or the new version is readable after a crash.

    Object stores have no atomic rename, so a backup copy is fully written first instead.
    """
    content = (json.dumps(document, indent=2) + "\n").encode()
    for target in (_backup_path(path), path):
        file_system, hadoop_path = _resolve_document_path(spark, target)
        stream = file_system.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_document_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read a JSON file. If it is missing, return ``default``, or raise if no default is given."""
    if not exists(spark, path):
        if default is None:
            raise FileNotFoundError(f"no such file: {path}")
        return default
    try:
        return json.loads(_read_bytes(spark, path))
    except json.JSONDecodeError:
        if not exists(spark, _backup_path(path)):
            raise
        return json.loads(_read_bytes(spark, _backup_path(path)))
