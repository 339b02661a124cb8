"""Shard files of prepared examples, partitioned by split, epoch and file number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEY, PASS_KEY, ROW_KEY
from tillcast.sources.storage import replace_table

# A row group is read by a single task, so one row group per file lets a task train on a whole file.
SINGLE_ROW_GROUP_OPTIONS = {"parquet.block.size": 256 << 20}


def write_shards(partitioned_df: DataFrame, path: str) -> DataFrame:
    """Write rows that are already partitioned and sorted by file, and return the stored table."""
    return replace_table(
        partitioned_df, path, *FILE_KEY, options=SINGLE_ROW_GROUP_OPTIONS
    )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    """Sort each partition by row key so that a partitioned write preserves the order.

    Spark optimises constants out of a sort. If one is a partition column, the writer substitutes
    its own sort, which omits ``row_no``. Passing the partition columns through a generator prevents
    this, because generator output is never treated as constant.
    """
    data_cols = [name for name in df.columns if name not in FILE_KEY]
    keyed_df = df.select(*data_cols, F.inline(F.array(F.struct(*FILE_KEY))))
    return keyed_df.sortWithinPartitions(*ROW_KEY)


def copy_shards(examples: DataFrame, path: str) -> DataFrame:
    """Write examples using the file assignment and row order given by their row keys.

    Each file is written by a single task, so uneven file sizes in the input cause task skew.
    """
    num_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_shards(
        _sort_within_partitions(examples.repartition(num_partitions, *FILE_KEY)), path
    )


def build_shard_manifest(stored_df: DataFrame) -> DataFrame:
    """Build a manifest with one row per data file, including its position in read order.

    ``stored_df`` must be read directly from files. Paths come from the scan's metadata, so marker
    and checksum files never appear. ``shard`` is null unless data preparation laid out the files.
    """
    shard = F.max("shard") if "shard" in stored_df.columns else F.lit(None).cast("int")
    files = stored_df.groupBy(*FILE_KEY, F.col("_metadata.file_path").alias("path"))
    files = files.agg(F.count("*").alias("n_rows"), shard.alias("shard"))
    rank = (
        F.dense_rank()
        .over(Window.partitionBy(*PASS_KEY).orderBy("file_no"))
        .cast("long")
    )
    return files.select(
        *FILE_KEY, (rank - 1).alias("position"), "n_rows", "path", "shard"
    )


def relative_shard_path(path_col: str) -> Column:
    """Return a data file's path relative to the table root, so it stays valid after a move."""
    relative_path = F.regexp_extract(path_col, "^.*/(split=[^/]*/epoch=[^/]*/.*)$", 1)
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def compare_with_manifest(
    spark: SparkSession, path: str, manifest: DataFrame
) -> DataFrame:
    """Reconcile the files at ``path`` with the manifest, for each split and epoch it lists.

    Counts expected (``n_listed``), missing (``n_missing``) and unexpected (``n_stray``) files. Only
    file metadata is read. Marker and checksum files are ignored.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    actual_files = reader.load(path).select(
        relative_shard_path("_metadata.file_path").alias("file"), "length"
    )
    expected_files = manifest.select(
        relative_shard_path("path").alias("file"), *PASS_KEY
    )
    files_by_pass = expected_files.join(actual_files, "file", "full").groupBy(
        F.substring_index("file", "/", 2)
    )
    counts = files_by_pass.agg(
        *[F.max(name).alias(name) for name in PASS_KEY],
        F.count("split").alias("n_listed"),
        F.count_if(F.isnull("length")).alias("n_missing"),
        F.count_if(F.isnull("split")).alias("n_stray"),
    )
    return counts.filter("n_listed > 0").select(
        *PASS_KEY, "n_listed", "n_missing", "n_stray"
    )
