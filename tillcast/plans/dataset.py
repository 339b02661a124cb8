"""Prepared examples and the metadata needed to train on them.

::

    <dataset>/examples/split=train/epoch=0/file_no=0/...
    <dataset>/quarantine/
    <dataset>/metadata/dataset.json      parameters, sizes, vocabularies and layers
    <dataset>/metadata/manifest/         one row per data file
    <dataset>/metadata/class_weights/    one row per merchant
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.columns import PASS_KEY, ROW_KEY, SET_COLUMN, SPLITS, TRAIN
from tillcast.model.rounds import PassShape
from tillcast.model.spec import Network
from tillcast.operators.class_weights import class_weights, count_items
from tillcast.operators.splits import one_pass
from tillcast.operators.vocabulary import compute_vocab_sizes
from tillcast.parallel import run_concurrently
from tillcast.params import Params
from tillcast.sources.shards import (
    compare_with_manifest,
    build_shard_manifest,
    relative_shard_path,
)
from tillcast.sources.storage import (
    exists,
    materialize,
    read_json,
    replace_table,
    create_small_dataframe,
    write_json,
)
from tillcast.sources.tables import EXAMPLE_SHARDS, MERCHANT_INDEX

MANIFEST_SCHEMA = (
    "split string, epoch int, file_no bigint, position bigint, n_rows bigint, path string, "
    "shard int"
)
CLASS_WEIGHT_SCHEMA = (
    "item_id bigint, n bigint, weight double, normalized_weight double"
)


@dataclass(frozen=True)
class Metadata:
    """Dataset metadata, stored as JSON if small and as tables if it grows with the data."""

    params: Params
    network: Network
    pass_sizes: dict[tuple[str, int], int]
    file_counts: dict[tuple[str, int], int]
    epoch_shapes: dict[int, PassShape]
    schema: StructType
    manifest: DataFrame
    class_weights: DataFrame

    @property
    def split_sizes(self) -> dict[str, int]:
        return {split: self.pass_sizes.get((split, 0), 0) for split in SPLITS}


def invalidate_metadata(spark: SparkSession, metadata_dir: str) -> None:
    """Mark existing metadata as incomplete. Call this before overwriting the data it describes."""
    write_json(spark, f"{metadata_dir}/dataset.json", {"complete": False})


def has_metadata(spark: SparkSession, metadata_dir: str) -> bool:
    return read_json(spark, f"{metadata_dir}/dataset.json", default={}).get(
        "complete", False
    )


def _compute_class_weights(train: DataFrame) -> DataFrame:
    """Compute class weights from the merchant sets, or from the labels if that column is absent."""
    return class_weights(
        count_items(train, SET_COLUMN if SET_COLUMN in train.columns else "label")
    )


def save_metadata(
    examples: DataFrame,
    n_classes: int,
    params: Params,
    network: Network,
    metadata_dir: str,
) -> None:
    """Compute metadata for ``examples`` and overwrite the contents of ``metadata_dir``.

    ``examples`` must be read directly from files.
    """
    spark = examples.sparkSession
    train = one_pass(examples)
    invalidate_metadata(spark, metadata_dir)

    def save_manifest() -> list[dict]:
        manifest = replace_table(
            build_shard_manifest(examples), f"{metadata_dir}/manifest"
        )
        pass_stats = manifest.groupBy(*PASS_KEY).agg(
            F.sum("n_rows").alias("n_rows"),
            (F.max("position") + 1).alias("n_files"),
            F.expr("max(if(shard IS NULL, 0, file_no + 1))").alias("n_even_files"),
        )
        return [row.asDict() for row in sorted(pass_stats.collect())]

    pass_stats, vocab_sizes, _ = run_concurrently(
        spark,
        save_manifest,
        lambda: compute_vocab_sizes(
            train, [feature.name for feature in network.categories]
        ),
        lambda: replace_table(
            _compute_class_weights(train), f"{metadata_dir}/class_weights"
        ),
    )
    network = network.sized(vocab_sizes, n_classes)
    document = {
        "complete": True,
        "params": params.to_dict(),
        "merchant_count": n_classes,
        "passes": pass_stats,
        "network": network.to_dict(),
        "layer_sizes": network.layer_shapes(),
        "schema": examples.schema.jsonValue(),
    }
    write_json(spark, f"{metadata_dir}/dataset.json", document)


def load_metadata(spark: SparkSession, metadata_dir: str) -> Metadata:
    document = read_json(spark, f"{metadata_dir}/dataset.json")
    if not document["complete"]:
        raise FileNotFoundError(f"the job that wrote {metadata_dir} did not finish")
    pass_stats = {
        (entry["split"], entry["epoch"]): entry for entry in document["passes"]
    }
    return Metadata(
        Params(**document["params"]),
        Network.from_dict(document["network"]),
        {key: entry["n_rows"] for key, entry in pass_stats.items()},
        {key: entry["n_files"] for key, entry in pass_stats.items()},
        {
            epoch: PassShape(entry["n_rows"], entry["n_even_files"])
            for (split, epoch), entry in pass_stats.items()
            if split == TRAIN
        },
        StructType.fromJson(document["schema"]),
        spark.read.schema(MANIFEST_SCHEMA).parquet(f"{metadata_dir}/manifest"),
        spark.read.schema(CLASS_WEIGHT_SCHEMA).parquet(f"{metadata_dir}/class_weights"),
    )


class Dataset:
    """A table of prepared examples with lazily computed statistics."""

    network, params = Network(), Params()

    def __init__(self, examples: DataFrame, n_classes: int | None = None) -> None:
        self.spark = examples.sparkSession
        self.examples = examples
        self.n_classes = n_classes
        self._vocab_sizes: dict[str, int] = {}

    def passes(self, predicate: Column) -> DataFrame:
        """Return the rows that match a predicate on ``split`` and ``epoch``."""
        return self.examples.filter(predicate)

    def one_pass(self, split: str = TRAIN, epoch: int = 0) -> DataFrame:
        return self.passes((F.col("split") == split) & (F.col("epoch") == epoch))

    @cached_property
    def epoch_shapes(self) -> dict[int, PassShape]:
        """The size of each stored copy of the training split, ordered by epoch."""
        counts = self.passes(F.col("split") == TRAIN).groupBy("epoch").count().collect()
        return {epoch: PassShape(n_rows) for epoch, n_rows in sorted(counts)}

    def copy_for(self, epoch: int) -> int:
        """Return the stored epoch to read, cycling through earlier ones if ``epoch`` is missing."""
        available = [
            stored_epoch for stored_epoch in self.epoch_shapes if stored_epoch <= epoch
        ]
        return (
            epoch
            if epoch in available or not available
            else available[epoch % len(available)]
        )

    @cached_property
    def class_weights(self) -> DataFrame:
        return materialize(_compute_class_weights(self.one_pass()), "class-weights")

    def vocab_sizes(self, columns: Sequence[str]) -> dict[str, int]:
        if uncached := [name for name in columns if name not in self._vocab_sizes]:
            self._vocab_sizes |= compute_vocab_sizes(self.one_pass(), uncached)
        return {name: self._vocab_sizes[name] for name in columns}

    def size_network(self, network: Network) -> Network:
        if not self.n_classes:
            raise ValueError(
                "a new model needs a merchant dictionary with at least one merchant"
            )
        columns = [feature.name for feature in network.categories]
        return network.sized(self.vocab_sizes(columns), self.n_classes)


class StoredDataset(Dataset):
    """A dataset with saved metadata. Reads only files in the manifest, with no directory scan."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._table = f"{path}/examples"
        self.metadata = metadata = load_metadata(spark, f"{path}/metadata")
        self.network = metadata.network
        self.params = metadata.params
        self.epoch_shapes = metadata.epoch_shapes
        self.class_weights = metadata.class_weights
        self.n_classes = self.network.n_classes
        self._vocab_sizes = {
            feature.name: feature.size for feature in self.network.categories
        }

    @cached_property
    def examples(self) -> DataFrame:
        return self.passes(F.lit(True))

    def passes(self, predicate: Column) -> DataFrame:
        """Read only the matching passes' files, raising ``FileNotFoundError`` if any is missing."""
        files = (
            self.metadata.manifest.filter(predicate)
            .select(relative_shard_path("path"))
            .collect()
        )
        schema = self.metadata.schema
        if not files:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        reader = self.spark.read.schema(schema).option("basePath", self._table)
        try:
            return reader.parquet(*[f"{self._table}/{file}" for (file,) in files])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing_path = error.getMessageParameters()["path"]
            raise FileNotFoundError(
                f"a listed data file is missing: {missing_path}"
            ) from None

    def check_files(self) -> DataFrame:
        """Check files against the manifest, counting listed, missing and unlisted ones per pass."""
        return compare_with_manifest(self.spark, self._table, self.metadata.manifest)

    def size_network(self, network: Network) -> Network:
        if network.numbers not in ((), self.network.numbers):
            raise ValueError("the dataset was prepared from other numeric columns")
        return super().size_network(network)


def open_dataset(
    spark: SparkSession, path: str, dictionary_path: str | None = None
) -> Dataset:
    """Open a prepared dataset, or a plain table of examples with its merchant dictionary."""
    if exists(spark, f"{path}/metadata"):
        return StoredDataset(spark, path)
    examples, n_classes = run_concurrently(
        spark,
        lambda: EXAMPLE_SHARDS.read(spark, path, [*ROW_KEY, "idx", "label"]),
        lambda: (
            MERCHANT_INDEX.count(spark, dictionary_path) if dictionary_path else None
        ),
    )
    return Dataset(examples, n_classes)
