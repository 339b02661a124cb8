"""Model state stored as a table with one row per matrix row."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.model.arrays import to_lists, to_matrix, to_packed
from tillcast.model.spec import Network
from tillcast.parallel import core_count
from tillcast.sources.storage import exists, require_safe_to_overwrite

# The weights and their first and second Adam moments.
STATE_FIELDS = ("vec", "moment1", "moment2")

# The column type used for matrix rows during training.
PACKED_TYPE = "binary"

# Initial weights are generated in blocks of this many rows, each with its own seed.
INIT_BLOCK_ROWS = 4096


def state_schema(
    vector_type: str = PACKED_TYPE, fields: Sequence[str] = STATE_FIELDS
) -> str:
    return ", ".join(
        ["tensor string, row_no bigint", *[f"{name} {vector_type}" for name in fields]]
    )


def filter_tensors(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.filter(f"tensor IN ({', '.join(map(repr, names)) or 'NULL'})")


def build_tensor_batch(
    tensor: str, row_no: np.ndarray, **fields: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {"tensor": pa.repeat(tensor, len(row_no)), "row_no": row_no, **fields}
    )


def build_state_batch(
    tensor: str, row_no: np.ndarray, state: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Build a batch of packed state rows from the weight matrix and both moment matrices."""
    return build_tensor_batch(
        tensor, row_no, **dict(zip(STATE_FIELDS, map(to_packed, state)))
    )


@dataclass(frozen=True)
class Checkpoint:
    """A network with resolved sizes, its state table and its training progress.

    The table has the columns ``tensor, row_no, vec, moment1, moment2``. Its vectors are arrays
    after import, and packed after saving or training. :meth:`vectors` returns arrays in either
    case. ``path`` is where :meth:`save` wrote the table.
    """

    network: Network
    table: DataFrame
    epochs_done: int = 0
    updates_done: int = 0
    path: str | None = None

    def vectors(
        self,
        fields: Sequence[str] = STATE_FIELDS,
        tensors: Sequence[str] = (),
        element: str = "float",
    ) -> DataFrame:
        """Return the rows of ``tensors`` (default: all), with ``fields`` as ``element`` arrays."""
        df = self.table.select("tensor", "row_no", *fields)
        array_type = f"array<{element}>"
        if tensors:
            df = filter_tensors(df, tensors)
        if not self._is_packed:
            return df.withColumns(
                {name: F.col(name).cast(array_type) for name in fields}
            )
        dtype = {"float": np.float32, "double": np.float64}[element]
        return self._converted(
            df, lambda matrix: to_lists(matrix.astype(dtype)), array_type
        )

    def save(self, path: str) -> Checkpoint:
        """Write the packed table to ``path`` and return a checkpoint with truncated lineage."""
        require_safe_to_overwrite(self.table.sparkSession, path)
        packed_df = (
            self.table
            if self._is_packed
            else self._converted(self.table, to_packed, PACKED_TYPE)
        )
        # Weights are effectively random, so dictionary encoding and compression would not help.
        writer = packed_df.write.option("parquet.enable.dictionary", False)
        writer.parquet(path, mode="overwrite", compression="none")
        return replace(self, table=read_state(packed_df.sparkSession, path), path=path)

    @property
    def is_saved(self) -> bool:
        """Whether the table is a plain read of ``path``, with no further transformations."""
        spark = self.table.sparkSession
        if not self.path or not exists(spark, self.path):
            return False
        return self.table.sameSemantics(read_state(spark, self.path))

    @property
    def _is_packed(self) -> bool:
        return dict(self.table.dtypes)["vec"] == PACKED_TYPE

    def _converted(
        self, df: DataFrame, encode: Callable[[np.ndarray], pa.Array], vector_type: str
    ) -> DataFrame:
        shapes = self.network.shapes()
        fields = [name for name in STATE_FIELDS if name in df.columns]

        def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tensor in pc.unique(batch["tensor"]).to_pylist():
                    tensor_rows, width = (
                        batch.filter(pc.equal(batch["tensor"], tensor)),
                        shapes[tensor][1],
                    )
                    columns = {
                        name: encode(to_matrix(tensor_rows[name], width))
                        for name in fields
                    }
                    yield build_tensor_batch(tensor, tensor_rows["row_no"], **columns)

        return df.mapInArrow(convert, state_schema(vector_type, fields))


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read the state table that :meth:`Checkpoint.save` wrote to ``path``."""
    return spark.read.schema(state_schema()).parquet(path)


def init_checkpoint(spark: SparkSession, network: Network, seed: int) -> Checkpoint:
    """Create a checkpoint with zero moments and random weights generated on the executors.

    Linear layers are uniform within +/- 1 / sqrt(fan_in). Embeddings are standard normal, with a
    last row of zeros. For set features, that row is the trainable padding vector. If it started
    out random, repeated padding would dominate the real entries and deactivate most hidden units.
    """
    shapes = network.shapes()
    blocks = [
        (name, start)
        for name, (n, _) in shapes.items()
        for start in range(0, n, INIT_BLOCK_ROWS)
    ]
    bounds = {
        f"{layer.name}_{suffix}": shapes[f"{layer.name}_weight"][1] ** -0.5
        for layer in network.linear_layers
        for suffix in ("weight", "bias")
    }

    def init_block(block_id: int) -> pa.RecordBatch:
        name, start = blocks[block_id]
        n_rows, width = shapes[name]
        row_no = np.arange(start, min(start + INIT_BLOCK_ROWS, n_rows))
        rng = np.random.default_rng([seed, block_id])
        shape = (len(row_no), width)
        if name in bounds:
            vec = rng.uniform(-bounds[name], bounds[name], shape).astype(np.float32)
        else:
            vec = rng.standard_normal(shape, np.float32)
            vec[row_no == n_rows - 1] = 0
        zeros = np.zeros_like(vec)
        return build_state_batch(name, row_no, [vec, zeros, zeros])

    def init_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(init_block, batch["id"].to_pylist())

    n_partitions = min(1 + len(blocks) - len(shapes), core_count(spark))
    table = spark.range(len(blocks), numPartitions=n_partitions).mapInArrow(
        init_partition, state_schema()
    )
    return Checkpoint(network, table)
