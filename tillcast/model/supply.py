"""Distribute model weights to the Spark tasks that process examples.

Every task needs all linear layers in full, so layers over a size limit are rejected. Embedding
tables grow with the data. They are replicated to every task, smallest first, up to a memory budget,
and the rest stay distributed. In that case the examples are split into slices, and each slice is
joined with only the embedding rows it references. This is transparent to tasks.

Tasks read replicated tensors directly from the checkpoint files, bypassing the driver. If the files
are not accessible, the tensors are broadcast, or also joined if they exceed the caller's driver
memory budget.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.functions.ids import in_range_or_default_sql, padded_set_sql
from tillcast.functions.integers import int_div
from tillcast.limits import BLOCK_ROWS, LAYER_BYTES, MODEL_BYTES
from tillcast.model.arithmetic import Batch
from tillcast.model.arrays import to_matrix
from tillcast.model.checkpoint import Checkpoint, filter_tensors
from tillcast.model.spec import Network
from tillcast.sources.storage import materialize, list_local_input_files

SLICE_COLUMN = "_slice"

# Maximum rows per Arrow batch when passing a joined slice to its task.
CHUNK_ROWS = 10_000

Shapes = dict[str, tuple[int, int]]


class Tensor(NamedTuple):
    """A subset of tensor rows, sorted by ``row_no``. ``values`` is indexed [field, row, element].

    For an embedding, the subset always includes the last row, which represents unknown ids.
    """

    row_no: np.ndarray
    values: np.ndarray


Task = Callable[[dict[str, Tensor], Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def ids_column(feature: str) -> str:
    return f"_ids_{feature}"


def model_input_exprs(network: Network, labelled: bool = True) -> list[str]:
    """Return SQL expressions for the :func:`to_batch` inputs, mapping every id to a valid row."""
    id_exprs = {}
    for f in network.categories:
        id_exprs[f.name] = (
            f"array({in_range_or_default_sql(f'`{f.name}`', f.size - 1, f.size - 1)})"
        )
    for f in network.sets:
        # Padding beyond the first `kept` entries is constant across rows, so the task adds it.
        id_exprs[f.name] = padded_set_sql(f.source, f.size - 1, f.kept, f.kept)
    numeric_expr = "numeric_features" if network.n_numbers else "array()"
    label_expr = (
        in_range_or_default_sql("label", network.n_classes, -1) if labelled else "-1"
    )
    return [
        *[
            f"{expression} AS `{ids_column(name)}`"
            for name, expression in id_exprs.items()
        ],
        f"CAST({numeric_expr} AS array<double>) AS _numbers",
        f"{label_expr} AS _label",
    ]


def to_batch(
    network: Network, tensors: dict[str, Tensor], rows: pa.RecordBatch
) -> Batch:
    """Convert encoded rows to NumPy arrays, remapping ids to task-local tensor indices."""

    def to_local_indices(name: str, max_items: int, padded_length: int) -> np.ndarray:
        row_numbers = tensors[name].row_no
        indices = np.full((len(rows), padded_length), len(row_numbers) - 1)
        indices[:, :max_items] = np.searchsorted(
            row_numbers, to_matrix(rows[ids_column(name)], max_items)
        )
        return indices

    ids = {f.name: to_local_indices(f.name, 1, 1) for f in network.categories}
    ids |= {f.name: to_local_indices(f.name, f.kept, f.padded) for f in network.sets}
    return Batch(
        ids, to_matrix(rows["_numbers"], network.n_numbers), np.asarray(rows["_label"])
    )


def _to_tensors(
    table: pa.Table, shapes: Shapes, fields: Sequence[str], dtype: type
) -> dict[str, Tensor]:
    tensors = {}
    for name, (_, width) in shapes.items():
        tensor_rows = table.filter(pc.equal(table["tensor"], name)).sort_by("row_no")
        values = np.array(
            [to_matrix(tensor_rows[field], width) for field in fields], dtype
        )
        tensors[name] = Tensor(np.asarray(tensor_rows["row_no"]), values)
    return tensors


def _read_tensors(
    files: Sequence[str], shapes: Shapes, fields: Sequence[str], dtype: type
) -> dict[str, Tensor]:
    def read_file(path: str) -> pa.Table:
        with pq.ParquetFile(path) as file:
            return file.read(["tensor", "row_no", *fields], use_threads=False)

    return _to_tensors(pa.concat_tables(map(read_file, files)), shapes, fields, dtype)


def _divide(shapes: Shapes, capacity: int) -> tuple[Shapes, Shapes]:
    """Greedily split tensors, in order, into those that fit ``capacity`` weights and the rest."""
    selected, overflow = {}, {}
    for name, shape in shapes.items():
        if math.prod(shape) <= capacity:
            selected[name], capacity = shape, capacity - math.prod(shape)
        else:
            overflow[name] = shape
    return selected, overflow


class WeightProvider:
    """Provides a checkpoint's ``fields`` to tasks as arrays of ``dtype``.

    At most ``driver_bytes`` are collected to the driver. A saved checkpoint must remain at its
    path until the results of :meth:`map` are computed.
    """

    def __init__(
        self,
        checkpoint: Checkpoint,
        fields: Sequence[str] = ("vec",),
        dtype: type = np.float64,
        with_layers: bool = True,
        driver_bytes: float = math.inf,
    ) -> None:
        spark = checkpoint.table.sparkSession
        network = checkpoint.network
        self._network = network
        self._fields = fields
        self._dtype = dtype
        self._table = checkpoint.table.select("tensor", "row_no", *fields)

        layers = network.layer_shapes() if with_layers else {}
        weight_bytes = len(fields) * np.dtype(dtype).itemsize
        layer_bytes = weight_bytes * sum(map(math.prod, layers.values()))
        if layer_bytes > LAYER_BYTES.of(spark):
            raise ValueError(
                f"the linear layers take {layer_bytes} bytes, over {LAYER_BYTES.key}"
            )
        embeddings = sorted(
            network.embedding_shapes().items(), key=lambda e: math.prod(e[1])
        )
        replicated, self._joined = _divide(
            dict(embeddings), MODEL_BYTES.of(spark) // weight_bytes
        )
        replicated |= layers

        files = list_local_input_files(self._table) if checkpoint.is_saved else []
        if files and self._joined:
            # Write a filtered copy so that tasks do not have to scan the large embeddings.
            files = list_local_input_files(
                materialize(filter_tensors(self._table, replicated), "held-weights")
            )
        self._broadcast = None
        if files:
            self._held = partial(_read_tensors, files, replicated, fields, dtype)
        elif weight_bytes * sum(map(math.prod, replicated.values())) > driver_bytes:
            self._held, self._joined = dict, self._joined | replicated
        else:
            tensors = _to_tensors(
                filter_tensors(self._table, replicated).toArrow(),
                replicated,
                fields,
                dtype,
            )
            # Broadcast plain tuples, since executors cannot unpickle classes they do not have.
            broadcast = spark.sparkContext.broadcast(
                {n: tuple(t) for n, t in tensors.items()}
            )
            self._broadcast = broadcast
            self._held = lambda: {
                name: Tensor(*parts) for name, parts in broadcast.value.items()
            }

    def __enter__(self) -> WeightProvider:
        return self

    def __exit__(self, *_: object) -> None:
        """Destroy the broadcast. Results of :meth:`map` must already be materialized."""
        if self._broadcast:
            self._broadcast.destroy()

    def map(
        self,
        encoded_df: DataFrame,
        task: Task,
        schema: str | StructType,
        sort_keys: Sequence[str] = (),
    ) -> DataFrame:
        """Run ``task`` over a DataFrame with the columns from :func:`model_input_exprs`.

        If ``sort_keys`` is given, the input must include ``SLICE_COLUMN``, with each slice
        contiguous and sorted by those keys. The task receives the rows in the same order.
        """
        spark = encoded_df.sparkSession
        load_replicated = self._held
        if not self._joined:
            return encoded_df.mapInArrow(
                lambda batches: iter(task(load_replicated(), batches)), schema
            )

        if not sort_keys:
            # Generated row ids can change on task retry, so materialize the slice assignment first.
            slice_no = int_div(F.monotonically_increasing_id(), BLOCK_ROWS.of(spark))
            encoded_df = materialize(
                encoded_df.withColumn(SLICE_COLUMN, slice_no), "slices"
            )
        shapes = self._joined
        fields = self._fields
        dtype = self._dtype

        def run_slice(rows: pa.Table, weights: pa.Table) -> pa.Table:
            tensors = load_replicated() | _to_tensors(weights, shapes, fields, dtype)
            rows = (
                rows.sort_by([(name, "ascending") for name in sort_keys])
                if sort_keys
                else rows
            )
            return pa.Table.from_batches(task(tensors, rows.to_batches(CHUNK_ROWS)))

        weights = self._rows_used(encoded_df).groupBy(SLICE_COLUMN)
        return (
            encoded_df.groupBy(SLICE_COLUMN)
            .cogroup(weights)
            .applyInArrow(run_slice, schema)
        )

    def _rows_used(self, encoded_df: DataFrame) -> DataFrame:
        """Return the rows of the joined tensors that each slice needs.

        These always include the last row of an embedding and every row of a linear layer.
        Join keys are deduplicated per slice, so a frequently used row is fetched only once.
        """

        def build_join_keys(slices_df: DataFrame, map_args: list[Column]) -> DataFrame:
            by_tensor = F.explode(F.create_map(*map_args)).alias("tensor", "ids")
            ids_df = slices_df.select(F.col(SLICE_COLUMN).alias("_asker"), by_tensor)
            return ids_df.select("_asker", "tensor", F.explode("ids").alias("row_no"))

        embedding_args = []
        layer_args = []
        layers = self._network.layer_shapes()
        for name, (n_rows, _) in self._joined.items():
            if name in layers:
                layer_args += [F.lit(name), F.sequence(F.lit(0), F.lit(n_rows - 1))]
            else:
                embedding_args += [
                    F.lit(name),
                    F.array_append(ids_column(name), n_rows - 1),
                ]
        key_dfs = (
            [build_join_keys(encoded_df, embedding_args).distinct()]
            if embedding_args
            else []
        )
        if layer_args:
            key_dfs.append(
                build_join_keys(encoded_df.select(SLICE_COLUMN).distinct(), layer_args)
            )
        return (
            reduce(DataFrame.union, key_dfs)
            .join(self._table.hint("merge"), ["tensor", "row_no"])
            .withColumnRenamed("_asker", SLICE_COLUMN)
        )
