"""The order in which a trainer consumes a pass: files, readers, batches and steps.

The files of a pass go to the readers in consecutive runs. Each reader cuts its rows into batches,
across file ends. The readers take turns to hand over a batch, and a reader that has run out is
skipped. All of this is arithmetic on row counts, so no pass, reader or file meets in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import FILE_KEY, PASS_KEY
from tillcast.functions.integers import ceil_div, int_div
from tillcast.operators.lookup import lookup_join, estimate_row_bytes
from tillcast.operators.ordering import rank_rows, sum_preceding
from tillcast.sources.storage import materialize


def _require_positive(**counts: int) -> None:
    for name, count in counts.items():
        if count < 1:
            raise ValueError(f"{name} must be at least 1, not {count}")


def _files(examples: DataFrame) -> DataFrame:
    """The row count of each file, and its ``place`` in its pass."""
    has_gaps = (F.min("row_no") != 0) | (F.max("row_no") != F.count("*") - 1)
    place = F.dense_rank().over(Window.partitionBy(*PASS_KEY).orderBy("file_no")) - 1
    return (
        examples.groupBy(*FILE_KEY)
        .agg(F.count("*").alias("n_rows"), has_gaps.alias("has_gaps"))
        .withColumn("place", place)
    )


def _with_readers(files: DataFrame, readers: int) -> DataFrame:
    _require_positive(readers=readers)
    n_files = F.max("place").over(Window.partitionBy(*PASS_KEY)) + 1
    reader = int_div(F.col("place"), ceil_div(n_files, readers)).cast("int")
    of_reader = Window.partitionBy(*PASS_KEY, "reader")
    return files.withColumn("reader", reader).withColumns(
        {
            "first_position": sum_preceding("n_rows", of_reader.orderBy("file_no")),
            "reader_rows": F.sum("n_rows").over(of_reader),
        }
    )


def _with_step_budget(files: DataFrame, batch_size: int) -> DataFrame:
    """Add the step budget of the pass, and ``_loads``: the batch count of each of its readers."""
    _require_positive(batch_size=batch_size)
    of_pass = Window.partitionBy(*PASS_KEY)
    load = F.struct(
        "reader", ceil_div(F.col("reader_rows"), batch_size).alias("n_batches")
    )
    return files.withColumns(
        {
            "n_steps": int_div(F.sum("n_rows").over(of_pass), batch_size),
            "_loads": F.collect_list(F.when(F.col("first_position") == 0, load)).over(
                of_pass
            ),
        }
    )


def _step(batch: Column) -> Column:
    """How many batches all readers hand over before this reader's batch number ``batch``."""

    def add_reader(step: Column, other: Column) -> Column:
        turns = batch + (other["reader"] < F.col("reader")).cast("long")
        return step + F.least(other["n_batches"], turns)

    return F.aggregate("_loads", F.lit(0).cast("long"), add_reader)


class _RowIndexer:
    """Numbers rows on from the ``first_position`` that ``locate`` gives to their file.

    Files as this library writes them count their rows from 0 without gaps. A row then only has to
    look up its file, and is not shuffled. Otherwise rows are ranked within blocks of bounded size.
    """

    def __init__(
        self, examples: DataFrame, locate: Callable[[DataFrame], DataFrame]
    ) -> None:
        files = materialize(locate(_files(examples)), "files")
        measures = (
            F.sum("n_rows"),
            F.sum(estimate_row_bytes(files)),
            F.bool_or("has_gaps"),
        )
        measured = files.agg(*measures, F.min("file_no"), F.max("file_no")).first()
        self.n_rows, self._bytes, self._has_gaps, *self._file_range = (
            v or 0 for v in measured
        )
        self._files = files

    def apply(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``position``, and the named ``columns`` of each row's file."""
        # The join implies this filter, but only here does it keep other files from being read.
        rows = rows.filter(F.col("file_no").between(*self._file_range))
        if self._has_gaps:
            ranked = rank_rows(
                rows, FILE_KEY, [F.col("row_no")], "position", self.n_rows
            )
        else:
            ranked = rows.withColumn("position", F.col("row_no"))
        starts = self._files.select(*FILE_KEY, "first_position", *columns)
        located = lookup_join(ranked, starts, *FILE_KEY, table_bytes=self._bytes)
        position = F.col("first_position") + F.col("position")
        return located.withColumn("position", position).drop("first_position")


class Schedule:
    """The readers, batches and steps of some examples, worked out once from their row counts."""

    def __init__(self, examples: DataFrame, batch_size: int, readers: int) -> None:
        self.batch_size = batch_size
        self._numbering = _RowIndexer(
            examples,
            lambda files: _with_step_budget(_with_readers(files, readers), batch_size),
        )
        self.n_rows = self._numbering.n_rows

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``reader``, ``batch``, ``slot``, ``step`` and the pass's step budget ``n_steps``.

        ``rows`` are the examples, or any table with the same row keys, such as their predictions.
        """
        batch = int_div(F.col("position"), self.batch_size)
        slot = (F.col("position") % self.batch_size).cast("int")
        return (
            self._numbering.apply(rows, "reader", "n_steps", "_loads")
            .withColumns({"batch": batch, "slot": slot, "step": _step(batch)})
            .drop("position", "_loads")
        )


def assign_steps(examples: DataFrame, batch_size: int, readers: int) -> DataFrame:
    """The examples with their places in their own :class:`Schedule`."""
    return Schedule(examples, batch_size, readers).assign(examples)


def within_budget() -> Column:
    """Whether a pass that stops after ``n_steps`` reaches the row's ``step``."""
    return F.col("step") < F.col("n_steps")


def chain_files(
    examples: DataFrame, start: int = 0, end: int | None = None
) -> DataFrame:
    """Chain the files at places ``start`` to ``end - 1`` of each pass, adding ``position``.

    Without ``end`` the chain runs to the last file.
    """
    if start < 0 or (end is not None and end <= start):
        raise ValueError(
            f"a file range needs 0 <= start < end, got start {start} and end {end}"
        )
    place = F.col("place")
    in_range = place >= start if end is None else place.between(start, end - 1)
    first = sum_preceding("n_rows", Window.partitionBy(*PASS_KEY).orderBy("file_no"))
    numbering = _RowIndexer(
        examples,
        lambda files: files.filter(in_range).withColumn("first_position", first),
    )
    return numbering.apply(examples).filter(F.col("position").isNotNull())


def assign_readers(examples: DataFrame, readers: int) -> DataFrame:
    """One row per file: its reader, its rows, and where they start among the reader's rows."""
    files = _with_readers(_files(examples), readers)
    return files.select(*FILE_KEY, "reader", "n_rows", "first_position", "reader_rows")


def summarize_step_budget(
    examples: DataFrame, batch_size: int, readers: int
) -> DataFrame:
    """Per reader, what a pass keeps and loses by stopping after rows // batch_size steps.

    Short batches use up steps too, so more than the remainder of that division can be lost.
    """
    files = _with_step_budget(_with_readers(_files(examples), readers), batch_size)
    n_batches = ceil_div(F.col("reader_rows"), batch_size)
    # A pass has at most one batch per reader beyond its budget, so only the last few are in doubt.
    in_doubt = F.sequence(F.greatest(n_batches - readers, F.lit(0)), n_batches - 1)
    n_lost = F.array_size(
        F.filter(in_doubt, lambda batch: _step(batch) >= F.col("n_steps"))
    )
    kept_rows = F.least(F.col("kept_batches") * batch_size, "n_rows")
    return (
        files.filter("first_position = 0")
        .select(
            *PASS_KEY,
            "reader",
            "n_steps",
            n_batches.alias("n_batches"),
            F.col("reader_rows").alias("n_rows"),
            (n_batches - n_lost).alias("kept_batches"),
        )
        .withColumns({"kept_rows": kept_rows, "lost_rows": F.col("n_rows") - kept_rows})
    )


def stack_batches(stepped: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """One row per step, holding for each of ``columns`` an array of its rows' values in order."""
    row = F.struct("slot", *[value.alias(name) for name, value in columns.items()])
    # Partial lists would be no smaller than their rows, so the rows are shuffled as they are.
    batches = (
        stepped.select(*PASS_KEY, "step", "reader", row.alias("_row"))
        .repartition("step", *PASS_KEY)
        .groupBy("step", *PASS_KEY, "reader")
        .agg(F.sort_array(F.collect_list("_row")).alias("_rows"))
    )
    arrays = [F.col("_rows")[name].alias(name) for name in columns]
    return batches.select(*PASS_KEY, "step", "reader", *arrays)
