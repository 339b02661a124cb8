"""Tests for reader, batch and step assignment against a round-robin reference loader."""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import pytest

from tests import brute_force
from tests.made_up import N_CLASSES, read_rows, write_table
from tillcast.columns import ROW_KEY
from tillcast.operators import batching
from tillcast.operators.encoding import build_training_batches
from tillcast.sources.tables import EXAMPLE_SHARDS


@pytest.fixture(params=["with gaps", "numbered through"])
def shards_dir(request, odd_dir, tmp_path):
    if request.param == "with gaps":
        return odd_dir
    counters = defaultdict(count)
    rows = read_rows(EXAMPLE_SHARDS, odd_dir)
    rows = [{**row, "row_no": next(counters[get_row_key(row)[:3]])} for row in rows]
    write_table(EXAMPLE_SHARDS, rows, EXAMPLE_SHARDS.path_in(str(tmp_path)))
    return str(tmp_path)


@pytest.fixture
def passes(shards_dir):
    rows = read_rows(EXAMPLE_SHARDS, shards_dir)
    keys = {(row["split"], row["epoch"]) for row in rows}
    return {key: brute_force.get_ordered_rows(rows, *key) for key in keys}


def get_row_key(row):
    return tuple(row[name] for name in ROW_KEY)


@pytest.mark.parametrize(
    "batch_size, readers", [(1, 1), (3, 2), (5, 3), (7, 9), (64, 4)]
)
def test_steps_and_budgets_match_brute_force(
    spark, shards_dir, tiny_limits, passes, batch_size, readers
):
    expected_assignments, expected_budgets = {}, {}
    for key, ordered_rows in passes.items():
        n_steps = len(ordered_rows) // batch_size
        batches = brute_force.build_reader_batches(ordered_rows, batch_size, readers)
        for step, (reader, rows) in enumerate(batches):
            expected_assignments |= {
                get_row_key(row): (reader, step, slot) for slot, row in enumerate(rows)
            }
            n_kept, n_dropped = expected_budgets.get((*key, reader), (0, 0))
            n_consumed = len(rows) if step < n_steps else 0
            expected_budgets[*key, reader] = (
                n_kept + n_consumed,
                n_dropped + len(rows) - n_consumed,
            )

    examples = EXAMPLE_SHARDS.load(spark, shards_dir)
    assignments = batching.assign_steps(examples, batch_size, readers).collect()
    assert {
        get_row_key(row): (row.reader, row.step, row.slot) for row in assignments
    } == expected_assignments
    budgets = batching.summarize_step_budget(examples, batch_size, readers).collect()
    assert {
        row[:3]: (row.kept_rows, row.lost_rows) for row in budgets
    } == expected_budgets


@pytest.mark.parametrize("start, end", [(1, 3), (2, None), (4, 99)])
def test_file_range_positions_start_at_zero(
    spark, shards_dir, tiny_limits, passes, start, end
):
    expected = {}
    for ordered_rows in passes.values():
        file_numbers = sorted({row["file_no"] for row in ordered_rows})[start:end]
        selected_rows = [row for row in ordered_rows if row["file_no"] in file_numbers]
        expected |= {
            get_row_key(row): position for position, row in enumerate(selected_rows)
        }
    actual = batching.chain_files(
        EXAMPLE_SHARDS.load(spark, shards_dir), start, end
    ).collect()
    assert {get_row_key(row): row.position for row in actual} == expected


def test_batches_support_custom_sequence_lengths_and_step_limit(
    spark, shards_dir, passes
):
    examples = EXAMPLE_SHARDS.load(spark, shards_dir)
    batches = build_training_batches(
        examples, N_CLASSES, 3, 2, kept=1, padded=2, first_steps=5
    ).collect()
    assert len(batches) == 3 * 5
    for batch in batches:
        _, rows = brute_force.build_reader_batches(passes["train", batch.epoch], 3, 2)[
            batch.step
        ]
        assert batch.idxs == [row["idx"] for row in rows]
        assert [padded[1:] for padded in batch.merchant_sets] == [[N_CLASSES]] * 3


def test_rejects_invalid_ranges_and_counts(spark, odd_dir):
    examples = EXAMPLE_SHARDS.load(spark, odd_dir)
    with pytest.raises(ValueError, match="start < end"):
        batching.chain_files(examples, 2, 2)
    with pytest.raises(ValueError, match="readers"):
        batching.assign_readers(examples, 0)
    with pytest.raises(ValueError, match="batch_size"):
        batching.assign_steps(examples, 0, 4)
