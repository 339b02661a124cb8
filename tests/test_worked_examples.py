"""Report queries on small tables with hand-computed expected results.

All names, addresses and amounts are synthetic. There are three merchants, so the vocabulary size V is 3.
"""

from __future__ import annotations

from datetime import date, datetime
from math import log

import numpy as np
import pytest

from tests.made_up import INF, NAN, write_table
from tillcast.columns import CATEGORY_COLUMNS, VECTOR_COLUMNS
from tillcast.model.spec import Network
from tillcast.queries import features, inference, loading, logs, preparation, statistics
from tillcast.sources import tables

INDUSTRY, *OTHER_CODES = CATEGORY_COLUMNS
NETWORK = Network().sized(dict.fromkeys(CATEGORY_COLUMNS, 3), 3)
SPARSE_ZERO = {"type": 0, "size": 1, "indices": [], "values": []}


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def applications():
    rows = records(
        "application_id user_id merchant_id day captured amount_requested fico product_type city",
        (1, 1, 20, "01-01", True, 100, 700, "pay4", "Oslo"),
        (1, 1, 20, "01-01", True, 100, 700, "pay4", "Oslo"),
        (2, 1, 10, "02-01", None, 400, None, "pay4", "Bern"),
        (3, 1, 99, "02-01", False, None, None, None, "Bern"),
        (5, 1, 10, "08-01", True, 900, 800, "new", "Rome"),
        (4, 1, 30, "08-01", True, 900, 800, "loan", None),
        (6, 2, 20, "03-01", True, 0, None, "loan", "oslo"),
        (7, 2, None, "03-02", True, 5, 600, "", "Oslo"),
        (8, 3, 10, "09-01", True, 5, 600, "pay4", "Oslo"),
        (9, None, 30, "09-01", True, 5, 600, "pay4", "Bern"),
    )
    for row in rows:
        row["started_at"] = row["received_at"] = datetime.fromisoformat(
            f"2024-{row['day']}"
        )
        row["billing_address"] = row["city"] and {
            "city": row["city"],
            "region": "north",
        }
        row["email"] = f"user{row['application_id']}@shop.example"
    return rows


def examples():
    rows = records(
        f"split epoch idx {INDUSTRY} merchant_set label first_number",
        ("train", 0, 1, 0, [0, 1, 2, 3, 2, 1], 1, 1.0),
        ("train", 0, 1, 0, [0, 1, 2, 3, 2, 1], 1, 1.0),
        ("train", 0, 2, 7, [None, 4], 2, 1.0),
        ("train", 0, 3, None, None, None, 0.0),
        ("train", 1, 1, 1, [], 0, 0.0),
        ("validation", 0, 3, -1, [], 3, 1.0),
        ("test", 0, 4, 1, [2], 0, -5.0),
        ("test", 0, 5, 2, [-1], 0, 1.0),
        ("test", 0, 6, 0, [], 1, 1.0),
        ("test", 0, 7, 0, [], 9, 1.0),
    )
    for row_no, row in enumerate(rows):
        row |= dict.fromkeys(OTHER_CODES, 0) | {"file_no": 0, "row_no": row_no}
        row["numeric_features"] = [row["first_number"]] + [0.0] * 12
    return rows


def joined():
    rows = records(
        f"idx {VECTOR_COLUMNS[0]} {INDUSTRY} merchant_set label",
        (1, {"type": 1, "values": [1.0]}, 1, [], 3),
        (2, SPARSE_ZERO, 3, [0, 4], 4),
        (3, {"type": 1, "values": [NAN]}, -1, [None], -1),
        (4, None, None, None, None),
    )
    defaults = dict.fromkeys(VECTOR_COLUMNS, SPARSE_ZERO) | dict.fromkeys(
        OTHER_CODES, 0
    )
    return [defaults | row for row in rows]


def weights():
    """Build weight rows for the "best" and "last" checkpoints.

    When the first numeric feature is 1, the class probabilities are 1/5, 2/5, 2/5 for "best" and
    1/4, 1/4, 1/2 for "last". When it is 0 or less, both predict 1/3 for each class.
    """
    rows = []
    for checkpoint_name, doubled_classes in (("best", [1, 2]), ("last", [2])):
        tensors = {
            tensor_name: np.zeros(shape)
            for tensor_name, shape in NETWORK.shapes().items()
        }
        tensors[INDUSTRY][:2] = [[0.5], [1.5]]
        tensors["fc0_weight"][0, -13] = 1
        tensors["fc1_weight"][doubled_classes, 0] = log(2)
        for tensor_name, matrix in tensors.items():
            values = (
                (checkpoint_name, tensor_name, i, vec, 0 * vec, 0 * vec, 1, 1)
                for i, vec in enumerate(matrix)
            )
            rows += records(" ".join(tables.MODEL_WEIGHTS.columns), *values)
    return rows


def step_logs():
    early = datetime(2024, 1, 1)
    late = datetime(2024, 1, 2)
    return records(
        "run_id phase epoch step loss accuracy logged_at",
        (1, "train", 0, 0, 9.0, 0.0, early),
        (1, "train", 0, 0, 4.0, 0.25, late),
        (1, "train", 0, 0, 4.0, 0.25, late),
        (1, "train", 0, 1, 8.0, 1.0, early),
        (1, "train", 0, 100, 2.0, None, early),
        (1, "train", 0, 300, INF, 0.75, early),
        (1, "train", 1, 99, 1.0, 1.0, early),
        (1, "validation", 2, 0, 1.0, 1.0, early),
    )


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("worked"))
    merchants = (10, "Ten", "toys"), (20, None, "art")
    for table, rows in (
        (tables.APPLICATIONS, applications()),
        (tables.EXAMPLE_SHARDS, examples()),
        (tables.JOINED_FEATURES, joined()),
        (tables.MODEL_WEIGHTS, weights()),
        (tables.STEP_LOGS, step_logs()),
        (tables.MERCHANTS, records("merchant_id merchant_name industry", *merchants)),
        (
            tables.MERCHANT_INDEX,
            records("merchant_id merchant_idx", (10, 0), (20, 1), (30, 2)),
        ),
    ):
        write_table(table, rows, table.path_in(data_dir))

    def run_query(query, *sort_cols):
        df = query(spark, data_dir)
        return [
            tuple(row) for row in df.orderBy(*sort_cols or df.columns[:2]).collect()
        ]

    return run_query


def approx_value(value):
    return pytest.approx(value, abs=1e-6)


def test_scan_features(rows_of):
    rows = rows_of(preparation.scan_features, "position")
    assert len(rows) == 22 and rows[0] == ("idx", 0, 4, 0, 0)
    assert [row for row in rows if row[3:] != (0, 0)] == [
        ("start_count_vector_minmax", 1, 4, 1, 1),
        (INDUSTRY, 14, 4, 1, 1),
        ("merchant_set", 20, 4, 1, 2),
        ("label", 21, 4, 1, 2),
    ]


def test_audit_epoch_shards(rows_of):
    assert rows_of(preparation.audit_epoch_shards) == [
        ("test", 0, 4, 4, 0, 0, True),
        ("train", 0, 4, 3, 0, 1, False),
        ("train", 1, 1, 1, 2, 0, False),
        ("validation", 0, 1, 1, 0, 1, False),
    ]


def test_vocab_sizes(rows_of):
    other_rows = [(name, 2, True) for name in OTHER_CODES]
    expected = [(INDUSTRY, 3, False), ("merchant_set", 4, False), *other_rows]
    assert rows_of(statistics.vocab_sizes) == sorted(expected)


def test_feature_layout(rows_of):
    assert rows_of(statistics.feature_layout) == [
        (0, INDUSTRY, "categorical", 3, 50, 0, 645, 150),
        (1, "product_type_last_idx", "categorical", 2, 10, 50, 645, 20),
        (2, "email_domain_last_idx", "categorical", 2, 50, 60, 645, 100),
        (3, "email_domain_suffix_last_idx", "categorical", 2, 10, 110, 645, 20),
        (4, "billing_address_city_last_idx", "categorical", 2, 128, 120, 645, 256),
        (5, "billing_address_region_last_idx", "categorical", 2, 128, 248, 645, 256),
        (6, "merchant_set", "set", 4, 256, 376, 645, 1024),
        (7, "numeric_features", "numeric", None, 13, 632, 645, 0),
    ]


def test_unknown_bucket_rates(rows_of):
    rows = rows_of(statistics.unknown_bucket_rates)
    assert [row for row in rows if row[1] not in OTHER_CODES] == [
        ("test", "label", 4, 1, 0.25),
        ("test", INDUSTRY, 4, 1, 0.25),
        ("test", "merchant_set", 2, 1, 0.5),
        ("train", "label", 4, 1, 0.25),
        ("train", INDUSTRY, 4, 2, 0.5),
        ("train", "merchant_set", 14, 4, approx_value(2 / 7)),
        ("validation", "label", 1, 1, 1.0),
        ("validation", INDUSTRY, 1, 1, 1.0),
        ("validation", "merchant_set", 0, 0, None),
    ]


def test_encode_examples(rows_of):
    rows = rows_of(loading.encode_examples, "row_no")
    assert len(rows) == 10
    assert rows[1:4] + rows[5:6] == [
        ("train", 0, 0, 1, 1, [0] * 6, [0, 1, 2, 3, 2] + [3] * 5, [1] + [0] * 12, 1),
        ("train", 0, 0, 2, 2, [2, 0, 0, 0, 0, 0], [3] * 10, [1] + [0] * 12, 2),
        ("train", 0, 0, 3, 3, [2, 0, 0, 0, 0, 0], [3] * 10, [0] * 13, 3),
        ("validation", 0, 0, 5, 3, [2, 0, 0, 0, 0, 0], [3] * 10, [1] + [0] * 12, 3),
    ]


def test_entity_aggregates(rows_of):
    assert rows_of(features.entity_aggregates) == [
        (1, 3, 1, approx_value(1 / 3), 250.0, 400, None, None, None, None, 700.0),
        (2, 1, 1, 1.0, 0.0, 0, None, None, None, None, None),
    ]


def test_latest_attributes(rows_of):
    assert rows_of(features.latest_attributes) == [
        (1, 3, None, None, "user3@shop.example", "Bern", "north"),
        (2, 6, "art", "loan", "user6@shop.example", "oslo", "north"),
    ]


def test_index_categories(rows_of):
    # Vocabularies in index order: art, toys; pay4, "", loan; Bern, Oslo, oslo; north
    assert rows_of(features.index_categories) == [
        (1, 0, 0, 1, 0),
        (2, 1, 0, 0, 0),
        (3, 2, 3, 0, 0),
        (4, 2, 2, 3, 1),
        (5, 1, 3, 3, 0),
        (6, 0, 2, 2, 0),
        (7, 2, 1, 1, 0),
        (8, 1, 0, 1, 0),
        (9, 2, 0, 0, 0),
    ]


def test_top_item_vocab(rows_of):
    assert rows_of(features.top_item_vocab) == [(10, 1, 1), (20, 0, 2), (99, 2, 1)]


def test_next_item_labels(rows_of):
    assert rows_of(features.next_item_labels) == [
        (1, date(2024, 8, 1), 3, 4, 30, 2),
        (2, date(2024, 3, 2), 1, 7, None, 3),
    ]


def test_embedding_lookup(rows_of):
    rows = rows_of(inference.embedding_lookup)
    assert len(rows) == 24
    assert [row for row in rows if row[1] == INDUSTRY] == [
        (1, INDUSTRY, 1, [1.5] * 50),
        (2, INDUSTRY, 2, [0.0] * 50),
        (3, INDUSTRY, 2, [0.0] * 50),
        (4, INDUSTRY, 2, [0.0] * 50),
    ]


def test_top_k_predictions(rows_of):
    assert rows_of(inference.top_k_predictions) == [
        (1, 1, 1, 20, None, approx_value(0.4)),
        (1, 2, 2, 30, None, approx_value(0.4)),
        (1, 3, 0, 10, "Ten", approx_value(0.2)),
        (2, 1, 0, 10, "Ten", approx_value(1 / 3)),
        (2, 2, 1, 20, None, approx_value(1 / 3)),
        (2, 3, 2, 30, None, approx_value(1 / 3)),
    ]


def test_compare_checkpoints(rows_of):
    assert rows_of(inference.compare_checkpoints) == [
        (
            "test",
            4,
            1,
            3,
            1,
            1,
            0,
            approx_value(log(3 * 5 * 2.5) / 3),
            approx_value(log(3 * 4 * 4) / 3),
        ),
        (
            "train",
            4,
            1,
            3,
            0,
            2,
            1,
            approx_value(log(2.5)),
            approx_value(log(4 * 4 * 2) / 3),
        ),
        ("validation", 1, 0, 0, 0, 0, 0, None, None),
    ]


def test_class_metrics(rows_of):
    assert rows_of(inference.class_metrics) == [
        (0, 10, 2, 1, 1, 0.5, 1.0, approx_value(log(3 * 5) / 2)),
        (1, 20, 1, 2, 1, 1.0, 0.5, approx_value(log(2.5))),
        (2, 30, 0, 0, 0, None, None, None),
    ]


def test_sampled_step_metrics(rows_of):
    assert rows_of(logs.sampled_step_metrics) == [
        (1, 0, 3, 3.0, 0.5),
        (1, 1, 0, None, None),
    ]
