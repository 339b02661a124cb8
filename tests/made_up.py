"""Small test tables covering edge cases. All names, addresses and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillcast.columns import CATEGORY_COLUMNS, VECTOR_COLUMNS
from tillcast.model.spec import Network
from tillcast.sources import tables

N_CLASSES = 7
NETWORK = Network().sized(dict(zip(CATEGORY_COLUMNS, (4, 3, 6, 1, 9, 5))), N_CLASSES)
NAN, INF = float("nan"), float("inf")

# Email addresses with deliberate extra whitespace, typos and invalid formats.
EMAILS = [
    None,
    "",
    "ann@shop.example",
    " ANN@Shop.EXAMPLE\t\r\n",
    "bo@mail.Übung.test",
    "bo@mail.Übung.test",
    "cy@nodot",
    "cy@trailing.test.",
    "cy@two..dots.test",
    "cy@.lead.test",
    "@shop.example",
    "di@@shop.example",
    "d i@shop.example",
    "ed@shop.example ",
    "fay@" + "label." * 3000 + "test",
]
TEXTS = [None, "", " ", "Zeta", "zeta", "zeta ", "é", "é", "～", "\U0001f600"]
MERCHANT_IDS = [None, 100, *range(100, 114)]
MIDYEAR_TIMESTAMP = datetime(2024, 7, 1)
EDGE_CASE_IDS = [None, -1, N_CLASSES, N_CLASSES + 1, 2**40]


def write_table(table: tables.Table, rows: list[dict], path: Path | str) -> str:
    schema = to_arrow_schema(StructType.fromDDL(table.schema))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def read_rows(table: tables.Table, data_dir: str) -> list[dict]:
    return pq.read_table(table.path_in(data_dir)).to_pylist()


def _generate_applications(rng: random.Random) -> list[dict]:
    rows = []
    for application_id in rng.sample(range(10_000), 420):
        user_id = 1 if rng.random() < 1 / 3 else rng.choice([None, *range(2, 90)])
        days = rng.choice([-20_000, -30, -2, -1, 0, 1, 5])
        micros = rng.choice([-1, 0, 0, 10**9])
        started_at = MIDYEAR_TIMESTAMP + timedelta(days=days, microseconds=micros)
        address = {
            "city": rng.choice(TEXTS),
            "region": rng.choice(TEXTS[: 4 if days < 0 else 8]),
        }
        rows.append(
            {
                "application_id": application_id,
                "user_id": user_id,
                "merchant_id": None if user_id in (2, 3) else rng.choice(MERCHANT_IDS),
                "started_at": started_at,
                "received_at": started_at + timedelta(days=rng.choice([0, 0, 0, 40])),
                "captured": rng.choice([None, True, False]),
                "product_type": rng.choice(TEXTS),
                "amount_requested": rng.choice([None, 0, -5, 1999, 250_000]),
                "downpayment_amount": (
                    None if started_at.year < 2024 else rng.choice([None, 0, 700])
                ),
                "loan_amount": (
                    rng.choice([900, 40_000])
                    if started_at >= MIDYEAR_TIMESTAMP
                    else None
                ),
                "term": rng.choice([None, 12, 12, 12]),
                "annual_income": rng.choice([None, 0, 5_000_000, 2**62]),
                "fico": rng.choice([None, 300, 640, 850]),
                "email": rng.choice(EMAILS),
                "billing_address": rng.choice([None, address, address, address]),
            }
        )
    return rows + rng.choices(rows, k=40) + [rows[0]] * 150


def _generate_model_columns(rng: random.Random) -> dict:
    merchant_indices = [*range(N_CLASSES - 1)] * 3 + [0] * 9 + EDGE_CASE_IDS
    length = rng.choice([None, 0, 1, 2, 3, 5, 6, 40])
    return {
        **{
            name: rng.choice([0, 0, 0, 1, 1, 2, 5, *EDGE_CASE_IDS])
            for name in CATEGORY_COLUMNS
        },
        "merchant_set": (
            None if length is None else rng.choices(merchant_indices, k=length)
        ),
        "label": rng.choice([*merchant_indices, N_CLASSES - 1]),
    }


def _generate_vector(rng: random.Random) -> dict | None:
    value = (
        rng.choice([None, NAN, INF, -INF])
        if rng.random() < 0.01
        else rng.uniform(-0.5, 1.5)
    )
    variants = [
        {"type": 1, "values": [value]},
        {"type": 0, "size": 1, "indices": [0], "values": [value]},
        {"type": 0, "size": 1, "indices": [], "values": []},
        None,
    ]
    return rng.choices(variants, [150, 30, 20, 1])[0]


def _generate_joined_features(rng: random.Random) -> list[dict]:
    return [
        {
            "idx": idx,
            **{name: _generate_vector(rng) for name in VECTOR_COLUMNS},
            **_generate_model_columns(rng),
        }
        for idx in [-3, 0, 2**62, *rng.sample(range(1, 2**40), 157)]
    ]


def _generate_example_shards(rng: random.Random) -> list[dict]:
    examples = [
        {
            "idx": idx,
            **_generate_model_columns(rng),
            "numeric_features": [rng.random() for _ in range(13)],
        }
        for idx in range(130)
    ]
    # File and row numbers are non-contiguous, file sizes are skewed, and the splits overlap.
    split_epochs = {
        ("train", 0): (examples[:80] + examples[:3], [0, 0, 0, 1, 4, 5, 9, 2**33]),
        ("train", 1): (examples[2:80], [0, 1, 2, 3, 4]),
        ("train", 2): (examples[:80], [3]),
        ("validation", 0): (examples[78:105], [0, 0, 7]),
        ("test", 0): (examples[105:], [0, 1, 2]),
    }
    return [
        {
            **example,
            "split": split,
            "epoch": epoch,
            "file_no": rng.choice(file_numbers),
            "row_no": row_no,
        }
        for (split, epoch), (split_examples, file_numbers) in split_epochs.items()
        for example, row_no in zip(
            split_examples, rng.sample(range(150), len(split_examples))
        )
    ]


def _generate_model_weights() -> list[dict]:
    rng, rows = np.random.default_rng(1), []
    for name, epochs_done in (("best", 1), ("last", 2)):
        for tensor, shape in NETWORK.shapes().items():
            weights = rng.normal(size=shape) * (0.03 if tensor.startswith("fc") else 1)
            if tensor in CATEGORY_COLUMNS:
                weights[-1] = 0
            rows += [
                {
                    "checkpoint_name": name,
                    "tensor": tensor,
                    "row_no": row_no,
                    "vec": values,
                    "moment1": rng.normal(size=len(values)) / 1000,
                    "moment2": rng.random(len(values)) / 1000 + 1e-6,
                    "epochs_done": epochs_done,
                    "updates_done": 30 * epochs_done,
                }
                for row_no, values in enumerate(weights)
            ]
    return rows


def _generate_batch_scores(rng: random.Random) -> list[dict]:
    rows = []
    for idx in range(240):
        run_id, n_classes = rng.choice(
            [(1, 8), (1, 8), (2, 1), (3, 30), (4, 3), (5, 3)]
        )
        offset = rng.choice([0, 0, 1020, -1020])
        scores = [
            offset + rng.choice([0.0, -0.0, 1.0, 1.0, rng.gauss()])
            for _ in range(n_classes)
        ]
        if run_id == 5 or rng.random() < 0.05:
            scores[rng.randrange(n_classes)] = rng.choice([NAN, INF, -INF])
        labels = [None, -1, n_classes, 2**40] + (
            [] if run_id == 4 else [*range(n_classes)] * 3
        )
        key = {
            "run_id": run_id,
            "epoch": rng.randrange(2),
            "step": rng.randrange(9),
            "idx": idx,
        }
        rows.append({**key, "label": rng.choice(labels), "scores": scores})
    signed_zeros = {
        "run_id": 6,
        "epoch": 0,
        "step": 0,
        "idx": 0,
        "label": 0,
        "scores": [-0.0, 0.0],
    }
    return [*rows, signed_zeros]


def _generate_step_logs(rng: random.Random) -> list[dict]:
    accuracies = {
        1: [0.0, 0.25, 1.0, None, NAN],
        2: [0.0],
        3: [None, INF],
        4: [0.1],
        5: [-0.5],
    }
    rows = [
        {
            "run_id": (run_id := rng.choice([1, 1, 1, 2, 3, 4, 5])),
            "phase": rng.choice(["train", "validation"]),
            "epoch": rng.choice([0, 1, 3]),
            "step": rng.choice([0, 1, 2, 3, 7, 99, 100, 101, 200, 350, 5000, 2**35]),
            "loss": rng.choice(
                [None, NAN, -INF, rng.random(), rng.random(), 7 * rng.random()]
            ),
            "accuracy": rng.choice(accuracies[run_id]),
            "logged_at": datetime(2024, 3, 10, 2) + timedelta(microseconds=micros),
        }
        for micros in rng.sample(range(10**6), 400)
    ]
    return rows + rng.choices(rows, k=30)


def write_all_tables(data_dir: Path, empty: bool = False) -> str:
    """Write all test tables. If ``empty`` is set, only the merchant and weight tables have rows."""
    rng = random.Random(7)
    birth_dates = [
        None,
        date(1900, 1, 1),
        date(2090, 1, 1),
        date(1984, 2, 29),
        date(1999, 12, 31),
    ]
    unbounded_tables = [
        (tables.APPLICATIONS, _generate_applications(rng)),
        (
            tables.APPLICANTS,
            [{"user_id": u, "birth_date": rng.choice(birth_dates)} for u in range(80)],
        ),
        (tables.JOINED_FEATURES, _generate_joined_features(rng)),
        (tables.EXAMPLE_SHARDS, _generate_example_shards(rng)),
        (tables.BATCH_SCORES, _generate_batch_scores(rng)),
        (tables.STEP_LOGS, _generate_step_logs(rng)),
    ]
    merchants = [
        {
            "merchant_id": m,
            "merchant_name": rng.choice(TEXTS),
            "industry": rng.choice(TEXTS),
        }
        for m in range(101, 112)
    ]
    merchant_index = [
        {"merchant_id": 106 - i, "merchant_idx": i} for i in range(N_CLASSES)
    ]
    reference_tables = [
        (tables.MERCHANTS, merchants),
        (tables.MERCHANT_INDEX, merchant_index),
        (tables.MODEL_WEIGHTS, _generate_model_weights()),
    ]
    for table, rows in [
        (table, [] if empty else rows) for table, rows in unbounded_tables
    ] + reference_tables:
        write_table(table, rng.sample(rows, len(rows)), table.path_in(str(data_dir)))
    return str(data_dir)
