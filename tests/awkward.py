"""Copies of the feeds with synthetic edge cases: nulls, tied duplicates, a hot key and extreme values."""

import random
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_uploads import EDGE_CASE_CONTENTS, EDGE_CASE_FILES

NAN, INF = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    "",
    " ",
    "é",
    "é",
    "😀",
    "～",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "null",
    "007",
]
CARD_EDGE_VALUES = {
    "transactionid": [-1, -(2**63), 2**63 - 1, 2**53 + 1, 0],
    "isfraud": [2, -1],
    "transactiondt": [
        0,
        -1,
        -3600,
        -86401,
        -40_000_000,
        3599,
        3600,
        2**62,
        -(2**63),
        2**63 - 1,
    ],
    "transactionamt": [NAN, INF, -INF, -0.0, 50.0, 500.0, 499.999, 1e-300, 1e9],
    "productcd": EDGE_CASE_TEXTS,
    "card1": [-5, 0, -12345],
    "card2": [NAN, -0.0],
}
EDGE_VALUES_BY_FEED = {
    "card_transactions": CARD_EDGE_VALUES,
    "card_followup": CARD_EDGE_VALUES,
    "wide_transactions": {
        **CARD_EDGE_VALUES,
        "v1": [NAN, INF, -INF],
        "v339": [1e-310, 1.7e308],
    },
    "gateway_payments": {
        "payment_id": [*EDGE_CASE_TEXTS, "-12", " 5 "],
        "created_time": [
            datetime(2024, 3, 10, 2, 30),
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1, 1, 1),
        ],
        "total_price": [Decimal("0.00"), Decimal("0.01"), Decimal("9999999999.99")],
        "card_pan": EDGE_CASE_TEXTS,
        "category": EDGE_CASE_TEXTS,
    },
    "partner_export": {
        "transaction_value": [
            "1e999",
            ".5",
            "5.",
            "+7",
            "0x10",
            "12d",
            "12\n",
            "\t3",
            "1e",
            "１２",
            "-0",
        ],
        "created_at": [
            "2024-02-29",
            "2023-02-29",
            "2024-03-10 02:30:00",
            "2024-01-01 24:00:00",
            "2024-01-01T00:10:00+05:30",
            "2023-12-31T23:50:00-00:30",
            "2023-12-31T23:59:59.9999999",
            "2024-01-01 00:10+05:30",
            "2024-01-01Z",
            "2024-1-1",
            "2024-01-01\n",
        ],
        "account_no": [INF, -INF, 12.5, -0.4, -123.0, 9999.5, 1e22, -10000.0],
    },
    "wallet_topups": {
        "topup_id": CARD_EDGE_VALUES["transactionid"],
        "amount": CARD_EDGE_VALUES["transactionamt"],
    },
    "legacy_ledger": {"region": [*EDGE_CASE_TEXTS, "a%2Fb", "2024-01-01", "[x]*"]},
}
NON_NULLABLE_COLUMNS = {"landed_at", "received_at", "seq"}


def _inject_edge_values(
    row: dict, edge_values: dict, probability: float, rng: random.Random
) -> dict:
    def perturb_value(name, value):
        if name in edge_values and rng.random() < 6 * probability:
            return rng.choice(edge_values[name])
        return (
            None
            if name not in NON_NULLABLE_COLUMNS and rng.random() < probability
            else value
        )

    return {name: perturb_value(name, value) for name, value in row.items()}


def write_edge_case_feeds(source_dir: str, target_dir: str) -> None:
    """Write a copy of each feed with injected edge cases, split into multiple row groups."""
    rng = random.Random(7)
    for name, edge_values in EDGE_VALUES_BY_FEED.items():
        feed = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            _inject_edge_values(row, edge_values, 0.02, rng) for row in feed.to_pylist()
        ]
        if name != "legacy_ledger":
            rows += [
                _inject_edge_values(row, edge_values, 0.04, rng)
                for row in rng.choices(rows, k=len(rows) // 2)
            ]
            rows += [
                _inject_edge_values(rows[0], {}, 0.05, rng)
                for _ in range(len(rows) // 2)
            ]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, feed.schema),
            f"{target_dir}/{name}.parquet",
            row_group_size=500,
        )

    uploads = pq.read_table(f"{source_dir}/uploads.parquet")
    extra_rows = [
        {
            "upload_id": upload_id,
            "file_name": name,
            "uploaded_at": datetime(2024, 1, 1 + upload_id % 2),
            "body": body,
        }
        for upload_id, (name, body) in enumerate(
            [*EDGE_CASE_FILES, *dict.fromkeys(EDGE_CASE_CONTENTS).items()]
        )
    ]
    pq.write_table(
        pa.Table.from_pylist(uploads.to_pylist() + extra_rows, uploads.schema),
        f"{target_dir}/uploads.parquet",
    )
    contents = pq.read_table(f"{source_dir}/upload_contents.parquet")
    extra_rows = [
        {"upload_id": n, "content": content}
        for n, content in enumerate(EDGE_CASE_CONTENTS.values(), len(EDGE_CASE_FILES))
    ]
    contents = pa.Table.from_pylist(contents.to_pylist() + extra_rows, contents.schema)
    pq.write_table(contents, f"{target_dir}/upload_contents.parquet")
