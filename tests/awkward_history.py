"""Generate a small bronze history with a high rate of edge cases.

Key cardinality is low, so duplicate keys and updates are frequent, and load timestamps fall exactly
on cutoff and period-close boundaries. All names, phone numbers, tax ids and malformed values are
synthetic.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import ENTITIES

KEY_COUNTS = {
    "order_id": 500,
    "order_item_id": 1400,
    "payment_id": 500,
    "return_id": 160,
    "shipment_id": 550,
    "store_id": 6,
    "supplier_id": 8,
    "customer_id": 40,
    "employee_id": 20,
    "product_id": 45,
    "category_id": 5,
    "promotion_id": 5,
}
LOAD_TIMESTAMPS = [
    datetime.fromisoformat(timestamp)
    for timestamp in (
        "2017-12-31 06:00",
        "2022-11-30 06:00",
        "2023-03-12 02:30",
        "2023-12-25 00:00",
        "2023-12-31 06:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00",
        "2024-01-01 18:00",
        "2024-01-02 00:00",
        "2024-02-29 06:00",
        "2024-07-31 18:00",
        "2024-08-01 00:00",
        "2024-08-24 18:00",
        "2024-08-25 00:00",
        "2024-08-31 06:00",
        "2024-09-01 06:00",
    )
]
ORDER_DATES = [date(2023, 12, 10) + timedelta(days) for days in range(26)] + [
    date.fromisoformat(day)
    for day in (
        *(
            "2017-12-31",
            "2018-01-01",
            "2022-12-01",
            "2023-03-31",
            "2023-04-01",
            "2024-02-29",
        ),
        *(
            "2024-07-31",
            "2024-08-01",
            "2024-08-25",
            "2024-09-01",
            "2024-09-02",
            "2024-09-03",
        ),
    )
]
MALFORMED_VALUES = [
    *(
        None,
        None,
        "",
        " ",
        "NA",
        " N/A ",
        "None",
        "null",
        "NULL",
        "1,5",
        "12x",
        "0x1F",
        "1_000",
    ),
    *(
        "NaN",
        "-1",
        "0",
        "0.004",
        "9" * 60,
        "٧",
        "7\xa0",
        "31-02-2021",
        "6-8-2021",
        "01-01-2022 ",
    ),
]
TEXTS = [
    *(
        "upper-nym (east)",
        " UPPER-NYM (EAST) ",
        "o'vel`a=b_c",
        "Émile\t\tzür",
        "émile zür",
    ),
    *(
        'say "hi", twice',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "#hash",
        '"',
    ),
    *(
        "no\xa0break",
        "ゾルヴェ",
        "smile 😀",
        "tea (P-12)",
        "tea\t (P-1) (P-2)",
        "tea (P-3)\n",
    ),
    *("tea (p-4)", "(P-5)", "long " * 900),
]
AMOUNTS = [
    "249.99",
    "250",
    "1e3",
    "1000.50",
    "1001",
    "2500.005",
    " 19.995 ",
    "1999e-2",
    ".5",
    "7.",
]
PHONES = [
    "55501 00001",
    "(555) 010-0002",
    "+91-55501-00003",
    "0000000000",
    "5550100004",
    "555",
]
VALUES_BY_COLUMN = {
    "order_date": [f"{day:%d-%m-%Y}" for day in ORDER_DATES],
    "qty": ["1", "2", "3", "2.5", "07", "+4"],
    "status": [
        "shipped",
        " Delivered ",
        "LATE",
        "delivered",
        "cancelled",
        "PENDING",
        "late\t",
    ],
    "pincode": ["109999", "110000", "999999", "1000000"],
    "no_of_employees": ["-1", "0", "12"],
    "country": ["india", " USA", "China", "Ostrand"],
    "email_address": ["A.B@EXAMPLE.COM ", "a.b@example.com", "a@b", "c@example.org\n"],
    "signup_date": ["31-01-2018", " 15-12-2023 ", "01-09-2024", "02-09-2024"],
    "dob": [
        "01-09-2006",
        "02-09-2006",
        "29-02-2000",
        "01-09-1963",
        "15-12-2023",
        "05-10-1582",
    ],
    "salary": ["0", "24999", "25000", "50000.4", "50000.5", "75000", "75001"],
    "pan_no": [" abcde1234f", "ZZZZZ0000Z", "ABCD1234F", "ABCDE1234F\n"],
    "discount": ["0", "10", "10.5", "25", "26", "100", "101"],
    **dict.fromkeys(
        ["total_transaction", "payment_amount", "refund", "price"], AMOUNTS
    ),
    **dict.fromkeys(["vendor_contact", "phone_number", "phone_no"], PHONES),
}


def write(output_dir: Path, scale: float = 1, seed: int = 7) -> str:
    """Write the twelve bronze tables to ``output_dir`` as Parquet and return its path."""
    rng = random.Random(seed)
    for entity in ENTITIES:
        n_keys = KEY_COUNTS[entity.key]
        rows = _generate_rows(
            rng, entity.columns, int(scale * n_keys * (2 if n_keys > 100 else 9))
        )
        metadata_fields = {
            "row_action": pa.string(),
            "loaded_at": pa.timestamp("us"),
            "row_id": pa.int64(),
        }
        schema = pa.schema(dict.fromkeys(entity.columns, pa.string()) | metadata_fields)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            output_dir / f"{entity.raw_table}.parquet",
        )
    return str(output_dir)


def _generate_rows(
    rng: random.Random, columns: tuple[str, ...], n_rows: int
) -> list[dict]:
    rows = []
    for row_id in rng.sample(range(n_rows), n_rows):
        if rows and rng.random() < 0.4:
            changed_column = rng.choice(columns)
            values = rng.choice(rows) | {
                changed_column: _generate_value(rng, changed_column)
            }
        else:
            values = {name: _generate_value(rng, name) for name in columns}
        (action,) = rng.choices(["INSERT", "DELETE", "insert"], [90, 8, 2])
        row = values | {
            "row_action": action,
            "loaded_at": rng.choice(LOAD_TIMESTAMPS),
            "row_id": row_id,
        }
        rows += [row] * (2 if rng.random() < 0.05 else 1)
    return rows


def _generate_value(rng: random.Random, column: str) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(MALFORMED_VALUES)
    if column in KEY_COUNTS:
        key_value = rng.randint(1, 4 if rng.random() < 0.2 else KEY_COUNTS[column])
        return rng.choice(["{}", "{}", "{}", "0{}", "+{}", "{}.0", " {}\t"]).format(
            key_value
        )
    return rng.choice(VALUES_BY_COLUMN.get(column, TEXTS))
