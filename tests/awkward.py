"""Generators for small synthetic tables full of edge cases and deliberately corrupt values.

Values are drawn from short lists to produce duplicate ids, ties and skew: one hot account has a
third of the rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from tallyhouse.schemas import EXPORT_FIELDS
from tests.support import make_bronze_row, to_json_line, md5

ACCOUNTS = ["hot"] * 5 + ["A1", "a1", "A1 ", "A2", "A3", "Zoë", "～", "🏧", "", None]
AMOUNTS = [10.0] * 4 + [20.0, 0.1, 0.2, 99.99, 1234.56, -10.0, 0.0, -0.0]
EXTREME_AMOUNTS = [math.nan, math.inf, -math.inf, 4e12]
INTS = [1, 1, 1, 2, 3, 5, 19, 40, 41, 999, 0, -1, 2**31 - 1]
TRANSACTION_TYPES = ["Debit"] * 5 + [
    "Credit",
    "Credit",
    "debit",
    "Debit ",
    "Fee",
    "",
    "Unknown",
]
CHANNELS = ["ATM"] * 4 + ["Online", "online", "ATM|Lobby", "", "Unknown"]
MERCHANTS = ["M1"] * 8 + [
    "Lobby|M1",
    " M1",
    "",
    "Unknown",
    *(f"M{n}" for n in range(2, 14)),
]
LOCATIONS = [
    "Quélvo",
    "Quélvo",
    "QUÉLVO",
    "Old  Town",
    " old town",
    'A, "B"',
    "x" * 3000,
]
OCCUPATIONS = ["Teacher"] * 5 + ["teacher", "Café Owner", "", "Unknown"]

DATE_STRINGS = [
    *["3/14/2027 02:30", "03/04/2027 00:00", "3/15/2027 23:59", "3/1/2027 12:00"] * 3,
    *["2/29/2028 10:00", "12/31/2030 23:59", "1/1/2031 00:00", "12/31/2018 23:59"],
    *[
        "1/1/1900 00:00",
        "2/29/2027 10:00",
        "2/30/2027 10:00",
        "13/1/2027 10:00",
        "3/4/27 10:00",
    ],
    *[
        "3/4/2027 6:29",
        "3/4/2027 24:00",
        "3/4/2027 10:60",
        "3/4/2027 10:00:00",
        "2027-03-04 10:00",
    ],
    *[
        " 3/4/2027 10:00",
        "3/4/2027 10:00 ",
        "3/4/2027 10:00\n",
        "٣/4/2027 10:00",
        "",
        None,
    ],
]
DELIVERY_TIME_STRINGS = [
    *["2027-03-15 00:10:00", "2027-03-14 02:30:00", "2027-03-16 23:59:59"] * 3,
    *[
        "2027-3-15 00:10:00",
        "2027-03-15T00:10:00",
        "2027-02-30 00:00:00",
        "pending",
        "",
        None,
    ],
]
BATCH_IDS = [
    *[f"BANK-BATCH-{number:04d}" for number in (1, 2, 3, 3, 4, 4, 0, 1000, 1001)],
    *["bank-batch-0001", "BANK-BATCH-1", "BANK-BATCH-0001 ", "a/b=c", "", None],
]
DATE_KEYS = [
    *[20261231, 20270101, 20270102, 20270131, 20270315, 20271231, 20280101, 20280229]
    * 2,
    *[20270230, 20271301, 20270100, 20181231, 20310101, 0, -1, None],
]
TIME_STEPS = [
    0,
    0,
    0.5,
    60,
    599,
    600,
    600.5,
    900,
    1800,
    1800.000001,
    3600,
    3660,
    86400,
    90000,
]
START_TIMES = [
    datetime(2027, 3, 14, 1, 30),
    datetime(2027, 3, 31, 23),
    datetime(2027, 11, 7, 1),
]
OUTLIER_TIMES = [datetime(1969, 12, 31, 23, 50), datetime(2031, 1, 1), None]

EDGE_CASE_JSON_LINES = [
    *[
        "",
        "   ",
        "\t",
        "not json",
        "{}",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"TransactionID":"T1"}]',
    ],
    *[
        '{"TransactionID":"T1"',
        '{"TransactionID":"T1"} tail',
        '{"TransactionID":"T1",}',
    ],
    *['{"TransactionID":"T1"}{"TransactionID":"T2"}', '{"TransactionID":"T1"},{}'],
    *["{'TransactionID':'T1'}", '{"TransactionID":"T1","TransactionAmount":NaN}'],
    '{"TransactionID":"tab\tinside","AccountID":"A1"}',
    *[
        '{"TransactionID":"T1","Location":"tab\t"}',
        '{"TransactionID":"T1","AccountID":\'A1\'}',
    ],
    ' {"AccountID": "A1", "TransactionID": "T\\u00e9\\/\\"\\\\", "TransactionDate": 5} ',
    '{"TransactionID":7,"AccountID":true,"Location":{"a":[1,2]},"Channel":["x"],"MerchantID":1.5}',
    '{"transactionid":"T1","Terminal":{"TransactionID":"T2"},"":1,"\'TransactionID":null}',
    '{"TransactionID":"\'T1","AccountID":"\'","TransactionDate":"3/4/2027 10:00","x":1,"x":"2"}',
    *(
        f'{{"TransactionID":"N{n}","AccountID":"A1","TransactionDate":"3\\/4\\/2027 10:00",'
        f'"{name}":{value}}}'
        for name in ("CustomerAge", "AccountBalance")
        for n, value in enumerate(
            [
                "45",
                "45.0",
                "12.5",
                "-12.5",
                "1e2",
                "2147483647",
                "2147483648",
                "-2147483648",
            ]
            + [
                "1" * 30,
                '"45"',
                '" 4.5 "',
                '"1e2"',
                '"NaN"',
                '"1d"',
                '"n/a"',
                '""',
                "true",
                "[1]",
            ]
            + ["-0", "0.0", "1.5E-9", "0.000000012", "null", '{"a":1,"a":2}']
        )
    ),
]
EDGE_CASE_CSV_LINES = [
    *[
        "",
        "  ",
        "T1",
        "T1,A1,n/a",
        ",,,",
        '"",A1,"1,250.00"',
        "#T1,A1,1.5",
        " T1 , A1 ,.5",
    ],
    "T1,A1,NaN,x,Debit,12.5,Infinity,ATM,back\\slash,D1,ip,M1,45.0,Teacher,2147483648,extra,more",
    "T1,A1,1d,x,Debit,1e2,-3,ATM,it's 5\" wide,D1,ip,M1,-0,null,0x1F",
]
CSV_HEADER = ",".join(f" {field.name}  " for field in EXPORT_FIELDS)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table in a data folder, keyed by table name."""
    rng = random.Random(seed)
    ids = [f"T{number}" for number in range(150)] + ["t1", "T1 ", ""]
    skewed_ids = ids + ["T0"] * 40 + [None] * 10
    junk_members = {
        md5(f"{c}|{m}"): (c, m) for c in CHANNELS[:-1] for m in MERCHANTS[:-1]
    }
    return {
        "bronze_transactions": _add_duplicates(
            rng,
            [_random_bronze_row(rng, skewed_ids) for _ in range(400)]
            + _generate_device_chain(rng),
        ),
        "silver_history": _add_duplicates(
            rng, [_random_silver_row(rng, skewed_ids) for _ in range(600)]
        ),
        "fact_published": _add_duplicates(
            rng, [_random_fact_row(rng, x) for x in rng.choices(skewed_ids, k=200)]
        ),
        "fact_staged": [_random_fact_row(rng, x) for x in [*rng.sample(ids, 60), None]],
        "landing_lines": _generate_landing_lines(rng, skewed_ids),
        "export_lines": _generate_export_lines(rng, skewed_ids),
        "dim_customer": [_random_customer_row(rng) for _ in range(14)],
        "dim_location": [
            {"location_key": md5(x), "location": x} for x in LOCATIONS[1:]
        ],
        "dim_transaction_type": [
            {"transaction_type_key": md5(x), "transaction_type": x}
            for x in ("Debit", "Credit", "")
        ],
        "dim_junk": [
            {"junk_key": k, "channel": c, "merchant_id": m}
            for k, (c, m) in junk_members.items()
        ],
        "batch_runs": _generate_batch_runs(),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _random_amount(rng: random.Random) -> float:
    return rng.choice(EXTREME_AMOUNTS if rng.random() < 0.04 else AMOUNTS)


def _random_silver_row(rng: random.Random, ids: list) -> dict:
    timestamp = rng.choice(START_TIMES) + timedelta(
        seconds=sum(rng.choices(TIME_STEPS, k=2))
    )
    return {
        "transaction_id": rng.choice(ids),
        "account_id": rng.choice(ACCOUNTS),
        "transaction_amount": _random_amount(rng),
        "transaction_date": (
            rng.choice(OUTLIER_TIMES) if rng.random() < 0.05 else timestamp
        ),
        "transaction_type": rng.choice(TRANSACTION_TYPES),
        "transaction_duration": rng.choice(INTS),
        "account_balance": _random_amount(rng),
        "channel": rng.choice(CHANNELS),
        "location": rng.choice(LOCATIONS),
        "merchant_id": rng.choice(MERCHANTS),
        "customer_age": rng.choice([40, 40, 40, 41, 0, -1]),
        "customer_occupation": rng.choice(OCCUPATIONS),
        "login_attempts": rng.choice(INTS),
    }


def _random_bronze_row(rng: random.Random, ids: list) -> dict:
    row = _random_silver_row(rng, ids) | {
        "transaction_date": rng.choice(DATE_STRINGS),
        "device_id": rng.choice(["", "A1", *(f"D{number}" for number in range(300))]),
        "ip_address": rng.choice(["", "D1", "192.0.2.1", "2001:db8::1", "2001:DB8::1"]),
        "source": "bank_transactions",
        "ingested_at": rng.choice(DELIVERY_TIME_STRINGS),
        "batch_id": rng.choice(BATCH_IDS),
    }
    return {name: None if rng.random() < 0.05 else value for name, value in row.items()}


def _generate_device_chain(rng: random.Random) -> list[dict]:
    """Generate a chain of accounts linked by shared devices, with a flagged account at each end."""
    accounts = rng.sample([f"C{number}" for number in range(19)], 19)
    return [
        make_bronze_row(
            f"L{index}{offset}",
            account_id=account,
            device_id=f"link{index + offset}",
            login_attempts=5 if index in (0, 18) else 4,
        )
        for index, account in enumerate(accounts)
        for offset in (0, 1)
    ]


def _random_fact_row(rng: random.Random, transaction_id: str | None) -> dict:
    row = _random_silver_row(rng, [transaction_id])
    account = row["account_id"]
    return row | {
        "customer_key": md5(account) if account else account,
        "transaction_type_key": md5(row["transaction_type"]),
        "date_key": rng.choice(DATE_KEYS),
        "location_key": md5(row["location"]),
        "junk_key": md5(f"{row['channel']}|{row['merchant_id']}"),
    }


def _random_customer_row(rng: random.Random) -> dict:
    account = rng.choice(["hot", "A1", "A2", "Zoë"])
    return {
        "customer_key": None if rng.random() < 0.2 else md5(account),
        "account_id": None if rng.random() < 0.3 else account,
        "customer_age": rng.choice(INTS),
        "customer_occupation": rng.choice(OCCUPATIONS),
    }


def _number_lines(rng: random.Random, files: dict[str, list[str]]) -> list[dict]:
    lines = [(name, text) for name, texts in files.items() for text in texts]
    rows = [
        {"line_id": 3 * n, "file_name": f, "line_text": t}
        for n, (f, t) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _random_finite_bronze_row(rng: random.Random, ids: list) -> dict:
    return _random_bronze_row(rng, ids) | dict(
        transaction_amount=rng.choice(AMOUNTS), account_balance=1.5
    )


def _generate_landing_lines(rng: random.Random, ids: list) -> list[dict]:
    def random_json_lines() -> list[str]:
        return [to_json_line(_random_finite_bronze_row(rng, ids)) for _ in range(40)]

    files = {
        "bank_batch_1000.json": random_json_lines() + EDGE_CASE_JSON_LINES,
        "bank_batch_0001.json": random_json_lines() + ["cut off"],
        "bank_batch_0002.json": [" "],
        "bank_batch_1001.json": random_json_lines(),
        "50% more + late: a=b.json": random_json_lines(),
    }
    return _number_lines(rng, files)


def _generate_export_lines(rng: random.Random, ids: list) -> list[dict]:
    def random_csv_line() -> str:
        row = _random_finite_bronze_row(rng, ids)
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            row[field.column] for field in EXPORT_FIELDS
        )
        return buffer.getvalue().replace("\n", " ")

    files = {
        "export_0002.csv": [
            CSV_HEADER,
            *(random_csv_line() for _ in range(70)),
            *EDGE_CASE_CSV_LINES,
            CSV_HEADER,
            random_csv_line(),
        ],
        "export_0001.csv": [CSV_HEADER, *(random_csv_line() for _ in range(45))],
        "export_0003.csv": [CSV_HEADER],
    }
    return _number_lines(rng, files)


def _generate_batch_runs() -> list[dict]:
    runs = [
        (datetime(2026, 5, 7), "success"),
        (datetime(2026, 5, 7, 23, 59), "failed"),
        (datetime(2026, 5, 6, 23, 59), "success"),
        (datetime(2026, 5, 8), "Success"),
        (datetime(2026, 5, 9), "failed"),
        (datetime(2026, 5, 10), "running"),
        (datetime(2029, 1, 30, 12), "success"),
        (datetime(2029, 1, 31), "success"),
        (datetime(1969, 1, 1), "success"),
        (None, "success"),
    ]
    return [
        {
            "run_id": n,
            "logical_date": logical_date,
            "run_type": "scheduled",
            "run_state": state,
        }
        for n, (logical_date, state) in enumerate(runs)
    ]
