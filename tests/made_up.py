"""Small input tables for tests. All users, actions and malformed lines are synthetic."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from landfall.schemas import (
    LABEL,
    LOG_CATEGORICAL_COLUMNS,
    LOG_SCHEMA,
    TABLE_SCHEMAS,
    USER_FIELDS,
    USER_STRING_COLUMNS,
)

EDGE_CASE_STRINGS = [
    *(
        None,
        "",
        " ",
        "-unknown-",
        "x-unknown-",
        "-UNKNOWN-",
        "-NONE-",
        "A",
        "a ",
        " a",
        "a.b",
        "a_b",
        "a,b",
    ),
    *(
        'say "hi"',
        "tick`tock",
        "back\\slash",
        "café",
        "café",
        "ＰＣ",
        "\U0001f4f1",
        "x" * 2000,
        "10",
    ),
]
EDGE_CASE_IDS = [
    "",
    " padded ",
    "com,ma",
    'quo"te',
    "-unknown-",
    "-NONE-",
    "U1",
    "NA",
    "#hash",
    "id",
    "two\nlines",
    "c\rr",
]
EDGE_CASE_AGES = [
    None,
    math.nan,
    -1,
    17,
    17.9,
    18,
    29.5,
    100,
    100.1,
    101,
    500,
    501,
    1914,
    1915,
    1985,
    1985,
    1997.5,
    2014,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        None,
        20140230101500,
        20141301080000,
        20140105240000,
        20140105103060,
        20140105106000,
        2014010510300,
    ),
    *(
        201401051030000,
        -20140105103000,
        0,
        20140105000000,
        20120229235959,
        20140309023000,
        19691231235959,
    ),
]
EDGE_CASE_DURATIONS = [
    None,
    math.nan,
    0.0,
    -0.0,
    -5.0,
    0.1,
    3599.0,
    3600.0,
    86400.0,
    86401.0,
    300000.0,
    300001.0,
]
COUNTRIES = ["NOBOOK", "XA", "other", "Other", "Q,T", ' "Z" ', "ÅX"]
SKEWED_USER_ID = "u20"

EDGE_CASE_USER_LINES = [
    "",
    " ",
    "short,2014-01-01",
    ",2014-01-01,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA",
    '"NULL",2014-01-01,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA',
    "n1,2014-02-30,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA",
    "n2,2014-1-5,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA",
    "n3,2014-01-01,9223372036854775808,,MALE,30,a,0,a,a,a,a,a,a,a,XA",
    "n4,2014-01-01,20140101000000,,MALE,1e2,a,0,a,a,a,a,a,a,a,XA",
    "n5,2014-01-01,20140101000000,,MALE,30.,a,0,a,a,a,a,a,a,a,XA",
    "n6,2014-01-01,20140101000000,,MALE,30 ,a,0,a,a,a,a,a,a,a,XA",
    "n7,2014-01-01,20140101000000,,MALE,30,a,2147483648,a,a,a,a,a,a,a,XA",
    "n8,2014-01-01,20140101000000,,MALE,30,a,+1,a,a,a,a,a,a,a,XA",
    "n9,2014-01-01,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA,",
    "n10,0000-01-01,20140101000000,,MALE,30,a,0,a,a,a,a,a,a,a,XA",
    '  y1,  "2014-01-01", 20140101000000, NA, " MALE", -0.50, \ttab, -007, "a,""b""", b , NaN, "", na, """", a, XA',
    "y2,,,,,,,-2147483648,,,,,,,,",
]
EDGE_CASE_SESSION_LINES = [
    "",
    " ",
    ",,,,,",
    ",,,,,,",
    "u21,a,b,c,d",
    "u21,a,b,c,d, 5",
    "u21,a,b,c,d,.5",
    "u21,a,b,c,d,12 min",
    'u21,a,b,c,d,"1,000"',
    "u21,a,b,c,d,nan",
    "u21,a,b,c,d,٣",
    '"u21"," a","NULL","x,""y""", NA,"-12.50"',
    "newcomer,a,b,c,d,0.1",
    "newcomer,a,b,c,d,0.1",
]


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every input table to ``folder``. Omitted tables are empty and omitted fields are null."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_table(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def format_csv_line(values: Sequence, separator: str = ",") -> str:
    fields = [
        "" if value is None else "NaN" if value != value else str(value)
        for value in values
    ]
    return separator.join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"') or f[:1] == " " else f
        for f in fields
    )


def make_file_lines(file_name: str, lines: Sequence[str]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, start=1)
    ]


def _make_user(rng: random.Random, user_id: str, edge_case_rate: float) -> dict:
    def sample_value(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < edge_case_rate else default

    first_active = datetime.datetime(2014, 1, 1) + datetime.timedelta(
        hours=rng.randrange(24 * 40)
    )
    created = first_active.date() + datetime.timedelta(
        days=rng.choice([0, 0, 0, 1, 45, -3])
    )
    user = {
        name: sample_value(rng.choice("aabc"), EDGE_CASE_STRINGS)
        for name in USER_STRING_COLUMNS
    }
    return user | {
        "id": user_id,
        "date_account_created": sample_value(
            created, [None, datetime.date(1969, 12, 31), datetime.date(1970, 1, 1)]
        ),
        "timestamp_first_active": sample_value(
            int(f"{first_active:%Y%m%d%H%M%S}"), EDGE_CASE_TIMESTAMPS
        ),
        "date_first_booking": rng.choice([None, created, created, created]),
        "age": sample_value(float(rng.randrange(18, 70)), EDGE_CASE_AGES),
        "signup_flow": sample_value(rng.choice([0, 0, 2, 10]), [None, -1, -20]),
        LABEL: (
            COUNTRIES[user["language"] == "a"]
            if rng.random() < 0.6
            else rng.choice(COUNTRIES)
        ),
    }


def _make_action(rng: random.Random, user_id: str | None) -> dict:
    row = {
        name: rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.25 else "abcd")
        for name in LOG_CATEGORICAL_COLUMNS
    }
    secs = (
        rng.choice(EDGE_CASE_DURATIONS)
        if rng.random() < 0.3
        else float(rng.randrange(5000))
    )
    return row | {"user_id": user_id, "secs_elapsed": secs}


def _assign_random_row_numbers(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Assign non-contiguous row numbers that can exceed 32 bits and are independent of storage order."""
    return [
        row | {"row_no": n * 10**8}
        for row, n in zip(rows, rng.sample(range(1, 5000), len(rows)))
    ]


def _make_delivery_lines(
    rng: random.Random, prefix: str, header: Sequence[str], data_lines: list[str]
) -> list[dict]:
    rng.shuffle(data_lines)
    header_line = ",".join(header)
    lines = [
        *make_file_lines(f"{prefix}_a.csv", [header_line, *data_lines[0::4]]),
        *make_file_lines(f"{prefix}_B.csv", [header_line, *data_lines[1::4]]),
        *make_file_lines(
            f"{prefix}_odd_header.csv", [header_line.upper(), *data_lines[2::4]]
        ),
        *make_file_lines(f"{prefix}_no_header.csv", [header_line, *data_lines[3::4]])[
            1:
        ],
        *make_file_lines(f"{prefix}_only_header.csv", [header_line]),
    ]
    lines += rng.choices(lines, k=len(lines) // 5)
    rng.shuffle(lines)
    return lines


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build tables with nulls, near-identical strings, invalid values, duplicates and skew (one user has a third of the log)."""
    rng = random.Random(seed)
    train = [
        _make_user(rng, user_id, 0.08)
        for user_id in [*EDGE_CASE_IDS, *(f"u{i}" for i in range(240))]
    ]
    for user, age in zip(train[100:], EDGE_CASE_AGES):
        user["age"] = age
    for user, timestamp in zip(train[130:], EDGE_CASE_TIMESTAMPS):
        user["timestamp_first_active"] = timestamp
    train.append({"id": "blank", LABEL: "XA"})
    train += [
        user | {"id": f"twin{i}", LABEL: rng.choice(COUNTRIES)}
        for i, user in enumerate(train[40:50] * 2)
    ]

    test = [
        _make_user(rng, user_id, 0.15)
        for user_id in [*EDGE_CASE_IDS, "u21", *(f"t{i}" for i in range(30))]
    ]
    test += [
        {"id": "blank"},
        *(user | {"id": f"copy{i}"} for i, user in enumerate(train[35:55])),
    ]

    user_ids = (
        [user["id"] for user in train[:150] + test[:30]] + [None] * 8 + ["stranger"] * 4
    )
    log = [_make_action(rng, rng.choice(user_ids)) for _ in range(600)] + [
        _make_action(rng, SKEWED_USER_ID) for _ in range(350)
    ]
    log += rng.choices(log, k=50) + [
        {"user_id": "u200"},
        {"user_id": "u201", "secs_elapsed": 7.0},
    ]
    log += [{"user_id": "u202", "device_type": "a", "secs_elapsed": 0.1}] * 7

    incoming_users = [
        _make_user(rng, f"u{rng.randrange(200, 300)}", 0.08) for _ in range(160)
    ]
    user_lines = [
        format_csv_line([user[name] for name in USER_FIELDS], rng.choice([",", ", "]))
        for user in incoming_users
    ]
    new_actions = [
        _make_action(
            rng, rng.choice([SKEWED_USER_ID, "u21", "u200", "u202", "fresh", None])
        )
        for _ in range(120)
    ]
    session_lines = [
        format_csv_line([row[name] for name in LOG_SCHEMA.names]) for row in new_actions
    ]

    buckets = [
        {
            "age_bucket": bucket,
            LABEL: country,
            "gender": gender,
            "year": year,
            "population_in_thousands": population,
        }
        for bucket in [
            "0-17",
            "18-29",
            "25-34",
            "30-30",
            "35-99",
            "100+",
            "60+",
            "old",
            "40-",
            " 18-99",
            "50-40",
        ]
        for country in ["XA", "XB", "XZ"]
        for gender in ["a", "A", "B", "CAFÉ"]
        for year in [2015.0, 2010.0]
        for population in [0.0 if country == "XZ" else float(rng.randrange(100))]
    ]
    points = [[rng.gauss(5 * (i % 3), 1) for _ in range(4)] for i in range(90)]
    vectors = [
        *points,
        *points[:6],
        None,
        [],
        [1.0],
        [1, 2, None, 4],
        [1, 2, math.nan, 4],
        [1, 2, math.inf, 4],
    ]
    return {
        "train_users": _assign_random_row_numbers(rng, train),
        "test_users": _assign_random_row_numbers(rng, test),
        "session_log": _assign_random_row_numbers(rng, log),
        "user_csv_lines": _make_delivery_lines(
            rng, "users", USER_FIELDS, user_lines + EDGE_CASE_USER_LINES
        ),
        "session_csv_lines": _make_delivery_lines(
            rng, "log", LOG_SCHEMA.names, session_lines + EDGE_CASE_SESSION_LINES
        ),
        "age_gender_buckets": buckets,
        "embeddings": [
            {"vec_id": i, "embedding": vector, "label": i % 3}
            for i, vector in enumerate(vectors)
        ],
    }


def make_single_user_tables() -> dict[str, list[dict]]:
    """Build single-row tables with only the non-nullable fields populated."""
    return {
        "train_users": [{"id": "u", LABEL: "XA", "row_no": 1}],
        "test_users": [{"id": "t", "row_no": 1}],
        "session_log": [{"row_no": 1}],
        "user_csv_lines": make_file_lines("users.csv", [",".join(USER_FIELDS)]),
        "session_csv_lines": make_file_lines("log.csv", [",".join(LOG_SCHEMA.names)]),
        "embeddings": [{"vec_id": 1}],
    }
