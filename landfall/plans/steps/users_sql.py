"""DuckDB queries for the ``users`` steps."""

from landfall.plans.common_sql import (
    DATE_COLUMNS,
    FIRST_ACTIVE,
    PLAUSIBLE_AGE,
    REPAIRED_AGE,
    TEST,
    TIME_LAG,
    TRAIN,
    NO_UNKNOWN_MARKERS,
    USERS,
    render_per_column,
)
from landfall.plans.deliveries_sql import USER_LINES, parsed
from landfall.schemas import LABEL, USER_ATTRIBUTES, USER_FIELDS, USER_STRING_COLUMNS

_STRING_COLUMNS = (*USER_STRING_COLUMNS, LABEL)
_FIELDS = "* EXCLUDE (row_no)"

EXPORTED_USERS = f"""
SELECT {_FIELDS} REPLACE ({render_per_column("if({c} IN ('', 'NA', 'NaN', 'NULL'), NULL, {c}) AS {c}", ["id", *_STRING_COLUMNS])}),
    row_number() OVER (ORDER BY row_no) AS record_no
FROM {TRAIN}
"""
USERS_WITHOUT_BOOKING_DATE = (
    f"SELECT * EXCLUDE (row_no, date_first_booking) FROM {TRAIN}"
)
FEATURES_AND_LABEL = f"SELECT origin, id, {LABEL}, {render_per_column('{c}', USER_ATTRIBUTES)} FROM {USERS}"
BIRTH_YEAR_USERS = f"SELECT id, age FROM {TRAIN} WHERE age > 500"
UNMARKED_USERS = f"SELECT {_FIELDS} FROM {TRAIN} WHERE {NO_UNKNOWN_MARKERS}"
COMPLETE_USERS = f"SELECT {_FIELDS} FROM {TRAIN} WHERE {render_per_column('{c} IS NOT NULL', USER_FIELDS, ' AND ')}"
REPAIRED_AGES = f"SELECT id, {REPAIRED_AGE} AS age FROM {TRAIN}"
PLAUSIBLE_AGES = f"SELECT id, {PLAUSIBLE_AGE} AS age FROM {TRAIN}"
USERS_WITH_MARKERS_REPLACED = f"""
SELECT {_FIELDS} REPLACE ({render_per_column("if({c} = '-unknown-', '-NONE-', {c}) AS {c}", _STRING_COLUMNS)}) FROM {TRAIN}
"""
FILLED_USERS = f"""
SELECT {_FIELDS} REPLACE (
    {render_per_column("coalesce({c}, '-NONE-') AS {c}", _STRING_COLUMNS)}, {render_per_column("coalesce({c}, DATE '1970-01-01') AS {c}", DATE_COLUMNS)},
    {render_per_column("coalesce({c}, -1) AS {c}", ["timestamp_first_active", "age", "signup_flow"])}
) FROM {TRAIN}
"""
ALL_USERS = f"SELECT {_FIELDS} FROM {USERS}"
UNSTACKED_TEST_USERS = f"SELECT {_FIELDS} REPLACE ({PLAUSIBLE_AGE} AS age) FROM {TEST}"
STRIPPED_GENDERS = (
    "SELECT id, replace(gender, '-unknown-', '') AS gender FROM train_users"
)
DELIVERED_CREATION_DATES = f"""
SELECT file_name, line_no, texts[2] AS delivered, {parsed("texts[2]", "date")} AS parsed FROM {USER_LINES} WHERE is_data
"""
FIRST_ACTIVITY_TIMES = f"""
SELECT id, {FIRST_ACTIVE} AS as_digits, make_timestamp(timestamp_first_active // 1000) AS as_nanoseconds
FROM train_users
"""
CREATION_WEEKDAYS = (
    "SELECT id, strftime(date_account_created, '%w') AS weekday FROM train_users"
)
CREATION_CALENDAR_PARTS = f"""
SELECT id, date_account_created,
    {render_per_column("{c}(date_account_created)::INT AS {c}_account_created", ["day", "month", "year"])}
FROM train_users
"""
CREATION_LAGS = f"SELECT id, {TIME_LAG} AS time_lag FROM train_users"
EPOCH_DATES = f"SELECT id, {render_per_column('epoch({c}) AS {c}', DATE_COLUMNS)} FROM train_users"
