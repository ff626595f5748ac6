"""DuckDB queries for the ``encodings`` steps whose output schema does not depend on the data."""

from landfall.plans.clustering import MATRIX_COLUMNS
from landfall.plans.clustering_sql import CLUSTER_MATRIX
from landfall.plans.common_sql import (
    FILLED_TEXT,
    USERS,
    render_per_column,
    union_per_column,
)
from landfall.plans.encodings_sql import SHARED_DICTIONARY_EXTEND
from landfall.plans.sessions_sql import FIRST_SEEN_LOG_VALUES
from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, USER_STRING_COLUMNS

FIRST_SEEN_USER_VALUES = "FROM " + union_per_column(
    """SELECT '{c}' AS column_name, {c} AS value, row_number() OVER (ORDER BY min(row_no))::INT AS code
    FROM train_users WHERE {c} IS NOT NULL GROUP BY {c}""",
    USER_STRING_COLUMNS,
)
DESTINATION_CLASSES = f"""
SELECT {LABEL} AS country, (row_number() OVER (ORDER BY {LABEL}) - 1)::INT AS label_code, count(*) AS users
FROM train_users GROUP BY {LABEL}
"""
CODED_LOG = f"""
WITH codes AS ({FIRST_SEEN_LOG_VALUES})
SELECT row_no, {render_per_column("(SELECT code FROM codes WHERE column_name = '{c}' AND value = l.{c}) AS {c}", LOG_CATEGORICAL_COLUMNS)}
FROM session_log l
"""
DICTIONARY_CODED_USERS = f"""
WITH codes AS ({SHARED_DICTIONARY_EXTEND})
SELECT origin, id, {render_per_column("(SELECT code FROM codes WHERE value = " + FILLED_TEXT + ") AS {c}", USER_STRING_COLUMNS)} FROM {USERS}
"""
USER_POINTS = f"SELECT id, [{render_per_column('{c}::DOUBLE', MATRIX_COLUMNS)}] AS features FROM ({CLUSTER_MATRIX})"
LATE_BOOKING_FLAGS = """
SELECT id, epoch(date_first_booking)::BIGINT AS booked_epoch,
    if(booked_epoch >= avg(booked_epoch) OVER (), 1, 0) AS booked_flag
FROM train_users
"""
