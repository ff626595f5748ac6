"""DuckDB queries for the ``user_actions`` plans."""

from landfall.plans.common_sql import (
    FILLED_TEXT,
    LOG,
    NUMBER_COLUMNS,
    TRAIN,
    render_per_column,
    profile_sql,
    union_per_column,
)
from landfall.plans.user_actions import PAIR_FIELDS, PAIR_TEXTS

USER_ACTION_PAIRS = f"""(
    SELECT id, coalesce(l.row_no, -1) AS log_row_no, row_number() OVER (ORDER BY u.row_no, l.row_no) - 1 AS row_index,
        {render_per_column("{c}", PAIR_FIELDS)}
    FROM {TRAIN} u LEFT JOIN {LOG} l ON l.user_id = u.id
)"""

_FILLED_USER_ACTION_PAIRS = f"""(
    SELECT * REPLACE (
        {render_per_column(FILLED_TEXT + " AS {c}", PAIR_TEXTS)}, {render_per_column("coalesce({c}, -1) AS {c}", NUMBER_COLUMNS)},
        coalesce(date_account_created, DATE '1970-01-01') AS date_account_created
    ) FROM {USER_ACTION_PAIRS}
)"""

USER_ACTION_ROWS = f"SELECT * EXCLUDE (row_index) FROM {_FILLED_USER_ACTION_PAIRS}"

PROFILE_USER_ACTION_ROWS = f"SELECT * EXCLUDE (missing) FROM {profile_sql(_FILLED_USER_ACTION_PAIRS, PAIR_FIELDS)}"

USER_ACTION_MATRIX = f"""
WITH pairs AS {_FILLED_USER_ACTION_PAIRS},
codes AS (
    SELECT word, row_number() OVER (ORDER BY min([place, row_index]))::INT AS code
    FROM {union_per_column("SELECT {c} AS word, {n} AS place, row_index FROM pairs", PAIR_TEXTS)} GROUP BY word
)
SELECT * EXCLUDE (row_index) REPLACE (
    epoch(date_account_created) AS date_account_created,
    {render_per_column("(SELECT code FROM codes WHERE word = pairs.{c}) AS {c}", PAIR_TEXTS)}
) FROM pairs
"""

ORDERED_HOLDOUT = f"""
SELECT id, log_row_no, row_index, if(row_index < count(*) OVER () // 2, 'train', 'test') AS side FROM {USER_ACTION_PAIRS}
"""
