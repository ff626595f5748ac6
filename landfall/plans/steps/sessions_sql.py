"""DuckDB queries for the ``sessions`` steps."""

from landfall.plans.common_sql import (
    LOG,
    STATISTICS,
    USER_LOG,
    USERS,
    render_per_column,
    profile_sql,
)
from landfall.plans.user_actions import LOG_FIELDS
from landfall.plans.user_actions_sql import USER_ACTION_PAIRS
from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, LOG_SCHEMA

_DURATION_TOTAL_COLUMNS = render_per_column(
    "secs_elapsed_{c}", ["sum", "mean", "min", "max"]
)

LOG_KEYED_BY_ID = f"SELECT row_no AS log_row_no, user_id AS id, {render_per_column('{c}', LOG_FIELDS)} FROM {LOG}"
USERS_WITH_LOG_COLUMNS_ONCE = (
    f"SELECT id, {LABEL}, log_rows FROM train_users LEFT JOIN {STATISTICS} USING (id)"
)
USERS_WITH_DURATION_TOTALS = f"SELECT id, origin, {_DURATION_TOTAL_COLUMNS} FROM {USERS} LEFT JOIN {STATISTICS} USING (id)"
UNFILLED_USER_ACTIONS = f"SELECT id, log_row_no, {LABEL}, {render_per_column('{c}', LOG_FIELDS)} FROM {USER_ACTION_PAIRS}"
CATEGORY_VARIETY = f"""
SELECT id, {render_per_column("nullif(count(DISTINCT {c}), 0) AS {c}_values", LOG_CATEGORICAL_COLUMNS)}
FROM {USER_LOG} WHERE coalesce({render_per_column("{c}", LOG_CATEGORICAL_COLUMNS)}) IS NOT NULL GROUP BY id
"""
GREATEST_DEVICES = f"SELECT id, most_used_device FROM {STATISTICS}"
DURATION_TOTALS = f"SELECT id, {_DURATION_TOTAL_COLUMNS} FROM {STATISTICS}"
DURATION_MEDIANS = f"SELECT id, secs_elapsed_median FROM {STATISTICS}"
DURATION_DISPERSION = f"SELECT id, secs_elapsed_std, secs_elapsed_var FROM {STATISTICS}"
PAUSE_COUNTS = f"SELECT id, day_pauses, long_pauses, short_pauses FROM {STATISTICS}"
SESSION_LENGTHS = f"SELECT id, session_length FROM {STATISTICS}"
DURATION_SUMMARY = f"""
SELECT count(s) AS count, avg(s) AS mean, stddev_samp(s) AS std, min(s) AS minimum, quantile_cont(s, 0.25) AS q25,
    median(s) AS median, quantile_cont(s, 0.75) AS q75, max(s) AS maximum
FROM (SELECT secs_elapsed AS s FROM {LOG})
"""
LOG_PROFILE = f"SELECT * EXCLUDE (filled) FROM {profile_sql(LOG, LOG_SCHEMA.names)}"
LOG_TOTALS = f"SELECT count(*) AS log_rows, avg(secs_elapsed) AS mean_secs FROM {LOG}"
NUMBERED_LOG = "SELECT row_no, user_id, row_number() OVER (ORDER BY row_no) - 1 AS row_index FROM session_log"
