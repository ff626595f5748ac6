"""DuckDB reference queries for each stream's expected output after all input has been processed."""

from landfall.plans.common_sql import (
    CATEGORY_CELLS,
    FIRST_ACTIVE,
    STATISTICS,
    TIME_LAG,
    USER_LOG,
)
from landfall.plans.deliveries_sql import LOAD_SESSION_FILES, SESSION_LINES

SESSION_FILES = f"""
SELECT file_name, count(a.line_no) AS accepted, count(*) - accepted AS rejected, count(DISTINCT user_id) AS users,
    coalesce(sum(secs_elapsed), 0) AS total_secs
FROM {SESSION_LINES} LEFT JOIN ({LOAD_SESSION_FILES}) a USING (file_name, line_no) WHERE is_data GROUP BY file_name
"""

ACTION_COUNTS = f"SELECT id, feature, category, value FROM {CATEGORY_CELLS}"

DURATION_STATS = f"SELECT * EXCLUDE (log_rows, secs_elapsed_median, most_used_device) FROM {STATISTICS}"

DESTINATION_ACTIVITY = f"""
SELECT country_destination AS country, coalesce(nullif(action_type, '-unknown-'), '-NONE-') AS action_type,
    count(*) AS log_rows, coalesce(sum(secs_elapsed), 0) AS total_secs, max(l.row_no) AS last_row_no
FROM {USER_LOG} l JOIN train_users USING (id) GROUP BY 1, 2
"""

DAILY_NEW_USERS = f"""
SELECT {FIRST_ACTIVE}::DATE AS active_date, count(*) AS users, count(date_first_booking) AS booked_users,
    avg({TIME_LAG}) AS mean_time_lag
FROM train_users WHERE active_date IS NOT NULL GROUP BY active_date
"""
