"""DuckDB reference queries for the results in ``sessions``."""

from landfall.plans.common_sql import (
    CATEGORY_CELLS,
    STATISTICS,
    USER_LOG,
    USERS,
    union_per_column,
)
from landfall.plans.sessions import DURATION_STATISTICS
from landfall.schemas import LOG_CATEGORICAL_COLUMNS

SESSION_FEATURES = f"""
WITH per_user AS {STATISTICS}
SELECT id, feature, category, value FROM {CATEGORY_CELLS}
UNION ALL SELECT id, 'most_used_device', most_used_device, 1 FROM per_user WHERE most_used_device IS NOT NULL
UNION ALL {union_per_column("SELECT id, '{c}', '', {c} FROM per_user WHERE {c} IS NOT NULL", DURATION_STATISTICS)}
"""

WIDE_CATALOGUE_WITHOUT_NAMES = f"""
SELECT feature AS source, category, row_number() OVER (ORDER BY feature_no, category)::INT AS column_no,
    count(*) AS users, sum(value) AS total, max(value) AS largest
FROM {CATEGORY_CELLS} GROUP BY feature, feature_no, category
"""

SESSION_COUNTS_FIRST_NAME_WINS = f"""
SELECT id, category || '_count' AS column_name, feature AS source, value
FROM {CATEGORY_CELLS} QUALIFY feature_no = min(feature_no) OVER (PARTITION BY category)
"""

USER_DEVICES = f"""
SELECT id, max(device_type) AS greatest_device, first(device_type ORDER BY n DESC, device_type) AS commonest_device,
    max(n) AS commonest_rows
FROM (SELECT id, device_type, count(device_type) AS n FROM {USER_LOG} GROUP BY ALL) GROUP BY id
"""

FIRST_SEEN_LOG_VALUES = "FROM " + union_per_column(
    """SELECT '{c}' AS column_name, {c} AS value, row_number() OVER (ORDER BY min(row_no))::INT AS code,
        min(row_no) AS first_row_no, count(*) AS log_rows
    FROM session_log WHERE {c} IS NOT NULL GROUP BY {c}""",
    LOG_CATEGORICAL_COLUMNS,
)

SESSION_JOIN_COVERAGE = f"""
WITH sizes AS (SELECT user_id AS id, count(*) AS n FROM session_log GROUP BY user_id),
members AS (
    SELECT origin || if(n IS NULL, '_without_sessions', '_with_sessions') AS segment, id, n
    FROM {USERS} LEFT JOIN sizes USING (id)
    UNION ALL SELECT if(id IS NULL, 'no_user', 'unknown_user'), id, n FROM sizes ANTI JOIN {USERS} USING (id)
)
SELECT segment, count(id) AS users, coalesce(sum(n), 0)::BIGINT AS log_rows,
    coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_log_rows
FROM (
    VALUES ('train_with_sessions'), ('train_without_sessions'), ('test_with_sessions'), ('test_without_sessions'),
        ('unknown_user'), ('no_user')
) segments(segment)
LEFT JOIN members USING (segment) GROUP BY segment
"""

ACTIVITY_BY_DESTINATION = f"""
SELECT country_destination AS country, count(*) AS users, count(log_rows) AS active_users,
    avg(log_rows) AS mean_log_rows, median(log_rows::DOUBLE) AS median_log_rows,
    median(secs_elapsed_sum) AS median_total_secs, avg((day_pauses > 0)::INT) AS day_pause_share
FROM train_users LEFT JOIN {STATISTICS} USING (id) GROUP BY country_destination
"""
