"""DuckDB reference query for ``profile_merge``: a full recomputation over the log and the incremental log files."""

from landfall.plans.common_sql import USER_LOG, user_statistics_sql
from landfall.plans.deliveries_sql import LOAD_SESSION_FILES

_BOTH_LOGS = f"""(
    FROM {USER_LOG} UNION ALL BY NAME SELECT user_id AS id, * FROM ({LOAD_SESSION_FILES}) WHERE user_id IS NOT NULL
)"""
SESSION_PROFILE_MERGE = f"SELECT * EXCLUDE (secs_elapsed_median, secs_elapsed_std) FROM {user_statistics_sql(_BOTH_LOGS)}"
