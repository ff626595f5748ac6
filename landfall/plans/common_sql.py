"""DuckDB SQL fragments shared by the ``*_sql`` modules. Input tables are read through views of the same name."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from landfall.schemas import LABEL, LOG_CATEGORICAL_COLUMNS, USER_STRING_COLUMNS

NUMBER_COLUMNS = ("timestamp_first_active", "age", "signup_flow", "secs_elapsed")
DATE_COLUMNS = ("date_account_created", "date_first_booking")


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render ``template`` for each column, substituting its name for ``{c}`` and its zero-based index for ``{n}``."""
    return separator.join(
        template.format(c=name, n=index) for index, name in enumerate(columns)
    )


def union_per_column(template: str, columns: Iterable[str]) -> str:
    return f"({render_per_column(template, columns, ' UNION ALL ')})"


def profile_sql(table: str, columns: Sequence[str]) -> str:
    """Build SQL that profiles the given columns. The table must not contain NaN."""

    def profile_column(name: str) -> str:
        if name in NUMBER_COLUMNS:
            column_type, fill_value = "number", "-1"
            statistics = (
                render_per_column(
                    f"{{c}}({name}::DOUBLE)", ["avg", "min", "median", "max"]
                )
                + ", NULL, NULL"
            )
        else:
            column_type, fill_value = (
                ("date", "'1970-01-01'")
                if name in DATE_COLUMNS
                else ("text", "'-NONE-'")
            )
            statistics = (
                f"NULL, NULL, NULL, NULL, min({name})::VARCHAR, max({name})::VARCHAR"
            )
        counts = f"count(*) - count({name}), count(*) FILTER ({name} = {fill_value})"
        return f"SELECT '{name}', '{column_type}', {counts}, {statistics} FROM profiled"

    return f"""(
        WITH profiled AS (FROM {table})
        FROM ({" UNION ALL ".join(map(profile_column, columns))})
            p(column_name, kind, missing, filled, mean, min_number, median, max_number, min_text, max_text)
    )"""


def top5_sql(scores: str) -> str:
    """Build SQL that selects the top five ``(id, country, probability)`` rows per id by probability."""
    return f"""
        SELECT id, row_number() OVER (PARTITION BY id ORDER BY probability DESC, country DESC)::INT AS rank,
            country, probability
        FROM ({scores}) QUALIFY rank <= 5
    """


def _nan_to_null_sql(table: str, column: str) -> str:
    """Replace NaN with null by string match, as DuckDB may evaluate ``isnan`` from Parquet stats, which omit NaN."""
    return f"(SELECT * REPLACE (if({column}::VARCHAR LIKE '%nan', NULL, {column}) AS {column}) FROM {table})"


TRAIN = _nan_to_null_sql("train_users", "age")
TEST = _nan_to_null_sql("test_users", "age")
USERS = f"(SELECT 'train' AS origin, * FROM {TRAIN} UNION ALL BY NAME SELECT 'test' AS origin, * FROM {TEST})"
LOG = _nan_to_null_sql("session_log", "secs_elapsed")
USER_LOG = (
    f"(SELECT user_id AS id, * EXCLUDE (user_id) FROM {LOG} WHERE user_id IS NOT NULL)"
)
FITTING = f"(FROM {TRAIN} QUALIFY row_number() OVER (ORDER BY row_no) <= count(*) OVER () // 2)"
HELD_OUT = f"(FROM {TRAIN} QUALIFY row_number() OVER (ORDER BY row_no) > count(*) OVER () // 2)"

REPAIRED_AGE = "(CASE WHEN age > 500 THEN 2015 - age ELSE age END)"
PLAUSIBLE_AGE = f"(CASE WHEN {REPAIRED_AGE} BETWEEN 18 AND 100 THEN {REPAIRED_AGE} END)"
FIRST_ACTIVE = """(
    CASE WHEN strftime(try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S'), '%Y%m%d%H%M%S')
        = timestamp_first_active::VARCHAR
    THEN try_strptime(timestamp_first_active::VARCHAR, '%Y%m%d%H%M%S') END
)"""
TIME_LAG = f"floor((epoch(date_account_created) - epoch({FIRST_ACTIVE})) / 86400)::INT"
NO_UNKNOWN_MARKERS = render_per_column(
    "{c} IS DISTINCT FROM '-unknown-'", ["id", *USER_STRING_COLUMNS, LABEL], " AND "
)
FILLED_TEXT = "coalesce(nullif({c}, '-unknown-'), '-NONE-')"

CATEGORY_CELLS = union_per_column(
    f"""SELECT id, '{{c}}' AS feature, {{n}} AS feature_no, {{c}} AS category,
        if('{{c}}' = 'device_type', coalesce(sum(secs_elapsed), 0), count(*))::DOUBLE AS value
    FROM {USER_LOG} WHERE {{c}} IS NOT NULL GROUP BY id, {{c}}""",
    LOG_CATEGORICAL_COLUMNS,
)


def user_statistics_sql(log: str) -> str:
    """Build SQL for all per-user statistics of a session log with columns id, device_type and secs_elapsed."""
    return f"""(
        SELECT id, count(*) AS log_rows, coalesce(sum(s), 0) AS secs_elapsed_sum, avg(s) AS secs_elapsed_mean,
            min(s) AS secs_elapsed_min, max(s) AS secs_elapsed_max, median(s) AS secs_elapsed_median,
            stddev_samp(s) AS secs_elapsed_std, var_samp(s) AS secs_elapsed_var,
            count(*) FILTER (s > 86400) AS day_pauses, count(*) FILTER (s > 300000) AS long_pauses,
            count(*) FILTER (s < 3600) AS short_pauses, count(*) FILTER (s IS DISTINCT FROM 0) AS session_length,
            max(device_type) AS most_used_device
        FROM (SELECT id, device_type, secs_elapsed AS s FROM {log}) GROUP BY id
    )"""


STATISTICS = user_statistics_sql(USER_LOG)
