"""DuckDB SQL equivalents of the queries in ``clustering`` that do not depend on k-means initialization."""

from landfall.plans.clustering import MATRIX_COLUMNS
from landfall.plans.common_sql import (
    DATE_COLUMNS,
    TRAIN,
    NO_UNKNOWN_MARKERS,
    render_per_column,
    union_per_column,
)
from landfall.schemas import LABEL, USER_FIELDS, USER_STRING_COLUMNS

_TEXT_COLUMNS = (*USER_STRING_COLUMNS, LABEL)
_MATRIX = f"""(
    SELECT * EXCLUDE ({render_per_column("seen_{n}", _TEXT_COLUMNS)}) REPLACE (
        {render_per_column("epoch({c}) AS {c}", DATE_COLUMNS)}, {render_per_column("dense_rank() OVER (ORDER BY seen_{n})::INT AS {c}", _TEXT_COLUMNS)}
    )
    FROM (
        SELECT *, {render_per_column("min(row_no) OVER (PARTITION BY {c}) AS seen_{n}", _TEXT_COLUMNS)}
        FROM {TRAIN} WHERE {NO_UNKNOWN_MARKERS} AND {render_per_column("{c} IS NOT NULL", USER_FIELDS, " AND ")}
    )
)"""

CLUSTER_MATRIX = f"SELECT * EXCLUDE (row_no) FROM {_MATRIX}"

_BAND_MEANS = """SELECT cluster, band, '{c}' AS feature, count(*) AS users, avg({c}) AS mean_value
    FROM banded GROUP BY cluster, band"""
HEATMAP_GRID = f"""
WITH banded AS (
    SELECT *, least(3, signup_method) AS cluster,
        (100 * (row_number() OVER (ORDER BY row_no) - 1) // count(*) OVER ())::INT AS band
    FROM {_MATRIX}
)
FROM {union_per_column(_BAND_MEANS, MATRIX_COLUMNS)}
"""
