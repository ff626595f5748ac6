"""DuckDB reference queries for the results in ``features``."""

from landfall.plans.common_sql import PLAUSIBLE_AGE, USERS, union_per_column
from landfall.plans.encodings_sql import LABEL_CODES, ONE_HOT_JOINT
from landfall.plans.features import INDICATORS
from landfall.plans.sessions import DURATION_STATISTICS
from landfall.plans.sessions_sql import SESSION_FEATURES, WIDE_CATALOGUE_WITHOUT_NAMES
from landfall.plans.users import NUMERIC_CALENDAR_COLUMNS, WEEKDAY_COLUMNS
from landfall.plans.users_sql import USER_CALENDAR_FEATURES
from landfall.schemas import USER_CATEGORICAL_COLUMNS

_NUMERIC_FEATURE_TEMPLATE = (
    "SELECT origin, id, '{c}', '', {c}::DOUBLE FROM cleaned WHERE {c} IS NOT NULL"
)
_INDICATOR_FEATURE_TEMPLATE = (
    "SELECT origin, id, '{c}', {c}::VARCHAR, 1 FROM cleaned WHERE {c} IS NOT NULL"
)
USER_FEATURES = f"""
WITH cleaned AS (
    FROM (SELECT * REPLACE ({PLAUSIBLE_AGE} AS age) FROM {USERS}) JOIN ({USER_CALENDAR_FEATURES}) USING (origin, id)
)
SELECT origin, id, feature, category, value FROM cleaned JOIN ({SESSION_FEATURES}) USING (id)
UNION ALL {union_per_column(_NUMERIC_FEATURE_TEMPLATE, ["age", *NUMERIC_CALENDAR_COLUMNS])}
UNION ALL {union_per_column(_INDICATOR_FEATURE_TEMPLATE, [*USER_CATEGORICAL_COLUMNS, *WEEKDAY_COLUMNS])}
"""

USER_FEATURE_VECTORS = f"""
WITH cells AS (
    SELECT origin, id, feature, category, value FROM ({USER_FEATURES})
    UNION ALL SELECT origin, id, 'indicator', indicator_no::VARCHAR, 1 FROM ({ONE_HOT_JOINT})
),
layout AS (
    SELECT 0 AS block, unnest(range(8)) AS place, unnest({["age", *NUMERIC_CALENDAR_COLUMNS]}) AS feature, '' AS category
    UNION ALL SELECT 1, column_no, source, category FROM ({WIDE_CATALOGUE_WITHOUT_NAMES})
    UNION ALL SELECT 2, unnest(range(11)), unnest({list(DURATION_STATISTICS)}), ''
    UNION ALL SELECT DISTINCT 3, indicator_no, 'indicator', indicator_no::VARCHAR FROM ({ONE_HOT_JOINT})
),
vectors AS (
    SELECT origin, id, list(coalesce(value, if(block = 3, 0, NULL)) ORDER BY block, place) AS features
    FROM (SELECT origin, id, unnest((SELECT list(layout) FROM layout), recursive := true) FROM {USERS})
    LEFT JOIN cells USING (origin, id, feature, category) GROUP BY origin, id
)
SELECT origin, id, len(features)::INT AS width, features, if(origin = 'train', label_code, NULL) AS label_code
FROM vectors LEFT JOIN ({LABEL_CODES}) USING (id)
"""

TRAIN_TEST_DRIFT = f"""
WITH cells AS ({USER_FEATURES}),
indicators AS (SELECT DISTINCT feature, category FROM cells WHERE feature IN {INDICATORS}),
valued AS (
    SELECT origin, feature, category, coalesce(value, 0) AS x, value IS NOT NULL AS is_cell
    FROM (SELECT origin, id, unnest((SELECT list(indicators) FROM indicators), recursive := true) FROM {USERS})
    FULL JOIN cells USING (origin, id, feature, category)
),
gaps AS (
    SELECT *, abs(
        count_if(origin = 'train') OVER up_to / nullif(count_if(origin = 'train') OVER whole, 0)
        - count_if(origin = 'test') OVER up_to / nullif(count_if(origin = 'test') OVER whole, 0)
    ) AS gap
    FROM valued WINDOW whole AS (PARTITION BY feature, category), up_to AS (PARTITION BY feature, category ORDER BY x)
)
SELECT feature, category, count(*) FILTER (is_cell AND origin = 'train') AS train_cells,
    count(*) FILTER (is_cell AND origin = 'test') AS test_cells,
    train_cells / nullif((SELECT count(*) FROM train_users), 0) AS train_share,
    test_cells / nullif((SELECT count(*) FROM test_users), 0) AS test_share,
    avg(x) FILTER (origin = 'train') AS train_mean, avg(x) FILTER (origin = 'test') AS test_mean, max(gap) AS distance
FROM gaps GROUP BY feature, category
"""
