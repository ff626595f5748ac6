"""DuckDB SQL equivalents of the queries in ``encodings``."""

from landfall.plans.common_sql import FILLED_TEXT, STATISTICS, USERS, union_per_column
from landfall.plans.encodings import JOINT_CATEGORIES
from landfall.plans.users_sql import USER_CALENDAR_FEATURES
from landfall.schemas import LABEL, USER_STRING_COLUMNS

BINARIZE_AT_MEAN = f"""
WITH means AS (
    SELECT origin, avg(age) AS age, sum(timestamp_first_active) AS total, count(timestamp_first_active) AS n
    FROM {USERS} GROUP BY origin
)
SELECT u.origin, id,
    if(u.age >= own.age, 1, 0) AS age_flag,
    if(timestamp_first_active::HUGEINT * own.n >= own.total, 1, 0) AS first_active_flag,
    if(u.age >= fitted.age, 1, 0) AS fitted_age_flag,
    if(timestamp_first_active::HUGEINT * fitted.n >= fitted.total, 1, 0) AS fitted_first_active_flag
FROM {USERS} u JOIN means own ON own.origin = u.origin LEFT JOIN means fitted ON fitted.origin = 'train'
"""

BINARIZE_DATES = f"""
SELECT origin, id, epoch(date_account_created)::BIGINT AS created_epoch,
    if(created_epoch >= avg(created_epoch) OVER (PARTITION BY origin), 1, 0) AS created_flag
FROM {USERS}
"""

_ONE_HOT_ENTRY_TEMPLATE = """SELECT origin, id, {n} AS place, '{c}_' || {c} AS indicator, {c}::VARCHAR AS word,
        if('{c}' = 'signup_flow', signup_flow, 0) AS size
    FROM encoded WHERE {c} IS NOT NULL"""

ONE_HOT_JOINT = f"""
WITH encoded AS (FROM {USERS} JOIN ({USER_CALENDAR_FEATURES}) USING (origin, id) LEFT JOIN {STATISTICS} USING (id))
SELECT origin, id, indicator, (dense_rank() OVER (ORDER BY place, size, word) - 1)::INT AS indicator_no
FROM {union_per_column(_ONE_HOT_ENTRY_TEMPLATE, JOINT_CATEGORIES)}
"""

ONE_HOT_FITTED_VECTORS = f"""
WITH encoded AS {USERS},
cells AS {union_per_column(_ONE_HOT_ENTRY_TEMPLATE, USER_STRING_COLUMNS)},
layout AS (
    SELECT place, word, (row_number() OVER (ORDER BY place, word) - 1)::INT AS code
    FROM cells WHERE origin = 'train' GROUP BY place, word
),
vectors AS (SELECT origin, id, list(code ORDER BY code) AS ones FROM cells JOIN layout USING (place, word) GROUP BY ALL)
SELECT origin, id, (SELECT count(*) FROM layout)::INT AS width, coalesce(ones, []) AS ones, {LABEL} AS label
FROM encoded LEFT JOIN vectors USING (origin, id)
"""

ALIGN_ENCODED_COLUMNS = f"""
WITH encoded AS {USERS}
SELECT indicator, (row_number() OVER (ORDER BY place, word) - 1)::INT AS indicator_no,
    count(*) FILTER (origin = 'train') AS train_ones, count(*) FILTER (origin = 'test') AS test_ones,
    CASE WHEN train_ones = 0 THEN 'train' WHEN test_ones = 0 THEN 'test' ELSE 'none' END AS added_to
FROM {union_per_column(_ONE_HOT_ENTRY_TEMPLATE, USER_STRING_COLUMNS)} GROUP BY indicator, place, word
"""

LABEL_CODES = f"""
SELECT id, (dense_rank() OVER (ORDER BY {LABEL}) - 1)::INT AS label_code, {LABEL} AS decoded FROM train_users
"""

_OCCURRENCE_TEMPLATE = f"""SELECT {FILLED_TEXT} AS value, origin, '{{c}}' AS column_name,
    [(origin = 'test')::INT, {{n}}, row_no] AS met
    FROM {USERS} WHERE origin = 'train' OR '{{c}}' != '{LABEL}'"""
SHARED_DICTIONARY_EXTEND = f"""
SELECT value, row_number() OVER (ORDER BY min(met))::INT AS code, arg_min(origin, met) AS origin,
    arg_min(column_name, met) AS column_name
FROM {union_per_column(_OCCURRENCE_TEMPLATE, [*USER_STRING_COLUMNS, LABEL])} GROUP BY value
"""
