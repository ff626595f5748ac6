"""DuckDB queries for the ``users`` plans."""

from landfall.plans.common_sql import (
    FIRST_ACTIVE,
    PLAUSIBLE_AGE,
    TIME_LAG,
    TRAIN,
    NO_UNKNOWN_MARKERS,
    USERS,
    render_per_column,
    profile_sql,
    union_per_column,
)
from landfall.schemas import USER_ATTRIBUTES, USER_CATEGORICAL_COLUMNS, USER_FIELDS

STACK_USERS = f"""
SELECT origin, row_number() OVER (ORDER BY origin DESC, row_no) - 1 AS row_index, id, {render_per_column("{c}", USER_ATTRIBUTES)}
FROM {USERS}
"""

CLEAN_AGES = f"""
SELECT origin, id, cleaned AS age,
    CASE WHEN stored IS NULL THEN 'missing' WHEN cleaned IS NULL THEN 'blanked'
        WHEN stored > 500 THEN 'repaired' ELSE 'kept' END AS outcome
FROM (SELECT origin, id, age AS stored, {PLAUSIBLE_AGE} AS cleaned FROM {USERS})
"""

BIRTH_YEAR_AGE_SUMMARY = f"""
SELECT count(*) AS users, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS minimum,
    quantile_cont(age, 0.25) AS q25, median(age) AS median, quantile_cont(age, 0.75) AS q75, max(age) AS maximum
FROM {USERS} WHERE age > 500
"""

_CALENDAR_PARTS = """strftime({c}, '%w') AS weekday_{c}, day({c})::INT AS day_{c}, month({c})::INT AS month_{c},
    year({c})::INT AS year_{c}"""
USER_CALENDAR_FEATURES = f"""
SELECT origin, id, first_active, {render_per_column(_CALENDAR_PARTS, ["account_created", "first_active"])}, {TIME_LAG} AS time_lag
FROM (SELECT *, date_account_created AS account_created, {FIRST_ACTIVE} AS first_active FROM {USERS})
"""

KNOWN_TRAINING_USERS = f"""
SELECT * EXCLUDE (row_no), {render_per_column("{c} IS NOT NULL", USER_FIELDS, " AND ")} AS complete FROM {TRAIN} WHERE {NO_UNKNOWN_MARKERS}
"""

PROFILE_TRAIN_USERS = (
    f"SELECT * EXCLUDE (filled) FROM {profile_sql(TRAIN, USER_FIELDS)}"
)

_ASCII_LOWER = (
    "translate(gender, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
USER_POPULATION_FEATURES = f"""
WITH buckets AS (
    SELECT *, {_ASCII_LOWER} AS sex, sum(population_in_thousands) OVER (PARTITION BY country_destination) AS everyone,
        try_cast(regexp_extract(age_bucket, '^[0-9]+') AS DOUBLE) AS low,
        CASE WHEN regexp_full_match(age_bucket, '[0-9]+-[0-9]+') THEN split_part(age_bucket, '-', 2)::DOUBLE
            WHEN regexp_full_match(age_bucket, '[0-9]+[+]') THEN 'infinity'::DOUBLE END AS high
    FROM age_gender_buckets WHERE year = 2015
)
SELECT origin, id, country_destination AS country, sum(population_in_thousands) AS population_in_thousands,
    sum(population_in_thousands) / nullif(max(everyone), 0) AS population_share
FROM (SELECT origin, id, {_ASCII_LOWER} AS sex, floor({PLAUSIBLE_AGE}) AS years_old FROM {USERS}) u
JOIN buckets b ON u.sex = b.sex AND years_old BETWEEN low AND high
GROUP BY origin, id, country_destination
"""

_VALUE_COUNTS = """SELECT '{c}' AS column_name, {c}::VARCHAR AS value, country_destination AS country, count(*) AS users
    FROM train_users WHERE {c} IS NOT NULL GROUP BY ALL"""
DESTINATION_SHARES = f"""
SELECT column_name, value, country, users, users / sum(users) OVER (PARTITION BY column_name, value) AS share,
    share / overall AS lift
FROM {union_per_column(_VALUE_COUNTS, USER_CATEGORICAL_COLUMNS)}
JOIN (
    SELECT country_destination AS country, count(*) / sum(count(*)) OVER () AS overall FROM train_users GROUP BY 1
) USING (country)
"""
