"""DuckDB queries for the ``models`` steps that have a closed-form solution."""

from landfall.plans.common_sql import TEST, TRAIN, top5_sql
from landfall.plans.evaluation_sql import (
    NAIVE_BAYES_HOLDOUT_PREDICTIONS,
    segment_probabilities_sql,
)

_TEST_SEGMENT_SCORES = segment_probabilities_sql(TRAIN, TEST)

NAIVE_BAYES_PREDICTIONS = (
    f"SELECT * EXCLUDE (actual_rank) FROM {NAIVE_BAYES_HOLDOUT_PREDICTIONS}"
)
SEGMENT_PROBABILITIES = f"""
SELECT id, coalesce(list(probability ORDER BY country) FILTER (country IS NOT NULL), []) AS probabilities
FROM test_users LEFT JOIN ({_TEST_SEGMENT_SCORES}) USING (id) GROUP BY id
"""
SEGMENT_TOP5 = top5_sql(_TEST_SEGMENT_SCORES)
LIKELIEST_DESTINATIONS = f"""
SELECT id, country FROM test_users LEFT JOIN (FROM ({SEGMENT_TOP5}) WHERE rank = 1) USING (id)
"""
DESTINATION_LISTS = f"""
SELECT id, coalesce(list(country ORDER BY rank) FILTER (country IS NOT NULL), []) AS countries
FROM test_users LEFT JOIN ({SEGMENT_TOP5}) USING (id) GROUP BY id
"""
DECODED_PROBABILITIES = f"""
SELECT id, (dense_rank() OVER (ORDER BY country) - 1)::INT AS label_code, probability, country FROM ({_TEST_SEGMENT_SCORES})
"""
