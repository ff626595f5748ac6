"""DuckDB reference queries for the results in ``evaluation``."""

from landfall.plans.attribute_models_sql import naive_bayes_posteriors
from landfall.plans.common_sql import FITTING, HELD_OUT


def segment_probabilities_sql(train: str, users: str) -> str:
    """Build SQL returning ``(id, country, probability)`` from class frequencies per language and sign-up method."""
    return f"""
        WITH counts AS (
            SELECT language, signup_method, country_destination AS country, count(*) AS n FROM {train} GROUP BY ALL
        ),
        classes AS (SELECT country, sum(n) / sum(sum(n)) OVER () AS prior FROM counts GROUP BY country)
        SELECT id, u.country, coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY id), prior) AS probability
        FROM (SELECT *, unnest((SELECT list(classes) FROM classes), recursive := true) FROM {users}) u
        LEFT JOIN counts c ON c.country = u.country AND c.language IS NOT DISTINCT FROM u.language
            AND c.signup_method IS NOT DISTINCT FROM u.signup_method
    """


def holdout_predictions_sql(scores: str) -> str:
    """Build SQL for each holdout user's true and predicted label, plus the true label's probability and rank."""
    return f"""(
        SELECT id, country_destination AS actual, max(country) FILTER (rank = 1) AS predicted,
            coalesce(max(probability) FILTER (country = country_destination), 0) AS actual_probability,
            max(rank) FILTER (country = country_destination) AS actual_rank
        FROM {HELD_OUT} LEFT JOIN (
            SELECT *, row_number() OVER (PARTITION BY id ORDER BY probability DESC, country DESC) AS rank
            FROM ({scores})
        ) USING (id)
        GROUP BY id, country_destination
    )"""


_SEGMENT_HOLDOUT_PREDICTIONS = holdout_predictions_sql(
    segment_probabilities_sql(FITTING, HELD_OUT)
)
NAIVE_BAYES_HOLDOUT_PREDICTIONS = holdout_predictions_sql(
    naive_bayes_posteriors(FITTING, HELD_OUT)
)

NAIVE_BAYES_CONFUSION = f"""
SELECT actual, predicted, count(*) AS users, users / sum(users) OVER (PARTITION BY actual) AS share,
    sum(if(actual = predicted, users, 0)) OVER () / sum(users) OVER () AS accuracy
FROM {NAIVE_BAYES_HOLDOUT_PREDICTIONS} WHERE predicted IS NOT NULL GROUP BY actual, predicted
"""

SEGMENT_ACCURACY = f"SELECT count(*) AS users, avg(if(actual = predicted, 1, 0)) AS accuracy FROM {_SEGMENT_HOLDOUT_PREDICTIONS}"

CLASSIFICATION_REPORT = f"""
WITH outcomes AS {_SEGMENT_HOLDOUT_PREDICTIONS},
classes AS (
    SELECT country, count(*) FILTER (actual = country) AS support, count(*) FILTER (actual = predicted) AS correct,
        correct / greatest(count(*) FILTER (predicted = country), 1) AS p, correct / greatest(support, 1) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS country FROM outcomes) GROUP BY country
),
overall AS (
    SELECT coalesce(sum(support), 0)::BIGINT AS n, [avg(p), avg(r), avg(f1)] AS plain,
        [sum(p * support) / n, sum(r * support) / n, sum(f1 * support) / n] AS weighted, sum(correct) / n AS accuracy
    FROM classes
)
SELECT 'class' AS scope, country, support, p AS "precision", r AS recall, f1 FROM classes
UNION ALL
SELECT scope, '', n, coalesce(m[1], 0), coalesce(m[2], 0), coalesce(m[3], 0)
FROM (
    SELECT n, unnest(['macro', 'weighted', 'micro']) AS scope,
        unnest([plain, weighted, [accuracy, accuracy, accuracy]]) AS m
    FROM overall
)
"""

MULTICLASS_LOG_LOSS = f"""
SELECT if(actual IS NULL, 'all', 'class') AS scope, coalesce(actual, '') AS country, count(*) AS users,
    count(*) FILTER (actual_probability = 0) AS zero_users, avg(-ln(greatest(actual_probability, 1e-15))) AS log_loss
FROM {_SEGMENT_HOLDOUT_PREDICTIONS} GROUP BY ROLLUP (actual)
"""

RANKING_QUALITY = f"""
WITH outcomes AS {_SEGMENT_HOLDOUT_PREDICTIONS}
SELECT k, users, count(id) AS hits, hits / nullif(users, 0) AS hit_rate,
    coalesce(sum(1 / log2(actual_rank + 1)), 0) / nullif(users, 0) AS ndcg
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS k, count(*) AS users FROM outcomes)
LEFT JOIN outcomes ON actual_rank <= k GROUP BY k, users
"""
