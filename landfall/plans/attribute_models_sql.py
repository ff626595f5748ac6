"""DuckDB SQL equivalents of the naive Bayes queries in ``attribute_models``, using the Gaussian densities directly."""

from landfall.plans.attribute_models import ATTRIBUTE_FEATURES
from landfall.plans.common_sql import TEST, TRAIN, top5_sql, union_per_column


def _indicators_sql(users: str, train: str) -> str:
    template = "SELECT id, '{c}' AS feature, {c}::VARCHAR AS category FROM prepared WHERE {c} IS NOT NULL"
    return f"""(
        WITH prepared AS (
            SELECT * REPLACE (
                replace(gender, '-unknown-', '') AS gender,
                if(age >= (SELECT avg(age) FROM {train}), 1, 0) AS age,
                if(timestamp_first_active::HUGEINT * (SELECT count(timestamp_first_active) FROM {train})
                    >= (SELECT sum(timestamp_first_active) FROM {train}), 1, 0) AS timestamp_first_active
            ) FROM {users}
        )
        FROM {union_per_column(template, ATTRIBUTE_FEATURES)}
    )"""


def _parameters_sql(train: str) -> str:
    return f"""(
        WITH ones AS (FROM {_indicators_sql(train, train)} JOIN {train} USING (id)),
        classes AS (SELECT country_destination AS country, count(*) AS n FROM {train} GROUP BY 1),
        overall AS (SELECT feature, category, count(*) / (SELECT sum(n) FROM classes) AS p FROM ones GROUP BY 1, 2),
        hits AS (SELECT country_destination AS country, feature, category, count(*) AS k FROM ones GROUP BY ALL)
        SELECT country, feature, category, n / (SELECT sum(n) FROM classes) AS prior, coalesce(k, 0) / n AS mean,
            mean * (1 - mean) + 1e-9 * (SELECT max(p * (1 - p)) FROM overall) AS variance
        FROM (SELECT *, unnest((SELECT list(classes) FROM classes), recursive := true) FROM overall)
        LEFT JOIN hits USING (country, feature, category)
    )"""


def naive_bayes_posteriors(train: str, users: str) -> str:
    """Build SQL for ``(id, country, probability)``. Large terms from values unseen in a class are summed separately."""
    return f"""
        WITH model AS {_parameters_sql(train)},
        terms AS (
            SELECT id, country, prior, variance, (own.id IS NOT NULL)::INT - mean AS gap
            FROM (SELECT id, unnest((SELECT list(model) FROM model), recursive := true) FROM {users})
            LEFT JOIN {_indicators_sql(users, train)} own USING (id, feature, category)
        ),
        sums AS (
            SELECT id, country,
                ln(max(prior)) + coalesce(sum(
                    -ln(2 * pi() * nullif(variance, 0)) / 2 - if(abs(gap) = 1, 0, gap * gap) / (2 * variance)
                    ORDER BY variance, abs(gap)
                ), 0) AS ordinary,
                coalesce(count(*) FILTER (abs(gap) = 1) / (2 * nullif(min(variance), 0)), 0) AS huge
            FROM terms GROUP BY id, country
        ),
        logs AS (SELECT id, country, ordinary - (huge - min(huge) OVER (PARTITION BY id)) AS score FROM sums),
        odds AS (SELECT id, country, exp(greatest(score - max(score) OVER (PARTITION BY id), -700)) AS odd FROM logs)
        SELECT id, country, if(posterior < 1e-12, 0, posterior) AS probability
        FROM (SELECT id, country, odd / sum(odd) OVER (PARTITION BY id) AS posterior FROM odds)
    """


NAIVE_BAYES_PARAMETERS = f"FROM {_parameters_sql(TRAIN)}"

NAIVE_BAYES_TOP5 = top5_sql(naive_bayes_posteriors(TRAIN, TEST))
