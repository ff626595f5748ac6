"""DuckDB query for the ``submissions`` plan."""

SUBMISSION_EXPORT = """
SELECT id, row_number() OVER (PARTITION BY id ORDER BY coalesce(n, 0) DESC, country DESC)::INT AS rank, country
FROM (
    SELECT id, language, unnest((SELECT list(DISTINCT country_destination) FROM train_users)) AS country FROM test_users
)
LEFT JOIN (
    SELECT language, country_destination AS country, count(*) AS n FROM train_users GROUP BY ALL
) USING (language, country)
QUALIFY rank <= 5
"""
