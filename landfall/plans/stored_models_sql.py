"""DuckDB query for the ``stored_models`` plan."""

from landfall.plans.attribute_models_sql import naive_bayes_posteriors
from landfall.plans.common_sql import TEST, TRAIN

SAVED_MODEL_SCORING = f"""
SELECT *, row_number() OVER (PARTITION BY id ORDER BY probability DESC, country DESC) = 1 AS predicted
FROM ({naive_bayes_posteriors(TRAIN, TEST)})
"""
