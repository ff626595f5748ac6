"""DuckDB SQL equivalents of the queries in ``deliveries``."""

from pyspark.sql.types import StructType

from landfall.plans.attribute_models_sql import naive_bayes_posteriors
from landfall.plans.common_sql import TEST, TRAIN, top5_sql
from landfall.schemas import LOG_SCHEMA, USER_SCHEMA

_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parsed(expr: str, dtype: str) -> str:
    if dtype == "string":
        return expr
    year_check = f"AND {expr} NOT LIKE '0000%'" if dtype == "date" else ""
    return f"(CASE WHEN regexp_full_match({expr}, '{_PATTERNS[dtype]}') {year_check} THEN try_cast({expr} AS {dtype}) END)"


def split_lines_sql(table: str, padding: str) -> str:
    """Build SQL for distinct lines with their ``copies``, unquoted ``texts`` and ``fields`` (null tokens as null)."""
    return f"""(
        SELECT *,
            [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || ',', '{padding}("(?:[^"]|"")*"|[^,]*),', 1)] AS texts,
            [if(t IN ('', 'NA', 'NaN', 'NULL'), NULL, t) FOR t IN texts] AS fields,
            line_no != 1 AND line_text != '' AS is_data
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)
    )"""


def _accepted_records_sql(lines: str, schema: StructType) -> str:
    raw_fields = {
        field.name: f"fields[{index}]" for index, field in enumerate(schema, start=1)
    }
    values = {
        field.name: parsed(raw_fields[field.name], field.dataType.simpleString())
        for field in schema
    }
    is_valid = " AND ".join(
        f"({raw_fields[name]} IS NULL OR {value} IS NOT NULL)"
        for name, value in values.items()
    )
    return f"""(
        SELECT file_name, line_no, {", ".join(f"{value} AS {name}" for name, value in values.items())}
        FROM {lines} WHERE is_data AND len(fields) = {len(schema)} AND {is_valid}
    )"""


USER_LINES = split_lines_sql("user_csv_lines", " *")
SESSION_LINES = split_lines_sql("session_csv_lines", "")

LOAD_USER_FILES = (
    f"FROM {_accepted_records_sql(USER_LINES, USER_SCHEMA)} WHERE id IS NOT NULL"
)

LOAD_SESSION_FILES = f"FROM {_accepted_records_sql(SESSION_LINES, LOG_SCHEMA)}"

SESSION_FILE_REPORT = f"""
SELECT file_name, count(*) AS lines, sum(copies - 1)::BIGINT AS redelivered,
    count(*) FILTER (line_no = 1) AS header_lines, count(*) FILTER (line_no != 1 AND line_text = '') AS empty_lines,
    count(*) FILTER (is_data AND len(fields) != 6) AS wrong_width,
    count(*) FILTER (is_data AND len(fields) = 6) - count(a.line_no) AS bad_number, count(a.line_no) AS accepted,
    bool_or(line_no = 1 AND line_text = 'user_id,action,action_type,action_detail,device_type,secs_elapsed')
        AS header_ok
FROM {SESSION_LINES} LEFT JOIN ({LOAD_SESSION_FILES}) a USING (file_name, line_no) GROUP BY file_name
"""

INFER_USER_FILE_TYPES = f"""
WITH lines AS {USER_LINES},
cells AS (
    SELECT file_name, is_data, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS field_no,
        unnest(texts) AS word, unnest(fields) AS field
    FROM lines
)
SELECT file_name, field_no, h.word AS column_name, count(d.field) AS present,
    count(d.line_no) - present AS missing,
    CASE present WHEN 0 THEN 'empty' WHEN count({parsed("d.field", "bigint")}) THEN 'bigint'
        WHEN count({parsed("d.field", "double")}) THEN 'double' WHEN count({parsed("d.field", "date")}) THEN 'date'
        ELSE 'string' END AS inferred_type
FROM (FROM cells WHERE line_no = 1) h LEFT JOIN (FROM cells WHERE is_data) d USING (file_name, width, field_no)
GROUP BY file_name, field_no, h.word
"""

_LATEST_USERS = f"""(
    SELECT * EXCLUDE (file_name, line_no) FROM ({LOAD_USER_FILES})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
)"""

USER_TABLE_UPSERT = f"""
WITH latest AS {_LATEST_USERS}
SELECT *, if(id IN (SELECT id FROM train_users), 'updated', 'inserted') AS outcome FROM latest
UNION ALL SELECT * EXCLUDE (row_no), 'kept' FROM {TRAIN} ANTI JOIN latest USING (id)
"""

FILES_TO_TOP5 = f"""
WITH delivered AS MATERIALIZED (FROM {_LATEST_USERS} WHERE country_destination IS NOT NULL)
{top5_sql(naive_bayes_posteriors("delivered", TEST))}
"""
