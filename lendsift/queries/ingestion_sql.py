"""DuckDB SQL equivalents of the ingestion queries."""

from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.queries.common_sql import (
    APPLICATION_COLUMNS,
    TEXT_ANSWER_COLUMNS,
    expand_template,
)

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DOUBLE_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN"


def _build_type_check_sql(value_expr: str, type_name: str) -> str:
    if type_name == "double":
        return f"regexp_full_match({value_expr}, '{_DOUBLE_PATTERN}')"
    in_range = f"try_cast({value_expr} AS {type_name}) IS NOT NULL"
    return f"(regexp_full_match({value_expr}, '{_INTEGER_PATTERN}') AND {in_range})"


def build_validated_lines_sql(table: str, schema: StructType) -> str:
    """Build a subquery that parses CSV lines and validates them against the schema.

    Adds ``fields`` (parsed values), ``verdict`` (validation result) and ``unfit`` (the first
    column that fails its type check).
    """
    type_mismatch_cases = " ".join(
        f"WHEN fields[{position}] <> '' AND NOT {_build_type_check_sql(f'fields[{position}]', type_name)} THEN '{name}'"
        for position, name in enumerate(schema.names, start=1)
        if (type_name := schema[name].dataType.simpleString()) != "string"
    )
    return f"""(
        SELECT *, CASE
            WHEN line_text = '' OR starts_with(line_text, 'ID,') THEN 'skipped'
            WHEN NOT regexp_full_match(line_text, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*') THEN 'quoting'
            WHEN len(fields) <> {len(schema)} THEN 'field_count'
            WHEN unfit IS NOT NULL THEN 'number'
            ELSE 'accepted' END AS verdict
        FROM (
            SELECT *, CASE {type_mismatch_cases} END AS unfit
            FROM (
                SELECT *, list_transform(
                    regexp_extract_all(line_text || ',', '{_FIELD_PATTERN},', 1),
                    lambda f: CASE WHEN starts_with(f, '"')
                                   THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                                   ELSE f END) AS fields
                FROM {table})))"""


def _build_accepted_records_sql(table: str, schema: StructType) -> str:
    cast_exprs = ", ".join(
        f"try_cast(nullif(fields[{position}], '') AS {field.dataType.simpleString()}) AS {field.name}"
        for position, field in enumerate(schema, start=1)
    )
    lines_sql = build_validated_lines_sql(table, schema)
    return f"SELECT file_name, {cast_exprs} FROM {lines_sql} WHERE verdict = 'accepted'"


def _build_rejected_lines_sql(table: str, schema: StructType) -> str:
    return f"""
        SELECT '{table}' AS table_name, line_id, file_name, line_no, verdict AS reason,
               CASE WHEN verdict = 'number' THEN unfit END AS column_name
        FROM {build_validated_lines_sql(table, schema)} WHERE verdict NOT IN ('accepted', 'skipped')"""


ACCEPTED_APPLICATIONS = _build_accepted_records_sql(
    "application_csv", schemas.APPLICATION
)

ACCEPTED_CREDIT_REPORTS = _build_accepted_records_sql("credit_csv", schemas.CREDIT)

REJECTED_LINES = f"""
{_build_rejected_lines_sql("application_csv", schemas.APPLICATION)}
UNION ALL
{_build_rejected_lines_sql("credit_csv", schemas.CREDIT)}
"""

INFERRED_TYPES = f"""
WITH cells AS (
    SELECT file_name, unnest({schemas.APPLICATION.names}) AS column_name, unnest(fields) AS content
    FROM {build_validated_lines_sql("application_csv", schemas.APPLICATION)}
    WHERE verdict IN ('accepted', 'number')),
per_file AS (
    SELECT file_name, column_name, count(nullif(content, '')) AS n_values,
           max(CASE WHEN content = '' THEN NULL
                    WHEN {_build_type_check_sql("content", "int")} THEN 1
                    WHEN {_build_type_check_sql("content", "bigint")} THEN 2
                    WHEN {_build_type_check_sql("content", "double")} THEN 3
                    ELSE 4 END) AS width
    FROM cells GROUP BY ALL)
SELECT file_name, column_name, n_values, ['int', 'bigint', 'double', 'string'][width] AS file_type,
       ['int', 'bigint', 'double', 'string']
           [coalesce(max(width) OVER (PARTITION BY column_name), 4)] AS common_type
FROM per_file
"""

EXPORTED_APPLICATIONS = f"""
SELECT * REPLACE ({expand_template("nullif(@, '') AS @", TEXT_ANSWER_COLUMNS)}) FROM application_record
"""

MERGED_APPLICATIONS = f"""
WITH winners AS (
    SELECT {APPLICATION_COLUMNS}, event_id FROM application_feed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY submitted_at DESC NULLS LAST, event_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM application_record a
WHERE NOT EXISTS (SELECT 1 FROM winners WHERE winners.id = a.id)
"""
