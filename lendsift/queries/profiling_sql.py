"""DuckDB SQL equivalents of the exact (non-approximate) profiling queries."""

from collections.abc import Callable

from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.queries.common_sql import is_missing, build_union_all

_RAW_TABLES = {
    "application_record": schemas.APPLICATION,
    "credit_record": schemas.CREDIT,
}
_COLUMN_ROLES = {"row_id": "key", "id": "key", "status": "target"}


def _build_raw_column_profile_sql(
    aggregations: str, where_clause: str, get_columns: Callable[[StructType], list[str]]
) -> str:
    return "\nUNION ALL\n".join(
        build_union_all(
            f"SELECT '{table}' AS table_name, '@' AS column_name, {aggregations} FROM {table} {where_clause}",
            get_columns(schema),
        )
        for table, schema in _RAW_TABLES.items()
    )


def _build_column_description_sql(ordinal: int, name: str) -> str:
    data_type = schemas.EXTRACT[name].dataType.simpleString()
    role = _COLUMN_ROLES.get(name, "category" if data_type == "string" else "number")
    return f"""
        SELECT '@' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
               '{data_type}' AS data_type, '{role}' AS column_role,
               count(*) FILTER ({name} IS NULL) AS n_null,
               count({name}) FILTER ({is_missing(name)}) AS n_nan,
               count(*) FILTER (NOT {is_missing(name)}) AS n_present
        FROM @"""


TABLE_SHAPES = """
SELECT 'application_record' AS table_name, count(*) AS n_rows, 18 AS n_columns
FROM application_record
UNION ALL SELECT 'credit_record', count(*), 3 FROM credit_record
UNION ALL SELECT 'train_record', count(*), 21 FROM train_record
UNION ALL SELECT 'test_record', count(*), 21 FROM test_record
UNION ALL SELECT 'joined', count(*), 20 FROM application_record JOIN credit_record USING (id)
"""

EXTRACT_COLUMNS = "\nUNION ALL\n".join(
    build_union_all(
        _build_column_description_sql(ordinal, name), ["train_record", "test_record"]
    )
    for ordinal, name in enumerate(schemas.EXTRACT.names, start=1)
)

NUMERIC_SUMMARY = _build_raw_column_profile_sql(
    """count(*) AS n_values, avg(@::DOUBLE) AS mean_value, stddev_samp(@::DOUBLE) AS stddev_value,
       min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value""",
    "WHERE isfinite(@::DOUBLE)",
    schemas.numeric_columns,
)

TEXT_SUMMARY = _build_raw_column_profile_sql(
    """count(*) AS n_values, count(*) FILTER (@ = '') AS n_empty, min(@) AS min_value,
       max(@) AS max_value, max(length(@))::INT AS max_length""",
    "WHERE @ IS NOT NULL",
    schemas.text_columns,
)

NAME_COLUMN_VALUES = build_union_all(
    "SELECT '@' AS column_name, @ AS category, count(*) AS n_rows "
    "FROM application_record GROUP BY @",
    ["name_income_type", "name_education", "name_household", "name_housing"],
)
