"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable, Sequence

from lendsift import schemas

APPLICATION_COLUMNS = ", ".join(schemas.APPLICATION.names)
JOINED_COLUMNS = ", ".join(schemas.JOINED.names)
TEXT_ANSWER_COLUMNS = schemas.text_columns(schemas.ANSWERS)
NUMERIC_ANSWER_COLUMNS = schemas.numeric_columns(schemas.ANSWERS)

IS_EVALUABLE = "label IN (0, 1, 2) AND prediction IN (0, 1, 2)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def build_union_all(template: str, names: Iterable[str]) -> str:
    return expand_template(template, names, "\nUNION ALL\n")


def build_category_codes_sql(column: str, relation: str) -> str:
    """Build a subquery returning ``category``, ``n_rows`` and ``code`` for one string column."""
    return f"""(
        SELECT {column} AS category, count(*) AS n_rows,
               row_number() OVER (ORDER BY count(*) DESC, {column}) - 1 AS code
        FROM {relation} WHERE {column} IS NOT NULL GROUP BY {column})"""


def build_accepted_statuses_sql(relation: str) -> str:
    """Build a subquery returning the two most frequent statuses."""
    return f"(SELECT category FROM {build_category_codes_sql('status', relation)} WHERE code < 2)"


def build_train_code_lookup_sql(column: str, table_alias: str) -> str:
    """Build a lookup of a column's training-set code, defaulting to the next unused code."""
    return f"""coalesce(
        (SELECT code FROM {build_category_codes_sql(column, "train_record")} WHERE category = {table_alias}.{column}),
        (SELECT count(DISTINCT {column}) FROM train_record))::DOUBLE"""


def build_encoding_ctes(columns: Sequence[str], fit_predicate: str = "true") -> str:
    """Build encoding CTEs from ``step_0`` to ``coded``; each drops the rows it cannot encode."""
    ctes = [f"""step_{index + 1} AS MATERIALIZED (
            SELECT step_{index}.*, codes.code::DOUBLE AS {column}_facto
            FROM step_{index}
            JOIN {build_category_codes_sql(column, f"(FROM step_{index} WHERE {fit_predicate})")} codes
              ON codes.category = {column})""" for index, column in enumerate(columns)]
    return ",\n".join([*ctes, f"coded AS (FROM step_{len(columns)})"])


def build_l1_normalized_vector_sql(columns: Sequence[str]) -> str:
    """Build an L1-normalized list expression from the columns; zero vectors stay unchanged."""
    norm = expand_template("abs(@::DOUBLE)", columns, " + ")
    elements = expand_template("@::DOUBLE", columns)
    scaled = f"CASE WHEN {norm} = 0 THEN x ELSE x / ({norm}) END"
    return f"list_transform([{elements}], lambda x: {scaled})"


def are_finite(columns: Sequence[str]) -> str:
    return expand_template("isfinite(@::DOUBLE)", columns, " AND ")


def is_missing(column: str) -> str:
    """Build a predicate that checks whether an extract column is null or NaN."""
    is_double = schemas.EXTRACT[column].dataType.simpleString() == "double"
    return (
        f"({column} IS NULL OR isnan({column}))" if is_double else f"({column} IS NULL)"
    )
