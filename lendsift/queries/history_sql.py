"""DuckDB SQL equivalents of the credit history queries."""

from lendsift import schemas
from lendsift.queries.common_sql import (
    JOINED_COLUMNS,
    TEXT_ANSWER_COLUMNS,
    build_accepted_statuses_sql,
    build_category_codes_sql,
    expand_template,
    build_union_all,
)

_SPLIT_ORDER = expand_template(
    "@ NULLS FIRST", ["id", "months_balance", "status", *schemas.ANSWERS.names]
)
_ACCEPTANCE_BY_CATEGORY_TEMPLATE = """
    SELECT '@' AS column_name, @ AS category, count(*) AS n_rows, count(DISTINCT id) AS n_clients,
           count(*) FILTER (accepted) AS n_accepted, avg(accepted::INT) AS accepted_share
    FROM labelled GROUP BY @"""

STATUS_NUMBERS = r"""
SELECT *, try_cast(nullif(
    regexp_extract(status, '^[\x00-\x20\x7F]*([+-]?[0-9]+)[\x00-\x20\x7F]*$', 1), '') AS INT)
    AS status_number
FROM credit_record
"""

LABELLED_REPORTS = f"""
SELECT id, months_balance, status, code::INT AS status_code, (code < 2)::INT AS label
FROM credit_record JOIN {build_category_codes_sql("status", "credit_record")} ON category = status
"""

NUMBERED_REPORTS = """
SELECT row_number() OVER (
           ORDER BY id NULLS FIRST, months_balance NULLS FIRST, status NULLS FIRST) AS row_index, *
FROM credit_record
"""

JOIN_COVERAGE = """
WITH forms AS (SELECT id, count(*) AS n FROM application_record GROUP BY id),
reports AS (SELECT id, count(*) AS n FROM credit_record GROUP BY id),
per_id AS (
    SELECT id, coalesce(forms.n, 0) AS n_forms, coalesce(reports.n, 0) AS n_reports
    FROM forms FULL JOIN reports USING (id))
SELECT CASE WHEN id IS NULL THEN 'null_id'
            WHEN n_reports = 0 THEN 'application_only'
            WHEN n_forms = 0 THEN 'credit_only'
            WHEN n_forms = 1 THEN 'one_application'
            ELSE 'several_applications' END AS match_kind,
       count(id) AS n_ids, sum(n_forms)::BIGINT AS n_application_rows,
       sum(n_reports)::BIGINT AS n_credit_rows, sum(n_forms * n_reports)::BIGINT AS n_joined_rows,
       max(n_forms * n_reports) AS max_joined_rows
FROM per_id GROUP BY match_kind
"""

ACCEPTANCE_BY_CATEGORY = f"""
WITH pairs AS (FROM application_record JOIN credit_record USING (id) WHERE status IS NOT NULL),
labelled AS (SELECT *, status IN {build_accepted_statuses_sql("pairs")} AS accepted FROM pairs)
{build_union_all(_ACCEPTANCE_BY_CATEGORY_TEMPLATE, [name for name in TEXT_ANSWER_COLUMNS if name.startswith("name_")])}
"""

HISTORY_PER_APPLICANT = f"""
WITH labelled AS (
    SELECT *, status IN {build_accepted_statuses_sql("credit_record")} AS accepted
    FROM credit_record WHERE status IS NOT NULL)
SELECT id, count(status) AS n_reports, count(DISTINCT months_balance) AS n_months,
       count(*) FILTER (accepted) AS n_accepted, avg(accepted::INT) AS accepted_share
FROM (SELECT DISTINCT id FROM application_record WHERE id IS NOT NULL)
LEFT JOIN labelled USING (id)
GROUP BY id
"""

JOINED_ROWS = (
    f"SELECT {JOINED_COLUMNS} FROM application_record JOIN credit_record USING (id)"
)

ORDERED_SPLIT = f"""
WITH pairs AS (
    SELECT * REPLACE ({expand_template("nullif(@, '') AS @", [*TEXT_ANSWER_COLUMNS, "status"])}) FROM ({JOINED_ROWS}))
SELECT CASE WHEN row_number() OVER (ORDER BY {_SPLIT_ORDER}) <= round(0.8 * count(*) OVER ())
            THEN 'train' ELSE 'test' END AS side, *
FROM pairs
"""
