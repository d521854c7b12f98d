"""DuckDB SQL equivalents of the feature preparation queries."""

from lendsift import schemas
from lendsift.queries.common_sql import (
    NUMERIC_ANSWER_COLUMNS,
    TEXT_ANSWER_COLUMNS,
    build_accepted_statuses_sql,
    are_finite,
    build_encoding_ctes,
    build_category_codes_sql,
    expand_template,
    is_missing,
    build_train_code_lookup_sql,
    build_union_all,
    build_l1_normalized_vector_sql,
)

_TEXT_COLUMNS = [*TEXT_ANSWER_COLUMNS, "status"]
_NUMERIC_COLUMNS = [*NUMERIC_ANSWER_COLUMNS, "months_balance"]
_FEATURE_COLUMNS = _NUMERIC_COLUMNS + [f"{name}_facto" for name in TEXT_ANSWER_COLUMNS]
_TRAIN_TEST_UNION = """(
    SELECT 'train' AS side, * FROM train_record UNION ALL SELECT 'test', * FROM test_record)"""
_NON_MISSING_COUNT = " + ".join(
    f"(NOT {is_missing(name)})::INT" for name in schemas.JOINED.names
)
_IS_COMPLETE = f"{_NON_MISSING_COUNT} >= 16"
_ORDER_FEATURES = [
    "c_nationkey",
    "c_acctbal",
    "o_totalprice",
    "c_mktsegment_facto",
    "o_orderpriority_facto",
]

COMPLETE_ROWS = f"SELECT * FROM {_TRAIN_TEST_UNION} WHERE {_IS_COMPLETE}"

_MISSING_PER_ANSWER = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS n_rows,
               count(*) FILTER {is_missing(name)} AS n_missing FROM events_once"""
    for name in schemas.ANSWERS.names
)

SPARSE_COLUMNS = f"""
WITH events_once AS (SELECT DISTINCT ON (event_id) * FROM application_feed)
SELECT *, CASE WHEN n_rows = 0 THEN 0 ELSE n_missing / n_rows END AS missing_share,
       n_missing * 5 > n_rows * 2 AS dropped
FROM ({_MISSING_PER_ANSWER})
"""

TRAIN_DICTIONARY = build_union_all(
    f"SELECT '@' AS column_name, * FROM {build_category_codes_sql('@', 'train_record')}",
    _TEXT_COLUMNS,
)

FACTORISED_APPLICATIONS = f"""
WITH step_0 AS (FROM application_record), {build_encoding_ctes(TEXT_ANSWER_COLUMNS)}
SELECT * EXCLUDE ({expand_template("@", TEXT_ANSWER_COLUMNS)}) FROM coded
"""

_IS_UNSEEN_CATEGORY = (
    "(NOT EXISTS (SELECT 1 FROM train_record known WHERE known.@ = t.@))::INT"
)

ENCODED_TEST_ROWS = f"""
SELECT row_id, {expand_template(build_train_code_lookup_sql("@", "t") + " AS @_facto", _TEXT_COLUMNS)},
       {expand_template(_IS_UNSEEN_CATEGORY, _TEXT_COLUMNS, " + ")} AS n_unknown
FROM test_record t
"""

CODE_DRIFT = build_union_all(
    f"""
    SELECT '@' AS column_name, category, coalesce(a.n_rows, 0) AS n_train,
           coalesce(b.n_rows, 0) AS n_test, a.code AS train_code, b.code AS test_code,
           CASE WHEN b.code IS NULL THEN 'train_only' WHEN a.code IS NULL THEN 'test_only'
                WHEN a.code = b.code THEN 'same' ELSE 'moved' END AS verdict
    FROM {build_category_codes_sql("@", "train_record")} a
    FULL JOIN {build_category_codes_sql("@", "test_record")} b USING (category)""",
    _TEXT_COLUMNS,
)

LABEL_BALANCE = f"""
WITH labelled AS (
    SELECT side, (code < 2)::INT AS label
    FROM {_TRAIN_TEST_UNION} JOIN {build_category_codes_sql("status", "train_record")} ON category = status),
commoner AS (SELECT (avg(label) > 0.5)::INT FROM labelled WHERE side = 'train')
SELECT side, label, (label <> (FROM commoner))::INT AS label_index, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS label_share
FROM labelled GROUP BY side, label
"""

NUMERIC_FEATURES = f"""
SELECT row_id, id, [{expand_template("@::DOUBLE", _NUMERIC_COLUMNS)}] AS features
FROM train_record WHERE {expand_template("NOT isnan(@::DOUBLE)", _NUMERIC_COLUMNS, " AND ")}
"""

_ENCODED_EXTRACTS_CTE = f"""step_0 AS ({COMPLETE_ROWS}), {build_encoding_ctes(_TEXT_COLUMNS, "side = 'train'")}"""

PREPARED_FEATURES = f"""
WITH {_ENCODED_EXTRACTS_CTE}
SELECT side, row_id, (status_facto < 2)::INT AS label, {build_l1_normalized_vector_sql(_FEATURE_COLUMNS)} AS features
FROM coded WHERE {are_finite(_NUMERIC_COLUMNS)}
"""

_VALIDITY_CHECKS = {
    **{name: f"isfinite({name}::DOUBLE)" for name in _NUMERIC_COLUMNS},
    **{
        name: f"{name} IN (SELECT {name} FROM step_{index} WHERE side = 'train')"
        for index, name in enumerate(TEXT_ANSWER_COLUMNS)
    },
}
_FIRST_INVALID_COLUMN_CASES = " ".join(
    f"WHEN ({_VALIDITY_CHECKS[name]}) IS NOT TRUE THEN '{name}'"
    for name in schemas.JOINED.names
    if name in _VALIDITY_CHECKS
)

BLOCKED_PENDING_ROWS = f"""
WITH {_ENCODED_EXTRACTS_CTE}
SELECT row_id, CASE {_FIRST_INVALID_COLUMN_CASES} END AS blocked_by FROM pending_record
"""

_ROWS_DROPPED_BY_ENCODING = "\nUNION ALL\n".join(
    f"""SELECT side, CASE WHEN {name} IS NULL THEN 'null_text' ELSE 'unseen_text' END, '{name}'
        FROM step_{index} ANTI JOIN step_{index + 1} USING (side, row_id)"""
    for index, name in enumerate(_TEXT_COLUMNS)
)
_FIRST_NON_FINITE_CASES = expand_template(
    "WHEN isfinite(@::DOUBLE) IS NOT TRUE THEN '@'", _NUMERIC_COLUMNS, " "
)

ROW_LOSSES = f"""
WITH {_ENCODED_EXTRACTS_CTE},
outcomes(side, outcome, column_name) AS (
    {_ROWS_DROPPED_BY_ENCODING}
    UNION ALL
    SELECT side, 'incomplete', NULL FROM {_TRAIN_TEST_UNION} WHERE NOT ({_IS_COMPLETE})
    UNION ALL
    SELECT side, CASE WHEN culprit IS NULL THEN 'kept' ELSE 'bad_number' END, culprit
    FROM (SELECT side, CASE {_FIRST_NON_FINITE_CASES} END AS culprit FROM coded))
SELECT *, count(*) AS n_rows FROM outcomes GROUP BY ALL
"""

PREPARED_ORDERS = f"""
WITH step_0 AS (
    FROM orders JOIN customer ON c_custkey = o_custkey
    WHERE (c_nationkey IS NULL)::INT + coalesce(isnan(c_acctbal), true)::INT
        + coalesce(isnan(o_totalprice), true)::INT + (c_mktsegment IS NULL)::INT
        + (o_orderpriority IS NULL)::INT + (o_orderstatus IS NULL)::INT <= 1),
{build_encoding_ctes(["c_mktsegment", "o_orderpriority", "o_orderstatus"])}
SELECT o_orderkey, (o_orderstatus_facto < 2)::INT AS label,
       {build_l1_normalized_vector_sql(_ORDER_FEATURES)} AS features
FROM coded WHERE {are_finite(_ORDER_FEATURES)}
"""

SHARED_APPLICANTS = f"""
WITH test_rows AS (
    SELECT id, EXISTS (
        SELECT 1 FROM train_record a
        WHERE {expand_template("a.@ IS NOT DISTINCT FROM b.@", schemas.JOINED.names, " AND ")}) AS is_copy
    FROM test_record b)
SELECT id, n_train, count(*) AS n_test, count(*) FILTER (is_copy) AS n_test_copies
FROM test_rows JOIN (SELECT id, count(*) AS n_train FROM train_record GROUP BY id) USING (id)
GROUP BY id, n_train
"""

_SINGLE_COLUMN_PREDICTOR_TEMPLATE = """
    SELECT '@' AS column_name,
           (SELECT count(*) FROM (SELECT DISTINCT @ FROM train)) AS n_train_values,
           count(*) AS n_test, count(*) FILTER (label = coalesce(guess, 1)) AS n_correct
    FROM test LEFT JOIN (SELECT @ AS value, (avg(label) >= 0.5)::INT AS guess FROM train GROUP BY @)
      ON value IS NOT DISTINCT FROM @"""

LEAKING_COLUMNS = f"""
WITH labelled AS (
    SELECT *, (status IN {build_accepted_statuses_sql("train_record")})::INT AS label
    FROM {_TRAIN_TEST_UNION} WHERE status IS NOT NULL),
train AS (FROM labelled WHERE side = 'train'),
test AS (FROM labelled WHERE side = 'test')
SELECT *, n_correct / nullif(n_test, 0) AS accuracy,
       n_test > 0 AND n_correct * 100 >= n_test * 99 AS leaks
FROM ({build_union_all(_SINGLE_COLUMN_PREDICTOR_TEMPLATE, schemas.JOINED.names)})
"""
