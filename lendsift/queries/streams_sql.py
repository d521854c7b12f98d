"""DuckDB batch queries matching the streaming jobs' output once all input is processed."""

from lendsift import schemas
from lendsift.queries.common_sql import (
    IS_EVALUABLE,
    NUMERIC_ANSWER_COLUMNS,
    TEXT_ANSWER_COLUMNS,
    build_accepted_statuses_sql,
    are_finite,
    expand_template,
    build_train_code_lookup_sql,
    build_union_all,
    build_l1_normalized_vector_sql,
)
from lendsift.queries.ingestion_sql import build_validated_lines_sql

_DEDUPLICATED_EVENTS_CTE = (
    "events_once AS (SELECT DISTINCT ON (event_id) * FROM application_feed)"
)
_FEATURE_COLUMNS = NUMERIC_ANSWER_COLUMNS + [
    f"{name}_facto" for name in TEXT_ANSWER_COLUMNS
]
_UNSEEN_PER_DAY_TEMPLATE = """
    SELECT coalesce(submitted_at, received_at)::DATE AS event_day, '@' AS column_name,
           count(*) AS n_events, count(*) FILTER (@ IS NULL) AS n_null,
           count(@) FILTER (known IS NULL) AS n_unseen
    FROM events_once LEFT JOIN (SELECT DISTINCT @ AS known FROM train_record) ON known = @
    GROUP BY event_day"""

LINES_PER_FILE = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'skipped') AS n_skipped,
       count(*) FILTER (verdict NOT IN ('skipped', 'accepted')) AS n_rejected,
       count(*) FILTER (verdict = 'accepted') AS n_loaded
FROM {build_validated_lines_sql("credit_csv", schemas.CREDIT)} GROUP BY file_name
"""

LABEL_BALANCE_PER_CHANNEL = f"""
SELECT code_channel, label, count(*) AS n_rows
FROM (
    SELECT code_channel, (status IN {build_accepted_statuses_sql("train_record")})::INT AS label
    FROM credit_record JOIN application_record USING (id) WHERE status IS NOT NULL)
GROUP BY code_channel, label
"""

APPLICATION_VECTORS = f"""
WITH {_DEDUPLICATED_EVENTS_CTE},
coded AS (
    SELECT *, {expand_template(build_train_code_lookup_sql("@", "e") + " AS @_facto", TEXT_ANSWER_COLUMNS)} FROM events_once e)
SELECT event_id, id, {build_l1_normalized_vector_sql(_FEATURE_COLUMNS)} AS features
FROM coded WHERE {are_finite(NUMERIC_ANSWER_COLUMNS)}
"""

UNSEEN_CATEGORIES_PER_DAY = f"WITH {_DEDUPLICATED_EVENTS_CTE} {build_union_all(_UNSEEN_PER_DAY_TEMPLATE, TEXT_ANSWER_COLUMNS)}"

DAILY_ACCURACY = f"""
SELECT run_id, scored_at::DATE AS scored_day, count(*) AS n_rows,
       count(*) FILTER ({IS_EVALUABLE}) AS n_judged,
       count(*) FILTER ({IS_EVALUABLE} AND prediction = label) AS n_correct,
       count(*) FILTER (label = 0 AND prediction = 1) AS n_false_accepts,
       count(*) FILTER (label = 1 AND prediction = 0) AS n_false_rejects,
       n_correct / nullif(n_judged, 0) AS accuracy
FROM prediction_log GROUP BY run_id, scored_day
"""
