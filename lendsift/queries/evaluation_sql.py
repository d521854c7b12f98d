"""DuckDB SQL equivalents of the evaluation queries."""

from lendsift.queries.common_sql import IS_EVALUABLE

_EVALUABLE_CTE = f"""judged AS (
    SELECT * REPLACE (prediction::INT AS prediction), prediction = label AS is_right
    FROM prediction_log WHERE {IS_EVALUABLE})"""
_CLASSES_CTE = f"""{_EVALUABLE_CTE},
classes AS (
    SELECT run_id, label AS class_label FROM judged UNION SELECT run_id, prediction FROM judged)"""

PREDICTION_PREVIEW = """
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id ORDER BY prediction NULLS LAST, log_id))::INT
           AS place,
       log_id, id, label, prediction
FROM prediction_log QUALIFY place <= 5
"""

CONFUSION_MATRIX = f"""
WITH {_CLASSES_CTE}
SELECT a.run_id, a.class_label AS actual, p.class_label AS predicted, count(log_id) AS n_rows
FROM classes a JOIN classes p USING (run_id)
LEFT JOIN judged j ON j.run_id = a.run_id AND label = a.class_label AND prediction = p.class_label
GROUP BY ALL
"""

CLASS_METRICS = f"""
WITH {_CLASSES_CTE}
SELECT run_id, class_label, count(*) FILTER (label = class_label) AS n_actual,
       count(*) FILTER (prediction = class_label) AS n_predicted,
       count(*) FILTER (is_right AND label = class_label) AS n_correct,
       coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(n_actual, 0), 0) AS class_recall,
       2 * n_correct / (n_actual + n_predicted) AS class_f1
FROM classes JOIN judged USING (run_id) GROUP BY run_id, class_label
"""

RUN_METRICS = f"""
WITH per_class AS ({CLASS_METRICS})
SELECT run_id, selector, classifier, coalesce(sum(n_actual), 0)::BIGINT AS n_judged,
       sum(n_correct) / sum(n_actual) AS accuracy, 1 - accuracy AS test_error,
       sum(class_f1 * n_actual) / sum(n_actual) AS weighted_f1,
       max(n_actual) / sum(n_actual) AS baseline_accuracy
FROM model_runs LEFT JOIN per_class USING (run_id) GROUP BY run_id, selector, classifier
"""

BEST_RUNS = f"""
WITH {_EVALUABLE_CTE},
ranked AS (
    SELECT experiment_id, run_id, selector, classifier,
           count(*) FILTER (is_right) / count(*) AS accuracy,
           row_number() OVER (PARTITION BY experiment_id ORDER BY accuracy DESC, run_id) AS place
    FROM model_runs JOIN judged USING (run_id)
    GROUP BY experiment_id, run_id, selector, classifier)
SELECT experiment_id, best.run_id, best.selector, best.classifier, best.accuracy,
       count(*) AS n_runs, count(*) FILTER (other.accuracy = best.accuracy) AS n_tied,
       max(other.accuracy) FILTER (other.place > 1) AS runner_up_accuracy
FROM ranked best JOIN ranked other USING (experiment_id)
WHERE best.place = 1 GROUP BY ALL
"""

ACCURACY_BY_INCOME_TYPE = f"""
WITH {_EVALUABLE_CTE},
income AS (SELECT id, min(name_income_type) AS name_income_type FROM application_record GROUP BY id)
SELECT run_id, name_income_type, count(*) AS n_judged, count(*) FILTER (is_right) AS n_correct,
       count(*) FILTER (prediction = 1) AS n_accepted, avg(is_right::INT) AS accuracy
FROM judged LEFT JOIN income USING (id) GROUP BY run_id, name_income_type
"""

RUN_AGREEMENT = f"""
WITH {_EVALUABLE_CTE},
decisions AS (
    FROM judged JOIN model_runs USING (run_id)
    QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY scored_at DESC, log_id DESC) = 1)
SELECT experiment_id, a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_both,
       count(*) FILTER (a.prediction = b.prediction) AS n_agree,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a_right,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b_right
FROM decisions a JOIN decisions b USING (experiment_id, id)
WHERE a.run_id < b.run_id GROUP BY ALL
"""

# Parquet statistics exclude NaN, so DuckDB may treat the range check as always true and skip it.
_SCORED_CTE = """scored AS (
    FROM prediction_log WHERE label IN (0, 1) AND isfinite(score) AND score BETWEEN 0 AND 1)"""

RANKING_QUALITY = f"""
WITH {_SCORED_CTE},
ranked AS (
    SELECT run_id, label, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           sum(label) OVER rising / nullif(sum(label) OVER whole_run, 0)
               - sum(1 - label) OVER rising / nullif(sum(1 - label) OVER whole_run, 0) AS gap
    FROM scored
    WINDOW whole_run AS (PARTITION BY run_id), rising AS (PARTITION BY run_id ORDER BY score))
SELECT run_id, count(*) AS n_scored,
       (sum(label * mean_rank) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0) AS roc_auc,
       max(abs(gap)) AS ks_distance, 2 * roc_auc - 1 AS gini
FROM ranked GROUP BY run_id
"""

CUTOFF_TABLE = f"""
WITH {_SCORED_CTE},
tried AS (SELECT run_id, label, score, unnest(range(1, 20)) / 20 AS cutoff FROM scored)
SELECT run_id, cutoff, count(*) AS n_scored, count(*) FILTER (score > cutoff) AS n_accepted,
       count(*) FILTER (score > cutoff AND label = 0) AS n_false_accepts,
       count(*) FILTER (score <= cutoff AND label = 1) AS n_false_rejects,
       avg(1 - label) FILTER (score > cutoff) AS bad_rate,
       avg(((score > cutoff)::INT = label)::INT) AS accuracy
FROM tried GROUP BY run_id, cutoff
"""
