"""DuckDB SQL equivalents of the vector queries, except those that need eigenvectors."""

_ALL_FINITE = "len(list_filter(features, lambda x: isfinite(x))) = len(features)"
_VALID_VECTORS_CTE = (
    f"usable AS (FROM feature_rows WHERE len(features) = 12 AND {_ALL_FINITE})"
)
_VECTOR_ENTRIES_CTE = f"""{_VALID_VECTORS_CTE},
entries AS (
    SELECT row_id, side, label, unnest(range(12))::INT AS feature_index, unnest(features) AS x
    FROM usable)"""

INVALID_VECTORS = f"""
WITH {_VALID_VECTORS_CTE},
failing AS (
    SELECT row_id, side, len(features)::INT AS vector_size,
           list_position(list_transform(features, lambda x: x IS NULL), true) - 1 AS first_null,
           list_position(list_transform(features, lambda x: isfinite(x)), false) - 1 AS first_bad
    FROM feature_rows ANTI JOIN usable USING (row_id))
SELECT row_id, side,
       CASE WHEN vector_size IS NULL THEN 'null_vector' WHEN vector_size <> 12 THEN 'wrong_size'
            WHEN first_null IS NOT NULL THEN 'null_entry' ELSE 'non_finite' END AS reason,
       vector_size,
       CASE WHEN vector_size = 12 THEN coalesce(first_null, first_bad)::INT END AS bad_index
FROM failing
"""

L1_NORMALIZED_VECTORS = f"""
SELECT row_id, label, l1_norm,
       list_transform(features, lambda x: CASE WHEN l1_norm = 0 THEN x ELSE x / l1_norm END)
           AS features
FROM (
    SELECT *, coalesce(list_sum(list_transform(features, lambda x: abs(x))), 0) AS l1_norm
    FROM feature_rows WHERE {_ALL_FINITE})
"""

SLICED_VECTORS = f"WITH {_VALID_VECTORS_CTE} SELECT row_id, side, label, [features[2]] AS features FROM usable"

INDEXED_VECTORS = f"""
WITH {_VECTOR_ENTRIES_CTE},
train_values AS (SELECT DISTINCT feature_index, x FROM entries WHERE side = 'train'),
sizes AS (SELECT feature_index, count(*) AS n_values FROM train_values GROUP BY feature_index),
numbers AS (
    SELECT *, row_number() OVER (PARTITION BY feature_index ORDER BY x <> 0, x) - 1 AS number
    FROM train_values),
looked_up AS (
    SELECT * REPLACE (coalesce(n_values, 0) AS n_values)
    FROM entries LEFT JOIN sizes USING (feature_index) LEFT JOIN numbers USING (feature_index, x))
SELECT row_id, side,
       list(CASE WHEN n_values <= 2 THEN coalesce(number, n_values) ELSE x END
            ORDER BY feature_index) AS features,
       (count(*) FILTER (n_values <= 2 AND number IS NULL))::INT AS n_unseen
FROM looked_up GROUP BY row_id, side
"""

ZIPPED_LISTS = f"""
WITH {_VALID_VECTORS_CTE},
vectors AS (
    SELECT row_number() OVER (ORDER BY row_id) AS row_index, row_id AS vector_row_id, features
    FROM usable),
known_labels AS (
    SELECT row_number() OVER (ORDER BY row_id) AS row_index, row_id AS label_row_id, label
    FROM feature_rows WHERE label IS NOT NULL)
SELECT *, vector_row_id = label_row_id AS aligned FROM vectors JOIN known_labels USING (row_index)
"""

ANOVA_SCORES = f"""
WITH {_VECTOR_ENTRIES_CTE},
centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature_index) AS mean,
           avg(x) OVER same_label AS label_mean,
           min(x) OVER same_label < max(x) OVER same_label AS varies_within
    FROM entries WHERE side = 'train' AND label IS NOT NULL
    WINDOW same_label AS (PARTITION BY feature_index, label)),
scores AS (
    SELECT feature_index, count(x) AS n_rows, count(DISTINCT label)::INT AS n_labels,
           CASE WHEN n_labels < 2 OR min(x) = max(x) THEN NULL
                WHEN NOT bool_or(varies_within) THEN 'inf'::DOUBLE
                ELSE (sum((label_mean - mean) ^ 2) / (n_labels - 1))
                     / (sum((x - label_mean) ^ 2) / (n_rows - n_labels)) END AS f_value
    FROM (SELECT range::INT AS feature_index FROM range(12)) LEFT JOIN centred USING (feature_index)
    GROUP BY feature_index)
SELECT *, (row_number() OVER (ORDER BY f_value DESC NULLS LAST, feature_index))::INT AS f_rank
FROM scores
"""

TOP_FEATURE = f"""
WITH {_VALID_VECTORS_CTE}, best AS (SELECT feature_index FROM ({ANOVA_SCORES}) WHERE f_rank = 1)
SELECT row_id, side, label, (FROM best) AS selected_index, [features[(FROM best) + 1]] AS features
FROM usable
"""

COVARIANCE_MATRIX = f"""
WITH {_VALID_VECTORS_CTE},
cells AS (SELECT range::INT AS index_a, unnest(range(range, 12))::INT AS index_b FROM range(12)),
cell_values AS (
    SELECT index_a, index_b, features[index_a + 1] AS a, features[index_b + 1] AS b
    FROM cells LEFT JOIN usable ON side = 'train'),
moments AS (
    SELECT index_a, index_b, count(a) AS n_rows, covar_samp(a, b) AS covariance,
           corr(a, b) AS correlation, min(a) = max(a) OR min(b) = max(b) AS has_constant
    FROM cell_values GROUP BY index_a, index_b)
SELECT index_a, index_b, n_rows,
       CASE WHEN has_constant AND n_rows > 1 THEN 0 ELSE covariance END AS covariance,
       CASE WHEN NOT has_constant THEN correlation END AS correlation
FROM moments
"""
