"""Validation, statistics and dimensionality reduction for credit bureau feature vectors."""

from itertools import accumulate, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.operators import ordering
from lendsift.operators.reduction import PrincipalAxes, Selection, component_columns
from lendsift.operators.splitting import is_train
from lendsift.operators.statistics import Scatter
from lendsift.operators.vectors import (
    FEATURES,
    CategoryIndex,
    normalize_features,
    filter_valid_vectors,
)
from lendsift.plans.cleaning import run_vector_validation
from lendsift.reporting import log_report, create_local_dataframe
from lendsift.schemas import BUREAU_VECTOR_SIZE, EMBEDDING_SIZE, ROW_ID
from lendsift.sources.tables import read_table, table_path
from lendsift.sources.workspace import resolve_output_path

# Loadings and explained variance ratios below this are rounding noise and are reported as 0.
EPSILON = 1e-9


def validate_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined vectors, and return the latter with their failure reasons."""
    source_path = table_path(data_dir, "feature_rows")
    _, quarantine_df = run_vector_validation(
        spark, source_path, resolve_output_path(spark, "vectors", output)
    )
    return quarantine_df.select(ROW_ID, "side", "reason", "vector_size", "bad_index")


def normalize_l1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each finite vector, regardless of size, to unit L1 norm."""
    normalized_df = normalize_features(read_table(spark, data_dir, "feature_rows"), p=1)
    return normalized_df.select(
        ROW_ID, "label", F.col("norm").alias("l1_norm"), FEATURES
    )


def slice_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each valid vector to keep only its second element."""
    sliced_features = Selection.of(BUREAU_VECTOR_SIZE).reduced().alias(FEATURES)
    return _read_valid_vectors(spark, data_dir).select(
        ROW_ID, "side", "label", sliced_features
    )


def index_vector_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the categorical features of each valid vector as category indices."""
    valid_df = _read_valid_vectors(spark, data_dir)
    category_index = CategoryIndex.fit(valid_df.filter(is_train()), BUREAU_VECTOR_SIZE)
    log_report("categorical positions", values_in_number_order=category_index.values)
    return category_index.apply(valid_df).select(ROW_ID, "side", FEATURES, "n_unseen")


def zip_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip valid vectors with non-null labels by position to show how they become misaligned."""
    df = read_table(spark, data_dir, "feature_rows")
    vector_id_col = "vector_row_id"
    label_id_col = "label_row_id"
    vectors_df = filter_valid_vectors(df, BUREAU_VECTOR_SIZE).select(
        F.col(ROW_ID).alias(vector_id_col), FEATURES
    )
    labels_df = df.filter(F.isnotnull("label")).select(
        F.col(ROW_ID).alias(label_id_col), "label"
    )
    zipped_df = ordering.zip_by_position(
        vectors_df, [vector_id_col], labels_df, [label_id_col]
    )
    return zipped_df.withColumn("aligned", F.col(vector_id_col) == F.col(label_id_col))


def anova_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's ANOVA F-value against the training labels, and its rank."""
    scatter = Scatter.by_label(
        _read_valid_vectors(spark, data_dir).filter(is_train()), BUREAU_VECTOR_SIZE
    )
    scores = (
        {
            "feature_index": index,
            "n_rows": scatter.n_rows,
            "n_labels": scatter.n_labels,
            "f_value": scatter.f_value(index),
            "f_rank": rank,
        }
        for rank, index in enumerate(scatter.ranked_features(), start=1)
    )
    ddl = "feature_index int, n_rows bigint, n_labels int, f_value double, f_rank int"
    return create_local_dataframe(spark, scores, ddl)


def select_top_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each valid vector to the feature with the highest F-value on the training set."""
    valid_df = _read_valid_vectors(spark, data_dir)
    selection = Selection.best(
        Scatter.by_label(valid_df.filter(is_train()), BUREAU_VECTOR_SIZE)
    )
    selected_index = F.lit(selection.positions[0]).alias("selected_index")
    return valid_df.select(
        ROW_ID, "side", "label", selected_index, selection.reduced().alias(FEATURES)
    )


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upper triangle of the training features' covariance and correlation matrices."""
    scatter = _compute_train_scatter(_read_valid_vectors(spark, data_dir))
    cells = (
        {
            "index_a": a,
            "index_b": b,
            "n_rows": scatter.n_rows,
            "covariance": scatter.covariance(a, b),
            "correlation": scatter.correlation(a, b),
        }
        for a, b in combinations_with_replacement(range(BUREAU_VECTOR_SIZE), 2)
    )
    ddl = (
        "index_a int, index_b int, n_rows bigint, covariance double, correlation double"
    )
    return create_local_dataframe(spark, cells, ddl)


def pca_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature loadings of the training set's top three principal components."""
    pca = PrincipalAxes.of(_compute_train_scatter(_read_valid_vectors(spark, data_dir)))
    loadings = (
        {
            "component": component,
            "feature_index": index,
            "loading": loading if abs(loading) >= EPSILON else 0.0,
            "eigenvalue": eigenvalue,
            "explained_share": pca.share_of(eigenvalue),
        }
        for component, (axis, eigenvalue) in enumerate(
            zip(pca.axes, pca.eigenvalues), 1
        )
        for index, loading in enumerate(axis)
    )
    return create_local_dataframe(
        spark,
        loadings,
        "component int, feature_index int, loading double, eigenvalue double, "
        "explained_share double",
    )


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each valid vector onto three principal components fitted on the training set."""
    valid_df = _read_valid_vectors(spark, data_dir)
    pca = PrincipalAxes.of(_compute_train_scatter(valid_df))
    return valid_df.select(ROW_ID, "side", "label", *component_columns(pca.reduced()))


def pca_variance_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-component and cumulative explained variance of a PCA on the embeddings."""
    embeddings_df = read_table(spark, data_dir, "embeddings").select(
        F.col("embedding").cast("array<double>").alias(FEATURES)
    )
    scatter = Scatter.of(
        filter_valid_vectors(embeddings_df, EMBEDDING_SIZE), EMBEDDING_SIZE
    )
    pca = PrincipalAxes.of(scatter, n_components=EMBEDDING_SIZE)
    noise_threshold = EPSILON * pca.total_variance
    eigenvalues = [
        value if value >= noise_threshold else 0.0 for value in pca.eigenvalues
    ]
    spectrum = [
        {
            "component": component,
            "eigenvalue": value,
            "explained_share": pca.share_of(value),
            "cumulative_share": pca.share_of(cumulative_variance),
        }
        for component, (value, cumulative_variance) in enumerate(
            zip(eigenvalues, accumulate(eigenvalues)), 1
        )
    ]
    ddl = "component int, eigenvalue double, explained_share double, cumulative_share double"
    return create_local_dataframe(spark, spectrum if pca.total_variance else [], ddl)


def _read_valid_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_table(spark, data_dir, "feature_rows"), BUREAU_VECTOR_SIZE
    )


def _compute_train_scatter(df: DataFrame) -> Scatter:
    return Scatter.of(df.filter(is_train()), BUREAU_VECTOR_SIZE)
