"""Queries that train, inspect and compare classifiers on the credit bureau feature vectors."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lendsift.hyperparameters import ALL_NUMERIC
from lendsift.operators import trees
from lendsift.plans import vector_models
from lendsift.reporting import create_local_dataframe
from lendsift.schemas import APPLICANT_ID, BUREAU_VECTOR_SIZE, ROW_ID
from lendsift.sources.tables import read_table


def gbt_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a gradient-boosted trees (GBT) classifier and score the test set."""
    return _score_test_set(spark, data_dir, "gbt")


def random_forest_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score the test set."""
    return _score_test_set(spark, data_dir, "rf")


def mlp_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multilayer perceptron and score the test set."""
    return _score_test_set(spark, data_dir, "mlp")


def gbt_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loss and errors per boosting iteration, to help tune the number of trees."""
    examples = _read_labelled_examples(spark, data_dir)
    [gbt_model] = vector_models.train_classifiers(examples, BUREAU_VECTOR_SIZE, ["gbt"])
    return trees.learning_curve(gbt_model, examples)


def gbt_tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree nodes of a GBT model, so its predictions can be reproduced manually."""
    [gbt_model] = vector_models.train_classifiers(
        _read_labelled_examples(spark, data_dir),
        BUREAU_VECTOR_SIZE,
        ["gbt"],
        ALL_NUMERIC,
    )
    return create_local_dataframe(
        spark,
        map(asdict, trees.boosted_tree_nodes(spark, gbt_model)),
        "tree_no int, node_no int, feature_index int, threshold double, leaf_value double, "
        "n_train bigint",
    )


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the GBT and random forest models."""
    models = vector_models.train_classifiers(
        _read_labelled_examples(spark, data_dir),
        BUREAU_VECTOR_SIZE,
        ["gbt", "rf"],
        ALL_NUMERIC,
    )
    importance_rows = []
    for model in models:
        metadata = model.describe()
        for index, importance in enumerate(trees.feature_importances(model)):
            importance_rows.append(
                {**metadata, "feature_index": index, "importance": importance}
            )
    ddl = "classifier string, feature_index int, n_trees int, n_train bigint, importance double"
    return create_local_dataframe(spark, importance_rows, ddl)


def pca_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute explained variance and GBT test accuracy for several PCA component counts."""
    return create_local_dataframe(
        spark,
        vector_models.sweep_component_counts(
            _read_labelled_examples(spark, data_dir), BUREAU_VECTOR_SIZE
        ),
        "n_components int, explained_share double, n_test bigint, n_correct bigint, "
        "accuracy double",
    )


def cross_validate_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the accuracy of the three classifiers on five folds grouped by applicant."""
    return create_local_dataframe(
        spark,
        vector_models.cross_validate(
            _read_labelled_examples(spark, data_dir), BUREAU_VECTOR_SIZE, APPLICANT_ID
        ),
        "classifier string, fold int, n_train bigint, n_test bigint, n_test_accepted bigint, "
        "n_correct bigint, accuracy double",
    )


def _read_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    features_df = read_table(spark, data_dir, "feature_rows")
    return vector_models.filter_labelled_examples(features_df, BUREAU_VECTOR_SIZE)


def _score_test_set(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    result = vector_models.train_and_evaluate(
        _read_labelled_examples(spark, data_dir), BUREAU_VECTOR_SIZE, kind
    )
    return result.predictions.select(ROW_ID, "label", "score", "prediction")
