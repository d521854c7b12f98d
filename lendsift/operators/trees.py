"""Tree model inspection: split rules, feature importances and learning curves."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS
from lendsift.operators.classifiers import Classifier
from lendsift.operators.splitting import is_train
from lendsift.operators.training_rows import INPUT_VECTOR
from lendsift.operators.vectors import FEATURES, to_ml_vector
from lendsift.sources.workspace import new_scratch_location


@dataclass(frozen=True)
class TreeNode:
    """A split node or a leaf. The root is node 1, and node n has children 2n and 2n + 1.

    A split sends a row to the left child if its feature is at most the threshold. Leaf values
    include the tree's weight, so a row is accepted if the sum of its leaf values is positive.
    """

    tree_no: int
    node_no: int
    n_train: int
    feature_index: int | None = None
    threshold: float | None = None
    leaf_value: float | None = None


def boosted_tree_nodes(spark: SparkSession, classifier: Classifier) -> list[TreeNode]:
    """Return all nodes of a gradient-boosted model trained with ``ALL_NUMERIC``.

    PySpark exposes nodes only through the saved model data, which has one row per node.
    """
    if classifier.model is None:
        return []
    if classifier.kind != "gbt" or len(classifier.pipeline.stages) > 1:
        raise ValueError(
            "only boosted trees over all-numeric features can be stated as thresholds"
        )
    model_dir = new_scratch_location(spark, "boosted_trees")
    classifier.model.save(model_dir.path)
    nodes = {
        (tree, node.id): node
        for tree, node in (model_dir / "data").read_table().collect()
    }
    return [
        node
        for tree, weight in enumerate(classifier.model.treeWeights)
        for node in _walk(nodes, tree, weight)
    ]


def feature_importances(classifier: Classifier) -> list[float]:
    """Return each feature's fraction of the model's total impurity reduction."""
    if classifier.model is None:
        return [0.0] * classifier.n_features
    return classifier.model.featureImportances.toArray().tolist()


def learning_curve(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Compute training loss and error per ``side`` after each boosting iteration, in one pass."""
    if classifier.kind != "gbt":
        raise ValueError(
            f"a learning curve needs boosted trees, not {classifier.kind!r}"
        )
    # The predicted probability of label 1 is 1 / (1 + exp(-2 * margin)).
    loss = F.log1p(F.exp(F.col("margin") * (2 - 4 * F.col("label"))))
    is_misclassified = ((F.col("margin") > 0) != (F.col("label") == 1)).cast("int")
    return (
        _add_cumulative_margins(classifier, df)
        .select(
            "side", "label", F.posexplode_outer("margins").alias("last_tree", "margin")
        )
        .groupBy((F.col("last_tree") + 1).alias("n_trees"))
        .agg(
            F.count_if(is_train()).alias("n_train"),
            F.count_if(~is_train()).alias("n_test"),
            F.avg(F.when(is_train(), loss)).alias("train_loss"),
            F.avg(F.when(is_train(), is_misclassified)).alias("train_error"),
            F.avg(F.when(~is_train(), is_misclassified)).alias("test_error"),
        )
    )


def _add_cumulative_margins(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add ``margins``: the cumulative weighted sum of tree predictions, one element per tree."""
    if classifier.model is None:
        return df.withColumn(
            "margins", F.lit([0.0] * DEFAULT_HYPERPARAMETERS.n_boosted_trees)
        )
    *indexers, model = classifier.pipeline.stages
    df = df.select(
        "*", to_ml_vector(F.col(FEATURES), classifier.n_features, INPUT_VECTOR)
    )
    for indexer in indexers:
        df = indexer.transform(df)
    weighted_predictions = []
    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        tree.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(f"tree_{i}")
        df = tree.transform(df)
        weighted_predictions.append(F.col(f"tree_{i}") * weight)
    return df.withColumn("margins", F.array(*accumulate(weighted_predictions)))


def _walk(
    nodes: Mapping[tuple[int, int], Row],
    tree: int,
    weight: float,
    node_id: int = 0,
    node_no: int = 1,
) -> Iterator[TreeNode]:
    node = nodes[tree, node_id]
    # The first impurity statistic is the number of training rows that reached the node.
    n_train = round(node.impurityStats[0])
    if node.leftChild < 0:
        yield TreeNode(tree + 1, node_no, n_train, leaf_value=node.prediction * weight)
        return
    threshold = node.split.leftCategoriesOrThreshold[0]
    yield TreeNode(tree + 1, node_no, n_train, node.split.featureIndex, threshold)
    yield from _walk(nodes, tree, weight, node.leftChild, 2 * node_no)
    yield from _walk(nodes, tree, weight, node.rightChild, 2 * node_no + 1)
