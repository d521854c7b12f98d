"""Classification metrics. Predictions are first aggregated into confusion matrix counts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Legacy neural networks had a third output class beyond the two labels and sometimes predicted it.
LOGGED_CLASSES = (0, 1, 2)


def is_evaluable(classes: Sequence[int] = LOGGED_CLASSES) -> Column:
    """Return a predicate matching rows whose label and prediction are both in ``classes``."""
    return F.col("label").isin(*classes) & F.col("prediction").isin(*classes)


def is_correct() -> Column:
    return F.col("prediction") == F.col("label")


def confusion_counts(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count evaluable predictions as ``n_rows`` per group, ``actual`` and ``predicted`` class."""
    classes = [
        F.col("label").alias("actual"),
        F.col("prediction").cast("int").alias("predicted"),
    ]
    return (
        predictions.filter(is_evaluable())
        .groupBy(*group_cols, *classes)
        .agg(F.count("*").alias("n_rows"))
    )


def densify_confusion_matrix(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Zero-fill the missing confusion matrix cells for the classes observed in each group."""
    cells = F.map_from_entries(
        F.collect_list(F.struct(F.struct("actual", "predicted"), "n_rows"))
    )
    classes = F.array_union(F.collect_set("actual"), F.collect_set("predicted"))
    n_rows = F.coalesce(
        F.try_element_at("cells", F.struct("actual", "predicted")), F.lit(0)
    )
    return (
        counts.groupBy(*group_cols)
        .agg(cells.alias("cells"), classes.alias("classes"))
        .withColumn("actual", F.explode("classes"))
        .withColumn("predicted", F.explode("classes"))
        .select(*group_cols, "actual", "predicted", n_rows.alias("n_rows"))
    )


def class_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per group and class; division by zero gives 0."""
    classes = F.explode(F.array_distinct(F.array("actual", "predicted"))).alias(
        "class_label"
    )
    totals = (
        counts.select("*", classes)
        .groupBy(*group_cols, "class_label")
        .agg(
            F.expr("sum(if(actual = class_label, n_rows, 0)) AS n_actual"),
            F.expr("sum(if(predicted = class_label, n_rows, 0)) AS n_predicted"),
            F.expr("sum(if(actual = predicted, n_rows, 0)) AS n_correct"),
        )
    )
    return totals.selectExpr(
        "*",
        "coalesce(try_divide(n_correct, n_predicted), 0) AS class_precision",
        "coalesce(try_divide(n_correct, n_actual), 0) AS class_recall",
        "2 * n_correct / (n_actual + n_predicted) AS class_f1",
    )


def overall_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute accuracy, error rate, weighted F1 and majority-class baseline accuracy per group."""
    return (
        class_metrics(counts, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(n_actual) AS n_judged"),
            F.expr("sum(n_correct) / sum(n_actual) AS accuracy"),
            F.expr("sum(n_actual - n_correct) / sum(n_actual) AS test_error"),
            F.expr("sum(class_f1 * n_actual) / sum(n_actual) AS weighted_f1"),
            F.expr("max(n_actual) / sum(n_actual) AS baseline_accuracy"),
        )
    )


@dataclass(frozen=True)
class Confusion:
    """Binary confusion matrix with label 1 as positive. Ratios are None for an empty test set.

    A null prediction counts as negative (not accepted).
    """

    tp: int
    fp: int
    fn: int
    tn: int

    @classmethod
    def of(cls, predictions: DataFrame) -> "Confusion":
        counts = predictions.selectExpr(
            "count_if(label = 1 AND prediction = 1) AS tp",
            "count_if(label = 0 AND prediction = 1) AS fp",
            "count_if(label = 1 AND NOT prediction <=> 1) AS fn",
            "count_if(label = 0 AND NOT prediction <=> 1) AS tn",
        )
        return cls(**counts.first().asDict())

    @property
    def matrix(self) -> list[list[int]]:
        """The counts with actual labels as rows and predicted labels as columns, ordered 0, 1."""
        return [[self.tn, self.fp], [self.fn, self.tp]]

    @property
    def n_test(self) -> int:
        return self.tp + self.fp + self.fn + self.tn

    @property
    def accuracy(self) -> float | None:
        return self._share(self.tp + self.tn)

    @property
    def weighted_f1(self) -> float | None:
        n_errors = self.fp + self.fn
        class_counts = [(self.tp, self.tp + self.fn), (self.tn, self.tn + self.fp)]
        return self._share(
            sum(
                support * 2 * n_correct / (2 * n_correct + n_errors)
                for n_correct, support in class_counts
                if support
            )
        )

    def facts(self) -> dict[str, int | float | None]:
        """Return the four confusion counts and all derived metrics, keyed by name."""
        return {
            **asdict(self),
            "n_test": self.n_test,
            "n_test_accepted": self.tp + self.fn,
            "n_correct": self.tp + self.tn,
            "accuracy": self.accuracy,
            "test_error": self._share(self.fp + self.fn),
            "weighted_f1": self.weighted_f1,
        }

    def _share(self, numerator: float) -> float | None:
        return numerator / self.n_test if self.n_test else None
