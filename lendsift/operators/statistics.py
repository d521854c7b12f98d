"""Covariance and one-way ANOVA of valid feature vectors, computed together in a single pass.

Sums use shifted values instead of raw squares. This is numerically stable for features far from
zero, and makes the variance of a constant feature exactly 0.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendsift.operators.vectors import FEATURES

# F-values equal to this many digits count as ties; further digits depend on summation order.
SIGNIFICANT_DIGITS = 11


@dataclass(frozen=True)
class Scatter:
    """Within-class (``within``) and between-class (``among``) scatter matrices of the features."""

    n_rows: int
    n_labels: int
    within: np.ndarray
    among: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, size: int) -> "Scatter":
        """Compute the scatter of ``features`` over all rows, labelled or not."""
        return cls.by_label(df.withColumn("label", F.lit(0)), size)

    @classmethod
    def by_label(cls, df: DataFrame, size: int) -> "Scatter":
        """Compute the scatter matrices of the rows with a non-null ``label``.

        Each task reduces its Arrow batches to one matrix per label, and Spark merges the matrices
        cell by cell, so neither the rows nor the partial results are collected on a single node.
        """
        labelled_df = df.filter(F.isnotnull("label")).selectExpr(
            "bigint(label)", FEATURES
        )
        per_task = _scatter_per_task(labelled_df, size).repartition("a", "b")
        per_label = _pool_scatter(per_task, "a", "b", "label").selectExpr(
            "*", "within + among AS scatter"
        )
        n_rows = 0
        n_labels = 0
        within = np.zeros((size, size))
        between = np.zeros((size, size))
        for cell in _pool_scatter(per_label, "a", "b").collect():
            n_rows, n_labels = cell.n, cell.n_groups
            within[cell.a, cell.b] = within[cell.b, cell.a] = cell.within
            between[cell.a, cell.b] = between[cell.b, cell.a] = cell.among
        return cls(n_rows, n_labels, within, between)

    @property
    def size(self) -> int:
        return len(self.within)

    @property
    def covariance_matrix(self) -> np.ndarray:
        """The sample covariance matrix; all zeros for fewer than two rows."""
        return (self.within + self.among) / max(self.n_rows - 1, 1)

    def covariance(self, a: int, b: int) -> float | None:
        return float(self.covariance_matrix[a, b]) if self.n_rows > 1 else None

    def correlation(self, a: int, b: int) -> float | None:
        """Return the Pearson correlation, or None if either feature is constant."""
        matrix = self.covariance_matrix
        std_product = math.sqrt(matrix[a, a]) * math.sqrt(matrix[b, b])
        return (
            float(np.clip(matrix[a, b] / std_product, -1, 1)) if std_product else None
        )

    def f_value(self, feature: int) -> float | None:
        """Return the ANOVA F-value: inf if all variance is between classes, None if undefined."""
        within = float(self.within[feature, feature])
        between = float(self.among[feature, feature])
        if self.n_labels < 2 or within == between == 0:
            return None
        if within == 0:
            return math.inf
        return between / (self.n_labels - 1) / (within / (self.n_rows - self.n_labels))

    def ranked_features(self) -> list[int]:
        """Return feature indices by descending F-value (undefined last), then ascending index."""

        def sort_key(feature: int) -> float:
            f_value = self.f_value(feature)
            return (
                math.inf
                if f_value is None
                else -float(f"{f_value:.{SIGNIFICANT_DIGITS}g}")
            )

        return sorted(range(self.size), key=sort_key)


def _scatter_per_task(labelled_df: DataFrame, size: int) -> DataFrame:
    """Compute partial aggregates for ``_pool_scatter`` per task, label and cell ``(a, b)``."""
    a, b = np.triu_indices(size)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: (0, np.zeros(size), np.zeros((size, size))))
        for batch in batches:
            labels = batch.column(0).to_numpy()
            features = batch.column(1).flatten().to_numpy().reshape(-1, size)
            for label in np.unique(labels):
                block, (n, mean, scatter) = features[labels == label], totals[label]
                block_mean = block[0] + (block - block[0]).mean(axis=0)
                centred = block - block_mean
                delta = block_mean - mean
                weight = len(block) / (n + len(block))
                scatter += centred.T @ centred + np.outer(n * weight * delta, delta)
                totals[label] = n + len(block), mean + weight * delta, scatter
        for label, (n, mean, scatter) in totals.items():
            keys = {
                "a": a,
                "b": b,
                "label": np.full(len(a), label),
                "n": np.full(len(a), n),
            }
            stats = {"mean_a": mean[a], "mean_b": mean[b], "scatter": scatter[a, b]}
            yield pa.record_batch(keys | stats)

    return labelled_df.mapInArrow(
        aggregate_partition,
        "a bigint, b bigint, label bigint, n bigint, mean_a double, mean_b double, scatter double",
    )


def _pool_scatter(groups: DataFrame, *keys: str) -> DataFrame:
    """Pool group statistics into counts, means and within- and between-group scatter per key.

    Each input row describes a group by its row count ``n``, ``mean_a``, ``mean_b`` and ``scatter``.
    """
    origin = F.expr("max_by(struct(mean_a, mean_b), n)").over(Window.partitionBy(*keys))
    return (
        groups.withColumn("origin", origin)
        .selectExpr("*", "mean_a - origin.mean_a AS x", "mean_b - origin.mean_b AS y")
        .groupBy(*keys)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS n_groups"),
            F.expr("max(origin.mean_a) + sum(n * x) / sum(n) AS mean_a"),
            F.expr("max(origin.mean_b) + sum(n * y) / sum(n) AS mean_b"),
            F.expr("sum(scatter) AS within"),
            F.expr("sum(n * x * y) - sum(n * x) * sum(n * y) / sum(n) AS among"),
        )
    )
