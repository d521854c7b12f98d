"""Training data, partitioned and cached for models that make fifty to a hundred passes over it.

MLlib samples per partition, so partitioning and row order affect the fitted model. Both depend
only on the data, not on the number of cores, the input file layout or the input order.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsift.operators.joins import find_hot_keys
from lendsift.operators.vectors import FEATURES, to_ml_vector
from lendsift.schemas import ROW_ID

N_CLASSES = 2
INPUT_VECTOR = "_vector"

# Partitions target the minimum size until there are MAX_SMALL_PARTITIONS, then grow to the maximum.
# Each pass runs one task per partition, which returns several kilobytes however few rows it reads.
MIN_ROWS_PER_PART = 25_000
MAX_ROWS_PER_PART = 1_000_000
MAX_SMALL_PARTITIONS = 32

# Declares both classes, even if the training data contains only one.
_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": N_CLASSES}}


@dataclass(frozen=True)
class TrainingRows:
    """Training data in MLlib format, with ``label`` and ``INPUT_VECTOR`` columns."""

    vectors: DataFrame
    n_features: int
    n_rows: int
    n_accepted: int


@contextmanager
def dealt_out(train: DataFrame, n_features: int) -> Iterator[TrainingRows]:
    """Repartition the training data evenly and cache it for all fits inside the ``with`` block.

    A partition recomputed after executor loss has the same rows in the same order, which MLlib's
    tree algorithms rely on.
    """
    n_rows, n_accepted = train.selectExpr("count(*)", "count_if(label = 1)").first()
    n_partitions = training_partition_count(n_rows)
    vectors = (
        _with_stable_key(train, n_partitions)
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key", "label", FEATURES)
        .select(
            F.col("label").cast("double").alias("label", metadata=_LABEL_METADATA),
            to_ml_vector(F.col(FEATURES), n_features, INPUT_VECTOR),
        )
        .persist()
    )
    try:
        yield TrainingRows(vectors, n_features, n_rows, n_accepted)
    finally:
        vectors.unpersist()


def training_partition_count(n_rows: int) -> int:
    """Return the number of partitions to use for ``n_rows`` training rows."""
    n_small_partitions = min(
        math.ceil(n_rows / MIN_ROWS_PER_PART), MAX_SMALL_PARTITIONS
    )
    return max(n_small_partitions, math.ceil(n_rows / MAX_ROWS_PER_PART), 1)


def _with_stable_key(train: DataFrame, n_partitions: int) -> DataFrame:
    """Add a deterministic, high-cardinality ``key``: ``row_id`` if present, else a row hash.

    To avoid skew, duplicate rows are counted and salted evenly across up to ``n_partitions`` keys.
    """
    if ROW_ID in train.columns:
        return train.select(F.col(ROW_ID).alias("key"), "label", FEATURES)
    return (
        _count_duplicates(train, n_partitions)
        .selectExpr("*", f"explode(sequence(0, least(n, {n_partitions}) - 1)) AS share")
        .selectExpr("*", f"explode(sequence(share, n - 1, {n_partitions})) AS copy")
        .selectExpr(f"xxhash64(label, {FEATURES}, share) AS key", "label", FEATURES)
    )


def _count_duplicates(train: DataFrame, n_partitions: int) -> DataFrame:
    """Return distinct rows with their count ``n``, holding about one training partition per task.

    A plain groupBy would hold all distinct rows of an input split, and then of a shuffle
    partition. Only the few hot rows are counted that way, so that their duplicates aren't
    shuffled to a single task. Both paths produce the same counts.
    """
    hashed_df = train.select(
        "label", FEATURES, F.xxhash64("label", FEATURES).alias("digest")
    )
    is_hot_key = F.col("digest").isin(list(find_hot_keys(hashed_df, "digest")))

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*hashed_df.columns).agg(F.count("*").alias("n"))

    remaining_df = hashed_df.filter(~is_hot_key).repartition(n_partitions, "digest")
    return count_occurrences(hashed_df.filter(is_hot_key)).union(
        count_occurrences(remaining_df)
    )
