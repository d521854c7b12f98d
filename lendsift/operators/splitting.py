"""Train/test splits of a join, either by sort order or by a hash of the join key."""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendsift.operators.joins import SaltedJoin, skewed_join_keys, count_rows_per_key
from lendsift.operators.ordering import ROW_INDEX, add_row_index
from lendsift.operators.partitions import ensure_min_partitions, n_shuffle_partitions

TRAIN_FRACTION = 0.8
SPLIT_NAMES = ("train", "test")
PART, BOUNDARY = "split-part", "boundary"

KEY_RANGES_PER_PARTITION = 4
HASH_BUCKETS = 1_000_000


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test sets, adding a leading ``side`` column that names the split."""
    tagged_train = train.select(F.lit("train").alias("side"), "*")
    return tagged_train.unionByName(test.select(F.lit("test").alias("side"), "*"))


def is_train() -> Column:
    return F.col("side") == "train"


def split_join_by_key(
    left: DataFrame, right: DataFrame, key: str, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Split the inner join into train and test sets by hashing the join key.

    No key appears in both sets, and assignments stay stable when rows are added or removed.
    """
    _validate_train_fraction(train_fraction)
    bucket = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(HASH_BUCKETS))
    in_train = bucket < round(train_fraction * HASH_BUCKETS)
    joined = SaltedJoin.of(left, ensure_min_partitions(right), key)
    return joined.rows(in_train), joined.rows(~in_train)


@dataclass(frozen=True)
class OrderedSplit:
    """A join whose ``PART`` column tags each row as train, test or boundary.

    The boundary key range contains the split point. All counts are known without running the join.
    """

    tagged: DataFrame
    order: Sequence[str]
    n_left: int
    n_right: int
    n_train: int
    n_test: int
    n_boundary_train: int

    def cut_boundary(self, boundary_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows tagged ``BOUNDARY`` into train and test rows."""
        indexed = add_row_index(boundary_df, self.order)
        in_train = F.col(ROW_INDEX) <= self.n_boundary_train
        return indexed.filter(in_train).drop(ROW_INDEX), indexed.filter(~in_train).drop(
            ROW_INDEX
        )


def split_join_in_order(
    left: DataFrame,
    right: DataFrame,
    key: str,
    then_by: Sequence[str],
    train_fraction: float = TRAIN_FRACTION,
) -> OrderedSplit:
    """Split the inner join, ordered by ``key`` and ``then_by``, at exactly ``train_fraction``.

    The join runs once, without a global sort. Row counts per key locate the narrow key range
    containing the split point. Lower keys go to train and higher keys to test regardless of row
    order, so only the boundary rows need a row index. The same counts determine the join's
    partitioning, so a larger join gets more tasks rather than larger ones.
    """
    _validate_train_fraction(train_fraction)
    all_ranges = _collect_key_ranges(count_rows_per_key(left, right, key), key)
    ranges = [key_range for key_range in all_ranges if key_range.n_joined]
    offsets = list(accumulate((key_range.n_joined for key_range in ranges), initial=0))
    skewed_keys = [skewed_key for key_range in ranges for skewed_key in key_range.heavy]
    join = SaltedJoin.of_counted(left, right, key, offsets[-1], skewed_keys)
    n_train = round(train_fraction * offsets[-1])
    boundary_idx = max(bisect_left(offsets, n_train) - 1, 0)
    low, high = (
        (ranges[boundary_idx].low, ranges[boundary_idx].high)
        if ranges
        else (None, None)
    )
    tag = (
        F.when(F.col(key) < low, "train")
        .when(F.col(key) > high, "test")
        .otherwise(BOUNDARY)
    )
    return OrderedSplit(
        tagged=join.rows().withColumn(PART, tag),
        order=[key, *then_by],
        n_left=sum(key_range.n_left for key_range in all_ranges),
        n_right=sum(key_range.n_right for key_range in all_ranges),
        n_train=n_train,
        n_test=offsets[-1] - n_train,
        n_boundary_train=n_train - offsets[boundary_idx],
    )


def _collect_key_ranges(key_counts: DataFrame, key: str) -> list[Row]:
    """Collect ordered key ranges with their row counts, min/max joined keys and skewed keys."""
    n_ranges = KEY_RANGES_PER_PARTITION * n_shuffle_partitions(key_counts.sparkSession)
    joined_key = F.when(F.col("n_joined") > 0, F.col(key))
    bounds = F.min(joined_key).alias("low"), F.max(joined_key).alias("high")
    sums = (F.sum(name).alias(name) for name in ("n_left", "n_right", "n_joined"))
    return sorted(
        key_counts.repartitionByRange(n_ranges, key)
        .groupBy(F.spark_partition_id().alias("range_no"))
        .agg(*bounds, *sums, skewed_join_keys(key).alias("heavy"))
        .collect()
    )


def _validate_train_fraction(train_fraction: float) -> None:
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"the train share must lie between 0 and 1, not {train_fraction}"
        )
