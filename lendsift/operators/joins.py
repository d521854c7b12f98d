"""Equi-joins that handle key skew by salting, and per-key join cardinality."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendsift.concurrency import map_concurrently
from lendsift.functions.values import first_match
from lendsift.operators.partitions import n_cores, n_shuffle_partitions

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# Sampling only affects how rows are partitioned, never the join result.
KEY_SAMPLE_FRACTION = 0.002
MIN_SAMPLED_ROWS = 20
MAX_HOT_KEYS = 256
SALT_BUCKETS_PER_PARTITION = 8

# A partitioned write sorts all rows in each task first, so the row count drives memory use.
JOINED_ROWS_PER_TASK = 400_000


def join_on_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    unique_right: bool = False,
) -> DataFrame:
    """Equivalent to ``left.join(right, key, how)``, with hot keys salted to reduce skew."""
    return SaltedJoin.of(left, right, key, how, unique_right).rows()


@dataclass(frozen=True)
class SaltedJoin:
    """A join plan holding each side's hot keys and their salt bucket counts.

    Rows with a hot key are distributed across its buckets, and matching rows on the other side
    are replicated to every bucket. Other keys are joined as usual. If ``n_tasks`` is unset,
    Spark chooses the number of tasks from the input size.
    """

    left: DataFrame
    right: DataFrame
    key: str
    how: str = "inner"
    hot_left: Mapping[Any, int] = field(default_factory=dict)
    hot_right: Mapping[Any, int] = field(default_factory=dict)
    n_tasks: int | None = None

    @classmethod
    def of(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        how: str = "inner",
        unique_right: bool = False,
    ) -> "SaltedJoin":
        """Plan a join, detecting hot keys unless a broadcast will avoid the shuffle.

        Set ``unique_right`` if the right side has one row per key, to skip detection there.
        """
        if how not in JOIN_TYPES:
            raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
        if _is_auto_broadcast(right) or (how == "inner" and _is_auto_broadcast(left)):
            return cls(left, right, key, how)

        right = right.filter(F.isnotnull(key))
        if how in ("inner", "left_semi"):
            left = left.filter(F.isnotnull(key))
        # Only an inner join can replicate left rows; other join types would return the replicas.
        sides = [left, right] if how == "inner" and not unique_right else [left]
        hot_keys = map_concurrently(
            left.sparkSession, lambda side: find_hot_keys(side, key), sides
        )
        return cls(left, right, key, how, *hot_keys)

    @classmethod
    def of_counted(
        cls,
        left: DataFrame,
        right: DataFrame,
        key: str,
        n_joined: int,
        skewed_keys: Iterable[Row],
    ) -> "SaltedJoin":
        """Plan an inner join of ``n_joined`` rows, with one task per ``JOINED_ROWS_PER_TASK``.

        ``skewed_keys`` comes from ``skewed_join_keys``. Each key is salted on the side where it
        has more rows.
        """
        hot_left, hot_right = {}, {}
        for row in sorted(skewed_keys, key=lambda row: -row.n_pieces)[:MAX_HOT_KEYS]:
            hot_keys = hot_left if row.is_left else hot_right
            hot_keys[row.value] = 2 ** math.ceil(math.log2(row.n_pieces))
        n_tasks = max(
            math.ceil(n_joined / JOINED_ROWS_PER_TASK), n_cores(left.sparkSession)
        )
        left = left.filter(F.isnotnull(key))
        right = right.filter(F.isnotnull(key))
        return cls(left, right, key, "inner", hot_left, hot_right, n_tasks)

    def rows(self, key_filter: Column | None = None) -> DataFrame:
        """Return the joined rows, optionally limited to keys matching ``key_filter``.

        The predicate is pushed down to the scans. A filter on the result could not be pushed
        past the salting.
        """
        left, right, salt_cols = self.left, self.right, []
        if key_filter is not None:
            left = left.filter(key_filter)
            right = right.filter(key_filter)
        if self.hot_left:
            salt_cols.append("_left_piece")
            left, right = _salt_join_inputs(
                left, right, _salt_bucket_count(self.key, self.hot_left), salt_cols[-1]
            )
        if self.hot_right:
            salt_cols.append("_right_piece")
            right, left = _salt_join_inputs(
                right, left, _salt_bucket_count(self.key, self.hot_right), salt_cols[-1]
            )
        on = [self.key, *salt_cols]
        if self.n_tasks:
            left = left.repartition(self.n_tasks, *on)
            right = right.repartition(self.n_tasks, *on)
        return left.join(right, on, self.how).drop(*salt_cols)


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Map each key that would overload a shuffle partition to its salt bucket count."""
    sample = df.select(key).sample(KEY_SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        F.count("*").alias("_n"), F.grouping(key).alias("_is_total")
    )
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_n"))
        .limit(MAX_HOT_KEYS + 1)
        .collect()
    )
    total_buckets = SALT_BUCKETS_PER_PARTITION * n_shuffle_partitions(df.sparkSession)
    return {
        row[key]: 2 ** math.ceil(math.log2(required_buckets))
        for row in top_counts[1:]
        if row["_n"] >= MIN_SAMPLED_ROWS
        and (required_buckets := total_buckets * row["_n"] / top_counts[0]["_n"]) > 1
    }


def count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Count ``n_left``, ``n_right`` and inner-join ``n_joined`` rows per key, including null.

    Both sides are counted in a single aggregation, without running the join.
    """
    keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    counts = keys.groupBy(key).agg(
        F.count_if("is_left").alias("n_left"),
        F.count_if(~F.col("is_left")).alias("n_right"),
    )
    n_joined = F.when(F.isnull(key), 0).otherwise(F.col("n_left") * F.col("n_right"))
    return counts.withColumn("n_joined", n_joined)


def skewed_join_keys(key: str) -> Column:
    """Build an aggregate over ``count_rows_per_key`` that collects the largest keys to salt.

    Unlike sampling one side, this detects skew caused by many-to-many fan-out.
    """
    n_buckets = F.col("n_joined") / (JOINED_ROWS_PER_TASK / SALT_BUCKETS_PER_PARTITION)
    key_stats = F.struct(
        n_buckets.alias("n_pieces"),
        F.expr("n_left > n_right AS is_left"),
        F.col(key).alias("value"),
    )
    largest_first = F.sort_array(
        F.collect_list(F.when(n_buckets > 1, key_stats)), asc=False
    )
    return F.slice(largest_first, 1, MAX_HOT_KEYS)


def _is_auto_broadcast(df: DataFrame) -> bool:
    """Check whether the size estimate in ``explain("cost")`` is within the broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salt_bucket_count(key: str, hot_keys: Mapping[Any, int]) -> Column:
    keys_by_count = defaultdict(list)
    for value, n_buckets in hot_keys.items():
        keys_by_count[n_buckets].append(value)
    cases = [
        (F.col(key).isin(values), n_buckets)
        for n_buckets, values in keys_by_count.items()
    ]
    return first_match([(F.isnull(key), hot_keys.get(None, 1)), *cases], otherwise=1)


def _salt_join_inputs(
    skewed_df: DataFrame, other_df: DataFrame, n_buckets: Column, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    # Hashing the input partition ID spreads out exact duplicates. Unlike a random salt, it does
    # not depend on row order, so a retried task assigns every row to the same bucket.
    bucket = F.pmod(F.hash(*skewed_df.columns, F.spark_partition_id()), n_buckets)
    return (
        skewed_df.withColumn(salt_col, F.when(n_buckets > 1, bucket).otherwise(0)),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_buckets - 1))),
    )
