"""Partition sizing for workloads where input size is a poor guide to parallelism."""

from pyspark.sql import DataFrame, SparkSession

# Low enough for one task to merge all sketches, high enough to use a thousand executors.
MAX_SKETCHING_TASKS = 4096


def n_cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def n_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the core count, whichever is larger."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_cores(spark))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure a scan has at least one partition per core before a join that widens its rows.

    Spark sizes scan partitions by bytes. Narrow rows compress so well that a single partition
    can grow to gigabytes after a broadcast join.
    """
    min_partitions = n_cores(df.sparkSession)
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the number of partitions without a shuffle.

    Each task's sketch takes up to a megabyte, and a single task merges them all. With one sketch
    per input split, the merge cost would grow with the table.
    """
    return df.coalesce(max(MAX_SKETCHING_TASKS, n_cores(df.sparkSession)))
