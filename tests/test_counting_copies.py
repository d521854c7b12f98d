"""Tests for duplicate counting and partition assignment of training rows without an id."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendsift.operators.training_rows import (
    INPUT_VECTOR,
    _with_stable_key,
    dealt_out,
    training_partition_count,
)
from lendsift.operators.vectors import to_ml_vector


def get_partition_sizes(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def compute_layout_checksum(df):
    indexed_df = df.withColumn("place", F.monotonically_increasing_id())
    return indexed_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*indexed_df.columns))
    ).first()


@pytest.mark.parametrize("n_rows", [100_000, 600_000])
def test_partition_size_stays_bounded_as_row_count_grows(spark, n_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    df = session.range(n_rows).selectExpr(
        "int(id % 2) AS label", "array(sin(id)) AS features"
    )
    sizes = get_partition_sizes(_with_stable_key(df, training_partition_count(n_rows)))
    assert sum(sizes) == n_rows and max(sizes) < 30_000


def test_duplicates_are_salted_round_robin_regardless_of_count(spark):
    n_rows, n_partitions = 100_000, 4
    feature_expr = "CASE id % 4 WHEN 0 THEN 0D WHEN 1 THEN -0D WHEN 2 THEN id % 1000 ELSE sin(id) END"
    df = spark.range(n_rows).selectExpr(
        "int(id % 7 = 0) AS label", f"array({feature_expr}) AS features"
    )
    normalized_df = df.selectExpr(
        "double(label) AS label", "array(features[0] + 0D) AS features"
    )
    duplicate_index = (
        F.row_number().over(Window.partitionBy("label", "features").orderBy("label"))
        - 1
    )
    salted_key = F.xxhash64(
        F.col("label").cast("int"),
        "features",
        (duplicate_index % n_partitions).cast("long"),
    )
    expected = (
        normalized_df.withColumn("key", salted_key)
        .repartition(n_partitions, "key")
        .sortWithinPartitions("key")
        .select("label", to_ml_vector(F.col("features"), 1, INPUT_VECTOR))
    )
    with dealt_out(df, 1) as training_data:
        assert compute_layout_checksum(
            training_data.vectors
        ) == compute_layout_checksum(expected)
