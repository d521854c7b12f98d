"""How many joined rows one task of the ordered split has to sort and write."""

import pytest
from pyspark.sql import functions as F

from lendsift.operators import joins
from lendsift.operators.partitions import n_cores
from lendsift.operators.splitting import PART, split_join_in_order
from tests.support import assert_same_rows


def get_partition_sizes(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_partition_size_stays_bounded_for_large_joins(request, session):
    spark = request.getfixturevalue(session)
    n_keys = 100 * n_cores(spark)
    left, right = (
        spark.range(100 * n_keys).selectExpr(f"id % {n_keys} AS k", f"id AS {name}")
        for name in "xy"
    )
    sizes = get_partition_sizes(
        split_join_in_order(left, right, "k", ["x", "y"]).tagged
    )
    assert sum(sizes) == 10_000 * n_keys and max(sizes) < 800_000


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_high_fanout_join_keys_are_spread_across_partitions(
    request, session, monkeypatch
):
    spark = request.getfixturevalue(session)
    monkeypatch.setattr(joins, "JOINED_ROWS_PER_TASK", 500)
    key_expr = "CASE WHEN id < 300 THEN {} WHEN id < 310 THEN {} WHEN id < 320 THEN id END AS k"
    left = spark.range(330).selectExpr(key_expr.format(1, 2), "id AS x")
    right = spark.range(330).selectExpr(key_expr.format(2, 1), "id AS y")
    tagged = split_join_in_order(left, right, "k", ["x", "y"]).tagged
    assert_same_rows(tagged.drop(PART), left.join(right, "k"))
    assert max(get_partition_sizes(tagged)) < 1500
