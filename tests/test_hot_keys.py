"""Tests for joins, row indexing and splits on skewed data where one key has a third of the rows."""

import pytest
from pyspark.sql import functions as F

from lendsift.operators.joins import JOIN_TYPES, SaltedJoin, find_hot_keys, join_on_key
from lendsift.operators.ordering import top_n_per_group, add_row_index, running_totals
from lendsift.operators.splitting import BOUNDARY, PART, split_join_in_order
from tests.support import assert_same_rows, executed_plan, create_dataframe, to_tuples

N_ROWS = 90_000


def create_skewed_df(spark, hot_key="7", n_rows=N_ROWS):
    return spark.range(0, n_rows, 1, 8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k", "id AS x"
    )


def create_lookup_df(spark):
    """Create a lookup DataFrame with zero, one or two rows per key."""
    key_expr = "explode(array_repeat(nullif(id, 1), int(id % 5 % 3))) AS k"
    return spark.range(N_ROWS).selectExpr(key_expr, "-id AS y")


def checksum(df):
    return df.selectExpr("count(*)", "sum(hash(*))").first()


def max_partition_fraction(df, partition_col):
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_join_matches_unsalted_join_and_is_balanced(wide_spark, how, hot):
    left = create_skewed_df(wide_spark, hot)
    right = create_lookup_df(wide_spark)
    joined = join_on_key(left, right, "k", how)
    assert checksum(joined) == checksum(left.join(right, "k", how))
    assert max_partition_fraction(joined, F.spark_partition_id()) < 0.25


def test_duplicate_hot_key_rows_are_spread_across_partitions(wide_spark):
    joined = join_on_key(
        create_lookup_df(wide_spark), create_skewed_df(wide_spark).select("k"), "k"
    )
    hot_key_df = joined.withColumn("part", F.spark_partition_id()).filter("k = 7")
    assert max_partition_fraction(hot_key_df, "part") <= 0.5


def test_salted_join_handles_hot_key_on_both_sides(wide_spark):
    left = create_skewed_df(wide_spark, n_rows=90)
    right = create_skewed_df(wide_spark, n_rows=60).toDF("k", "y")
    salted = SaltedJoin(left, right, "k", hot_left={7: 4, 8: 2}, hot_right={7: 8})
    assert_same_rows(salted.rows(), left.join(right, "k"))


def test_uniformly_distributed_keys_are_not_salted(wide_spark):
    assert list(find_hot_keys(create_skewed_df(wide_spark), "k")) == [7]
    assert find_hot_keys(create_skewed_df(wide_spark), "x") == {}


def test_row_indexing_spreads_duplicate_rows_across_partitions(wide_spark):
    indexed_df = add_row_index(create_skewed_df(wide_spark).select("k"), ["k"])
    keys = sorted(7 if i % 3 == 0 else i for i in range(N_ROWS))
    assert sorted(to_tuples(indexed_df)) == list(enumerate(keys, start=1))
    assert max_partition_fraction(indexed_df, F.input_file_name()) < 0.25


def test_running_totals_carry_across_range_partitions(wide_spark):
    rows = [(i % 7 // 5, i, i % 11) for i in range(300)]
    totals = running_totals(
        create_dataframe(wide_spark, rows, "g int, x int, n int"), ["g"], ["x"], ["n"]
    )

    def cumulative_sum(group, upper_bound):
        return sum(n for g, x, n in rows if g == group and x <= upper_bound)

    expected = [(x, cumulative_sum(g, x), cumulative_sum(g, 300)) for g, x, _ in rows]
    assert_same_rows(totals.select("x", "n_so_far", "n_total"), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(wide_spark):
    plan = executed_plan(
        top_n_per_group(create_skewed_df(wide_spark, n_rows=30), ["k"], ["x"], 5)
    )
    assert "Partial" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("share", [0, 0.02, 0.3, 0.8, 1])
def test_ordered_split_is_exact_for_any_train_fraction(wide_spark, share):
    left = create_lookup_df(wide_spark).filter("y > -300")
    right = create_skewed_df(wide_spark, n_rows=300)
    split = split_join_in_order(left, right, "k", ["y", "x"], share)
    sorted_rows = sorted(to_tuples(left.join(right, "k")))
    n_train = round(share * len(sorted_rows))
    assert (split.n_train, split.n_test) == (n_train, len(sorted_rows) - n_train)
    assert (split.n_left, split.n_right) == (left.count(), 300)
    train, boundary, test = (
        split.tagged.filter(F.col(PART) == tag).drop(PART)
        for tag in ("train", BOUNDARY, "test")
    )
    boundary_train, boundary_test = split.cut_boundary(boundary)
    assert_same_rows(train.union(boundary_train), sorted_rows[:n_train])
    assert_same_rows(test.union(boundary_test), sorted_rows[n_train:])
