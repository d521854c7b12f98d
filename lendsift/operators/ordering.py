"""Row numbering and running totals that avoid sorting a whole table or skewed group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendsift.concurrency import run_concurrently
from lendsift.sources.workspace import materialize

ROW_INDEX = "row_index"

# monotonically_increasing_id stores the row offset in the low 33 bits and the partition ID above.
_PARTITION_SHIFT = 33

Order = Sequence[Column | str]


def add_row_index(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a unique, consecutive, 1-based ``row_index`` ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition, then offset by the
    sizes of the preceding partitions. The input partition ID is a partitioning tiebreaker, so
    large groups of equal rows are split too. The sorted rows are materialized so that sizes and
    indices refer to the same partitions even if tasks are rerun.
    """
    sorted_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias("_slot"))
    )
    sorted_df = materialize(sorted_df, "sorted_ranges")
    partition_id = F.shiftright("_slot", _PARTITION_SHIFT).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    start_index = F.get(
        F.expr(f"array({', '.join(f'{start}L' for start in starts)})"), partition_id
    )
    row_offset = F.col("_slot").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    return sorted_df.select((start_index + row_offset).alias(ROW_INDEX), *df.columns)


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, sum_cols: Sequence[str]
) -> DataFrame:
    """Add each column's running sum (``<col>_so_far``) and total (``<col>_total``) per group.

    A window over the whole group would sort a skewed group in one task. Instead, each window
    covers one range partition and is offset by the group's sums from preceding partitions.
    Group keys must not be null.
    """
    ranges = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    ranges = materialize(ranges, "ranges")
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range")
    running_window = Window.partitionBy(*range_keys).orderBy(*order_by)

    range_sums = ranges.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    prior_sums = {
        f"{name}_so_far": F.sum(name).over(offset_window) - F.col(name)
        for name in sum_cols
    }
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
    offsets = range_sums.withColumns({**prior_sums, **totals}).drop(*sum_cols)
    running_sums = {
        out_col: F.col(out_col) + F.sum(name).over(running_window)
        for name, out_col in zip(sum_cols, prior_sums)
    }
    return ranges.join(offsets, range_keys).withColumns(running_sums).drop("_range")


def zip_by_position(
    left: DataFrame, left_order: Order, right: DataFrame, right_order: Order
) -> DataFrame:
    """Join two DataFrames by sorted position (``row_index``), dropping unmatched trailing rows."""
    indexed_left, indexed_right = run_concurrently(
        left.sparkSession,
        lambda: add_row_index(left, left_order),
        lambda: add_row_index(right, right_order),
    )
    return indexed_left.join(indexed_right, ROW_INDEX)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    For small ``n``, Spark applies the limit in each task before the shuffle, so even a skewed
    group shuffles only a few rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)
