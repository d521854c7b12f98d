"""Column-level profiling. Each report is computed in a single pass over the table."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from lendsift.functions.values import finite_or_null, is_missing, is_nan
from lendsift.operators.partitions import coalesce_for_sketching
from lendsift.schemas import numeric_columns, text_columns

# The relative rank error of each quartile is at most 1 / accuracy.
QUARTILE_ACCURACY = 20_000
# 2**14 HyperLogLog buckets keep the standard error of distinct counts below 1%.
SKETCH_BUCKET_BITS = 14


def profile_columns(
    rows: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column, with ``column_name`` and the aggregates from ``build_aggs``."""
    if not columns:
        raise ValueError(f"none of the columns {rows.columns} suits this report")
    reports = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(
                value.alias(name)
                for name, value in build_aggs(rows.schema[column]).items()
            ),
        )
        for column in columns
    ]
    return rows.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))


def profile_tables(
    tables: Mapping[str, DataFrame], profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Profile each table and union the results, tagged with ``table_name``."""
    reports = [
        profile(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, reports)


def shape(rows: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_columns``."""
    return rows.agg(
        F.count("*").alias("n_rows"), F.lit(len(rows.columns)).alias("n_columns")
    )


def describe_columns(rows: DataFrame, get_role: Callable[[str], str]) -> DataFrame:
    """Return each column's ordinal, type and role, with counts of null, NaN and present values."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        n_non_null = F.count(field.name)
        n_nan = F.count_if(is_nan(field))
        return {
            "ordinal": F.lit(rows.columns.index(field.name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "column_role": F.lit(get_role(field.name)),
            "n_null": F.count("*") - n_non_null,
            "n_nan": n_nan,
            "n_present": n_non_null - n_nan,
        }

    return profile_columns(rows, rows.columns, build_aggs)


def numeric_summary(rows: DataFrame) -> DataFrame:
    """Return count, mean, sample standard deviation, min and max of each column's finite values."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        n_values = F.count(field.name)
        min_value = F.min(field.name)
        max_value = F.max(field.name)
        is_constant = (n_values > 1) & (min_value == max_value)
        return {
            "n_values": n_values,
            "mean_value": F.avg(field.name),
            "stddev_value": F.when(is_constant, 0.0).otherwise(
                F.stddev_samp(field.name)
            ),
            "min_value": min_value,
            "max_value": max_value,
        }

    numeric_df = _select_finite_numeric(rows)
    return profile_columns(numeric_df, numeric_df.columns, build_aggs)


def numeric_quartiles(rows: DataFrame) -> DataFrame:
    """Estimate the quartiles of each column's finite values using mergeable sketches."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        quartiles = F.percentile_approx(
            field.name, [0.25, 0.5, 0.75], QUARTILE_ACCURACY
        )
        return {
            "n_values": F.count(field.name),
            "q25": quartiles[0],
            "q50": quartiles[1],
            "q75": quartiles[2],
        }

    numeric_df = coalesce_for_sketching(_select_finite_numeric(rows))
    return profile_columns(numeric_df, numeric_df.columns, build_aggs)


def text_summary(rows: DataFrame) -> DataFrame:
    """Return counts, min and max (in code point order) and max length of each text column."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        return {
            "n_values": F.count(field.name),
            "n_empty": F.count_if(F.col(field.name) == ""),
            "min_value": F.min(field.name),
            "max_value": F.max(field.name),
            "max_length": F.max(F.length(field.name)),
        }

    return profile_columns(rows, text_columns(rows.schema), build_aggs)


def distinct_estimates(rows: DataFrame) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count."""

    def build_aggs(field: StructField) -> dict[str, Column]:
        # Hash the values first: the HLL sketch rejects doubles and ignores empty strings.
        is_present = ~is_missing(field)
        sketch = F.hll_sketch_agg(
            F.when(is_present, F.xxhash64(field.name)), SKETCH_BUCKET_BITS
        )
        return {
            "n_values": F.count_if(is_present),
            "n_distinct": F.hll_sketch_estimate(sketch),
        }

    return profile_columns(coalesce_for_sketching(rows), rows.columns, build_aggs)


def _select_finite_numeric(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(finite_or_null(name).alias(name) for name in numeric_columns(rows.schema))
    )
