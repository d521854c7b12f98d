"""Profiling queries for the raw tables and the extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.operators import profiling
from lendsift.operators.categories import count_categories
from lendsift.operators.portfolio import joined_shape
from lendsift.operators.preparation import Layout
from lendsift.schemas import columns_containing
from lendsift.sources.tables import read_table

RAW_TABLES = ("application_record", "credit_record")
EXTRACT_TABLES = ("train_record", "test_record")


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the raw tables, their join and both extracts."""
    tables = _read_tables(spark, data_dir, RAW_TABLES + EXTRACT_TABLES)
    joined_shape_df = joined_shape(
        tables["application_record"], tables["credit_record"]
    )
    shapes_df = profiling.profile_tables(tables, profiling.shape)
    return shapes_df.unionByName(
        joined_shape_df.withColumn("table_name", F.lit("joined"))
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, preprocessing role and missing-value counts of each extract column."""
    return profiling.profile_tables(
        _read_tables(spark, data_dir, EXTRACT_TABLES),
        lambda df: profiling.describe_columns(df, Layout.of(df.schema).role_of),
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min and max of each numeric column in the raw tables."""
    return profiling.profile_tables(
        _read_tables(spark, data_dir, RAW_TABLES), profiling.numeric_summary
    )


def numeric_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles for each numeric column in the raw tables."""
    return profiling.profile_tables(
        _read_tables(spark, data_dir, RAW_TABLES), profiling.numeric_quartiles
    )


def text_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, min, max and maximum length for each string column in the raw tables."""
    return profiling.profile_tables(
        _read_tables(spark, data_dir, RAW_TABLES), profiling.text_summary
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to show which encoding dictionaries will be large."""
    return profiling.profile_tables(
        _read_tables(spark, data_dir, RAW_TABLES), profiling.distinct_estimates
    )


def name_column_values(
    spark: SparkSession, data_dir: str, word: str = "name"
) -> DataFrame:
    """Return value counts for the application columns whose names contain ``word``."""
    applications_df = read_table(spark, data_dir, "application_record")
    return count_categories(
        applications_df, columns_containing(applications_df.schema, word)
    )


def _read_tables(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
