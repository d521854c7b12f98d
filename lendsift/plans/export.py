"""Export a table as CSV."""

from pyspark.sql import DataFrame, SparkSession

from lendsift.sources.csv_files import read_exported_csv, write_csv
from lendsift.sources.locations import Location


def run_export(spark: SparkSession, table: str, output: str) -> DataFrame:
    """Export a Parquet table to a new CSV folder, and return the data read back from it."""
    df = Location(spark, table).read_table()
    with Location(spark, output).publishing() as staging:
        write_csv(df, staging.path)
    return read_exported_csv(spark, output, df.schema)
