"""Round-trip CSV reading and writing, plus raw line readers for potentially malformed files."""

import re

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Comma-separated UTF-8 with a header; embedded quotes are doubled and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable (one task per file), so cap the output file size.
MAX_ROWS_PER_FILE = 1_000_000


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer that emits one or more files per task. Empty strings are written as nulls."""
    return df.write.options(
        **CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory."""
    create_csv_writer(df).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by ``write_csv``."""
    return read_csv(spark, path, schema, multiline=True)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    """Read CSV files with a header, failing fast if a header or record doesn't match the schema.

    By default, each record is one line with any line ending, blank lines are skipped, and large
    files are split across tasks. With ``multiline``, quoted values may span lines. Each file is
    then read by a single task and must use consistent line endings.
    """
    strict_options = {"enforceSchema": False, "mode": "FAILFAST"}
    return spark.read.options(**CSV_OPTIONS, **strict_options, multiLine=multiline).csv(
        path, schema=schema
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the CSV column names, normalized to lowercase with underscores."""
    return [
        normalize_column_name(name)
        for name in spark.read.options(**CSV_OPTIONS).csv(path).columns
    ]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each unparsed line as a row with ``file_name`` and ``line_text``."""
    return spark.read.text(path).select(
        "_metadata.file_name", F.col("value").alias("line_text")
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the first line of each file as ``line_text``."""
    first_blocks_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    indexed_df = first_blocks_df.select("*", "_metadata.file_path").withColumn(
        "no", F.monotonically_increasing_id()
    )
    return indexed_df.groupBy("file_path").agg(
        F.min_by("value", "no").alias("line_text")
    )


def normalize_column_name(name: str) -> str:
    return re.sub(r"\W+", "_", name.strip()).lower()
