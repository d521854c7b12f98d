"""Batch and streaming readers for job inputs stored as Parquet tables or CSV files.

The declared formats enforce a schema: ``parquet``, ``csv`` with one record per line, and
``csv-multiline``, whose quoted values may span lines at the cost of one task per file. The inferred
formats derive the schema from the input, so the jobs also run on another issuer's applications:
``csv-inferred`` reads CSV files, and ``lines-inferred`` reads a table of raw CSV lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.sources import csv_files

PARQUET, CSV, MULTILINE_CSV = DECLARED_FORMATS = ("parquet", "csv", "csv-multiline")
INFERRED_CSV, INFERRED_LINES = INFERRED_FORMATS = ("csv-inferred", "lines-inferred")
INPUT_FORMATS = DECLARED_FORMATS + INFERRED_FORMATS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``; it may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(
    spark: SparkSession, path: str, schema: StructType, input_format: str = PARQUET
) -> DataFrame:
    """Read Parquet or CSV input with an explicit schema, failing if a column is missing."""
    _check_format(input_format)
    if input_format == PARQUET:
        return _conform_to_schema(spark.read.parquet(path), schema)
    return csv_files.read_csv(
        spark, path, schema, multiline=input_format == MULTILINE_CSV
    )


def read_extract(
    spark: SparkSession,
    path: str,
    input_format: str = PARQUET,
    require_status: bool = True,
) -> DataFrame:
    """Read an extract from the loader (leading ``row_id``) or the split job (no ``row_id``)."""
    _check_format(input_format)
    optional_columns = (
        {schemas.ROW_ID} if require_status else {schemas.ROW_ID, schemas.STATUS}
    )

    def resolve_schema(columns: list[str]) -> StructType:
        missing_columns = optional_columns.difference(columns)
        return StructType(
            [field for field in schemas.EXTRACT if field.name not in missing_columns]
        )

    if input_format == PARQUET:
        df = spark.read.parquet(path)
        return _conform_to_schema(df, resolve_schema(df.columns))
    return read_records(
        spark, path, resolve_schema(csv_files.read_header(spark, path)), input_format
    )


def read_extracts(
    spark: SparkSession, train_path: str, test_path: str, input_format: str = PARQUET
) -> list[DataFrame]:
    """Read the train and test extracts, applying the train schema to both."""
    train_df = read_extract(spark, train_path, input_format)
    return [train_df, read_records(spark, test_path, train_df.schema, input_format)]


def read_lines(
    spark: SparkSession, path: str, input_format: str = PARQUET
) -> DataFrame:
    """Read unparsed CSV lines from a Parquet table of lines or directly from the CSV files."""
    _check_format(input_format, (PARQUET, CSV))
    if input_format == CSV:
        return csv_files.read_lines(spark, path)
    return read_records(spark, path, schemas.CSV_LINES)


def stream_table(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    # The file source requires a directory unless given a glob, which can match a single file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    # Select first to fail on missing columns; ``to`` alone would fill them with nulls.
    return df if df.schema == schema else df.select(schema.names).to(schema)


def _check_format(
    input_format: str, allowed: tuple[str, ...] = DECLARED_FORMATS
) -> None:
    if input_format not in allowed:
        raise ValueError(f"input format must be one of {allowed}, not {input_format!r}")
