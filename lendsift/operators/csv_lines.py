"""Validate raw CSV lines (``file_name`` and ``line_text``) against a schema.

Each line is skipped, accepted or rejected independently, so validation needs no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendsift.functions import csv_text
from lendsift.sources.workspace import materialize


def parse_valid_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return ``file_name`` and the typed fields of each line that matches the schema."""
    valid_lines = _filter_data_lines(lines, schema).filter(
        csv_text.matches_schema(_line(), schema)
    )
    fields = valid_lines.select(
        "file_name", csv_text.split_fields(_line()).alias("_fields")
    )
    return fields.select("file_name", *csv_text.cast_fields("_fields", schema))


def get_rejected_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return lines that fail validation, with the ``reason`` and offending ``column_name``."""
    rejected = _filter_data_lines(lines, schema).filter(
        ~csv_text.matches_schema(_line(), schema)
    )
    with_reason = rejected.withColumn(
        "_rejection", csv_text.rejection_reason(_line(), schema)
    )
    return with_reason.select(*lines.columns, "_rejection.*")


def count_lines_per_file(lines: DataFrame, schema: StructType) -> DataFrame:
    """Count the total, skipped, rejected and loaded lines in each file."""
    is_skipped = csv_text.is_skipped(_line(), schema)
    counts = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_skipped).alias("n_skipped"),
        F.count_if(~is_skipped & ~csv_text.matches_schema(_line(), schema)).alias(
            "n_rejected"
        ),
    )
    return counts.withColumn("n_loaded", F.expr("n_lines - n_skipped - n_rejected"))


def infer_types(lines: DataFrame, schema: StructType) -> DataFrame:
    """Infer each column's narrowest type per file and its common type across all files.

    Only the schema's column names and column count are used.
    """
    well_formed = _filter_data_lines(lines, schema).filter(
        csv_text.has_field_count(_line(), len(schema))
    )
    fields = F.posexplode(csv_text.split_fields(_line())).alias("place", "content")
    file_types = (
        well_formed.select("file_name", fields)
        .withColumn("rank", csv_text.type_rank(F.col("content")))
        .groupBy("file_name", "place")
        .agg(F.count("rank").alias("n_values"), F.max("rank").alias("file_rank"))
    )
    file_types = materialize(file_types, "types_per_file")
    common_types = file_types.groupBy("place").agg(
        F.max("file_rank").alias("common_rank")
    )
    return file_types.join(F.broadcast(common_types), "place").select(
        "file_name",
        F.get(F.lit(schema.names), "place").alias("column_name"),
        "n_values",
        csv_text.type_name(F.col("file_rank")).alias("file_type"),
        F.coalesce(csv_text.type_name(F.col("common_rank")), F.lit("string")).alias(
            "common_type"
        ),
    )


def _line() -> Column:
    return F.col("line_text")


def _filter_data_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.filter(~csv_text.is_skipped(_line(), schema))
