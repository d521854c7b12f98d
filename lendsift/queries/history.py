"""Queries that label, join, summarise and split applications and their credit history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendsift.functions.values import try_parse_int
from lendsift.operators import portfolio
from lendsift.operators.categories import Codebook, code_column
from lendsift.operators.labels import label_from_code
from lendsift.operators.ordering import add_row_index
from lendsift.operators.splitting import union_splits
from lendsift.plans.split import run_client_split, run_join, run_ordered_split
from lendsift.schemas import APPLICANT_ID, STATUS, numeric_columns, text_columns
from lendsift.sources.tables import INFERRED_LINES, read_table, table_path
from lendsift.sources.workspace import resolve_output_path

INPUT_TABLES = ("application_record", "credit_record")


def cast_status_to_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each credit report's status as an integer, or null if it is not a valid integer."""
    credit = read_table(spark, data_dir, "credit_record")
    return credit.withColumn("status_number", try_parse_int(F.col(STATUS)))


def label_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the frequency-ranked status code and label to credit reports, dropping null statuses."""
    credit = read_table(spark, data_dir, "credit_record").filter(F.isnotnull(STATUS))
    code_col = code_column(STATUS)
    encoded_df = Codebook.fit(credit, [STATUS]).encode(credit)
    return encoded_df.select(
        *credit.columns,
        F.col(code_col).cast("int").alias("status_code"),
        label_from_code(code_col)
    )


def number_credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive row index to credit reports, ordered by applicant, month and status."""
    credit = read_table(spark, data_dir, "credit_record")
    return add_row_index(credit, [APPLICANT_ID, "months_balance", STATUS])


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched rows and fan-out in the join of applications and credit history."""
    return portfolio.join_coverage(*_read_input_tables(spark, data_dir))


def acceptance_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute acceptance rates of joined rows by income type, education, household and housing."""
    applications, credit = _read_input_tables(spark, data_dir)
    columns = [name for name in applications.columns if name.startswith("name_")]
    return portfolio.acceptance_by_category(applications, credit, columns)


def client_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly labels per applicant, including applicants with no credit history."""
    return portfolio.history_per_applicant(*_read_input_tables(spark, data_dir))


def join_applications_credit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join applications to credit reports on applicant ID, then write and return the result."""
    return run_join(
        spark, *_get_input_paths(data_dir), resolve_output_path(spark, "joined", output)
    )


def split_train_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an ordered 80/20 split of the joined rows to two CSV directories and read it back."""
    split = run_ordered_split(
        spark, *_get_input_paths(data_dir), resolve_output_path(spark, "split", output)
    )
    return union_splits(split.train, split.test)


def split_from_inferred_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the 80/20 split of two CSVs with inferred schemas as ``numbers`` and ``texts``."""
    csv_paths = table_path(data_dir, "application_csv"), table_path(
        data_dir, "credit_csv"
    )
    output = resolve_output_path(spark, "inferred_split", output)
    split = run_ordered_split(spark, *csv_paths, output, INFERRED_LINES)
    numeric_array = (
        F.array(*numeric_columns(split.train.schema))
        .cast("array<double>")
        .alias("numbers")
    )
    text_array = (
        F.array(*text_columns(split.train.schema)).cast("array<string>").alias("texts")
    )
    return union_splits(split.train, split.test).select(
        "side", numeric_array, text_array
    )


def split_by_client(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an 80/20 split grouped by applicant and return row counts per applicant and split."""
    splits = run_client_split(
        spark,
        *_get_input_paths(data_dir),
        resolve_output_path(spark, "client_split", output)
    )
    return (
        union_splits(*splits)
        .groupBy(APPLICANT_ID, "side")
        .agg(F.count("*").alias("n_rows"))
    )


def _get_input_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, name) for name in INPUT_TABLES]


def _read_input_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in INPUT_TABLES]
