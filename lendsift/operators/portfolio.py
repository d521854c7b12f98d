"""Reports on applications and their credit history.

No report computes the full join. Credit history is pre-aggregated per applicant, which reduces
the house account (a hot key) to a few rows before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendsift.operators.joins import join_on_key, count_rows_per_key
from lendsift.operators.labels import get_accepted_statuses, label_from_status
from lendsift.schemas import APPLICANT_ID, STATUS
from lendsift.sources.workspace import materialize


def joined_shape(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """Return the ``n_rows`` and ``n_columns`` that a join on applicant ID would produce."""
    return count_rows_per_key(applications, credit, APPLICANT_ID).agg(
        F.coalesce(F.sum("n_joined"), F.lit(0)).alias("n_rows"),
        F.lit(len(applications.columns) + len(credit.columns) - 1).alias("n_columns"),
    )


def join_coverage(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """Count applicants and rows by join outcome: unmatched, matched once or fanned out."""
    match_kind = (
        F.when(F.isnull(APPLICANT_ID), "null_id")
        .when(F.col("n_right") == 0, "application_only")
        .when(F.col("n_left") == 0, "credit_only")
        .when(F.col("n_left") == 1, "one_application")
        .otherwise("several_applications")
    )
    return (
        count_rows_per_key(applications, credit, APPLICANT_ID)
        .groupBy(match_kind.alias("match_kind"))
        .agg(
            F.count(APPLICANT_ID).alias("n_ids"),
            F.sum("n_left").alias("n_application_rows"),
            F.sum("n_right").alias("n_credit_rows"),
            F.sum("n_joined").alias("n_joined_rows"),
            F.max("n_joined").alias("max_joined_rows"),
        )
    )


def acceptance_by_category(
    applications: DataFrame, credit: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count joined rows, applicants and accepted rows per value of the given application columns.

    The accepted statuses are the most frequent ones among the joined rows.
    """
    grouped_credit = credit.filter(F.isnotnull(STATUS)).groupBy(APPLICANT_ID, STATUS)
    application_counts = applications.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("n_forms")
    )
    history = grouped_credit.agg(F.count("*").alias("n_reports")).join(
        application_counts, APPLICANT_ID
    )
    history = materialize(history, "status_counts")
    accepted_statuses = get_accepted_statuses(
        history, weight=F.col("n_forms") * F.col("n_reports")
    )

    per_applicant = history.groupBy(APPLICANT_ID).agg(
        F.max("n_forms").alias("n_forms"),
        F.sum("n_reports").alias("n_reports"),
        F.sum(F.col("n_reports") * label_from_status(accepted_statuses)).alias(
            "n_accepted"
        ),
    )
    attributes = applications.select(APPLICANT_ID, *columns)
    # Only applicants with multiple applications can be counted twice and need a distinct count.
    has_one_application = F.col("n_forms") == 1
    n_clients = F.count_if(has_one_application) + F.count_distinct(
        F.when(~has_one_application, F.col(APPLICANT_ID))
    )
    return (
        join_on_key(attributes, per_applicant, APPLICANT_ID, unique_right=True)
        .select("*", F.posexplode(F.array(*columns)).alias("place", "category"))
        .groupBy(F.get(F.lit(list(columns)), "place").alias("column_name"), "category")
        .agg(
            F.sum("n_reports").alias("n_rows"),
            n_clients.alias("n_clients"),
            F.sum("n_accepted").alias("n_accepted"),
        )
        .withColumn("accepted_share", F.col("n_accepted") / F.col("n_rows"))
    )


def history_per_applicant(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """Count reports, distinct months and accepted reports per applicant (0 if no history).

    Months are aggregated into 64-bit bitmaps, so each task shuffles one or two rows per
    applicant, whereas a distinct count would shuffle one per month.
    """
    month_index = "-bigint(months_balance)"
    per_block = (
        credit.filter(F.isnotnull(STATUS))
        .groupBy(APPLICANT_ID, F.expr(f"shiftright({month_index}, 6) AS block"))
        .agg(
            F.count("*").alias("n_reports"),
            F.expr(
                f"bit_count(bit_or(shiftleft(1L, int({month_index} & 63)))) AS n_months"
            ),
            F.sum(label_from_status(get_accepted_statuses(credit))).alias("n_accepted"),
        )
    )
    count_cols = ["n_reports", "n_months", "n_accepted"]
    history = per_block.groupBy(APPLICANT_ID).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return (
        applications.select(APPLICANT_ID)
        .dropna()
        .distinct()
        .join(history, APPLICANT_ID, "left")
        .fillna(0, count_cols)
        .withColumn("accepted_share", F.try_divide("n_accepted", "n_reports"))
    )
