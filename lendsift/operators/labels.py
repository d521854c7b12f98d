"""The acceptance label: 1 for the two most frequent statuses, 0 for all others."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.operators.splitting import is_train, union_splits
from lendsift.reporting import create_local_dataframe
from lendsift.schemas import STATUS

N_ACCEPTED_STATUSES = 2


def get_accepted_statuses(df: DataFrame, weight: Column | None = None) -> list[str]:
    """Return the most frequent non-null statuses, breaking ties in code point order.

    For pre-aggregated input, ``weight`` is the number of records each row represents.
    """
    frequency = F.count("*") if weight is None else F.sum(weight)
    counts = (
        df.filter(F.isnotnull(STATUS)).groupBy(STATUS).agg(frequency.alias("frequency"))
    )
    top_statuses = counts.orderBy(F.desc("frequency"), STATUS).limit(
        N_ACCEPTED_STATUSES
    )
    return [row[STATUS] for row in top_statuses.collect()]


def label_from_status(accepted_statuses: Sequence[str]) -> Column:
    """Derive the label from the status; a null status gives a null label."""
    is_accepted = F.col(STATUS).isin(list(accepted_statuses))
    return F.when(F.isnotnull(STATUS), is_accepted.cast("int")).alias("label")


def label_from_code(status_code_col: str) -> Column:
    """Derive the label from the frequency-ranked status code; a null code gives a null label."""
    return (F.col(status_code_col) < N_ACCEPTED_STATUSES).cast("int").alias("label")


def label_balance(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the row count and share per split and label, for statuses seen in training.

    ``label_index`` is 0 for the training majority class (label 0 on a tie) and 1 otherwise.
    """
    statuses = union_splits(train.select(STATUS), test.select(STATUS)).filter(
        F.isnotnull(STATUS)
    )
    counts = statuses.groupBy(STATUS).agg(
        F.count_if(is_train()).alias("train"), F.count_if(~is_train()).alias("test")
    )
    per_label = (
        counts.filter("train > 0")
        .groupBy(label_from_status(get_accepted_statuses(train)))
        .agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    )
    label_counts = per_label.orderBy(F.desc("train"), "label").limit(2).collect()
    balance = [
        {
            "side": split,
            "label": row["label"],
            "label_index": index,
            "n_rows": row[split],
            "label_share": row[split] / sum(other[split] for other in label_counts),
        }
        for split in ("train", "test")
        for index, row in enumerate(label_counts)
        if row[split]
    ]
    ddl = "side string, label int, label_index int, n_rows bigint, label_share double"
    return create_local_dataframe(train.sparkSession, balance, ddl)
