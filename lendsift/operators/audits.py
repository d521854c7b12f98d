"""Checks for two causes of inflated test scores: train/test overlap and target leakage."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructType

from lendsift.operators.joins import join_on_key, count_rows_per_key
from lendsift.operators.labels import get_accepted_statuses, label_from_status
from lendsift.operators.splitting import is_train, union_splits
from lendsift.reporting import create_local_dataframe
from lendsift.schemas import STATUS
from lendsift.sources.workspace import materialize

LEAKAGE_ACCURACY_THRESHOLD = 0.99


def find_overlapping_keys(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    """For each key in both splits, count train rows, test rows and test rows duplicated in train.

    Overlap is detected on the key column alone; only the matching rows are then compared in full.
    """
    keys = count_rows_per_key(train, test, key).filter("n_joined > 0").select(key)
    overlap = join_on_key(
        union_splits(train, test), materialize(keys, "shared_keys"), key, "left_semi"
    )
    row_counts = overlap.groupBy(*train.columns).agg(
        F.count_if(is_train()).alias("_n_train"),
        F.count_if(~is_train()).alias("_n_test"),
    )
    return row_counts.groupBy(key).agg(
        F.sum("_n_train").alias("n_train"),
        F.sum("_n_test").alias("n_test"),
        F.expr("sum(if(_n_train > 0, _n_test, 0)) AS n_test_copies"),
    )


def detect_target_leakage(train: DataFrame, test: DataFrame) -> DataFrame:
    """Measure each column's test accuracy when predicting the majority training label per value.

    Both splits are counted per value in one aggregation, avoiding a join on skewed values. Ties
    and values unseen in training are predicted as accepted.
    """
    label = label_from_status(get_accepted_statuses(train))
    labelled = (
        union_splits(train, test)
        .filter(F.isnotnull(STATUS))
        .withColumns({"_is_train": is_train(), "_label": label})
    )
    evaluations = (
        _evaluate_majority_predictors(labelled, columns)
        for columns in _group_columns_by_type(train.schema)
    )
    all_columns_df = create_local_dataframe(
        train.sparkSession,
        ({"column_name": name} for name in train.columns),
        "column_name string",
    )
    accuracy = F.try_divide("n_correct", "n_test")
    has_leakage = F.coalesce(accuracy >= LEAKAGE_ACCURACY_THRESHOLD, F.lit(False))
    return (
        all_columns_df.join(reduce(DataFrame.union, evaluations), "column_name", "left")
        .fillna(0)
        .withColumns({"accuracy": accuracy, "leaks": has_leakage})
    )


def _group_columns_by_type(schema: StructType) -> list[list[str]]:
    """Group columns that can share an array without lossy type coercion."""
    groups = defaultdict(list)
    for field in schema:
        is_integral = isinstance(field.dataType, IntegralType)
        groups[LongType() if is_integral else field.dataType].append(field.name)
    return list(groups.values())


def _evaluate_majority_predictors(
    labelled: DataFrame, columns: Sequence[str]
) -> DataFrame:
    values = F.posexplode(F.array(*columns)).alias("place", "value")
    value_stats = (
        labelled.select("_is_train", "_label", values)
        .groupBy("place", "value")
        .agg(
            F.expr("bool_or(_is_train) AS in_train"),
            F.expr("sum(if(_is_train, 2 * _label - 1, 0)) >= 0 AS guess_accepted"),
            F.expr("count_if(NOT _is_train AND _label = 1) AS n_accepted"),
            F.expr("count_if(NOT _is_train AND _label = 0) AS n_declined"),
        )
    )
    return value_stats.groupBy(
        F.get(F.lit(list(columns)), "place").alias("column_name")
    ).agg(
        F.expr("count_if(in_train) AS n_train_values"),
        F.expr("sum(n_accepted + n_declined) AS n_test"),
        F.expr("sum(if(guess_accepted, n_accepted, n_declined)) AS n_correct"),
    )
