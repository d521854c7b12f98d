"""Evaluate model scores independently of the fixed decision threshold.

Only rows with a label of 1 (good) or 0 (bad) and a score between 0 and 1 are included.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendsift.operators.ordering import running_totals

CUTOFFS = tuple(step / 20 for step in range(1, 20))


def ranking_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC, KS distance and Gini coefficient per group.

    ``roc_auc`` is the probability that a good row scores above a bad one, with ties counting half.
    ``ks_distance`` is the maximum difference between the two classes' score CDFs. The metrics
    are null for groups with a single class.
    """
    per_score = _count_labels(predictions, *group_cols, "score")
    cumulative_counts = running_totals(
        per_score, group_cols, ["score"], ["n_good", "n_bad"]
    )
    good_share = F.try_divide("n_good", "n_good_total")
    bad_share_below = F.try_divide(
        F.col("n_bad_so_far") - F.col("n_bad") / 2, "n_bad_total"
    )
    cdf_diff = F.expr(
        "try_divide(n_good_so_far, n_good_total) - try_divide(n_bad_so_far, n_bad_total)"
    )
    metrics = cumulative_counts.groupBy(*group_cols).agg(
        F.expr("sum(n_good + n_bad) AS n_scored"),
        F.sum(good_share * bad_share_below).alias("roc_auc"),
        F.max(F.abs(cdf_diff)).alias("ks_distance"),
    )
    return metrics.withColumn("gini", 2 * F.col("roc_auc") - 1)


def cutoff_table(
    predictions: DataFrame,
    group_cols: Sequence[str],
    cutoffs: Sequence[float] = CUTOFFS,
) -> DataFrame:
    """Compute metrics per group and cutoff, treating scores above the cutoff as accepted.

    Rows are counted once per score bucket between adjacent cutoffs, and each cutoff is evaluated
    against those counts.
    """
    cutoffs = sorted(map(float, cutoffs))
    score_bucket = F.expr(" + ".join(f"int(score > {cutoff!r}D)" for cutoff in cutoffs))
    totals = (
        _count_labels(predictions, *group_cols, score_bucket.alias("n_passed"))
        .select("*", F.posexplode(F.lit(cutoffs)).alias("place", "cutoff"))
        .groupBy(*group_cols, "cutoff")
        .agg(
            F.expr("sum(n_good + n_bad) AS n_scored"),
            F.expr("sum(if(place < n_passed, n_good + n_bad, 0)) AS n_accepted"),
            F.expr("sum(if(place < n_passed, n_bad, 0)) AS n_false_accepts"),
            F.expr("sum(if(place < n_passed, 0, n_good)) AS n_false_rejects"),
        )
    )
    return totals.selectExpr(
        "*",
        "try_divide(n_false_accepts, n_accepted) AS bad_rate",
        "(n_scored - n_false_accepts - n_false_rejects) / n_scored AS accuracy",
    )


def _count_labels(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    return (
        predictions.filter("label IN (0, 1) AND score BETWEEN 0 AND 1")
        .groupBy(*group_cols)
        .agg(
            F.expr("count_if(label = 1) AS n_good"),
            F.expr("count_if(label = 0) AS n_bad"),
        )
    )
