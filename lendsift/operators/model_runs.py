"""Compare past model runs using the run registry and prediction log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendsift.operators.evaluation import (
    confusion_counts,
    is_correct,
    is_evaluable,
    overall_metrics,
)
from lendsift.operators.joins import join_on_key
from lendsift.schemas import APPLICANT_ID


def metrics_per_run(runs: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return every registered run with its metrics, null if it has no evaluable predictions."""
    metrics = overall_metrics(confusion_counts(log_df, ["run_id"]), ["run_id"])
    return runs.join(metrics, "run_id", "left").fillna(0, "n_judged")


def best_run_per_experiment(runs: DataFrame, log_df: DataFrame) -> DataFrame:
    """Return each experiment's most accurate run, with tie count and runner-up accuracy.

    Ties are broken by the lowest run ID.
    """
    accuracy = (F.count_if(is_correct()) / F.count("*")).alias("accuracy")
    scored_runs = runs.join(
        log_df.filter(is_evaluable()).groupBy("run_id").agg(accuracy), "run_id"
    )
    experiment_window = Window.partitionBy("experiment_id")
    rank_window = experiment_window.orderBy(F.desc("accuracy"), "run_id")
    ranked_runs = scored_runs.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "n_runs": F.count("*").over(experiment_window),
            "n_tied": F.count("*").over(experiment_window.orderBy(F.desc("accuracy"))),
            "runner_up_accuracy": F.lead("accuracy").over(rank_window),
        }
    )
    return ranked_runs.filter("place = 1").drop("place")


def daily_accuracy(log_df: DataFrame) -> DataFrame:
    """Compute accuracy, false accepts and false rejects per run and day. Supports streaming."""
    return (
        log_df.groupBy("run_id", F.col("scored_at").cast("date").alias("scored_day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_evaluable()).alias("n_judged"),
            F.count_if(is_evaluable() & is_correct()).alias("n_correct"),
            F.expr("count_if(label = 0 AND prediction = 1) AS n_false_accepts"),
            F.expr("count_if(label = 1 AND prediction = 0) AS n_false_rejects"),
        )
        .withColumn("accuracy", F.try_divide("n_correct", "n_judged"))
    )


def accuracy_by_attribute(
    log_df: DataFrame, applications: DataFrame, attribute: str
) -> DataFrame:
    """Compute accuracy and acceptance counts per run and value of an application column.

    Applicants with multiple applications use their minimum value to avoid double counting.
    """
    predictions = log_df.filter(is_evaluable()).select(
        "run_id",
        APPLICANT_ID,
        is_correct().alias("is_correct"),
        F.expr("prediction = 1 AS accepts"),
    )
    attributes = applications.groupBy(APPLICANT_ID).agg(
        F.min(attribute).alias(attribute)
    )
    return (
        join_on_key(predictions, attributes, APPLICANT_ID, "left")
        .groupBy("run_id", attribute)
        .agg(
            F.count("*").alias("n_judged"),
            F.count_if("is_correct").alias("n_correct"),
            F.count_if("accepts").alias("n_accepted"),
        )
        .withColumn("accuracy", F.col("n_correct") / F.col("n_judged"))
    )


def pairwise_agreement(runs: DataFrame, log_df: DataFrame) -> DataFrame:
    """Compare each pair of runs in an experiment on the applicants that both scored.

    To avoid a per-applicant self-join, each applicant's predictions are collected into a pattern
    with one entry per run in the experiment. Identical patterns are counted, and runs are
    compared only within the distinct patterns.
    """
    experiments = runs.select("run_id", "experiment_id")
    predictions = join_on_key(
        _get_latest_predictions(log_df), experiments, "run_id", unique_right=True
    )
    pattern = F.sort_array(F.collect_list(F.struct("run_id", "prediction", "is_right")))
    pattern_counts = (
        predictions.groupBy("experiment_id", APPLICANT_ID)
        .agg(pattern.alias("pattern"))
        .filter(F.size("pattern") > 1)
        .groupBy("experiment_id", "pattern")
        .agg(F.count("*").alias("n"))
    )
    run_pairs = pattern_counts.selectExpr(
        "*", "posexplode(pattern) AS (place, a)"
    ).selectExpr(
        "experiment_id",
        "n",
        "a",
        "explode(slice(pattern, place + 2, size(pattern))) AS b",
    )
    return run_pairs.groupBy(
        "experiment_id",
        F.col("a.run_id").alias("run_a"),
        F.col("b.run_id").alias("run_b"),
    ).agg(
        F.expr("sum(n) AS n_both"),
        F.expr("sum(if(a.prediction = b.prediction, n, 0)) AS n_agree"),
        F.expr("sum(if(a.is_right AND NOT b.is_right, n, 0)) AS n_only_a_right"),
        F.expr("sum(if(b.is_right AND NOT a.is_right, n, 0)) AS n_only_b_right"),
    )


def _get_latest_predictions(log_df: DataFrame) -> DataFrame:
    """Return the latest evaluable ``prediction`` and ``is_right`` flag per run and applicant."""
    prediction_record = F.struct(
        "scored_at",
        "log_id",
        F.col("prediction").cast("tinyint").alias("prediction"),
        is_correct().alias("is_right"),
    )
    return (
        log_df.filter(is_evaluable() & F.isnotnull(APPLICANT_ID))
        .groupBy("run_id", APPLICANT_ID)
        .agg(F.max(prediction_record).alias("latest"))
        .select("run_id", APPLICANT_ID, "latest.prediction", "latest.is_right")
    )
