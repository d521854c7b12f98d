"""Integration tests for the model jobs: inputs, reports, model persistence and recovery."""

import pytest
from pyspark.sql import functions as F
from lendsift.operators.completeness import empty_text_to_null
from lendsift.operators.preparation import Layout, Preparation
from lendsift.operators.splitting import SPLIT_NAMES
from lendsift.plans.approval import run_approval
from lendsift.plans.end_to_end import run_end_to_end
from lendsift.plans.export import run_export
from lendsift.plans.scoring import (
    run_prediction,
    run_training,
    run_training_and_scoring,
)
from lendsift.queries import preparation_sql
from lendsift.queries.preparation import prepare_features
from lendsift.sources.tables import table_path
from tests.support import (
    FAST_HYPERPARAMETERS,
    assert_same_rows,
    get_modification_times,
    create_dataframe,
    recorded_scans,
    run_sql,
    stopping_at,
)


@pytest.fixture(scope="module")
def extracts(small_tables):
    return [table_path(small_tables, name) for name in ("train_record", "test_record")]


def test_approval_reports_split_counts_model_size_and_test_error(
    spark, small_tables, extracts, folder, reported
):
    predictions = run_approval(
        spark, *extracts, folder.path, settings=FAST_HYPERPARAMETERS
    ).predictions
    prepare_features(spark, small_tables)
    approval_report, preparation_report = reported("prepared extracts")
    assert approval_report == preparation_report
    counts_sql = (
        f"SELECT side, count(*), sum(label) FROM ({preparation_sql.PREPARED_FEATURES})"
    )
    assert_same_rows(
        [
            (split, stats["n_rows"], stats["n_accepted"])
            for split, stats in approval_report.items()
        ],
        run_sql(f"{counts_sql} GROUP BY side", small_tables),
    )
    [metrics] = reported("approval")
    assert (metrics["n_trees"], metrics["n_classes"], metrics["n_features"]) == (
        2,
        2,
        3,
    )
    [error_rate] = predictions.selectExpr("avg(int(label != prediction))").first()
    assert metrics["test_error"] == pytest.approx(error_rate)


def test_csv_predictions_match_parquet_with_empty_strings_as_null(
    spark, extracts, folder
):
    for split, path in zip(SPLIT_NAMES, extracts):
        run_export(spark, path, (folder / "csv-multiline" / split).path)
        (folder / "parquet" / split).create_table(
            empty_text_to_null(spark.read.parquet(path))
        )

    def get_predictions(fmt):
        paths = [(folder / fmt / name).path for name in (*SPLIT_NAMES, "out")]
        return run_approval(
            spark, *paths, input_format=fmt, settings=FAST_HYPERPARAMETERS
        ).predictions

    assert_same_rows(get_predictions("csv-multiline"), get_predictions("parquet"))


def test_predictions_are_independent_of_other_test_rows(spark, extracts, folder):
    baseline = run_approval(
        spark, *extracts, (folder / "alone").path, settings=FAST_HYPERPARAMETERS
    )
    test_df = spark.read.parquet(extracts[1])
    extra_df = test_df.withColumns(
        {
            "row_id": -1 - test_df.row_id,
            "amt_income": -test_df.amt_income,
            "status": F.lit("1"),
        }
    )
    (folder / "test").create_table(test_df.union(extra_df))
    inputs = [extracts[0], (folder / "test").path]
    augmented = run_approval(
        spark, *inputs, (folder / "out").path, settings=FAST_HYPERPARAMETERS
    )
    assert_same_rows(augmented.predictions.filter("row_id >= 0"), baseline.predictions)


def test_features_exclude_keys_status_and_unsupported_types(spark):
    df = create_dataframe(
        spark,
        [],
        "row_id bigint, id bigint, town string, status string, at date, x int",
    )
    assert Layout.of(df.schema).describe() == {
        "feature_names": ["x", "town_facto"],
        "left_out": ["id", "status", "at"],
    }
    with pytest.raises(ValueError, match="target"):
        Preparation.fit(df.drop("status"))


def test_pending_csv_rows_are_output_exactly_once_after_failure(
    spark, small_tables, extracts, folder, reported
):
    run_approval(
        spark,
        *extracts,
        (folder / "job").path,
        save_model=True,
        settings=FAST_HYPERPARAMETERS,
    )
    pending = run_export(
        spark, table_path(small_tables, "pending_record"), (folder / "csv").path
    )
    paths = [(folder / name).path for name in ("job/result/model", "csv", "out")]
    with stopping_at("_report.json"):
        run_prediction(spark, *paths, "csv-multiline")
    decisions = run_prediction(spark, *paths, "csv-multiline")
    assert_same_rows(decisions.select(pending.columns), pending)
    n_scored = decisions.dropna(subset="prediction").count()
    assert reported("prediction") == [
        {"n_scored": n_scored, "n_unscored": pending.count() - n_scored}
    ]


def test_scoring_resumes_from_saved_model(spark, small_tables, extracts, folder):
    inputs = [extracts[0], table_path(small_tables, "application_record"), folder.path]
    with stopping_at("decisions"):
        run_training_and_scoring(spark, *inputs, settings=FAST_HYPERPARAMETERS)
    model_mtimes = get_modification_times((folder / "model").path)
    resumed, rerun = (
        run_training_and_scoring(spark, *inputs, settings=FAST_HYPERPARAMETERS)
        for _ in range(2)
    )
    assert_same_rows(resumed, rerun)
    assert resumed.count() == spark.read.parquet(inputs[1]).count()
    assert get_modification_times((folder / "model").path) == model_mtimes


def with_flipped_labels(df):
    """Replace the two most common statuses with rare ones, and vice versa."""
    common, rare = (
        F.lit(list(codes))[F.col("row_id") % len(codes)] for codes in ("P0", "12345N")
    )
    is_common = F.col("status").isin("P", "0")
    return df.withColumn("status", F.when(is_common, rare).otherwise(common))


def test_pipeline_scans_each_csv_split_once(spark, small_tables, folder):
    inputs = [
        table_path(small_tables, name) for name in ("application_csv", "credit_csv")
    ]
    with recorded_scans(spark) as scans:
        run_end_to_end(spark, *inputs, folder.path, settings=FAST_HYPERPARAMETERS)
    assert [
        sum(f"/split/{split}" in path for path, _ in scans) for split in SPLIT_NAMES
    ] == [1, 1]


def test_saved_model_is_not_overwritten(spark, extracts, folder):
    run_training(
        spark, extracts[0], (folder / "model").path, "rf", settings=FAST_HYPERPARAMETERS
    )
    with pytest.raises(FileExistsError):
        run_training(spark, extracts[0], (folder / "model").path)


def test_pipeline_resumes_after_each_failure_with_same_counts(
    spark, small_tables, folder
):
    inputs = [
        table_path(small_tables, name) for name in ("application_csv", "credit_csv")
    ]

    def run_pipeline(name):
        return run_end_to_end(
            spark, *inputs, (folder / name).path, settings=FAST_HYPERPARAMETERS
        )

    mtimes = {}
    for stage in ("credit/records", "split/test", "result"):
        with stopping_at(stage):
            run_pipeline("stopped")
        mtimes = get_modification_times((folder / "stopped").path) | mtimes
    assert run_pipeline("stopped") == run_pipeline("unbroken")
    assert mtimes.items() < get_modification_times((folder / "stopped").path).items()
