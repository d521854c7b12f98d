"""Train and save a model once, then load it to score new data."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from lendsift import schemas
from lendsift.hyperparameters import ALL_NUMERIC, Hyperparameters
from lendsift.operators.models import ExtractModel, FormModel
from lendsift.plans.inputs import load_pending
from lendsift.reporting import log_report
from lendsift.sources.job_folder import REPORT_FILE, open_job_folder
from lendsift.sources.locations import Location
from lendsift.sources.tables import read_extract, read_records


def run_training(
    spark: SparkSession,
    train: str,
    output: str,
    classifier: str = "gbt",
    input_format: str = "parquet",
    settings: Hyperparameters = ALL_NUMERIC,
) -> None:
    """Train on application form answers, and save the category encodings and classifier."""
    with Location(spark, output).publishing() as staging:
        model = FormModel.fit(
            read_extract(spark, train, input_format), classifier, settings
        )
        model.save(staging)
    log_report("training", **model.classifier.describe())


def run_scoring(
    spark: SparkSession,
    model: str,
    applications: str,
    output: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score every application with a saved ``FormModel`` and write the results to a new table."""
    applications_df = read_records(
        spark, applications, schemas.APPLICATION, input_format
    )
    decisions = FormModel.load(Location(spark, model)).decide(applications_df)
    return Location(spark, output).create_table(decisions)


def run_training_and_scoring(
    spark: SparkSession,
    train: str,
    applications: str,
    output: str,
    classifier: str = "gbt",
    input_format: str = "parquet",
    settings: Hyperparameters = ALL_NUMERIC,
) -> DataFrame:
    """Train and save a form ``model``, then reload it to write the ``decisions`` table.

    A rerun after an interruption skips completed steps.
    """
    job_params = {
        "classifier": classifier,
        "input_format": input_format,
        **asdict(settings),
    }
    folder = open_job_folder(
        spark, output, [train, applications], job="scoring", **job_params
    )
    model_dir = folder / "model"
    decisions_dir = folder / "decisions"
    if not model_dir.exists():
        run_training(spark, train, model_dir.path, classifier, input_format, settings)
    if decisions_dir.exists():
        return decisions_dir.read_table()
    return run_scoring(
        spark, model_dir.path, applications, decisions_dir.path, input_format
    )


def run_prediction(
    spark: SparkSession,
    model: str,
    extract: str,
    output: str,
    input_format: str = "parquet",
) -> DataFrame:
    """Score an extract with a saved ``ExtractModel`` and write all rows to ``decisions``.

    No status is required. Rows with missing features or unseen categories have ``scored`` set to
    false and the reason in ``blocked_by``. A rerun returns the existing table.
    """
    inputs = [model, extract]
    folder = open_job_folder(
        spark, output, inputs, job="prediction", input_format=input_format
    )
    saved_model = ExtractModel.load(Location(spark, model))
    df = load_pending(
        folder / "inputs", extract, input_format, saved_model.preparation.layout
    )
    decisions = (folder / "decisions").publish_table(saved_model.decide(df))
    counts = decisions.selectExpr(
        "count_if(scored) n_scored", "count_if(NOT scored) n_unscored"
    )
    log_report(
        "prediction",
        **(folder / REPORT_FILE).publish_json(lambda: counts.first().asDict())
    )
    return decisions
