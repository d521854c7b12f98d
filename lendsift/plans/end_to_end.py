"""End-to-end pipeline, from two raw CSV datasets to an evaluated model."""

from dataclasses import asdict
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lendsift import schemas
from lendsift.concurrency import run_concurrently
from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.plans.approval import train_and_predict
from lendsift.plans.extracts import prepare_extracts
from lendsift.plans.ingest import IngestedDataset, run_ingest
from lendsift.plans.split import write_ordered_split
from lendsift.reporting import log_report
from lendsift.sources.job_folder import REPORT_FILE, open_job_folder
from lendsift.sources.workspace import scratch_space


def run_end_to_end(
    spark: SparkSession,
    applications: str,
    credit: str,
    output: str,
    input_format: str = "parquet",
    save_model: bool = False,
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> dict[str, Any]:
    """Ingest, split, prepare, train and evaluate, then report row counts for each stage.

    The stages write the folders ``applications``, ``credit``, ``split``, ``preparation`` and
    ``result``, and each reads only the persisted output of the previous stage. An interrupted run
    resumes from the first incomplete stage.
    """
    inputs = [applications, credit]
    folder = open_job_folder(
        spark,
        output,
        inputs,
        job="end to end",
        save_model=save_model,
        **asdict(settings),
    )

    def ingest(name: str, source: str, schema: StructType) -> IngestedDataset:
        return run_ingest(spark, source, schema, (folder / name).path, input_format)

    forms, history = run_concurrently(
        spark,
        lambda: ingest("applications", applications, schemas.APPLICATION),
        lambda: ingest("credit", credit, schemas.CREDIT),
    )
    split = write_ordered_split(
        forms.records.drop("file_name"),
        history.records.drop("file_name"),
        folder / "split",
    )
    if not (folder / "result").exists():
        with scratch_space(spark) as scratch:
            extracts = prepare_extracts(*split.parsed(scratch), folder / "preparation")
            train_and_predict(
                extracts, folder / "result", save_model=save_model, settings=settings
            )
    metrics = (folder / "result" / "facts.json").read_json()
    metric_names = ("n_train", "n_test", "n_test_accepted", "n_correct", "test_error")
    summary = log_report(
        "end to end",
        n_applications=forms.n_accepted,
        n_credit=history.n_accepted,
        n_rejected=forms.n_rejected + history.n_rejected,
        n_joined=split.shapes["joined"]["n_rows"],
        **{name: metrics[name] for name in metric_names},
    )
    return (folder / REPORT_FILE).publish_json(lambda: summary)
