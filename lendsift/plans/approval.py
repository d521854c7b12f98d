"""The main job: train one feature selector and classifier pair, and score the test set."""

from dataclasses import asdict, replace

from pyspark.sql import SparkSession

from lendsift.hyperparameters import DEFAULT_HYPERPARAMETERS, Hyperparameters
from lendsift.plans.extracts import PreparedExtracts, describe_side, prepare_extracts
from lendsift.plans.inputs import load_extracts
from lendsift.plans.trials import Outcome, Trial, run_trials
from lendsift.reporting import log_report
from lendsift.sources.job_folder import open_job_folder
from lendsift.sources.locations import Location


def run_approval(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    selector: str = "pca",
    classifier: str = "gbt",
    input_format: str = "parquet",
    save_model: bool = False,
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> Outcome:
    """Fit one selector and classifier on the train extract and score the test extract.

    The stages write the folders ``inputs`` (for CSV), ``preparation`` and ``result``; a rerun
    skips completed stages.
    """
    options = {"selector": selector, "classifier": classifier, "save_model": save_model}
    job_params = {"input_format": input_format, **options, **asdict(settings)}
    folder = open_job_folder(spark, output, [train, test], job="approval", **job_params)
    splits = load_extracts(folder / "inputs", train, test, input_format)
    extracts = prepare_extracts(*splits, folder / "preparation")
    return train_and_predict(extracts, folder / "result", **options, settings=settings)


def train_and_predict(
    extracts: PreparedExtracts,
    folder: Location,
    selector: str = "pca",
    classifier: str = "gbt",
    save_model: bool = False,
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> Outcome:
    """Train, then write ``predictions``, metrics and optionally the ``model`` to ``folder``."""

    def save_trial(trial: Trial) -> None:
        with folder.publishing() as staging:
            predictions = (staging / "predictions").create_table(trial.predictions)
            (staging / "facts.json").write_json(
                replace(trial, predictions=predictions).measure()
            )
            if save_model:
                trial.model.save(staging / "model")

    if not folder.exists():
        run_trials(extracts, [(selector, classifier)], settings, save_trial)
    outcome = Outcome.load(folder)
    metrics = outcome.facts
    log_report(
        "prepared extracts",
        train=describe_side(
            metrics["n_train"], metrics["n_train_accepted"], extracts.n_features
        ),
        test=describe_side(
            metrics["n_test"], metrics["n_test_accepted"], extracts.n_features
        ),
    )
    log_report("approval", **metrics)
    return outcome
