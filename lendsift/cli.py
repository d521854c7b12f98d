"""Command-line interface: one subcommand per job, with options derived from its signature."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from lendsift import schemas
from lendsift.operators.classifiers import CLASSIFIERS
from lendsift.operators.reduction import SELECTORS
from lendsift.plans import cleaning, experiment, scoring, split
from lendsift.plans.approval import run_approval
from lendsift.plans.end_to_end import run_end_to_end
from lendsift.plans.export import run_export
from lendsift.plans.ingest import run_ingest
from lendsift.plans.refresh import run_refresh
from lendsift.plans.upsert import run_upsert
from lendsift.queries.catalog import discover_queries
from lendsift.reporting import logger
from lendsift.session import build_session
from lendsift.sources.locations import Location
from lendsift.sources.tables import INPUT_FORMATS
from lendsift.streaming import credit, decisions, forms

INPUT_SCHEMAS = {"applications": schemas.APPLICATION, "credit": schemas.CREDIT}


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    save_as: str | None = None,
    show_rows: int = 40,
) -> None:
    """Run a named query over a folder of tables, and show or store its result."""
    result_df = discover_queries()[name](spark, data_dir)
    if save_as:
        Location(spark, save_as).create_table(result_df)
    else:
        result_df.show(show_rows, truncate=40)


JOBS: dict[str, Callable[..., Any]] = {
    "ingest": run_ingest,
    "export": run_export,
    "upsert": run_upsert,
    "drop-sparse-columns": cleaning.run_sparse_column_removal,
    "validate-vectors": cleaning.run_vector_validation,
    "join": split.run_join,
    "split": split.run_ordered_split,
    "split-by-client": split.run_client_split,
    "approve": run_approval,
    "experiment": experiment.run_experiment,
    "select": experiment.run_model_selection,
    "predict": scoring.run_prediction,
    "refresh": run_refresh,
    "end-to-end": run_end_to_end,
    "train": scoring.run_training,
    "score": scoring.run_scoring,
    "train-and-score": scoring.run_training_and_scoring,
    "stream-lines": credit.run_line_ingest,
    "stream-balance": credit.run_label_balance,
    "stream-vectors": forms.run_form_preparation,
    "stream-decisions": forms.run_form_scoring,
    "stream-categories": forms.run_category_watch,
    "stream-accuracy": decisions.run_daily_accuracy,
    "query": run_query,
}

OPTIONS: dict[str, dict[str, Any]] = {
    "applications": {"help": "the application forms"},
    "classifier": {
        "help": "boosted trees, random forest or perceptron",
        "choices": CLASSIFIERS,
    },
    "classifiers": {
        "help": "the classifiers to try",
        "choices": CLASSIFIERS,
        "nargs": "+",
    },
    "credit": {"help": "the monthly credit reports"},
    "data_dir": {"help": "a folder that holds the tables as <name>.parquet"},
    "extract": {"help": "rows with the columns of the train extract, the status aside"},
    "feed": {"help": "Parquet files of arriving forms"},
    "input_format": {"help": "how the inputs are stored", "choices": INPUT_FORMATS},
    "lines": {"help": "Parquet files of arriving CSV lines"},
    "log": {"help": "Parquet files of logged decisions"},
    "model": {"help": "the folder of a saved model"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(discover_queries()),
        "metavar": "NAME",
    },
    "output": {"help": "the folder to write"},
    "save_as": {"help": "a new Parquet table for the whole result"},
    "save_model": {"help": "also save the trained model", "action": "store_true"},
    "schema": {"help": "what the delivery holds", "choices": INPUT_SCHEMAS},
    "selector": {"help": "how the features are reduced", "choices": SELECTORS},
    "selectors": {"help": "the reductions to try", "choices": SELECTORS, "nargs": "+"},
    "show_rows": {"help": "how many rows to show", "type": int},
    "size": {"help": "the number of entries of a usable vector", "type": int},
    "source": {"help": "delivered CSV files, or a table of their lines"},
    "table": {"help": "a Parquet table"},
    "test": {"help": "the test extract"},
    "train": {"help": "the train extract"},
    "train_share": {"help": "the share of the rows that train gets", "type": float},
    "vectors": {"help": "a Parquet table with the column features"},
    # Pace fields.
    "files_per_batch": {"help": "the most files that a batch takes", "type": int},
    "interval": {"help": "keep running, with a batch every e.g. '1 minute'"},
    # Hyperparameters fields.
    "slice_positions": {
        "help": "the features that slice keeps",
        "type": int,
        "nargs": "+",
    },
    "n_components": {"help": "the principal components that pca keeps", "type": int},
    "n_top_features": {"help": "the features that univariate keeps", "type": int},
    "max_depth": {"help": "the most rules on the way to a leaf", "type": int},
    "n_boosted_trees": {"help": "the trees of gbt", "type": int},
    "boosting_step": {"help": "the weight of each further boosted tree", "type": float},
    "max_categories": {
        "help": "the most values that a category of gbt has",
        "type": int,
    },
    "n_forest_trees": {"help": "the trees of rf", "type": int},
    "hidden_layers": {
        "help": "the units in each hidden layer of mlp",
        "type": int,
        "nargs": "+",
    },
    "max_iterations": {"help": "the most iterations of mlp", "type": int},
    "seed": {"help": "the seed of all random choices", "type": int},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "lendsift", description="Credit-approval modelling on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        help="a Spark setting; may be repeated",
        metavar="KEY=VALUE",
        type=_parse_setting,
        action="append",
        default=[],
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "'")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter, default in _get_job_defaults(job).items():
            _add_option(subparser, parameter, default)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code. Reports are logged as JSON lines."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    spark_conf = options.pop("conf")
    if "schema" in options:
        options["schema"] = INPUT_SCHEMAS[options["schema"]]
    for name, default in _get_job_defaults(job).items():
        if dataclasses.is_dataclass(default):
            fields = {
                field: options.pop(field) for field in dataclasses.asdict(default)
            }
            options[name] = dataclasses.replace(default, **fields)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        job(build_session(master, dict(spark_conf)), **options)
    except (FileExistsError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    return 0


def _get_job_defaults(job: Callable[..., Any]) -> dict[str, Any]:
    """Map each job parameter, excluding the Spark session, to its default value."""
    _, *parameters = inspect.signature(job).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a CLI option for a parameter, or one per field if its default is a dataclass."""
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
        return
    option = {
        **OPTIONS[name],
        "default": default,
        "required": default is inspect.Parameter.empty,
    }
    if default and not option["required"]:
        option["help"] += " (default: %(default)s)"
    parser.add_argument(f"--{name.replace('_', '-')}", **option)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
