"""Output directory management for resumable jobs."""

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession

from lendsift.sources.locations import Location

MANIFEST_FILE = "_inputs.json"
REPORT_FILE = "_report.json"


def open_job_folder(
    spark: SparkSession, output: str, inputs: Sequence[str], **settings: Any
) -> Location:
    """Initialize ``output`` for a new job, or reopen it to resume an existing one.

    The first run records its inputs and settings in a manifest. A run that doesn't match the
    manifest is rejected, because it would reuse completed stages computed from different data.
    """
    job_dir = Location(spark, output)
    manifest = {
        "inputs": [Location(spark, path).fingerprint() for path in inputs],
        **settings,
    }
    stored_manifest = (job_dir / MANIFEST_FILE).publish_json(lambda: manifest)
    if stored_manifest != json.loads(json.dumps(manifest)):
        raise FileExistsError(
            f"{output} holds a run with other inputs or settings: {stored_manifest}"
        )
    return job_dir


def raise_if_finished(job_dir: Location) -> None:
    """Raise if the job in ``job_dir`` has written its report, which is its final step."""
    if (job_dir / REPORT_FILE).exists():
        raise FileExistsError(
            f"refusing to overwrite the finished output {job_dir.path}"
        )
