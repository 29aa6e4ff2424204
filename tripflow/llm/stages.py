"""Checkpoint document pipeline stages so that an interrupted job resumes after the last completed stage."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripflow.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)

COMPLETION_MARKER = "_FINISHED"


def run_stage(
    name: str,
    transform: Callable[[DataFrame], DataFrame],
    docs: DataFrame,
    work_dir: str,
) -> DataFrame:
    """Run a stage on file-backed documents and return its output, checkpointed as Parquet under ``work_dir``.

    Reuses a completed checkpoint for the same input file paths, so rerunning a stage also invalidates all downstream
    stages. Each attempt writes to its own directory, and these directories are never deleted.
    """
    spark = docs.sparkSession
    storage = Storage(docs.sparkSession)
    input_hash = hashlib.sha256(
        "\n".join(sorted(docs.inputFiles())).encode()
    ).hexdigest()[:16]
    stage_dir = f"{work_dir}/{name}-{input_hash}"
    attempt_dirs = (
        f"{stage_dir}/{attempt_id}" for attempt_id in sorted(storage.names(stage_dir))
    )
    output_dir = next(
        (
            path
            for path in attempt_dirs
            if storage.exists(f"{path}/{COMPLETION_MARKER}")
        ),
        None,
    )
    if output_dir is None:
        output_dir = f"{stage_dir}/{uuid.uuid4().hex}"
        transform(docs).write.parquet(output_dir)
        storage.write_text(f"{output_dir}/{COMPLETION_MARKER}", "")
    log.info("The result of %s is in %s", name, output_dir)
    return spark.read.parquet(escape_glob(output_dir))
