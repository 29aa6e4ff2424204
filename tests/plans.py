"""Helpers for inspecting the physical plans of a job's SQL executions, including writes."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the formatted plan of each SQL execution in the block."""
    plans, job_description = [], uuid.uuid4().hex
    spark.sparkContext.setJobDescription(job_description)
    try:
        yield plans
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    for execution in map(executions.apply, range(executions.size())):
        if execution.description() == job_description:
            plans.append(execution.physicalPlanDescription())


def get_input_columns(operator: str, plan: str) -> list[set[str]]:
    """Return the input columns for each occurrence of ``operator`` in a formatted plan."""
    inputs = re.findall(
        rf"^\(\d+\) {operator}\b.*\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
