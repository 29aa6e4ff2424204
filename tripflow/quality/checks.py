"""Declarative data quality checks for model columns.

Each check can list its own violations. :func:`check_report` counts failures for multiple checks in one
aggregation per model; only uniqueness checks need a separate grouping. If a model is being written,
:func:`observe_checks` collects the counts during that write.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tripflow.operators.frames import broadcast_if_small, create_small_df, union_all

Models = Mapping[str, DataFrame]

# Weight column used when counting failures: the number of model rows that each row represents.
ROW_COUNT_COLUMN = "_rows"

RESULT_SCHEMA = {
    "model": "string",
    "check_name": "string",
    "column_name": "string",
    "severity": "string",
    "rows_checked": "bigint",
    "failures": "bigint",
}


class ChecksFailed(Exception):
    """Raised when a check with severity ``error`` finds violations."""


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that appear in more than one row, with their ``occurrences``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


@dataclass(frozen=True)
class Check(ABC):
    """Base class for a validation rule on a single model column."""

    name: ClassVar[str]
    model: str
    column: str
    severity: Literal["warn", "error"] = field(default="error", kw_only=True)

    def suspects(self) -> Column:
        """Return a predicate matching the rows that could violate the rule."""
        return F.col(self.column).isNotNull()

    def counted(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        """Return the DataFrame with any required lookups applied, and the aggregate expression that counts failures."""
        return df, F.count_if(self.suspects())

    def observed(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        """Like :meth:`counted`, but with an aggregate expression that an ``Observation`` supports."""
        return self.counted(df, models)

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure."""


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each non-null value that occurs more than once."""

    name = "unique"

    def counted(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        value_counts = df.groupBy(self.column).agg(
            F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN)
        )
        return value_counts, F.count_if(self.suspects() & (F.col(ROW_COUNT_COLUMN) > 1))

    def violations(self, models: Models) -> DataFrame:
        return find_duplicate_keys(
            models[self.model].filter(self.suspects()), [self.column]
        )


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once for each row where the column is null."""

    name = "not_null"

    def suspects(self) -> Column:
        return F.col(self.column).isNull()

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.suspects())


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once for each distinct non-null value that is not in ``values``."""

    name = "accepted_values"
    values: tuple

    def suspects(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def counted(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        return df, F.count_distinct(F.when(self.suspects(), F.col(self.column)))

    def observed(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        # Observations do not support DISTINCT aggregates. The collected set holds only the distinct invalid values.
        return df, F.size(F.collect_set(F.when(self.suspects(), F.col(self.column))))

    def violations(self, models: Models) -> DataFrame:
        invalid_df = models[self.model].filter(self.suspects())
        return invalid_df.groupBy(self.column).agg(F.count("*").alias("occurrences"))


@dataclass(frozen=True)
class Relationship(Check):
    """Referential integrity check. Fails once for each row whose non-null value is missing from the parent column."""

    name = "relationships"
    parent: str
    parent_column: str

    def _parents(self, models: Models, alias: str) -> DataFrame:
        child_type = models[self.model].schema[self.column].dataType
        return models[self.parent].select(
            F.col(self.parent_column).try_cast(child_type).alias(alias)
        )

    def counted(self, df: DataFrame, models: Models) -> tuple[DataFrame, Column]:
        parent_key = f"_parent_{len(df.columns)}"
        parent_df = broadcast_if_small(self._parents(models, parent_key).distinct())
        joined_df = df.join(parent_df, F.col(self.column) == F.col(parent_key), "left")
        return joined_df, F.count_if(self.suspects() & F.col(parent_key).isNull())

    def violations(self, models: Models) -> DataFrame:
        parent_df = broadcast_if_small(self._parents(models, self.column))
        return (
            models[self.model]
            .filter(self.suspects())
            .join(parent_df, self.column, "left_anti")
        )


def _compute_results(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Compute the report rows for checks on one model that can share an aggregation."""
    df = models[checks[0].model].withColumn(ROW_COUNT_COLUMN, F.lit(1))
    results = []
    for check in checks:
        df, failures = check.counted(df, models)
        metadata = dict(
            model=check.model,
            check_name=check.name,
            column_name=check.column,
            severity=check.severity,
        )
        metrics = F.expr(
            f"coalesce(sum({ROW_COUNT_COLUMN}), 0) AS rows_checked"
        ), failures.alias("failures")
        results.append(
            F.struct(
                *(F.lit(value).alias(name) for name, value in metadata.items()),
                *metrics,
            )
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def _group_by_aggregation(checks: Sequence[Check]) -> dict[str | Unique, list[Check]]:
    """Group checks by model name so they can share an aggregation. Each uniqueness check gets its own group."""
    groups = defaultdict(list)
    for check in checks:
        groups[check if isinstance(check, Unique) else check.model].append(check)
    return groups


def observe_checks(
    models: Models, checks: Sequence[Check], model: str, observation: Observation
) -> DataFrame:
    """Return the model with an observation that counts failures on write, for all checks except uniqueness.

    Do not shuffle the result before writing it: retried tasks upstream of a shuffle would be double-counted.
    """
    df = models[model]
    metrics = [F.count("*").alias("rows_checked")]
    for index, check in enumerate(_group_by_aggregation(checks).get(model, [])):
        df, failures = check.observed(df, models)
        metrics.append(failures.alias(f"failures_{index}"))
    return df.observe(observation, *metrics).select(*models[model].columns)


def _observed_results(
    models: Models, checks: Sequence[Check], metrics: Mapping[str, int]
) -> DataFrame:
    """Build the same report rows as :func:`_compute_results` from the metrics collected by :func:`observe_checks`."""
    results = [
        (
            check.model,
            check.name,
            check.column,
            check.severity,
            metrics["rows_checked"],
            metrics[f"failures_{index}"],
        )
        for index, check in enumerate(checks)
    ]
    return create_small_df(
        models[checks[0].model].sparkSession, results, RESULT_SCHEMA
    ).coalesce(1)


def check_report(
    models: Models,
    checks: Sequence[Check],
    observed: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Return one row per check with ``rows_checked``, ``failures`` and a ``status`` of pass, warn or error.

    Models in ``observed`` must already have been written via :func:`observe_checks`; only uniqueness checks rescan them.
    """
    report = union_all(
        (
            _observed_results(models, group, observed[key].get)
            if observed and key in observed
            else _compute_results(models, group)
        )
        for key, group in _group_by_aggregation(checks).items()
    )
    return report.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    )


def raise_on_error(report: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if any check in the report has status ``error``."""
    failed = report.filter(F.col("status") == "error").collect()
    if failed:
        raise ChecksFailed(
            "; ".join(
                f"{row.check_name} on {row.model}.{row.column_name}: {row.failures} failures"
                for row in failed
            )
        )
