"""Build the warehouse models from the raw tables and run their data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripflow.functions.trips import PAYMENT_TYPES, register_payment_label
from tripflow.models.facts import (
    FACT_PARTITION_COLUMNS,
    fhv_facts,
    finish_facts,
    pickups_by_file,
    build_taxi_facts,
    with_pickup_month,
    zone_revenue,
)
from tripflow.models.staging import (
    stage_fhv_trips,
    stage_taxi_trips,
    trial_sample,
    with_wide_amounts,
)
from tripflow.models.zones import zone_dimension
from tripflow.operators.frames import create_small_df, union_all
from tripflow.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    check_report,
    observe_checks,
    raise_on_error,
)
from tripflow.schemas import FHV, GREEN, TAXIS, YELLOW, Service
from tripflow.session import map_concurrently
from tripflow.sources.warehouse import Warehouse, register_temp_view
from tripflow.workspace import write_and_read_parquet, temporary_folder


@dataclass(frozen=True)
class Model:
    """A transformation of source tables or other models, materialized as a view or a table.

    A table with a ``month_column`` is partitioned by service and by that column's month. ``define`` may return
    a narrower schema to reduce shuffle size; ``finish`` then applies the model's final columns and types.
    """

    stored_as: Literal["view", "table"]
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame]
    sampled_in_trials: bool = False
    month_column: str | None = None
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    takes_columns: bool = False

    def for_columns(self, columns: Collection[str]) -> Model:
        """Return a model with the same rows and at least ``columns``, pruning other columns where supported."""
        return (
            replace(self, define=partial(self.define, columns=columns))
            if self.takes_columns
            else self
        )

    def narrow_rows(
        self, inputs: Iterable[DataFrame], trial: bool = False
    ) -> DataFrame:
        df = self.define(*inputs)
        return trial_sample(df) if trial and self.sampled_in_trials else df

    def rows(self, inputs: Iterable[DataFrame], trial: bool = False) -> DataFrame:
        return self.finish(self.narrow_rows(inputs, trial))


def _taxi_staging_model(service: Service) -> Model:
    transform = partial(stage_taxi_trips, service=service, narrow=True)
    return Model(
        "view",
        (service.table,),
        transform,
        sampled_in_trials=True,
        finish=with_wide_amounts,
        takes_columns=True,
    )


# Models must be listed in dependency order.
MODELS = {
    "stg_green_trips": _taxi_staging_model(GREEN),
    "stg_yellow_trips": _taxi_staging_model(YELLOW),
    "stg_fhv_trips": Model("view", (FHV.table,), stage_fhv_trips),
    "dim_zones": Model("table", ("zone_lookup",), zone_dimension),
    "fact_trips": Model(
        "table",
        ("stg_green_trips", "stg_yellow_trips", "dim_zones"),
        lambda green, yellow, zones: build_taxi_facts(
            {GREEN: green, YELLOW: yellow}, zones
        ),
        month_column="pickup_datetime",
        finish=finish_facts,
    ),
    "fact_fhv_trips": Model("table", ("stg_fhv_trips", "dim_zones"), fhv_facts),
    "monthly_zone_revenue": Model(
        "table", ("fact_trips",), zone_revenue, month_column="revenue_month"
    ),
}

# Written alongside the fact table so that a refresh can skip irrelevant raw months.
FILE_INDEX = "pickups_by_file"


def _staging_checks(
    model: str, dropoff_severity: Literal["warn", "error"]
) -> list[Check]:
    return [
        Unique(model, "tripid", severity="warn"),
        NotNull(model, "tripid", severity="warn"),
        Relationship(
            model, "pickup_locationid", "zone_lookup", "locationid", severity="warn"
        ),
        Relationship(
            model,
            "dropoff_locationid",
            "zone_lookup",
            "locationid",
            severity=dropoff_severity,
        ),
        AcceptedValues(model, "payment_type", tuple(PAYMENT_TYPES), severity="warn"),
    ]


CHECKS = (
    *_staging_checks("stg_green_trips", "error"),
    *_staging_checks("stg_yellow_trips", "warn"),
)


@dataclass(frozen=True)
class Build:
    """The models built by a run, plus the check report if any checks ran."""

    models: dict[str, DataFrame]
    check_report: DataFrame | None
    rows_written: Mapping[str, int] = field(default_factory=dict)

    def summary(self) -> DataFrame:
        """Return one row per model with its materialization, row count, and check warning and error counts.

        Row counts collected during writes and checks are reused to avoid rescanning those models.
        """
        checked_models = (
            set() if self.check_report is None else {check.model for check in CHECKS}
        )
        summary_dfs = [
            df.agg(
                F.lit(name).alias("model"),
                F.count("*").alias("row_count"),
                F.lit("unchecked").alias("status"),
            )
            for name, df in self.models.items()
            if name not in checked_models and name not in self.rows_written
        ]
        if write_counts := [
            (name, count, "unchecked") for name, count in self.rows_written.items()
        ]:
            spark = next(iter(self.models.values())).sparkSession
            summary_dfs.append(
                create_small_df(
                    spark,
                    write_counts,
                    {"model": "string", "row_count": "bigint", "status": "string"},
                )
            )
        if checked_models:
            summary_dfs.append(
                self.check_report.selectExpr(
                    "model", "rows_checked AS row_count", "status"
                )
            )
        stored_as = F.create_map(
            *(
                F.lit(value)
                for name in self.models
                for value in (name, MODELS[name].stored_as)
            )
        )
        return (
            union_all(summary_dfs)
            .groupBy("model", stored_as[F.col("model")].alias("stored_as"))
            .agg(
                F.max("row_count").alias("row_count"),
                F.count_if(F.col("status") == "warn").alias("warnings"),
                F.count_if(F.col("status") == "error").alias("errors"),
            )
        )


def _resolve_build_order(names: Collection[str]) -> list[str]:
    """Return the named models and their upstream models in dependency order."""
    required = set(names)
    if unknown := required - MODELS.keys():
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    for name, model in reversed(MODELS.items()):
        if name in required:
            required.update(model.inputs)
    return [name for name in MODELS if name in required]


def store_model(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    observation: Observation | None = None,
) -> DataFrame:
    """Write ``df`` as a new table version with the model's partitioning, and return it in the model's final schema.

    ``df`` may have either the narrow or the final schema. ``observation`` receives the row count as its ``rows``
    metric. Rows are counted in the write tasks because Spark accumulates each of those tasks exactly once.
    """

    def finalize(df: DataFrame) -> DataFrame:
        return model.finish(
            df.observe(observation, F.count("*").alias("rows")) if observation else df
        )

    model, partition_by = MODELS[name], ()
    if model.month_column:
        df, partition_by = (
            with_pickup_month(df, model.month_column),
            FACT_PARTITION_COLUMNS,
        )
    return warehouse.replace(name, df, partition_by, finish=finalize).drop(
        "pickup_month"
    )


def _build_tables(
    warehouse: Warehouse,
    build_order: list[str],
    views: dict[str, DataFrame],
    write_observations: Mapping[str, Observation],
) -> dict[str, DataFrame]:
    models = dict(views)
    for name in build_order:
        if name not in views:
            inputs = (
                models[dep] if dep in MODELS else warehouse.read(dep)
                for dep in MODELS[name].inputs
            )
            models[name] = store_model(
                warehouse,
                name,
                MODELS[name].narrow_rows(inputs),
                write_observations[name],
            )
    if "fact_trips" in models:
        warehouse.replace(
            FILE_INDEX,
            pickups_by_file(
                {service: warehouse.read(service.table) for service in TAXIS}
            ),
        )
    return models


def build_models(
    warehouse: Warehouse,
    zone_lookup: DataFrame | None = None,
    names: Collection[str] = tuple(MODELS),
    *,
    trial: bool = False,
    run_checks: bool = True,
    fail_on_error: bool = False,
) -> Build:
    """Build new versions of the named models and their dependencies from the warehouse's raw tables.

    If provided, ``zone_lookup`` is first written to the table of the same name. ``trial`` limits the taxi staging
    views to a deterministic sample. Check results are written to the ``check_report`` table. A failed
    error-severity check raises only if ``fail_on_error`` is set, and only after all models are built.
    """
    build_order = _resolve_build_order(names)
    register_payment_label(warehouse.spark)
    if zone_lookup is not None:
        warehouse.replace("zone_lookup", zone_lookup)

    views, narrow_views = {}, {}
    for name in build_order:
        if MODELS[name].stored_as == "view":
            inputs = [warehouse.read(table) for table in MODELS[name].inputs]
            views[name] = register_temp_view(name, MODELS[name].rows(inputs, trial))
            narrow_views[name] = MODELS[name].narrow_rows(inputs, trial)
            warehouse.record_view(name, trial=trial)
    checks = [check for check in CHECKS if run_checks and check.model in views]
    parent_tables = {"zone_lookup": warehouse.read("zone_lookup")} if checks else {}

    # Materialize views used by both a table and checks so they are computed once. Check metrics come from that write.
    shared_views = sorted(
        {check.model for check in checks}
        & {dep for name in build_order for dep in MODELS[name].inputs}
    )
    check_observations = {name: Observation() for name in shared_views}
    staged = {
        name: observe_checks(
            narrow_views | parent_tables, checks, name, check_observations[name]
        )
        for name in shared_views
    }
    write_observations = {
        name: Observation() for name in build_order if name not in views
    }
    with temporary_folder(warehouse.spark, "staged") as temp_dir:
        materialized = map_concurrently(
            warehouse.spark,
            lambda name: write_and_read_parquet(staged[name], f"{temp_dir}/{name}"),
            shared_views,
        )
        models, report = (
            _build_tables(
                warehouse,
                build_order,
                narrow_views | dict(zip(shared_views, materialized)),
                write_observations,
            ),
            None,
        )
        if checks:
            report = warehouse.replace(
                "check_report",
                check_report(models | parent_tables, checks, check_observations),
            )
    if checks and fail_on_error:
        raise_on_error(report)
    return Build(
        models | views,
        report,
        {
            name: observation.get["rows"]
            for name, observation in write_observations.items()
        },
    )
