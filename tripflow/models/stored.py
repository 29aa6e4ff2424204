"""Read-only operations on an existing warehouse: SQL queries, data quality checks and version diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import register_payment_label
from tripflow.models.build import CHECKS, MODELS
from tripflow.models.facts import REVENUE_KEY, REVENUE_SUMS
from tripflow.quality.checks import check_report, raise_on_error
from tripflow.sources.warehouse import StoredTables, Warehouse, register_temp_view
from tripflow.workspace import materialize


def register_warehouse_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register every warehouse table, external table and view as a temp view under its unqualified name."""
    register_payment_label(warehouse.spark)
    definitions = {name: warehouse.definition(name) for name in warehouse.names()}
    relations = {
        name: warehouse.read(name)
        for name, definition in definitions.items()
        if definition.format != "view"
    }
    for name in definitions.keys() - relations.keys():
        relations[name] = MODELS[name].rows(
            map(warehouse.read, MODELS[name].inputs), **definitions[name].options
        )
    return {name: register_temp_view(name, df) for name, df in relations.items()}


def run_sql_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a SQL query against the warehouse. Non-query statements raise a syntax error."""
    warehouse.spark._jsparkSession.sessionState().sqlParser().parseQuery(
        query.rstrip("; \n")
    )
    register_warehouse_views(warehouse)
    return warehouse.spark.sql(query)


def check_stored_models(warehouse: Warehouse, fail_on_error: bool = False) -> DataFrame:
    """Run the declared checks on the warehouse's views, which cover all rows loaded so far, and return the report."""
    models = register_warehouse_views(warehouse)
    checks = [check for check in CHECKS if check.model in models]
    if not checks:
        raise LookupError(
            f"No model with checks has been built in {warehouse.location}."
        )
    for name in {check.model for check in checks}:
        definition = warehouse.definition(name)
        if definition.format == "view":
            # Spark cannot prune the unchecked columns automatically because deduplication sorts by them.
            view = MODELS[name].for_columns(
                {check.column for check in checks if check.model == name}
            )
            models[name] = view.rows(
                map(warehouse.read, view.inputs), **definition.options
            )
    report = materialize(check_report(models, checks), "check-report")
    if fail_on_error:
        raise_on_error(report)
    return report


def diff_revenue_versions(
    tables: StoredTables, old_version: int, new_version: int
) -> DataFrame:
    """Return the groups whose trip counts or revenue totals differ between two versions of the revenue table."""

    def read_metrics(side: str, version: int) -> DataFrame:
        key = F.struct(*REVENUE_KEY)
        metrics = F.struct("total_monthly_trips", *REVENUE_SUMS)
        return tables.read_version("monthly_zone_revenue", version).select(
            key.alias("key"), metrics.alias(side)
        )

    joined_df = read_metrics("old", old_version).join(
        read_metrics("new", new_version), "key", "full"
    )
    return joined_df.filter("NOT old <=> new").selectExpr(
        "key.*",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
        *(f"{side}.total_monthly_trips AS {side}_trips" for side in ("old", "new")),
        *(
            f"{side}.revenue_monthly_total_amount AS {side}_total_amount"
            for side in ("old", "new")
        ),
    )
