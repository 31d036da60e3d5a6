"""Build, validate and export the three mart tables."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from seriesmill.concurrency import run_concurrently
from seriesmill.filesystem import qualify_path
from seriesmill.models.marts import (
    build_date_dimension,
    fact,
    build_monthly_mart,
    build_unified_indicators,
)
from seriesmill.models.staging import register_staging_views, build_staging_models
from seriesmill.models.suite import CHECKS_BY_LAYER, get_accepted_indicators
from seriesmill.operators.checks import CheckReport, run_checks
from seriesmill.sinks.exports import FILE_FORMATS, replace_copy
from seriesmill.warehouse import (
    DIM_DATE,
    EXPORTABLE,
    FACT,
    HISTORY,
    MARTS,
    MONTHLY,
    Warehouse,
)


def build_marts(
    observations: DataFrame,
    registry: DataFrame,
    warehouse: Warehouse,
    view_source: DataFrame | None = None,
) -> dict[str, int]:
    """Register the staging views, overwrite the three mart tables and return their row counts.

    Each table reads the previous one back from storage. The unified layer is not materialized.
    The views outlive this call, so if `observations` is temporarily staged, pass a durable equivalent as `view_source`.
    """
    register_staging_views(observations if view_source is None else view_source)
    indicators = build_unified_indicators(observations, registry)
    dim_date, facts, monthly = (
        warehouse.table(spec) for spec in (DIM_DATE, FACT, MONTHLY)
    )
    return {
        DIM_DATE.name: dim_date.replace(build_date_dimension(indicators)).n_rows,
        FACT.name: facts.replace(fact(indicators, dim_date.read())).n_rows,
        MONTHLY.name: monthly.replace(build_monthly_mart(facts.read())).n_rows,
    }


def check_models(
    registry: DataFrame, warehouse: Warehouse, layer: str = "all"
) -> CheckReport:
    """Run the 'staging', 'marts' or 'all' checks on the stored tables, accepting any registered indicator name."""
    models = {}
    if layer != "marts":
        models |= build_staging_models(warehouse.read(HISTORY))
    if layer != "staging":
        models |= {name: warehouse.read(spec) for name, spec in MARTS.items()}
    return run_checks(models, CHECKS_BY_LAYER[layer], get_accepted_indicators(registry))


def export_marts(
    warehouse: Warehouse,
    destination: str,
    table_names: Sequence[str] = tuple(MARTS),
    data_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> dict[str, int]:
    """Export the named mart or raw tables via `replace_copy`, overwriting earlier exports, and return row counts."""
    spark = warehouse.spark
    if data_format in FILE_FORMATS and qualify_path(spark, destination) == qualify_path(
        spark, warehouse.root
    ):
        raise ValueError(
            "An export into the warehouse itself would overwrite the tables that it reads."
        )
    export_tasks = {
        name: partial(
            replace_copy,
            warehouse.read(EXPORTABLE[name]),
            destination,
            name,
            data_format,
            options or {},
        )
        for name in table_names
    }
    return run_concurrently(spark, **export_tasks)
