"""Catalog of the library's queries and stored tables, keyed by name."""

import inspect

from seriesmill import warehouse
from seriesmill.models.staging import register_staging_views
from seriesmill.queries import (
    extraction,
    loading,
    marts,
    quality,
    reports,
    statistics,
    streams,
)
from seriesmill.sinks.table import Table, TableSpec
from seriesmill.streaming import observations, source_health

QUERIES = {
    name: function
    for module in (extraction, loading, marts, quality, reports, statistics, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
TABLES = {
    spec.name: spec
    for module in (warehouse, observations, source_health)
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}


def list_stored_tables(wh: warehouse.Warehouse) -> list[Table]:
    """Return the tables that exist in the warehouse."""
    tables = (Table(wh.spark, wh.path(name), spec) for name, spec in TABLES.items())
    return [table for table in tables if table.version()]


def register_views(wh: warehouse.Warehouse) -> None:
    """Register the current snapshot of each stored table and the staging models as temporary views.

    Slashes in table names are replaced with underscores, as in `live_outages`.
    """
    for table in list_stored_tables(wh):
        table.read().createOrReplaceTempView(table.spec.name.replace("/", "_"))
        if table.spec == warehouse.HISTORY:
            register_staging_views(table.read())
