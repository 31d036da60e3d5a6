"""Run a batch job, stream or query. All jobs are idempotent, so a scheduler may retry on a non-zero exit code."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seriesmill.analytics import forecast
from seriesmill.catalog import QUERIES, register_views, list_stored_tables
from seriesmill.models.marts import find_missing_from_history, union_stores
from seriesmill.models.suite import CHECKS_BY_LAYER
from seriesmill.operators.checks import ChecksFailed
from seriesmill.plans import (
    backfill,
    compaction,
    daily_extraction,
    daily_load,
    delivery,
    history_extraction,
    mart_build,
    merges,
    runs,
)
from seriesmill.registry import build_core_registry, filter_by_registry_labels
from seriesmill.scratch import scratch_scope
from seriesmill.session import build_session
from seriesmill.sinks.constraints import ConstraintViolation
from seriesmill.sources.landing_folder import stream_landing
from seriesmill.sources.series_requests import query_series
from seriesmill.sources.tables import read_table, stream_table
from seriesmill.streaming import observations, source_health
from seriesmill.warehouse import (
    DAILY_PAYLOADS,
    DAILY_STORE,
    EXPORTABLE,
    HISTORY,
    MARTS,
    Warehouse,
)


@dataclass(frozen=True)
class Call:
    """The Spark session, parsed arguments and input accessors for one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def data_dir(self) -> str:
        return self.args.data or sys.exit("This command needs --data.")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name, self.args.files_per_batch)

    @property
    def registry(self) -> DataFrame:
        return (
            self.table("series_registry")
            if self.args.data
            else build_core_registry(self.spark)
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    def deliver(self, result_df: DataFrame) -> None:
        """Write the result as Parquet if --output is set; otherwise print its first rows."""
        if self.args.output:
            result_df.write.parquet(self.args.output)
        else:
            result_df.show()


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


# Maps each stream name to its start function and a factory for the arguments that precede the warehouse.
_STREAMS = {
    "features": (
        observations.maintain_features,
        lambda call: [call.stream("daily_store"), call.registry],
    ),
    "latest-values": (
        observations.maintain_latest_values,
        lambda call: [call.stream("daily_batches")],
    ),
    "monthly-figures": (
        observations.maintain_monthly_figures,
        lambda call: [call.stream("api_records")],
    ),
    "revision-alerts": (
        observations.raise_revision_alerts,
        lambda call: [call.stream("api_records"), call.table("history_store")],
    ),
    "fetch-health": (
        source_health.monitor_fetch_health,
        lambda call: [call.stream("api_responses")],
    ),
    "outages": (
        source_health.track_outages,
        lambda call: [call.stream("api_responses")],
    ),
}

_KEY_VALUE_OPTION = {
    "type": _assignment,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "--data": {
        "help": "folder with the input tables; without it, the registry is that of the three headline series"
    },
    "--landing": {"required": True, "help": "folder that holds raw/"},
    "--warehouse": {"required": True, "help": "folder with the stored tables"},
    "--destination": {
        "required": True,
        "help": "folder, catalog namespace, database schema or dataset",
    },
    "--today": {
        "type": date.fromisoformat,
        "help": "last day to request (default: today)",
    },
    "--run-date": {"type": date.fromisoformat, "help": "one run date (default: all)"},
    "--since": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of fetches to merge",
    },
    "--require": {
        "type": int,
        "nargs": "+",
        "default": [],
        "metavar": "CODE",
        "help": "stop without these series",
    },
    "--delivery-no": {
        "type": int,
        "required": True,
        "help": "number that the delivered rows store",
    },
    "--start": {"type": date.fromisoformat, "help": "first day of the interval"},
    "--end": {"type": date.fromisoformat, "help": "last day (default: today)"},
    "--latest": {
        "type": int,
        "default": 0,
        "metavar": "N",
        "help": "the newest N values, in place of an interval",
    },
    "--with-daily": {
        "action": "store_true",
        "help": "add the daily rows that the history lacks",
    },
    "--layer": {"choices": list(CHECKS_BY_LAYER), "default": "all"},
    "--tables": {"nargs": "+", "choices": list(EXPORTABLE), "default": list(MARTS)},
    "--format": {
        "default": "parquet",
        "help": "a file format, 'catalog', 'jdbc' or the name of a connector",
    },
    "--set": {**_KEY_VALUE_OPTION, "help": "a parameter"},
    "--model": {"required": True, "help": "folder of the trained model"},
    "--from-month": {
        "required": True,
        "metavar": "YYYY-MM",
        "help": "first month to forecast",
    },
    "--interval": {
        "help": "keep running with this pause, such as '5 minutes' (default: catch up and stop)"
    },
    "--files-per-batch": {"type": int, "help": "upper limit for one micro-batch"},
    "--output": {
        "help": "new Parquet folder for the whole result (default: print its first rows)"
    },
    "code": {"type": int, "help": "code of a series"},
    "stream": {"choices": list(_STREAMS)},
    "query": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "see the command 'queries'",
    },
    "statement": {"help": "Spark SQL"},
}
_COMMANDS: list[tuple[Callable[[Call], object], Sequence[str]]] = []


def _register_command(*options: str) -> Callable:
    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_register_command("--data", "--landing", "--today")
def extract_history(call: Call) -> object:
    """Extract the full history of every registered series to the landing zone."""
    today = call.args.today or date.today()
    return history_extraction.extract_history(
        call.registry, call.table("api_responses"), today, call.args.landing
    )


@_register_command("--data", "--landing", "--run-date")
def extract_daily(call: Call) -> object:
    """Write the daily audit copy to the landing zone and stage the payloads for loading."""
    responses_df = call.table("api_responses")
    return daily_extraction.extract_daily(
        call.registry, responses_df, call.args.landing, call.args.run_date
    )


@_register_command("--data", "--warehouse")
def import_daily(call: Call) -> object:
    """Seed the daily store with the rows of an existing one."""
    return {
        DAILY_STORE.name: daily_load.import_daily_store(
            call.table("daily_store"), call.warehouse
        )
    }


@_register_command("--landing", "--warehouse", "--run-date")
def load_daily(call: Call) -> object:
    """Load the payloads staged by the daily extraction."""
    payloads_df = Warehouse(call.spark, call.args.landing).read(DAILY_PAYLOADS)
    if call.args.run_date:
        payloads_df = payloads_df.filter(payloads_df["run_date"] == call.args.run_date)
    return daily_load.load_batches(payloads_df, call.warehouse)


@_register_command("--landing", "--warehouse", "--run-date")
def compact_daily(call: Call) -> object:
    """Compact the daily audit files into Parquet."""
    run_dates = [call.args.run_date] if call.args.run_date else []
    return compaction.compact_daily_files(call.args.landing, call.warehouse, run_dates)


@_register_command("--data", "--landing", "--warehouse", "--require")
def backfill_history(call: Call) -> object:
    """Reload the history and its features from the landed files."""
    return backfill.run_backfill(
        call.args.landing, call.registry, call.warehouse, call.args.require
    )


@_register_command("--data", "--warehouse")
def merge_daily(call: Call) -> object:
    """Incrementally merge the daily store into the history and the marts."""
    return runs.run_incremental(call.registry, call.warehouse)


@_register_command("--data", "--warehouse", "--since")
def merge_revisions(call: Call) -> object:
    """Merge recently fetched values into the history and its features. Run build-marts afterwards."""
    history_table = call.warehouse.table(HISTORY)
    revisions_df = merges.find_revisions(
        history_table.read(), call.table("api_records"), call.args.since
    )
    return {
        HISTORY.name: merges.merge_features(
            history_table, revisions_df, call.registry
        ).count()
    }


@_register_command("--data", "--warehouse", "--with-daily")
def build_marts(call: Call) -> object:
    """Rebuild the date dimension, the fact table and the monthly mart."""
    observations_df = call.warehouse.read(HISTORY)
    if call.args.with_daily:
        observations_df = union_stores(
            observations_df,
            find_missing_from_history(
                observations_df, call.warehouse.read(DAILY_STORE)
            ),
        )
    return mart_build.build_marts(observations_df, call.registry, call.warehouse)


@_register_command("--data", "--warehouse", "--layer")
def check(call: Call) -> object:
    """Run the data quality checks on the stored models."""
    return mart_build.check_models(
        call.registry, call.warehouse, call.args.layer
    ).require_passed()


@_register_command("--warehouse", "--destination", "--tables", "--format", "--set")
def export(call: Call) -> object:
    """Export the marts or raw tables, overwriting previous exports. Use --set for Spark writer options."""
    args = call.args
    return mart_build.export_marts(
        call.warehouse, args.destination, args.tables, args.format, dict(args.set)
    )


@_register_command("--warehouse", "--destination", "--delivery-no")
def deliver_raw(call: Call) -> object:
    """Overwrite the history in an external store and append its missing daily rows."""
    history_df = call.warehouse.read(HISTORY)
    daily_df = call.warehouse.read(DAILY_STORE)
    return delivery.deliver_raw_tables(
        history_df, daily_df, call.args.destination, call.args.delivery_no
    )


@_register_command("code", "--warehouse", "--start", "--end", "--latest", "--output")
def series(call: Call) -> None:
    """Query a stored series for a date range or its latest values."""
    args = call.args
    series_filter = f"series_code = {call.args.code}"
    history_df, daily_df = (
        call.warehouse.read(spec).filter(series_filter)
        for spec in (HISTORY, DAILY_STORE)
    )
    series_df = union_stores(
        history_df, find_missing_from_history(history_df, daily_df)
    )
    call.deliver(query_series(series_df, args.code, args.start, args.end, args.latest))


@_register_command("--data", "--landing", "--warehouse", "--run-date")
def daily_run(call: Call) -> object:
    """Extract and load the daily data, then rebuild and validate the marts."""
    responses_df = call.table("api_responses")
    return runs.run_daily(
        responses_df,
        call.registry,
        call.args.landing,
        call.warehouse,
        call.args.run_date,
    )


@_register_command("--data", "--landing", "--warehouse", "--destination", "--require")
def full_rebuild(call: Call) -> object:
    """Backfill the history, then build, validate and export the marts. The warehouse may be empty."""
    args = call.args
    return runs.run_full_rebuild(
        args.landing, call.registry, call.warehouse, args.destination, args.require
    )


@_register_command("--landing", "--warehouse", "--interval", "--files-per-batch")
def ingest(call: Call) -> None:
    """Stream daily files into the daily store as they land."""
    files_df = stream_landing(call.spark, call.args.landing, call.args.files_per_batch)
    observations.ingest_landed_files(
        files_df, call.warehouse, call.args.interval
    ).awaitTermination()


@_register_command("stream", "--data", "--warehouse", "--interval", "--files-per-batch")
def stream(call: Call) -> None:
    """Run a streaming job that updates a live table as files are added to an input table."""
    start_stream, get_inputs = _STREAMS[call.args.stream]
    start_stream(
        *get_inputs(call), call.warehouse, call.args.interval
    ).awaitTermination()


@_register_command("--warehouse")
def compact_tables(call: Call) -> object:
    """Compact the small files that daily jobs and streams have added to the stored tables."""
    return {
        table.spec.name: table.compact() for table in list_stored_tables(call.warehouse)
    }


@_register_command("--warehouse")
def unused_folders(call: Call) -> object:
    """List orphaned data folders that no current table references. The library never deletes them."""
    return "\n".join(
        folder
        for table in list_stored_tables(call.warehouse)
        for folder in table.unused_folders()
    )


def _read_monthly_rates(call: Call) -> DataFrame:
    return filter_by_registry_labels(
        call.warehouse.read(HISTORY),
        call.registry,
        frequency="monthly",
        unit_kind="percent",
    )


@_register_command("--data", "--warehouse", "--model", "--from-month")
def train_forecast(call: Call) -> object:
    """Train the monthly rate model on the months before --from-month, evaluate it on the rest and save it."""
    _, errors = forecast.train_and_evaluate(
        _read_monthly_rates(call), call.args.from_month, call.args.model
    )
    return errors


@_register_command("--data", "--warehouse", "--model", "--from-month", "--output")
def score_forecast(call: Call) -> None:
    """Forecast monthly rates with a saved model, up to one month past the end of each series."""
    call.deliver(
        forecast.score(_read_monthly_rates(call), call.args.from_month, call.args.model)
    )


@_register_command("statement", "--warehouse", "--output")
def sql(call: Call) -> None:
    """Run a SQL statement against the stored tables and staging views."""
    register_views(call.warehouse)
    call.deliver(call.spark.sql(call.args.statement))


def _get_query_parameters(name: str) -> dict[str, object]:
    """Return a query's optional parameters (dates, strings or integers) with their defaults."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


@_register_command("query", "--data", "--set", "--output")
def query(call: Call) -> None:
    """Compute a report or analysis from the input tables."""
    defaults = _get_query_parameters(call.args.query)
    overrides = {}
    for name, text in call.args.set:
        if name not in defaults:
            sys.exit(
                f"{call.args.query} has no parameter {name}; it takes {', '.join(defaults) or 'none'}"
            )
        overrides[name] = {date: date.fromisoformat, str: str}.get(
            type(defaults[name]), int
        )(text)
    call.deliver(QUERIES[call.args.query](call.spark, call.data_dir, **overrides))


def _description(name: str) -> str:
    usage = " ".join(
        [
            name,
            *(
                f"{param}={default}"
                for param, default in _get_query_parameters(name).items()
            ),
        ]
    )
    return f"{usage}\n    {inspect.getdoc(QUERIES[name])}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesmill", description=__doc__)
    parser.add_argument(
        "--master", help="such as local[*] (default: what spark-submit was given)"
    )
    parser.add_argument(
        "--conf",
        **_KEY_VALUE_OPTION,
        help="a Spark setting that overrides those of the library",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser(
        "queries", help="List the queries with their parameters."
    ).set_defaults(run=None)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if not args.run:
        print("\n".join(map(_description, QUERIES)))
        return 0
    logging.basicConfig(format="%(message)s")
    logger = logging.getLogger("seriesmill")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        with scratch_scope():
            report = args.run(Call(spark, args))
    except (ChecksFailed, ConstraintViolation) as error:
        logger.error(error)
        return 1
    if report is not None:
        print(report)
    return 0
