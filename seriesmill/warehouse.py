"""Table definitions and access to the warehouse directory that stores the tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from seriesmill.registry import OBSERVATION_KEY
from seriesmill.sinks.table import Table, TableSpec
from seriesmill.sources.tables import SCHEMAS

_OBSERVATION = "series_code bigint not null, ref_date date not null, obs_value decimal(18,6) not null"
_PROBLEM = "series_code bigint not null, record_no int not null, date_text string, value_text string, reason string"

# Raw layer.
DAILY_STORE = TableSpec(
    "daily_store",
    f"{_OBSERVATION}, loaded_at timestamp_ntz not null, batch_id bigint, ref_year int",
    OBSERVATION_KEY,
    partition_by="ref_year",
    dated_by="ref_date",
)
DAILY_PAYLOADS = TableSpec(
    "daily_payloads",
    f"{SCHEMAS['daily_batches']}, run_date date not null",
    ["batch_id"],
    partition_by="run_date",
)
DAILY_LANDING = TableSpec(
    "daily_landing",
    "run_date date not null, series_code bigint not null, record_no int not null, ref_date date, obs_value double",
    ["run_date", "series_code", "record_no"],
    partition_by="run_date",
)
LOAD_LOG = TableSpec(
    "load_log",
    """batch_id bigint not null, run_at timestamp_ntz not null, load_status string not null,
    n_records bigint not null, n_inserted bigint not null, n_ignored bigint not null""",
    ["batch_id"],
)
# Marts use the decimal `obs_value` for exact sums; features use `unrounded_value`, which has all published digits.
HISTORY = TableSpec(
    "history",
    f"{_OBSERVATION}, unrounded_value double not null, rolling_mean_30 double, pct_change double, ref_year int",
    OBSERVATION_KEY,
    partition_by="ref_year",
    enforce_key=True,
)
# History without feature columns, so it can also hold series that are missing from the registry.
OBSERVATIONS = TableSpec(
    "observations",
    f"{_OBSERVATION}, ref_year int",
    OBSERVATION_KEY,
    partition_by="ref_year",
    enforce_key=True,
)
VERSIONS = TableSpec(
    "observation_versions",
    """series_code bigint not null, ref_date date not null, version_no int not null, obs_value decimal(18,6) not null,
    valid_from timestamp_ntz not null, valid_to timestamp_ntz, n_records bigint not null""",
    [*OBSERVATION_KEY, "version_no"],
)

# Marts. No constraints are enforced, because the declared data quality checks report violations instead.
DIM_DATE = TableSpec(
    "dim_date",
    """ref_date date, ref_year int, ref_month int, ref_quarter int, day_of_week int,
    month_name string, year_month string""",
    ["ref_date"],
)
FACT = TableSpec(
    "fact",
    """ref_date date, indicator_name string, frequency string, obs_value decimal(18,6), ref_year int,
    ref_month int, ref_quarter int, month_name string, year_month string, day_of_week int""",
    ["indicator_name", "ref_date"],
    dated_by="ref_date",
)
MONTHLY = TableSpec(
    "monthly",
    """indicator_name string, year_month string, frequency string, mean_value decimal(18,4),
    min_value decimal(18,4), max_value decimal(18,4), n_obs bigint, prev_mean_value decimal(18,4),
    mom_pct decimal(24,2), ref_year int""",
    ["indicator_name", "year_month"],
    partition_by="ref_year",
)
MARTS = {spec.name: spec for spec in (FACT, DIM_DATE, MONTHLY)}
EXPORTABLE = MARTS | {spec.name: spec for spec in (HISTORY, DAILY_STORE)}

# Quarantine tables for skipped series and rejected records.
SKIPPED_SERIES = TableSpec(
    "quarantine/skipped_series",
    "series_code bigint not null, n_unanswered_windows bigint not null, first_unanswered_start date not null",
    ["series_code"],
    is_sparse=True,
)
HISTORY_RESPONSE_QUARANTINE = TableSpec(
    "quarantine/history_responses",
    f"response_id bigint not null, {_PROBLEM}",
    ["response_id", "record_no"],
    is_sparse=True,
)
DAILY_RESPONSE_QUARANTINE = TableSpec(
    "quarantine/daily_responses",
    f"response_id bigint not null, {_PROBLEM}, run_date date not null",
    ["response_id", "record_no"],
    partition_by="run_date",
)
HISTORY_FILE_QUARANTINE = TableSpec(
    "quarantine/history_files",
    f"file_path string not null, {_PROBLEM}",
    ["file_path", "record_no"],
    is_sparse=True,
)
DAILY_FILE_QUARANTINE = TableSpec(
    "quarantine/daily_files",
    f"file_path string not null, {_PROBLEM}, run_date date not null",
    ["file_path", "record_no"],
    partition_by="run_date",
)
ARCHIVE_QUARANTINE = TableSpec(
    "quarantine/archive",
    f"fetch_id bigint not null, {_PROBLEM}",
    ["fetch_id", "record_no"],
    is_sparse=True,
)


@dataclass(frozen=True)
class Warehouse:
    """A root directory on shared storage, with each table in a subdirectory named after it."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, creating it with its declared schema if it does not exist."""
        return Table(self.spark, self.path(spec.name), spec).create()

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, which must already exist."""
        return Table(self.spark, self.path(spec.name), spec).read()
