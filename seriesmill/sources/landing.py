"""The landing zone: raw JSON arrays whose series code and run date are encoded only in the file path.

    ROOT/raw/history/CODE.json       the full history of a series
    ROOT/raw/yyyy-MM-dd/CODE.json    the records fetched for a series by one daily run

Jobs consume the zone as a DataFrame of `file_path` (relative to ROOT), `written_at` and `file_text`,
read either from the folder itself (see `landing_folder`) or from a table that archives the folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    when,
)

from seriesmill.functions.json_records import parse_records
from seriesmill.functions.parsing import (
    CODE_PATTERN,
    DECIMAL_TYPE,
    ISO_DATE_PATTERN,
    parse_iso_date,
)
from seriesmill.operators.rows import with_columns_no_pushdown, first_per_key
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.sources.records import explode_records, is_valid, cast_records

RAW_FOLDER = "raw"
HISTORY_FOLDER = f"{RAW_FOLDER}/history"


def history_path(series_code: Column) -> Column:
    return concat(lit(f"{HISTORY_FOLDER}/"), series_code.cast("string"), lit(".json"))


def daily_path(run_date: Column, series_code: Column) -> Column:
    file_name = concat(series_code.cast("string"), lit(".json"))
    return concat_ws("/", lit(RAW_FOLDER), run_date.cast("string"), file_name)


def classify_files(files: DataFrame, code_pattern: str = CODE_PATTERN) -> DataFrame:
    """Derive `file_kind` ('history', 'daily' or 'stray'), `run_date` and `series_code` from the file path."""
    path = col("file_path")
    name_pattern = rf"/({code_pattern})\.json\z"
    folder_date = regexp_extract(
        path, rf"\A{RAW_FOLDER}/({ISO_DATE_PATTERN}){name_pattern}", 1
    )
    run_date = nullif(folder_date, lit("")).try_cast("date")
    is_history = path.rlike(rf"\A{HISTORY_FOLDER}{name_pattern}")
    kind = (
        when(is_history, "history")
        .when(run_date.isNotNull(), "daily")
        .otherwise("stray")
    )
    code = when(
        kind != "stray", regexp_extract(path, name_pattern, 1).try_cast("bigint")
    )
    return with_columns_no_pushdown(
        files, file_kind=kind, run_date=run_date, series_code=code
    )


def history_files(files: DataFrame) -> DataFrame:
    candidates = files.filter(col("file_path").startswith(HISTORY_FOLDER))
    return (
        classify_files(candidates)
        .filter(col("file_kind") == "history")
        .drop("file_kind", "run_date")
    )


def daily_files(files: DataFrame) -> DataFrame:
    return classify_files(files).filter(col("file_kind") == "daily").drop("file_kind")


def filter_non_history_files(files: DataFrame) -> DataFrame:
    """Return the 'daily' and 'stray' files, excluding paths that could allow path traversal or alias another file."""
    safe_files = files.filter(
        col("file_path").rlike(rf"\A{RAW_FOLDER}/[\w-]{{1,200}}/\w[\w .()-]{{0,200}}\z")
    )
    return (
        classify_files(safe_files)
        .filter(col("file_kind") != "history")
        .drop("file_kind")
    )


def parse_file_records(files: DataFrame, value_type: str) -> DataFrame:
    """Return one typed row per record, valid or not. Empty or unparseable files yield a row with null `record_no`."""
    parsed = with_columns_no_pushdown(
        files, records=parse_records(col("file_text"))
    ).drop("file_text")
    records = explode_records(
        parsed.withColumn("is_readable", col("records").isNotNull())
    )
    return cast_records(records, value_type, parse_iso_date)


def parse_history_observations(files: DataFrame) -> DataFrame:
    """Return the first valid record per series and date from the parseable history files."""
    valid = parse_file_records(history_files(files), DECIMAL_TYPE).filter(is_valid())
    deduped = first_per_key(
        valid.select(*OBSERVATION_KEY, "record_no", "obs_value"),
        OBSERVATION_KEY,
        ["record_no"],
    )
    return deduped.drop("record_no")


def parse_raw_history_records(files: DataFrame) -> DataFrame:
    """Return all records from the parseable history files, including duplicates. Invalid dates and values are null."""
    records = parse_file_records(history_files(files), DECIMAL_TYPE).filter(
        isnotnull("record_no")
    )
    return records.select(*OBSERVATION_KEY, "obs_value")
