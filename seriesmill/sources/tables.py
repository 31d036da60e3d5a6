"""Input table schemas and readers. Each table is stored in a data folder as NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "series_registry": "series_code bigint, indicator_name string, frequency string, unit_kind string, start_date date",
    "api_responses": """
        response_id bigint, series_code bigint, request_kind string, window_start date, window_end date,
        fetched_at timestamp_ntz, attempt_no int, http_status int, body_text string""",
    "api_records": """
        fetch_id bigint, record_no int, series_code bigint, fetched_at timestamp_ntz,
        date_text string, value_text string""",
    "landing_files": "file_path string, written_at timestamp_ntz, file_text string",
    "daily_batches": """
        batch_id bigint, run_at timestamp_ntz,
        payload array<struct<series_key: string, records: array<struct<data: string, valor: double>>>>""",
    "daily_store": "series_code bigint, ref_date date, obs_value decimal(18,6), loaded_at timestamp_ntz",
    "history_store": "series_code bigint, ref_date date, obs_value decimal(18,6)",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}


def read_input(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or folder with the schema of the input table `name`."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_input(spark, f"{data_dir}/{name}.parquet", name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, processing each new Parquet file once."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source requires a folder or a glob pattern; a glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
