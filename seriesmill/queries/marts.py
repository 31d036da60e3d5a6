"""Queries that build, validate and export the staging models and marts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from seriesmill.models import marts
from seriesmill.models.staging import (
    STAGING_MODELS,
    register_staging_views,
    build_staging_models,
)
from seriesmill.models.suite import CHECKS_BY_LAYER, get_accepted_indicators
from seriesmill.operators.checks import CheckReport, evaluate_checks
from seriesmill.operators.rows import union_all
from seriesmill.plans import mart_build
from seriesmill.plans.backfill import MissingInputError
from seriesmill.plans.delivery import (
    DELIVERED_DAILY,
    DELIVERED_HISTORY,
    deliver_raw_tables,
)
from seriesmill.plans.merges import merge_monthly
from seriesmill.plans.runs import run_daily, run_full_rebuild
from seriesmill.queries.workspace import (
    log,
    create_scratch_landing_root,
    create_scratch_warehouse,
    restore_landing,
    create_warehouse_with_daily_store,
)
from seriesmill.registry import CORE_SERIES, OBSERVATION_KEY
from seriesmill.scratch import materialize, create_scratch_folder, staged
from seriesmill.sinks.datasets import with_year
from seriesmill.sinks.landing import write_files
from seriesmill.sources.landing import (
    history_files,
    filter_non_history_files,
    parse_raw_history_records,
)
from seriesmill.sources.tables import read_table, read_tables
from seriesmill.warehouse import DIM_DATE, FACT, HISTORY, MARTS, MONTHLY


def _read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_unified_indicators(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    )


def _read_exported_mart(spark: SparkSession, destination: str, name: str) -> DataFrame:
    return spark.read.schema(MARTS[name].schema).parquet(f"{destination}/{name}")


def staging_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three staging views and union them by column name."""
    view_names = register_staging_views(read_table(spark, data_dir, "history_store"))
    unioned = union_all(
        spark.table(name).withColumn("model_name", lit(name)) for name in view_names
    )
    value_columns = (model.value_column for model in STAGING_MODELS)
    return unioned.select(
        "model_name",
        "ref_date",
        *value_columns,
        "rolling_mean_30",
        "pct_change",
        "ref_year",
    )


def unified_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the history and the daily rows missing from it into a long-format table with indicator labels."""
    history, daily, registry = read_tables(
        spark, data_dir, "history_store", "daily_store", "series_registry"
    )
    indicators = marts.build_unified_indicators(
        marts.union_stores(history, marts.find_missing_from_history(history, daily)),
        registry,
    )
    return indicators.select(
        "indicator_name", "ref_date", "frequency", "obs_value", "ref_year", "origin"
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension with calendar attributes for every observation date."""
    return marts.build_date_dimension(_read_indicators(spark, data_dir))


def daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of observations with indicator labels and date attributes."""
    return marts.fact(_read_indicators(spark, data_dir))


def monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly mart from the history in a single query plan, without writing any tables."""
    return marts.build_monthly_mart_from_observations(
        *read_tables(spark, data_dir, "history_store", "series_registry")
    ).drop("ref_year")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three mart tables and read back the monthly mart."""
    warehouse = create_scratch_warehouse(spark)
    log.info(
        mart_build.build_marts(
            *read_tables(spark, data_dir, "history_store", "series_registry"), warehouse
        )
    )
    return warehouse.read(MONTHLY).drop("ref_year")


def incremental_mart_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the daily store into the stored monthly mart and return the inserted and updated rows."""
    history, daily, registry = read_tables(
        spark, data_dir, "history_store", "daily_store", "series_registry"
    )
    table = create_scratch_warehouse(spark).table(MONTHLY)
    table.replace(marts.build_monthly_mart_from_observations(history, registry))
    return merge_monthly(table, history, daily, registry).drop("ref_year")


def model_checks(spark: SparkSession, data_dir: str, layer: str = "all") -> DataFrame:
    """Run data quality checks on models built from the uncleaned landed history, accepting only the core series."""
    files, registry = read_tables(spark, data_dir, "landing_files", "series_registry")
    accepted_indicators = get_accepted_indicators(
        registry.filter(col("series_code").isin(*CORE_SERIES))
    )
    with staged(parse_raw_history_records(files)) as history:
        indicators = with_year(history).join(registry, "series_code", "left")
        models = build_staging_models(history) | marts.build_mart_models(indicators)
        results = materialize(
            evaluate_checks(models, CHECKS_BY_LAYER[layer], accepted_indicators)
        )
    log.info("All checks passed: %s", CheckReport(results.collect()).passed)
    return results


def export_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts, export them twice to the same path, and return the export's row counts and sums by year."""
    warehouse = create_scratch_warehouse(spark)
    destination = create_scratch_folder(spark, "export").path
    mart_build.build_marts(
        *read_tables(spark, data_dir, "history_store", "series_registry"), warehouse
    )
    for _ in range(2):
        log.info(mart_build.export_marts(warehouse, destination))
    value_columns = {
        "fact": col("obs_value"),
        "dim_date": lit(None),
        "monthly": col("mean_value"),
    }
    exported = union_all(
        _read_exported_mart(spark, destination, name).select(
            lit(name).alias("table_name"),
            "ref_year",
            value_column.cast("decimal(28,6)").alias("value"),
        )
        for name, value_column in value_columns.items()
    )
    by_table_and_year = exported.groupBy("table_name", "ref_year")
    return by_table_and_year.agg(
        count("*").alias("n_rows"), F.sum("value").alias("value_sum")
    )


def export_raw_tables(
    spark: SparkSession, data_dir: str, first_delivery: date = date(2026, 4, 1)
) -> DataFrame:
    """Deliver the raw tables to an external store twice and return its contents.

    The first delivery limits the daily rows to those loaded before `first_delivery`; the second includes all rows.
    """
    history, daily = read_tables(spark, data_dir, "history_store", "daily_store")
    external_store = create_scratch_warehouse(spark)
    for delivery_no, batch in enumerate(
        [daily.filter(col("loaded_at").cast("date") < first_delivery), daily], 1
    ):
        log.info(
            "Delivery %d: %s",
            delivery_no,
            deliver_raw_tables(history, batch, external_store.root, delivery_no),
        )
    delivered = union_all(
        external_store.read(spec).withColumn("table_name", lit(spec.name))
        for spec in (DELIVERED_DAILY, DELIVERED_HISTORY)
    )
    return delivered.select(
        "table_name", *OBSERVATION_KEY, "obs_value", "loaded_at", "delivery_no"
    )


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline (extract, load, build and validate) and return the monthly mart."""
    responses, registry, history = read_tables(
        spark, data_dir, "api_responses", "series_registry", "history_store"
    )
    warehouse = create_warehouse_with_daily_store(spark, data_dir)
    log.info(
        run_daily(
            responses,
            registry,
            create_scratch_landing_root(spark),
            warehouse,
            history=history,
        )
    )
    return warehouse.read(MONTHLY).drop("ref_year")


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full rebuild from the landed history files and return the exported monthly mart."""
    files, registry = read_tables(spark, data_dir, "landing_files", "series_registry")
    destination = create_scratch_folder(spark, "export").path
    log.info(
        run_full_rebuild(
            restore_landing(history_files(files)),
            registry,
            create_scratch_warehouse(spark),
            destination,
        )
    )
    return _read_exported_mart(spark, destination, MONTHLY.name).drop("ref_year")


def rebuild_missing_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the history table and exported marts after each of three rebuild attempts.

    The attempts use a wrong landing path, a landing zone without history files, and a complete landing zone.
    """
    files, registry, history = read_tables(
        spark, data_dir, "landing_files", "series_registry", "history_store"
    )
    warehouse = create_scratch_warehouse(spark)
    destination = create_scratch_folder(spark, "export").path
    derived_columns = {
        "unrounded_value": col("obs_value"),
        "rolling_mean_30": lit(None),
        "pct_change": lit(None),
    }
    warehouse.table(HISTORY).replace(with_year(history).withColumns(derived_columns))
    mart_build.build_marts(warehouse.read(HISTORY), registry, warehouse)
    mart_build.export_marts(warehouse, destination)

    def attempt_rebuild(attempt_no: int, landing_root: str) -> DataFrame:
        missing_series = []
        try:
            log.info(
                run_full_rebuild(
                    landing_root,
                    registry,
                    warehouse,
                    destination,
                    required=list(CORE_SERIES),
                )
            )
        except MissingInputError as error:
            log.warning("Attempt %d stopped: %s", attempt_no, error)
            missing_series = error.series
        summary = warehouse.read(HISTORY).agg(
            lit(attempt_no).alias("attempt_no"),
            lit(len(missing_series)).alias("n_missing"),
            lit(not missing_series).alias("is_rebuilt"),
            count("*").alias("history_rows"),
            coalesce(F.sum(col("obs_value").cast("decimal(38,6)")), lit(0)).alias(
                "history_value_sum"
            ),
        )
        for column, mart in {
            "fact_rows": FACT,
            "date_rows": DIM_DATE,
            "monthly_rows": MONTHLY,
        }.items():
            summary = summary.withColumn(
                column,
                _read_exported_mart(spark, destination, mart.name)
                .agg(count("*"))
                .scalar(),
            )
        return materialize(summary)

    wrong_path_summary = attempt_rebuild(1, create_scratch_landing_root(spark))
    root = restore_landing(filter_non_history_files(files))
    no_history_summary = attempt_rebuild(2, root)
    write_files(history_files(files), root)
    return union_all([wrong_path_summary, no_history_summary, attempt_rebuild(3, root)])
