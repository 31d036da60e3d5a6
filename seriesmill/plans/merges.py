"""Update stored tables incrementally, without a full backfill or rebuild. All merges are idempotent."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from seriesmill.functions.parsing import DECIMAL_TYPE
from seriesmill.models.marts import (
    find_missing_from_history,
    build_date_dimension,
    fact,
    build_monthly_summary,
    union_stores,
    build_unified_indicators,
    with_monthly_change,
)
from seriesmill.operators.features import compute_incremental_features
from seriesmill.operators.increments import (
    prune_to_changed_ranges,
    at_keys_of,
    in_months_of,
)
from seriesmill.operators.rows import first_per_key
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.scratch import materialize, staged
from seriesmill.sinks.datasets import with_year
from seriesmill.sinks.table import Table
from seriesmill.sources.records import get_last_fetched
from seriesmill.warehouse import MONTHLY


def merge_features(
    history: Table, changes: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert new or revised observations together with the features they affect; return the rows written."""
    with staged(changes.select(*OBSERVATION_KEY, "obs_value")) as staged_changes:
        upserts = materialize(
            compute_incremental_features(history.read(), staged_changes, registry)
        )
    history.upsert(upserts)
    return upserts


def merge_daily_rows(
    history: Table, daily: DataFrame, registry: DataFrame
) -> DataFrame:
    """Merge daily rows missing from the history table, including late-arriving ones; return the rows written."""
    affected_partitions = history.read(history.partitions_of(with_year(daily)))
    return merge_features(
        history, find_missing_from_history(affected_partitions, daily), registry
    )


def find_revisions(target: DataFrame, archive: DataFrame, since: date) -> DataFrame:
    """Return the latest values fetched on or after `since` that are new to `target` ('inserted') or differ ('updated')."""
    candidates = materialize(
        get_last_fetched(
            archive.filter(col("fetched_at") >= lit(since).cast("timestamp_ntz")),
            DECIMAL_TYPE,
        )
    )
    existing = at_keys_of(target, candidates).select(
        *OBSERVATION_KEY, col("obs_value").alias("old_value")
    )
    return (
        candidates.join(existing, OBSERVATION_KEY, "left")
        .filter(~col("obs_value").eqNullSafe(col("old_value")))
        .withColumn(
            "change_kind", when(isnull("old_value"), "inserted").otherwise("updated")
        )
    )


def merge_revisions(observations: Table, archive: DataFrame, since: date) -> DataFrame:
    """Upsert the rows from `find_revisions` into a table without features and return them. Never deletes rows."""
    revisions = materialize(
        with_year(find_revisions(observations.read(), archive, since))
    )
    observations.upsert(revisions)
    return revisions


def merge_facts(
    facts: Table, dim_date: Table, daily: DataFrame, registry: DataFrame
) -> int:
    """Append new daily rows to the fact table and new dates to the dimension; return the number of facts inserted."""
    indicators = build_unified_indicators(daily, registry)
    dim_date.append(
        build_date_dimension(indicators).join(dim_date.read(), "ref_date", "left_anti")
    )
    return facts.insert_absent(
        fact(indicators, dim_date.read()), ["obs_value"]
    ).n_inserted


def _recompute_monthly_summaries(
    history: DataFrame, daily: DataFrame, registry: DataFrame
) -> DataFrame:
    """Recompute summaries for months that have daily rows. History takes precedence for keys in both stores."""
    combined = union_stores(in_months_of(history, daily), daily)
    prioritized = combined.withColumn("is_daily", col("origin") == "daily").drop(
        "origin"
    )
    # Repartition by series so that deduplication and aggregation share one shuffle.
    observations = first_per_key(
        prioritized.repartition("series_code"), OBSERVATION_KEY, ["is_daily"]
    )
    return build_monthly_summary(observations, registry)


def compute_monthly_upserts(target: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the monthly mart rows to insert or update, given recomputed summaries for some months.

    Adjacent months are read from `target`, since a changed mean also affects the next month's
    month-over-month change.
    """
    key_cols = list(MONTHLY.key)
    existing = prune_to_changed_ranges(target, summaries, "indicator_name", 1).select(
        *key_cols, struct(*target.columns).alias("old")
    )
    months = (
        existing.join(summaries.withColumn("is_fresh", lit(True)), key_cols, "full")
        .withColumns(
            {
                name: coalesce(name, f"old.{name}")
                for name in summaries.drop(*key_cols).columns
            }
        )
        .withColumn(
            "is_reached",
            F.max("is_fresh").over(
                Window.partitionBy("indicator_name").orderBy("year_month")
            ),
        )
    )
    return (
        with_monthly_change(months)
        .filter(col("is_reached") & ~struct(*target.columns).eqNullSafe(col("old")))
        .select(
            *target.columns,
            when(isnull("old"), "inserted").otherwise("updated").alias("change_kind"),
        )
    )


def merge_monthly(
    monthly: Table, history: DataFrame, daily: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert and return the monthly rows affected by daily rows that are missing from `history`."""
    with staged(_recompute_monthly_summaries(history, daily, registry)) as summaries:
        upserts = materialize(compute_monthly_upserts(monthly.read(), summaries))
    monthly.upsert(upserts)
    return upserts
