"""Data vintages: observation version history, point-in-time snapshots, publication lags and revisions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from seriesmill.functions.arithmetic import safe_divide
from seriesmill.functions.calendar import month_number, parse_month_number, month_start
from seriesmill.functions.parsing import DECIMAL_TYPE, DOUBLE_TYPE
from seriesmill.operators.hot_keys import reduce_with_skew_handling
from seriesmill.operators.long_series import over_long_series, over_series
from seriesmill.operators.rows import last_per_key
from seriesmill.registry import OBSERVATION_KEY
from seriesmill.sources.records import FETCH_ORDER, valid_records


def _version_boundary_flags(records: WindowSpec) -> dict[str, Column]:
    return {
        "is_start": ~col("obs_value").eqNullSafe(lag("obs_value").over(records)),
        "is_last": lead("obs_value").over(records).isNull(),
    }


def _version_intervals(boundaries: WindowSpec) -> dict[str, Column]:
    """Derive `valid_to` and `n_records` from the next boundary: a new version's start or this version's last record."""
    end_position = col("position") + when(col("is_start"), 0).otherwise(1)
    return {
        "valid_to": lead(when(col("is_start"), col("fetched_at"))).over(boundaries),
        "n_records": coalesce(
            lead(end_position).over(boundaries) - col("position"), lit(1)
        ),
    }


def _versions(records: DataFrame, over: Callable[..., DataFrame]) -> DataFrame:
    flagged = over(
        records.distinct(), OBSERVATION_KEY, FETCH_ORDER, _version_boundary_flags
    )
    boundaries = flagged.filter(col("is_start") | col("is_last")).withColumnRenamed(
        "seq_no", "position"
    )
    version_starts = over(
        boundaries, OBSERVATION_KEY, FETCH_ORDER, _version_intervals
    ).filter("is_start")
    return version_starts.select(
        *OBSERVATION_KEY,
        col("seq_no").cast("int").alias("version_no"),
        "obs_value",
        col("fetched_at").alias("valid_from"),
        "valid_to",
        "n_records",
    )


def observation_versions(archive: DataFrame) -> DataFrame:
    """Return every version of each observation with its validity interval in fetch time (SCD Type 2).

    An observation can be fetched and revised any number of times, so records for hot keys are split into blocks.
    """
    return reduce_with_skew_handling(
        archive,
        partial(valid_records, value_type=DECIMAL_TYPE),
        OBSERVATION_KEY,
        reduce=partial(_versions, over=over_series),
        reduce_hot=partial(_versions, over=over_long_series),
    )


def build_month_start_snapshots(
    archive: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return each series' latest observation and distinct date count as of the start of each month (yyyy-MM).

    Each record is assigned to the first cutoff after its fetch and carried forward by running aggregates,
    which avoids duplicating records for every cutoff.
    """
    first_cutoff = parse_month_number(first_month)
    last_cutoff = parse_month_number(last_month)
    before_cutoff = archive.filter(
        col("fetched_at") < month_start(lit(last_cutoff)).cast("timestamp_ntz")
    )
    records = valid_records(before_cutoff, DOUBLE_TYPE).withColumn(
        "known_from", greatest(month_number("fetched_at") + 1, lit(first_cutoff))
    )
    is_first_seen = col("known_from") == F.min("known_from").over(
        Window.partitionBy(*OBSERVATION_KEY)
    )
    monthly_updates = (
        last_per_key(records, [*OBSERVATION_KEY, "known_from"], FETCH_ORDER)
        .withColumn("is_first_sight", is_first_seen)
        .groupBy("series_code", "known_from")
        .agg(
            count_if("is_first_sight").alias("n_new"),
            F.max("ref_date").alias("ref_date"),
            max_by("obs_value", "ref_date").alias("obs_value"),
        )
    )
    cutoff_window = Window.partitionBy("series_code").orderBy("known_from")
    snapshots = monthly_updates.select(
        "series_code",
        sequence(
            "known_from",
            lead("known_from", default=last_cutoff + 1).over(cutoff_window) - 1,
        ).alias("cutoffs"),
        F.max(struct("ref_date", "known_from", "obs_value"))
        .over(cutoff_window)
        .alias("newest"),
        F.sum("n_new").over(cutoff_window).alias("n_known"),
    )
    cutoff_date = month_start(col("cutoff")).alias("cutoff_date")
    return snapshots.withColumn("cutoff", explode("cutoffs")).select(
        "series_code", cutoff_date, "newest.ref_date", "newest.obs_value", "n_known"
    )


def compute_publication_lags(archive: DataFrame) -> DataFrame:
    """Compute the minimum, lower median and maximum publication lag in days for each series.

    A release is a fetch day that advances the latest reference date; its lag is the age of that date. Older
    dates in the same fetch are ignored because they only reflect the fetch frequency. The lag is overestimated
    by less than the observation interval or the fetch interval, whichever is shorter. The first fetch day is not
    a release because it has no earlier fetch to compare against. Dates later than their fetch day are excluded.
    """
    records = valid_records(archive, DOUBLE_TYPE).withColumn(
        "seen_on", col("fetched_at").cast("date")
    )
    preceding_window = (
        Window.partitionBy("series_code")
        .orderBy("seen_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        records.filter(col("ref_date") <= col("seen_on"))
        .groupBy("series_code", "seen_on")
        .agg(F.max("ref_date").alias("newest"))
        .withColumn(
            "is_release", col("newest") > F.max("newest").over(preceding_window)
        )
        .filter("is_release")
        .withColumn("lag_days", datediff("seen_on", "newest"))
        .groupBy("series_code")
        .agg(
            count("*").alias("n_releases"),
            F.min("lag_days").alias("min_lag_days"),
            expr("percentile_disc(0.5) within group (order by lag_days)")
            .cast("int")
            .alias("median_lag_days"),
            F.max("lag_days").alias("max_lag_days"),
        )
    )


def summarise_revisions(archive: DataFrame) -> DataFrame:
    """Summarise the count and size of revisions between the first and last fetched values, per series.

    This measures the error of a first-write-wins store. `n_reverted` counts observations that changed and
    then returned to their original value. Means cover revised observations only.
    """
    first_value, last_value = (
        agg_fn("obs_value", struct(*FETCH_ORDER)) for agg_fn in (min_by, max_by)
    )
    observations = (
        valid_records(archive, DECIMAL_TYPE)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            when(last_value != first_value, last_value - first_value).alias("revision"),
            (F.min("obs_value") < F.max("obs_value")).alias("has_changed"),
        )
    )
    n_revised = count("revision")
    return observations.groupBy("series_code").agg(
        count("*").alias("n_obs"),
        n_revised.alias("n_revised"),
        (count_if("has_changed") - n_revised).alias("n_reverted"),
        safe_divide(F.sum("revision"), n_revised).alias("mean_revision"),
        safe_divide(F.sum(F.abs("revision")), n_revised).alias("mean_abs_revision"),
        F.max(F.abs("revision")).alias("max_abs_revision"),
    )
