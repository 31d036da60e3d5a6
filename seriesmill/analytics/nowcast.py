"""Nowcast monthly indicators before their release, using only the data fetched as of each day.

The archive is replayed as a point-in-time history, including revisions. A month is estimated daily from its
start until its release, however late, or until the archive ends. The estimate is the latest known value from
the previous 13 months plus a change. A Bayesian ridge regression per series predicts that change from

- the series' own history: its mean change in that calendar month and its deviation from its recent level;
- the daily series: the month-to-date change against the previous month in the exchange rate, the policy
  rate and, on average, all other daily series.

Changes are scaled by `step`, the series' median non-zero absolute change over the past year. The regression
is trained on first releases. Its sufficient statistics are cumulative sums over release dates, which gives
each day an expanding-window model without look-ahead bias or redundant fitting.

Between two updates to a series only the daily signals change. Each such interval remains a single row until
its model is fitted, so the daily rows are never sorted, shuffled or sent to Python.
"""

from datetime import date
from itertools import combinations_with_replacement
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    first,
    forall,
    get,
    greatest,
    isnotnull,
    last,
    lead,
    least,
    lit,
    nullif,
    sequence,
    sqrt,
    tanh,
    transform,
    try_divide,
    when,
    zip_with,
)

from seriesmill.functions.arithmetic import clip, safe_divide
from seriesmill.functions.arrays import array_median, collect_sorted
from seriesmill.functions.calendar import format_month, month_number, month_start
from seriesmill.functions.parsing import DECIMAL_TYPE
from seriesmill.operators.rows import (
    with_columns_no_pushdown,
    last_per_key,
    repartition_by_row_count,
    estimate_num_partitions,
)
from seriesmill.registry import (
    EXCHANGE_RATE,
    OBSERVATION_KEY,
    POLICY_RATE,
    join_registry,
)
from seriesmill.scratch import materialize
from seriesmill.sources.records import FETCH_ORDER, valid_records

# Estimates are flagged as overdue once more than this many days have passed since the start of their month.
OVERDUE_AFTER_DAYS = 120
COVERAGE = 0.8

_SIGNALS = ["exchange_signal", "policy_signal", "market_signal"]
# Sample columns that are only needed for fitting.
_FITTED_ON = ["outcome", "reversion", *_SIGNALS]
_RELEASE = ["released", "released_on"]
# Within an interval the change is linear in (1, signals), and its variance is linear in their pairwise products.
_CHANGE_TERMS = {f"change_{i}": i for i in range(len(_SIGNALS) + 1)}
_VARIANCE_TERMS = {
    f"variance_{i}_{j}": (i, j)
    for i, j in combinations_with_replacement(_CHANGE_TERMS.values(), 2)
}
# Broadcast threshold: this many days of signals take tens of megabytes.
_MAX_BROADCAST_DAYS = 2_000_000
_N_LAGS = 13
# A month is used for training only if this many consecutive preceding months were known.
_ENOUGH_PAST = 4
# Changes are clipped to this multiple of `step` so that an outlier cannot dominate a model.
_MAX_STEPS = 5.0
# A relative month-over-month change of this size in a daily series gives a signal of tanh(1).
_STRONG_MOVE = 0.05
# Prior: zero-mean coefficients and this variance of the scaled error, each weighted as this many months of data.
_PRIOR_VARIANCE = 3.0
_PRIOR_MONTHS = 6.0


def _as_of_window(*key: str) -> WindowSpec:
    return Window.partitionBy(*key).orderBy("day")


def compute_as_of_monthly_means(archive: DataFrame) -> DataFrame:
    """Return the `mean` per series and month as of the end of each `day` on which it was updated."""
    records = valid_records(archive, DECIMAL_TYPE).withColumn(
        "day", col("fetched_at").cast("date")
    )
    prev_value = F.lag("obs_value").over(
        _as_of_window("series_code", "month_no", "ref_date")
    )
    deltas = (
        last_per_key(records, [*OBSERVATION_KEY, "day"], FETCH_ORDER)
        .select(
            *OBSERVATION_KEY,
            month_number("ref_date").alias("month_no"),
            "day",
            "obs_value",
        )
        # Deduplication by day bounds the rows per series and month, and all later steps reuse this shuffle.
        .repartition(
            estimate_num_partitions(archive.sparkSession, archive.count()),
            "series_code",
            "month_no",
        )
        .withColumns(
            {
                "is_first": prev_value.isNull(),
                "added": col("obs_value") - coalesce(prev_value, lit(0)),
            }
        )
        .filter(col("is_first") | (col("added") != 0))
        .groupBy("series_code", "month_no", "day")
        .agg(F.sum("added").alias("added"), count_if("is_first").alias("n_added"))
    )
    month_window = _as_of_window("series_code", "month_no")
    mean = safe_divide(
        F.sum("added").over(month_window), F.sum("n_added").over(month_window)
    )
    return deltas.select("series_code", "month_no", "day", mean.alias("mean"))


def _with_lagged_means(means: DataFrame, n_lags: int) -> DataFrame:
    """Build `known` per series, month and update day: the as-of means of that month and the previous `n_lags`."""
    lags = range(n_lags + 1)
    month_window = _as_of_window("series_code", "month_no")
    return (
        means.withColumn("lag", explode(lit(list(lags))))
        .groupBy("series_code", (col("month_no") + col("lag")).alias("month_no"), "day")
        .agg(
            *(
                F.max(when(col("lag") == lag, col("mean"))).alias(f"lag_{lag}")
                for lag in lags
            )
        )
        .select(
            "series_code",
            "month_no",
            "day",
            array(
                *(
                    last(f"lag_{lag}", ignorenulls=True).over(month_window)
                    for lag in lags
                )
            ).alias("known"),
        )
    )


def _days(start: Column, end: Column) -> Column:
    return when(start <= end, sequence(start, end))


def _compute_daily_signals(means: DataFrame, last_day: date) -> DataFrame:
    """Compute the three signals per month and day incrementally, from deltas that are additive across series."""
    current_mean = col("known")[0]
    prev_month_mean = col("known")[1]
    signal = tanh(
        try_divide(
            current_mean - prev_month_mean, F.abs(prev_month_mean) * _STRONG_MOVE
        )
    )
    prev_signal = F.lag(signal).over(_as_of_window("series_code", "month_no"))
    code = col("series_code")
    series_filters = {
        "exchange_signal": code == EXCHANGE_RATE,
        "policy_signal": code == POLICY_RATE,
        "market_signal": ~code.isin(EXCHANGE_RATE, POLICY_RATE),
    }
    deltas = {
        "sum": coalesce(signal, lit(0.0)) - coalesce(prev_signal, lit(0.0)),
        "count": signal.isNotNull().cast("int") - prev_signal.isNotNull().cast("int"),
    }
    month_window = _as_of_window("month_no")
    return (
        _with_lagged_means(means, 1)
        .withColumns(deltas)
        .groupBy("month_no", "day")
        .agg(
            *(
                F.sum(when(series_filters[s], col(stat))).alias(f"{s}_{stat}")
                for s in _SIGNALS
                for stat in deltas
            )
        )
        .select(
            "month_no",
            _days(
                col("day"), coalesce(lead("day").over(month_window) - 1, lit(last_day))
            ).alias("days"),
            *(
                safe_divide(
                    F.sum(f"{s}_sum").over(month_window),
                    F.sum(f"{s}_count").over(month_window),
                ).alias(s)
                for s in _SIGNALS
            ),
        )
        .select("month_no", explode("days").alias("day"), *_SIGNALS)
    )


def _build_signal_timelines(means: DataFrame, last_day: date) -> DataFrame:
    """Build a daily array per month and signal, starting at `signals_from`. Size depends only on the date range."""
    signals = _compute_daily_signals(
        means.filter(col("frequency") == "daily"), last_day
    ).fillna(0.0, _SIGNALS)
    arrays = (collect_sorted("day", name).alias(name) for name in _SIGNALS)
    timelines = materialize(
        signals.groupBy("month_no").agg(F.min("day").alias("signals_from"), *arrays)
    )
    n_days = timelines.agg(F.sum(array_size(_SIGNALS[0]))).first()[0] or 0
    return broadcast(timelines) if n_days <= _MAX_BROADCAST_DAYS else timelines


def _get_signals_as_of(day: str) -> dict[str, Column]:
    """Look up each signal as of the date column `day`. Rows must already be joined to their month's timelines."""
    return {
        name: coalesce(get(name, datediff(day, "signals_from")), lit(0.0))
        for name in _SIGNALS
    }


def _build_samples(means: DataFrame, last_day: date) -> DataFrame:
    """Build a training row on the `day` of each first release and a row with null `outcome` per interval to estimate.

    An interval spans `day` to `until`. `released` and `released_on` contain future data and are for evaluation only.
    """
    means = means.filter(col("frequency") == "monthly")
    month_window = _as_of_window("series_code", "month_no")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    published = col("known")[0]
    start = month_start(col("month_no"))
    interval_end = least(lead("day").over(month_window) - 1, lit(last_day))
    is_first_release = F.lag(published).over(month_window).isNull()
    timing_cols = {
        "day": when(published.isNull(), greatest("day", start)).otherwise(col("day")),
        "until": when(published.isNull(), interval_end).when(
            is_first_release, col("day")
        ),
        "released": first(published, ignorenulls=True).over(unbounded_window),
        "released_on": F.min(when(published.isNotNull(), col("day"))).over(
            unbounded_window
        ),
    }
    lags = F.slice("known", 2, _N_LAGS)
    abs_changes = zip_with(
        lags,
        F.slice("known", 3, _N_LAGS),
        lambda later, earlier: F.abs(later - earlier),
    )
    snapshots = (
        # Shuffle once, before exploding the lags; model fitting reuses this partitioning by series.
        _with_lagged_means(
            repartition_by_row_count(
                means, "series_code", means.count(), growth=_N_LAGS + 1
            ),
            _N_LAGS,
        )
        .withColumns(
            {
                **timing_cols,
                "has_enough_past": forall(F.slice("known", 2, _ENOUGH_PAST), isnotnull),
            }
        )
        .filter(
            (col("day") <= col("until")) & (published.isNull() | col("has_enough_past"))
        )
    )
    step = coalesce(
        array_median(F.filter(abs_changes, lambda change: change > 0)), lit(0.0)
    )
    snapshots = with_columns_no_pushdown(
        snapshots,
        step=step,
        recent=array_median(F.slice(array_compact(lags), 1, 3)),
        previous_value=get(array_compact(lags), 0),
        months_ahead=array_position(transform(lags, isnotnull), True).cast("int"),
    )

    def scale_and_clip(difference: Column) -> Column:
        return clip(coalesce(try_divide(difference, "step"), lit(0.0)), _MAX_STEPS)

    # Use the previous value as the baseline, clipped around the recent median in case it is an outlier.
    anchor = col("recent") + clip(
        col("previous_value") - col("recent"), col("step") * _MAX_STEPS
    )
    return snapshots.select(
        "series_code",
        "month_no",
        "day",
        "until",
        *_RELEASE,
        "step",
        anchor.alias("anchor"),
        "previous_value",
        "months_ahead",
        "has_enough_past",
        scale_and_clip(array_median(array_compact(lags)) - anchor).alias("reversion"),
        when(published.isNotNull(), scale_and_clip(published - anchor)).alias(
            "outcome"
        ),
    )


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    """Return prefix sums along axis 0, where entry n is the sum of the first n terms."""
    return np.concatenate([np.zeros((1, *terms.shape[1:])), terms]).cumsum(axis=0)


def _build_features(
    cases: pa.Table, train_samples: pa.Table, n_train: np.ndarray
) -> np.ndarray:
    """Build the feature matrix for `cases`.

    The seasonal feature is the calendar month's mean change over the first `n_train` training samples,
    shrunk towards zero.
    """
    month_one_hot = np.eye(12)[train_samples["month_no"].to_numpy() % 12]
    seasonal_means = _prefix_sums(
        month_one_hot * train_samples["outcome"].to_numpy()[:, None]
    ) / (_prefix_sums(month_one_hot) + 1)
    seasonal_feature = seasonal_means[n_train, cases["month_no"].to_numpy() % 12]
    return np.column_stack(
        [seasonal_feature, *(cases[name] for name in ["reversion", *_SIGNALS])]
    )


def _split_intervals(intervals: pa.Table, split_days: np.ndarray) -> pa.Table:
    """Split the intervals so that a new one starts on each of `split_days`, which must be sorted."""
    starts = intervals["day"].to_numpy()
    ends = intervals["until"].to_numpy()
    split_offsets = np.searchsorted(split_days, starts, side="right")
    n_subintervals = np.searchsorted(split_days, ends, side="right") - split_offsets + 1
    parent_idx = np.repeat(np.arange(len(intervals)), n_subintervals)
    subinterval_no = (
        np.arange(len(parent_idx))
        - (n_subintervals.cumsum() - n_subintervals)[parent_idx]
    )
    starts = starts[parent_idx]
    ends = ends[parent_idx]
    split_idx = np.flatnonzero(subinterval_no)
    starts[split_idx] = split_days[
        (split_offsets[parent_idx] + subinterval_no - 1)[split_idx]
    ]
    ends[split_idx - 1] = starts[split_idx] - np.timedelta64(1, "D")
    subintervals = intervals.drop_columns(["day", "until"]).take(parent_idx)
    return subintervals.append_column("day", pa.array(starts)).append_column(
        "until", pa.array(ends)
    )


def _fit(cases: pa.Table) -> pa.Table:
    """Fit one series and return its unlabelled intervals with change and variance terms in units of `step`.

    Intervals are split wherever the model changes. A series has one training sample per published month and
    at most one sample per month and day.
    """
    is_unlabelled = cases["outcome"].is_null()
    train_samples = cases.filter(pc.invert(is_unlabelled)).sort_by(
        [("day", "ascending"), ("month_no", "ascending")]
    )
    release_days = train_samples["day"].to_numpy()
    intervals = _split_intervals(cases.filter(is_unlabelled), np.unique(release_days))
    n_train = np.searchsorted(release_days, intervals["day"].to_numpy(), side="right")
    train_matrix = np.column_stack(
        [
            _build_features(
                train_samples, train_samples, np.arange(len(train_samples))
            ),
            train_samples["outcome"],
        ]
    )
    features = _build_features(intervals, train_samples, n_train)

    # Fit one model per distinct training set size.
    train_sizes, model_idx = np.unique(n_train, return_inverse=True)
    moments = _prefix_sums(np.einsum("ni,nj->nij", train_matrix, train_matrix))[
        train_sizes
    ]
    k = features.shape[1]
    gram_inv = np.linalg.inv(moments[:, :k, :k] + _PRIOR_MONTHS * np.eye(k))
    xty = moments[:, :k, k]
    coefficients = np.einsum("mij,mj->mi", gram_inv, xty)
    penalized_rss = moments[:, k, k] - (coefficients * xty).sum(axis=1)
    variance = (penalized_rss + _PRIOR_MONTHS * _PRIOR_VARIANCE) / (
        train_sizes + _PRIOR_MONTHS
    )

    # Each day's feature vector is (1, signals) @ basis.
    n_history_features = k - len(_SIGNALS)
    basis = np.zeros((len(intervals), len(_CHANGE_TERMS), k))
    basis[:, 0, :n_history_features], basis[:, 1:, n_history_features:] = features[
        :, :n_history_features
    ], np.eye(len(_SIGNALS))
    change_terms = np.einsum("nij,nj->in", basis, coefficients[model_idx])
    quadratic_form = basis @ gram_inv[model_idx] @ basis.mT
    quadratic_form[:, 0, 0] += 1
    variance_terms = (quadratic_form * (2 - np.eye(len(_CHANGE_TERMS)))).T * variance[
        model_idx
    ]
    return pa.table(
        {name: intervals[name] for name in cases.column_names if name not in _FITTED_ON}
        | {"n_training_months": n_train}
        | {name: change_terms[term] for name, term in _CHANGE_TERMS.items()}
        | {name: variance_terms[term] for name, term in _VARIANCE_TERMS.items()}
    )


def _compute_estimates(
    cases: DataFrame, timelines: DataFrame, coverage: float
) -> DataFrame:
    terms_ddl = ", ".join(
        f"{name} double" for name in [*_CHANGE_TERMS, *_VARIANCE_TERMS]
    )
    fitted = (
        cases.join(timelines, "month_no", "left")
        .withColumns(_get_signals_as_of("day"))
        .select(*cases.columns, *_SIGNALS)
        .groupBy("series_code")
        .applyInArrow(
            _fit,
            f"{cases.drop(*_FITTED_ON).schema.toDDL()}, n_training_months bigint, {terms_ddl}",
        )
    )
    intervals = with_columns_no_pushdown(
        fitted.join(timelines, "month_no", "left"),
        year_month=format_month(col("month_no")),
        due_on=month_start(col("month_no")) + OVERDUE_AFTER_DAYS,
    )
    daily_rows = intervals.withColumn("as_of_date", explode(sequence("day", "until")))
    regressors = [lit(1.0), *map(col, _SIGNALS)]
    change = sum(col(name) * regressors[i] for name, i in _CHANGE_TERMS.items())
    variance = sum(
        col(name) * regressors[i] * regressors[j]
        for name, (i, j) in _VARIANCE_TERMS.items()
    )
    scale = nullif("step", lit(0.0)) * sqrt("months_ahead")
    prediction_cols = {
        "estimate": col("anchor") + col("step") * change,
        "margin": scale * sqrt(variance) * NormalDist().inv_cdf((1 + coverage) / 2),
    }
    return (
        daily_rows.withColumns(_get_signals_as_of("as_of_date"))
        .withColumns(prediction_cols)
        .select(
            "series_code",
            "year_month",
            "as_of_date",
            "estimate",
            (col("estimate") - col("margin")).alias("lower_bound"),
            (col("estimate") + col("margin")).alias("upper_bound"),
            "previous_value",
            "months_ahead",
            "n_training_months",
            "has_enough_past",
            (col("as_of_date") > col("due_on")).alias("is_overdue"),
            *(name for name in _RELEASE if name in cases.columns),
        )
    )


def _replay_archive(archive: DataFrame, registry: DataFrame) -> tuple[DataFrame, date]:
    """Return the point-in-time monthly means of registered series and the archive's latest fetch date."""
    last_day = archive.agg(F.max("fetched_at").cast("date")).first()[0]
    return materialize(
        join_registry(compute_as_of_monthly_means(archive), registry, "frequency")
    ), last_day or date(1970, 1, 1)


def nowcast(
    archive: DataFrame, registry: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Return an estimate and a prediction interval at `coverage` per monthly series, unpublished month and day.

    `previous_value` is from `months_ahead` months earlier, and the interval widens with that horizon. The bounds
    are null for a series that was constant over the past year. `has_enough_past` indicates whether all four
    preceding months were known.
    """
    means, last_day = _replay_archive(archive, registry)
    return _compute_estimates(
        _build_samples(means, last_day).drop(*_RELEASE),
        _build_signal_timelines(means, last_day),
        coverage,
    )


def backtest(
    archive: DataFrame, registry: DataFrame, coverage: float = COVERAGE
) -> DataFrame:
    """Evaluate each series' nowcasts and a naive no-change baseline against each month's first release.

    The `final_` metrics cover only the last nowcast of each month.
    """
    means, last_day = _replay_archive(archive, registry)
    released_samples = _build_samples(means, last_day).filter(isnotnull("released_on"))
    is_within_bounds = col("released").between(col("lower_bound"), col("upper_bound"))

    def build_metrics(prefix: str, condition: Column) -> list[Column]:
        return [
            avg(when(condition, F.abs(col("estimate") - col("released")))).alias(
                f"{prefix}nowcast_error"
            ),
            avg(when(condition, F.abs(col("previous_value") - col("released")))).alias(
                f"{prefix}naive_error"
            ),
            count_if(condition & is_within_bounds.isNotNull()).alias(
                f"{prefix}n_bands"
            ),
            count_if(condition & is_within_bounds).alias(f"{prefix}n_inside_band"),
        ]

    is_final = col("as_of_date") == col("released_on") - 1
    return (
        _compute_estimates(
            released_samples, _build_signal_timelines(means, last_day), coverage
        )
        .groupBy("series_code")
        .agg(
            count_if(is_final).alias("n_months"),
            count("*").alias("n_nowcasts"),
            *build_metrics("", lit(True)),
            *build_metrics("final_", is_final),
        )
    )
