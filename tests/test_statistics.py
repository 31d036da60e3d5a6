"""Test queries with no SQL reference against brute-force results, error bounds or held-out accuracy."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from functools import cache
from statistics import pvariance

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from seriesmill.analytics import forecast, nowcast
from seriesmill.analytics.decomposition import find_optimal_segments
from seriesmill.analytics.regression import (
    correlate_at_lags,
    forecast_autoregressive,
    regress_on_core_series,
)
from seriesmill.analytics.sketches import find_heavy_hitter_series
from seriesmill.queries import shared_sql, statistics
from seriesmill.queries.workspace import read_history
from seriesmill.sources.tables import read_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    to_decimal,
    make_df,
    monthly_series,
    nth_month,
    physical_plan,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["sample_dir", "edge_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def exact_means(data_dir: str) -> dict[int, dict[int, Fraction]]:
    """Return each series' exact monthly means, keyed by month index in chronological order."""
    values = defaultdict(lambda: defaultdict(list))
    for row in pq.read_table(f"{data_dir}/history_store.parquet").to_pylist():
        values[row["series_code"]][
            row["ref_date"].year * 12 + row["ref_date"].month - 1
        ].append(row["obs_value"])
    return {
        code: {
            month: Fraction(sum(months[month])) / len(months[month])
            for month in sorted(months)
        }
        for code, months in values.items()
    }


def exact_changes(data_dir: str) -> dict[int, dict[int, Fraction]]:
    return {
        code: {
            month: mean - means[month - 1]
            for month, mean in means.items()
            if month - 1 in means
        }
        for code, means in exact_means(data_dir).items()
    }


def series_codes_matching(data_dir: str, **filters: str) -> set[int]:
    registry = pq.read_table(f"{data_dir}/series_registry.parquet").to_pylist()
    return {
        row["series_code"] for row in registry if filters.items() <= row.items()
    } & set(exact_means(data_dir))


def label(month: int) -> str:
    return f"{month // 12:04d}-{month % 12 + 1:02d}"


def centre_and_normalize(values: list[Fraction]) -> np.ndarray:
    centred = np.array([value - sum(values) / len(values) for value in values], float)
    return centred / np.linalg.norm(centred)


def assert_rows(actual, expected: list[tuple], tolerance: float = 1e-8) -> None:
    assert expected
    assert_same_rows(
        actual, make_arrow_table(actual.schema.toDDL(), expected), tolerance
    )


def test_trend_matches_dense_least_squares_solution(spark, data_dir):
    actual = defaultdict(list)
    for code, *values in collect_sorted_tuples(
        statistics.trend_cycle_split(spark, data_dir)
    ):
        actual[code].append(values)
    assert set(actual) == {
        code for code, means in exact_means(data_dir).items() if len(means) >= 24
    }
    for code, rows in actual.items():
        means = np.array(list(exact_means(data_dir)[code].values()), float)
        second_differences = np.diff(np.eye(len(means)), 2, axis=0)
        trend = np.linalg.solve(
            np.eye(len(means)) + 14400 * second_differences.T @ second_differences,
            means,
        )
        assert [row[0] for row in rows] == list(map(label, exact_means(data_dir)[code]))
        expected = np.column_stack([means, trend, means - trend])
        np.testing.assert_allclose(
            [row[1:] for row in rows], expected, rtol=0, atol=1e-8 * np.abs(means).max()
        )


def exact_segments(
    means: list[Fraction], min_length: int = 12, penalty_weight: float = 3
) -> list[tuple[int, int]]:
    """Return the minimum-cost segmentation in exact arithmetic, breaking ties by fewest, then earliest, breakpoints."""
    penalty = Fraction(penalty_weight * math.log(len(means))) * pvariance(means)
    sums = np.cumsum([0, *means])
    squares = np.cumsum([0, *(mean * mean for mean in means)])

    def squared_error(start: int, end: int) -> Fraction:
        return (
            squares[end]
            - squares[start]
            - (sums[end] - sums[start]) ** 2 / (end - start)
        )

    best = {0: (0, 0, (0,))}
    for end in range(min_length, len(means) + 1):
        best[end] = min(
            (cost + penalty + squared_error(start, end), count + 1, (*breakpoints, end))
            for start, (cost, count, breakpoints) in best.items()
            if end - start >= min_length
        )
    breakpoints = best[len(means)][2]
    return list(zip(breakpoints, breakpoints[1:]))


def test_structural_breaks_match_exact_segmentation(spark, data_dir):
    expected = []
    for code in series_codes_matching(data_dir, unit_kind="percent"):
        months, means = map(list, zip(*exact_means(data_dir)[code].items()))
        for regime_no, (start, end) in enumerate(
            exact_segments(means) if len(means) >= 24 else [], 1
        ):
            level = float(sum(means[start:end]) / (end - start))
            expected.append(
                (
                    code,
                    regime_no,
                    label(months[start]),
                    label(months[end - 1]),
                    end - start,
                    level,
                )
            )
    assert_rows(statistics.structural_breaks(spark, data_dir), expected)


def test_segmentation_ties_resolve_to_earliest_breakpoint():
    rng = np.random.default_rng(0)
    cases = [
        [0] * 12 + [1] + [2] * 12,
        [7] * 30,
        *(rng.integers(0, 2, 14).tolist() for _ in range(200)),
    ]
    for values in cases:
        actual = [
            (seg["start"], seg["start"] + seg["length"])
            for seg in find_optimal_segments(np.array(values) / 10, 2, 0.2)
        ]
        assert actual == exact_segments(list(map(Fraction, values)), 2, 0.2), values


def test_regression_matches_least_squares(spark, data_dir):
    changes = exact_changes(data_dir)
    core = [changes.pop(code) for code in (1, 11, 433)]
    expected = []
    for code, series_changes in changes.items():
        months = [
            month for month in series_changes if all(month in series for series in core)
        ]
        if len(months) >= 24:
            design = np.array(
                [[1, *(series[month] for series in core)] for month in months], float
            )
            target = np.array([series_changes[month] for month in months], float)
            coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
            r_squared = (
                1 - rss / (target.var() * len(months)) if len(set(target)) > 1 else None
            )
            expected.append((code, len(months), *coefficients, r_squared))
    assert_rows(statistics.core_driver_regression(spark, data_dir), expected)


@pytest.mark.parametrize(
    "policy",
    [lambda n, x, y: 0.1 * n, lambda n, x, y: 2 * x - 3 * y + n],
    ids=["steady", "collinear"],
)
def test_regression_is_empty_for_rank_deficient_design(spark, policy):
    exchange_rate, inflation, target = (
        np.random.default_rng(0).integers(0, 1000, (3, 40)) / 100
    )
    series = {
        1: exchange_rate,
        11: policy(np.arange(40), exchange_rate, inflation),
        433: inflation,
        5: target,
    }
    rows = [
        row
        for code, values in series.items()
        for row in monthly_series(code, 2020, values)
    ]
    assert regress_on_core_series(make_df(spark, "history_store", rows)).isEmpty()


def test_fits_are_numerically_stable_under_large_offset(spark):
    noise, inflation = np.random.default_rng(0).normal(size=(2, 60))
    series = {
        5: noise,
        6: [str(10**11 + to_decimal(value)) for value in noise],
        433: inflation,
    }
    history = make_df(
        spark,
        "history_store",
        [row for code in series for row in monthly_series(code, 2020, series[code])],
    )
    for result, columns in (
        (correlate_at_lags(history), ["lag_months", "correlation"]),
        (forecast_autoregressive(history), ["horizon", "slope"]),
    ):
        assert_same_rows(
            *(
                result.filter(col("series_code") == code).select(*columns)
                for code in (5, 6)
            ),
            1e-12,
        )


def test_factors_match_leading_singular_vectors(spark, data_dir):
    months = range(2024 * 12, 2026 * 12)
    vectors = [
        [changes.get(month) for month in months]
        for changes in exact_changes(data_dir).values()
    ]
    profiles = np.array(
        [
            centre_and_normalize(vec)
            for vec in vectors
            if None not in vec and len(set(vec)) > 1
        ]
    )
    _, singular_values, components = np.linalg.svd(profiles)
    variance_ratios = singular_values**2 / len(profiles)
    expected = [
        (
            i + 1,
            label(month),
            entry * np.sign(max(components[i], key=abs)),
            variance_ratios[i],
        )
        for i in range(3)
        for month, entry in zip(months, components[i])
    ]
    assert_rows(statistics.common_factors(spark, data_dir), expected)


def test_seasonal_cluster_cost_is_close_to_best_kmeans_restart(spark, data_dir):
    changes, profiles = exact_changes(data_dir), {}
    for code in sorted(series_codes_matching(data_dir, frequency="monthly")):
        by_month = [
            [change for month, change in changes[code].items() if month % 12 == n]
            for n in range(12)
        ]
        if (
            min(map(len, by_month)) >= 2
            and len(set(averages := [sum(group) / len(group) for group in by_month]))
            > 1
        ):
            profiles[code] = centre_and_normalize(averages)
    codes, n_changes, labels, distances = map(
        np.array,
        zip(*collect_sorted_tuples(statistics.seasonal_clusters(spark, data_dir))),
    )
    assert list(zip(codes, n_changes)) == [
        (code, len(changes[code])) for code in profiles
    ]
    assert set(labels) == {0, 1, 2, 3}
    vectors = np.array(list(profiles.values()))

    def squared_centroid_distances(assignment: np.ndarray) -> np.ndarray:
        return (
            (
                vectors[:, None]
                - [vectors[assignment == n].mean(axis=0) for n in np.unique(assignment)]
            )
            ** 2
        ).sum(2)

    assert distances == pytest.approx(
        squared_centroid_distances(labels)[np.arange(len(labels)), labels], abs=1e-9
    )
    for assignment in np.random.default_rng(0).integers(0, 4, (300, len(vectors))):
        for _ in range(20):
            assignment = squared_centroid_distances(assignment).argmin(axis=1)
        assert (
            distances.sum()
            <= 1.05 * squared_centroid_distances(assignment).min(axis=1).sum() + 1e-9
        )


@pytest.mark.parametrize("tables", ["large_dir", "edge_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""select frequency, year(ref_date) as ref_year, list(pct_change) as changes
        from {shared_sql.with_features("history_store")} join series_registry using (series_code)
        where pct_change is not null group by 1, 2"""
    rows = run_sql(data_dir, sql).to_pylist()
    groups = {
        (row["frequency"], row["ref_year"]): np.array(row["changes"]) for row in rows
    }
    estimates = collect_sorted_tuples(
        statistics.approx_change_quantiles(spark, data_dir)
    )
    assert len(estimates) == 7 * len(groups)
    for frequency, year, percentile, n_changes, estimate in estimates:
        changes = groups[frequency, year]
        ranks = (
            np.flatnonzero(
                np.isclose(np.sort(changes), estimate, rtol=1e-9, atol=1e-12)
            )
            + 1
        )
        assert n_changes == len(changes)
        assert (
            np.abs(ranks - n_changes * percentile / 100).min() <= 1 + 0.002 * n_changes
        )


@pytest.mark.parametrize("tables", ["large_dir", "edge_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = f"""
        with sightings as (
            select strftime(fetched_at, '%Y-%m') as month, count(*) as n,
                month = min(month) over (partition by series_code, ref_date) as is_first
            from {shared_sql.VALID_ARCHIVE} group by month, series_code, ref_date)
        select month, sum(n)::bigint, count(*), sum(count_if(is_first)) over (order by month)::bigint
        from sightings group by 1 order by 1"""
    estimates = collect_sorted_tuples(
        statistics.approx_distinct_observations(spark, data_dir)
    )
    for estimate, row in zip(
        estimates, run_sql(data_dir, sql).to_pylist(), strict=True
    ):
        expected = tuple(row.values())
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    code = (
        when(bucket < 333, -1)
        .when(bucket < 343, -2)
        .when(bucket < 347, -3)
        .otherwise(col("id"))
    )
    actual = collect_sorted_tuples(
        find_heavy_hitter_series(
            spark.range(500_000, numPartitions=300).select(code.alias("series_code"))
        )
    )
    assert actual == [
        (-2, pytest.approx(5000, abs=1000), 500_000),
        (-1, pytest.approx(166_500, abs=1000), 500_000),
    ]


def test_archive_heavy_hitters_match_exact_counts(spark, data_dir):
    counts = Counter(
        pq.read_table(f"{data_dir}/api_records.parquet")["series_code"].to_pylist()
    )
    expected = [
        (code, n, counts.total())
        for code, n in sorted(counts.items())
        if n >= 0.0075 * counts.total()
    ]
    assert (
        collect_sorted_tuples(statistics.approx_busiest_series(spark, data_dir))
        == expected
    )


def test_forecasts_every_month_with_full_year_of_history(spark, data_dir):
    expected = [
        (code, label(month), float(mean), float(means[month - 1]))
        for code in series_codes_matching(
            data_dir, frequency="monthly", unit_kind="percent"
        )
        for means in [exact_means(data_dir)[code]]
        for month, mean in means.items()
        if month >= 2025 * 12 and all(month - lag in means for lag in range(13))
    ]
    forecasts = statistics.next_month_forecast(spark, data_dir)
    assert_rows(forecasts.drop("predicted_value"), expected)
    assert np.isfinite(collect_sorted_tuples(forecasts, "predicted_value")).all()


def test_saved_model_beats_naive_baseline_without_data_leakage(
    spark, large_dir, tmp_path
):
    rates = read_history(spark, large_dir, frequency="monthly", unit_kind="percent")
    forecasts, metrics = forecast.train_and_evaluate(
        rates, "2025-01", str(tmp_path / "all")
    )
    assert metrics.n_cases >= 2000
    assert metrics.model_error <= 0.95 * metrics.naive_error

    forecast.train_and_evaluate(
        rates.filter("ref_date < '2025-01-01'"), "2025-01", str(tmp_path / "early")
    )
    point_in_time = forecast.score(
        rates.filter("ref_date < '2025-06-01'"), "2025-06", str(tmp_path / "early")
    )
    june = forecasts.filter("year_month = '2025-06'").drop("actual_value")
    assert_same_rows(
        point_in_time.join(june, "series_code", "left_semi").drop("actual_value"), june
    )


def test_forecast_falls_back_to_naive_without_training_data(spark, tmp_path):
    rates = make_df(
        spark, "history_store", monthly_series(1, 2024, [n * n for n in range(13)])
    )
    assert collect_sorted_tuples(
        forecast.train_and_evaluate(rates, "2025-01", str(tmp_path))[0]
    ) == [(1, "2025-01", 144, 121, 121)]
    assert collect_sorted_tuples(forecast.score(rates, "2025-02", str(tmp_path))) == [
        (1, "2025-02", None, 144, 144)
    ]


def test_later_fetches_do_not_change_earlier_nowcasts(spark, sample_dir):
    archive, registry = read_tables(spark, sample_dir, "api_records", "series_registry")
    point_in_time = nowcast.nowcast(
        archive.filter("fetched_at < '2025-09-17'"), registry
    ).toArrow()
    from_full_archive = nowcast.nowcast(archive, registry).filter(
        "as_of_date < '2025-09-17'"
    )
    assert point_in_time.num_rows > 1000
    assert_same_rows(from_full_archive, point_in_time)


def test_nowcast_learns_from_daily_series_and_reflects_revisions(spark):
    rng = np.random.default_rng(0)
    returns = rng.normal(scale=0.02, size=120)
    fx_rate = np.cumprod(1 + returns)
    indicator = np.cumsum(50 * returns + rng.normal(scale=0.1, size=120))

    def make_record(code: int, day: date, delay_days: int, value: object) -> tuple:
        return (
            0,
            code,
            datetime(day.year, day.month, day.day) + timedelta(days=delay_days),
            f"{day:%d/%m/%Y}",
            str(value),
        )

    records = [
        make_record(1, nth_month(2010, n).replace(day=day), 0, fx_rate[n])
        for n in range(120)
        for day in (5, 25)
    ]
    records += [
        make_record(7, nth_month(2010, n), 40, indicator[n]) for n in range(119)
    ]
    # Add a revision of the last published month and a synthetic malformed record.
    records += [
        make_record(7, date(2019, 11, 1), 49, indicator[118] + 1),
        make_record(7, date(2019, 12, 1), 15, "n/a"),
    ]
    archive = make_df(
        spark, "api_records", [(i, *row) for i, row in enumerate(records)] * 2
    )
    series = [
        (1, "A", "daily", "currency", date(2010, 1, 1)),
        (7, "B", "monthly", "index", date(2010, 1, 1)),
    ]
    registry = make_df(spark, "series_registry", series)

    (metrics,) = nowcast.backtest(archive, registry).collect()
    assert metrics.final_nowcast_error < 0.7 * metrics.final_naive_error
    assert metrics.final_n_inside_band >= 0.75 * metrics.n_months
    assert metrics.nowcast_error < metrics.naive_error
    assert metrics.n_inside_band >= 0.75 * metrics.n_bands
    estimates = (
        nowcast.nowcast(archive, registry).filter("year_month = '2019-12'").collect()
    )
    december = {row.as_of_date.day: row for row in estimates}
    assert sorted(december) == list(range(1, 26))
    assert sorted(day for day, row in december.items() if row.has_enough_past) == list(
        range(11, 26)
    )
    assert december[19].estimate == december[18].estimate
    assert december[20].estimate - december[19].estimate == pytest.approx(1, abs=0.3)
    assert december[25].lower_bound < indicator[119] + 1 < december[25].upper_bound


def test_overdue_month_is_estimated_and_scored_daily_until_published(spark):
    june = datetime(2020, 6, 1)
    late_release = datetime(2020, 6, 1) + timedelta(days=200)
    series = {7: [1, 3, 2, 4, 3, 5], 8: [2] * 6}
    records = [
        (code, n, code, late_release if n == 5 else june, f"1/{n + 1}/2020", str(value))
        for code, values in series.items()
        for n, value in enumerate(values)
    ]
    archive = make_df(spark, "api_records", records)
    registry = make_df(
        spark,
        "series_registry",
        [(code, str(code), "monthly", "index", june.date()) for code in series],
    )
    estimates = nowcast.nowcast(archive, registry)
    varying, constant = (
        estimates.filter(f"series_code = {code} and year_month = '2020-06'").collect()
        for code in series
    )
    assert (len(varying), sum(row.is_overdue for row in varying)) == (200, 79)
    assert all(row.lower_bound < row.estimate < row.upper_bound for row in varying)
    assert {(row.estimate, row.lower_bound, row.upper_bound) for row in constant} == {
        (2, None, None)
    }
    august = estimates.filter("year_month = '2020-08' and as_of_date = '2020-08-01'")
    assert (
        collect_sorted_tuples(august, "months_ahead", "has_enough_past")
        == [(3, False)] * 2
    )
    metrics = nowcast.backtest(archive, registry)
    assert collect_sorted_tuples(
        metrics, "series_code", "n_months", "n_nowcasts", "n_bands"
    ) == [(7, 1, 200, 200), (8, 1, 200, 0)]


@pytest.fixture
def quiet_series(spark):
    """Return the archive and registry for a rarely updated monthly series.

    All of 2017-2019 is fetched on 2020-01-01, except June 2017, which arrives on 2020-01-20.
    January 2020 arrives on 2021-01-01.
    """
    late_arrivals = {5: datetime(2020, 1, 20), 36: datetime(2021, 1, 1)}
    records = [
        (
            n,
            0,
            7,
            late_arrivals.get(n, datetime(2020, 1, 1)),
            f"{nth_month(2017, n):%d/%m/%Y}",
            str(n * n % 11),
        )
        for n in range(37)
    ]
    series = [(7, "A", "monthly", "index", date(2017, 1, 1))]
    return make_df(spark, "api_records", records), make_df(
        spark, "series_registry", series
    )


def test_days_without_updates_collapse_into_one_model_input_row(
    quiet_series, monkeypatch
):
    group_sizes = []
    apply_in_arrow = GroupedData.applyInArrow

    def record_group_sizes(grouped, *args):
        group_sizes.extend(row["count"] for row in grouped.count().collect())
        return apply_in_arrow(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_group_sizes)
    (metrics,) = nowcast.backtest(*quiet_series).collect()
    assert (metrics.n_months, metrics.n_nowcasts) == (2, 19 + 366)
    n_training_rows, n_date_ranges = 29, 2
    assert group_sizes == [n_training_rows + n_date_ranges]


def test_late_arriving_month_updates_model_on_release_date(quiet_series):
    january = nowcast.nowcast(*quiet_series).filter("year_month = '2020-01'")
    days = january.groupBy("n_training_months").agg(
        F.min("as_of_date").alias("first"), F.count("*").alias("n_days")
    )
    assert collect_sorted_tuples(days) == [
        (27, date(2020, 1, 1), 19),
        (28, date(2020, 1, 20), 347),
    ]


def test_nowcasts_are_unchanged_when_signals_exceed_broadcast_threshold(
    spark, sample_dir, monkeypatch
):
    tables = read_tables(spark, sample_dir, "api_records", "series_registry")
    broadcast_result = nowcast.backtest(*tables).toArrow()
    monkeypatch.setattr(nowcast, "_MAX_BROADCAST_DAYS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same_rows(nowcast.backtest(*tables), broadcast_result)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_as_of_means_shuffle_once_for_latest_fetches_and_once_for_months(
    spark, sample_dir
):
    means = nowcast.compute_as_of_monthly_means(
        *read_tables(spark, sample_dir, "api_records")
    )
    assert physical_plan(means).count(") Exchange") == 2
