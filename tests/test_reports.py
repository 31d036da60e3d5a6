"""Small hand-calculated cases that document the semantics of the less obvious reports."""

from datetime import date, datetime, timedelta

import pytest

from seriesmill.analytics.dashboard import compute_max_drawdowns
from seriesmill.analytics.rates import run_rate_event_study
from seriesmill.analytics.vintages import (
    observation_versions,
    compute_publication_lags,
    summarise_revisions,
)
from seriesmill.audits.series import infer_holidays, find_backfill_windows
from seriesmill.catalog import QUERIES
from tests.support import (
    make_response_body,
    daily_series,
    to_decimal,
    make_df,
    monthly_series,
    collect_sorted_tuples,
    write_tables,
)


def june(day: int) -> date:
    """Return the given day of June 2026, which starts on a Monday."""
    return date(2026, 6, day)


def make_archive(spark, *fetches: tuple[int, int, str]):
    """Build API records for one series in June 2026 from (fetch day, reference day, value) tuples."""
    rows = [
        (i, 0, 1, datetime(2026, 6, fetch_day), f"{ref_day}/6/2026", value)
        for i, (fetch_day, ref_day, value) in enumerate(fetches)
    ]
    return make_df(spark, "api_records", rows)


def test_backfill_windows_exclude_inferred_holidays(spark):
    days_by_code = {1: [1, 2, 4, 5, 8], 2: [1, 2, 3, 4, 5, 8], 3: [1, 5, 8]}
    daily_rows = [
        (code, june(day), to_decimal(1))
        for code in days_by_code
        for day in days_by_code[code]
    ]
    monthly_rows = monthly_series(4, 2019, [*[1] * 11, None, None, None, 1])
    registry_rows = [
        (
            code,
            str(code),
            "daily" if code in days_by_code else "monthly",
            "index",
            june(1),
        )
        for code in range(1, 5)
    ]

    assert collect_sorted_tuples(
        infer_holidays(make_df(spark, "history_store", daily_rows))
    ) == [(june(3), 3, 1)]
    windows_df = find_backfill_windows(
        make_df(spark, "history_store", daily_rows + monthly_rows),
        make_df(spark, "series_registry", registry_rows),
    )
    assert collect_sorted_tuples(windows_df) == [
        (3, june(2), june(4), 2),
        (4, date(2019, 12, 1), date(2019, 12, 1), 1),
        (4, date(2020, 1, 1), date(2020, 2, 1), 2),
    ]


def test_max_drawdown_is_measured_as_percentage_of_its_peak(spark):
    values_by_code = {1: [10, 5, 8, 10, 100, 70], 2: [4, 4, 3], 3: [1, 2], 4: [-1, -2]}
    levels_df = make_df(
        spark,
        "history_store",
        [
            row
            for code in values_by_code
            for row in daily_series(code, june(1), values_by_code[code])
        ],
    )
    assert collect_sorted_tuples(compute_max_drawdowns(levels_df)) == [
        (1, june(1), 10, june(2), 5, -50, june(4)),
        (2, june(2), 4, june(3), 3, -25, None),
    ]


def test_event_study_uses_pre_decision_value_as_baseline(spark):
    rows = daily_series(11, june(1), [1, 2, 2, 1]) + daily_series(
        5, june(1), [100, 80, 50, 80, 75]
    )
    history_df = make_df(spark, "history_store", rows)
    moves = collect_sorted_tuples(
        run_rate_event_study(history_df, history_df, n_rows=2),
        "decision",
        "n_rises",
        "mean_move_pct",
    )
    assert moves == [("cut", 1, 50), ("hike", 0, -50), ("hold", 0, 0)]


def test_publication_lag_excludes_dates_before_first_fetch(spark):
    records_df = make_archive(
        spark, (10, 1, "1"), (12, 11, "1"), (20, 11, "1"), (20, 12, "1")
    )
    assert collect_sorted_tuples(compute_publication_lags(records_df)) == [
        (1, 2, 1, 1, 8)
    ]


def test_infrequent_fetches_do_not_inflate_publication_lag(spark):
    fetch_times = [datetime(2025, 1, 1) + timedelta(days=60 * i) for i in range(5)]
    rows = [
        (
            i,
            age_days,
            1,
            fetched_at,
            f"{fetched_at - timedelta(days=age_days):%d/%m/%Y}",
            "1",
        )
        for i, fetched_at in enumerate(fetch_times)
        for age_days in range(1, 90)
    ]
    assert collect_sorted_tuples(
        compute_publication_lags(make_df(spark, "api_records", rows))
    ) == [(1, 4, 1, 1, 1)]


def test_holidays_are_not_inferred_from_mislabelled_paused_or_single_series(spark):
    weekdays = [june(day) for day in range(1, 31) if june(day).weekday() < 5]
    rows = [(1, day, to_decimal(1)) for day in weekdays if day.day not in (10, 11)]
    rows += [
        (code, day, to_decimal(1))
        for code in (2, 3)
        for day in weekdays
        if not 4 <= day.day <= 24
    ]
    rows += [row for code in (4, 5, 6) for row in monthly_series(code, 2026, [1] * 9)]
    history_df = make_df(spark, "history_store", rows)
    registry_df = make_df(
        spark,
        "series_registry",
        [(code, str(code), "daily", "index", june(1)) for code in range(1, 7)],
    )
    assert infer_holidays(history_df).collect() == []
    assert collect_sorted_tuples(find_backfill_windows(history_df, registry_df)) == [
        (1, june(10), june(11), 2),
        (2, june(4), june(24), 15),
        (3, june(4), june(24), 15),
    ]


def test_reverted_value_creates_new_version_but_no_net_revision(spark):
    records_df = make_archive(
        spark,
        (5, 1, "1"),
        (6, 1, "2"),
        (7, 1, "1"),
        (8, 1, "1.0"),
        (5, 2, "3"),
        (6, 2, "2.5"),
    )
    versions_df = observation_versions(records_df).filter("ref_date = '2026-06-01'")
    assert collect_sorted_tuples(
        versions_df, "version_no", "obs_value", "n_records"
    ) == [(1, 1, 1), (2, 2, 1), (3, 1, 2)]
    assert collect_sorted_tuples(summarise_revisions(records_df)) == [
        (1, 2, 1, 1, pytest.approx(-0.5), pytest.approx(0.5), 0.5)
    ]


@pytest.fixture
def answer(spark, tmp_path):
    """Run a query on the given tables, with series 1 registered as a currency and 433 as a monthly rate."""
    registry_rows = [
        (1, "A", "daily", "currency", june(1)),
        (433, "B", "monthly", "percent", june(1)),
    ]
    return lambda query, **tables: QUERIES[query](
        spark, write_tables(tmp_path, tables | {"series_registry": registry_rows})
    )


def test_rates_compound_year_to_date_and_over_twelve_months(answer):
    rates_df = answer(
        "compounded_rates",
        history_store=monthly_series(433, 2025, [10, 10, *[0] * 10, -50]),
    )
    rates_by_month = {
        row.year_month: (row.month_pct, row.ytd_pct, row.twelve_month_pct)
        for row in rates_df.collect()
    }
    assert rates_by_month["2025-02"] == pytest.approx((10, 21, None))
    assert rates_by_month["2025-12"] == pytest.approx((0, 21, 21))
    assert rates_by_month["2026-01"] == pytest.approx((-50, -50, -45))


def test_inflation_adjustment_uses_only_later_months(answer):
    history_rows = monthly_series(1, 2026, [100, 100, 100]) + monthly_series(
        433, 2026, [900, 10, 50]
    )
    adjusted_rows = collect_sorted_tuples(
        answer("inflation_adjusted_values", history_store=history_rows),
        "ref_date",
        "real_value",
    )
    assert [value for _, value in adjusted_rows] == pytest.approx([165, 150, 100])


def test_coverage_compares_response_with_stored_dates_in_window(answer):
    body = make_response_body(
        *((f"{day}/6/2026", "1") for day in (2, 2, 4, 9)), ("3/6/2026", "n/a")
    )
    response = (7, 1, "range", june(2), june(5), datetime(2026, 6, 30), 1, 200, body)
    history_rows = daily_series(1, june(1), [1] * 9)
    coverage_df = answer(
        "range_response_coverage", api_responses=[response], history_store=history_rows
    )
    assert collect_sorted_tuples(
        coverage_df, "n_returned", "n_outside", "n_stored", "n_lost"
    ) == [(3, 1, 4, 2)]


def test_point_in_time_values_exclude_revision_at_midnight_cutoff(answer):
    records = [
        (1, 0, 1, datetime(2026, 4, 30, 23), "1/4/2026", "1"),
        (2, 0, 1, datetime(2026, 6, 1), "1/4/2026", "2"),
    ]
    as_of_rows = collect_sorted_tuples(
        answer("point_in_time_values", api_records=records),
        "cutoff_date",
        "obs_value",
        "n_known",
    )
    assert as_of_rows == [
        (date(2026, 5, 1), 1, 1),
        (june(1), 1, 1),
        (date(2026, 7, 1), 2, 1),
    ]


def test_seasonal_adjustment_spreads_annual_peak_evenly_over_trend(answer):
    history_rows = monthly_series(1, 2020, [i + 12 * (i % 12 == 11) for i in range(36)])
    adjusted_rows = collect_sorted_tuples(
        answer("seasonal_adjustment", history_store=history_rows),
        "year_month",
        "adjusted_value",
    )
    assert [value for _, value in adjusted_rows] == pytest.approx(list(range(1, 37)))
