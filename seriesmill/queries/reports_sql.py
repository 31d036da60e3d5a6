"""DuckDB reference SQL for the report queries."""

from seriesmill.queries.shared_sql import (
    DISTINCT_ARCHIVE,
    LATEST_FETCH_FIRST,
    REPORTED_MEAN,
    VALID_ARCHIVE,
    reported_change,
    with_features,
)

_REPORTED_MONTHS = f"""(
    select series_code, date_trunc('month', ref_date) as month, {REPORTED_MEAN} as mean_value
    from history_store group by 1, 2)"""
_GROWTH_FACTOR = "(100 + obs_value::decimal(20, 6))::double / 100"


def _history_where(condition: str) -> str:
    return f"(select history_store.* from history_store join series_registry using (series_code) where {condition})"


HISTORY_FEATURES = (
    f"select *, year(ref_date)::int as ref_year from {with_features('history_store')}"
)

LONG_SERIES_FEATURES = """
select event_type, row_number() over w as seq_no, event_id, value as obs_value, lag(value) over w as prev_value,
    100 * (value - prev_value) / nullif(prev_value, 0) as pct_change,
    avg(value) over (w rows 29 preceding) as rolling_mean_30
from events where event_type is not null and ts is not null and isfinite(value)
window w as (partition by event_type order by ts, event_id, value)"""

CALENDAR_MOVING_AVERAGE = """
select series_code, ref_date, count(*) over w as n_obs, avg(obs_value) over w as mean_30_days
from history_store
window w as (partition by series_code order by ref_date range interval 29 day preceding)"""

EXPONENTIAL_MOVING_AVERAGE = f"""
with recursive numbered as materialized (
    select *, row_number() over (partition by series_code order by ref_date) as row_no
    from {_history_where("frequency = 'daily'")}),
smoothed as (
    select *, obs_value::double as smoothed_value from numbered where row_no = 1
    union all
    select n.*, (2 * n.obs_value::double + 29 * s.smoothed_value) / 31
    from smoothed s join numbered n on n.series_code = s.series_code and n.row_no = s.row_no + 1)
select series_code, ref_date, obs_value, smoothed_value from smoothed"""

ROLLING_VOLATILITY = f"""
select series_code, ref_date, count(pct_change) over w as n_changes, stddev_samp(pct_change) over w as volatility
from {with_features(_history_where("frequency = 'daily'"))}
window w as (partition by series_code order by ref_date rows 29 preceding)"""

WEEKDAY_FORWARD_FILL = """
with days as (
    select series_code, min(ref_date) + unnest(range(max(ref_date) - min(ref_date) + 1))::int as calendar_date
    from history_store group by 1)
select days.series_code, calendar_date, ref_date as source_date, obs_value, ref_date <> calendar_date as is_filled
from days asof join history_store h on days.series_code = h.series_code and calendar_date >= ref_date
where isodow(calendar_date) <= 5"""

DASHBOARD_OVERVIEW = f"""
select series_code, indicator_name, count(*) as n_obs, min(ref_date) as first_date, max(ref_date) as last_date,
    last(obs_value order by ref_date) as latest_value, last(pct_change order by ref_date) as latest_pct_change,
    min(obs_value) as min_value, first(ref_date order by obs_value, ref_date) as min_date,
    max(obs_value) as max_value, first(ref_date order by obs_value desc, ref_date) as max_date
from {with_features("history_store")} join series_registry using (series_code)
group by 1, 2"""

PERIOD_ROLLUP = f"""
select series_code, period_label, count(*) as n_obs, arg_min(obs_value, ref_date) as open_value,
    arg_max(obs_value, ref_date) as close_value, min(obs_value) as min_value, max(obs_value) as max_value,
    {REPORTED_MEAN} as mean_value
from (
    select *, unnest([strftime(ref_date, '%Y-Q') || quarter(ref_date), strftime(ref_date, '%Y'), 'all']) as period_label
    from history_store)
group by 1, 2"""

YEAR_OVER_YEAR = f"""
select a.series_code, strftime(a.month, '%Y-%m') as year_month, a.mean_value, b.mean_value as year_ago_value,
    {reported_change("a.mean_value", "b.mean_value")} as yoy_pct
from {_REPORTED_MONTHS} a
left join {_REPORTED_MONTHS} b on a.series_code = b.series_code and a.month = b.month + interval 1 year"""

MONTHLY_TOP_MOVERS = f"""
select strftime(month, '%Y-%m') as year_month, if(mom_pct > 0, 'up', 'down') as direction,
    row_number() over (partition by month, mom_pct > 0 order by abs(mom_pct) desc, series_code)::int as rank_no,
    series_code, indicator_name, mom_pct
from (
    select *, {reported_change("mean_value", "previous")} as mom_pct
    from (select *, lag(mean_value) over (partition by series_code order by month) as previous from {_REPORTED_MONTHS}))
join series_registry using (series_code)
where previous > 0 and mom_pct <> 0
qualify rank_no <= 10"""

RATE_VERSUS_INFLATION = f"""
select year_month, exchange_rate_mean, 100 * (interest - 1) as policy_rate_pct, 100 * (prices - 1) as inflation_pct,
    100 * (interest / nullif(prices, 0) - 1) as real_rate_pct
from (
    select strftime(ref_date, '%Y-%m') as year_month, avg(obs_value) filter (series_code = 1) as exchange_rate_mean,
        product({_GROWTH_FACTOR}) filter (series_code = 11) as interest,
        product({_GROWTH_FACTOR}) filter (series_code = 433) as prices
    from history_store where series_code in (1, 11, 433) group by 1)"""

COMPOUNDED_RATES = f"""
with rates as (
    select series_code, date_trunc('month', ref_date) as month, {_GROWTH_FACTOR} as factor
    from {_history_where("unit_kind = 'percent'")})
select m.series_code, strftime(m.month, '%Y-%m') as year_month,
    100 * (product(factor) filter (r.month = m.month) - 1) as month_pct,
    100 * (product(factor) filter (year(r.month) = year(m.month)) - 1) as ytd_pct,
    case when count(distinct r.month) = 12 then 100 * (product(factor) - 1) end as twelve_month_pct
from (select distinct series_code, month from rates) m
join rates r on r.series_code = m.series_code and r.month between m.month - interval 11 month and m.month
group by 1, 2"""

CURRENCY_CONVERSION = f"""
select m.series_code, m.ref_date, r.ref_date as rate_date, r.obs_value as exchange_rate,
    m.obs_value::double / nullif(r.obs_value, 0)::double as converted_value
from {_history_where("unit_kind = 'currency' and series_code <> 1")} m
asof left join (select * from history_store where series_code = 1) r on m.ref_date >= r.ref_date"""

INFLATION_ADJUSTED_VALUES = f"""
with money as (select *, date_trunc('month', ref_date) as month from {_history_where("unit_kind = 'currency'")}),
factors as (
    select month, coalesce(product({_GROWTH_FACTOR}), 1) as price_factor
    from (select distinct month from money)
    left join (select * from history_store where series_code = 433) on date_trunc('month', ref_date) > month
    group by 1)
select series_code, ref_date, obs_value, price_factor, obs_value::double * price_factor as real_value
from money join factors using (month)"""

REVISION_HISTORY = f"""
with marked as (
    select *, (exact_value is distinct from lag(exact_value) over w)::int as is_start
    from {DISTINCT_ARCHIVE}
    window w as (partition by series_code, ref_date order by fetched_at, fetch_id, record_no)),
numbered as (
    select *, sum(is_start) over w::int as version_no
    from marked
    window w as (partition by series_code, ref_date order by fetched_at, fetch_id, record_no))
select series_code, ref_date, version_no, exact_value as obs_value, min(fetched_at) as valid_from,
    lead(min(fetched_at)) over (partition by series_code, ref_date order by version_no) as valid_to,
    count(*) as n_records
from numbered group by 1, 2, 3, 4"""

POINT_IN_TIME_VALUES = f"""
select series_code, cutoff::date as cutoff_date, max(ref_date) as ref_date,
    first(unrounded_value order by ref_date desc, {LATEST_FETCH_FIRST}) as obs_value,
    count(distinct ref_date) as n_known
from {VALID_ARCHIVE}
join generate_series(date '2024-02-01', date '2026-07-01', interval 1 month) cutoffs(cutoff) on fetched_at < cutoff
group by 1, 2"""

PUBLICATION_LAG = f"""
with fetch_days as (
    select series_code, fetched_at::date as day, max(ref_date) as newest, (day - newest)::int as lag_days
    from {VALID_ARCHIVE} where ref_date <= fetched_at::date group by 1, 2)
select series_code, count(*) as n_releases, min(lag_days) as min_lag_days,
    list_sort(list(lag_days))[(count(*) + 1) // 2] as median_lag_days, max(lag_days) as max_lag_days
from fetch_days later
where newest > (select max(newest) from fetch_days where series_code = later.series_code and day < later.day)
group by 1"""

REVISION_SUMMARY = f"""
select series_code, count(*) as n_obs, count(revision) as n_revised,
    count(*) filter (revision is null and n_values > 1) as n_reverted, avg(revision) as mean_revision,
    avg(abs(revision)) as mean_abs_revision, max(abs(revision))::decimal(19, 6) as max_abs_revision
from (
    select series_code, count(distinct exact_value) as n_values,
        nullif(first(exact_value::decimal(20, 6) order by {LATEST_FETCH_FIRST})
            - last(exact_value order by {LATEST_FETCH_FIRST}), 0) as revision
    from {VALID_ARCHIVE} group by series_code, ref_date)
group by 1"""

DEEPEST_DRAWDOWNS = """
with levels as (
    select series_code, ref_date, obs_value from history_store join series_registry using (series_code)
    where unit_kind in ('currency', 'index')),
peaks as (
    select * from levels qualify obs_value = max(obs_value) over (partition by series_code order by ref_date))
select l.series_code, p.ref_date as peak_date, p.obs_value as peak_value, l.ref_date as trough_date,
    l.obs_value as trough_value,
    (l.obs_value::decimal(20, 6) - p.obs_value)::double / p.obs_value::double * 100 as drawdown_pct,
    r.ref_date as recovery_date
from levels l
asof join peaks p on l.series_code = p.series_code and l.ref_date >= p.ref_date
asof left join peaks r on l.series_code = r.series_code and l.ref_date < r.ref_date
where p.obs_value > 0 and l.obs_value < p.obs_value
qualify row_number() over (partition by l.series_code order by drawdown_pct, l.ref_date) = 1"""

RATE_DECISION_RESPONSE = """
with steps as (
    select series_code, ref_date, obs_value, lag(obs_value) over w as before, lead(obs_value, 4) over w as later
    from history_store window w as (partition by series_code order by ref_date))
select s.series_code,
    case when p.obs_value > p.before then 'hike' when p.obs_value < p.before then 'cut' else 'hold' end as decision,
    count(*) as n_days, count(*) filter (s.later > s.before) as n_rises,
    avg(100 * (s.later::double - s.before::double) / abs(s.before::double)) as mean_move_pct
from steps s
join series_registry using (series_code)
join steps p on p.series_code = 11 and p.ref_date = s.ref_date and p.before is not null
where s.series_code <> 11 and frequency = 'daily' and s.before <> 0 and s.later is not null
group by 1, 2"""
