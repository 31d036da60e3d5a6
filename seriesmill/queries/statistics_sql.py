"""DuckDB reference queries for statistics that have a single exact result expressible in SQL."""

from seriesmill.queries.shared_sql import MONTHLY_CHANGES, MONTHLY_MEANS

SEASONAL_ADJUSTMENT = f"""
with means as {MONTHLY_MEANS},
off_trend as (
    select a.series_code, a.month,
        a.mean_value - sum(b.mean_value / if(abs(date_diff('month', a.month, b.month)) = 6, 24, 12)) as difference
    from means a
    join means b on a.series_code = b.series_code and abs(date_diff('month', a.month, b.month)) <= 6
    group by a.series_code, a.month, a.mean_value having count(*) = 13),
effects as (
    select series_code, month(month) as calendar_month,
        avg(difference) - avg(avg(difference)) over (partition by series_code) as seasonal_effect
    from off_trend group by 1, 2
    qualify count(*) over (partition by series_code) = 12)
select means.series_code, strftime(month, '%Y-%m') as year_month, mean_value, seasonal_effect,
    mean_value - seasonal_effect as adjusted_value
from means join effects on means.series_code = effects.series_code and month(month) = calendar_month"""

LAGGED_CORRELATION = f"""
with means as {MONTHLY_MEANS}
select a.series_code, date_diff('month', a.month, b.month)::int as lag_months, count(*) as n_pairs,
    case when min(a.mean_value) < max(a.mean_value) and min(b.mean_value) < max(b.mean_value)
        then corr(a.mean_value, b.mean_value) end as correlation
from means a
join means b on b.series_code = 433 and b.month between a.month - interval 12 month and a.month + interval 12 month
group by 1, 2 having count(*) >= 24"""

AUTOREGRESSIVE_FORECAST = f"""
with recursive means as {MONTHLY_MEANS},
models as (
    select a.series_code, count(b.month) as n_pairs, regr_intercept(a.mean_value, b.mean_value) as intercept,
        regr_slope(a.mean_value, b.mean_value) as slope, max(a.month) as last_month,
        arg_max(a.mean_value, a.month) as last_mean
    from means a left join means b on a.series_code = b.series_code and a.month = b.month + interval 1 month
    group by 1 having n_pairs >= 24 and min(b.mean_value) < max(b.mean_value)),
steps as (
    select *, 0 as horizon, last_mean as forecast_value from models
    union all
    select * replace (horizon + 1 as horizon, intercept + slope * forecast_value as forecast_value)
    from steps where horizon < 12)
select series_code, horizon, strftime(last_month + to_months(horizon), '%Y-%m') as year_month, n_pairs, intercept,
    slope, forecast_value
from steps where horizon > 0"""

_PROFILES = f"""(
    select * from {MONTHLY_CHANGES} where year(month) in (2024, 2025)
    window w as (partition by series_code)
    qualify count(*) over w = 24 and min(change) over w < max(change) over w)"""

SIMILAR_SERIES_PAIRS = f"""
select a.series_code as series_a, b.series_code as series_b, corr(a.change, b.change) as correlation
from {_PROFILES} a join {_PROFILES} b on a.month = b.month and a.series_code < b.series_code
group by 1, 2 having correlation >= 0.99"""

SIMILAR_SERIES_GROUPS = f"""
with recursive pairs as materialized ({SIMILAR_SERIES_PAIRS}),
links as (select series_a, series_b from pairs union all select series_b, series_a from pairs),
reachable as (
    select series_code, series_code as member from {_PROFILES}
    union
    select series_code, series_b from reachable join links on member = series_a)
select series_code, min(member) as group_code, count(*) as group_size from reachable group by 1"""
