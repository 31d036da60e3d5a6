"""DuckDB reference SQL for the model and mart queries."""

from seriesmill.queries.shared_sql import (
    COMBINED_STORES,
    LANDED_HISTORY,
    RESPONSE_RECORDS,
    UNCLEANED_HISTORY,
    monthly_mart,
    daily_store_after_insert,
)

STAGING_VIEWS = """
select 'stg_' || series_code as model_name, ref_date,
    case when series_code = 1 then obs_value end as exchange_rate,
    case when series_code = 11 then obs_value end as policy_rate_pct,
    case when series_code = 433 then obs_value end as inflation_pct,
    case when series_code <> 433 then avg(obs_value) over (w rows 29 preceding) end as rolling_mean_30,
    100 * (obs_value::double - lag(obs_value::double) over w) / nullif(lag(obs_value::double) over w, 0) as pct_change,
    year(ref_date)::int as ref_year
from history_store where series_code in (1, 11, 433)
window w as (partition by series_code order by ref_date)"""

UNIFIED_INDICATORS = f"""
select indicator_name, ref_date, frequency, obs_value, year(ref_date)::int as ref_year,
    case when is_new then 'daily' else 'history' end as origin
from {COMBINED_STORES} join series_registry using (series_code)"""

DAILY_FACT = """
select ref_date, indicator_name, frequency, obs_value, year(ref_date)::int as ref_year,
    month(ref_date)::int as ref_month, quarter(ref_date)::int as ref_quarter, monthname(ref_date) as month_name,
    strftime(ref_date, '%Y-%m') as year_month, dayofweek(ref_date)::int as day_of_week
from history_store join series_registry using (series_code)"""

DATE_DIMENSION = f"""
select distinct ref_date, ref_year, ref_month, ref_quarter, day_of_week, month_name, year_month from ({DAILY_FACT})"""

MONTHLY_MART = f"select * from {monthly_mart('history_store')}"

BUILD_MARTS = MONTHLY_MART

INCREMENTAL_MART_MERGE = f"""
with old_mart as {monthly_mart("history_store")}
select c.*, case when old_mart.n_obs is null then 'inserted' else 'updated' end as change_kind
from (select * from {monthly_mart(COMBINED_STORES)} except select * from old_mart) c
left join old_mart using (indicator_name, year_month)"""


def _not_null_check_sql(model: str, column: str) -> str:
    return f"select '{model}', '{column}', 'not_null', count(*) from {model} where {column} is null"


def _unique_check_sql(model: str, column: str) -> str:
    duplicates_sql = f"select 1 from {model} where {column} is not null group by {column} having count(*) > 1"
    return f"select '{model}', '{column}', 'unique', count(*) from ({duplicates_sql})"


_CHECKS = [
    *(
        check_sql(model, "ref_date")
        for model in ("stg_1", "stg_11", "stg_433", "dim_date")
        for check_sql in (_not_null_check_sql, _unique_check_sql)
    ),
    _not_null_check_sql("stg_11", "obs_value"),
    *(
        _not_null_check_sql("fact", column)
        for column in ("ref_date", "indicator_name", "obs_value")
    ),
    *(
        _not_null_check_sql("monthly", column)
        for column in ("year_month", "indicator_name", "mean_value")
    ),
    """select 'fact', 'indicator_name', 'accepted_values', count(distinct indicator_name) from fact
    where indicator_name not in (select indicator_name from series_registry where series_code in (1, 11, 433))""",
]

MODEL_CHECKS = f"""
with fact as materialized (select * from {UNCLEANED_HISTORY} left join series_registry using (series_code)),
stg_1 as (select * from fact where series_code = 1),
stg_11 as (select * from fact where series_code = 11),
stg_433 as (select * from fact where series_code = 433),
dim_date as (select distinct ref_date from fact),
monthly as (
    select strftime(ref_date, '%Y-%m') as year_month, indicator_name, avg(obs_value) as mean_value
    from fact group by 1, 2)
select *, n_failures = 0 as passed
from ({" union all ".join(_CHECKS)}) checks(model_name, column_name, check_name, n_failures)"""

EXPORT_MARTS = f"""
select 'fact' as table_name, ref_year, count(*) as n_rows, sum(obs_value) as value_sum from ({DAILY_FACT}) group by 2
union all
select 'dim_date', ref_year, count(*), null from ({DATE_DIMENSION}) group by 2
union all
select 'monthly', year_month[:4]::int, count(*), sum(mean_value)::decimal(38, 6) from ({MONTHLY_MART}) group by 2"""

_LOADED_STORE = daily_store_after_insert(
    f"(select *, fetched_at as loaded_at from {RESPONSE_RECORDS} where request_kind = 'latest' and is_valid)",
    "fetched_at, response_id, record_no",
)
_FACTS_AFTER_LOAD = f"""(
    select series_code, ref_date, coalesce(h.obs_value, d.obs_value) as obs_value
    from history_store h full join {_LOADED_STORE} d using (series_code, ref_date))"""

DAILY_RUN = f"select * from {monthly_mart(_FACTS_AFTER_LOAD)}"

FULL_REBUILD = f"select * from {monthly_mart(LANDED_HISTORY)}"

EXPORT_RAW_TABLES = """
select 'daily' as table_name, series_code, ref_date, obs_value, loaded_at,
    case when loaded_at < timestamp '2026-04-01' then 1 else 2 end as delivery_no
from daily_store
union all
select 'history', series_code, ref_date, obs_value, null, 2 from history_store"""

REBUILD_MISSING_INPUT = f"""
with offer as materialized (select * from {LANDED_HISTORY} semi join series_registry using (series_code)),
attempts as (
    select *, n_missing = 0 as is_rebuilt
    from (
        select 3 as attempt_no, (3 - count(distinct series_code))::int as n_missing
        from offer where series_code in (1, 11, 433)
        union all select 1, 3
        union all select 2, 3)),
held as (
    select attempt_no, series_code, ref_date, obs_value from attempts join history_store on not is_rebuilt
    union all
    select attempt_no, series_code, ref_date, obs_value from attempts join offer on is_rebuilt)
select attempt_no, n_missing, is_rebuilt, count(ref_date) as history_rows,
    coalesce(sum(obs_value), 0)::decimal(38, 6) as history_value_sum, count(indicator_name) as fact_rows,
    count(distinct ref_date) filter (indicator_name is not null) as date_rows,
    count(distinct (series_code, strftime(ref_date, '%Y-%m'))) filter (indicator_name is not null) as monthly_rows
from attempts left join held using (attempt_no) left join series_registry using (series_code)
group by 1, 2, 3"""
