"""DuckDB reference SQL for the data quality audits."""

from seriesmill.queries.shared_sql import (
    COMBINED_STORES,
    DAILY_RESPONSES,
    DISTINCT_ARCHIVE,
    FILE_RECORDS,
    FILES,
    SUCCESSFUL_RESPONSES,
    RESPONSE_RECORDS,
)

LANDING_FILE_AUDIT = f"""
with files as (select *, series_code is not null and is_readable as is_counted from {FILES})
select file_path, series_code,
    case when series_code is null then 'stray' when not is_readable then 'unreadable'
        when n_records is null then 'empty' else 'ok' end as file_status,
    case when is_counted then coalesce(n_records, 0) end as n_records,
    case when is_counted then coalesce(n_valid, 0) end as n_valid, first_date, last_date
from files
left join (
    select file_path, count(*) as n_records, count(*) filter (is_valid) as n_valid,
        min(ref_date) filter (is_valid) as first_date, max(ref_date) filter (is_valid) as last_date
    from {FILE_RECORDS} group by 1) using (file_path)
union all
select 'raw/history/' || series_code || '.json' as expected_path, series_code, 'missing', null, null, null, null
from series_registry where expected_path not in (select file_path from landing_files)"""

EXTRACTION_SUMMARY = f"""
with answers as (
    select run_date, response_id, coalesce(n_valid, 0) as n_valid
    from {DAILY_RESPONSES}
    left join (select response_id, count(*) as n_valid from {RESPONSE_RECORDS} where is_valid group by 1)
        using (response_id))
select run_date, (select count(*) from series_registry) as n_expected, count(*) filter (n_valid > 0) as n_ok,
    count(*) filter (n_valid = 0) as n_empty, (select count(*) from series_registry) - count(response_id) as n_failed,
    coalesce(sum(n_valid), 0)::bigint as n_records
from (select distinct fetched_at::date as run_date from api_responses where request_kind = 'latest')
left join answers using (run_date)
group by 1"""

RANGE_RESPONSE_COVERAGE = f"""
with answers as (
    select response_id, series_code, window_start, window_end from {SUCCESSFUL_RESPONSES}
    where request_kind = 'range' and window_start is not null and window_end is not null),
returned as (select distinct response_id, ref_date from {RESPONSE_RECORDS} where is_valid),
inside as (
    select response_id, ref_date from answers join history_store using (series_code)
    where ref_date between window_start and window_end),
dates as (
    select response_id, returned.ref_date as returned_date, inside.ref_date as stored_date
    from returned full join inside using (response_id, ref_date))
select response_id, series_code, count(returned_date) as n_returned,
    count(*) filter (returned_date not between window_start and window_end) as n_outside,
    count(stored_date) as n_stored, count(stored_date) filter (returned_date is null) as n_lost
from answers left join dates using (response_id)
group by 1, 2"""

_PROFILED_COLUMNS = {
    "api_records": "fetch_id record_no series_code fetched_at date_text value_text",
    "api_responses": """response_id series_code request_kind window_start window_end fetched_at attempt_no
        http_status body_text""",
    "daily_batches": "batch_id run_at payload",
}
_IS_BLANK = {
    **{
        column: f"trim({column}, ' ') = ''"
        for column in ("date_text", "value_text", "request_kind", "body_text")
    },
    "payload": "len(payload) = 0",
}

SOURCE_NULL_PROFILE = " union all ".join(
    f"""
    select '{table}' as table_name, '{column}' as column_name, count(*) as n_rows, count(*) - count({column}) as n_null,
        count(*) filter ({_IS_BLANK.get(column, "false")}) as n_blank, n_null = 0 as passed
    from {table}"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

DUPLICATE_KEY_REPORT = f"""
select fetch_id, series_code, ref_date, count(*) as n_records, min(exact_value) as min_value,
    max(exact_value) as max_value, count(distinct exact_value) > 1 as is_conflict
from {DISTINCT_ARCHIVE} group by 1, 2, 3 having count(*) > 1"""

UNREGISTERED_SERIES = " union all ".join(
    f"""
    select '{table}' as table_name, series_code, count(*) as n_rows
    from {table} anti join series_registry using (series_code) group by 2"""
    for table in ("api_records", "api_responses", "daily_store", "history_store")
)

STORE_RECONCILIATION = """
select series_code, count(*) filter (d.obs_value = h.obs_value) as n_equal,
    count(*) filter (d.obs_value <> h.obs_value) as n_different,
    max(abs(d.obs_value::decimal(19, 6) - h.obs_value))::decimal(19, 6) as max_abs_diff,
    count(*) filter (h.obs_value is null) as n_daily_only, count(*) filter (d.obs_value is null) as n_history_only,
    count(*) filter (d.obs_value is null and ref_date between first_date and last_date) as n_missed
from daily_store d full join history_store h using (series_code, ref_date)
left join (select series_code, min(ref_date) as first_date, max(ref_date) as last_date from daily_store group by 1)
    using (series_code)
group by 1"""

SERIES_FRESHNESS = f"""
select series_code, last_date, (date '2026-06-01' - last_date)::int as age_days,
    case when last_date is null then 'empty' when age_days > if(frequency = 'daily', 7, 100) then 'stale'
        else 'fresh' end as freshness,
    coalesce(last_date + 1, start_date) as fetch_from
from series_registry
left join (
    select series_code, max(ref_date) as last_date from {COMBINED_STORES} where ref_date <= date '2026-06-01' group by 1
) using (series_code)"""

_CONSECUTIVE_DATES = """(
    select series_code, lag(ref_date) over (partition by series_code order by ref_date) as prev_date,
        ref_date as next_date
    from history_store)"""

SERIES_GAPS = f"""
select series_code, prev_date, next_date, n_missing::int as n_missing
from (
    select *, case frequency
        when 'daily' then len([1 for step in range(1, next_date - prev_date) if isodow(prev_date + step::int) <= 5])
        when 'monthly' then date_diff('month', date_trunc('month', prev_date), date_trunc('month', next_date)) - 1
        end as n_missing
    from {_CONSECUTIVE_DATES} join series_registry using (series_code))
where n_missing >= if(frequency = 'daily', 2, 1)"""

FREQUENCY_AUDIT = f"""
select series_code, count(next_date) as n_obs,
    list_sort(list(next_date - prev_date))[(count(prev_date) + 1) // 2]::int as median_gap_days,
    case when median_gap_days is null then 'unknown' when median_gap_days <= 4 then 'daily'
        when median_gap_days between 28 and 31 then 'monthly' else 'other' end as observed_frequency,
    observed_frequency not in ('unknown', frequency) as is_mismatch
from series_registry left join {_CONSECUTIVE_DATES} using (series_code)
group by series_code, frequency"""

_VALUE_DIFFS = """(
    select *, obs_value::decimal(19, 6) - lag(obs_value) over (partition by series_code order by ref_date) as step
    from history_store)"""

VALUE_SPIKES = f"""
with changes as (select * from {_VALUE_DIFFS} where step is not null),
centres as (select series_code, list_sort(list(step))[(count(*) + 1) // 2] as centre from changes group by 1),
spreads as (
    select series_code, list_sort(list(abs(step - centre)))[(count(*) + 1) // 2] as spread
    from changes join centres using (series_code) group by 1)
select series_code, ref_date, obs_value, step::decimal(20, 6) as value_change, centre::decimal(20, 6) as median_change,
    spread::decimal(20, 6) as median_deviation
from changes join centres using (series_code) join spreads using (series_code)
where spread > 0 and abs(step - centre) > 10 * spread"""

CONSTANT_VALUE_RUNS = f"""
select series_code, min(ref_date) as first_date, max(ref_date) as last_date, count(*) as n_obs, obs_value,
    first(step order by ref_date)::decimal(19, 6) as step_size, max(ref_date) = max(series_end) as is_current
from (
    select *, max(ref_date) over (partition by series_code) as series_end,
        row_number() over (partition by series_code order by ref_date)
            - row_number() over (partition by series_code, obs_value order by ref_date) as island
    from {_VALUE_DIFFS})
group by series_code, obs_value, island
having count(*) >= 5"""

_SPACED_DATES = """(
select *, case when gap <= 4 then 'daily' when gap between 28 and 31 then 'monthly' end as observed
from (
    select *, quantile_disc(ref_date - prev_date, 0.5) over (partition by series_code) as gap
    from (
        select *, lag(ref_date) over (partition by series_code order by ref_date) as prev_date
        from history_store)))"""

HOLIDAY_CALENDAR = f"""
with daily as (
    select ref_date,
        [day::date for day in generate_series(prev_date + 1, ref_date - 1, interval 1 day) if isodow(day) <= 5]
        as skipped
    from {_SPACED_DATES} where observed = 'daily')
select ref_date, count(*) as n_running, count(*) filter (is_observed) as n_observed
from (
    select ref_date, true as is_observed from daily
    union all select unnest(skipped), false from daily where len(skipped) < 5)
group by 1 having 2 * n_observed < n_running and n_running - n_observed > 1"""

REPAIR_WINDOWS = f"""
with between_rows as (
    select series_code, coalesce(observed, frequency) as frequency, prev_date, ref_date as next_date,
        unnest(generate_series(prev_date + 1, ref_date - 1, interval 1 day))::date as day
    from {_SPACED_DATES} join series_registry using (series_code))
select series_code, min(day) as window_start, max(day) as window_end, count(*) as n_missing
from between_rows
where frequency = 'daily' and isodow(day) <= 5 and day not in (select ref_date from ({HOLIDAY_CALENDAR}))
    or frequency = 'monthly' and dayofmonth(day) = 1 and last_day(day) < next_date
group by series_code, prev_date, year(day) // 10"""
