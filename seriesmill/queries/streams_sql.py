"""DuckDB reference queries for the final output of the streaming jobs, regardless of micro-batch boundaries."""

from seriesmill.queries.shared_sql import (
    FILE_RECORDS,
    PAYLOAD_RECORDS,
    REPORTED_MEAN,
    RESPONSES,
    VALID_ARCHIVE,
    daily_store_after_insert,
    with_features,
)

_DAILY_RECORDS = f"(select *, written_at as loaded_at from {FILE_RECORDS} where run_date is not null and is_valid)"

STREAM_LANDING_INGEST = f"select * from {daily_store_after_insert(_DAILY_RECORDS, 'written_at, file_path, record_no')}"

STREAM_ROLLING_FEATURES = (
    f"select * exclude (loaded_at) from {with_features('daily_store')}"
)

STREAM_LATEST_VALUES = f"""
select series_code, ref_date, obs_value, lag(ref_date) over w as prev_date, lag(obs_value) over w as prev_value,
    100 * (obs_value - prev_value) / nullif(prev_value, 0) as pct_change
from (
    select series_code, ref_date, first(unrounded_value order by run_at, batch_id, entry_no, record_no) as obs_value
    from {PAYLOAD_RECORDS} where is_valid and series_code is not null group by 1, 2)
window w as (partition by series_code order by ref_date)
qualify lead(ref_date) over w is null"""

STREAM_MONTHLY_MART = f"""
select series_code, strftime(ref_date, '%Y-%m') as year_month, count(*) as n_obs, {REPORTED_MEAN} as mean_value,
    min(obs_value)::decimal(18, 4) as min_value, max(obs_value)::decimal(18, 4) as max_value
from (
    select series_code, ref_date, first(exact_value order by fetched_at, fetch_id, record_no) as obs_value
    from {VALID_ARCHIVE} group by 1, 2)
group by 1, 2"""

STREAM_REVISION_ALERTS = f"""
select distinct series_code, ref_date, exact_value as fetched_value, obs_value as stored_value,
    (exact_value::decimal(19, 6) - obs_value)::decimal(19, 6) as difference
from {VALID_ARCHIVE} join history_store using (series_code, ref_date)
where exact_value <> obs_value"""

STREAM_FETCH_HEALTH = f"""
select date_trunc('hour', fetched_at) as hour_start, request_kind, count(*) as n_responses,
    count(*) filter (outcome = 'good') as n_good, count(*) filter (outcome = 'unreadable') as n_unreadable,
    count(*) filter (outcome = 'timeout') as n_timeouts, count(*) filter (outcome = 'error') as n_errors,
    count(*) filter (attempt_no > 1) as n_retries
from {RESPONSES} group by 1, 2"""

STREAM_OUTAGE_EPISODES = f"""
with failures as (
    select *, fetched_at > lag(fetched_at) over (partition by series_code order by fetched_at) + interval 30 minute
        as is_start
    from {RESPONSES} where outcome <> 'good')
select series_code, min(fetched_at) as started_at, max(fetched_at) as ended_at, count(*) as n_failures,
    count(*) filter (http_status is null) as n_timeouts
from (select *, count(*) filter (is_start) over (partition by series_code order by fetched_at) as episode from failures)
group by series_code, episode"""
