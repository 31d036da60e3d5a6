"""DuckDB reference SQL for the expected results of the extraction queries."""

from seriesmill.queries.shared_sql import (
    ARCHIVE,
    DAILY_RESPONSES,
    DISTINCT_ARCHIVE,
    FILE_RECORDS,
    SUCCESSFUL_RESPONSES,
    LATEST_FETCH_FIRST,
    PAYLOAD_ENTRIES,
    PAYLOAD_RECORDS,
    RESPONSE_RECORDS,
    RESPONSES,
    VALID_ARCHIVE,
    WINDOWS,
)

PLAN_FETCH_WINDOWS = f"""
select *, strftime(window_start, '%d/%m/%Y') as start_text, strftime(window_end, '%d/%m/%Y') as end_text
from {WINDOWS}"""

PENDING_FETCH_WINDOWS = f"""
select series_code, window_start, window_end, count(response_id) as n_attempts,
    coalesce(last(outcome order by fetched_at, response_id), 'not_requested') as last_outcome
from {WINDOWS}
left join (select * from {RESPONSES} where request_kind = 'range') using (series_code, window_start, window_end)
group by 1, 2, 3
having count(*) filter (outcome = 'good') = 0"""

HISTORY_EXTRACT = f"""
with answers as (
    select series_code, window_start, last(response_id order by fetched_at, response_id) as response_id
    from {WINDOWS}
    left join (select * from {SUCCESSFUL_RESPONSES} where request_kind = 'range')
        using (series_code, window_start, window_end)
    group by 1, 2)
select series_code, ref_date, first(unrounded_value order by window_start, record_no) as obs_value
from {RESPONSE_RECORDS} semi join answers using (response_id)
where is_valid and series_code not in (select series_code from answers where response_id is null)
group by 1, 2"""

DAILY_EXTRACT = f"""
select run_date, series_code, (row_number() over (partition by response_id order by record_no) - 1)::int as record_no,
    ref_date, unrounded_value as obs_value
from {RESPONSE_RECORDS} semi join {DAILY_RESPONSES} using (response_id)
where is_valid"""

COMPACT_DAILY_LANDING = f"""
select run_date, series_code, record_no, ref_date, unrounded_value as obs_value
from {FILE_RECORDS} where run_date is not null"""

PARSE_API_RECORDS = f"""
select fetch_id, record_no, series_code, ref_date, ref_date::varchar as iso_date, unrounded_value as obs_value
from {VALID_ARCHIVE}"""

QUARANTINE_API_RECORDS = f"""
select fetch_id, record_no, series_code, date_text, value_text, reason from {ARCHIVE} where not is_valid"""

FIRST_SEEN_OBSERVATIONS = f"""
select series_code, ref_date, first(unrounded_value order by fetched_at, fetch_id, record_no) as obs_value,
    min(fetched_at) as first_fetched_at, count(*) as n_records
from {DISTINCT_ARCHIVE} group by 1, 2"""

LATEST_FIVE_OBSERVATIONS = f"""
select series_code, row_number() over (partition by series_code order by ref_date desc)::int as recency, ref_date,
    obs_value
from (
    select series_code, ref_date, first(unrounded_value order by {LATEST_FETCH_FIRST}) as obs_value
    from {VALID_ARCHIVE} group by 1, 2)
qualify recency <= 5"""

ANSWER_SERIES_REQUESTS = """
with requests as (
    select distinct response_id, series_code, request_kind, window_start, window_end, fetched_at::date as today
    from api_responses),
observations as (
    select series_code, ref_date, coalesce(h.obs_value, d.obs_value) as obs_value
    from history_store h full join daily_store d using (series_code, ref_date)),
answers as (
    select * from requests join observations using (series_code)
    where (request_kind = 'range' and ref_date between window_start and coalesce(window_end, today))
        or (request_kind = 'latest' and ref_date <= today)
    qualify request_kind = 'range' or row_number() over (partition by response_id order by ref_date desc) <= 5)
select response_id, (row_number() over (partition by response_id order by ref_date) - 1)::int as record_no,
    series_code, ref_date, obs_value
from answers"""

FLATTEN_DAILY_BATCHES = f"""
select batch_id, entry_no, record_no, series_code, ref_date, unrounded_value as obs_value from {PAYLOAD_RECORDS}
union all
select batch_id, entry_no, -1, series_code, null, null from {PAYLOAD_ENTRIES} where coalesce(len(records), 0) = 0"""
