"""DuckDB reference SQL for the expected results of the loading queries."""

from seriesmill.queries.shared_sql import (
    COMBINED_STORES,
    LANDED_HISTORY,
    LATEST_FETCH_FIRST,
    PAYLOAD_RECORDS,
    UNCLEANED_HISTORY,
    VALID_ARCHIVE,
    daily_store_after_insert,
    with_features,
)

_PAYLOAD_ORDER = "run_at, batch_id, entry_no, record_no"
_REJECTED_BATCHES = f"(select distinct batch_id from {PAYLOAD_RECORDS} where not is_valid or series_code is null)"
_CANDIDATE_RECORDS = f"(select *, run_at as loaded_at from {PAYLOAD_RECORDS} anti join {_REJECTED_BATCHES} using (batch_id))"

DAILY_LOAD = (
    f"select * from {daily_store_after_insert(_CANDIDATE_RECORDS, _PAYLOAD_ORDER)}"
)

DAILY_LOAD_RESTART = f"""
with fates as (
    select batch_id, d.obs_value is null
        and row_number() over (partition by series_code, ref_date order by {_PAYLOAD_ORDER}) = 1 as is_inserted
    from {_CANDIDATE_RECORDS} left join daily_store d using (series_code, ref_date))
select batch_id, case when batch_id in {_REJECTED_BATCHES} then 'rejected' else 'loaded' end as load_status,
    coalesce(n_records, 0) as n_records, coalesce(n_inserted, 0) as n_inserted, coalesce(n_ignored, 0) as n_ignored
from (select distinct batch_id from daily_batches)
left join (select batch_id, count(*) as n_records from {PAYLOAD_RECORDS} group by 1) using (batch_id)
left join (
    select batch_id, count(*) filter (is_inserted) as n_inserted, count(*) filter (not is_inserted) as n_ignored
    from fates group by 1) using (batch_id)"""

HISTORY_BACKFILL = f"""
select series_code, ref_date, obs_value, rolling_mean_30, pct_change, year(ref_date)::int as ref_year
from {with_features(f"(select series_code, ref_date, unrounded_value as obs_value from {LANDED_HISTORY})")}"""

HISTORY_RELOAD_ROLLBACK = f"""
with raw as {UNCLEANED_HISTORY},
cleaned as {LANDED_HISTORY},
first_attempt as (
    select count(*) as offered_rows, count(*) filter (ref_date is null or obs_value is null) as null_rows,
        (select count(*) from (
            select 1 from raw where ref_date is not null group by series_code, ref_date having count(*) > 1)
        ) as repeated_keys
    from raw),
after_first as (
    select obs_value from raw where (select null_rows + repeated_keys = 0 from first_attempt)
    union all
    select obs_value from history_store where (select null_rows + repeated_keys > 0 from first_attempt))
select 1 as attempt_no, *, null_rows + repeated_keys = 0 as is_committed,
    (select count(*) from after_first) as table_rows,
    (select coalesce(sum(obs_value), 0) from after_first) as table_value_sum
from first_attempt
union all
select 2, count(*), 0, 0, true, count(*), coalesce(sum(obs_value), 0) from cleaned"""

RELOAD_CHANGE_SET = f"""
select series_code, ref_date,
    case when o.obs_value is null then 'added' when n.obs_value is null then 'removed'
        else 'revised' end as change_kind,
    o.obs_value as old_value, n.obs_value as new_value
from history_store o full join {LANDED_HISTORY} n using (series_code, ref_date)
where o.obs_value is distinct from n.obs_value"""

HISTORY_RANGE_SCAN = """
select series_code, ref_date, obs_value, year(ref_date)::int as ref_year
from history_store where ref_date between date '2019-03-15' and date '2025-10-01'"""

INCREMENTAL_FEATURES = f"""
select series_code, ref_date, obs_value, pct_change, rolling_mean_30, is_new
from {with_features(COMBINED_STORES)}
qualify bool_or(is_new) over (partition by series_code order by ref_date rows 29 preceding)"""

REVISION_UPSERT = f"""
select series_code, ref_date, coalesce(offer, h.obs_value) as obs_value,
    case when offer <> h.obs_value then h.obs_value end as old_value,
    case when h.obs_value is null then 'inserted' when offer <> h.obs_value then 'updated' else 'unchanged' end
        as change_kind
from history_store h
full join (
    select series_code, ref_date, first(exact_value order by {LATEST_FETCH_FIRST}) as offer
    from {VALID_ARCHIVE} where fetched_at >= date '2026-04-01' group by 1, 2) using (series_code, ref_date)"""
