"""Shared DuckDB subqueries. Each input table is available as a view with the same name."""

CODE = r"[1-9]\d{0,17}"


def iso_date(text: str) -> str:
    return rf"""case when regexp_full_match({text}, ' *\d{{4}}-\d\d-\d\d *') and trim({text}) not like '0000%'
        then try_cast(trim({text}) as date) end"""


def source_date(text: str) -> str:
    return rf"""case when regexp_full_match({text}, ' *\d\d?/\d\d?/\d{{4}} *') and trim({text}) not like '%0000'
        then try_strptime(trim({text}), '%d/%m/%Y')::date end"""


def typed(records: str, ref_date: str) -> str:
    """Parse and validate records, adding `ref_date`, `exact_value`, `unrounded_value`, `reason` and `is_valid`."""
    return rf"""(
    select *, {ref_date} as ref_date,
        case when regexp_full_match(value_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            then try_cast(trim(value_text) as decimal(18, 6)) end as exact_value,
        case when exact_value is not null then try_cast(trim(value_text) as double) end as unrounded_value,
        case when regexp_full_match(coalesce(date_text, ''), ' *') then 'missing_date'
            when ref_date is null then 'bad_date'
            when regexp_full_match(coalesce(value_text, ''), ' *') then 'missing_value'
            when exact_value is null then 'bad_value' end as reason,
        reason is null as is_valid
    from {records})"""


def is_readable(text: str) -> str:
    return f"coalesce(case when json_valid({text}) then json_type({text}) = 'ARRAY' end, false)"


def explode_json_records(relation: str, json_col: str) -> str:
    """Return one row per element of `json_col`, which must contain a valid JSON array."""
    return f"""(
    select * exclude (record), record ->> 'data' as date_text, record ->> 'valor' as value_text
    from (
        select * exclude (records), unnest(records) as record, (generate_subscripts(records, 1) - 1)::int as record_no
        from (select * exclude ({json_col}), json_extract({json_col}, '$[*]') as records from {relation})))"""


def rounded_quotient(numerator: str, denominator: str) -> str:
    """Divide two integers, rounding half away from zero using integer arithmetic."""
    num = f"({numerator})::hugeint"
    denom = f"nullif({denominator}, 0)::hugeint"
    return f"(sign({num}) * sign({denom}) * ((2 * abs({num}) + abs({denom})) // (2 * abs({denom}))))::decimal(30, 0)"


REPORTED_MEAN = f"({rounded_quotient('sum(obs_value) * 1000000', 'count(*) * 100')} * 0.0001)::decimal(18, 4)"


def reported_change(value: str, previous: str) -> str:
    difference = f"({value}::decimal(28, 4) - {previous})"
    basis_points = rounded_quotient(
        f"{difference} * 100000000", f"{previous}::decimal(28, 4) * 10000"
    )
    return f"({basis_points} * 0.01)::decimal(24, 2)"


def monthly_mart(observations: str) -> str:
    return f"""(
    select *, {reported_change("mean_value", "prev_mean_value")} as mom_pct
    from (
        select *, lag(mean_value) over (partition by indicator_name order by year_month) as prev_mean_value
        from (
            select indicator_name, strftime(ref_date, '%Y-%m') as year_month, frequency, {REPORTED_MEAN} as mean_value,
                min(obs_value)::decimal(18, 4) as min_value, max(obs_value)::decimal(18, 4) as max_value,
                count(*) as n_obs
            from {observations} join series_registry using (series_code)
            group by 1, 2, 3)))"""


def with_features(observations: str) -> str:
    """Select observations of registered series and add `pct_change` and `rolling_mean_30`."""
    return f"""(
    select o.*,
        100 * (obs_value::double - lag(obs_value::double) over w)
            / nullif(lag(obs_value::double) over w, 0) as pct_change,
        case when frequency = 'daily' then avg(obs_value) over (w rows 29 preceding) end as rolling_mean_30
    from {observations} o join series_registry using (series_code)
    window w as (partition by series_code order by ref_date))"""


def daily_store_after_insert(incoming_records: str, order: str) -> str:
    """Union the daily store with the first incoming record, by `order`, for each new key."""
    return f"""(
    select series_code, ref_date, obs_value, loaded_at from daily_store
    union all
    select series_code, ref_date, exact_value, loaded_at
    from {incoming_records} anti join daily_store using (series_code, ref_date)
    qualify row_number() over (partition by series_code, ref_date order by {order}) = 1)"""


ARCHIVE = typed("api_records", source_date("date_text"))
VALID_ARCHIVE = f"(select * from {ARCHIVE} where is_valid)"
DISTINCT_ARCHIVE = f"(select distinct * from {VALID_ARCHIVE})"
LATEST_FETCH_FIRST = "fetched_at desc, fetch_id desc, record_no desc"

RESPONSES = f"""(
    select distinct *, fetched_at::date as run_date,
        case when http_status is null then 'timeout' when http_status <> 200 then 'error'
            when {is_readable("body_text")} then 'good' else 'unreadable' end as outcome
    from api_responses)"""
SUCCESSFUL_RESPONSES = f"(select * from {RESPONSES} where outcome = 'good')"
RESPONSE_RECORDS = typed(
    explode_json_records(SUCCESSFUL_RESPONSES, "body_text"), source_date("date_text")
)
DAILY_RESPONSES = f"""(
    select run_date, series_code, response_id
    from {SUCCESSFUL_RESPONSES} semi join series_registry using (series_code)
    where request_kind = 'latest'
    qualify row_number() over (partition by run_date, series_code order by fetched_at desc, response_id desc) = 1)"""

WINDOWS = """(
    with recursive starts as (
        select series_code, 1 as window_no, start_date as window_start from series_registry
        union all
        select series_code, window_no + 1, (window_start + interval 10 year)::date + 1
        from starts where window_start <= date '2026-06-30')
    select *, least((window_start + interval 10 year)::date, date '2026-06-30') as window_end
    from starts where window_start <= date '2026-06-30')"""

FILES = rf"""(
    select *, regexp_full_match(file_path, 'raw/history/{CODE}\.json') as is_history,
        case when regexp_full_match(file_path, 'raw/[\d-]+/{CODE}\.json')
            then {iso_date("split_part(file_path, '/', 2)")} end as run_date,
        case when is_history or run_date is not null
            then try_cast(replace(split_part(file_path, '/', 3), '.json', '') as bigint) end as series_code,
        {is_readable("file_text")} as is_readable
    from landing_files)"""
FILE_RECORDS = typed(
    explode_json_records(
        f"(select * from {FILES} where is_readable and series_code is not null)",
        "file_text",
    ),
    iso_date("date_text"),
)
LANDED_HISTORY = f"""(
    select series_code, ref_date, exact_value as obs_value, unrounded_value
    from {FILE_RECORDS} where is_history and is_valid
    qualify row_number() over (partition by series_code, ref_date order by record_no) = 1)"""
UNCLEANED_HISTORY = f"(select series_code, ref_date, exact_value as obs_value from {FILE_RECORDS} where is_history)"

PAYLOAD_ENTRIES = f"""(
    select batch_id, run_at, entry_no, entry.records as records,
        case when regexp_full_match(entry.series_key, '{CODE}')
            then try_cast(entry.series_key as bigint) end as series_code
    from (
        select batch_id, run_at, unnest(payload) as entry, (generate_subscripts(payload, 1) - 1)::int as entry_no
        from (select distinct on (batch_id) * from daily_batches)))"""
PAYLOAD_RECORDS = typed(
    f"""(
    select * exclude (record), record.data as date_text, record.valor::varchar as value_text
    from (
        select * exclude (records), unnest(records) as record, (generate_subscripts(records, 1) - 1)::int as record_no
        from {PAYLOAD_ENTRIES}))""",
    iso_date("date_text"),
)

COMBINED_STORES = """(
    select series_code, ref_date, coalesce(h.obs_value, d.obs_value) as obs_value, h.obs_value is null as is_new
    from history_store h full join daily_store d using (series_code, ref_date))"""

# `millionths` / `n_obs` represents the mean exactly, so equal means and changes produce identical doubles.
MONTHLY_MEANS = """(
    select series_code, date_trunc('month', ref_date)::date as month, (sum(obs_value) * 1000000)::hugeint as millionths,
        count(*) as n_obs, ((millionths // n_obs)::double + (millionths % n_obs)::double / n_obs) / 1e6 as mean_value
    from history_store group by 1, 2)"""
MONTHLY_CHANGES = f"""(
    select a.series_code, a.month,
        (a.millionths * b.n_obs - b.millionths * a.n_obs)::double / (a.n_obs * b.n_obs) / 1e6 as change
    from {MONTHLY_MEANS} a
    join {MONTHLY_MEANS} b on a.series_code = b.series_code and a.month = b.month + interval 1 month)"""
