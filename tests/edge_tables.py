"""Small input tables covering edge cases. All data, including the malformed strings, is synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import (
    make_response_body,
    daily_series,
    entry,
    to_decimal,
    monthly_series,
)

MAX_SERIES_CODE = 999_999_999_999_999_999
MAX_VALUE_TEXT = "999999999999.999999"
TODAY = date(2026, 6, 30)


def _build_registry() -> list[tuple]:
    return [
        (1, "Exchange", "daily", "currency", date(2010, 1, 1)),
        (11, "Policy", "daily", "percent", date(2020, 1, 1)),
        (433, "Inflation", "monthly", "percent", date(2020, 1, 1)),
        (2, "Inflation ", "monthly", "percent", date(1984, 2, 29)),
        (3, 'd\'été "x"', "Daily", "currency", date(1982, 2, 28)),
        (4, "x" * 500, "daily", "index", TODAY),
        (5, "Tomorrow", "daily", "index", TODAY + timedelta(days=1)),
        (6, "", "weekly", "Percent", date(2016, 6, 30)),
        (7, "Extremes", "monthly", "index", date(2016, 6, 29)),
        (8, "Ancient", "daily", "currency", date(1, 1, 1)),
        (9, "Distant", "monthly", "currency", date(9999, 12, 31)),
        (-5, "Negative code", "daily", "index", date(2020, 1, 1)),
        (MAX_SERIES_CODE, "Long code", "daily", "percent", date(2026, 1, 1)),
        *(
            (code, f"Walk {code}", "monthly", "percent", date(2026, 1, 1))
            for code in range(20, 28)
        ),
    ]


def _build_history() -> list[tuple]:
    rng = random.Random(1)

    def random_walk(length: int, level: float = 5.0) -> list[float]:
        return [level := level + rng.gauss(0, 0.3) for _ in range(length)]

    base_values = random_walk(72)
    inflation = random_walk(74, 0.5)
    inflation[5], inflation[20], inflation[40] = -100, -150, None
    rates = daily_series(1, date(2021, 1, 2), random_walk(1900, 50))
    return [
        *(row for row in rates if row[1].weekday() < 5 and rng.random() > 0.15),
        (1, date(2026, 3, 28), to_decimal(0)),
        *daily_series(
            11, date(2021, 1, 1), [0.01 * (n // 45 % 7) for n in range(1900)]
        ),
        *monthly_series(433, 2020, inflation),
        (433, date(2024, 3, 15), to_decimal(0.25)),
        *monthly_series(
            2,
            2023,
            [
                0,
                5,
                -5,
                None,
                0.00005,
                -0.00005,
                0.00015,
                8,
                8.0004,
                -100,
                *random_walk(28),
            ],
        ),
        *daily_series(
            3,
            date(2020, 12, 25),
            [1, 1, 1, 1, 1, 2, 2, 2, 2, 900, *random_walk(40), 7, 7, 7, 7, 7],
        ),
        *daily_series(3, date(2026, 3, 27), [4, 5, 6]),
        (4, date(2024, 1, 7), to_decimal(1)),
        *daily_series(6, date(2022, 1, 1), [0.1] * 1500),
        *monthly_series(
            7,
            2025,
            [
                "0.000100",
                MAX_VALUE_TEXT,
                f"-{MAX_VALUE_TEXT}",
                "800000000000.000100",
                "800040000000.000100",
            ],
        ),
        *daily_series(8, date(1582, 10, 1), random_walk(20)),
        *monthly_series(9, 9999, random_walk(12)),
        *daily_series(MAX_SERIES_CODE, date(1, 1, 1), [0.00004, 0.00006, 0.00005]),
        *monthly_series(20, 2020, base_values),
        *monthly_series(21, 2020, base_values),
        *monthly_series(22, 2020, [1000 + 3 * value for value in base_values]),
        *monthly_series(23, 2020, [-value for value in base_values]),
        *monthly_series(24, 2020, [1.1 + 0.1 * n for n in range(72)]),
        *monthly_series(
            25, 2020, [math.sin(n * math.pi / 6) + 4 * (n > 30) for n in range(72)]
        ),
        *monthly_series(
            26,
            2020,
            [None if n == 55 else value for n, value in enumerate(base_values)],
        ),
        *monthly_series(27, 2020, random_walk(72)),
        *monthly_series(
            -77, 2020, [value + rng.gauss(0, 0.01) for value in base_values]
        ),
    ]


def _build_daily_store(history: list[tuple]) -> list[tuple]:
    stored = {row[:2]: row[2] for row in history}
    rows = [
        *daily_series(1, date(2021, 12, 28), range(8)),
        *(
            (1, day, stored.get((1, day), value))
            for _, day, value in daily_series(1, date(2026, 3, 1), range(80))
        ),
        (2, date(2023, 4, 1), to_decimal(3)),
        (2, date(2019, 4, 1), to_decimal(3)),
        (7, date(2025, 2, 1), to_decimal(f"-{MAX_VALUE_TEXT}")),
        (5, date(2026, 6, 2), to_decimal(1)),
        (4, date(2026, 5, 25), to_decimal(1)),
        (3, date(2026, 2, 21), to_decimal(1)),
        (88, date(2026, 5, 1), to_decimal(1)),
    ]
    return [
        (*row, datetime(2026, 5, 31) - timedelta(hours=n * 7 % 50))
        for n, row in enumerate(rows)
    ]


def _build_archive() -> list[tuple]:
    dates = [
        "1/2/2020",
        " 01/02/2020 ",
        "31/02/2020",
        "29/02/2023",
        "29/02/2024",
        "01/01/0000",
        "01/01/0001",
        "1/1/20",
    ]
    dates += [
        "2020-02-01",
        "01/02/2020\n",
        "\t01/02/2020",
        "001/02/2020",
        "٠١/٠٢/٢٠٢٠",
        "10/10/1582",
        "",
        "  ",
        None,
    ]
    values = [
        "5.75",
        "5.7500",
        ".5",
        "5.",
        "+1e2",
        "-1E-3",
        "0.0000005",
        "-0.0000005",
        " 7 ",
        "-0",
        MAX_VALUE_TEXT,
        "1e12",
    ]
    values += [
        "999999999999.9999995",
        "5,75",
        "nan",
        "-inf",
        "1e999",
        "1d",
        "1_0",
        "0x10",
        ".",
        "e5",
    ]
    values += ["5\n", "−1", " ", None]
    base_ts = datetime(2024, 1, 31, 23, 59, 59, 999999)
    revisions = [
        (0, "1"),
        (0, "1.0"),
        (1, "2"),
        (1, "1"),
        (2, "1"),
        (3 * 10**6, "1"),
        (68 * 10**6, "3"),
        (10**8, "4"),
    ]
    rows = [
        *((1, n, 1, base_ts, text, "1.5") for n, text in enumerate(dates)),
        *(
            (2, n, 11, datetime(2026, 4, 1), "04/01/2021", text)
            for n, text in enumerate(values)
        ),
        *(
            (90 - n, 0, 433, base_ts + timedelta(seconds=s), "1/1/2024", text)
            for n, (s, text) in enumerate(revisions)
        ),
        *(
            (3, n, 88, datetime(2023, 5, 5), f"{n + 1}/5/2023", str(n))
            for n in range(8)
        ),
        (4, 0, 7, datetime(2026, 3, 31, 23, 59), "01/01/2025", "9"),
        (5, 0, 7, datetime(2026, 6, 30), "01/02/2025", f"-{MAX_VALUE_TEXT}"),
        (5, 1, 7, datetime(2026, 6, 30), "01/01/2025", "1e-4"),
        (6, 0, 99, datetime(2026, 1, 1), None, None),
    ]
    return rows + rows[::5]


def _build_responses() -> list[tuple]:
    noon = datetime(2026, 6, 30, 12)
    dst_gap_ts = datetime(2026, 3, 8, 2, 10)
    early_window = (date(2010, 1, 1), date(2020, 1, 1))
    late_window = (date(2020, 1, 2), TODAY)
    full_window = (date(2020, 1, 1), TODAY)
    range_responses = [
        (1, early_window, 200, make_response_body(("01/01/2015", "9"))),
        (
            1,
            early_window,
            200,
            make_response_body(
                ("02/01/2015", "x"),
                ("2/1/2015", "2"),
                ("02/01/2015", "3"),
                ("04/01/2021", 4.1234567),
            ),
        ),
        (1, early_window, 500, make_response_body(("03/01/2015", "7"))),
        (
            1,
            late_window,
            200,
            make_response_body(
                ("04/01/2021", "5"), ("05/01/2021", "6"), ("31/12/2019", "7")
            ),
        ),
        (11, full_window, 200, "[]"),
        (433, full_window, 200, '{"data": "01/01/2020", "valor": "1"}'),
        (433, full_window, None, "[]"),
        (
            2,
            (date(1984, 2, 29), date(1994, 2, 28)),
            200,
            make_response_body(("01/01/1990", "1")),
        ),
        (
            4,
            (TODAY, TODAY),
            200,
            '[1, null, "x", [], {"data": "30/06/2026", "valor": NaN}]',
        ),
        (
            6,
            (date(2016, 6, 30), TODAY),
            200,
            make_response_body(("01/01/2022", "1"))[:-1],
        ),
        (7, (TODAY, TODAY), 404, None),
        (
            1,
            (date(2022, 1, 1), date(2021, 1, 1)),
            200,
            make_response_body(("01/06/2021", "1")),
        ),
        (1, (None, TODAY), 200, make_response_body(("01/06/2021", "1"))),
        (-5, full_window, 200, make_response_body(("01/06/2021", "1"))),
        (88, full_window, 200, make_response_body(("01/06/2021", "1"))),
    ]
    latest_responses = [
        (
            1,
            noon - timedelta(days=1),
            200,
            make_response_body(("29/06/2026", "1"), ("26/06/2026", "0.0000005")),
        ),
        (
            1,
            noon,
            200,
            make_response_body(
                ("29/06/2026", "2"), ("30/06/2026", "3"), ("02/03/2026", "3")
            ),
        ),
        (
            1,
            noon,
            200,
            make_response_body(
                ("30/06/2026", "bad"),
                ("30/06/2026", "4"),
                ("29/06/2026", "5"),
                ("30/06/2026", "6"),
            ),
        ),
        (1, noon + timedelta(hours=1), 200, "[] trailing"),
        (11, noon, 200, make_response_body(("", ""))),
        (433, noon, 200, " [ ] "),
        (-5, noon, 200, make_response_body(("30/06/2026", "1"))),
        (88, noon - timedelta(days=3), 200, make_response_body(("01/06/2026", "1"))),
        *(
            (2, dst_gap_ts + timedelta(seconds=s), None, None)
            for s in (-1800, 0, 0, 1800, 3600.000001, 3700, 9000)
        ),
        *(
            (3, datetime(2026, 6, 28, 23, 40) + timedelta(minutes=m), 503, "<html>")
            for m in (0, 50, 25, 200)
        ),
    ]
    rows = [
        *(
            (code, "range", *window, noon, 1, status, body)
            for code, window, status, body in range_responses
        ),
        *(
            (code, "latest", None, None, ts, 1 + code % 3, status, body)
            for code, ts, status, body in latest_responses
        ),
        (
            1,
            "Latest ",
            None,
            None,
            noon,
            1,
            200,
            make_response_body(("01/06/2026", "1")),
        ),
    ]
    rows_with_ids = [(response_id, *row) for response_id, row in enumerate(rows)]
    return rows_with_ids + rows_with_ids[::3]


def _build_landing_files() -> list[tuple]:
    start = date(2025, 12, 1)
    history_records = [
        ((start + timedelta(days=n)).isoformat(), n % 9 + 0.12345678) for n in range(70)
    ]
    single_record_body = make_response_body(("2026-06-01", 1))
    files = {
        "raw/history/1.json": make_response_body(
            ("2025-12-01", None),
            *reversed(history_records),
            ("2025-12-02", 99),
            ("2026-02-30", 1),
        ),
        "raw/history/11.json": make_response_body(
            (" 2021-01-01 ", " 0 "),
            ("2021-01-02", math.nan),
            ("2021-1-3", 1),
            ("2021-01-04", 5),
        ),
        "raw/history/433.json": '[{"valor": 1.0000005, "x": [{}], "data": "2020-01-01"}, 7, {"Data": "2020-02-01"}]',
        "raw/history/2.json": "[]",
        "raw/history/3.json": "",
        "raw/history/4.json": single_record_body[:20],
        "raw/history/7.json": make_response_body(
            ("2025-01-01", None), ("0001-01-01", 1e-9), ("9999-12-31", MAX_VALUE_TEXT)
        ),
        "raw/history/88.json": single_record_body,
        f"raw/history/{MAX_SERIES_CODE}.json": single_record_body,
        "raw/2026-06-01/1.json": make_response_body(
            ("2026-06-01", "x"), ("2026-06-01", 2), ("2026-06-01", 3), ("2026-03-01", 4)
        ),
        "raw/2026-06-02/1.json": make_response_body(
            ("2026-06-01", 5), ("01/06/2026", 6), ("2026-06-02", 7)
        ),
        "raw/2026-06-02/88.json": single_record_body,
        "raw/2026-06-03/11.json": "",
        "raw/2026-06-03/433.json": "[]",
    }
    invalid_paths = [
        "raw/history/01.json",
        f"raw/history/{MAX_SERIES_CODE}9.json",
        "raw/history/5.json\n",
        "raw/history/../5.json",
    ]
    invalid_paths += ["raw/history/5.JSON", "raw/history/5xjson", "/raw/history/5.json"]
    invalid_paths += ["raw/2026-02-30/1.json", "raw/1.json", ""]
    all_files = files | dict.fromkeys(invalid_paths, single_record_body)
    midnight = datetime(2026, 6, 3)
    return [
        (path, midnight - timedelta(hours=n % 2), text)
        for n, (path, text) in enumerate(all_files.items())
    ]


def _build_batches() -> list[tuple]:
    earlier_run = datetime(2026, 6, 11, 23)
    later_run = datetime(2026, 6, 12)
    valid_entry = entry("1", ("2026-06-20", 1.0))
    invalid_values = [None, math.nan, -math.inf, 1e12]
    rows = [
        (
            9,
            earlier_run,
            [
                entry(
                    "1",
                    ("2026-06-10", 1.0000005),
                    ("2026-06-10", 2.0),
                    ("2026-03-01", 3.0),
                ),
                entry("x"),
            ],
        ),
        (
            3,
            later_run,
            [
                entry("1", ("2026-06-10", 4.0), (" 2026-06-11 ", 0.0)),
                entry("88", ("1999-01-01", -5e-7)),
            ],
        ),
        (
            4,
            later_run,
            [
                entry("1", ("2026-06-11", 5.0)),
                {"series_key": None, "records": None},
                None,
            ],
        ),
        (5, earlier_run, None),
        (6, later_run, []),
        (10, earlier_run, [valid_entry, entry("011", ("2026-06-10", 1.0))]),
        (11, later_run, [valid_entry, entry(None, ("2026-06-10", 1.0))]),
        (
            12,
            later_run,
            [valid_entry, entry("11", ("2026-06-31", 1.0), ("2026-06-09", 2.0))],
        ),
        (13, later_run, [valid_entry, {"series_key": "11", "records": [None]}]),
        *(
            (20 + n, later_run, [entry("433", ("2026-06-01", value))])
            for n, value in enumerate(invalid_values)
        ),
    ]
    return rows + rows[:3]


def _build_events() -> list[tuple]:
    start = datetime(2024, 3, 10, 1)
    rows = [
        (n % 40, start + timedelta(minutes=n % 25 * 5), "view", float(n % 7))
        for n in range(200)
    ]
    rows += [(1, start, "View", 1.0), (2, start, "", 0.0), (3, start, "", 2.0)]
    rows += [(4, None, "view", 1.0), (5, start, None, 1.0)]
    rows += [
        (6, start, "view", invalid_value)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    return rows + rows[:10]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    history = _build_history()
    return {
        "series_registry": _build_registry(),
        "history_store": history,
        "daily_store": _build_daily_store(history),
        "api_records": _build_archive(),
        "api_responses": _build_responses(),
        "landing_files": _build_landing_files(),
        "daily_batches": _build_batches(),
        "events": _build_events(),
    }
