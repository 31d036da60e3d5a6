"""Tests for column expressions against pure Python reference implementations. Malformed inputs are synthetic."""

import json
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col

from seriesmill.functions.arithmetic import reported_mean, reported_percent_change
from seriesmill.functions.calendar import add_years, day_of_week, weekdays_between
from seriesmill.functions.json_records import is_readable, parse_records
from seriesmill.functions.parsing import (
    DECIMAL_TYPE,
    DOUBLE_TYPE,
    parse_code,
    parse_iso_date,
    parse_source_date,
    parse_value,
)
from tests.support import make_response_body, make_df


def evaluate_expression(spark, expression, schema, rows):
    """Evaluate a column expression on each row and return the results in input order."""
    df = make_df(spark, schema, rows)
    return (
        df.select(expression(*map(col, df.columns)).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def parse_texts(spark, parser, texts):
    return dict(
        zip(
            texts,
            evaluate_expression(
                spark, parser, "text string", [(text,) for text in texts]
            ),
        )
    )


def round_fraction(fraction: Fraction, scale: int) -> Decimal:
    unscaled = math.floor(abs(fraction) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if fraction > 0 else -unscaled).scaleb(-scale)


def test_parse_source_date(spark):
    expected = {
        "1/2/2020": date(2020, 2, 1),
        " 29/02/2024 ": date(2024, 2, 29),
        "31/12/9999": date(9999, 12, 31),
    }
    expected |= dict.fromkeys(
        [
            "31/02/2020",
            "0/1/2020",
            "1/13/2020",
            "1/1/0000",
            "1/1/20",
            "1/1/2020\n",
            "2020-01-01",
        ]
    )
    assert parse_texts(spark, parse_source_date, expected) == expected


def test_parse_iso_date(spark):
    expected = {" 2020-02-01": date(2020, 2, 1), "0001-01-01": date(1, 1, 1)}
    expected |= dict.fromkeys(
        [
            "2020-2-1",
            "2020-02-30",
            "2020-02-01T00:00",
            "2020-02",
            "0000-01-01",
            "+2020-02-01",
        ]
    )
    assert parse_texts(spark, parse_iso_date, expected) == expected


def test_parse_code(spark):
    expected = {"1": 1, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["0", "01", "-1", " 1", "1\n", "1.0", "9" * 19, "", None]
    )
    assert parse_texts(spark, parse_code, expected) == expected


def test_parse_value_accepts_same_inputs_for_decimal_and_double(spark):
    valid = {
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0.0000004" + "9" * 60: "0",
        "1." + "3" * 2000: "1.333333",
        "0" * 50 + "7": "7",
        "5.e1": "50",
        "1e-999999999": "0",
        "0e99999999999": "0",
        "999999999999.9999994": "999999999999.999999",
    }
    invalid = dict.fromkeys(
        [
            "999999999999.9999995",
            "1e999999999",
            "1e",
            "1f",
            "NaN",
            "Infinity",
            "1 2",
            "--1",
            "\t1",
        ]
    )
    texts = [*valid, *invalid]
    expected_decimals = {text: Decimal(value) for text, value in valid.items()}
    assert (
        parse_texts(spark, lambda text: parse_value(text, DECIMAL_TYPE), texts)
        == expected_decimals | invalid
    )
    assert (
        parse_texts(spark, lambda text: parse_value(text, DOUBLE_TYPE), texts)
        == {t: float(t) for t in valid} | invalid
    )


def parse_records_in_python(text: str) -> list[dict] | None:
    try:
        parsed = json.loads(text, parse_float=str, parse_int=str)
    except ValueError:
        return None
    return (
        [item if isinstance(item, dict) else {} for item in parsed]
        if isinstance(parsed, list)
        else None
    )


def assert_parsed_like_python(spark, texts):
    assert parse_texts(spark, is_readable, texts) == {
        text: parse_records_in_python(text) is not None for text in texts
    }
    for text, actual in parse_texts(spark, parse_records, texts).items():
        expected = parse_records_in_python(text)
        assert (actual is None) == (expected is None), text
        for actual_record, expected_record in zip(
            actual or [], expected or [], strict=True
        ):
            for field in ("data", "valor"):
                if isinstance(expected_record.get(field), str | None):
                    assert (actual_record or {}).get(field) == expected_record.get(
                        field
                    ), text


def test_json_corner_cases(spark):
    unreadable = [
        "",
        " ",
        "null",
        "{}",
        '"[]"',
        "[] x",
        "[][]",
        "[],[]",
        "[]]",
        "[1,]",
        "[{'data': 1}]",
        "﻿[]",
    ]
    unreadable += [
        '[{"data": "a\n}]',
        '[{"data": "a\\q,"x": "y"}]',
        '[{"valor": 01}]',
        '[{"valor": 1.}]',
        "[nan]",
    ]
    readable = [
        " \r\n[ ]\t",
        '[{"valor": 999999999999.999999}, {"valor": -1.50e+3}, {"valor": NaN}, {"valor": -Infinity}]',
        '[{"data": "a", "data": "b", "valor": "1", "valor": null, "DATA": "c"}]',
        '[1, "", null, true, [{"data": "a"}], {"data": "b", "valor": 0.10000000000000000001}]',
        json.dumps(
            [json.dumps({"data": "a"}), {"data": 'b"valor": 1', "other": {"valor": 2}}]
        ),
    ]
    assert [
        text
        for text in unreadable + readable
        if parse_records_in_python(text) is not None
    ] == readable
    assert_parsed_like_python(spark, unreadable + readable)


def test_fuzzed_json_matches_python_parser(spark):
    rng = random.Random(0)
    valid_texts = [
        make_response_body(("01/02/2020", "1.5"), ("x", -2.25)),
        '[{"data":"a","valor":1e2},[3],"s",{"valor":{"k":[]}}]',
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *'[]{}",:\\ \n0e-.x'])
                + text[offset + rng.randint(0, 2) :]
            )
        return text

    truncated_texts = [
        text[:length] for text in valid_texts for length in range(len(text))
    ]
    assert_parsed_like_python(
        spark, truncated_texts + [corrupt(rng.choice(valid_texts)) for _ in range(5000)]
    )


def test_reported_mean_is_rounded_once(spark):
    rows = [
        (Decimal("4.999999"), 100_000),
        (Decimal(5), 100_000),
        (Decimal(-5), 100_000),
        (Decimal("0.000149"), 3),
    ]
    expected = [round_fraction(Fraction(total) / count, 4) for total, count in rows]
    assert (
        evaluate_expression(spark, reported_mean, "total decimal(28,6), n bigint", rows)
        == expected
    )


def test_reported_percent_change_is_exact_near_rounding_ties(spark):
    rng = random.Random(0)
    rows = []
    for _ in range(2000):
        base = rng.choice([1, -1]) * rng.randrange(1, 10 ** rng.randint(1, 11))
        previous = base * 20_000 + rng.choice([-1, 0, 1])
        rows.append(
            (
                Decimal(previous + base * rng.choice([1, -1, 3])).scaleb(-4),
                Decimal(previous).scaleb(-4),
            )
        )
    rows.append((Decimal(10**12), Decimal("-0.0001")))
    expected = [
        round_fraction(100 * Fraction(value - previous) / Fraction(previous), 2)
        for value, previous in rows
    ]
    assert (
        evaluate_expression(
            spark,
            reported_percent_change,
            "value decimal(18,4), previous decimal(18,4)",
            rows,
        )
        == expected
    )


def test_weekdays_between_across_the_epoch(spark):
    days = [date(1969, 12, 15) + timedelta(days=n) for n in range(35)]
    pairs = [(earlier, later) for earlier in days for later in days if earlier < later]
    expected = [
        sum(earlier < day < later and day.weekday() < 5 for day in days)
        for earlier, later in pairs
    ]
    assert (
        evaluate_expression(spark, weekdays_between, "earlier date, later date", pairs)
        == expected
    )


def test_add_years_clamps_leap_day_and_week_starts_on_sunday(spark):
    assert evaluate_expression(
        spark, lambda day: add_years(day, 10), "day date", [(date(2024, 2, 29),)]
    ) == [date(2034, 2, 28)]
    assert evaluate_expression(
        spark, day_of_week, "day date", [(date(2024, 1, 7),), (date(2024, 1, 13),)]
    ) == [0, 6]
