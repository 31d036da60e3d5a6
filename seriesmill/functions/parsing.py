"""Strict parsers for raw source strings. Invalid input becomes null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, substring_index, trim, when

DECIMAL_TYPE = "decimal(18,6)"
DOUBLE_TYPE = "double"

CODE_PATTERN = r"[1-9]\d{0,17}"
ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_SOURCE_DATE_PATTERN = r"\d{1,2}/\d{1,2}/(?!0000)\d{4}"
_NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_SIMPLE_NUMBER_PATTERN = r"-?\d{1,11}(?:\.\d{1,20})?"


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def parse_code(text: Column) -> Column:
    """Parse a series code: 1 to 18 digits without a leading zero, sign or padding."""
    return when(_is_full_match(text, CODE_PATTERN), text.try_cast("bigint"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, ignoring surrounding spaces."""
    text = trim(text)
    return when(_is_full_match(text, ISO_DATE_PATTERN), text.try_cast("date"))


def parse_source_date(text: Column) -> Column:
    """Parse a valid day/month/year date with optional zero padding, ignoring surrounding spaces."""
    text = trim(text)
    day = substring_index(text, "/", 1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    year = substring_index(text, "/", -1)
    return when(
        _is_full_match(text, _SOURCE_DATE_PATTERN),
        concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_value(text: Column, value_type: str) -> Column:
    """Parse a finite number that fits decimal(18,6) as `DECIMAL_TYPE` (rounded HALF_UP) or `DOUBLE_TYPE`.

    Only digits, a sign, a decimal point and an exponent are allowed. Spark's cast also accepts 'nan' or '1d'.
    """
    text = trim(text)
    double_value = text.try_cast(DOUBLE_TYPE)
    # Check extreme exponents on the double first: a decimal cast would have to expand all their digits.
    fits_decimal = (F.abs(double_value) <= 1e12) & text.try_cast(
        DECIMAL_TYPE
    ).isNotNull()
    return (
        when(_is_full_match(text, _SIMPLE_NUMBER_PATTERN), text.try_cast(value_type))
        .when(~_is_full_match(text, _NUMBER_PATTERN), None)
        .when(F.abs(double_value) < 1e-7, double_value.try_cast(value_type))
        .when(fits_decimal, text.try_cast(value_type))
    )


def validate_value(value: Column, value_type: str) -> Column:
    """Cast a double to `value_type`, returning null if it is NaN, infinite or overflows decimal(18,6)."""
    return when(value.try_cast(DECIMAL_TYPE).isNotNull(), value.try_cast(value_type))
