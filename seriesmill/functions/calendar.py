"""Date and time expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    dayofweek,
    floor,
    hour,
    least,
    lit,
    make_date,
    make_dt_interval,
    minute,
    second,
    substring_index,
    unix_date,
    weekday,
)

# Date format that the source API expects in requests.
SOURCE_DATE_FORMAT = "dd/MM/yyyy"


def month_number(day: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(day) * 12 + F.month(day) - 1


def parse_month_number(year_month: str) -> int:
    """Parse a yyyy-MM string into its `month_number`."""
    year, month = year_month.split("-")
    return int(year) * 12 + int(month) - 1


def year_of_month(month_no: Column) -> Column:
    return floor(month_no / 12).cast("int")


def month_start(month_no: Column) -> Column:
    return make_date(year_of_month(month_no), month_no % 12 + 1, lit(1))


def year_month(day: Column) -> Column:
    """Format a date as yyyy-MM."""
    return substring_index(day.cast("string"), "-", 2)


def format_month(month_no: Column) -> Column:
    """Format a `month_number` as yyyy-MM."""
    return year_month(month_start(month_no))


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekday(day: Column) -> Column:
    return weekday(day) < 5


def weekdays_between(earlier: Column, later: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        full_weeks = floor((unix_date(day) - weekday(day)) / 7)
        return full_weeks * 5 + least(weekday(day), lit(5))

    return (
        count_weekdays_before(later) - count_weekdays_before(date_add(earlier, 1))
    ).cast("int")


def add_years(day: Column, years: int) -> Column:
    """Add years to a date. 29 February becomes 28 February in non-leap years."""
    return add_months(day, 12 * years)


def hour_start(timestamp: Column) -> Column:
    """Truncate a `timestamp_ntz` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def wall_clock_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole wall-clock seconds since 1970-01-01."""
    epoch_days = unix_date(timestamp.cast("date")).cast("bigint")
    return (
        epoch_days * 86400
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )
