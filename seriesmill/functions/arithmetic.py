"""Column expressions for percent changes, correctly rounded means and compounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import greatest, least, lit, try_divide, when

REPORTING_TYPE = "decimal(18,4)"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is null or zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(value: Column, previous: Column) -> Column:
    """Return the unrounded percent change, or null if `previous` is null or zero."""
    return safe_divide(value - previous, previous) * 100


def round_for_reporting(value: Column) -> Column:
    """Round to the four decimal places used in the marts, with ties away from zero (HALF_UP)."""
    return value.cast(REPORTING_TYPE)


def exact_mean(total: Column, count: Column) -> Column:
    """Compute a decimal mean to 16 places. `avg` rounds to ten, which can cause double-rounding errors."""
    total = total.cast("decimal(28,6)")
    # Skip the slow decimal division for a single value, as monthly series have one value per month.
    return when(count == 1, total).otherwise(try_divide(total, count))


def reported_mean(total: Column, count: Column) -> Column:
    return round_for_reporting(exact_mean(total, count))


def reported_percent_change(value: Column, previous: Column) -> Column:
    """Return the percent change between two `round_for_reporting` values, correctly rounded to two places.

    The inputs are bounded by 10^12, so a quotient is either a rounding tie or at least 5e-21 away from one.
    Dividing in the narrowest type that fits them keeps 21 decimal places, enough to distinguish the two cases.
    """
    narrow_type = "decimal(17,4)"
    relative_change = try_divide(
        (value - previous).cast(narrow_type), previous.cast(narrow_type)
    )
    return (relative_change.cast("decimal(22,4)") * 100).cast("decimal(24,2)")


def to_millionths(value: Column) -> Column:
    """Scale a stored decimal to a bigint, which is lossless and much cheaper to sort and subtract."""
    return (value * 1_000_000).cast("bigint")


def from_millionths(millionths: Column) -> Column:
    return millionths * lit(Decimal("0.000001"))


def growth_factor(rate_pct: Column) -> Column:
    """Return 1 + rate/100. Adding before the cast avoids precision loss for decimal rates near -100."""
    return (rate_pct + 100).cast("double") / 100


def factor_to_percent(factor: Column) -> Column:
    return (factor - 1) * 100


def clip(value: Column, limit: Column | float) -> Column:
    """Clamp the value to the range from -`limit` to `limit`."""
    return greatest(least(value, lit(limit)), -lit(limit))
