"""Helpers for expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    collect_list,
    get,
    shiftright,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def array_median(values: Column) -> Column:
    """Return the median of a short array that contains no nulls."""

    def median_of_sorted(sorted_values: Column) -> Column:
        size = array_size(sorted_values)
        return (
            get(sorted_values, shiftright(size - 1, 1))
            + get(sorted_values, shiftright(size, 1))
        ) / 2

    return bind(sort_array(values), median_of_sorted)


def collect_sorted(order: str, value_col: str) -> Column:
    """Collect a group's values into an array sorted by `order`. Use only where the calendar bounds group size."""
    return sort_array(
        collect_list(struct(col(order).alias("rank"), col(value_col).alias("value")))
    )["value"]
