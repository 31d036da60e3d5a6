"""Not-null and unique-key constraints, which Parquet does not enforce by itself."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    isnull,
    lit,
    shiftright,
    unix_date,
)

_NULL_COUNT_PREFIX = "nulls_in_"


@dataclass(frozen=True)
class Audit:
    """Constraint check results for a table's incoming rows."""

    n_rows: int
    null_rows: int
    nulls_by_column: Mapping[str, int]
    repeated_keys: int

    @classmethod
    def of(cls, metrics: Mapping[str, int], n_duplicate_keys: int) -> "Audit":
        """Build an audit from the observed `null_counters` metrics and the duplicate key count."""
        null_counts = {
            name.removeprefix(_NULL_COUNT_PREFIX): n
            for name, n in metrics.items()
            if name.startswith(_NULL_COUNT_PREFIX) and n
        }
        return cls(
            metrics["n_rows"], metrics["null_rows"], null_counts, n_duplicate_keys
        )

    @property
    def passed(self) -> bool:
        return not self.null_rows and not self.repeated_keys


class ConstraintViolation(Exception):
    """Raised when incoming rows violate a constraint. No rows are committed; `audit` holds the violation counts."""

    def __init__(self, table: str, key: Sequence[str], audit: Audit):
        violations = [
            f"not_null({column}) in {n} rows"
            for column, n in audit.nulls_by_column.items()
        ]
        if audit.repeated_keys:
            violations.append(
                f"unique({', '.join(key)}) for {audit.repeated_keys} keys"
            )
        super().__init__(
            f"Table {table} is unchanged: the offered rows violate {'; '.join(violations)}"
        )
        self.audit = audit


def null_counters(required_cols: Sequence[str]) -> list[Column]:
    """Return row and null count aggregates to observe during a write, avoiding a separate not-null scan."""
    any_null = reduce(or_, (isnull(name) for name in required_cols), lit(False))
    null_counts = (
        count_if(isnull(name)).alias(_NULL_COUNT_PREFIX + name)
        for name in required_cols
    )
    return [
        count(lit(1)).alias("n_rows"),
        count_if(any_null).alias("null_rows"),
        *null_counts,
    ]


def _are_keys_unique(keys: DataFrame, date_col: str) -> bool:
    """Check key uniqueness using 64-day bitmaps. Fewer set bits than rows indicates a duplicate."""
    epoch_day = unix_date(date_col)
    bitmask = call_function("shiftleft", lit(1).cast("long"), epoch_day.bitwiseAND(63))
    buckets = keys.groupBy(*keys.drop(date_col).columns, shiftright(epoch_day, 6))
    return (
        buckets.agg((bit_count(bit_or(bitmask)) < count("*")).alias("repeats"))
        .filter("repeats")
        .isEmpty()
    )


def count_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> int:
    """Count keys that occur more than once. As in SQL, keys containing a null are never duplicates.

    If the key includes a date, tasks pre-aggregate each 64-day bucket into one row before the shuffle.
    The full keys are then shuffled only to count duplicates for a load that will fail anyway.
    """
    keys = rows.select(*key).dropna()
    date_cols = [name for name, dtype in keys.dtypes if dtype == "date"]
    if date_cols and _are_keys_unique(keys, date_cols[-1]):
        return 0
    return keys.groupBy(*key).count().filter(col("count") > 1).count()
