"""Declarative data quality checks: not null, unique and accepted values."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from seriesmill.operators.rows import union_all

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True)
class Check:
    """A validation rule for one column of a model."""

    model: str
    column: str
    rule: str


@dataclass(frozen=True)
class CheckReport:
    """The results of a check suite, with one `evaluate_checks` row per check."""

    results: Sequence[Row]

    @property
    def failures(self) -> list[Row]:
        return [result for result in self.results if not result.passed]

    @property
    def passed(self) -> bool:
        return not self.failures

    def __repr__(self) -> str:
        return f"{len(self.results) - len(self.failures)} of {len(self.results)} checks passed"

    def require_passed(self) -> "CheckReport":
        if not self.passed:
            raise ChecksFailed(self)
        return self


class ChecksFailed(Exception):
    """Raised when at least one check fails. `report` contains the results of all checks."""

    def __init__(self, report: CheckReport):
        messages = (
            f"{r.check_name}({r.model_name}.{r.column_name}): {r.n_failures}"
            for r in report.failures
        )
        super().__init__(f"Checks failed: {', '.join(messages)}")
        self.report = report


def define_checks(model: str, **rules_by_column: Iterable[str]) -> list[Check]:
    """Define the checks for a model, e.g. `define_checks("dim_date", ref_date=[NOT_NULL, UNIQUE])`."""
    return [
        Check(model, column, rule)
        for column, rules in rules_by_column.items()
        for rule in rules
    ]


def _failure_count_expr(check: Check) -> Column:
    """Return the aggregate that counts a check's failures, given one row per distinct `value` of the grouping column."""
    has_value = col("value").isNotNull()
    if check.rule == NOT_NULL:
        return coalesce(F.sum(f"nulls_in_{check.column}"), lit(0))
    if check.rule == UNIQUE:
        return count_if(has_value & (col("n_rows") > 1))
    if check.rule == ACCEPTED_VALUES:
        return count_if(has_value & col("is_accepted").isNull())
    raise ValueError(f"Unknown rule {check.rule!r}")


def _evaluate_column_checks(
    df: DataFrame,
    group_column: str | None,
    checks: Sequence[Check],
    accepted: Mapping[str, DataFrame],
) -> DataFrame:
    null_counts = (
        count_if(isnull(c.column)).alias(f"nulls_in_{c.column}")
        for c in checks
        if c.rule == NOT_NULL
    )
    groups = (
        df.groupBy(col(group_column).alias("value")) if group_column else df.groupBy()
    )
    value_counts = groups.agg(count("*").alias("n_rows"), *null_counts)
    if any(check.rule == ACCEPTED_VALUES for check in checks):
        accepted_df = (
            accepted[group_column]
            .toDF("value")
            .distinct()
            .withColumn("is_accepted", lit(True))
        )
        value_counts = value_counts.join(accepted_df, "value", "left")
    results = (
        struct(
            lit(check.model).alias("model_name"),
            lit(check.column).alias("column_name"),
            lit(check.rule).alias("check_name"),
            _failure_count_expr(check).alias("n_failures"),
        )
        for check in checks
    )
    return value_counts.agg(array(*results).alias("results")).select(inline("results"))


def evaluate_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    accepted: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per check with `n_failures` and `passed`. A failing check does not stop the others.

    Failures are counted as null rows, distinct duplicated values, or distinct values outside the accepted set.
    Uniqueness and accepted-values checks ignore nulls. `accepted` maps a column name to a single-column
    DataFrame, so the set can be arbitrarily large. Each model is scanned once per column that needs grouping,
    and its not-null checks are evaluated in the first of these scans.
    """
    results = []
    for model in dict.fromkeys(check.model for check in checks):
        model_checks = [check for check in checks if check.model == model]
        columns = list(
            dict.fromkeys(
                check.column for check in model_checks if check.rule != NOT_NULL
            )
        ) or [None]
        for column in columns:
            scan_checks = [
                check
                for check in model_checks
                if column == (columns[0] if check.rule == NOT_NULL else check.column)
            ]
            results.append(
                _evaluate_column_checks(
                    models[model], column, scan_checks, accepted or {}
                )
            )
    return union_all(results).withColumn("passed", col("n_failures") == 0)


def run_checks(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    accepted: Mapping[str, DataFrame] | None = None,
) -> CheckReport:
    """Evaluate the checks eagerly and collect the results into a `CheckReport`."""
    return CheckReport(evaluate_checks(models, checks, accepted).collect())
