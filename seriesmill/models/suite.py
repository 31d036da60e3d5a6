"""The suite of sixteen data quality checks: seven on staging models and nine on marts."""

from pyspark.sql import DataFrame

from seriesmill.operators.checks import ACCEPTED_VALUES, NOT_NULL, UNIQUE, define_checks

STAGING_CHECKS = [
    *define_checks("stg_1", ref_date=[NOT_NULL, UNIQUE]),
    *define_checks("stg_11", ref_date=[NOT_NULL, UNIQUE], obs_value=[NOT_NULL]),
    *define_checks("stg_433", ref_date=[NOT_NULL, UNIQUE]),
]
MART_CHECKS = [
    *define_checks("dim_date", ref_date=[NOT_NULL, UNIQUE]),
    *define_checks(
        "fact",
        ref_date=[NOT_NULL],
        indicator_name=[NOT_NULL, ACCEPTED_VALUES],
        obs_value=[NOT_NULL],
    ),
    *define_checks(
        "monthly",
        year_month=[NOT_NULL],
        indicator_name=[NOT_NULL],
        mean_value=[NOT_NULL],
    ),
]
CHECKS_BY_LAYER = {
    "staging": STAGING_CHECKS,
    "marts": MART_CHECKS,
    "all": STAGING_CHECKS + MART_CHECKS,
}


def get_accepted_indicators(registry: DataFrame) -> dict[str, DataFrame]:
    """Return the indicator names in `registry` as the suite's accepted values."""
    return {"indicator_name": registry.select("indicator_name")}
