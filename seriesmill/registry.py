"""The series registry, which lists the modelled series with their labels and frequencies.

The registry grows with the data, so joins never use a broadcast hint. Spark broadcasts it automatically
when it is small enough and falls back to a shuffle join otherwise.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seriesmill.sources.tables import SCHEMAS

# Codes assigned by the source to the three core series.
EXCHANGE_RATE = 1
POLICY_RATE = 11
INFLATION = 433
CORE_SERIES = (EXCHANGE_RATE, POLICY_RATE, INFLATION)
# Each entry holds the series code, mart label, frequency, unit kind and start date.
_CORE_ENTRIES = [
    (EXCHANGE_RATE, "Dolar", "daily", "currency", date(1984, 1, 1)),
    (POLICY_RATE, "Selic", "daily", "percent", date(1986, 1, 1)),
    (INFLATION, "IPCA", "monthly", "percent", date(1980, 1, 1)),
]

OBSERVATION_KEY = ["series_code", "ref_date"]


def build_core_registry(spark: SparkSession) -> DataFrame:
    """Build a default registry containing only the core series."""
    return spark.createDataFrame(_CORE_ENTRIES, SCHEMAS["series_registry"])


def join_registry(rows: DataFrame, registry: DataFrame, *labels: str) -> DataFrame:
    """Filter rows to registered series and add the registry columns named in `labels`."""
    return rows.join(
        registry.select("series_code", *labels),
        "series_code",
        "inner" if labels else "left_semi",
    )


def filter_by_registry_labels(
    rows: DataFrame, registry: DataFrame, **labels: str
) -> DataFrame:
    """Filter rows to series that match the given registry labels, such as frequency="daily"."""
    for column, label in labels.items():
        registry = registry.filter(col(column) == label)
    return join_registry(rows, registry)
