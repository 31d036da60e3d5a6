"""General DataFrame helpers for unions, repartitioning, deduplication and expensive derived columns."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, inline, max_by, min_by, struct
from pyspark.sql.types import StructType

_EXPENSIVE_ROWS_PER_TASK = 10_000
# Grouping and sorting this many narrow rows takes a few hundred megabytes.
MAX_ROWS_PER_TASK = 1_000_000


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    null_exprs = (
        f"cast(null as {field.dataType.simpleString()}) as {field.name}"
        for field in StructType.fromDDL(schema)
    )
    return spark.sql(f"select {', '.join(null_exprs)} limit 0")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that bounds the rows per task, regardless of the session's shuffle partition setting."""
    parallelism = min(
        n_rows // _EXPENSIVE_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(n_rows / MAX_ROWS_PER_TASK), parallelism, 1)


def repartition_by_row_count(
    rows: DataFrame, key_col: str, n_rows: int, growth: int = 1
) -> DataFrame:
    """Repartition about `n_rows` small but expensive rows by key across all cores; Spark would coalesce them by size.

    Partitions are sized to allow each input row to expand into `growth` rows.
    """
    spark = rows.sparkSession
    n_tasks = min(
        n_rows // _EXPENSIVE_ROWS_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(
        max(
            n_tasks,
            spark.sparkContext.defaultParallelism,
            estimate_num_partitions(spark, n_rows * growth),
        ),
        key_col,
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns and block predicate pushdown on them to avoid recomputation.

    Spark pushes a filter below a plain projection by duplicating the expression in the filter. It cannot
    do so through a generator, so each expression is evaluated once per row. Filters on other columns are
    still pushed down to the scan.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(fields)))


def _deduplicate_by_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in key_cols]
    grouped = rows.groupBy(*key_cols)
    if len(order) == 1:
        # Avoiding structs lets Spark use a hash aggregate instead of a sort aggregate.
        return grouped.agg(
            *(agg_by_fn(name, order[0]).alias(name) for name in value_cols)
        )
    deduplicated = grouped.agg(
        agg_fn(struct(*dict.fromkeys([*order, *value_cols]))).alias("picked")
    )
    return deduplicated.select(*key_cols, *(f"picked.{name}" for name in value_cols))


def first_per_key(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order`. Partial aggregation before the shuffle keeps skewed keys cheap."""
    return _deduplicate_by_key(rows, key_cols, order, F.min, min_by)


def last_per_key(
    rows: DataFrame, key_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order`. See `first_per_key`."""
    return _deduplicate_by_key(rows, key_cols, order, F.max, max_by)


def top_n_per_key(
    rows: DataFrame,
    key_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, with their 1-based row number in `rank_col`.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def latest_n_per_series(observations: DataFrame, n: int) -> DataFrame:
    """Return the latest `n` observations per series; `recency` is 1 for the most recent."""
    return top_n_per_key(
        observations, ["series_code"], [desc("ref_date")], n, "recency"
    )
