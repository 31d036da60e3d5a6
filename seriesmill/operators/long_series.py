"""Row numbering and window functions for series that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lag,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
)

from seriesmill.functions.arithmetic import percent_change
from seriesmill.operators.features import ROLLING_ROWS, trailing_window
from seriesmill.operators.joins import materialize_lookup
from seriesmill.scratch import materialize

BLOCK_ROWS = 10_000

# Takes a per-series window spec and returns the feature columns to add, keyed by name.
WindowFeatureBuilder = Callable[[WindowSpec], dict[str, Column]]


def with_sequence_number(
    rows: DataFrame, series: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `seq_no`, the 1-based row number within each series. The `series` columns must not be null.

    Range partitioning splits the sorted rows evenly regardless of skew. Each partition numbers its own
    rows, and a running total of each series' per-partition counts gives the offsets. The partitions are
    materialized because their boundaries are sampled and would change on recomputation.
    """
    sort_cols = [*series, *order]
    partitioned = materialize(
        # Break ties on the source partition ID so that large runs of duplicate rows are also distributed.
        rows.withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .select(
            *rows.columns,
            spark_partition_id().alias("slice"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    cumulative_count = F.sum("n_rows").over(
        Window.partitionBy(*series).orderBy("slice")
    )
    offsets = (
        partitioned.groupBy(*series, "slice")
        .agg(count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .select(
            *series, "slice", (cumulative_count - col("last_serial")).alias("offset")
        )
    )
    with_offsets = partitioned.join(materialize_lookup(offsets), [*series, "slice"])
    return with_offsets.select(
        *rows.columns, (col("serial") + col("offset")).alias("seq_no")
    )


def over_series(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    figures: WindowFeatureBuilder,
) -> DataFrame:
    """Add `seq_no` and the per-series window columns built by `figures`. Each series must fit in a single task."""
    window = Window.partitionBy(*series).orderBy(*order)
    return rows.withColumns(
        {"seq_no": row_number().over(window).cast("bigint"), **figures(window)}
    )


def over_long_series(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    figures: WindowFeatureBuilder,
    reach: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute `over_series` for series of any length. No feature may look more than `reach` rows back or ahead.

    Each block of `block_rows` rows is a separate window partition, padded with `reach` rows of overlap on each side.
    """

    def block_index(offset: int) -> Column:
        return floor((col("seq_no") + offset) / block_rows)

    return (
        with_sequence_number(rows, series, order)
        .withColumn("block", explode(sequence(block_index(-reach), block_index(reach))))
        .withColumns(figures(Window.partitionBy(*series, "block").orderBy("seq_no")))
        .filter(col("block") == block_index(0))
        .drop("block")
    )


def with_long_series_features(
    rows: DataFrame,
    series: Sequence[str],
    order: Sequence[str],
    value_col: str,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `seq_no`, `prev_value`, `pct_change` and `rolling_mean_30`, with the same results as a per-series window."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        prev_value = lag(value_col).over(window)
        return {
            "prev_value": prev_value,
            "pct_change": percent_change(col(value_col), prev_value),
            "rolling_mean_30": avg(value_col).over(trailing_window(window)),
        }

    return over_long_series(
        rows, series, order, build_features, ROLLING_ROWS - 1, block_rows
    )
