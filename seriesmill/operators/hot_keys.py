"""Handle data skew by separating out hot keys, whose groups are too large for a single task.

Regular groups can be shuffled once by key and then processed within one task, regardless of the number
of steps. Only hot keys need a plan that splits them across tasks, at the cost of extra shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seriesmill.operators.joins import materialize_lookup
from seriesmill.operators.rows import estimate_num_partitions

# Approximate row count at which a key is considered hot.
HOT_ROWS = 100_000
# Group sizes are estimated from a sample in which a group of `HOT_ROWS` rows is expected to have this many.
_PROBED_ROWS = 100

Transform = Callable[[DataFrame], DataFrame]


def reduce_with_skew_handling(
    source: DataFrame,
    prepare: Transform,
    key: Sequence[str],
    reduce: Transform,
    reduce_hot: Transform,
) -> DataFrame:
    """Apply `prepare` to `source`, then reduce hot keys with `reduce_hot` and all other keys with `reduce`.

    Both reducers must produce the same result. Each row goes through exactly one of them, so the group size
    estimate only affects the execution path. `prepare` must be row-wise and leave key columns unchanged.
    """
    sample_df = prepare(source.sample(min(1.0, _PROBED_ROWS / HOT_ROWS), seed=0))
    hot_keys = (
        sample_df.groupBy(*key)
        .count()
        .filter(col("count") >= _PROBED_ROWS)
        .drop("count")
    )
    prepared_df = prepare(source)
    n_partitions = estimate_num_partitions(source.sparkSession, source.count())
    if hot_keys.isEmpty():
        return reduce(prepared_df.repartition(n_partitions, *key))
    hot_keys = materialize_lookup(hot_keys)
    regular_df = prepared_df.join(hot_keys, list(key), "left_anti")
    # Pre-filter on the key columns already in the source to avoid running `prepare` twice on most rows.
    source_keys = [name for name in key if name in source.columns]
    hot_df = prepare(
        source.join(hot_keys, source_keys, "left_semi") if source_keys else source
    ).join(hot_keys, list(key), "left_semi")
    return reduce(regular_df.repartition(n_partitions, *key)).unionByName(
        reduce_hot(hot_df)
    )
