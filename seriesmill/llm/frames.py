"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from seriesmill.scratch import RollingCheckpoint, materialize_result

_MAX_BITMAP_WORDS = 1 << 23
_STORE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are not read again after a checkpoint, so clean them up to free executor disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def _checkpoint_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STORE_SETTINGS}
    try:
        for name, value in _STORE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `compute` and delete any intermediate checkpoints it created."""
    with _checkpoint_settings(spark):
        return materialize_result(spark, compute)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write the rows to the shared checkpoint directory and read them back.

    The result survives executor loss. It also has size statistics, so Spark only broadcasts it in a join
    if it is small, and can otherwise split skewed keys.
    """
    return checkpoint_result(rows.sparkSession, lambda: rows)


def checkpoint_steps(
    rows: DataFrame, steps: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `steps` in order, checkpointing each result and deleting the previous one. The input is left intact."""
    rolling_checkpoint = RollingCheckpoint(rows.sparkSession)
    with _checkpoint_settings(rows.sparkSession):
        for step in steps:
            rows = rolling_checkpoint.advance(step, rows)
    return rows


def checkpoint_with_row_ids(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID column and checkpoint the result so that the IDs are stable across retries."""
    return checkpoint(rows.withColumn(name, monotonically_increasing_id()))


def document_key() -> Column:
    """Build a non-null join key named `doc` that distinguishes different texts with the same `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("doc")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return the `doc` key with the original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def join_texts(selected_docs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join `text` onto checkpointed rows that reference a subset of the documents by their `doc` key.

    A size-bounded bitmap (a single-hash Bloom filter) drops most other documents before the shuffle. As it
    fills up, more false positives reach the exact join.
    """
    key_hash = xxhash64("doc")
    word_index = pmod(
        shiftright(key_hash, 6),
        lit(min(selected_docs.count() // 2 + 1, _MAX_BITMAP_WORDS)),
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        selected_docs.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
    )
    is_bit_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return (
        docs.select(document_key(), "text")
        .join(bitmap, is_bit_set, "left_semi")
        .join(selected_docs, "doc")
    )


def in_fold(text: Column, n_folds: int) -> Column:
    """Return true for about one in `n_folds` texts, sampled by hash so that duplicates get the same result."""
    return pmod(xxhash64(text), lit(n_folds)) == 0


def powers_of_two(limit: Column) -> Column:
    """Return the powers of two up to `limit` in descending order, always including 1."""
    exponents = sequence(length(F.bin(limit)) - 1, lit(0))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def bisect_largest(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest n in [1, `limit`] satisfying the monotonic `predicate`, or 0 if none does."""

    def advance(acc: Column, step: Column) -> Column:
        return (
            when(acc + step > limit, acc)
            .when(predicate(acc + step), acc + step)
            .otherwise(acc)
        )

    return aggregate(powers_of_two(limit), lit(0), advance)
