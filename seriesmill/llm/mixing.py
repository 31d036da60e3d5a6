"""Reweight the sources of a corpus by temperature, and sample documents to match the weights.

A source's weight is its token share raised to an exponent: 1 preserves the shares and 0 makes them uniform.
Its documents are hash-partitioned into blocks. Each epoch reads the blocks, and the documents in each,
in a new seeded random order, until the source's token budget is exhausted.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from seriesmill.llm.frames import (
    document_key,
    with_document_key,
    checkpoint,
    checkpoint_result,
)

# Running totals over a source's blocks are first computed within 2 ** _BUCKET_BITS buckets.
_BUCKET_BITS = 10


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for mixture sampling.

    `target_entropy` is the entropy of the weights as a fraction of that of uniform weights. No source is sampled
    for more than `max_epochs` epochs, even if the target is then missed. `budget` is the number of tokens
    to sample, as a multiple of the corpus token count.
    """

    target_entropy: float = 0.98
    max_epochs: float = 2.0
    budget: float = 1.0
    block_tokens: int = 1 << 17
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.target_entropy <= 1
            and 0 < self.budget <= self.max_epochs
            and self.block_tokens > 0
        ):
            raise ValueError(
                "Needed: 0 <= target_entropy <= 1, 0 < budget <= max_epochs and block_tokens > 0."
            )


def _bisect(
    predicate: Callable[[float], bool], feasible: float, target: float
) -> float:
    """Find the point closest to `target` that satisfies a monotone `predicate`, assuming that `feasible` does."""
    if predicate(target):
        return target
    for _ in range(50):
        midpoint = (feasible + target) / 2
        feasible, target = (
            (midpoint, target) if predicate(midpoint) else (feasible, midpoint)
        )
    return feasible


def choose_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, config: MixtureConfig
) -> float:
    """Return the exponent closest to 1 that meets the target entropy, increased as needed to respect `max_epochs`.

    `n_sources[i]` is the number of sources with `sizes[i]` tokens each.
    """

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (n_sources @ sizes**exponent)

    def meets_target_entropy(exponent: float) -> bool:
        entropy = -n_sources @ (
            compute_weights(exponent) * np.log(compute_weights(exponent))
        )
        return entropy >= config.target_entropy * np.log(n_sources.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            compute_weights(exponent) / compute_weights(1)
        ).max() * config.budget <= config.max_epochs

    return max(
        _bisect(meets_target_entropy, 0.0, 1.0), _bisect(is_within_max_epochs, 1.0, 0.0)
    )


def _compute_source_weights(doc_stats: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute each source's token count (`pool_tokens`), `weight` and token `budget`.

    Only distinct source sizes are collected to the driver, and a corpus of N tokens has at most sqrt(2N) of them.
    """
    source_totals = checkpoint(
        doc_stats.groupBy("pool").agg(F.sum("tokens").alias("pool_tokens"))
    )
    sizes, n_sources = np.array(
        sorted(source_totals.groupBy("pool_tokens").count().collect()) or [(1, 1)],
        float,
    ).T
    exponent = choose_exponent(sizes, n_sources, config)
    weight = F.pow("pool_tokens", exponent) / float(n_sources @ sizes**exponent)
    budget = F.round(weight * float(config.budget * (n_sources @ sizes)))
    return source_totals.withColumns({"weight": weight, "budget": budget}).filter(
        col("budget") > 0
    )


def _tokens_before(
    tokens_col: str, partition_cols: list[str], *order: str | Column
) -> Column:
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(tokens_col).over(running_window) - col(tokens_col)


def _schedule_blocks(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Return the (block, epoch) pairs that start within their source's budget, with their token offset (`spent`).

    A two-level prefix sum avoids a window over all of a source's blocks: running totals are computed within
    each bucket, and then over the few bucket totals.
    """
    blocks = doc_stats.groupBy("pool", "block", "pool_tokens", "budget").agg(
        F.sum("tokens").alias("tokens")
    )
    epochs = sequence(lit(0), ceil(col("budget") / col("pool_tokens")).cast("int") - 1)
    schedule = blocks.withColumn("epoch", explode(epochs))
    schedule = schedule.withColumn("lot", xxhash64(lit(seed), "pool", "epoch", "block"))
    schedule = checkpoint(
        schedule.withColumn("shelf", shiftright("lot", 64 - _BUCKET_BITS))
    )
    bucket_cols = ["pool", "epoch", "shelf"]
    buckets = schedule.groupBy(*bucket_cols).agg(F.sum("tokens").alias("tokens"))
    buckets = buckets.select(
        *bucket_cols,
        _tokens_before("tokens", ["pool"], "epoch", "shelf").alias("shelf_start")
    )
    token_offset = col("shelf_start") + _tokens_before(
        "tokens", bucket_cols, "lot", "block"
    )
    schedule = schedule.join(buckets, bucket_cols).withColumn("spent", token_offset)
    return checkpoint(
        schedule.filter(col("spent") < col("budget")).select(
            "pool", "block", "epoch", "spent"
        )
    )


def _sample_documents(
    docs: DataFrame, config: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    default_token_count = regexp_count("text", lit(r"\S+")) + 1
    token_count = greatest(
        (default_token_count if n_tokens is None else n_tokens).cast("long"), lit(1)
    )
    doc_stats = docs.groupBy(document_key(), struct("source").alias("pool"))
    doc_stats = checkpoint(
        doc_stats.agg(F.sum(token_count).alias("tokens"), count("*").alias("n_rows"))
    )
    n_blocks = ceil(col("pool_tokens") / config.block_tokens)
    doc_stats = doc_stats.join(_compute_source_weights(doc_stats, config), "pool")
    doc_stats = doc_stats.withColumn(
        "block", pmod(xxhash64(lit(config.seed), "doc"), n_blocks)
    )

    scheduled_docs = doc_stats.join(
        _schedule_blocks(doc_stats, config.seed), ["pool", "block"]
    )
    sort_key = xxhash64(lit(config.seed), "epoch", "doc")
    midpoint = (
        col("spent")
        + _tokens_before("tokens", ["pool", "block", "epoch"], sort_key, "doc")
        + col("tokens") / 2
    )
    samples = scheduled_docs.withColumn("position", midpoint / col("budget")).filter(
        col("position") < 1
    )
    tokens_per_row = (col("tokens") / col("n_rows")).cast("long").alias("n_tokens")
    return samples.select("doc", "pool", tokens_per_row, "weight", "epoch", "position")


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return `doc_id`, `source`, `n_tokens`, `weight`, `epoch` and `position` for each time a row is sampled.

    When sorted by `position`, which runs from 0 to 1, every contiguous range of samples has the target weights.
    Each source meets its budget to within half a document, and is sampled without replacement within an epoch.
    The result depends only on the rows and the seed, not on row order or partitioning.

    `n_tokens` defaults to the word count plus an end token, and is at least 1, even for null and empty texts.
    Documents are never truncated. A null source is treated as a separate source, and null ids are kept.
    Rows with the same id, text and source are sampled together. Empty input returns no rows. Other columns are
    ignored. Texts are not shuffled.
    """
    samples = checkpoint_result(
        docs.sparkSession, lambda: _sample_documents(docs, config, n_tokens)
    )
    sampled_rows = docs.select(document_key(), struct("source").alias("pool")).join(
        samples, ["doc", "pool"]
    )
    return sampled_rows.select(
        "doc.doc_id", "pool.source", "n_tokens", "weight", "epoch", "position"
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return the input rows with all their columns, each as many times as `sample_mixture` samples it."""
    samples = checkpoint_result(
        docs.sparkSession,
        lambda: _sample_documents(docs, config, n_tokens).select("doc", "pool"),
    )
    return (
        with_document_key(docs)
        .withColumn("pool", struct("row.source"))
        .join(samples, ["doc", "pool"])
        .select("row.*")
    )
