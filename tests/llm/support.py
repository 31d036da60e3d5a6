"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "id",
    "node",
    "size",
    "score",
    "hash",
    "line",
    "pool",
    "count",
    "position",
    "file",
    "a.b",
]


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def documents(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with internal ones."""
    return (
        make_df(spark, schema, rows)
        .repartition(3)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba de fi go ku la me ni po ru sa te",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def read_sample_rows(sample_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(Path(sample_dir, f"{table}.parquet")).to_pylist()


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: Hashable) -> Hashable:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
