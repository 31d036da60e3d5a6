"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from seriesmill.operators.joins import materialize_lookup
from seriesmill.scratch import RollingCheckpoint


def _canonical_edges(links: DataFrame) -> DataFrame:
    """Orient each edge from the higher `node` to the lower `parent`, dropping duplicates and self-loops."""
    directed_edges = links.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    return directed_edges.filter(col("node") != col("parent")).distinct()


def _min_parent_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(node_alias)).agg(
        F.min("parent").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. High-degree nodes are hot keys in this join."""
    joined_df = edges.join(
        materialize_lookup(_min_parent_per_node(edges, "parent")), "parent", "left"
    )
    return joined_df.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to its minimum neighbour."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = edges.join(_min_parent_per_node(edges, "node"), "node")
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    return _small_star(_large_star(edges))


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every node with a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), count("*").alias("degree")
    )
    return degrees.filter((col("end") == 0) & (col("degree") > 1)).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `component`, identified by the component's minimum node.

    The minimum nodes themselves are omitted. The number of iterations is logarithmic in the longest path,
    and no iteration increases the edge count. Each iteration is checkpointed, so losing an executor only requires
    recomputing that iteration. A checkpoint is deleted once the next one is complete.
    """
    checkpoint = RollingCheckpoint(links.sparkSession)
    edges = checkpoint.advance(_canonical_edges, links)
    while not _has_converged(edges):
        edges = checkpoint.advance(_run_star_iteration, edges)
    return edges.withColumnRenamed("parent", "component")


def merge_labels(df: DataFrame, label: str, links: DataFrame) -> DataFrame:
    """Replace each value in the `label` column with the minimum of its connected component in `links`."""
    components = connected_components(links).withColumnRenamed("node", label)
    return (
        df.join(components, label, "left")
        .withColumn(label, coalesce("component", label))
        .select(*df.columns)
    )
