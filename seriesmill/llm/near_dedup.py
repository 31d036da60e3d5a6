"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch each document before any shuffle, and collapse identical shingle sets into one node.
2. Bucket nodes by LSH band of their registers, and pair each node with its bucket leader only.
3. Filter pairs by estimated similarity, then add an edge if their exact similarity meets the threshold.
4. For buckets that still span multiple components, find all remaining edges with `prefix_filter`.

Buckets are never truncated or expanded into all pairs, and there are no false-positive edges.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    lit,
    sequence,
    size,
    struct,
)

from seriesmill.llm import hyperminhash
from seriesmill.llm.frames import (
    document_key,
    with_document_key,
    checkpoint,
    checkpoint_with_row_ids,
    checkpoint_result,
    join_texts,
)
from seriesmill.llm.prefix_filter import (
    meets_jaccard_threshold,
    find_cross_label_candidates,
)
from seriesmill.operators.components import merge_labels


@dataclass(frozen=True)
class SimilarityConfig:
    """Match documents with a Jaccard similarity of at least `threshold` on shingles of `shingle_words` words.

    LSH banding and the sketch filter may each miss a pair exactly at the threshold with probability `max_miss`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            self.shingle_words >= 1
            and 0 < self.threshold <= 1
            and 0 < self.max_miss < 1
        ):
            raise ValueError(
                "Needed: shingle_words >= 1, 0 < threshold <= 1 and 0 < max_miss < 1."
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _assign_bucket_leaders(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Pair each non-leader `node` in a `bucket` with its `leader`, the member with the largest total shared-bucket size.

    The leader tends to be the original of a set of duplicates, so most of them match it in the first pass.
    """
    band_width = hyperminhash.choose_band_width(config.threshold, config.max_miss)
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(hyperminhash.N_BUCKETS // band_width - 1)))
    )
    bands = bands.select(
        "node",
        hyperminhash.band_hash(col("registers"), col("band"), band_width).alias(
            "bucket"
        ),
    )
    members = checkpoint(
        bands.join(
            checkpoint(bands.groupBy("bucket").count().filter(col("count") > 1)),
            "bucket",
        )
    )
    node_stats = members.groupBy("node").agg(
        F.sum("count").alias("company"), collect_list("bucket").alias("buckets")
    )
    candidates = node_stats.select(
        explode("buckets").alias("bucket"), struct("company", "node").alias("candidate")
    )
    leaders = checkpoint(
        candidates.groupBy("bucket").agg(F.max("candidate")["node"].alias("leader"))
    )
    return checkpoint(
        members.drop("count")
        .join(leaders, "bucket")
        .filter(col("node") != col("leader"))
    )


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sketch and `shingles` of each node in a shared bucket, using one representative document per node."""
    candidate_ids = members.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    candidate_nodes = checkpoint(
        nodes.join(candidate_ids, "node", "left_semi").select(
            "doc", "node", "size", "registers"
        )
    )
    texts = join_texts(candidate_nodes, docs).dropDuplicates(["doc"])
    shingles = hyperminhash.shingles("text", config.shingle_words)
    return checkpoint(
        texts.select("node", "size", "registers", shingles.alias("shingles"))
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs (`a`, `b`) that meet the threshold. `b` may be a hot key; join it last so Spark can detect skew."""

    def join_both_sides(df: DataFrame, *columns: str) -> DataFrame:
        for side in "ab":
            df = df.join(
                shingle_sets.select("node", *columns).toDF(
                    side, *(f"{name}_{side}" for name in columns)
                ),
                side,
            )
        return df

    sketch_columns = ("registers_a", "registers_b", "size_a", "size_b")
    is_candidate = hyperminhash.may_reach_threshold(
        config.threshold, config.max_miss, *sketch_columns
    )
    pairs = checkpoint(
        join_both_sides(pairs, "registers", "size")
        .filter(is_candidate)
        .select("a", "b", "size_a", "size_b")
    )
    overlap = size(array_intersect("shingles_a", "shingles_b"))
    overlaps = checkpoint(
        join_both_sides(pairs, "shingles").select(
            *pairs.columns, overlap.alias("overlap")
        )
    )
    is_match = meets_jaccard_threshold(
        col("overlap"), col("size_a"), col("size_b"), config.fraction
    )
    return overlaps.filter(is_match).select("a", "b")


def _label_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign a connected-component `label` to each `node`, omitting nodes that share no bucket."""
    members = _assign_bucket_leaders(nodes, config)
    shingle_sets = _build_shingle_sets(docs, nodes, members, config)
    leader_edges = _verify_pairs(
        members.select("node", "leader").toDF("a", "b").distinct(), shingle_sets, config
    )
    labels = checkpoint(
        merge_labels(
            shingle_sets.select("node", col("node").alias("label")),
            "label",
            leader_edges,
        )
    )

    bucket_status = (
        members.join(labels, "node")
        .groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("is_open"))
    )
    unresolved = (
        members.join(checkpoint(bucket_status.filter("is_open")), "bucket")
        .select("node")
        .distinct()
    )
    unresolved = checkpoint(
        shingle_sets.drop("registers").join(
            checkpoint(labels.join(unresolved, "node")), "node"
        )
    )
    if unresolved.isEmpty():
        return labels
    edges = _verify_pairs(
        find_cross_label_candidates(unresolved, config.fraction), shingle_sets, config
    )
    edges = edges.join(labels.toDF("a", "label_a"), "a").join(
        labels.toDF("b", "label_b"), "b"
    )
    return merge_labels(
        labels, "label", edges.select("label_a", "label_b").toDF("a", "b")
    )


def _group_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc` key, its shingle set `size`, and the key of the `first` document in its component."""
    sketch = hyperminhash.sketch("text", config.shingle_words).alias("sketch")
    sketches = checkpoint(docs.select(document_key(), sketch).select("doc", "sketch.*"))
    min_doc_key = F.min(struct(col("doc.doc_id").isNull(), "doc"))["doc"]
    nodes = sketches.filter(col("size") > 0).groupBy("digest", "size")
    nodes = checkpoint_with_row_ids(
        nodes.agg(min_doc_key.alias("doc"), first("registers").alias("registers")),
        "node",
    )
    labelled = nodes.join(_label_components(docs, nodes, config), "node", "left")
    labelled = checkpoint(
        labelled.select("digest", "doc", coalesce("label", "node").alias("label"))
    )
    canonical_keys = labelled.drop("doc").join(
        checkpoint(labelled.groupBy("label").agg(min_doc_key.alias("first"))), "label"
    )
    return sketches.join(canonical_keys, "digest", "left").select(
        "doc", "size", coalesce("first", "doc").alias("first")
    )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the lowest id in the connected component) and `kept` for each row.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words than a shingle
    forms one shingle, and long texts are not truncated. Null, empty and blank texts have no shingles and match
    nothing. Sets are compared by the 64-bit hashes of all their shingles.

    `kept` is true if the row's id equals its component id. Duplicate rows get the same result, and different
    texts with the same id are evaluated separately. Null ids sort last. Empty input returns no rows, and other
    columns are ignored.
    """
    doc_id = col("doc.doc_id")
    component_id = col("first.doc_id")
    return checkpoint_result(
        docs.sparkSession, lambda: _group_documents(docs, config)
    ).select(
        doc_id,
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by `find_near_duplicates`."""
    canonical_keys = checkpoint_result(
        docs.sparkSession,
        lambda: _group_documents(docs, config).select("first").toDF("doc").distinct(),
    )
    return (
        with_document_key(docs)
        .join(canonical_keys, "doc", "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )
