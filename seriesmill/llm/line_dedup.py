"""Remove exact and near-duplicate lines across a corpus, based on character edit distance. Uses no Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    crc32,
    first,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from seriesmill.llm.edit_distance import bounded_edit_distance
from seriesmill.llm.frames import (
    document_key,
    bisect_largest,
    checkpoint,
    checkpoint_with_row_ids,
    checkpoint_result,
    join_texts,
)
from seriesmill.llm.parity_sketch import build_parity_sketches
from seriesmill.llm.segment_join import SegmentJoin
from seriesmill.operators.components import connected_components
from seriesmill.operators.rows import union_all


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into non-blank lines, each with its `digest` and its position in the corpus (`place`)."""
    texts = docs.select(document_key(), "text")
    lines = texts.select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    digest = struct(
        xxhash64("line").alias("hash"),
        crc32("line").alias("crc"),
        F.length("line").alias("length"),
    )
    non_blank_lines = lines.filter(col("line").rlike(r"\S"))
    return non_blank_lines.select(
        struct("doc", "line_no").alias("place"), digest.alias("digest"), "line"
    )


def _distinct_lines(
    docs: DataFrame, segment_join: SegmentJoin, min_length: int
) -> DataFrame:
    """Return one row per distinct line, without its text. Duplicates are combined map-side before the shuffle."""
    length = col("digest.length")
    buckets = when(length >= min_length, segment_join.buckets(col("line"), length))
    lines = _explode_lines(docs).select("digest.*", "place", buckets.alias("buckets"))
    distinct_lines = lines.groupBy("hash", "crc", "length").agg(
        F.min("place").alias("first"),
        count("*").alias("n_copies"),
        first("buckets").alias("buckets"),
    )
    return checkpoint_with_row_ids(distinct_lines, "id")


def _fetch_line_texts(
    docs: DataFrame, distinct_lines: DataFrame, line_ids: DataFrame
) -> DataFrame:
    """Fetch the text of each line in `line_ids` from the document in which it first occurs."""
    requested = distinct_lines.join(line_ids.distinct(), "id", "left_semi").groupBy(
        "first.doc"
    )
    requested = checkpoint(
        requested.agg(collect_list(struct("id", "first.line_no")).alias("wanted"))
    )
    source_docs = join_texts(requested, docs)
    lines = source_docs.select("wanted", split("text", "\n").alias("lines")).select(
        "lines", inline("wanted")
    )
    return checkpoint(
        lines.select("id", get("lines", "line_no").alias("text")).distinct()
    )


def _find_similar_line_pairs(
    docs: DataFrame, distinct_lines: DataFrame, segment_join: SegmentJoin
) -> DataFrame:
    """Find enough pairs (`a`, `b`) of distinct lines within the maximum edit distance to connect every cluster."""
    entries = segment_join.in_company(segment_join.entries(distinct_lines))
    texts = _fetch_line_texts(docs, distinct_lines, entries.select("id"))
    pairs, large_buckets = segment_join.pair_small_buckets(
        checkpoint(entries.join(build_parity_sketches(texts), "id"))
    )
    if large_buckets is not None:
        pairs = union_all(
            [pairs, *segment_join.pair_crowded_buckets(large_buckets.join(texts, "id"))]
        )
    pair_texts = (
        pairs.distinct()
        .join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
    )
    distance = bounded_edit_distance(
        col("text_a"), col("text_b"), segment_join.max_edits
    )
    return pair_texts.filter(distance <= segment_join.max_edits).select("a", "b")


def _find_lines_to_remove(
    docs: DataFrame, segment_join: SegmentJoin, min_length: int
) -> DataFrame:
    """Return each affected `doc` with a sorted `removed` array of its lines that are not first in their cluster."""
    distinct_lines = _distinct_lines(docs, segment_join, min_length)
    components = connected_components(
        _find_similar_line_pairs(docs, distinct_lines, segment_join)
    )
    roots = components.select(col("component").alias("node"), "component").distinct()
    line_components = components.union(roots).withColumnRenamed("node", "id")
    members = distinct_lines.join(line_components, "id", "left").filter(
        (col("n_copies") > 1) | col("component").isNotNull()
    )
    digest = struct("hash", "crc", "length").alias("digest")
    members = checkpoint(
        members.select(digest, "first", coalesce("component", "id").alias("class"))
    )
    canonical_lines = checkpoint(
        members.groupBy("class").agg(F.min("first").alias("kept"))
    )
    canonical_by_digest = checkpoint(
        members.join(canonical_lines, "class").select("digest", "kept")
    )
    duplicates = (
        _explode_lines(docs)
        .drop("line")
        .join(canonical_by_digest, "digest")
        .filter(col("place") != col("kept"))
    )
    removal = struct(
        "place.line_no",
        col("kept.doc.doc_id").alias("kept_doc_id"),
        col("kept.line_no").alias("kept_line_no"),
    )
    return duplicates.groupBy("place.doc").agg(
        sort_array(collect_set(removal)).alias("removed")
    )


def _remove_lines(lines: Column, removed: Column) -> Column:
    def should_keep(_: Column, line_no: Column) -> Column:
        n_removed_before = bisect_largest(
            size(removed), lambda n: get(removed, n - 1)["line_no"] < line_no
        )
        return ~get(removed, n_removed_before)["line_no"].eqNullSafe(line_no)

    return F.filter(lines, should_keep)


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, crowd: int = 32
) -> DataFrame:
    """Cluster lines transitively by edit distance of at most `max_edits`, and keep each cluster's first line.

    Returns each row's `doc_id`, remaining `text`, `n_lines`, `n_removed` and `removed`. The `removed` array
    lists each removed zero-based `line_no` with the `kept_doc_id` and `kept_line_no` of its cluster's canonical
    line. Texts are split on line feeds. Lines shorter than `min_length` characters match only exact duplicates,
    since a few edits turn any short line into any other. Blank lines are always kept.

    Lines are ordered by `doc_id`, nulls first, and then by line number. Different texts with the same id are
    ordered by hash. Duplicate rows count as one document and get the same result. A null text stays null and
    has no lines, and a text whose lines are all removed becomes empty. Texts and lines may be of any length.
    Empty input returns no rows, and other columns are ignored.

    Exact duplicates are merged first, and the join uses only hashes. See the `segment_join` module for `crowd`,
    the bucket size threshold.
    """
    if min_length <= 2 * max_edits:
        raise ValueError("min_length must be more than twice max_edits.")
    removals = checkpoint_result(
        docs.sparkSession,
        lambda: _find_lines_to_remove(docs, SegmentJoin(max_edits, crowd), min_length),
    )
    lines = split("text", "\n")
    removed = col("removed")
    deduplicated_text = when(removed.isNull(), col("text")).otherwise(
        array_join(_remove_lines(lines, removed), "\n")
    )
    return (
        docs.select(document_key(), "text")
        .join(removals, "doc", "left")
        .select(
            "doc.doc_id",
            deduplicated_text.alias("text"),
            coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
            coalesce(array_size(removed), lit(0)).cast("long").alias("n_removed"),
            coalesce(removed, array()).alias("removed"),
        )
    )
