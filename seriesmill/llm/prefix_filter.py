"""Candidate generation for an exact Jaccard join using prefix and positional filters (Xiao, Wang, Lin and Yu, 2008).

Each set is sorted by ascending element frequency. The overlap of two sets is bounded by the suffixes starting at
their first common element, so that element must be in both prefixes. Frequent elements sort last, where they
generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from seriesmill.llm.frames import checkpoint

# Salt the join so the sets containing an element are spread across tasks in tiles of about this size.
_TILE_SETS = 500


def meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    """Check whether `overlap` gives a Jaccard similarity of at least `threshold`, using integer arithmetic."""
    return (
        overlap.cast("long") * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _extract_prefixes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shared prefix elements, with the length of the suffix starting at each as `remain`."""
    elements = shingle_sets.select(
        "node", "label", "size", explode("shingles").alias("element")
    )
    shared_elements = checkpoint(
        elements.groupBy("element").count().filter(col("count") > 1)
    )
    suffix_length = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), desc("element"))
    )
    ranked = (
        elements.join(shared_elements, "element")
        .withColumn("remain", suffix_length)
        .drop("count")
    )
    return checkpoint(
        ranked.filter(
            meets_jaccard_threshold(
                col("remain"), col("size"), col("remain"), threshold
            )
        )
    )


def find_cross_label_candidates(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all candidate pairs (`a`, `b`) with different labels from rows of `node`, `label`, `size` and `shingles`.

    Sets with an element's most frequent label are excluded from the probe side, which avoids self-joining
    a large cluster of known duplicates.
    """
    prefixes = _extract_prefixes(shingle_sets, threshold)
    label_stats = prefixes.groupBy("element", "label").agg(
        count("*").alias("n"), F.min("size").alias("size")
    )
    element_stats = label_stats.groupBy("element").agg(
        F.max(struct("n", "label"))["label"].alias("main_label"),
        F.min("size").alias("least_size"),
        ceil(F.sum("n") / _TILE_SETS).alias("n_tiles"),
        count("*").alias("n_labels"),
    )
    entries = prefixes.join(
        checkpoint(element_stats.filter(col("n_labels") > 1)), "element"
    )
    entries = entries.filter(
        meets_jaccard_threshold(
            col("remain"), col("size"), col("least_size"), threshold
        )
    )
    entry = struct(
        "node",
        "label",
        "size",
        "remain",
        (col("label") == col("main_label")).alias("is_main"),
    )
    all_salts = explode(sequence(lit(0), col("n_tiles") - 1)).alias("tile")
    probes = entries.filter(col("label") != col("main_label")).select(
        "element", all_salts, entry.alias("x")
    )
    salt = pmod(xxhash64("node"), col("n_tiles")).alias("tile")
    joined = probes.join(
        entries.select("element", salt, entry.alias("y")), ["element", "tile"]
    )
    is_canonical_order = col("y.is_main") | (col("x.label") < col("y.label"))
    passes_positional_filter = meets_jaccard_threshold(
        least("x.remain", "y.remain"), col("x.size"), col("y.size"), threshold
    )
    return (
        joined.filter(is_canonical_order & passes_positional_filter)
        .select(col("y.node").alias("a"), col("x.node").alias("b"))
        .distinct()
    )
