"""Detect benchmark items in a corpus, even with changed numbers, names and units. Uses no Python UDFs.

Documents and items are converted to templates, and their token windows are joined by hash. Aligned windows
form a passage. A passage is a leak if it covers enough of the item and fills the item's slots consistently:
equal values in the item map to equal values in the passage, and distinct values map to distinct values.
A shorter passage is also a leak if it contains an excerpt, i.e. a contiguous verbatim run of the item's words.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exists,
    explode,
    flatten,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from seriesmill.functions.arrays import bind
from seriesmill.llm.frames import (
    document_key,
    with_document_key,
    checkpoint,
    checkpoint_with_row_ids,
    checkpoint_result,
)
from seriesmill.llm.templates import SLOTS, template, with_words
from seriesmill.operators.rows import with_columns_no_pushdown

# Broadcast up to this many window hashes (a few hundred megabytes). Larger sets use a shuffle join.
MAX_BROADCAST_WINDOWS = 10_000_000
# A window shared by more than this many items is boilerplate. Boilerplate alone never counts as an excerpt.
STOCK_PHRASE_ITEMS = 8
# Maximum offset drift, in inserted or deleted tokens, between windows of the same passage.
_DRIFT = 8


@dataclass(frozen=True)
class ContaminationRule:
    """Leak thresholds: a passage must cover `min_coverage` of an item's tokens, or `enough_tokens` of a long item.

    Items are matched in windows of `window` tokens, or in full if shorter. A window needs `min_words`
    non-slot tokens, since a sequence of numbers would match any table. Windows with fewer only match
    verbatim, and windows with no letters never match.

    A verbatim run of `excerpt_tokens` tokens is sufficient for any item, unless it is entirely boilerplate.
    """

    window: int = 8
    min_words: int = 3
    min_coverage: float = 0.5
    enough_tokens: int = 20
    min_consistency: float = 0.8
    excerpt_tokens: int = 13

    def is_enough(self, n_covered: Column, n_tokens: Column) -> Column:
        return n_covered >= least(self.min_coverage * n_tokens, lit(self.enough_tokens))


def _build_token_windows(texts: DataFrame) -> DataFrame:
    """Explode `template` and `words` into sliding windows of `width` tokens, each with a `position` and `hash`."""
    n_windows = size("template") - col("width") + 1
    starts = texts.withColumn(
        "position", explode(when(n_windows > 0, sequence(lit(1), n_windows)))
    )
    windows = starts.withColumns(
        {name: F.slice(name, "position", "width") for name in ("template", "words")}
    )
    return windows.withColumn("hash", xxhash64("template"))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Build windows for three variants of each item: its template, a template with names unmasked, and its words.

    The second matches all-lowercase or all-uppercase copies. The third matches Title Case copies, which
    are parsed as sequences of names, and items that are almost entirely numeric.
    """
    items = with_words(
        checkpoint_with_row_ids(benchmark.select("item_id", "text").distinct(), "item")
    )
    variants = array(
        template(col("tokens"), col("words")),
        template(col("words"), col("words")),
        "words",
    )
    size_cols = {
        "n_tokens": size("words"),
        "width": least(size("words"), lit(rule.window)),
    }
    windows = _build_token_windows(
        items.withColumn("template", explode(variants))
        .drop("tokens")
        .withColumns(size_cols)
    )
    windows = checkpoint(windows.distinct()).filter(
        exists("words", lambda word: word.rlike(r"\p{L}"))
    )
    return windows.filter(
        size(F.filter("template", lambda token: ~token.isin(*SLOTS))) >= rule.min_words
    )


def _flag_boilerplate(item_windows: DataFrame) -> DataFrame:
    """Add an `is_stock` flag marking windows shared by more than `STOCK_PHRASE_ITEMS` items."""
    item_counts = item_windows.groupBy("hash").agg(
        count_distinct("item").alias("n_items")
    )
    boilerplate = checkpoint(item_counts.filter(col("n_items") > STOCK_PHRASE_ITEMS))
    return (
        item_windows.join(boilerplate, "hash", "left")
        .withColumn("is_stock", isnotnull("n_items"))
        .drop("n_items")
    )


def _find_matching_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the corpus windows that occur in the benchmark, filtering map-side when the hashes are broadcast."""
    hashes = checkpoint(item_windows.select("hash", "width").distinct())
    n_hashes, widths = hashes.agg(count("*"), collect_set("width")).first()
    hash_lookup = (
        broadcast(hashes.select("hash"))
        if n_hashes <= MAX_BROADCAST_WINDOWS
        else hashes.select("hash")
    )
    texts = with_words(docs.select(document_key(), "text"))
    texts = with_columns_no_pushdown(
        texts, template=template(col("tokens"), col("words"))
    ).drop("tokens")
    windows = _build_token_windows(
        texts.withColumn("width", explode(lit(widths).cast("array<int>")))
    )
    join_key = explode(array("hash", nullif(xxhash64("words"), "hash"))).alias("hash")
    doc_windows = windows.select(
        "doc",
        join_key,
        col("position").alias("doc_position"),
        col("words").alias("doc_words"),
    )
    return checkpoint(doc_windows.join(hash_lookup, "hash", "left_semi"))


def _collect_covered_positions(position: Column) -> Column:
    """Aggregate window start positions into the sorted, distinct item token positions they cover."""
    spans = transform(
        collect_set(position), lambda start: sequence(start, start + col("width") - 1)
    )
    return sort_array(array_distinct(flatten(spans)))


def _find_candidate_pairs(
    doc_windows: DataFrame, item_windows: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the candidate (`doc`, `item`) pairs for alignment.

    Joining on boilerplate would cause a many-to-many fan-out, so it is only used as a join key for items
    that boilerplate alone could flag as leaked. Every other leak includes a rarer window.
    """
    boilerplate = item_windows.filter("is_stock").groupBy("item", "n_tokens", "width")
    boilerplate = boilerplate.agg(
        _collect_covered_positions(col("position")).alias("covered"),
        collect_set("hash").alias("hashes"),
    )
    boilerplate = boilerplate.filter(rule.is_enough(size("covered"), col("n_tokens")))
    rare_hashes = (
        item_windows.filter(~col("is_stock")).select("item", "hash").distinct()
    )
    blocking_keys = checkpoint(
        rare_hashes.union(boilerplate.select("item", explode("hashes")))
    )
    return doc_windows.join(blocking_keys, "hash").select("doc", "item").distinct()


def _has_excerpt(
    verbatim_positions: Column, rare_starts: Column, rule: ContaminationRule
) -> Column:
    """Check the sorted `verbatim_positions` for an excerpt-length run that contains a non-boilerplate window."""
    end_offset = rule.excerpt_tokens - 1
    slack = max(rule.excerpt_tokens - rule.window, 0)
    run_starts = F.filter(
        verbatim_positions,
        lambda pos, i: get(verbatim_positions, i + end_offset) == pos + end_offset,
    )
    return exists(
        run_starts,
        lambda pos: exists(rare_starts, lambda start: start.between(pos, pos + slack)),
    )


def _compute_alignments(matches: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Aggregate an item's `covered` positions and their `slots` for each exact `offset` in a document."""
    positions = sequence("position", col("position") + col("width") - 1)
    with_offsets = matches.withColumns(
        {"offset": col("doc_position") - col("position"), "place": positions}
    )
    tokens = arrays_zip("place", "template", "words", "doc_words")
    with_offsets = with_offsets.withColumn(
        "slots", F.filter(tokens, lambda token: token["template"].isin(*SLOTS))
    )
    verbatim_start = when(col("words") == col("doc_words"), col("position"))
    alignments = with_offsets.groupBy(
        "doc", "item", "item_id", "n_tokens", "width", "offset"
    ).agg(
        _collect_covered_positions(col("position")).alias("covered"),
        array_distinct(flatten(collect_set("slots"))).alias("slots"),
        _collect_covered_positions(verbatim_start).alias("quoted"),
        collect_set(when(~col("is_stock"), verbatim_start)).alias("rare_starts"),
    )
    return alignments.withColumn(
        "has_excerpt", _has_excerpt(col("quoted"), col("rare_starts"), rule)
    )


def _build_passage(alignment: Column, positions: Column) -> Column:
    """Build a passage struct from an alignment, restricted to the given item positions."""
    slots = F.filter(
        alignment["slots"], lambda slot: array_contains(positions, slot["place"])
    )
    return struct(
        positions.alias("places"),
        transform(positions, lambda pos: pos + alignment["offset"]).alias("doc_places"),
        array_distinct(transform(slots, lambda slot: slot.dropFields("place"))).alias(
            "fillings"
        ),
    )


def _extend_passage(passage: Column, alignment: Column) -> Column:
    """Extend the passage with the alignment's tokens that are still unmatched in both the item and the document."""

    def merge(extension: Column) -> Column:
        names = ("places", "doc_places", "fillings")
        return struct(
            *(array_union(passage[name], extension[name]).alias(name) for name in names)
        )

    matched = concat(
        passage["places"],
        transform(passage["doc_places"], lambda pos: pos - alignment["offset"]),
    )
    return bind(
        array_except(alignment["covered"], matched),
        lambda unmatched: bind(_build_passage(alignment, unmatched), merge),
    )


def _merge_alignments(alignments: DataFrame) -> DataFrame:
    """Emit each alignment as a passage, both as is and with gaps filled from nearby alignments, longest first.

    Offsets are bucketed on two staggered grids so that a passage falls within a single bucket in at least one.
    """
    scaled_offset = col("offset") / least(col("n_tokens"), lit(2 * _DRIFT))
    buckets = alignments.select(
        "*",
        posexplode(array(floor(scaled_offset), floor(scaled_offset + 0.5))).alias(
            "grid", "cell"
        ),
    )
    alignment = struct(
        size("covered").alias("length"), "offset", "covered", "slots", "has_excerpt"
    )
    buckets = buckets.groupBy("doc", "item", "item_id", "n_tokens", "grid", "cell")
    buckets = buckets.agg(
        sort_array(collect_list(alignment), asc=False).alias("nearby")
    )

    def build_variants(base_passage: Column) -> Column:
        return array_distinct(
            array(base_passage, aggregate("nearby", base_passage, _extend_passage))
        )

    variants = bind(
        _build_passage(col("anchor"), col("anchor.covered")), build_variants
    )
    passages = buckets.withColumn("anchor", explode("nearby")).select(
        "*", inline(variants)
    )
    return passages.withColumns(
        {"n_covered": size("places"), "first_token": array_min("doc_places") - 1}
    )


def _slot_consistency(slot_values: Column) -> Column:
    """Score the mapping between item and passage slot values: 1 if one-to-one, lower with more conflicts."""

    def count_distinct_values(field: str) -> Column:
        return size(
            array_distinct(
                transform(
                    slot_values, lambda slot: concat(slot["template"], slot[field])
                )
            )
        )

    return coalesce(
        try_divide(
            least(count_distinct_values("words"), count_distinct_values("doc_words")),
            size(slot_values),
        ),
        lit(1.0),
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    item_windows = _flag_boilerplate(_build_benchmark_windows(benchmark, rule))
    doc_windows = _find_matching_windows(docs, item_windows)
    matches = (
        _find_candidate_pairs(doc_windows, item_windows, rule)
        .join(item_windows, "item")
        .join(doc_windows, ["doc", "hash"])
    )
    passages = _merge_alignments(_compute_alignments(matches, rule)).withColumn(
        "consistency", _slot_consistency(col("fillings"))
    )
    meets_coverage = rule.is_enough(col("n_covered"), col("n_tokens"))
    leak = struct(
        "item_id",
        (col("n_covered") / col("n_tokens")).alias("coverage"),
        "consistency",
        forall("fillings", lambda slot: slot["words"] == slot["doc_words"]).alias(
            "verbatim"
        ),
        "first_token",
    )
    leaks = passages.filter(
        (meets_coverage & (col("consistency") >= rule.min_consistency))
        | col("anchor.has_excerpt")
    )
    best_leaks = leaks.groupBy("doc", "item_id").agg(F.max(leak).alias("leak"))
    return best_leaks.groupBy("doc").agg(
        sort_array(collect_list("leak")).alias("leaks")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Check each row against the benchmark (`item_id`, `text`) and return `doc_id`, `contaminated` and `leaks`.

    Each leak describes an item's best-matching passage: `item_id`, `coverage`, slot `consistency`, whether the
    slots match `verbatim`, and the passage's zero-based `first_token`. Ties resolve to the last passage.
    Punctuation and whitespace are always ignored, and verbatim copies match case-insensitively.

    Null and empty texts on either side never match, and texts are never truncated. Duplicate rows get the
    same result, and duplicate items count once. Null IDs are preserved. An empty corpus returns no rows,
    and an empty benchmark produces no leaks. Other columns are ignored.
    """
    leaks = checkpoint_result(
        docs.sparkSession, lambda: _find_leaks(docs, benchmark, rule)
    )
    joined = docs.select(document_key()).join(leaks, "doc", "left")
    contaminated = isnotnull("leaks").alias("contaminated")
    return joined.select(
        "doc.doc_id", contaminated, coalesce("leaks", array()).alias("leaks")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, preserving all columns."""
    contaminated_keys = checkpoint_result(
        docs.sparkSession, lambda: _find_leaks(docs, benchmark, rule).select("doc")
    )
    return (
        with_document_key(docs)
        .join(contaminated_keys, "doc", "left_anti")
        .select("row.*")
    )
