"""Detect each file's licence from its own notices or from the nearest licence file. Uses no Python UDFs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    get,
    greatest,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from seriesmill.functions.arrays import bind
from seriesmill.llm.frames import checkpoint, checkpoint_with_row_ids
from seriesmill.llm.license_templates import (
    PROPRIETARY_LICENSE,
    build_license_templates,
)
from seriesmill.operators.joins import materialize_lookup

# The SPDX value for a licence that is present but was not recognised.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser))?$"
)
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|distribut|warrant|gpl|\bcc(0\b|[ -]by)"
_SENTENCE_END_PATTERN = r"\n|(?<=[.!?]) +(?=\p{Lu})"
# Maximum number of consecutive lines or sentences without a licence keyword within one notice.
_MAX_GAP = 4
# Minimum length, in characters, for a passage to count as full licence terms rather than a reference to them.
_FULL_TERMS = 300


def _extract_candidate_passages(text: Column, is_license_file: Column) -> Column:
    """Extract a licence file's full text, plus all spans of keyword sentences and each such sentence on its own."""

    def build_passages(sentences: Column, keyword_positions: Column) -> Column:
        def find_span_boundaries(direction: int) -> Column:
            def is_boundary(pos: Column, i: Column) -> Column:
                return coalesce(
                    F.abs(get(keyword_positions, i + direction) - pos) > _MAX_GAP + 1,
                    lit(True),
                )

            return F.filter(keyword_positions, is_boundary)

        def concat_span(start: Column, end: Column) -> Column:
            return array_join(
                transform(sequence(start, end), lambda pos: sentences[pos]), " "
            )

        return concat(
            zip_with(find_span_boundaries(-1), find_span_boundaries(1), concat_span),
            transform(keyword_positions, lambda pos: sentences[pos]),
        )

    def find_notices(sentences: Column) -> Column:
        keyword_positions = array_compact(
            transform(
                sentences,
                lambda sentence, pos: when(
                    sentence.rlike(_LICENSE_KEYWORD_PATTERN), pos
                ),
            )
        )
        return bind(
            keyword_positions, lambda positions: build_passages(sentences, positions)
        )

    notices = when(
        text.rlike(_LICENSE_KEYWORD_PATTERN),
        bind(split(text, _SENTENCE_END_PATTERN), find_notices),
    ).otherwise(array())
    return array_distinct(
        array_compact(array_prepend(notices, when(is_license_file, text)))
    )


def _compute_term_frequencies(texts: DataFrame, key_col: str) -> DataFrame:
    """Compute the sublinear term frequency `tf` of each text's unigrams and bigrams, one row per text and term."""
    normalised = regexp_replace(
        replace(lower("text"), lit("licence"), lit("license")), r"\.0\b", ""
    )

    def append_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return concat(words, array_compact(bigrams))

    terms = bind(
        regexp_extract_all(normalised, lit(r"\p{L}+|\d+(\.\d+)?"), 0), append_bigrams
    )
    counts = (
        texts.select(key_col, explode(terms).alias("term"))
        .groupBy(key_col, "term")
        .count()
    )
    return counts.select(key_col, "term", (1 + log("count")).alias("tf"))


def _build_template_postings(templates: DataFrame) -> DataFrame:
    """Build an inverted index with each `term`'s `idf` across licences and its L2-normalised weight per template."""
    templates = templates.select("license", "text").dropna().distinct()
    keyed_templates = templates.select(
        struct("license", xxhash64("text").alias("wording")).alias("template"), "text"
    )
    terms = checkpoint(_compute_term_frequencies(keyed_templates, "template"))
    n_licenses = terms.select("template.license").distinct().count()
    idf = 1 + log((1 + n_licenses) / (1 + count_distinct("template.license")))
    tf_idf = col("tf") * col("idf")
    postings = terms.join(terms.groupBy("term").agg(idf.alias("idf")), "term")
    postings = postings.withColumn(
        "unit", tf_idf / sqrt(F.sum(tf_idf**2).over(Window.partitionBy("template")))
    )
    return postings.select("term", "idf", "template", "unit")


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Find each distinct passage's most similar template by joining on terms. Out-of-vocabulary terms get IDF 1."""
    postings = materialize_lookup(_build_template_postings(templates))
    idfs = materialize_lookup(postings.select("term", "idf").distinct())
    terms = _compute_term_frequencies(
        passages.select("digest", "text").distinct(), "digest"
    ).join(idfs, "term", "left")
    terms = terms.select(
        "digest", "term", (col("tf") * coalesce("idf", lit(1))).alias("weight")
    )
    terms = terms.withColumn(
        "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("digest")))
    )
    dot_product = F.sum(col("weight") * col("unit"))
    # Round so that floating-point summation order cannot affect tie-breaking.
    scored = terms.join(postings, "term").groupBy("digest", "template")
    scored = scored.agg(
        F.round(dot_product / F.max("norm"), 6).alias("similarity"),
        F.round(dot_product, 6).alias("overlap"),
    )
    candidates = scored.filter(col("similarity") >= min_similarity).groupBy("digest")
    best_matches = candidates.agg(
        F.max(struct("similarity", "overlap", "template.license")).alias("best")
    )
    return checkpoint(best_matches.select("digest", "best.*"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Resolve each `folder`'s licence from the nearest licence file in that folder or an ancestor."""
    declaration = struct(
        col("own.grants"),
        col("own.overlap"),
        coalesce("own.license", lit(UNKNOWN_LICENSE)).alias("license"),
        col("own.similarity"),
        col("path"),
    )
    declarations = (
        files.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(F.max(declaration).alias("says"))
    )
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folders = (
        files.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    candidates = folders.join(checkpoint(declarations), "ancestor").groupBy("folder")
    return checkpoint(
        candidates.agg(max_by("says", size("ancestor")).alias("inherited"))
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_similarity: float = 0.7
) -> DataFrame:
    """Return the `license`, its cosine `similarity` and its provenance for each row of `doc_id`, `path` and `text`.

    `origin` is 'own' for a notice in the file and 'inherited' for the nearest LICENSE or COPYING file in its
    folder or an ancestor, and `stated_in` is that file's path. If neither exists, all four columns are null.
    An unrecognised licence file propagates NOASSERTION, so that third-party code does not inherit the enclosing
    project's licence. `templates` has `license` and `text` columns, and defaults to `build_license_templates`.

    Within a file, the first passage with full licence terms takes precedence, since bundled licences follow a
    project's own. Otherwise, and among a folder's licence files, the match with the largest overlap wins, with
    ties going to the last licence in alphabetical order. "All rights reserved" applies only where no licence
    is granted.

    Paths are split on slashes, and empty and "." segments are skipped. A null path inherits nothing. A null or
    empty text can only inherit, and long texts are scanned in full. Duplicate rows and paths are preserved.
    Empty input returns no rows, and other columns are ignored.

    Texts are read once and never shuffled. Notices are deduplicated before scoring, and ancestors are joined
    per folder rather than per file.
    """
    parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = coalesce(
        try_element_at(parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )
    folder = F.slice(parts, 1, greatest(size(parts) - 1, lit(0)))
    annotated_files = files.select("doc_id", "path", "text").withColumns(
        {"folder": folder, "is_license_file": is_license_file}
    )
    scanned = annotated_files.withColumn(
        "passages", _extract_candidate_passages(col("text"), col("is_license_file"))
    )
    scanned = checkpoint_with_row_ids(scanned.drop("text"), "file")

    passages = scanned.select("file", posexplode("passages").alias("place", "text"))
    precedence = when(length("text") >= _FULL_TERMS, -col("place"))
    passages = passages.withColumns(
        {"digest": unhex(md5("text")), "precedence": precedence}
    )
    templates = (
        build_license_templates(files.sparkSession) if templates is None else templates
    )
    matches = passages.drop("text").join(
        _match_templates(passages, templates, min_similarity), "digest"
    )
    ranking_key = struct(
        (col("license") != PROPRIETARY_LICENSE).alias("grants"),
        "precedence",
        "overlap",
        "license",
        "similarity",
    )
    best_matches = matches.groupBy("file").agg(F.max(ranking_key).alias("own"))
    scanned = checkpoint(scanned.drop("passages").join(best_matches, "file", "left"))

    has_own_license = col("own").isNotNull() | col("is_license_file")
    own_license = coalesce("own.license", lit(UNKNOWN_LICENSE))
    return scanned.join(_resolve_inherited_licenses(scanned), "folder", "left").select(
        "doc_id",
        "path",
        when(has_own_license, own_license)
        .otherwise(col("inherited.license"))
        .alias("license"),
        when(has_own_license, col("own.similarity"))
        .otherwise(col("inherited.similarity"))
        .alias("similarity"),
        when(has_own_license, "own")
        .when(col("inherited").isNotNull(), "inherited")
        .alias("origin"),
        when(has_own_license, col("path"))
        .otherwise(col("inherited.path"))
        .alias("stated_in"),
    )
