"""Detect credentials with regular expressions, prefiltered by a trigram index. No Python code runs on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from seriesmill.functions.arrays import bind
from seriesmill.llm.frames import document_key, powers_of_two, checkpoint
from seriesmill.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)


@dataclass(frozen=True)
class SecretRule:
    """Detect secrets of at least `min_length` in capture `group` of each leftmost, non-overlapping `pattern` match.

    Matches must be non-empty and end with the group; use a lookahead for trailing context. The reported
    span covers the secret, or the whole match if `spans_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


# Assignments to credential-like names, cloud access keys, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        spans_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials with publicly documented formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(-----END [A-Z ]{1,32}-----)?",
    ),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)(?=@)", 1),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by recursive doubling. Appending one element at a time would be quadratic in the match count."""

    def add_shifted(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(powers_of_two(size(numbers)), numbers, add_shifted)


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return the spans matched by a rule. End offsets are the cumulative lengths of the matches and preceding gaps."""
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), group) for group in (0, rule.group)
    )
    offset_deltas = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        return when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.spans_match else secret),
        )

    def build_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": lit(rank),
            "end": end,
            "kind": lit(rule.kind),
        }
        return when(
            length.isNotNull(),
            struct(*(value.alias(name) for name, value in fields.items())),
        )

    lengths = zip_with(matches, secrets, get_span_length)
    return array_compact(
        zip_with(lengths, bind(offset_deltas, _prefix_sums), build_span)
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: the `kind`, `start` and `end` of every secret.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start, then by rule order, and
    spans from different rules may overlap. Null and empty texts have no spans, and long texts are scanned in full.
    Duplicate rows and rows with null ids are preserved. Empty input returns no rows; other columns are ignored.

    A rule runs only on documents whose postings satisfy its trigram query, or on all documents if it has no
    required trigrams. Pass a stored `build_index(docs)` as `index` to try new rules on the same corpus.
    Otherwise, the postings needed by these rules are built first.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "There must be at least one rule, and each needs a kind of its own."
        )
    queries = {
        rule.kind: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    if index is None:
        index = checkpoint(
            build_index(
                docs, set().union(*(query.trigrams for query in queries.values()))
            )
        )
    texts = docs.select(document_key(), "text").join(
        checkpoint(search_index(index, queries)), "doc", "left"
    )

    def apply_rule(rank: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains("meets", rule.kind) if rule.kind in queries else lit(True)
        )
        has_match = when(is_candidate, col("text").rlike(rule.pattern))
        return when(has_match, _find_match_spans(col("text"), rule, rank)).otherwise(
            array()
        )

    sorted_spans = sort_array(
        concat(*(apply_rule(rank, rule) for rank, rule in enumerate(rules)))
    )
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return texts.select("doc.doc_id", spans.alias("spans"))
