"""Build an inverted trigram index and translate regular expressions into Boolean queries over it (Cox, 2012).

Trigrams are lowercased, so one index supports patterns in any case. A query is only a necessary
condition for a match: unsupported parts of a pattern are assumed to match anything.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    sequence,
    size,
    substring,
    when,
)

from seriesmill.llm.frames import document_key

# Maximum number of literal strings a subpattern may be expanded into.
_MAX_EXPANSIONS = 12
_REPEAT_OPCODES = ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT")
_ASSERTION_OPCODES = ("AT", "ASSERT", "ASSERT_NOT")
# Java regex syntax that Python accepts but parses differently: nested classes, vertical whitespace and octal escapes.
_JAVA_ONLY_PATTERN = r"\[(\\.|[^\]\\])*(\[|&&)|\\[v0]"


@dataclass(frozen=True)
class Query:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({part} if isinstance(part, str) else part.trigrams for part in self.parts)
        )

    def holds(self, trigrams: Column) -> Column:
        conditions = [
            array_contains(trigrams, p) if isinstance(p, str) else p.holds(trigrams)
            for p in self.parts
        ]
        return reduce(and_ if self.needs_all else or_, conditions, lit(self.needs_all))


MATCH_ALL = Query(True, ())


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, tuple(part for part in parts if part != MATCH_ALL))


def _any_of(parts: Iterable[Query]) -> Query:
    parts = tuple(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _any_of_strings(strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(strings)
    )


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > _MAX_EXPANSIONS:
        return None
    return {head + tail for head in heads for tail in tails}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    return (
        None
        if None in alternatives
        else _concat_expansions({""}, set().union(*alternatives))
    )


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, map(_expand_node, nodes), {""})


def _expand_node(node: tuple) -> set[str] | None:
    """Return the lowercase ASCII strings a regex node can match, or None if it is unsupported or has too many."""
    opcode, value = node[0].name, node[1]
    if opcode == "LITERAL":
        return {chr(value).lower()} if value < 128 else None
    if opcode == "RANGE":
        return (
            {chr(code).lower() for code in range(value[0], value[1] + 1)}
            if value[1] < 128
            else None
        )
    if opcode == "IN":
        return _union_expansions([_expand_node(member) for member in value])
    if opcode == "BRANCH":
        return _union_expansions([_expand_sequence(branch) for branch in value[1]])
    if opcode == "SUBPATTERN":
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= 3:
        return _union_expansions(
            [
                _expand_sequence(list(value[2]) * count)
                for count in range(value[0], value[1] + 1)
            ]
        )
    return {""} if opcode in _ASSERTION_OPCODES else None


def _extract_conditions(nodes: Iterable[tuple]) -> Iterator[Query]:
    """Yield the necessary conditions for matching a node sequence, from its expandable runs and the nodes between them."""
    current_strings = {""}
    for node in nodes:
        expansions = _expand_node(node)
        if concatenated := _concat_expansions(current_strings, expansions):
            current_strings = concatenated
            continue
        yield _any_of_strings(current_strings)
        current_strings = expansions or {""}
        opcode, value = node[0].name, node[1]
        if expansions is None and opcode == "BRANCH":
            yield _any_of(_all_of(_extract_conditions(branch)) for branch in value[1])
        elif expansions is None and (
            opcode == "SUBPATTERN" or (opcode in _REPEAT_OPCODES and value[0] > 0)
        ):
            yield from _extract_conditions(value[-1])
    yield _any_of_strings(current_strings)


def build_trigram_query(pattern: str) -> Query:
    """Build a query for the trigrams a match requires. Return `MATCH_ALL` if there are none or the syntax is Java-only."""
    if re.search(_JAVA_ONLY_PATTERN, pattern):
        return MATCH_ALL
    try:
        return _all_of(_extract_conditions(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build postings (`trigram`, `doc`) for the given trigrams, or by default all ASCII trigrams for a persistent index.

    Postings are sorted by trigram within each partition to enable data skipping on a stored index.
    """
    texts = docs.select(document_key(), lower("text").cast("binary").alias("bytes"))
    starts = when(length("bytes") >= 3, sequence(lit(1), length("bytes") - 2))
    positions = texts.select("doc", "bytes", explode(starts).alias("start"))
    # Slicing binary data takes constant time, whereas slicing a string scans it from the start.
    postings = positions.select(
        substring("bytes", col("start"), lit(3)).cast("string").alias("trigram"), "doc"
    )
    trigram = col("trigram")
    trigram_filter = (
        trigram.rlike(r"\A\p{ASCII}{3}\z")
        if trigrams is None
        else trigram.isin(sorted(trigrams))
    )
    return postings.filter(trigram_filter).distinct().sortWithinPartitions("trigram")


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc` that matches at least one query, with the names of all matching queries in `meets`.

    Postings are grouped by document, so a trigram present in every document does not become a hot key.
    """
    trigrams = set().union(*(query.trigrams for query in queries.values()))
    postings = index.filter(col("trigram").isin(sorted(trigrams)))
    doc_trigrams = postings.groupBy("doc").agg(collect_set("trigram").alias("present"))
    matches = array(
        *(when(query.holds(col("present")), name) for name, query in queries.items())
    )
    return doc_trigrams.select(
        "doc", array_compact(matches.cast("array<string>")).alias("meets")
    ).filter(size("meets") > 0)
