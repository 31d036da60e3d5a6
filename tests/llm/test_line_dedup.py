import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, left, levenshtein, lit, md5, when

from seriesmill.llm.edit_distance import bounded_edit_distance
from seriesmill.llm.line_dedup import deduplicate_lines
from seriesmill.llm.parity_sketch import (
    may_be_within_edit_distance,
    build_parity_sketches,
)
from seriesmill.llm.segment_join import SegmentJoin
from seriesmill.operators.rows import union_all
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    documents,
    reference_connected_components,
    random_text,
)
from tests.support import make_df, collect_sorted_tuples


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abc"
) -> str:
    for _ in range(n_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def brute_force_dedup(texts: list[str], max_edits: int, min_length: int) -> list[str]:
    distinct_lines = sorted({line for text in texts for line in text.split("\n")})
    with duckdb.connect() as connection:
        connection.register(
            "lines",
            pa.table(
                {"line": [line for line in distinct_lines if len(line) >= min_length]}
            ),
        )
        similar_pairs_sql = f"from lines a, lines b where a.line < b.line and levenshtein(a.line, b.line) <= {max_edits}"
        components = reference_connected_components(
            distinct_lines, connection.sql(similar_pairs_sql).fetchall()
        )
    seen, results = set(), []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            if not line.strip() or components[line] not in seen:
                retained_lines.append(line)
            seen.add(components[line])
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_bit_parallel_distance_matches_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    strings = [
        "".join(rng.choices("aé😀", k=rng.randint(0, 25 + max_edits)))
        for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 3 * max_edits + 2), "aé😀"))
        for text in strings
    ]
    df = make_df(
        spark,
        "a string, b string",
        [*pairs, ("", ""), ("", "a"), ("a", ""), (None, "a")],
    )
    exact_distance = levenshtein("a", "b")
    expected = when(exact_distance > max_edits, max_edits + 1).otherwise(exact_distance)
    assert (
        df.filter(
            ~bounded_edit_distance(df.a, df.b, max_edits).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize("max_edits, crowd", [(1, 2), (2, 3), (3, 1000)])
def test_dedup_matches_brute_force_across_bucket_size_thresholds(
    spark, without_python, max_edits, crowd
):
    rng = random.Random(crowd)
    originals = [
        "".join(rng.choices("abc", k=length)) for length in (7, 9, 14, 20, 20, 33)
    ] + ["ab" * 9]
    lines = [
        apply_random_edits(
            rng, rng.choice(originals), rng.randint(0, 3 * max_edits + 1)
        )
        for _ in range(500)
    ]
    lines += [f"order {rng.randrange(10**5)} was shipped" for _ in range(150)] + [
        "",
        " ",
    ] * 5
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    result = without_python(
        deduplicate_lines(
            make_corpus(spark, texts), max_edits, min_length=8, crowd=crowd
        )
    )
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate(brute_force_dedup(texts, max_edits, 8))
    )


def test_templated_lines_avoid_quadratic_candidate_pairs(spark):
    segment_join = SegmentJoin(max_edits=2, crowd=32)
    n_lines = 4000
    text = concat(
        lit("This page was generated for session "),
        left(md5(col("id").cast("string")), lit(12)),
    )
    lines = spark.range(n_lines).withColumn(
        "text", concat(text, lit(" by a server that keeps no records at all."))
    )
    entries = segment_join.entries(
        lines.withColumn("buckets", segment_join.buckets(col("text"), F.length("text")))
    )
    pairs, skewed_entries = segment_join.pair_small_buckets(entries)
    assert (
        union_all(
            [
                pairs,
                *segment_join.pair_crowded_buckets(skewed_entries.join(lines, "id")),
            ]
        ).count()
        < 2 * n_lines
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_parity_sketches_have_no_false_negatives(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abcdefgh é😀"
    strings = [
        "".join(rng.choices(alphabet, k=rng.randint(6, 40))) for _ in range(1500)
    ]
    variants = [apply_random_edits(rng, text, max_edits, alphabet) for text in strings]
    a, b = (
        build_parity_sketches(
            make_df(spark, "id long, text string", list(enumerate(side)))
        )
        for side in (strings, variants)
    )
    sketch_pairs = a.toDF("id", "a").join(b.toDF("id", "b"), "id")
    assert sketch_pairs.filter(
        may_be_within_edit_distance(col("a"), col("b"), max_edits)
    ).count() == len(strings)


def test_lines_differing_by_whole_words_produce_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(3)
    pair_counts = []
    pair_small_buckets = SegmentJoin.pair_small_buckets

    def record_pair_count(segment_join, entries):
        pairs, skewed_entries = pair_small_buckets(segment_join, entries)
        pair_counts.append(pairs.count())
        return pairs, skewed_entries

    monkeypatch.setattr(SegmentJoin, "pair_small_buckets", record_pair_count)
    names = ["".join(rng.choices(ascii_lowercase, k=8 + n % 10)) for n in range(300)]
    lines = [
        f"This page was generated by a server that keeps no records, for {name}"
        for name in names
    ]
    result = deduplicate_lines(make_corpus(spark, [*lines, f"{lines[0]}!"]))
    assert collect_sorted_tuples(result, "doc_id", "text") == list(
        enumerate([*lines, ""])
    )
    assert sum(pair_counts) < len(lines)


def test_handles_edge_case_rows(spark):
    line = "a line that is long enough to be near"
    long_line = random_text(random.Random(1), 50_000)
    rows = [
        (None, line),
        (1, None),
        (2, ""),
        (3, f"own\n\n{line}!\nYes."),
        (3, f"own\n\n{line}!\nYes."),
        (4, "Yes.\nYet.\n\nYet."),
        (5, long_line),
        (6, f"x{long_line}y"),
        (7, "again\n" * 20_000),
    ]
    result = deduplicate_lines(documents(spark, rows))
    assert collect_sorted_tuples(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, line, 1, 0),
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "own\n\nYes.", 4, 1),
        (3, "own\n\nYes.", 4, 1),
        (4, "Yet.\n", 4, 2),
        (5, long_line, 1, 0),
        (6, "", 1, 1),
        (7, "again\n", 20_001, 19_999),
    ]
    assert [tuple(removal) for removal in collect_by_doc_id(result)[4].removed] == [
        (0, 3, 3),
        (3, 4, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(make_corpus(spark, [])).collect() == []
