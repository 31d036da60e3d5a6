import random

import pytest

from seriesmill.llm import decontamination, queries
from seriesmill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    documents,
    random_text,
    read_sample_rows,
)
from tests.support import collect_sorted_tuples

# The questions are synthetic test data.
QUESTION_TEMPLATE = """{} walks {} {} to school with {} every morning. Then {} turns back while {} walks on for {} {}.
How far did {} go?"""
QUESTION = QUESTION_TEMPLATE.format(
    "Alice", "3", "miles", "Bob", "Bob", "Alice", "1.5", "miles", "Alice"
)
ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_detects_question_with_consistently_substituted_values(
    spark, without_python, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", max_broadcast)
    variant = QUESTION_TEMPLATE.format(
        "Chloé", "twelve", "km", "Dev", "Dev", "Chloé", "2,000", "km", "Chloé"
    )
    passages = {
        "verbatim": QUESTION,
        "lower case": QUESTION.lower(),
        "title case": QUESTION.title(),
        "upper case with noise": QUESTION.upper().replace(" ", " ### \n"),
        "changed": variant,
        "changed twice": variant
        + QUESTION_TEMPLATE.format(
            "Eli", 5, "metres", "Flo", "Flo", "Eli", 6, "metres", "Eli"
        ),
        "with an inserted word": variant.replace("Then", "And then"),
        "crossed": QUESTION_TEMPLATE.format(
            "Eli", 5, "km", "Flo", "Gus", "Hal", 5, "hours", "Ivy"
        ),
        "a short overlap": "Alice walks 3 miles to school with Bob every morning",
        "clean": "Alice walks to school, and Bob goes 3 miles by bus.",
    }
    rng = random.Random(1)
    docs = make_corpus(
        spark,
        (
            f"{random_text(rng, n + 5)} {text} {random_text(rng, 20)}"
            for n, text in enumerate(passages.values())
        ),
    )
    result = collect_by_doc_id(
        without_python(
            find_contamination(docs, documents(spark, [(7, QUESTION)], ITEMS_SCHEMA))
        )
    )
    leaks = {
        name: [(leak.item_id, leak.verbatim) for leak in result[n].leaks]
        for n, name in enumerate(passages)
    }
    assert leaks == {
        **dict.fromkeys(
            ["verbatim", "lower case", "title case", "upper case with noise"],
            [(7, True)],
        ),
        **dict.fromkeys(
            ["changed", "changed twice", "with an inserted word"], [(7, False)]
        ),
        **dict.fromkeys(["crossed", "a short overlap", "clean"], []),
    }
    assert tuple(result[0].leaks[0]) == (7, 1.0, 1.0, True, 5)


def test_detects_item_with_repeating_template_at_any_offset(spark):
    # The question is synthetic test data.
    template = (
        "{} has {} apples. " * 3
        + "How many apples do the children have when they put them together?"
    )
    item = template.format("Alice", 3, "Bob", 5, "Carol", 7)
    variant = template.format("Dev", 2, "Eli", 9, "Flo", 4)
    passages = {
        item: [(1, 1.0, 1.0, True)],
        item.replace("How", "So how"): [(1, 1.0, 1.0, True)],
        variant: [(1, 1.0, 1.0, False)],
        variant.replace("Flo", "And Flo"): [(1, 1.0, 1.0, False)],
        template.format("Dev", 2, "Dev", 2, "Dev", 2).replace("together", "away"): [],
    }
    cases = [(offset, text) for offset in range(16) for text in passages]
    docs = make_corpus(spark, ("word " * offset + text for offset, text in cases))
    result = collect_by_doc_id(
        find_contamination(docs, documents(spark, [(1, item)], ITEMS_SCHEMA))
    )
    for n, (offset, text) in enumerate(cases):
        assert [tuple(leak) for leak in result[n].leaks] == [
            (*leak, offset) for leak in passages[text]
        ]


def test_numeric_item_matches_verbatim_but_not_other_number_sequences(spark):
    items = [
        (1, "Compute 12 + 7 * 3 - 40 / 8 + 19 - 6 * 2"),
        (2, "Continue: 1, 2, 3, 4, 5, 6, 7, 8, 9"),
    ]
    texts = [
        "Now compute 12+7*3-40/8+19-6*2.",
        "compute 5 1 9 44 8 2 7 3",
        "Pages 1 2 3 4 5 6 7 8 9 10",
    ]
    result = find_contamination(
        make_corpus(spark, texts), documents(spark, items, ITEMS_SCHEMA)
    )
    assert collect_sorted_tuples(result, "doc_id", "contaminated") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_boilerplate_counts_toward_coverage_but_is_not_a_leak_alone(spark):
    rng = random.Random(2)
    boilerplate = "which of the following statements is true about the"
    items = [(n, f"{boilerplate} {random_text(rng, 15)}") for n in range(30)] + [
        (30, f"{boilerplate} sun")
    ]
    result = collect_by_doc_id(
        find_contamination(
            make_corpus(spark, [f"{boilerplate} moon", items[4][1]]),
            documents(spark, items, ITEMS_SCHEMA),
        )
    )
    assert [leak.item_id for leak in result[0].leaks] == [30]
    assert [(leak.item_id, leak.coverage) for leak in result[1].leaks] == [
        (4, 1.0),
        (30, 0.9),
    ]


def test_detects_contiguous_verbatim_excerpt_of_long_item_unless_boilerplate(spark):
    rng = random.Random(4)
    boilerplate = random_text(rng, 15)
    words = random_text(rng, 50).split()
    words[16] = "7"
    items = [(0, " ".join(words))] + [
        (n, f"{boilerplate} {random_text(rng, 35)}") for n in range(1, 12)
    ]
    cases = [
        (words[10:23], [(0, 13 / 50, 1.0, True, 1)]),
        (words[31:], [(0, 19 / 50, 1.0, True, 1)]),
        (items[3][1].split()[6:19], [(3, 13 / 50, 1.0, True, 1)]),
        (words[10:22], []),
        ([*words[10:16], "8", *words[17:23]], []),
        ([*words[20:28], "other", *words[29:37]], []),
        (boilerplate.split(), []),
    ]
    docs = make_corpus(
        spark, (" ".join(["before", *passage, "after"]) for passage, _ in cases)
    )
    result = collect_by_doc_id(
        find_contamination(docs, documents(spark, items, ITEMS_SCHEMA))
    )
    for n, (_, expected_leaks) in enumerate(cases):
        assert [tuple(leak) for leak in result[n].leaks] == expected_leaks


def test_handles_edge_case_rows(spark):
    long_text = f"{random_text(random.Random(3), 100_000)} {'1.' * 50_000} {QUESTION}"
    rows = [
        (None, QUESTION),
        (1, None),
        (2, ""),
        (3, QUESTION),
        (3, QUESTION),
        (3, "clean"),
        (4, long_text),
    ]
    rows += [
        (5, "so, name the largest ocean!"),
        (6, "1 2 3 4 5 6 7 8 9"),
        (7, "他说北京是中国的首都吗"),
    ]
    docs = documents(spark, rows)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, ""),
        (None, "name the largest ocean"),
    ]
    benchmark = documents(
        spark,
        [*items, (4, "9 8 7 6 5 4 3 2 1"), (5, "北京是中国的首都吗？")],
        ITEMS_SCHEMA,
    )
    expected = [
        (None, True),
        (1, False),
        (2, False),
        (3, False),
        (3, True),
        (3, True),
        (4, True),
        (5, True),
    ]
    assert collect_sorted_tuples(
        find_contamination(docs, benchmark), "doc_id", "contaminated"
    ) == [*expected, (6, False), (7, True)]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "row") == [
        (1, "row"),
        (2, "row"),
        (3, "row"),
        (6, "row"),
    ]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            make_corpus(spark, []), documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert collect_sorted_tuples(
        find_contamination(
            make_corpus(spark, [QUESTION]), documents(spark, [], ITEMS_SCHEMA)
        )
    ) == [(0, False, [])]


def test_query_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text: str) -> str:
        return "".join(filter(str.isalpha, text.casefold()))

    items = [
        normalize(row["text"]) for row in read_sample_rows(sample_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_sample_rows(sample_dir)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_dir)
        .filter("contaminated")
        .collect()
    }
    assert (
        flagged_ids
        >= {
            doc_id
            for doc_id, text in texts.items()
            if any(item in text for item in items)
        }
        > set()
    )
    char_ngrams = {
        item[start : start + 30] for item in items for start in range(len(item) - 29)
    }
    assert all(
        any(ngram in texts[doc_id] for ngram in char_ngrams) for doc_id in flagged_ids
    )
