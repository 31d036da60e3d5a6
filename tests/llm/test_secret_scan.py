"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

import pytest

from seriesmill.llm import queries
from seriesmill.llm.secret_scan import RULES, SecretRule, scan_secrets
from seriesmill.llm.trigram_index import (
    MATCH_ALL,
    Query,
    build_index,
    search_index,
    build_trigram_query,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus,
    documents,
    read_sample_rows,
)
from tests.support import make_df, collect_sorted_tuples

# Unoptimized reference rules for generic secrets: (kind, pattern, capture group, minimum length).
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_report(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    return (
        *(sum(span[1] == rule_index for span in spans) for rule_index in range(3)),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
    )


def meets(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        meets(subquery, text) for subquery in query.parts
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)

    def generate_pattern(depth: int) -> str:
        atoms = [
            "a",
            "b",
            "C",
            "ab",
            "abC",
            "bab",
            "[ab]",
            "[^a]",
            ".",
            r"\w",
            "[a-b]",
            "(?=a)b",
        ]
        atoms += (
            [
                f"(?:{generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"({generate_pattern(depth - 1)})",
            ]
            * 3
            if depth
            else []
        )
        quantifiers = ["", "", "", "", "", "?", "{2}", "{1,4}", "{0,5}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 3))
        )

    texts = ["".join(rng.choices("abCc", k=rng.randint(0, 9))) for _ in range(300)]
    n_excluded = 0
    for pattern in (rng.choice(["", "(?i)"]) + generate_pattern(1) for _ in range(400)):
        query = build_trigram_query(pattern)
        excluded = [text for text in texts if not meets(query, text)]
        assert not any(re.search(pattern, text) for text in excluded), pattern
        n_excluded += len(excluded)
    assert n_excluded > 30_000


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{24,}", "ab.cd", "(secret)?x", "abc|d", r"key\p{L}", "[a[b]]cd"],
)
def test_pattern_without_required_trigrams_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_prebuilt_index_prunes_candidates_and_supports_new_rules(spark):
    docs = make_corpus(
        spark,
        ["nothing here", "é Token: abcdefg", "tok oke ken", "AKIA", "ticket-12345"],
    )
    index = build_index(docs)
    candidates = search_index(
        index, {rule.kind: build_trigram_query(rule.pattern) for rule in RULES[:2]}
    )
    assert collect_sorted_tuples(candidates.select("doc.doc_id", "meets")) == [
        (1, ["assign"]),
        (2, ["assign"]),
        (3, ["access"]),
    ]
    ticket_results = collect_by_doc_id(
        scan_secrets(docs, [SecretRule("ticket", r"ticket-(\d+)", 1)], index)
    )
    assert {
        doc_id: row.spans for doc_id, row in ticket_results.items() if row.spans
    } == {4: [("ticket", 7, 12)]}
    assert (
        scan_secrets(docs, [SecretRule("digits", r"\d+")])
        .filter("size(spans) > 0")
        .count()
        == 1
    )


def test_detects_known_credential_formats_with_exact_spans(spark, without_python):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "github": "ghp_" + "x" * 36,
        "slack": "xoxb-" + "x" * 12,
        "stripe": "sk_live_" + "x" * 20,
        "google": "AIza" + "x" * 35,
        "jwt": ".".join(["eyJ" + "x" * 9] * 3),
    }
    texts = [f"😀 {secret} end" for secret in secrets.values()] + [
        "db://user:made-up@host/x"
    ]
    actual = collect_by_doc_id(without_python(scan_secrets(make_corpus(spark, texts))))
    expected = [[(kind, 2, 2 + len(secret))] for kind, secret in secrets.items()] + [
        [("url_password", 10, 17)]
    ]
    assert [list(map(tuple, actual[n].spans)) for n in range(len(texts))] == expected


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark):
    texts = ['😀 Token = "abcdef"', "password: abcde", f"secret={'0a' * 12}"]
    actual = collect_by_doc_id(scan_secrets(make_corpus(spark, texts)))
    expected = [[("assign", 2, 17)], [], [("assign", 0, 31), ("hex", 7, 31)]]
    assert [list(map(tuple, actual[n].spans)) for n in range(len(texts))] == expected


def test_query_matches_reference_scan_on_sample_and_edge_case_rows(
    spark, sample_dir, tmp_path
):
    rng = random.Random(2)
    fragments = ["token", "TOKEN: ", "api_key=", "ApiKey", "passwd", "ſecret", "toKen"]
    fragments += ["AKIA", "A" * 15, "0a" * 6, *"=:\"' \nİ😀"]
    texts = [row["text"] for row in read_sample_rows(sample_dir)] + [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ]
    rows = list(
        enumerate(
            [*texts, None, "", "token: token: abcdefg", "é token=abcdef " * 30_000]
        )
    )
    rows += [(None, "secret=abcdef"), (5, "secret=abcdef"), (5, "secret=abcdef")]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    report = queries.secret_spans(spark, str(tmp_path)).drop("spans").collect()
    assert sorted(map(tuple, report), key=str) == sorted(
        ((doc_id, *reference_report(text)) for doc_id, text in rows), key=str
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
