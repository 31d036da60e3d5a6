from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from seriesmill.llm.model_table import ModelTable
from tests.llm.support import make_corpus, documents
from tests.support import make_df

PRICES = {"tea": 1, "milk": 10, "jam": 100}
SCORE_TYPE = "struct<total: long, n_prices: long>"


def with_price_scores(spark, docs, max_broadcast_rows: int):
    """Set `score` to a struct of each text's total word price and the number of model rows its task received."""

    def score_texts(prices: dict, texts: pa.Array) -> pa.Array:
        totals = (
            sum(prices.get(word, 0) for word in text.split())
            for text in texts.to_pylist()
        )
        arrow_type = pa.struct({"total": pa.int64(), "n_prices": pa.int64()})
        return pa.array([(total, len(prices)) for total in totals], arrow_type)

    table = ModelTable(
        make_df(spark, "key string, price long", list(PRICES.items())),
        lambda texts: pc.ascii_split_whitespace(texts).flatten(),
        lambda rows: dict(zip(rows["key"].to_pylist(), rows["price"].to_pylist())),
        max_broadcast_rows,
    )
    return table.with_column(docs, "score", "text", score_texts, SCORE_TYPE)


@pytest.mark.parametrize("max_broadcast_rows", [3, 2])
def test_broadcast_and_join_fallback_preserve_rows_and_columns(
    spark, small_blocks, max_broadcast_rows
):
    rows = [
        (None, "tea"),
        (1, None),
        (2, ""),
        (3, "tea milk"),
        (3, "tea milk"),
        (3, "salt"),
        (4, "jam " * 10**6),
    ]
    docs = documents(spark, rows)
    scored_docs = with_price_scores(spark, docs, max_broadcast_rows)
    assert scored_docs.columns == docs.columns
    totals = Counter(
        (row.doc_id, row.score.total) for row in scored_docs.drop("text").collect()
    )
    assert totals == Counter(
        [(None, 1), (1, 0), (2, 0), (3, 11), (3, 11), (3, 0), (4, 10**8)]
    )
    assert (
        with_price_scores(spark, make_corpus(spark, []), max_broadcast_rows).collect()
        == []
    )


@pytest.mark.parametrize(("text", "n_prices"), [("salt", 0), ("tea salt tea", 1)])
def test_block_receives_only_referenced_model_rows(spark, text, n_prices):
    assert (
        with_price_scores(spark, make_corpus(spark, [text]), 0).first().score.n_prices
        == n_prices
    )
