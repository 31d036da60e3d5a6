import json
import random
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seriesmill.llm import queries
from seriesmill.llm.token_coding import decode, encode, read_blocks
from seriesmill.llm.token_files import INDEX_FILE, read_token_files, write_token_files
from seriesmill.llm.tokenizing import encodes_words_independently
from tests.llm.support import (
    make_corpus,
    documents,
    random_text,
    read_sample_rows,
    tokenizer_path,
)
from tests.support import collect_sorted_tuples


def expected_ids(tokenizer_name: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


@given(st.lists(st.one_of(*(st.integers(0, 256**n - 1) for n in range(1, 5)))))
def test_codec_round_trips_uint32_values(values):
    assert decode(*encode(np.array(values, "<u4")), len(values)).tolist() == values


def test_encode_separates_control_and_data_bytes():
    control, data = encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == list(range(1, 12))


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_with_expected_token_ids(
    spark, tmp_path, name, by_word
):
    assert (
        encodes_words_independently(json.loads(Path(tokenizer_path(name)).read_text()))
        == by_word
    )
    rng = random.Random(1)
    fragments = [
        "It's",
        "ΟΔΟΣ",
        "~",
        "a~b",
        "é",
        "́",
        "<|endoftext|>",
        "漢字",
        "😀",
        "12",
        *" \t\n\x0b\x1c\xa0 \0'",
    ]
    rows = [(100 + n, "".join(rng.choices(fragments, k=12))) for n in range(200)]
    rows += [
        (None, "no id"),
        (7, None),
        (-5, ""),
        (3, "twice"),
        (3, "twice"),
        (3, "other"),
    ]
    rows += [(2**62, random_text(rng, 60_000))]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(spark, rows),
        output_dir,
        tokenizer_path(name),
        end_id=1,
        shard_tokens=30_000,
    )

    stored_rows = read_token_files(spark, output_dir).sort("start").collect()
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]
    expected = map(tuple, expected_ids(name, [text for _, text in rows]))
    assert Counter(zip((row.doc_id for row in stored_rows), token_ids)) == Counter(
        zip((row[0] for row in rows), expected)
    )
    assert [row.doc_id for row in stored_rows] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate(map(len, token_ids), initial=0)
    )[:-1]


def test_shards_store_frequency_ranks_and_are_readable_without_spark(spark, tmp_path):
    write_token_files(
        make_corpus(spark, ["dog cat cat cat", "cat dog dog"]),
        str(tmp_path),
        tokenizer_path(),
        end_id=1,
    )
    (shard,) = json.loads((tmp_path / INDEX_FILE).read_text())["shards"]
    with (tmp_path / shard["file"]).open("rb") as stream:
        ((doc_metadata, ranks),) = read_blocks(stream)
    assert doc_metadata.tolist() == [(0, True, 5), (1, True, 4)]
    assert ranks.tolist() == [1, 0, 0, 0, 2, 0, 1, 1, 2]

    with pytest.raises(FileExistsError):
        write_token_files(
            make_corpus(spark, ["again"]), str(tmp_path), tokenizer_path(), end_id=1
        )
    (tmp_path / shard["file"]).write_bytes(b"")
    with pytest.raises(Exception, match="does not hold the tokens"):
        read_token_files(spark, str(tmp_path)).collect()


def test_heavily_duplicated_rows_are_split_across_shards(spark, tmp_path):
    docs = documents(spark, [(1, "the same text")] * 3000)
    write_token_files(
        docs, str(tmp_path), tokenizer_path(), end_id=1, shard_tokens=3000
    )
    shard_sizes = [
        shard["n_documents"]
        for shard in json.loads((tmp_path / INDEX_FILE).read_text())["shards"]
    ]
    assert sum(shard_sizes) == 3000 and max(shard_sizes) < 1200


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(make_corpus(spark, []), str(tmp_path), tokenizer_path(), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_query_matches_tokenizer_output_on_sample_documents(spark, sample_dir):
    rows = sorted(read_sample_rows(sample_dir), key=lambda row: row["doc_id"])
    token_ids = expected_ids(queries.TOKENIZER_FILE, [row["text"] for row in rows])
    expected = [
        (
            row["doc_id"],
            start,
            len(doc_token_ids),
            zlib.crc32(np.array(doc_token_ids, "<u4")),
        )
        for row, doc_token_ids, start in zip(
            rows, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert collect_sorted_tuples(queries.token_files(spark, sample_dir)) == expected
