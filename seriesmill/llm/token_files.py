"""Read and write a corpus as binary files of token ids for a training data loader.

Ids are remapped to their frequency rank in the corpus, so the 256 most frequent take one byte, and are
written in the `token_coding` block format. A dataset is a folder of `shard-N.bin` files and an
`index.json` with the rank-to-id mapping and the size of each shard. The index is written last, so a
folder without it is incomplete.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, concat, lit, xxhash64

from seriesmill.filesystem import list_names, publish_text, read_text, to_arrow_uri
from seriesmill.llm.batches import (
    pack_binary_rows,
    unpack_binary_rows,
    pieces,
    chunk_row_ranges,
)
from seriesmill.llm.frames import checkpoint_with_row_ids
from seriesmill.llm.token_coding import DOCUMENT_DTYPE, read_blocks, write_block
from seriesmill.llm.tokenizing import TextEncoder
from seriesmill.scratch import scratch_scope

INDEX_FILE = "index.json"
_BLOCK_TOKENS = 1 << 19


def _count_token_ids(
    encoded: DataFrame, vocab_size: int, dtype: np.dtype
) -> np.ndarray:
    """Count occurrences of each token id. Each task emits one row per id, so the vocabulary size bounds the result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in chain.from_iterable(pieces(batch["ids"]) for batch in batches):
            counts += np.bincount(
                unpack_binary_rows(chunk, dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _iter_blocks(
    batch: pa.RecordBatch, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    documents = np.zeros(len(batch), DOCUMENT_DTYPE)
    documents["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    documents["has_id"] = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = pc.binary_length(batch["ids"]).to_numpy() // dtype.itemsize
    for row_range in chunk_row_ranges(documents["n_tokens"], _BLOCK_TOKENS):
        yield documents[row_range], unpack_binary_rows(batch["ids"][row_range], dtype)


def _write_shards(
    sorted_docs: DataFrame, folder: str, id_to_rank: np.ndarray, dtype: np.dtype
) -> list[dict]:
    """Write each partition to a temporary file and rename it on completion. Retries are idempotent."""
    uri = to_arrow_uri(sorted_docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filesystem, root = FileSystem.from_uri(uri)
        filesystem.create_dir(root)
        shard = {
            "file": f"shard-{TaskContext.get().partitionId():07d}.bin",
            "n_documents": 0,
            "n_tokens": 0,
        }
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as stream:
            for batch in chain([first_batch], batches):
                for documents, ids in _iter_blocks(batch, dtype):
                    write_block(stream, documents, id_to_rank[ids])
                    shard["n_documents"] += len(documents)
                    shard["n_tokens"] += len(ids)
        filesystem.move(temp_path, f"{root}/{shard['file']}")
        yield pa.RecordBatch.from_pylist([shard])

    shards = sorted_docs.mapInArrow(
        write_partition, "file string, n_documents long, n_tokens long"
    )
    return shards.toArrow().sort_by("file").to_pylist()


def validate_token_output(
    spark: SparkSession, folder: str, tokenizer_file: str, end_id: int
) -> TextEncoder:
    """Validate the arguments to `write_token_files` and return its encoder. Long jobs can call this to fail fast."""
    encoder = TextEncoder(spark, tokenizer_file)
    if not 0 <= end_id < encoder.n_ids:
        raise ValueError(f"The tokenizer has no id {end_id}.")
    if list_names(spark, folder):
        raise FileExistsError(folder)
    return encoder


@scratch_scope()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 25,
) -> None:
    """Tokenize each text, append `end_id` and write the token ids to a new `folder` in ascending `doc_id` order.

    A null or empty text produces only `end_id`, and long texts are not truncated. Duplicate rows are all written.
    Rows with the same id are ordered by token checksum, and null ids sort last. Empty input produces an
    index with no shards. Other columns are ignored. A non-empty folder raises FileExistsError.

    Texts are tokenized once, before the shuffle. Only the token ids are range-partitioned into shards of
    about `shard_tokens` tokens; large groups of identical rows are also split across partitions.
    """
    spark = docs.sparkSession
    encoder = validate_token_output(spark, folder, tokenizer_file, end_id)
    ids = concat(encoder.ids("text"), lit(np.array(end_id, encoder.dtype).tobytes()))
    encoded = checkpoint_with_row_ids(
        docs.select(col("doc_id").cast("long"), ids.alias("ids")), "row_no"
    )
    counts = _count_token_ids(encoded, encoder.n_ids, encoder.dtype)
    rank_to_id = np.argsort(-counts, kind="stable")

    n_tokens = int(counts.sum())
    target_parallelism = min(
        n_tokens // _BLOCK_TOKENS, spark.sparkContext.defaultParallelism
    )
    n_shards = max(1 + n_tokens // shard_tokens, target_parallelism)
    sort_keys = [asc_nulls_last("doc_id"), asc("checksum"), asc("row_no")]
    sorted_docs = encoded.withColumn("checksum", xxhash64("ids")).repartitionByRange(
        n_shards, *sort_keys
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*sort_keys).select("doc_id", "ids")
    shards = _write_shards(
        sorted_docs, folder, np.argsort(rank_to_id).astype("<u4"), encoder.dtype
    )
    index = {
        "end_id": end_id,
        "shards": shards,
        "id_of_rank": rank_to_id[: np.count_nonzero(counts)].tolist(),
    }
    publish_text(spark, folder, INDEX_FILE, json.dumps(index))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document with `doc_id`, `start`, `n_tokens` and `ids`.

    `start` is the document's token offset in the dataset. `ids` holds the original tokenizer ids, including
    the end id, as little-endian unsigned 32-bit integers. The read fails if a shard is missing tokens.
    """
    index = json.loads(read_text(spark, f"{folder}/{INDEX_FILE}"))
    rank_to_id = np.array(index["id_of_rank"], "<u4")
    uri = to_arrow_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            position = shard["start"]
            with filesystem.open_input_stream(f"{root}/{shard['file']}") as stream:
                for documents, ranks in read_blocks(stream):
                    offsets = np.cumulative_sum(
                        documents["n_tokens"], dtype=np.int64, include_initial=True
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    ids = pack_binary_rows(rank_to_id[ranks], offsets)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": position + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": ids,
                        }
                    )
                    position += len(ranks)
            if position != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"{shard['file']} does not hold the tokens that the index lists."
                )

    shard_offsets = accumulate(
        (shard["n_tokens"] for shard in index["shards"]), initial=0
    )
    shard_metadata = [
        shard | {"start": start} for shard, start in zip(index["shards"], shard_offsets)
    ]
    schema = pa.schema(
        {"file": pa.string(), "start": pa.int64(), "n_tokens": pa.int64()}
    )
    shards = spark.createDataFrame(pa.Table.from_pylist(shard_metadata, schema))
    shards = shards.repartitionByRange(max(1, len(shard_metadata)), "start")
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
