"""Apply a fitted model, stored as a lookup table of any size, to a text column.

A small table is broadcast, so no text is shuffled. A larger one stays in storage: the distinct texts are
hash-partitioned into blocks, and a join fetches only the rows for the keys used in each block. A hot key
that every text uses is therefore looked up only once per block. Both strategies give the same results.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from seriesmill.llm.batches import BYTES_PER_ROW, map_texts, pieces, sanitise_text
from seriesmill.llm.frames import checkpoint, checkpoint_result

# Target bytes of text per block, which also bounds the number of model rows that a block fetches.
BLOCK_BYTES = 4 << 20


def _iter_text_chunks(block: pa.Table) -> Iterator[pa.Array]:
    return chain.from_iterable(map(pieces, block["text"].chunks))


class ModelTable[Model]:
    """A model backed by materialised `rows` with a `key` column.

    The rows are counted on construction and broadcast if there are at most `max_broadcast_rows` of them.
    `extract_keys` returns the keys that a batch of texts may look up, and `build_model` builds a model from
    any subset of the rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        extract_keys: Callable[[pa.Array], pa.Array],
        build_model: Callable[[pa.Table], Model],
        max_broadcast_rows: int,
    ) -> None:
        self._rows = rows
        self._keys_of = extract_keys
        self._build = build_model
        can_broadcast = rows.count() <= max_broadcast_rows
        self._whole = (
            rows.sparkSession.sparkContext.broadcast(build_model(rows.toArrow()))
            if can_broadcast
            else None
        )

    def with_column(
        self,
        docs: DataFrame,
        name: str,
        text: str,
        apply_model: Callable[[Model, pa.Array], pa.Array],
        result_type: str,
    ) -> DataFrame:
        """Return `docs` with a column `name` computed by calling `apply_model` on the model and the column `text`."""
        if (broadcast_model := self._whole) is not None:
            return docs.withColumn(
                name,
                map_texts(
                    text,
                    lambda texts: apply_model(broadcast_model.value, texts),
                    result_type,
                ),
            )
        digest = unhex(sha2(sanitise_text(text), 256)).alias("digest")
        distinct_texts = docs.select(
            digest, sanitise_text(text).alias("text")
        ).dropDuplicates(["digest"])
        results = checkpoint_result(
            docs.sparkSession,
            lambda: self._in_blocks(
                checkpoint(distinct_texts), apply_model, result_type
            ),
        )
        joined = docs.select(digest, struct("*").alias("row")).join(results, "digest")
        return joined.select(
            col("row").withField(name, col("result")).alias("row")
        ).select("row.*")

    def _in_blocks(
        self,
        texts: DataFrame,
        apply_model: Callable[[Model, pa.Array], pa.Array],
        result_type: str,
    ) -> DataFrame:
        extract_keys = self._keys_of
        build_model = self._build

        def extract_block_keys(block: pa.Table) -> pa.Table:
            keys = pc.unique(
                pa.chunked_array(
                    [extract_keys(chunk) for chunk in _iter_text_chunks(block)]
                )
            )
            return pa.table(
                {"block": pa.repeat(block["block"][0], len(keys)), "key": keys}
            )

        def apply_to_block(block: pa.Table, rows: pa.Table) -> pa.Table:
            model = build_model(rows)
            results = pa.chunked_array(
                [apply_model(model, chunk) for chunk in _iter_text_chunks(block)]
            )
            return pa.table({"digest": block["digest"], "result": results})

        n_bytes = texts.agg(F.sum(octet_length("text") + BYTES_PER_ROW)).first()[0] or 0
        block_id = pmod(xxhash64("digest"), lit(n_bytes // BLOCK_BYTES + 1))
        blocks = texts.withColumn("block", block_id).groupBy("block")
        block_keys = checkpoint(
            blocks.applyInArrow(
                extract_block_keys,
                f"block long, {self._rows.select('key').schema.toDDL()}",
            )
        )
        model_rows_by_block = block_keys.join(self._rows, "key").groupBy("block")
        return blocks.cogroup(model_rows_by_block).applyInArrow(
            apply_to_block, f"digest binary, result {result_type}"
        )
