"""Write raw files into the landing zone.

Each file is named after its series. Spark's writers generate their own file names, so tasks
write these files directly.
"""

import math
import posixpath
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat, lit, struct, transform

from seriesmill.filesystem import (
    FILE_BYTES_PER_BATCH,
    OPEN_FILES_PER_TASK,
    to_arrow_uri,
)
from seriesmill.functions.arithmetic import clip
from seriesmill.functions.json_records import DATE_FIELD, VALUE_FIELD, to_json_number
from seriesmill.scratch import staged
from seriesmill.session import size_capped

# The largest valid value would round up out of the valid range when cast to double.
_MAX_PAYLOAD_VALUE = math.nextafter(1e12, 0)


def file_text(observations: Column) -> Column:
    """Serialize observations to a JSON array with the source's field names, ISO dates and full-precision values."""

    def serialize_record(observation: Column) -> Column:
        date_text = observation["ref_date"].cast("string")
        value = to_json_number(observation["value_text"])
        return concat(
            lit(f'{{"{DATE_FIELD}":"'),
            date_text,
            lit(f'","{VALUE_FIELD}":'),
            value,
            lit("}"),
        )

    return concat(
        lit("["), array_join(transform(observations, serialize_record), ","), lit("]")
    )


def to_payload_records(observations: Column) -> Column:
    """Convert an array of observations to payload records, casting values to double."""

    def to_record(observation: Column) -> Column:
        value = clip(observation["value_text"].cast("double"), _MAX_PAYLOAD_VALUE)
        return struct(
            observation["ref_date"].cast("string").alias(DATE_FIELD),
            value.alias(VALUE_FIELD),
        )

    return transform(observations, to_record)


def _write_files_lazily(files: DataFrame, root: str) -> DataFrame:
    """Return the rows without `file_text`. Evaluating the result writes the files as a side effect."""
    uri = to_arrow_uri(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = FileSystem.from_uri(uri)
        ensure_folder = cache(filesystem.create_dir)

        def write_file(path: str, text: pa.StringScalar) -> None:
            if ".." in path.split("/"):
                raise ValueError(f"{path} would leave the landing zone")
            if text.is_valid:
                folder = posixpath.dirname(f"{base_path}/{path}")
                ensure_folder(folder)
                temp_path = f"{folder}/.{uuid.uuid4().hex}"
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(text.as_buffer())
                filesystem.move(temp_path, f"{base_path}/{path}")

        with ThreadPoolExecutor(OPEN_FILES_PER_TASK) as pool:
            for batch in batches:
                list(
                    pool.map(
                        write_file, batch["file_path"].to_pylist(), batch["file_text"]
                    )
                )
                yield batch.drop_columns(["file_text"])

    return files.mapInArrow(write_batches, files.drop("file_text").schema)


def _limit_arrow_batch_size(files: DataFrame) -> AbstractContextManager[None]:
    """Cap the Arrow batch size. The default suits small rows and would send Python thousands of files at once."""
    return size_capped(
        files.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        FILE_BYTES_PER_BATCH,
    )


def write_files(files: DataFrame, root: str) -> int:
    """Write each `file_text` to its `file_path` under `root` and return the file count.

    Each file is written to a hidden temporary path and then renamed, so readers never see partial files
    and task retries are idempotent. Other files under `root` are left unchanged.
    """
    with _limit_arrow_batch_size(files):
        return _write_files_lazily(
            files.select("file_path", "file_text").dropna(), root
        ).count()


@contextmanager
def landed(files: DataFrame, root: str) -> Iterator[DataFrame]:
    """Write files like `write_files` and yield the rows without `file_text`, staged until the context exits.

    This lets a job write files and collect reporting data in one pass over the responses. Null text writes no file.
    """
    with ExitStack() as stack:
        with _limit_arrow_batch_size(files):
            metadata = stack.enter_context(staged(_write_files_lazily(files, root)))
        yield metadata
