"""Read the landing zone from storage as one row per file: `file_path`, `written_at` and `file_text`."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, timestamp_add, unix_micros

from seriesmill.filesystem import (
    FILE_BYTES_PER_BATCH,
    OPEN_FILES_PER_TASK,
    exists,
    list_names,
    qualify_path,
    to_arrow_uri,
)
from seriesmill.operators.rows import empty_dataframe
from seriesmill.sources.landing import HISTORY_FOLDER, RAW_FOLDER
from seriesmill.sources.tables import SCHEMAS

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _as_landing_files(files: DataFrame) -> DataFrame:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return files.select(
        col("path").alias("file_path"),
        timestamp_add("microsecond", unix_micros("modificationTime"), epoch).alias(
            "written_at"
        ),
        col("content").cast("string").alias("file_text"),
    )


def _list_files(spark: SparkSession, uri: str, folders: Sequence[str]) -> DataFrame:
    """List the `path`, `modificationTime` and `length` of all non-hidden files, using one task per folder."""

    def list_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = FileSystem.from_uri(uri)
        base = base.rstrip("/")
        for folder_index in (
            index for batch in batches for index in batch["id"].to_pylist()
        ):
            info = filesystem.get_file_info(f"{base}/{folders[folder_index]}")
            entries = (
                [info]
                if info.is_file
                else filesystem.get_file_info(FileSelector(info.path, recursive=True))
            )
            for files in batched((entry for entry in entries if entry.is_file), 10_000):
                paths = pa.array(
                    [file.path[len(base) + 1 :] for file in files], pa.string()
                )
                mtimes = pa.array(
                    [file.mtime for file in files], pa.timestamp("us", "UTC")
                )
                lengths = pa.array([file.size for file in files], pa.int64())
                yield pa.record_batch(
                    {"path": paths, "modificationTime": mtimes, "length": lengths}
                )

    folder_indices = spark.range(0, len(folders), numPartitions=len(folders))
    listing = folder_indices.mapInArrow(
        list_partition_files, "path string, modificationTime timestamp, length bigint"
    )
    return listing.filter(~col("path").rlike("/[_.]"))


def _batch_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a file listing into batches, ending each once it reaches or exceeds `FILE_BYTES_PER_BATCH`."""
    start = n_bytes = 0
    for end, length in enumerate(files["length"].to_pylist(), 1):
        n_bytes += length
        if n_bytes >= FILE_BYTES_PER_BATCH or end == len(files):
            yield files[start:end]
            start, n_bytes = end, 0


def _with_content(listing: DataFrame, uri: str) -> DataFrame:
    def read_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with filesystem.open_input_stream(
                f"{base}/{path}", compression=None
            ) as stream:
                return stream.read()

        with ThreadPoolExecutor(OPEN_FILES_PER_TASK) as pool:
            for batch in batches:
                for chunk in _batch_by_size(batch):
                    contents = list(pool.map(read_file, chunk["path"].to_pylist()))
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    return listing.mapInArrow(
        read_partition_files, f"{listing.schema.toDDL()}, content binary"
    )


def list_landing_folders(spark: SparkSession, root: str) -> list[str]:
    """List the direct children of the raw folder as paths relative to `root`."""
    return [
        f"{RAW_FOLDER}/{name}" for name in list_names(spark, f"{root}/{RAW_FOLDER}")
    ]


def list_daily_folders(spark: SparkSession, root: str) -> list[str]:
    return [
        folder
        for folder in list_landing_folders(spark, root)
        if folder != HISTORY_FOLDER
    ]


def read_landing(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read all files in the given folders under `root` (default: the whole zone), skipping missing folders.

    Spark's built-in readers hold the full file listing on the driver and skip zero-length files. Instead,
    the folders are listed on executors and the paths are repartitioned before any file is opened.
    """
    requested = list_landing_folders(spark, root) if folders is None else folders
    existing = [folder for folder in requested if exists(spark, f"{root}/{folder}")]
    if not existing:
        return empty_dataframe(spark, SCHEMAS["landing_files"])
    uri = to_arrow_uri(spark, root)
    n_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return _as_landing_files(
        _with_content(
            _list_files(spark, uri, existing).repartition(n_tasks, "path"), uri
        )
    )


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Read the history folder. Raise if it is missing, so a mistyped root is not treated as an empty history."""
    if not exists(spark, f"{root}/{HISTORY_FOLDER}"):
        raise FileNotFoundError(f"There is no {HISTORY_FOLDER} in {root}")
    return read_landing(spark, root, [HISTORY_FOLDER]).drop("written_at")


def stream_landing(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the landing zone's daily folders as a stream, oldest file first."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    relative_path = substr("path", lit(len(qualify_path(spark, root).rstrip("/")) + 2))
    return _as_landing_files(
        reader.load(f"{root}/{RAW_FOLDER}/????-??-??").withColumn("path", relative_path)
    )
