"""Hadoop FileSystem helpers for any path that Spark can resolve."""

import re
import uuid
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

# Opening small files is I/O-bound, so each task opens several concurrently.
OPEN_FILES_PER_TASK = 16
# Soft limit on the file bytes a task holds in memory; it can be exceeded by at most one file.
FILE_BYTES_PER_BATCH = 2 << 20

_HADOOP_PATH = "org.apache.hadoop.fs.Path"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI that Arrow can resolve inside a task."""
    return quote(re.sub(r"^s3[an]:", "s3:", qualify_path(spark, path)), safe=":/@")


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct, non-hidden children, or an empty list if it is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a new text file atomically, raising `FileExistsError` rather than overwriting an existing one."""
    filesystem, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        filesystem.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name}")


@dataclass
class ScratchFolder:
    """A uniquely named temporary folder owned by this run. The library never deletes any other kind of folder."""

    spark: SparkSession
    parent: str
    label: str

    def __post_init__(self) -> None:
        self.name = f"{self.label}{uuid.uuid4().hex}"
        self.path = f"{self.parent}/{self.name}"

    def remove(self) -> None:
        filesystem, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        filesystem.delete(hadoop_path, True)
