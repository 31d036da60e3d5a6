"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from seriesmill.filesystem import ScratchFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="seriesmill-"))
    return sc.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete scratch folders created in this context, invalidating any DataFrames that read them."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """A folder under `spark.checkpoint.dir` that nothing else uses. Outside a `scratch_scope` it stays."""
    folder = ScratchFolder(spark, f"{_shared_root(spark)}/seriesmill", f"{prefix}-")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def _write_and_read_back(rows: DataFrame, folder: ScratchFolder) -> DataFrame:
    rows.write.parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back to truncate lineage and avoid recomputation."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession, "rows"))


class RollingCheckpoint:
    """Checkpoint for iterative jobs. Each result replaces the previous one, so at most two are stored at once."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: ScratchFolder | None = None

    def advance(self, compute: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Materialize `compute(*args)`, deleting the previous checkpoint only after the write succeeds."""
        folder = create_scratch_folder(self._spark, "rows")
        with scratch_scope():
            rows = _write_and_read_back(compute(*args), folder)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return rows


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete any intermediate results it stored."""
    return RollingCheckpoint(spark).advance(compute)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of the context and delete its files on exit."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    try:
        yield _write_and_read_back(rows, folder)
    finally:
        folder.remove()
