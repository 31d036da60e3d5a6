"""Start a streaming query that merges each micro-batch into warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from seriesmill.scratch import scratch_scope
from seriesmill.warehouse import Warehouse


def start_merge_stream(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, Warehouse], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    interval: str | None,
) -> StreamingQuery:
    """Merge all available data and stop, or keep running if given a trigger `interval` such as '5 minutes'.

    The checkpoint is stored in the warehouse under `checkpoint_name`, so a restarted job resumes where it stopped.
    """

    def merge_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            merge_fn(batch, warehouse)

    writer = stream.writeStream.foreachBatch(merge_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"stream_progress/{checkpoint_name}")
    ).start()
