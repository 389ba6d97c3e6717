"""Start streaming queries that are checkpointed in the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidecast.sources.table import Warehouse


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    every: str | None,
    on_idle: Callable[[], None] | None = None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that passes new and updated rows to ``process_batch``, resuming from the checkpoint for ``name``.

    If ``every`` is a trigger interval such as ``30 minutes``, the query runs until stopped. Otherwise it processes the
    available data and terminates. ``on_idle`` refreshes time-dependent results: it runs at startup and on every empty
    micro-batch.
    """

    def dispatch_batch(batch: DataFrame, _batch_id: int) -> None:
        if on_idle and batch.isEmpty():
            on_idle()
        else:
            process_batch(batch)

    if on_idle:
        on_idle()
    if on_idle and every:
        # Spark starts a batch only if a source has new offsets. The rate source always does; its rows are filtered out.
        heartbeat = (
            warehouse.spark.readStream.format("rate").option("numPartitions", 1).load()
        )
        stream = stream.unionByName(
            heartbeat.filter("value < 0").select(), allowMissingColumns=True
        )
        # A checkpoint is tied to its sources. Switching modes reprocesses the files, which the sinks tolerate.
        name = f"{name}_with_heartbeat"
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.path}/stream_checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(dispatch_batch)
        .start()
    )
