"""Shared helpers for starting streaming queries and writing micro-batches to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tabprep.session import session_settings
from tabprep.sources.versions import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]

# State without a watermark outgrows the heap, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    rows: DataFrame,
    on_batch: BatchHandler,
    output: str,
    mode: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints its progress and state under ``output``.

    With a trigger ``interval`` such as '1 minute' it runs until stopped; otherwise it processes the available data
    and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = rows.writeStream.outputMode(mode).foreachBatch(on_batch).trigger(**trigger)
    conf = rows.sparkSession.conf
    defaults = {
        name: value
        for name, value in _STATE_STORE.items()
        if conf.get(name, None) is None
    }
    # The query copies the session config at startup, so the defaults only need to be set until then.
    with session_settings(rows.sparkSession, defaults):
        return writer.option("checkpointLocation", f"{output}/_progress").start()


def make_table_sink(table: VersionedTable) -> BatchHandler:
    """Return an idempotent ``foreachBatch`` handler that commits each micro-batch to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark commits streaming state while computing the batch, so a replayed batch must still be consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.add(batch_df, batch_id)

    return write_batch
