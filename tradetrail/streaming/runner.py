"""Write a stream to a store with exactly-once semantics across restarts.

None of the streams has a watermark: a filing can arrive years late and must still be counted. State
is therefore unbounded, and is kept in RocksDB unless the session sets its own state store provider.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradetrail.filesystem import Folder
from tradetrail.session import settings
from tradetrail.store import Store

BatchWriter = Callable[[Store, DataFrame, Mapping], object]

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class CheckpointMismatchError(RuntimeError):
    """The store was written from another checkpoint, so reprocessing would double-count rows."""


def start_stream(
    df: DataFrame,
    store_path: str,
    name: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
    interval: str | None = None,
    repeatable: bool = False,
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to ``write_batch``.

    The query stops after processing all available input, or runs indefinitely if ``interval`` is set.

    ``write_batch`` receives the store, the batch and progress markers to commit with it. Spark
    replays a batch if the query stopped before recording it in the commit log. The markers identify
    batches already written, which go to the no-op sink so that only the streaming state is updated.
    The checkpoint is kept in the store alongside the markers.

    If the checkpoint is lost, the stream restarts from the beginning as a new query. This is allowed
    only if ``repeatable`` declares ``write_batch`` idempotent, meaning it skips data it has already
    stored. Otherwise the query fails with ``CheckpointMismatchError``.
    """
    batch_id_key = f"stream:{name}"
    query_id_key = f"stream:{name}:query"
    checkpoint_path = f"{store_path}/_streams/{name}"

    def write_exactly_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, store_path)
        query_id = json.loads(
            Folder(store.spark, checkpoint_path).read_text("metadata")
        )["id"]
        query_id_changed = store.marks.get(query_id_key, query_id) != query_id
        if query_id_changed and not repeatable:
            raise CheckpointMismatchError(
                f"Restore {checkpoint_path}, or stream into a new store"
            )
        if query_id_changed or batch_id > store.marks.get(batch_id_key, -1):
            write_batch(store, batch, {batch_id_key: batch_id, query_id_key: query_id})
        else:
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = df.sparkSession
    defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with settings(spark, defaults):
        return (
            df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{store_path}/_streams/{name}")
            .trigger(**trigger)
            .foreachBatch(write_exactly_once)
            .start()
        )
