"""Exactly-once publishing of a stream, with one commit per micro-batch."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from repocensus.session import default_settings
from repocensus.sinks.commits import Commit, CommitFolder

CHECKPOINT_DIR = "_checkpoint"
COMPACT_EVERY = 100

# State grows with the corpus, so keep it on disk in RocksDB and checkpoint only each batch's
# changes, unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_QUERY_START_LOCK = threading.Lock()

Publisher = Callable[[DataFrame, Commit, CommitFolder], None]


def start_publishing(
    stream: DataFrame,
    output: str,
    publish_batch: Publisher,
    *,
    mode: str = "append",
    interval: str | None = None,
    compact_every: int | None = None,
    fixed: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``publish_batch`` with each batch, an open commit and the commit folder.

    The query triggers every ``interval``. Without one, it processes all available input and stops.
    Commits are numbered by batch ID, so a batch that Spark replays after a restart is not published
    again. The checkpoint is stored inside ``output``, because neither is usable without the other.

    ``fixed`` holds the settings that existing commits depend on. Restarting with values that differ
    from the first run is rejected.
    """
    if fixed:
        CommitFolder(stream.sparkSession, output).hold_to(fixed)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        folder = CommitFolder(batch.sparkSession, output)
        if batch_id < folder.next_number():
            # Already committed, but Spark only updates its state store if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        should_compact = (
            compact_every is not None and (batch_id + 1) % compact_every == 0
        )
        with folder.commit(compacted=should_compact) as commit:
            publish_batch(batch, commit, folder)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{output}/{CHECKPOINT_DIR}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # A query copies the session config when it starts, so the defaults can be reverted afterwards.
    with _QUERY_START_LOCK, default_settings(stream.sparkSession, STATE_STORE_DEFAULTS):
        return writer.start()
