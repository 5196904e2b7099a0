"""Streaming maintenance of the replicas from the change log.

A new checkpoint starts at the beginning of the log, so the first micro-batch is the
backfill. Each micro-batch is merged into the latest committed replica version and
published as version = batch id. Late, repeated and out-of-order events are ranked
against the stored winners and delete markers, so batching never changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from souk.plans.replication import ReplicaStore, now_ms
from souk.streaming.common import with_trigger

# The replicas are refreshed at most once a minute, and only when events arrived.
MERGE_TRIGGER = "1 minute"


def start_replication(change_log: DataFrame, store_root: str, checkpoint: str,
                      trigger: str | None = MERGE_TRIGGER,
                      available_now: bool = False) -> StreamingQuery:
    """Start merging a stream of change-log rows into the replica store."""
    store = ReplicaStore(change_log.sparkSession, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, now_ms(), version=batch_id)

    writer = change_log.writeStream.foreachBatch(merge).option("checkpointLocation",
                                                               checkpoint)
    return with_trigger(writer, trigger, available_now).start()
