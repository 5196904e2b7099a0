"""Streaming ingest of the multiplexed record stream into the typed entity tables.

Records are judged like those of a batch. The keys already taken are Spark's keyed state: it
starts with the stored tables and grows with every loaded row, parted by key hash and written
with the checkpoint. A micro-batch looks up only the keys that it holds, however many were
loaded before. Its rows then land in all tables and the quarantine at once.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from souk.operators import ingest as I
from souk.plans.ingest import EntityStore
from souk.streaming.common import settings, with_trigger

# Delivery window of the record stream.
INGEST_TRIGGER = "10 seconds"
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch writes only what it changed.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}
# Keys are looked up and stored by slot, as each access to the state takes milliseconds. A checkpoint is bound to the number.
SLOTS = 16384
# A micro-batch is written by one task per so many records.
ROWS_PER_TASK = 50_000


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int").alias("slot")


def _duplicate(row: Row) -> Row:
    return Row(**(row.asDict() | {"reason": "duplicate_key"}))


class FirstOfKey(StatefulProcessor):
    """Lets the record with the lowest seq take a key that is free, and rejects all others.

    One record per key is held at a time, so a key may come in any number of records.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.taken = handle.getValueState("taken", "taken array<string>")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.taken.update((initialState.taken,))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        firsts = {}
        for row in rows:
            if row.reason is not None:  # failed a check before
                yield row
                continue
            first = firsts.get(row.of_key)
            if first is None or row.seq < first.seq:
                firsts[row.of_key], row = row, first
            if row is not None:
                yield _duplicate(row)
        if not firsts:
            return
        stored = self.taken.get()
        taken = set(stored[0]) if stored else set()
        for of_key, first in firsts.items():
            yield _duplicate(first) if of_key in taken else first
        if not taken.issuperset(firsts):
            self.taken.update((list(taken.union(firsts)),))

    def close(self) -> None:
        pass


def start_ingest(records: DataFrame, store: EntityStore, checkpoint: str, trigger: str | None = INGEST_TRIGGER,
                 available_now: bool = False) -> StreamingQuery:
    """Start ingesting a stream of delivered records into `store`; returns the running query.

    records: streaming DataFrame with seq, partition_key and data. A new checkpoint reads the
    keys of the store's tables once. The store's batches are numbered like the micro-batches, so
    it must not be loaded in other ways between the start of a checkpoint and its last use.
    """
    spark = records.sparkSession
    judged = I.conform(records, store.specs, fractions=True)
    result = T.StructType([f for f in judged.schema.fields if f.name != "key_json"])
    of_key = F.concat_ws(" ", "table_name", "key_json").alias("of_key")
    slot = _slot(F.when(F.col("reason").isNull(), F.col("of_key")).otherwise(F.col("seq").cast("string")))
    stored = I.stored_keys({s.name: store.table(s) for s in store.specs}, store.specs).select(of_key)
    taken = stored.groupBy(_slot(F.col("of_key"))).agg(F.collect_set("of_key").alias("taken"))
    verdicts = judged.select(*result.names, of_key).select("*", slot).groupBy("slot").transformWithState(
        statefulProcessor=FirstOfKey(), outputStructType=result, outputMode="Append", timeMode="None",
        initialState=taken.groupBy("slot"))

    def land(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist(StorageLevel.MEMORY_AND_DISK)
        store.commit(batch_id, rows.coalesce(rows.count() // ROWS_PER_TASK + 1))
        rows.unpersist()

    writer = verdicts.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    # Every micro-batch opens all parts of the state, so there are no more of them than cores.
    with settings(spark, STATE_STORE | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}):
        return with_trigger(writer, trigger, available_now).start()
