"""Streams equal their batch form, also across a stop and restart from the checkpoint."""

import base64

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from souk.operators import cdc
from souk.operators import ingest as I
from souk.plans.ingest import EntityStore, ingest_batch, open_store, stored_tables
from souk.plans.replication import ReplicaStore
from souk.schemas import CHANGE_LOG_SCHEMA, ENTITIES, SELLERS, STREAM_RECORDS_SCHEMA
from souk.session import new_work_dir
from souk.sources.tables import read_table
from souk.streaming import ingest as streaming_ingest
from souk.streaming.counts import read_counts, start_route_counts
from souk.streaming.ingest import start_ingest
from souk.streaming.replica import start_replication


def land(df, order, rows_per_file, folder, first=0, last=None):
    """Write chunks first..last of df (ordered) as separate files, one write each."""
    numbered = df.withColumn("_c", F.floor(
        (F.row_number().over(Window.orderBy(*order)) - 1) / rows_per_file))
    n = numbered.agg(F.max("_c")).first()[0] + 1
    for i in range(first, n if last is None else min(last, n)):
        numbered.where(F.col("_c") == i).drop("_c").coalesce(1).write.mode("append").parquet(
            folder)
    return n


def _verdicts(rows):
    return {r.seq: (r.table_name, r.reason) for r in rows.collect()}


@pytest.fixture(scope="module")
def batch_verdicts(spark, sf001):
    return _verdicts(ingest_batch(spark, sf001, fractions=True).outcomes())


def test_ingest_stream_restart_equals_batch(spark, sf001, batch_verdicts):
    root = new_work_dir(spark, "ingest-stream-test")
    records = read_table(spark, sf001, "stream_records")
    store = open_store(spark, sf001, f"{root}/tables")
    land(records, ["seq"], 300, f"{root}/landing", 0, 2)
    stream = (spark.readStream.schema(STREAM_RECORDS_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{root}/landing"))
    q = start_ingest(stream, store, f"{root}/ckpt", available_now=True)
    q.awaitTermination()
    land(records, ["seq"], 300, f"{root}/landing", 2)
    q = start_ingest(stream, store, f"{root}/ckpt", available_now=True)
    q.awaitTermination()
    assert len(store.log.batches()) >= 4
    assert _verdicts(store.outcomes()) == batch_verdicts
    assert store.outcomes().count() == records.count()


def test_replayed_batch_is_skipped(spark, sf001):
    store = open_store(spark, sf001)
    records = read_table(spark, sf001, "stream_records").limit(50)
    verdicts = I.ingest(records, stored_tables(spark, sf001))
    assert store.commit(0, verdicts) is True
    assert store.commit(0, verdicts) is False
    assert store.outcomes().count() == 50


def test_replica_stream_restart_equals_bootstrap(spark, sf001):
    root = new_work_dir(spark, "replica-stream-test")
    log = read_table(spark, sf001, "change_log")
    land(log, ["landed_at", "log_offset"], 600, f"{root}/landing", 0, 2)
    stream = (spark.readStream.schema(CHANGE_LOG_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{root}/landing"))
    start_replication(stream, f"{root}/replica", f"{root}/ckpt",
                      available_now=True).awaitTermination()
    land(log, ["landed_at", "log_offset"], 600, f"{root}/landing", 2)
    start_replication(stream, f"{root}/replica", f"{root}/ckpt",
                      available_now=True).awaitTermination()
    got = ReplicaStore(spark, f"{root}/replica").live().drop("ts_ms_replica_sf")
    want = cdc.live(cdc.bootstrap(log, 0)).drop("ts_ms_replica_sf")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_route_counts_survive_restart(spark, sf001):
    root = new_work_dir(spark, "counts-test")
    records = read_table(spark, sf001, "stream_records")
    land(records, ["seq"], 400, f"{root}/landing", 0, 1)
    stream = (spark.readStream.schema(STREAM_RECORDS_SCHEMA).option("maxFilesPerTrigger", 1)
              .parquet(f"{root}/landing"))
    start_route_counts(stream, f"{root}/out", f"{root}/ckpt",
                       available_now=True).awaitTermination()
    land(records, ["seq"], 400, f"{root}/landing", 1)
    start_route_counts(stream, f"{root}/out", f"{root}/ckpt",
                       available_now=True).awaitTermination()
    got = {r.table_name: r.records for r in read_counts(spark, f"{root}/out").collect()}
    want = {r.table_name: r.records for r in I.route_counts(records).collect()}
    assert got == want


def test_counts_keep_their_state_in_one_part(spark):
    root = new_work_dir(spark, "counts-part-test")
    rows = [(i, None, 0, None, key, "") for i, key in enumerate(["orders", "ORDERS", "items", None, "unknown"])]
    spark.createDataFrame(rows, STREAM_RECORDS_SCHEMA).write.parquet(f"{root}/landing")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    q = start_route_counts(spark.readStream.schema(STREAM_RECORDS_SCHEMA).parquet(f"{root}/landing"), f"{root}/out", f"{root}/ckpt",
                           available_now=True)
    q.awaitTermination()
    assert q.lastProgress.stateOperators[0].numShufflePartitions == 1
    assert spark.conf.get("spark.sql.shuffle.partitions") == parts
    assert {r.table_name: r.records for r in read_counts(spark, f"{root}/out").collect()} == {"orders": 2, "items": 1, None: 2}


def test_keys_that_share_a_slot_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(streaming_ingest, "SLOTS", 1)
    root = new_work_dir(spark, "slot-test")
    stored = {s.name: spark.createDataFrame([], s.schema) for s in ENTITIES}
    stored["sellers"] = spark.createDataFrame([("a", 1, "x", "SP"), ("b", 1, "x", "SP")], SELLERS.schema)
    store = EntityStore(spark, f"{root}/tables", stored)
    # made-up records: (seq, routing key, id), in two micro-batches
    for part in ([(2, "sellers", "c"), (1, "sellers", "c"), (3, "sellers", "a"), (4, "products", "a")],
                 [(5, "sellers", "d"), (6, "sellers", "c"), (7, "nowhere", "e"), (8, "products", "a")]):
        rows = [(seq, None, 0, None, key, base64.b64encode(f'{{"{key[:-1]}_id":"{name}"}}'.encode()).decode()) for seq, key, name in part]
        spark.createDataFrame(rows, STREAM_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        q = start_ingest(spark.readStream.schema(STREAM_RECORDS_SCHEMA).parquet(f"{root}/landing"), store, f"{root}/ckpt", available_now=True)
        q.awaitTermination()
    assert {r.seq: r.reason for r in store.outcomes().collect()} == {
        1: None, 2: "duplicate_key", 3: "duplicate_key", 4: None, 5: None, 6: "duplicate_key", 7: "unknown_table", 8: "duplicate_key"}
    assert q.lastProgress.stateOperators[0].numRowsTotal == 1
    assert {r.seller_id for r in store.table(SELLERS).collect()} == {"a", "b", "c", "d"}
