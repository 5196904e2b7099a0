"""Ingest jobs over the delivered record stream, run as one batch over stored records.

The streaming form (souk.streaming.ingest) runs the same classification per micro-batch.
Loaded rows are appended to the tables of an EntityStore, and rejected records to its quarantine.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions.codec import encode_base64_text
from souk.operators import ingest as I
from souk.schemas import (CUSTOMERS, ENTITIES, ITEMS, ORDERS, PAYMENTS, PRODUCT_CATEGORIES,
                          PRODUCTS, REVIEWS, SELLERS, EntitySpec)
from souk.session import new_work_dir
from souk.sources.tables import read_entity, read_table
from souk.sources.versioned import BatchLog, VersionedTable

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("partition_key", T.StringType()),
    T.StructField("data", T.StringType()), T.StructField("table_name", T.StringType()),
    T.StructField("reason", T.StringType())])
QUARANTINE = "quarantine"
# Every run writes its records once, parted by where they land: an entity table or the quarantine.
RECORDS, LANDED = "records", T.StructField("landed_in", T.StringType())


class EntityStore:
    """The entity tables as runs of the ingest leave them, and the quarantine.

    A table is the rows that it had at the start and those that runs appended below `root`,
    each run with a folder per table and one commit marker. So a run lands in all tables or in
    none, and the next run starts from what it left.

    stored: per table name, the rows at the start; none if not given.
    """

    def __init__(self, spark: SparkSession, root: str, stored: dict[str, DataFrame] | None = None, specs=ENTITIES):
        self.spark, self.specs = spark, specs
        self.log = BatchLog(spark, root)
        self.stored = stored or {s.name: spark.createDataFrame([], s.schema) for s in specs}

    def loaded(self, spec: EntitySpec, since: int = 0) -> DataFrame:
        """(batch, seq, typed columns) of the records that runs loaded, from batch `since` on."""
        schema = T.StructType([QUARANTINE_SCHEMA["seq"], *spec.schema.fields])
        return self._landed(schema, since, spec.name)

    def _landed(self, schema: T.StructType, since: int, place: str) -> DataFrame:
        rows = self.log.read(RECORDS, T.StructType([*schema.fields, LANDED]), since)
        return rows.where(F.col(LANDED.name) == place).drop(LANDED.name)

    def table(self, spec: EntitySpec) -> DataFrame:
        return self.stored[spec.name].unionByName(self.loaded(spec).drop("batch", "seq"))

    def quarantine(self, since: int = 0) -> DataFrame:
        """(batch, seq, partition_key, data, table_name, reason) of the rejected records."""
        return self._landed(QUARANTINE_SCHEMA, since, QUARANTINE)

    def outcomes(self, since: int = 0) -> DataFrame:
        """(batch, seq, table_name, reason) of every record; loaded ones have no reason."""
        return self.log.read(RECORDS, T.StructType([QUARANTINE_SCHEMA[c] for c in ("seq", "table_name", "reason")]), since)

    def commit(self, batch_id: int, verdicts: DataFrame) -> bool:
        """Append the judged records to their tables; False if this batch is already there."""
        return self.log.commit(batch_id, {RECORDS: I.landing_rows(verdicts, QUARANTINE, LANDED.name)}, partition_by=(LANDED.name,))

    def load(self, records: DataFrame, fractions: bool = False, leave_out: tuple[str, ...] = ()) -> int:
        """Judge the records against the tables and append them as the next batch; its number.

        Records rejected for a reason in `leave_out` do not go to the quarantine.
        """
        conformed = I.conform(records, self.specs, fractions)
        if leave_out:
            conformed = conformed.where(F.col("reason").isNull() | ~F.col("reason").isin(*leave_out))
        judged = conformed.persist(StorageLevel.MEMORY_AND_DISK)
        batch_id = self.append(judged)
        judged.unpersist()
        return batch_id

    def append(self, judged: DataFrame) -> int:
        """Append conformed records as the next batch, each key once; its number."""
        batch_id = self.log.next_batch()
        verdicts = I.decide(judged, I.stored_keys({s.name: self.table(s) for s in self.specs}, self.specs))
        if not self.commit(batch_id, verdicts):
            raise RuntimeError(f"another run has committed batch {batch_id}; nothing was loaded")
        return batch_id


def _records(spark, data_dir):
    return read_table(spark, data_dir, "stream_records")


def stored_tables(spark: SparkSession, data_dir: str, specs=ENTITIES) -> dict[str, DataFrame]:
    return {s.name: read_entity(spark, data_dir, s) for s in specs}


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered payload decoded to text, flagged when it is one JSON object."""
    return I.decode_records(_records(spark, data_dir))


def route_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records bound for each target table."""
    return I.route_counts(_records(spark, data_dir))


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per delivery batch and target table, with distinct raw routing keys."""
    return I.batch_counts(_records(spark, data_dir))


def open_store(spark: SparkSession, data_dir: str, root: str | None = None, specs=ENTITIES) -> EntityStore:
    """The entity tables of `data_dir` with what earlier runs below `root` appended to them."""
    return EntityStore(spark, root or new_work_dir(spark, "ingest"), stored_tables(spark, data_dir, specs), specs)


def ingest_batch(spark: SparkSession, data_dir: str, root: str | None = None, fractions: bool = False) -> EntityStore:
    """Ingest all delivered records as the next batch."""
    store = open_store(spark, data_dir, root)
    store.load(_records(spark, data_dir), fractions)
    return store


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be loaded, with the first reason; written to a dead-letter table."""
    return ingest_batch(spark, data_dir).quarantine().select("seq", "partition_key", "data", "reason")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per target table and reason."""
    return I.quarantine_summary(ingest_batch(spark, data_dir).quarantine())


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every record when all records arrive as one batch."""
    return I.summarize_outcomes(ingest_batch(spark, data_dir, fractions=True).outcomes())


def monthly_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the records month by month of arrival; how each run changes each table.

    Returns (load_month, table_name, loaded, rejected, rows_before, rows_after) for every table
    with a record in that month. Records for no table share a null table_name and have no row
    counts. With the `root` of an earlier call, the tables go on from there.
    """
    store, records = open_store(spark, data_dir, root), _records(spark, data_dir)
    judged = I.conform(records.withColumn("load_month", F.trunc("arrived_at", "month")), fractions=True, carried=("load_month",))
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    months = [r[0] for r in judged.select("load_month").distinct().orderBy("load_month").collect()]
    since = store.log.next_batch()
    at_start = reduce(DataFrame.unionByName, [
        store.table(s).agg(F.count("*").alias("rows")).select(F.lit(s.name).alias("table_name"), "rows") for s in ENTITIES])
    runs = [(store.append(judged.where(F.col("load_month") == m)), m) for m in months]
    judged.unpersist()
    counts = store.outcomes(since).groupBy("batch", "table_name").agg(
        F.count_if(F.col("reason").isNull()).alias("loaded"), F.count("reason").alias("rejected"))
    so_far = F.sum("loaded").over(Window.partitionBy("table_name").orderBy("batch"))
    after = F.col("rows") + F.col("so_far")
    return (counts.withColumn("so_far", so_far).join(spark.createDataFrame(runs, "batch long, load_month date"), "batch")
            .join(at_start, "table_name", "left")
            .select("load_month", "table_name", "loaded", "rejected", (after - F.col("loaded")).alias("rows_before"), after.alias("rows_after")))


def load_table(spark: SparkSession, data_dir: str, spec: EntitySpec, root: str | None = None) -> EntityStore:
    """Load the records of one table: those bound for it that hold a JSON object."""
    store = open_store(spark, data_dir, root, [spec])
    bound = _records(spark, data_dir).where(I.target_table(F.col("partition_key")) == spec.name)
    store.load(bound, leave_out=("bad_base64", "bad_json"))
    return store


def _load(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    return load_table(spark, data_dir, spec).loaded(spec).drop("batch")


def load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, CUSTOMERS)


def load_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """New sellers records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, SELLERS)


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """New products records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, PRODUCTS)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """New orders records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, ORDERS)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """New order items records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, ITEMS)


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """New payments records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, PAYMENTS)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """New reviews records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, REVIEWS)


def load_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """New product categories records loaded from the stream, typed and unique."""
    return _load(spark, data_dir, PRODUCT_CATEGORIES)


def bulk_append(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Customer records appended with customer_id kept unique: first arrival, stored keys win.

    Accepted rows are appended to a new version of the customers table below `root`. Rows that
    an earlier run appended there stay and count as stored.
    """
    table = VersionedTable(spark, f"{root or new_work_dir(spark, 'append')}/customers")
    customers = table.read_over(read_entity(spark, data_dir, CUSTOMERS), "customer_id")
    judged = I.append_customers(_records(spark, data_dir), customers)
    table.commit(customers.unionByName(
        judged.where("accepted").select(*CUSTOMERS.column_names)))
    return judged.select("seq", "customer_id", "accepted")


def multiplex_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """All eight entity tables as one keyed record stream of JSON rows.

    The records are also written below `root` as a stream source in the delivered-record
    layout (seq, shard_id, batch_id, arrived_at, partition_key, base64 data), which the
    stream ingest reads.
    """
    tables = {s.name: read_entity(spark, data_dir, s) for s in ENTITIES}
    records = I.multiplex(tables)
    source = (records
              .withColumn("seq", F.monotonically_increasing_id())
              .select("seq", F.lit("shard-000000").alias("shard_id"),
                      F.lit(0).cast("long").alias("batch_id"),
                      F.current_timestamp().cast("timestamp_ntz").alias("arrived_at"),
                      "partition_key", encode_base64_text(F.col("data")).alias("data")))
    source.write.mode("errorifexists").parquet(
        f"{root or new_work_dir(spark, 'multiplexed')}/records")
    return records

