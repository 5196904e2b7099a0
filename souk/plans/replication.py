"""Replication jobs over the change log: flatten, rank, build and merge replicas, audit.

Replicas live in a ReplicaStore: committed batches of rows below a shared folder, partitioned by
source table so that a typed view reads only its own table's files.
"""

from __future__ import annotations

import datetime as dt
import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import analytics as A
from souk.operators import cdc, repair, time_travel
from souk.operators.capture import change_messages
from souk.operators.replica_views import reconcile, replica_view
from souk.plans import DEFAULT_AS_OF
from souk.schemas import (CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCT_CATEGORIES, PRODUCTS,
                          REVIEWS, SELLERS, EntitySpec)
from souk.session import new_work_dir
from souk.sources.tables import read_entity, read_table
from souk.sources.versioned import BatchLog, VersionedTable


def now_ms() -> int:
    return int(time.time() * 1000)


STORED_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("sourcedb_binlog_gtid", T.StringType()),
    T.StructField("sourcedb_binlog_file", T.StringType()),
    T.StructField("sourcedb_binlog_pos", T.LongType()),
    T.StructField("payload", T.StringType()), T.StructField("cdc_operation", T.StringType()),
    T.StructField("cdc_source_info", T.StringType()),
    T.StructField("ts_ms_sourcedb", T.LongType()), T.StructField("ts_ms_cdc", T.LongType()),
    T.StructField("ts_ms_replica_sf", T.LongType()), T.StructField("log_offset", T.LongType())])

class ReplicaStore:
    """Replica rows of every captured table, delete markers included, as numbered versions.

    A merge appends only the winning events of its batch; readers rank them against the rows
    before. After `compact_after` merges the next one writes all rows anew, so that readers never
    rank more than so many batches.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 10):
        self.log, self.compact_after = BatchLog(spark, root), compact_after

    def stored(self) -> DataFrame | None:
        whole = self.log.latest("whole")
        if whole is None:
            return None
        rows = self.log.read("whole", STORED_SCHEMA, since=whole)
        if self.log.batches()[-1] == whole:
            return rows.drop("batch")
        rows = rows.unionByName(self.log.read("changes", STORED_SCHEMA, since=whole))
        # Of equal versions, the one that was applied first stays.
        order = rows.select("*", (-F.col("batch")).alias("_stored")).drop("batch")
        return cdc.latest_per_key(order, extra=("_stored",)).select(*STORED_SCHEMA.fieldNames())

    def live(self) -> DataFrame:
        stored = self.stored()
        if stored is None:
            raise ValueError("the replica has no committed version yet")
        return cdc.live(stored)

    def _commit(self, version: int, table: str, rows: DataFrame) -> int:
        if not self.log.commit(version, {table: rows}, partition_by=("table_name",)):
            raise RuntimeError(f"another run has committed version {version}; nothing was published")
        return version

    def bootstrap(self, change_log: DataFrame, applied_at_ms: int | None = None, version: int | None = None) -> int:
        """Build the replica from a whole log as `version` (default: next), replacing the last."""
        at = now_ms() if applied_at_ms is None else applied_at_ms
        return self._commit(self.log.next_batch() if version is None else version, "whole", cdc.bootstrap(change_log, at))

    def merge(self, change_log: DataFrame, applied_at_ms: int | None = None, version: int | None = None) -> int:
        """Merge a batch of log rows as `version` (default: next); nothing happens if that is there."""
        version = self.log.next_batch() if version is None else version
        if self.log.is_committed(version):
            return version
        at, whole = now_ms() if applied_at_ms is None else applied_at_ms, self.log.latest("whole")
        if whole is None or version - whole > self.compact_after:
            return self._commit(version, "whole", cdc.merge(self.stored(), change_log, at))
        return self._commit(version, "changes", cdc.bootstrap(change_log, at))


# Log of the changes that led to the stored snapshot tables.
SHOP_LOG = "shop_change_log"


def _log(spark, data_dir, specs=None, table="change_log"):
    """A change log, or only its messages on the given entities."""
    log = read_table(spark, data_dir, table)
    return log if specs is None else log.where(
        cdc.table_of(F.col("topic")).isin(*[s.log_table for s in specs]))


def build_replicas(spark: SparkSession, data_dir: str, root: str | None = None,
                   applied_at_ms: int | None = None, specs=None, table: str = "change_log") -> ReplicaStore:
    """A fresh replica of the given entities (default: every captured table) from the log."""
    store = ReplicaStore(spark, root or new_work_dir(spark, "replica"))
    store.bootstrap(_log(spark, data_dir, specs, table), applied_at_ms)
    return store


def cdc_row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row identity of every change message that has a key."""
    return cdc.row_identity(_log(spark, data_dir))


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid change event, flattened."""
    return cdc.flatten_events(_log(spark, data_dir))


def cdc_dead_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that cannot be replicated, with the reason."""
    return cdc.dead_events(_log(spark, data_dir))


def cdc_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid event per source row over the whole change log."""
    return cdc.latest_events(_log(spark, data_dir))


def cdc_bootstrap(spark: SparkSession, data_dir: str, applied_at_ms: int | None = None,
                  root: str | None = None) -> DataFrame:
    """Live replica rows of all seven tables built from the whole change log."""
    return build_replicas(spark, data_dir, root, applied_at_ms).live()


def cdc_op_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows per operation in each change-log table and in its replica."""
    store = build_replicas(spark, data_dir, root)
    return cdc.op_audit(_log(spark, data_dir), store.live())


def route_topics(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land each topic in its own log table (one folder per table); messages per table."""
    table = VersionedTable(spark, root or new_work_dir(spark, "log_tables"))
    table.commit(cdc.route_topics(_log(spark, data_dir)), partition_by=["log_table"])
    return table.read().groupBy("log_table").agg(F.count(F.lit(1)).alias("messages"))


def row_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every source row, with the time span in which it held.

    The flattened events are written below `root` first, as they are needed twice.
    """
    events = VersionedTable(spark, f"{root or new_work_dir(spark, 'history')}/events")
    events.commit(cdc.flatten_events(_log(spark, data_dir)))
    return cdc.row_history(events.read())


def typed_replica(spark: SparkSession, data_dir: str, spec: EntitySpec,
                  root: str | None = None) -> DataFrame:
    return replica_view(build_replicas(spark, data_dir, root, specs=[spec]).live(), spec)


def replica_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live products replica as a typed table."""
    return typed_replica(spark, data_dir, PRODUCTS)


def replica_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customers replica as a typed table."""
    return typed_replica(spark, data_dir, CUSTOMERS)


def replica_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live sellers replica as a typed table."""
    return typed_replica(spark, data_dir, SELLERS)


def replica_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live orders replica as a typed table."""
    return typed_replica(spark, data_dir, ORDERS)


def replica_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order items replica as a typed table."""
    return typed_replica(spark, data_dir, ITEMS)


def replica_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live payments replica as a typed table."""
    return typed_replica(spark, data_dir, PAYMENTS)


def replica_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live reviews replica as a typed table."""
    return typed_replica(spark, data_dir, REVIEWS)


def replica_reconcile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders keys missing on either side or differing, replica against snapshot.

    The differences are written as an audit table version below `root`.
    """
    root = root or new_work_dir(spark, "reconcile")
    store = build_replicas(spark, data_dir, f"{root}/replica", specs=[ORDERS])
    diffs = reconcile(replica_view(store.live(), ORDERS), read_entity(spark, data_dir, ORDERS),
                      ORDERS)
    audit = VersionedTable(spark, f"{root}/orders_audit")
    audit.commit(diffs)
    return audit.read()


def city_revenue_from_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          root: str | None = None) -> DataFrame:
    """Trailing 31-day city revenue computed from freshly built replicas."""
    rows = build_replicas(spark, data_dir, root, specs=[ORDERS, PAYMENTS, CUSTOMERS]).live()
    orders = replica_view(rows, ORDERS)
    return A.city_revenue(A.recent_orders(orders, as_of), replica_view(rows, PAYMENTS),
                          replica_view(rows, CUSTOMERS))


def category_sales_from_log(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            root: str | None = None) -> DataFrame:
    """Trailing 31-day category sales computed from freshly built replicas."""
    rows = build_replicas(spark, data_dir, root, specs=[ORDERS, ITEMS, PRODUCTS]).live()
    return A.category_sales(replica_view(rows, ITEMS), replica_view(rows, PRODUCTS),
                            read_entity(spark, data_dir, PRODUCT_CATEGORIES),
                            A.recent_orders(replica_view(rows, ORDERS), as_of))


def month_close(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Orders and revenue of every month as known when it ended, and as known now."""
    events = cdc.flatten_events(_log(spark, data_dir, [ORDERS, PAYMENTS], SHOP_LOG), dedupe=False, carry=("landed_at",))
    states = VersionedTable(spark, f"{root or new_work_dir(spark, 'month_close')}/states")
    states.commit(time_travel.monthly_states(events), partition_by=["table_name"])
    return time_travel.month_close(*[replica_view(states.read(), s, carry=("id", "since", "until")) for s in (ORDERS, PAYMENTS)])


def category_sales_as_sold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Monthly units and revenue per category that the products had when they were ordered."""
    events = VersionedTable(spark, f"{root or new_work_dir(spark, 'as_sold')}/events")
    events.commit(cdc.flatten_events(_log(spark, data_dir, [PRODUCTS], SHOP_LOG)))
    versions = replica_view(cdc.row_history(events.read()), PRODUCTS, carry=("id", "valid_from_ms", "valid_to_ms"))
    return time_travel.category_sales_as_sold(versions, read_entity(spark, data_dir, ORDERS), read_entity(spark, data_dir, ITEMS))


def repair_replicas(store: ReplicaStore, sources: list[tuple[EntitySpec, DataFrame]], root: str) -> DataFrame:
    """Bring replicas back in line with the tables they copy; the events that it took.

    The events are written as change-log messages below `root` and merged as the newest ones.
    Columns: table_name, id, op and after.
    """
    spark, live, repairs = store.log.spark, store.live(), VersionedTable(store.log.spark, f"{root}/repairs")
    events = [repair.repair_events(live, source, spec) for spec, source in sources]
    version = repairs.commit(reduce(DataFrame.unionByName, events).withColumn("seq", F.monotonically_increasing_id()))
    found = repairs.read(version)
    newest = store.stored().agg(F.max("ts_ms_cdc")).first()[0] or 0
    at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=max(now_ms(), newest + 1))
    messages = VersionedTable(spark, f"{root}/messages")
    store.merge(messages.read(messages.commit(change_messages(found, at, "repair"))))
    return found.select(cdc.table_of(F.col("topic")).alias("table_name"), "id", "op", "after")


def replica_repair(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Compare fresh replicas with the stored tables and repair them."""
    root, specs = root or new_work_dir(spark, "repair"), [CUSTOMERS, SELLERS, PRODUCTS, ORDERS, PAYMENTS]
    store = build_replicas(spark, data_dir, f"{root}/replica", specs=specs, table=SHOP_LOG)
    return repair_replicas(store, [(s, read_entity(spark, data_dir, s)) for s in specs], root)
