"""Daily revenue per customer city, kept current while changes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.cdc import table_of
from souk.operators.replica_views import replica_view
from souk.operators.warehouse import place_sales
from souk.plans.replication import ReplicaStore, now_ms
from souk.schemas import CUSTOMERS, ORDERS, PAYMENTS
from souk.sources.versioned import VersionedTable
from souk.streaming.common import with_trigger
from souk.streaming.replica import MERGE_TRIGGER

SOURCES = (ORDERS, PAYMENTS, CUSTOMERS)


def start_city_revenue(change_log: DataFrame, root: str, checkpoint: str, trigger: str | None = MERGE_TRIGGER,
                       available_now: bool = False) -> StreamingQuery:
    """Publish (sales_date, customer_city, orders, revenue) after every micro-batch.

    A micro-batch is merged into replicas below `root`, and the report is computed from them anew.
    So any late change corrects earlier days, and a micro-batch that is repeated after a stop
    changes nothing. `read_city_revenue` gives the latest report.
    """
    store, reports = ReplicaStore(change_log.sparkSession, f"{root}/replica"), VersionedTable(change_log.sparkSession, f"{root}/report")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, now_ms(), version=batch_id)
        rows = store.live()
        reports.commit(place_sales(*[replica_view(rows, s) for s in SOURCES], "customer_city"), version=batch_id)

    wanted = change_log.where(table_of(F.col("topic")).isin(*[s.log_table for s in SOURCES]))
    writer = wanted.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def read_city_revenue(spark, root: str) -> DataFrame | None:
    return VersionedTable(spark, f"{root}/report").read()
