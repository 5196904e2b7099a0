"""Running record counts per target table while the record stream flows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from souk.operators.ingest import target_table
from souk.sources.versioned import VersionedTable
from souk.streaming.common import settings, with_trigger


def route_counts(records: DataFrame) -> DataFrame:
    """Streaming aggregate (table_name, records); its state is one row per table."""
    return (records.select(target_table(F.col("partition_key")).alias("table_name"))
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("records")))


def start_route_counts(records: DataFrame, out_root: str, checkpoint: str,
                       trigger: str | None = None,
                       available_now: bool = False) -> StreamingQuery:
    """Publish the complete counts as a new table version after every micro-batch.

    The counts live in the checkpointed state store, so a restart resumes them without
    counting any record twice. Records are counted where they are read, so the state gets a few
    rows at a time: it is kept in one part, as every part costs each micro-batch a write.
    """
    table = VersionedTable(records.sparkSession, out_root)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch, version=batch_id)

    writer = (route_counts(records).writeStream.outputMode("complete")
              .foreachBatch(publish).option("checkpointLocation", checkpoint))
    with settings(records.sparkSession, {"spark.sql.shuffle.partitions": "1"}):
        return with_trigger(writer, trigger, available_now).start()


def read_counts(spark, out_root: str) -> DataFrame | None:
    return VersionedTable(spark, out_root).read()
