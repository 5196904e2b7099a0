"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from souk.session import new_work_dir


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below spark.checkpoint.dir and read it back.

    This cuts the lineage, so a lost executor costs only a re-read, and it tells Spark the
    table's real size: a later join broadcasts it only when it is below
    spark.sql.autoBroadcastJoinThreshold and shuffles otherwise.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    schema = df.schema
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)
