"""Scans of the stored snapshot tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.schemas import EntitySpec


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A stored table as written; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(data_dir, table))


def read_entity(spark: SparkSession, data_dir: str, spec: EntitySpec) -> DataFrame:
    """A stored entity table with exactly its declared columns and types."""
    df = read_table(spark, data_dir, spec.stored)
    return conform_columns(df, spec)


def conform_columns(df: DataFrame, spec: EntitySpec) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types."""
    return df.select([F.col(c).cast(t).alias(c) for c, t in spec.columns])
