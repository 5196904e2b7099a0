"""Typed views of live replicas, and reconciliation of a replica against a snapshot.

A view turns each live replica row's payload into the entity's declared columns. Fields
match by name ignoring case; a field that is absent, JSON null or not convertible gives
null, so a view never fails on odd payloads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import json_fields as J
from souk.schemas import EntitySpec


def replica_view(replica_live: DataFrame, spec: EntitySpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """The entity's typed columns from the payload of its live replica rows, after those in `carry`."""
    rows = replica_live.where(F.col("table_name") == spec.log_table)
    entries = J.lowered_entries(F.from_json("payload", "map<string,variant>"))
    fields = rows.select(*carry, entries.alias("_e"))
    return fields.select(*carry, *[J.typed(J.field(F.col("_e"), c), t, strict=False).alias(c)
                          for c, t in spec.columns])


def reconcile(replica: DataFrame, snapshot: DataFrame, spec: EntitySpec) -> DataFrame:
    """(key, status, differing_columns) for keys on one side only or with differing rows.

    status is 'replica_only', 'snapshot_only' or 'differs'; differing_columns counts the
    non-key columns that differ (null equal to null) and is null for one-sided keys.
    """
    if len(spec.key) != 1:
        raise ValueError("reconcile compares single-column keys")
    key = spec.key[0]
    others = [c for c in spec.column_names if c != key]
    r = replica.select([F.col(c).alias(f"r_{c}") for c in spec.column_names]).withColumn(
        "_r", F.lit(True))
    s = snapshot.select([F.col(c).alias(f"s_{c}") for c in spec.column_names]).withColumn(
        "_s", F.lit(True))
    j = r.join(s, F.col(f"r_{key}") == F.col(f"s_{key}"), "full_outer")
    diffs = reduce(lambda a, b: a + b, [
        F.when(F.col(f"r_{c}").eqNullSafe(F.col(f"s_{c}")), 0).otherwise(1) for c in others])
    in_r, in_s = F.col("_r").isNotNull(), F.col("_s").isNotNull()
    status = (F.when(in_r & ~in_s, "replica_only").when(in_s & ~in_r, "snapshot_only")
              .when(diffs > 0, "differs"))
    return (j.select(F.coalesce(F.col(f"r_{key}"), F.col(f"s_{key}")).alias(key),
                     status.alias("status"),
                     F.when(in_r & in_s, diffs).cast("int").alias("differing_columns"))
            .where(F.col("status").isNotNull()))
