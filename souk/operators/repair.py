"""Finds where a replica departs from the table it copies, as the events that would mend it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators.capture import TOPICS, row_id, row_image
from souk.operators.replica_views import replica_view
from souk.schemas import EntitySpec


def _as_logged(source: DataFrame, spec: EntitySpec) -> DataFrame:
    """The source as change events can carry it: whole seconds, and no NaN or infinities."""
    def value(name, dtype):
        if dtype == T.TimestampNTZType():
            return F.substring(F.col(name).cast("string"), 1, 19).cast(dtype)
        if dtype == T.DoubleType():
            return F.when(F.abs(name) < float("inf"), F.col(name))
        return F.col(name)
    return source.select([value(c, t).alias(c) for c, t in spec.columns])


def repair_events(live: DataFrame, source: DataFrame, spec: EntitySpec) -> DataFrame:
    """(topic, id, op, after) for every row that is missing in, left over in or different from `live`.

    op is c, d or u; after is the source row as JSON, null for d. Nulls equal each other.
    """
    row = F.struct(*spec.column_names)
    rows = _as_logged(source, spec).select(row_id(spec).alias("id"), row_image(spec).alias("after"), row.alias("row"))
    copies = replica_view(live, spec, carry=("id",)).select(F.col("id").alias("copy_id"), row.alias("copy"))
    same = reduce(lambda a, b: a & b, [F.col(f"row.{c}").eqNullSafe(F.col(f"copy.{c}")) for c in spec.column_names])
    op = F.when(F.col("copy_id").isNull(), "c").when(F.col("id").isNull(), "d").when(~same, "u")
    joined = rows.join(copies, F.col("id") == F.col("copy_id"), "full_outer")
    return joined.select(F.lit(TOPICS + spec.log_table).alias("topic"), F.coalesce("id", "copy_id").alias("id"),
                         op.alias("op"), "after").where(F.col("op").isNotNull())
