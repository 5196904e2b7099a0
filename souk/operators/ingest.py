"""Ingest of the multiplexed record stream into typed entity tables, with a quarantine.

Each record carries a routing key (the target table, in any letter case) and a base64
payload holding one JSON object. A record is loaded, or rejected with the first reason
that applies, in this order:

  unknown_table  routing key null or not a target table
  bad_base64     payload not standard padded base64
  bad_json       bytes not UTF-8 text of exactly one JSON object
  null_key       a key field absent or null
  bad_type       a value not of its column's type (ints integral, strings JSON strings,
                 timestamps 'YYYY-MM-DD HH:MM:SS' with optional 'T' and 'Z', and on
                 request with a fraction '.ffffff')
  too_long       text over 255 characters (states over 5)
  duplicate_key  key already stored, or loaded from a record with a lower seq

Fields match columns ignoring case, extra fields are ignored and absent ones are null (an
absent reward_points is 0). All records are decoded in one pass, in which the rules of each
column apply to the tables that have it. Uniqueness is decided per key with a partial
aggregation (the lowest seq wins), then matched back by seq, so a hot key is reduced map-side
and no task holds a whole key group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.functions import json_fields as J
from souk.functions.codec import decode_base64_text, is_base64
from souk.functions.dates import wallclock_text
from souk.schemas import CUSTOMERS, ENTITIES, EntitySpec

TARGETS = tuple(e.name for e in ENTITIES)
REASONS = ("unknown_table", "bad_base64", "bad_json", "null_key", "bad_type", "too_long",
           "duplicate_key")
OUTCOME_COLUMNS = ("seq", "partition_key", "data", "table_name", "reason")


def target_table(partition_key: Column) -> Column:
    """The routing key lower-cased when it names a target table, else null."""
    k = F.lower(partition_key)
    return F.when(k.isin(*TARGETS), k)


def with_target(records: DataFrame) -> DataFrame:
    return records.withColumn("table_name", target_table(F.col("partition_key")))


def decode_records(records: DataFrame) -> DataFrame:
    """(seq, partition_key, decoded, is_object) for every record, unchanged otherwise."""
    decoded = decode_base64_text(F.col("data"))
    return records.select(
        "seq", "partition_key", decoded.alias("decoded"),
        F.coalesce(J.parse_object(decoded).isNotNull(), F.lit(False)).alias("is_object"))


def route(records: DataFrame) -> dict[str, DataFrame]:
    """One record set per target table, in the stream's columns plus table_name."""
    routed = with_target(records)
    return {t: routed.where(F.col("table_name") == t) for t in TARGETS}


def route_counts(records: DataFrame) -> DataFrame:
    """(table_name, records): records per target table, null for null or unknown keys."""
    return with_target(records).groupBy("table_name").agg(F.count(F.lit(1)).alias("records"))


def batch_counts(records: DataFrame) -> DataFrame:
    """(batch_id, table_name, records, raw_keys) per delivery batch and target table.

    raw_keys counts distinct routing keys exactly as written (null is no value).
    """
    return with_target(records).groupBy("batch_id", "table_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition_key").alias("raw_keys"))


def key_json(spec: EntitySpec) -> Column:
    """A key's identity as text, equal for equal typed key values."""
    return F.to_json(F.struct(*[F.col(c) for c in spec.key]))


def entity_columns(specs=ENTITIES) -> dict[str, T.DataType]:
    """Every column of the given tables and its type; a name means the same in all of them."""
    return {c: dtype for s in specs for c, dtype in s.columns}


def conform(records: DataFrame, specs=ENTITIES, fractions: bool = False, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its typed columns and the first failing check, before uniqueness.

    Columns: seq, partition_key, data, table_name, reason (null if no check fails), the columns
    of all tables (null where the record's table has no such column) and key_json. Works on
    streams too. fractions: whether timestamps may have a fraction of a second. carried: further
    columns of the records to keep.
    """
    table, columns = F.col("table_name"), entity_columns(specs)
    any_of = lambda conditions: reduce(Column.__or__, conditions, F.lit(False))
    in_table = {c: table.isin(*[s.name for s in specs if c in s.column_names]) for c in columns}
    record = ("seq", "partition_key", "data", "table_name", *carried)
    decoded = decode_base64_text(F.col("data"))
    # One projection per step, so that no expression is computed again for each use.
    texts = with_target(records).select(*record, is_base64(F.col("data")).alias("_b64"), decoded.alias("_text"))
    parsed = texts.select(*record, "_b64", J.parse_object(F.col("_text")).alias("_obj"))
    checked = (*record, "_b64", F.col("_obj").isNotNull().alias("_object"))
    entries = parsed.select(*checked, J.lowered_entries(F.col("_obj")).alias("_e"))
    values = entries.select(*record, "_b64", "_object", *[
        F.when(in_table[c], J.field(F.col("_e"), c)).alias(f"_v_{c}") for c in columns])
    typed = values.select("*", *[J.typed(F.col(f"_v_{c}"), dtype, strict=True, fractions=fractions).alias(f"_t_{c}")
                                 for c, dtype in columns.items()])

    missing = {c: J.is_missing(F.col(f"_v_{c}")) for c in columns}
    limits = {c: s.text_limit(c) for s in specs for c, dtype in s.columns if isinstance(dtype, T.StringType)}
    reason = (F.when(table.isNull() | ~table.isin(*[s.name for s in specs]), "unknown_table")
              .when(~F.coalesce("_b64", F.lit(False)), "bad_base64").when(~F.col("_object"), "bad_json")
              .when(any_of((table == s.name) & any_of(missing[c] for c in s.key) for s in specs), "null_key")
              .when(any_of(~missing[c] & F.col(f"_t_{c}").isNull() for c in columns), "bad_type")
              .when(any_of(F.coalesce(F.length(f"_t_{c}") > n, F.lit(False)) for c, n in limits.items()), "too_long"))
    defaults = {c: value for s in specs for c, value in s.defaults.items()}
    column = lambda c: (F.when(in_table[c] & F.col(f"_v_{c}").isNull(), F.lit(defaults[c]).cast(columns[c]))
                        .otherwise(F.col(f"_t_{c}")) if c in defaults else F.col(f"_t_{c}"))
    # A generator: filters on its output are not pushed down, which would compute all again in them.
    rows = typed.select(F.inline(F.array(F.struct(*record, reason.alias("reason"), *[column(c).alias(c) for c in columns]))))
    key = F.coalesce(*[F.when(table == s.name, key_json(s)) for s in specs])
    return rows.select("*", key.alias("key_json"))


def stored_keys(stored: dict[str, DataFrame], specs=ENTITIES) -> DataFrame:
    """(table_name, key_json) of every stored row of the given tables."""
    parts = [stored[s.name].select(F.lit(s.name).alias("table_name"),
                                   key_json(s).alias("key_json")) for s in specs]
    return reduce(DataFrame.unionByName, parts)


def decide(judged: DataFrame, stored: DataFrame) -> DataFrame:
    """The conformed records after the uniqueness check; loaded ones have no reason.

    stored: (table_name, key_json) of the rows already in the tables. `judged` is read twice
    (keys, then rows); callers should persist it.
    """
    on = ["table_name", "key_json"]
    firsts = judged.where(F.col("reason").isNull()).groupBy(*on).agg(F.min("seq").alias("seq"))
    winners = firsts.join(stored, on, "left_anti").select("seq", F.lit(True).alias("_first"))
    late = F.when(F.col("_first").isNull(), F.lit("duplicate_key"))
    return (judged.drop("key_json").join(winners, "seq", "left")
            .withColumn("reason", F.coalesce("reason", late)).drop("_first"))


def ingest(records: DataFrame, stored: dict[str, DataFrame], specs=ENTITIES, fractions: bool = False) -> DataFrame:
    """Every record with its verdict, given the rows already in the tables."""
    return decide(conform(records, specs, fractions), stored_keys(stored, specs))


def loaded_rows(rows: DataFrame, spec: EntitySpec) -> DataFrame:
    """(seq, typed columns) of the records loaded into `spec`'s table."""
    return rows.where((F.col("table_name") == spec.name) & F.col("reason").isNull()).select("seq", *spec.column_names)


def landing_rows(rows: DataFrame, quarantine: str, place: str) -> DataFrame:
    """The judged records with a column `place`: their table if loaded, else `quarantine`.

    Loaded records keep their typed columns and not the payload that these came from.
    """
    loaded = F.col("reason").isNull()
    return rows.withColumns({place: F.when(loaded, F.col("table_name")).otherwise(quarantine),
                             **{c: F.when(~loaded, F.col(c)) for c in ("partition_key", "data")}})


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """(seq, table_name, outcome, reason) per record."""
    return outcomes.select(
        "seq", "table_name",
        F.when(F.col("reason").isNull(), "loaded").otherwise("rejected").alias("outcome"),
        "reason")


def quarantine_summary(outcomes: DataFrame) -> DataFrame:
    """(table_name, reason, rejected): rejected records per target table and reason."""
    return (outcomes.where(F.col("reason").isNotNull())
            .groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rejected")))


def append_customers(records: DataFrame, customers: DataFrame) -> DataFrame:
    """(seq, customer_id, accepted, typed customer columns) for customer candidates.

    Candidates route to customers and decode to one object whose customer_id is a JSON
    string. Accepted: the id is not stored and no candidate with a lower seq has it.
    Other fields are typed leniently for the append and are not checked.
    """
    spec = CUSTOMERS
    routed = with_target(records).where(F.col("table_name") == spec.name)
    entries = J.lowered_entries(J.parse_object(decode_base64_text(F.col("data"))))
    staged = routed.select("seq", entries.alias("_e"))
    cols = []
    for c, dt_ in spec.columns:
        v = J.field(F.col("_e"), c)
        col = J.typed(v, dt_, strict=(c == "customer_id"))
        if c in spec.defaults:
            col = F.when(v.isNull(), F.lit(spec.defaults[c]).cast(dt_)).otherwise(col)
        cols.append(col.alias(c))
    cands = staged.select("seq", *cols).where(F.col("customer_id").isNotNull())
    firsts = cands.groupBy("customer_id").agg(F.min("seq").alias("seq"))
    winners = firsts.join(customers.select("customer_id"), "customer_id", "left_anti").select(
        "seq", F.lit(True).alias("accepted"))
    return cands.join(winners, "seq", "left").select(
        "seq", "customer_id", F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        *[c for c in spec.column_names if c != "customer_id"])


def multiplex(tables: dict[str, DataFrame]) -> DataFrame:
    """(partition_key, data): one JSON record per row of each table, keyed by stream name.

    Nulls are written as JSON null and timestamps as 'YYYY-MM-DD HH:MM:SS' (with the
    fraction when there is one), so typing a record by its table's schema gives the row.
    """
    parts = []
    for name, df in tables.items():
        cols = [wallclock_text(F.col(f.name)).alias(f.name)
                if f.dataType.simpleString().startswith("timestamp") else F.col(f.name)
                for f in df.schema.fields]
        parts.append(df.select(F.lit(name).alias("partition_key"),
                               F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
                               .alias("data")))
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB) for the routing counts, over the stored record table.
_TARGET_SQL = ("CASE WHEN lower(partition_key) IN ("
               + ", ".join(f"'{t}'" for t in TARGETS) + ") THEN lower(partition_key) END")

ROUTE_COUNTS_SQL = f"""
SELECT {_TARGET_SQL} AS table_name, CAST(COUNT(*) AS BIGINT) AS records
FROM stream_records GROUP BY 1
"""

BATCH_COUNTS_SQL = f"""
SELECT batch_id, {_TARGET_SQL} AS table_name, CAST(COUNT(*) AS BIGINT) AS records,
       CAST(COUNT(DISTINCT partition_key) AS BIGINT) AS raw_keys
FROM stream_records GROUP BY 1, 2
"""

DECODE_RECORDS_SQL = """
WITH d AS (
  SELECT seq, partition_key,
         CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
              THEN try(decode(from_base64(data))) END AS decoded
  FROM stream_records)
SELECT seq, partition_key, decoded,
       CASE WHEN decoded IS NOT NULL AND json_valid(decoded)
            THEN json_type(decoded) = 'OBJECT' ELSE false END AS is_object
FROM d
"""

# Reference SQL (DuckDB) for the typed load of product categories: strict base64, one JSON
# object, fields matched ignoring case (last wins), JSON strings only, at most 255
# characters, then the first arrival per name among valid records unless already stored.
LOAD_CATEGORIES_SQL = """
WITH r AS (
  SELECT seq, data FROM stream_records WHERE lower(partition_key) = 'product_categories'),
d AS (
  SELECT seq, CASE WHEN regexp_full_match(data, '[A-Za-z0-9+/]*={0,2}') AND length(data) % 4 = 0
                   THEN try(decode(from_base64(data))) END AS t
  FROM r),
o AS (
  SELECT seq, json(t) AS j FROM d
  WHERE t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'),
f AS (
  SELECT seq, j,
         list_filter(json_keys(j), lambda k: lower(k) = 'product_category_name')[-1] AS k1,
         list_filter(json_keys(j), lambda k: lower(k) = 'product_category_name_english')[-1] AS k2
  FROM o),
v AS (
  SELECT seq, json_extract(j, '$."' || k1 || '"') AS v1, json_extract(j, '$."' || k2 || '"') AS v2
  FROM f),
typed AS (
  SELECT seq, json_extract_string(v1, '$') AS s1,
         CASE WHEN v2 IS NOT NULL AND json_type(v2) = 'VARCHAR' THEN json_extract_string(v2, '$') END AS s2
  FROM v
  WHERE v1 IS NOT NULL AND json_type(v1) = 'VARCHAR'
    AND (v2 IS NULL OR json_type(v2) IN ('NULL', 'VARCHAR'))),
valid AS (
  SELECT * FROM typed WHERE length(s1) <= 255 AND coalesce(length(s2), 0) <= 255),
firsts AS (SELECT s1, min(seq) AS seq FROM valid GROUP BY s1)
SELECT valid.seq, valid.s1 AS product_category_name, valid.s2 AS product_category_name_english
FROM valid JOIN firsts ON valid.seq = firsts.seq
WHERE NOT EXISTS (SELECT 1 FROM product_categories p WHERE p.product_category_name = valid.s1)
"""
