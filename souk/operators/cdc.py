"""Change-data-capture: flatten captured change events and keep keyed replicas current.

A change log row is one landed message: a JSON metadata object whose `key` holds the source
row's primary key, and a JSON change event (bare, or wrapped as {"schema", "payload"}) with
`op`, `ts_ms`, `after` and `source` {file, pos, gtid, ts_ms}. Each message is parsed once
into a variant, so field access is binary navigation instead of repeated text parsing. Writing
a variant as text costs more than parsing it, so replicas do that for winning events only.

The replica keeps, per (table_name, id), the highest version among all events seen, ranked
by capture time, then log file, then log position, then log offset; a stored row wins an
exact tie, so a replayed batch changes nothing. Winning deletes stay stored as markers and
are hidden from readers, so a late, older update cannot resurrect a deleted row. The
ranking is an aggregation (max of a struct) rather than a window, so each map task reduces
its rows to one per key before the shuffle: a key holding a third of the log costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.schemas import LOG_TABLES, REPLICA_COLUMNS

MESSAGE_ID = ("topic", "topic_partition", "log_offset")
RANK = ("ts_ms_cdc", "sourcedb_binlog_file", "sourcedb_binlog_pos", "log_offset")
EVENT_COLUMNS = ("sourcedb_binlog_gtid", "sourcedb_binlog_file", "sourcedb_binlog_pos",
                 "payload", "cdc_operation", "cdc_source_info", "ts_ms_sourcedb", "ts_ms_cdc")
STORED_COLUMNS = REPLICA_COLUMNS + ("log_offset",)


def table_of(topic: Column) -> Column:
    """Source table of a topic named '<server>.<database>.<TABLE>'."""
    return F.element_at(F.split(topic, r"\."), -1)


def _present(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v)


def _is_object(v: Column, path: str = "$") -> Column:
    """Whether a JSON object is at `path`: nothing else can be read as a struct."""
    return F.try_variant_get(v, path, "struct<op variant>").isNotNull()


def _event_field(name: str, kind: str) -> Column:
    """A field of the event in `_items`: of its payload object when there is one, else of the whole."""
    get = lambda event: F.try_variant_get(F.col("_items"), f"{event}.{name}", kind)
    return F.when(F.col("_is_object"), F.when(F.col("_is_wrapped"), get("$[0].payload")).otherwise(get("$[0]")))


def parse_messages(change_log: DataFrame) -> DataFrame:
    """Adds table_name, the key (`_key`), the event's `_op` and what `_event_field` reads to each row.

    Each JSON column is parsed once, in its own projection; later steps navigate the
    parsed variants, so no expression re-parses the text.

    Parsers stop after the first value. So the content is parsed as the first item of an array
    that ends with the content's hash: text after the object would take the place of the hash.
    """
    text = F.col("record_content")
    hashed = change_log.withColumn("_hash", F.xxhash64(text))
    parsed = hashed.select(
        "*", F.try_parse_json("record_metadata").alias("_meta"),
        F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.col("_hash").cast("string"), F.lit("]"))).alias("_items"))
    items = F.col("_items")
    parts = parsed.select(
        *hashed.columns, "_items", F.try_variant_get("_meta", "$.key", "variant").alias("_key"),
        F.coalesce((F.try_variant_get(items, "$[1]", "bigint") == F.col("_hash")) & _is_object(items, "$[0]"),
                   F.lit(False)).alias("_is_object"),
        _is_object(items, "$[0].payload").alias("_is_wrapped"))
    return parts.select(
        "*", table_of(F.col("topic")).alias("table_name"), _is_object(F.col("_key")).alias("_has_key"),
        _event_field("op", "string").alias("_op"))


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Rows meeting `condition`, evaluated after everything `df` computes.

    Written as a generator (a flatMap) rather than a filter: a filter would be pushed
    below the projections and re-evaluate their JSON parsing inside the predicate.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), lambda _: condition)))


def unique_messages(change_log: DataFrame) -> DataFrame:
    """Identical landed copies collapse into one message."""
    return change_log.dropDuplicates(list(MESSAGE_ID))


def row_identity(change_log: DataFrame) -> DataFrame:
    """(table_name, topic_partition, log_offset, id, id_value) per message with a key.

    id is the key object as compact JSON with fields sorted by name (variant objects keep
    their fields sorted); id_value is the text of the key's only field, else null.
    """
    parsed = parse_messages(unique_messages(change_log))
    ids = parsed.select("table_name", "topic_partition", "log_offset", "_has_key",
                        F.to_json("_key").alias("id"))
    as_map = F.from_json(F.col("id"), "map<string,string>")
    keyed = keep_where(ids, F.col("_has_key"))
    return keyed.select("table_name", "topic_partition", "log_offset", "id",
                        F.when(F.size(as_map) == 1, F.map_values(as_map)[0]).alias("id_value"))


def dead_reason(parsed: DataFrame) -> Column:
    """Why a message cannot take part in replication, or null when it is a valid event."""
    return (F.when(~F.col("_has_key"), "no_key")
            .when(F.col("record_content").isNull(), "tombstone")
            .when(~F.col("_is_object"), "bad_json")
            .when(F.col("_op").isNull(), "no_op"))


def dead_events(change_log: DataFrame) -> DataFrame:
    """(table_name, topic_partition, log_offset, reason) for messages set aside."""
    parsed = parse_messages(unique_messages(change_log))
    reasons = parsed.select("table_name", "topic_partition", "log_offset",
                            dead_reason(parsed).alias("reason"))
    return keep_where(reasons, F.col("reason").isNotNull())


def _valid_events(change_log: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The columns of `flatten_events` per valid event, but `_after` and `_source` still parsed."""
    parsed = parse_messages(change_log)
    with_parts = parsed.select(
        "*", _event_field("after", "variant").alias("_after"), _event_field("source", "variant").alias("_source"),
        _event_field("ts_ms", "bigint").alias("ts_ms_cdc"), dead_reason(parsed).alias("_reason"))
    src = F.col("_source")
    flat = with_parts.select(
        *carry, "table_name", "topic_partition", "log_offset", F.to_json("_key").alias("id"),
        F.coalesce(F.try_variant_get(src, "$.gtid", "string"), F.lit(""))
        .alias("sourcedb_binlog_gtid"),
        F.coalesce(F.try_variant_get(src, "$.file", "string"), F.lit(""))
        .alias("sourcedb_binlog_file"),
        F.try_variant_get(src, "$.pos", "bigint").alias("sourcedb_binlog_pos"),
        F.col("_op").alias("cdc_operation"),
        F.try_variant_get(src, "$.ts_ms", "bigint").alias("ts_ms_sourcedb"),
        "ts_ms_cdc", "_after", "_source", "_hash", "_reason")
    return keep_where(flat, F.col("_reason").isNull()).drop("_reason")


def _with_texts(events: DataFrame, *columns: str) -> DataFrame:
    """`columns` and EVENT_COLUMNS of `_valid_events`, with payload and source info as JSON text."""
    # Names of a map's fields are written faster than those of a variant.
    as_map = lambda v: F.to_json(F.try_variant_get(F.col(v), "$", "map<string,variant>"))
    text = lambda v: F.when(_present(F.col(v)), F.coalesce(as_map(v), F.to_json(v)))
    texts = {"payload": text("_after"), "cdc_source_info": text("_source")}
    return events.select(*columns, *[texts[c].alias(c) if c in texts else c for c in EVENT_COLUMNS])


def flatten_events(change_log: DataFrame, dedupe: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """One flat row per valid event: identity, log position, payload, op and timestamps.

    dedupe=False skips collapsing landed copies, for callers that rank events anyway
    (copies tie on every ranking field and carry the same values). `carry` names columns of the
    log to keep.
    """
    events = _valid_events(unique_messages(change_log) if dedupe else change_log, carry)
    return _with_texts(events, *carry, "table_name", "topic_partition", "log_offset", "id")


def latest_per_key(events: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The winning version per (table_name, id); `extra` columns ride along and may rank.

    extra columns are compared after the four ranking fields, in the given order.
    """
    ranked = RANK + tuple(extra)
    carried = [c for c in events.columns if c not in ranked and c not in ("table_name", "id")]
    best = F.max(F.struct(*ranked, *carried)).alias("w")
    return events.groupBy("table_name", "id").agg(best).select("table_name", "id", "w.*")


def latest_events(change_log: DataFrame) -> DataFrame:
    """Latest valid event per source row over the whole log, deletes included.

    Of different events that tie on every ranking field, the hash of the text decides.
    """
    events = _valid_events(change_log)
    values = [c for c in events.columns if c not in ("table_name", "id", "topic_partition", "_hash")]
    best = F.max_by(F.struct(*values), F.struct(*RANK, "_hash")).alias("w")
    latest = events.groupBy("table_name", "id").agg(best).select("table_name", "id", "w.*")
    return _with_texts(latest, "table_name", "id", "log_offset").select("table_name", "id", *EVENT_COLUMNS, "log_offset")


def bootstrap(change_log: DataFrame, applied_at_ms: int) -> DataFrame:
    """Stored replica rows (winning deletes kept as markers) built from a whole log."""
    return latest_events(change_log).withColumn(
        "ts_ms_replica_sf", F.lit(applied_at_ms).cast("long")).select(*STORED_COLUMNS)


def merge(stored: DataFrame | None, change_log: DataFrame, applied_at_ms: int) -> DataFrame:
    """Stored replica rows after merging the valid events of a batch of log rows.

    Stored winners and delete markers compete with the new events: an older event changes
    nothing, a newer delete turns the row into a marker, a newer other op replaces all
    columns. On an exact tie the stored row stays, keeping its apply time.
    """
    new = bootstrap(change_log, applied_at_ms)
    if stored is None:
        return new
    both = (stored.select(*STORED_COLUMNS).withColumn("_stored", F.lit(1))
            .unionByName(new.withColumn("_stored", F.lit(0))))
    return latest_per_key(both, extra=("_stored",)).select(*STORED_COLUMNS)


def live(stored: DataFrame) -> DataFrame:
    """What readers see: stored rows minus delete markers, in the replica's columns."""
    return stored.where(F.col("cdc_operation") != "d").select(*REPLICA_COLUMNS)


def row_history(events: DataFrame, slice_ms: int = 86_400_000) -> DataFrame:
    """Every version of every source row, with the time span in which it held.

    `events` are flat events (`flatten_events`), each once; they are read twice. Columns: table_name, id, version (1, 2, ... by capture time, then log file, position and
    offset), valid_from_ms, valid_to_ms (the key's next event, null if there is none),
    cdc_operation, is_current and payload. A delete ends a version and gives none.

    A key's events are numbered within slices of `slice_ms` of capture time, and the slices among
    each other, so that no task sorts all events of a key that holds a large part of the log.
    """
    cut = ["table_name", "id", "slice"]
    events = events.withColumn("slice", F.floor(F.col("ts_ms_cdc") / slice_ms))
    within = Window.partitionBy(*cut).orderBy(*[F.asc_nulls_first(c) for c in RANK])
    shown = F.col("cdc_operation") != "d"
    placed = events.select(
        *cut, "ts_ms_cdc", "cdc_operation", "payload", shown.alias("shown"), F.lead(F.struct("ts_ms_cdc")).over(within).alias("next"),
        F.count_if(shown).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("place"))
    among = Window.partitionBy("table_name", "id").orderBy(F.asc_nulls_first("slice"))
    slices = (events.groupBy(*cut).agg(F.count_if(shown).alias("versions"), F.min("ts_ms_cdc").alias("first"))
              .select(*[F.col(c).alias(f"of_{c}") for c in cut], F.lead(F.struct("first")).over(among).alias("later"),
                      F.coalesce(F.sum("versions").over(among.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier")))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in cut]
    following = F.coalesce(F.col("next.ts_ms_cdc"), F.when(F.col("next").isNull(), F.col("later.first")))
    return placed.join(slices, same).where("shown").select(
        "table_name", "id", (F.col("earlier") + F.col("place")).alias("version"), F.col("ts_ms_cdc").alias("valid_from_ms"),
        following.alias("valid_to_ms"), "cdc_operation", (F.col("next").isNull() & F.col("later").isNull()).alias("is_current"), "payload")


def op_audit(change_log: DataFrame, replica_live: DataFrame) -> DataFrame:
    """(cdc_operation, n, table_name): rows per op in each log table and in its replica.

    Log side counts every landed row, copies and tombstones included, under the op read
    from the event (null when there is none); replica side counts live rows.
    """
    parsed = parse_messages(change_log)
    log_side = (parsed.groupBy("table_name", F.col("_op").alias("cdc_operation"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select("cdc_operation", "n",
                        F.concat("table_name", F.lit("_CDC")).alias("table_name")))
    replica_side = (replica_live.groupBy("table_name", "cdc_operation")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .select("cdc_operation", "n",
                            F.concat(F.lit("REPLICA_"), "table_name").alias("table_name")))
    return log_side.unionByName(replica_side).orderBy("table_name", "cdc_operation")


def replica_lag(change_log: DataFrame, stored: DataFrame) -> DataFrame:
    """(table_name, newest_logged_ms, newest_applied_ms, lag_ms) per source table.

    How far the newest change in the stored replica rows, delete markers included, trails the
    newest valid event of the log, by capture time. Null where nothing was applied yet.
    """
    none = F.lit(None).cast("long")
    logged = flatten_events(change_log, dedupe=False).select(
        "table_name", F.col("ts_ms_cdc").alias("logged"), none.alias("applied"))
    applied = stored.select("table_name", none.alias("logged"), F.col("ts_ms_cdc").alias("applied"))
    newest = logged.unionByName(applied).groupBy("table_name").agg(
        F.max("logged").alias("newest_logged_ms"), F.max("applied").alias("newest_applied_ms"))
    return newest.withColumn("lag_ms", F.col("newest_logged_ms") - F.col("newest_applied_ms"))


def log_table_of(topic: Column) -> Column:
    """'<TABLE>_CDC' for topics of the captured tables, else null."""
    t = table_of(topic)
    return F.when(t.isin(*LOG_TABLES), F.concat(t, F.lit("_CDC")))


def route_topics(change_log: DataFrame) -> DataFrame:
    """Every landed row with the log table its topic maps to (rows of unknown topics drop)."""
    return change_log.withColumn("log_table", log_table_of(F.col("topic"))).where(
        F.col("log_table").isNotNull())


def change_feed(old: DataFrame, new: DataFrame, key: str, version_ms: int) -> DataFrame:
    """(key, op, before, after, ts_ms): create, update and delete events from two snapshots.

    Rows compare on every column with null equal to null; unchanged rows give nothing.
    before and after are the old and new rows as JSON objects with nulls written out.
    """
    cols = [c for c in old.columns]
    o = old.select([F.col(c).alias(f"o_{c}") for c in cols]).withColumn("_in_old", F.lit(True))
    n = new.select([F.col(c).alias(f"n_{c}") for c in cols]).withColumn("_in_new", F.lit(True))
    joined = o.join(n, F.col(f"o_{key}") == F.col(f"n_{key}"), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    in_old, in_new = F.col("_in_old").isNotNull(), F.col("_in_new").isNotNull()
    op = F.when(in_old & in_new, F.when(~same, "u")).when(in_new, "c").otherwise("d")
    opts = {"ignoreNullFields": "false"}
    before = F.when(in_old, F.to_json(F.struct(*[F.col(f"o_{c}").alias(c) for c in cols]), opts))
    after = F.when(in_new, F.to_json(F.struct(*[F.col(f"n_{c}").alias(c) for c in cols]), opts))
    return (joined.select(F.coalesce(F.col(f"o_{key}"), F.col(f"n_{key}")).alias(key),
                          op.alias("op"), before.alias("before"), after.alias("after"),
                          F.lit(version_ms).cast("long").alias("ts_ms"))
            .where(F.col("op").isNotNull()))


def apply_change_feed(old: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """`old` with the feed's events applied: the inverse of `change_feed`."""
    schema = old.schema
    kept = old.join(feed.select(key), key, "left_anti")
    changed = (feed.where(F.col("op") != "d")
               .select(F.from_json("after", schema).alias("r")).select("r.*"))
    return kept.unionByName(changed)


# Reference SQL (DuckDB) for the message-level queries and the audit. The event is the
# payload object when there is one, else the whole content; ids are rebuilt from the key
# object with its fields sorted by name.
_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM change_log),
j AS (
  SELECT *, string_split(topic, '.')[-1] AS table_name,
         CASE WHEN json_valid(record_metadata) THEN json_extract(record_metadata, '$.key') END AS k,
         record_content IS NOT NULL AND json_valid(record_content)
           AND json_type(record_content) = 'OBJECT' AS is_object
  FROM m),
e AS (
  SELECT *, k IS NOT NULL AND json_type(k) <> 'NULL' AS has_key,
         CASE WHEN is_object THEN CASE WHEN json_type(record_content, '$.payload') = 'OBJECT'
              THEN json_extract(record_content, '$.payload') ELSE json(record_content) END END AS ev
  FROM j)
SELECT *, json_extract_string(ev, '$.op') AS op,
       CASE WHEN has_key AND json_type(k) = 'OBJECT' THEN '{' || array_to_string(list_transform(
         list_sort(json_keys(k)), lambda x: to_json(x) || ':' ||
         CAST(json_extract(k, '$."' || x || '"') AS VARCHAR)), ',') || '}' END AS id
FROM e
"""

DEAD_EVENTS_SQL = """
SELECT table_name, topic_partition, log_offset,
       CASE WHEN NOT has_key THEN 'no_key' WHEN record_content IS NULL THEN 'tombstone'
            WHEN NOT is_object THEN 'bad_json' WHEN op IS NULL THEN 'no_op' END AS reason
FROM (""" + _MESSAGES_SQL + """)
WHERE NOT has_key OR record_content IS NULL OR NOT is_object OR op IS NULL
"""

ROW_IDENTITY_SQL = """
SELECT table_name, topic_partition, log_offset, id,
       CASE WHEN len(json_keys(k)) = 1 THEN json_extract_string(k, '$."' || json_keys(k)[1] || '"')
       END AS id_value
FROM (""" + _MESSAGES_SQL + """)
WHERE has_key
"""

OP_AUDIT_SQL = """
WITH log_ops AS (
  SELECT string_split(topic, '.')[-1] AS t,
         CASE WHEN record_content IS NOT NULL AND json_valid(record_content)
                   AND json_type(record_content) = 'OBJECT' THEN
              CASE WHEN json_type(record_content, '$.payload') = 'OBJECT'
                   THEN json_extract_string(record_content, '$.payload.op')
                   ELSE json_extract_string(record_content, '$.op') END END AS op
  FROM change_log),
valid AS (
  SELECT table_name, id, log_offset, op,
         TRY_CAST(json_extract(ev, '$.ts_ms') AS BIGINT) AS ts,
         COALESCE(json_extract_string(ev, '$.source.file'), '') AS file,
         TRY_CAST(json_extract(ev, '$.source.pos') AS BIGINT) AS pos
  FROM (""" + _MESSAGES_SQL + """)
  WHERE has_key AND is_object AND op IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY table_name, id ORDER BY ts DESC NULLS LAST,
         file DESC NULLS LAST, pos DESC NULLS LAST, log_offset DESC) AS rn
  FROM valid)
SELECT op AS cdc_operation, CAST(COUNT(*) AS BIGINT) AS n, t || '_CDC' AS table_name
FROM log_ops GROUP BY t, op
UNION ALL
SELECT op, CAST(COUNT(*) AS BIGINT), 'REPLICA_' || table_name
FROM ranked WHERE rn = 1 AND op <> 'd' GROUP BY table_name, op
ORDER BY table_name, cdc_operation NULLS FIRST
"""

ROUTE_TOPICS_SQL = """
SELECT string_split(topic, '.')[-1] || '_CDC' AS log_table, CAST(COUNT(*) AS BIGINT) AS messages
FROM change_log
WHERE string_split(topic, '.')[-1] IN ('CUSTOMERS', 'ORDERS', 'SELLERS', 'ITEMS', 'PRODUCTS',
                                       'PAYMENTS', 'REVIEWS')
GROUP BY 1
"""
