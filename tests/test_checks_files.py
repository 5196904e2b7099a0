"""Column checks, file sources, publishing tables as a record stream, typed replica views."""

import json
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import checks as C
from souk.operators import ingest as I
from souk.operators.replica_views import replica_view
from souk.plans import checks, replication
from souk.schemas import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from souk.sources.tables import read_entity
from tests import brute


def test_checks_on_one_and_null(spark):
    df = spark.createDataFrame([(1,), (None,)], "id int")
    assert C.check_unique(df, ["id"]).count() == 0
    assert C.check_not_null(df, "id").count() == 1


def test_entity_key_checks_against_python(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        got = {(r.table_name, r.check_name): (r.failures, r.passed)
               for r in checks.entity_key_checks(spark, d).collect()}
        for spec in ENTITIES:
            keys = [tuple(r[c] for c in spec.key) for r in brute.rows(f"{d}/{spec.stored}.parquet")]
            full = [k for k in keys if None not in k]
            dup = len({k for k in full if full.count(k) > 1})
            nulls = len(keys) - len(full)
            assert got[(spec.stored, "unique")] == (dup, dup == 0)
            assert got[(spec.stored, "not_null")] == (nulls, nulls == 0)


def _write(path, text, newline=""):
    with open(path, "w", encoding="utf-8", newline=newline) as f:
        f.write(text)


def test_multiplex_round_trip(spark, sf001):
    tables = {s.name: read_entity(spark, sf001, s) for s in ENTITIES}
    records = I.multiplex(tables)
    for spec in ENTITIES:
        mine = records.where(F.col("partition_key") == spec.name)
        typed = mine.select(F.from_json("data", "map<string,string>").alias("m")).select(
            [F.col("m")[c].cast(t).alias(c) for c, t in spec.columns])
        assert typed.exceptAll(tables[spec.name]).count() == 0
        assert tables[spec.name].exceptAll(typed).count() == 0


def test_replica_views_match_python(spark, data_root):
    d = f"{data_root}/odd"
    live = {k: f for k, f in brute.latest(brute.valid_events(d)).items()
            if f["cdc_operation"] != "d"}
    rows = replication.build_replicas(spark, d).live()
    for spec in (PRODUCTS, ORDERS, CUSTOMERS):
        got = sorted((tuple(r) for r in replica_view(rows, spec).collect()), key=repr)
        want = []
        for (table, _), f in live.items():
            if table != spec.log_table:
                continue
            p = f["payload"] if isinstance(f["payload"], dict) else {}
            vals = []
            for c, t in spec.columns:
                hits = [v for k, v in p.items() if k.lower() == c]
                v = hits[-1] if hits else None
                kind = t.simpleString()
                if v is None or isinstance(v, bool) and kind != "string":
                    vals.append(None)
                elif kind == "string":
                    vals.append(v if isinstance(v, str) else json.dumps(v))
                else:
                    ok, tv = brute.convert(v, kind)
                    vals.append(tv if ok else None)
            want.append(tuple(vals))
        assert got == sorted(want, key=repr), spec.name


def test_bulk_append_first_arrival_and_stored_keys_win(spark, sf001):
    judged = I.append_customers(brute_records(spark, sf001), read_entity(spark, sf001, CUSTOMERS))
    stored = {r["customer_id"] for r in brute.rows(f"{sf001}/customers.parquet")}
    seen, want = set(), {}
    for r in sorted(brute.rows(f"{sf001}/stream_records.parquet"), key=lambda r: r["seq"]):
        if (r["partition_key"] or "").lower() != "customers":
            continue
        raw = brute.strict_b64(r["data"])
        try:
            pairs = brute.parse_obj(raw.decode("utf-8")) if raw is not None else None
        except UnicodeDecodeError:
            pairs = None
        if pairs is None:
            continue
        state, cid = brute.lookup(pairs, "customer_id")
        if not isinstance(cid, str):
            continue
        want[r["seq"]] = (cid, cid not in stored and cid not in seen)
        seen.add(cid)
    got = {r.seq: (r.customer_id, r.accepted) for r in judged.collect()}
    assert got == want


def brute_records(spark, d):
    return spark.read.parquet(f"{d}/stream_records.parquet")


def test_reconcile_statuses(spark):
    import datetime as dt
    from souk.operators.replica_views import reconcile
    t = dt.datetime(2026, 1, 1, 10, 0, 0)
    # made-up orders on both sides
    replica = spark.createDataFrame([
        ("same", "c", "delivered", t, None, None, None, None),
        ("diff", "c", "shipped", t, None, None, None, None),
        ("only_r", "c", None, None, None, None, None, None)], ORDERS.schema)
    snapshot = spark.createDataFrame([
        ("same", "c", "delivered", t, None, None, None, None),
        ("diff", "c", "delivered", t + dt.timedelta(microseconds=1), None, None, None, None),
        ("only_s", None, None, None, None, None, None, None)], ORDERS.schema)
    got = {(r.order_id, r.status, r.differing_columns)
           for r in reconcile(replica, snapshot, ORDERS).collect()}
    assert got == {("diff", "differs", 2), ("only_r", "replica_only", None),
                   ("only_s", "snapshot_only", None)}
    assert reconcile(snapshot, snapshot, ORDERS).count() == 0
