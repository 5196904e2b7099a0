"""Change capture against a row-by-row Python version, and the merge laws."""

import json

import pytest
from pyspark.sql import functions as F

from souk.operators import cdc
from souk.plans import replication as P
from souk.sources.tables import read_table
from tests import brute


def _j(text):
    return None if text is None else json.loads(text)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def log_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_dead_and_valid_partition_the_messages(spark, log_dir):
    msgs = brute.messages(log_dir)
    want = {(r["topic"].split(".")[-1], r["topic_partition"], r["log_offset"]):
            brute.dead_reason(r) for r in msgs}
    dead = {(r[0], r[1], r[2]): r[3] for r in P.cdc_dead_events(spark, log_dir).collect()}
    flat = P.cdc_flatten(spark, log_dir).collect()
    assert dead == {k: v for k, v in want.items() if v is not None}
    assert {(r["table_name"], r["topic_partition"], r["log_offset"]) for r in flat} == \
        {k for k, v in want.items() if v is None}


def test_flatten_matches_python(spark, log_dir):
    want = {(f["table_name"], f["topic_partition"], f["log_offset"]): f
            for f in brute.valid_events(log_dir)}
    for r in P.cdc_flatten(spark, log_dir).collect():
        w = want[(r["table_name"], r["topic_partition"], r["log_offset"])]
        assert r["id"] == w["id"]
        for c in ("sourcedb_binlog_gtid", "sourcedb_binlog_file", "sourcedb_binlog_pos",
                  "cdc_operation", "ts_ms_sourcedb", "ts_ms_cdc"):
            assert r[c] == w[c], c
        assert _j(r["payload"]) == w["payload"]
        assert _j(r["cdc_source_info"]) == w["cdc_source_info"]


def test_latest_per_key_matches_python(spark, log_dir):
    want = brute.latest(brute.valid_events(log_dir))
    got = {(r["table_name"], r["id"]): r for r in P.cdc_latest_per_key(spark, log_dir).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert r["log_offset"] == want[k]["log_offset"]
        assert _j(r["payload"]) == want[k]["payload"]


def test_bootstrap_hides_deletes(spark, log_dir):
    want = {k for k, f in brute.latest(brute.valid_events(log_dir)).items()
            if f["cdc_operation"] != "d"}
    rows = P.cdc_bootstrap(spark, log_dir, applied_at_ms=7).collect()
    assert {(r["table_name"], r["id"]) for r in rows} == want
    assert {r["ts_ms_replica_sf"] for r in rows} <= {7}


def test_any_split_and_replay_gives_the_bootstrap(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    full = cdc.live(cdc.bootstrap(log, 1)).drop("ts_ms_replica_sf")
    a = log.where(F.col("landed_at") < "2026-05-01")
    b = log.where(F.col("landed_at") >= "2026-05-01")
    stored = cdc.merge(None, b, 1)
    stored = cdc.merge(stored, a, 2)
    stored = cdc.merge(stored, b, 3)
    merged = cdc.live(stored)
    assert merged.drop("ts_ms_replica_sf").exceptAll(full).count() == 0
    assert full.exceptAll(merged.drop("ts_ms_replica_sf")).count() == 0
    # the replay of b at time 3 changed nothing it had already brought
    assert merged.where("ts_ms_replica_sf = 3").count() == 0


def _event(key, op, ts, file, pos, offset, after=None, wrapped=False):
    # made-up change events for the hand-worked cases
    ev = {"op": op, "ts_ms": ts, "after": after,
          "source": {"file": file, "pos": pos, "ts_ms": ts}}
    content = json.dumps({"schema": {}, "payload": ev} if wrapped else ev)
    meta = json.dumps({"key": {"id": key}, "offset": offset})
    return (offset, "srv.db.PRODUCTS", 0, None, meta, content)


def _log(spark, events):
    return spark.createDataFrame(
        events, "log_offset long, topic string, topic_partition int, landed_at timestamp_ntz,"
                " record_metadata string, record_content string")


@pytest.mark.parametrize("events,expected", [
    ([("a", "c", 5, "f1", 999, 1), ("a", "u", 5, "f1", 1000, 2)], 2),
    ([("a", "c", 5, "f1", 900, 1), ("a", "u", 5, "f2", 4, 2)], 2),
    ([("a", "c", 6, "f1", 4, 1), ("a", "u", 5, "f2", 4, 2)], 1),
])
def test_version_order(spark, events, expected):
    log = _log(spark, [_event(k, op, ts, f, p, o, after={"v": o}) for k, op, ts, f, p, o in events])
    row = cdc.latest_events(log).collect()[0]
    assert row["log_offset"] == expected


def test_create_update_delete_and_recreate(spark):
    log = _log(spark, [_event("a", "c", 1, "f", 1, 1, {"v": 1}),
                       _event("a", "u", 2, "f", 2, 2, {"v": 2}),
                       _event("a", "d", 3, "f", 3, 3),
                       _event("b", "d", 3, "f", 4, 4),
                       _event("c", "c", 1, "f", 5, 5, {"v": 1}),
                       _event("c", "d", 2, "f", 6, 6),
                       _event("c", "c", 3, "f", 7, 7, {"v": 3}, wrapped=True)])
    rows = cdc.live(cdc.bootstrap(log, 1)).collect()
    assert [(_j(r["id"]), _j(r["payload"])) for r in rows] == [({"id": "c"}, {"v": 3})]


def test_late_older_update_does_not_resurrect(spark):
    stored = cdc.merge(None, _log(spark, [_event("a", "c", 1, "f", 1, 1, {"v": 1}),
                                          _event("a", "d", 9, "f", 2, 2)]), 1)
    stored = cdc.merge(stored, _log(spark, [_event("a", "u", 8, "f", 3, 3, {"v": 8})]), 2)
    assert cdc.live(stored).count() == 0


def test_bare_and_wrapped_flatten_equal(spark):
    bare = cdc.flatten_events(_log(spark, [_event("a", "c", 1, "f", 1, 1, {"v": 1})]))
    wrapped = cdc.flatten_events(_log(spark, [_event("a", "c", 1, "f", 1, 1, {"v": 1}, True)]))
    assert bare.collect() == wrapped.collect()
    assert bare.collect()[0]["sourcedb_binlog_gtid"] == ""


def test_change_feed_round_trip(spark, sf001):
    old = read_table(spark, sf001, "products")
    new = (old.where(~F.col("product_id").endswith("0"))
           .withColumn("product_photos_qty", F.when(
               F.col("product_id").endswith("1"),
               F.coalesce("product_photos_qty", F.lit(0.0)) + 1).otherwise(
               F.col("product_photos_qty"))))
    new = new.unionByName(new.where(F.col("product_id").endswith("2"))
                          .withColumn("product_id", F.concat("product_id", F.lit("-b"))))
    feed = cdc.change_feed(old, new, "product_id", 5)
    assert feed.where("op = 'u'").count() == old.where(F.col("product_id").endswith("1")).count()
    applied = cdc.apply_change_feed(old, feed, "product_id")
    assert applied.exceptAll(new).count() == 0 and new.exceptAll(applied).count() == 0


def test_replica_lag_is_the_gap_in_capture_times(spark, sf001):
    log = read_table(spark, sf001, "change_log")
    early = log.where("landed_at < timestamp_ntz'2026-06-01 00:00:00'")
    newest = lambda rows: {r[0]: r[1] for r in cdc.flatten_events(rows).groupBy("table_name").agg({"ts_ms_cdc": "max"}).collect()}
    logged, applied = newest(log), newest(early)
    got = {r[0]: tuple(r)[1:] for r in cdc.replica_lag(log, cdc.bootstrap(early, 0)).collect()}
    assert got == {t: (n, applied[t], n - applied[t]) for t, n in logged.items()}
    assert any(lag for _, _, lag in got.values())
    assert {r.lag_ms for r in cdc.replica_lag(log, cdc.bootstrap(log, 0)).collect()} == {0}


def test_only_winning_events_are_written_as_text(spark):
    log = _log(spark, [_event("a", "c", 1, "f", 1, 1, {"v": 1}), _event("a", "u", 2, "f", 2, 2, {"v": 2})])
    plan = cdc.bootstrap(log, 1)._jdf.queryExecution().optimizedPlan().toString()
    after_ranking, before_ranking = plan.split("Aggregate [", 1)
    # the id of every event is written, as events are grouped by it
    assert before_ranking.count("StructsToJsonEvaluator") == 1
    assert "StructsToJsonEvaluator" in after_ranking


@pytest.mark.parametrize("tail,reason", [
    ("", None), (" \n", None), ("{}", "bad_json"), (",1", "bad_json"), (",1]", "bad_json"), ("]", "bad_json"), (" x", "bad_json"),
    (",1,2] {}", "bad_json")])
def test_an_event_with_text_after_it_is_set_aside(spark, tail, reason):
    # deliberately broken content, made up for the test
    *row, content = _event("a", "c", 1, "f", 1, 1, {"v": 1}, wrapped=True)
    log = _log(spark, [(*row, content + tail)])
    assert [r["reason"] for r in cdc.dead_events(log).collect()] == ([reason] if reason else [])
    assert cdc.latest_events(log).count() == (0 if reason else 1)
