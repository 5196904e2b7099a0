"""Jobs that keep state, run twice on one folder, and strict parsing of records."""

import pytest
from pyspark.sql import functions as F

from souk.functions.codec import decode_base64_text
from souk.functions.dates import parse_wallclock, wallclock_text
from souk.functions.json_fields import parse_object
from souk.operators import cdc
from souk.plans.ingest import bulk_append, load_table
from souk.plans.points import reward_balances, reward_points_earned
from souk.plans.replication import ReplicaStore
from souk.schemas import CUSTOMERS
from souk.session import new_work_dir
from souk.sources.tables import read_table
from souk.sources.versioned import VersionedTable


def _with_records(spark, data_dir, keep):
    """A copy of the two tables that loading customers reads, with some of the records."""
    folder = new_work_dir(spark, "half")
    for table in ("customers", "stream_records"):
        rows = read_table(spark, data_dir, table)
        (rows.where(keep) if table == "stream_records" else rows).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_a_second_ingest_keeps_the_first(spark, sf001):
    root = new_work_dir(spark, "ingest")
    halves = [_with_records(spark, sf001, keep) for keep in ("seq % 2 = 0", "seq % 2 = 1")]
    counts = [load_table(spark, half, CUSTOMERS, root).loaded(CUSTOMERS).count() for half in halves]
    whole = load_table(spark, sf001, CUSTOMERS).loaded(CUSTOMERS)
    assert 0 < counts[0] < counts[1] == whole.count()


def test_a_second_append_keeps_the_first(spark, sf001):
    root = new_work_dir(spark, "append")
    halves = [_with_records(spark, sf001, keep) for keep in ("seq % 2 = 0", "seq % 2 = 1")]
    accepted = [bulk_append(spark, half, root).where("accepted").count() for half in halves]
    stored = VersionedTable(spark, f"{root}/customers").read()
    assert min(accepted) > 0
    assert stored.count() == read_table(spark, sf001, "customers").count() + sum(accepted)
    assert stored.select("customer_id").distinct().count() == stored.count()


def test_points_of_two_days_add_up(spark, sf001):
    root, days = new_work_dir(spark, "balances"), ("2026-06-15 12:00:00", "2026-06-16 12:00:00")
    total = lambda frame, column: frame.agg(F.sum(column)).first()[0] or 0
    before = total(read_table(spark, sf001, "customers"), "reward_points")
    earned = [total(reward_points_earned(spark, sf001, day).join(read_table(spark, sf001, "customers"), "customer_id", "left_semi"), "points")
              for day in days]
    assert earned[0] > 0
    for day, so_far in zip(days, (earned[0], sum(earned))):
        assert total(reward_balances(spark, sf001, day, root), "reward_points") == before + so_far


def test_a_second_bootstrap_replaces_the_replica(spark, sf001):
    store = ReplicaStore(spark, new_work_dir(spark, "replica"))
    log = read_table(spark, sf001, "change_log")
    store.bootstrap(log.where("topic like '%SELLERS'"))
    few = store.live().count()
    store.bootstrap(log.where("topic like '%SELLERS' or topic like '%CUSTOMERS'"))
    assert 0 < few < store.live().count()


def test_merges_append_until_the_replica_is_written_anew(spark, sf001):
    log = read_table(spark, sf001, "change_log").where("topic like '%SELLERS' or topic like '%ORDERS'")
    store = ReplicaStore(spark, new_work_dir(spark, "replica"), compact_after=2)
    for part in (0, 1, 2, 3, 0):
        store.merge(log.where(F.col("log_offset") % 4 == part), 100 + part)
        assert store.log.latest("whole") == (3 if store.log.batches()[-1] >= 3 else 0)
    assert store.live().count() == cdc.live(cdc.bootstrap(log, 0)).count()
    assert {r[0] for r in store.live().select("ts_ms_replica_sf").distinct().collect()} == {100, 101, 102, 103}


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":[1,2]} ', True), ('{"a":1}{"b":2}', False), ('{"a":1} junk}', False), ("{'a':'b'}", False),
    ('{"a":NaN}', False), ('{"a":1},0] }', False), ('{"a":1},0,0] }', False), ("[1]", False), ("", False)])
def test_only_one_strict_object_is_a_record(spark, text, valid):
    row = spark.createDataFrame([(text,)], "t string").select(parse_object(F.col("t")).isNotNull()).first()
    assert row[0] == valid


def test_base64_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("e30=",), ("e30=\n",), ("e30",)], "t string")
    assert [r[0] for r in rows.select(decode_base64_text(F.col("t"))).collect()] == ["{}", None, None]


def test_wall_clock_times_do_not_shift_with_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("2026-03-08 02:30:00",), ("2026-02-30 01:00:00",)], "t string")
        assert [r[0] for r in rows.select(wallclock_text(parse_wallclock(F.col("t")))).collect()] == ["2026-03-08 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
