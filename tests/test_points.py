"""Hand-worked cases for loyalty points, balances and the ledger."""

import datetime as dt

import duckdb

from souk.operators import rewards as R
from souk.plans import DEFAULT_ACCRUAL_END, DEFAULT_ACCRUAL_START, DEFAULT_AS_OF, points
from souk.plans.points import PointsLedger
from souk.schemas import CUSTOMERS, ORDERS, PAYMENTS
from souk.session import new_work_dir
from souk.sources.tables import read_entity

AS_OF = "2026-06-15 12:00:00"


def orders(spark, rows):
    return spark.createDataFrame(
        [(o, c, "shipped", None, None, None, dt.datetime.fromisoformat(d) if d else None, None)
         for o, c, d in rows], ORDERS.schema)


def pays(spark, rows):
    return spark.createDataFrame([(o, i, "x", 1, v) for i, (o, v) in enumerate(rows)],
                                 PAYMENTS.schema)


def test_exactly_ten_whole_days(spark):
    o = orders(spark, [("a", "c", "2026-06-05 12:00:00"), ("b", "c", "2026-06-04 12:00:01"),
                       ("x", "c", "2026-06-05 12:00:01"), ("y", "c", "2026-06-04 12:00:00"),
                       ("z", "c", None)])
    assert sorted(r.order_id for r in R.eligible_orders(o, AS_OF).collect()) == ["a", "b"]


def test_rounding_half_to_even_per_payment(spark):
    p = pays(spark, [("o", 5.0), ("o", 14.0), ("o", 25.0), ("o", 35.0), ("o", None),
                     ("o", -25.0), ("o", 0.0)])
    assert [r.points for r in R.payment_points(p).orderBy("payment_sequential").collect()] == \
        [0, 1, 2, 4, None, -2, 0]


def test_each_payment_rounded_before_summing(spark):
    o = orders(spark, [("a", "c", "2026-06-05 10:00:00")])
    earned = R.points_earned(o, pays(spark, [("a", 14.0), ("a", 14.0)]), AS_OF).collect()
    assert [(r.customer_id, r.points) for r in earned] == [("c", 2)]


def test_balances_keep_or_null(spark):
    cust = spark.createDataFrame([("c1", None, None, None, None, 7),
                                  ("c2", None, None, None, None, 7),
                                  ("c3", None, None, None, None, None)], CUSTOMERS.schema)
    awards = spark.createDataFrame([("c1", 2), ("c3", 4), ("ghost", 9)],
                                   "customer_id string, points long")
    keep = {r.customer_id: r.reward_points for r in R.apply_awards(cust, awards).collect()}
    lit = {r.customer_id: r.reward_points
           for r in R.apply_awards(cust, awards, "null").collect()}
    assert keep == {"c1": 9, "c2": 7, "c3": 4}
    assert lit == {"c1": 9, "c2": None, "c3": None}
    changes = {r.customer_id: (r.reward_points_before, r.reward_points_after)
               for r in R.balance_changes(cust, awards).collect()}
    assert changes == {"c1": (7, 9), "c3": (None, 4)}


def test_ledger_pays_each_order_once(spark, sf001):
    o, p = read_entity(spark, sf001, ORDERS), read_entity(spark, sf001, PAYMENTS)
    ledger = PointsLedger(spark, new_work_dir(spark, "ledger-test"))
    ledger.accrue(o, p, "2026-04-10", "2026-04-10")
    ledger.accrue(o, p, "2026-04-10", "2026-04-10")        # the same day again
    ledger.accrue(o, p, "2026-05-01", "2026-05-03")        # days skipped before
    ledger.accrue(o, p, DEFAULT_ACCRUAL_START, DEFAULT_ACCRUAL_END)   # then the whole range
    rows = ledger.read()
    assert rows.count() == rows.select("order_id").distinct().count()
    once = R.range_awards(o, p, DEFAULT_ACCRUAL_START, DEFAULT_ACCRUAL_END)
    assert rows.exceptAll(once).count() == 0 and once.exceptAll(rows).count() == 0


def test_ledger_equals_daily_runs_by_brute_force(spark, sf001):
    con = duckdb.connect()
    for t in ("shop_orders", "order_payments", "customers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    want = sorted(map(tuple, con.execute(R.DAILY_ACCRUAL_SQL.format(
        start=DEFAULT_ACCRUAL_START, end=DEFAULT_ACCRUAL_END)).fetchall()))
    got = sorted(tuple(r) for r in points.reward_daily_accrual(spark, sf001).collect())
    assert got == want
    balances = sorted(map(tuple, con.execute(R.ACCRUAL_BALANCES_SQL.format(
        start=DEFAULT_ACCRUAL_START, end=DEFAULT_ACCRUAL_END)).fetchall()), key=repr)
    got_b = sorted((tuple(r) for r in points.reward_accrual_balances(spark, sf001).collect()),
                   key=repr)
    assert got_b == balances


def test_one_day_matches_reference_sql(spark, data_root):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        con = duckdb.connect()
        for t in ("shop_orders", "order_payments", "customers"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
        for fn, sql in ((points.reward_points_earned, R.POINTS_EARNED_SQL),
                        (points.reward_balances_literal, R.REWARD_BALANCES_LITERAL_SQL),
                        (points.points_change_feed, R.POINTS_CHANGE_FEED_SQL),
                        (points.payment_points, R.PAYMENT_POINTS_SQL)):
            want = sorted(map(tuple, con.execute(sql.format(as_of=DEFAULT_AS_OF)).fetchall()),
                          key=repr)
            got = sorted((tuple(r) for r in fn(spark, d).collect()), key=repr)
            assert got == want, (fn.__name__, sf)
