"""Fact tables, row history, statements and the jobs that load, capture and replay, against plain Python."""

import json
import math
from collections import defaultdict

import pytest
from souk.plans import ingest, metrics, points, replication
from souk.schemas import ENTITIES
from souk.session import new_work_dir
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def stored(folder, *names):
    return [brute.rows(f"{folder}/{name}.parquet") for name in names]


def by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def total(rows, column):
    values = [r[column] for r in rows if r[column] is not None]
    return round(sum(values), 2) if values else None


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def same(found, expected):
    """Equal rows by key, floats up to rounding."""
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for one, other in zip(found[key], row, strict=True):
            assert one == other or (isinstance(one, float) and math.isclose(one, other, abs_tol=1e-6)), (key, found[key], row)


def test_order_facts_count_every_row_once(spark, folder):
    orders, customers, items, payments, reviews = stored(folder, "shop_orders", "customers", "order_items", "order_payments", "order_reviews")
    places = {c["customer_id"]: (c["customer_city"], c["customer_state"]) for c in customers}
    sold, paid, judged = by(items, "order_id"), by(payments, "order_id"), by(reviews, "order_id")
    expected = {o["order_id"]: (
        o["customer_id"], o["order_status"], o["order_purchase_timestamp"], o["order_delivered_customer_date"],
        *places.get(o["customer_id"], (None, None)), len(sold[o["order_id"]]), total(sold[o["order_id"]], "price"),
        total(sold[o["order_id"]], "freight_value"), len(paid[o["order_id"]]), total(paid[o["order_id"]], "payment_value"),
        len(judged[o["order_id"]]), mean(r["review_score"] for r in judged[o["order_id"]])) for o in orders}
    same({r[0]: r[1:] for r in map(tuple, metrics.order_facts(spark, folder).collect())}, expected)


def test_an_order_counts_once_for_each_seller(spark, folder):
    sellers, items, orders, reviews = stored(folder, "sellers", "order_items", "shop_orders", "order_reviews")
    sold, known, judged, expected = by(items, "seller_id"), {o["order_id"]: o for o in orders}, by(reviews, "order_id"), {}
    for seller in (s["seller_id"] for s in sellers):
        own = {i["order_id"] for i in sold[seller]}
        arrived = [(o["order_delivered_customer_date"].date(), o["order_estimated_delivery_date"]) for o in map(known.get, own)
                   if o and o["order_delivered_customer_date"]]
        expected[seller] = (len(own), len(sold[seller]), total(sold[seller], "price"), len(arrived),
                            sum(due is not None and day > due.date() for day, due in arrived),
                            mean(r["review_score"] for o in own for r in judged[o]))
    same({r[0]: r[1:] for r in map(tuple, metrics.seller_scorecard(spark, folder).collect())}, expected)


def test_row_history_gives_every_version_its_span(spark, folder):
    expected = {}
    events = defaultdict(list)
    for event in brute.valid_events(folder):
        events[event["table_name"], event["id"]].append(event)
    for key, of_key in events.items():
        of_key.sort(key=brute.rank)
        version = 0
        for event, later in zip(of_key, [*of_key[1:], None]):
            if event["cdc_operation"] != "d":
                version += 1
                expected[*key, version] = (event["ts_ms_cdc"], later and later["ts_ms_cdc"], event["cdc_operation"], later is None, event["payload"])
    found = {(r.table_name, r.id, r.version): (r.valid_from_ms, r.valid_to_ms, r.cdc_operation, r.is_current, r.payload and json.loads(r.payload))
             for r in replication.row_history(spark, folder).collect()}
    assert found == expected
    live = {(r.table_name, r.id) for r in replication.cdc_bootstrap(spark, folder).select("table_name", "id").collect()}
    assert {key[:2] for key, row in found.items() if row[3]} == live


def test_statements_carry_the_balance_from_day_to_day(spark, folder):
    root = new_work_dir(spark, "points")
    for day in ("2026-04-02", "2026-04-01", "2026-04-02"):  # in any order, and one day twice
        points.reward_daily_accrual(spark, folder, day, day, root)
    statement = points.points_statement(spark, folder, root=root).collect()
    assert set(statement) == set(points.points_statement(spark, folder).collect())
    balances, expected = {c["customer_id"]: c["reward_points"] or 0 for c in stored(folder, "customers")[0]}, {}
    for award in sorted(points.reward_daily_accrual(spark, folder).collect(), key=lambda a: a.award_date):
        if award.points is not None and award.customer_id in balances:
            balances[award.customer_id] += award.points
            orders, earned, _ = expected.get((award.customer_id, award.award_date), (0, 0, 0))
            expected[award.customer_id, award.award_date] = (orders + 1, earned + award.points, balances[award.customer_id])
    assert {(r.customer_id, r.award_date): tuple(r)[2:] for r in statement} == expected
    last = {r.customer_id: r.reward_points for r in points.reward_accrual_balances(spark, folder, root=root).collect()}
    assert all(last[customer] == balances[customer] for customer, _ in expected)


def test_monthly_runs_start_from_what_the_last_one_left(spark, folder):
    root, outcomes = new_work_dir(spark, "monthly"), brute.ingest(folder)
    sizes, expected = {e.name: len(stored(folder, e.stored)[0]) for e in ENTITIES}, {}
    months = by(stored(folder, "stream_records")[0], "arrived_at")
    for record in sorted((r for rows in months.values() for r in rows), key=lambda r: (r["arrived_at"].strftime("%Y-%m"), r["seq"])):
        table, reason, _ = outcomes[record["seq"]]
        key = record["arrived_at"].date().replace(day=1), table
        if key not in expected:
            expected[key] = [0, 0, sizes.get(table), sizes.get(table)]
        expected[key][reason is not None] += 1
        if reason is None:
            sizes[table] += 1
            expected[key][3] += 1
    found = {(r.load_month, r.table_name): list(r)[2:] for r in ingest.monthly_ingest(spark, folder, root).collect()}
    assert found == expected
    again = ingest.monthly_ingest(spark, folder, root).collect()
    assert again and all(r.loaded == 0 and r.rows_before == r.rows_after == sizes.get(r.table_name) for r in again)
