"""Reports on returning customers, baskets and earlier states, link checks and replica repair."""

import datetime as dt
import math
from collections import defaultdict

import pytest

from souk.operators import shopping
from souk.operators.replica_views import replica_view
from souk.plans import checks, metrics, replication
from souk.schemas import CUSTOMERS, ORDERS, PAYMENTS, PRODUCTS, SELLERS
from souk.session import new_work_dir
from souk.sources.tables import read_entity, read_table
from tests import brute
from tests.test_reference_sql import duck

LOG = "shop_change_log"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def close(found, expected):
    """Rows are equal by their first two columns, floats up to rounding."""
    found, expected = ({tuple(r[:2]): tuple(r[2:]) for r in rows} for rows in (found, expected))
    assert found.keys() == expected.keys()
    for key, row in expected.items():
        for one, other in zip(found[key], row, strict=True):
            assert one == other or (isinstance(one, float) and math.isclose(one, other, abs_tol=1e-6)), (key, found[key], row)


def total(values):
    values = [v for v in values if v is not None]
    return sum(values) if values else None


@pytest.mark.parametrize("job,sql", [(metrics.customer_retention, shopping.CUSTOMER_RETENTION_SQL),
                                     (metrics.bought_together, shopping.BOUGHT_TOGETHER_SQL)])
def test_shopping_reports_match_their_sql(spark, folder, job, sql):
    close(job(spark, folder).collect(), duck(folder).execute(sql).fetchall())


def test_checks_cover_starter_models_and_links(spark, folder):
    found = {tuple(r)[:3]: r.failures for r in checks.project_checks(spark, folder).collect()}
    expected = {(f"starter_{n}", "id", check): int((n, check) == ("first", "not_null")) for n in ("first", "second") for check in ("unique", "not_null")}
    for table, column, other, key in checks.LINKS:
        known = {r[key] for r in brute.rows(f"{folder}/{other}.parquet")}
        expected[table, column, "link"] = sum(r[column] is not None and r[column] not in known for r in brute.rows(f"{folder}/{table}.parquet"))
    assert found == expected


def test_months_at_close_equal_replicas_of_what_had_landed(spark, folder):
    events = [(m["landed_at"].strftime("%Y-%m"), brute.flat(m)) for m in brute.messages(folder, LOG) if brute.dead_reason(m) is None]

    def sales(known):
        live = [e for e in brute.latest(known).values() if e["cdc_operation"] != "d" and e["payload"]]
        paid, months = defaultdict(list), defaultdict(list)
        for e in live:
            if e["table_name"] == "PAYMENTS":
                paid[e["payload"]["order_id"]].append(e["payload"]["payment_value"])
        for e in live:
            if e["table_name"] == "ORDERS" and e["payload"]["order_delivered_customer_date"]:
                months[e["payload"]["order_delivered_customer_date"][:7]].append(paid[e["payload"]["order_id"]])
        return {m: (len(orders), total(v for values in orders for v in values)) for m, orders in months.items()}

    now = sales(e for _, e in events)
    at_close = {m: s[m] for m in {landed for landed, _ in events} | set(now) for s in [sales(e for landed, e in events if landed <= m)] if m in s}
    expected = [(m, None, *at_close.get(m, (0, None)), *now.get(m, (0, None))) for m in now.keys() | at_close.keys()]
    close([(r.month.strftime("%Y-%m"), None, *r[1:]) for r in replication.month_close(spark, folder).collect()], expected)


def test_categories_are_those_at_the_time_of_purchase(spark, folder):
    versions, expected = defaultdict(list), {}
    for e in sorted(brute.valid_events(folder, LOG), key=brute.rank):
        if e["table_name"] == "PRODUCTS":
            versions[e["id"]].append(e)
    orders = {o["order_id"]: o["order_purchase_timestamp"] for o in brute.rows(f"{folder}/shop_orders.parquet")}
    for item in brute.rows(f"{folder}/order_items.parquet"):
        at = orders.get(item["order_id"])
        if at is None:
            continue
        then = [e for e in versions[brute.compact_id({"product_id": item["product_id"]})] if e["ts_ms_cdc"] <= (at - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1)]
        category = then[-1]["payload"]["product_category_name"] if then and then[-1]["cdc_operation"] != "d" else None
        expected.setdefault((at.date().replace(day=1), category), []).append(item["price"])
    close(replication.category_sales_as_sold(spark, folder).collect(), [(*key, len(prices), total(prices)) for key, prices in expected.items()])


def test_repaired_replicas_equal_their_sources(spark, folder):
    root, specs = new_work_dir(spark, "repair"), [CUSTOMERS, SELLERS, PRODUCTS, ORDERS, PAYMENTS]
    events = replication.replica_repair(spark, folder, root).collect()
    live = {(e["table_name"], e["id"]) for e in brute.latest(brute.valid_events(folder, LOG)).values() if e["cdc_operation"] != "d"}
    stored = {(s.log_table, brute.compact_id({c: r[c] for c in s.key})) for s in specs for r in brute.rows(f"{folder}/{s.stored}.parquet")}
    of = lambda op: {(e.table_name, e.id) for e in events if e.op == op}
    assert of("c") == stored - live and of("d") == {k for k in live - stored if k[0] in {s.log_table for s in specs}}
    assert of("u") <= live & stored and len(events) == len({(e.table_name, e.id) for e in events}) > 0
    store = replication.ReplicaStore(spark, f"{root}/replica")
    assert replication.repair_replicas(store, [(s, read_entity(spark, folder, s)) for s in specs], root).count() == 0
