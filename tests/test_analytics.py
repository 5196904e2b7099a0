"""Hand-worked cases for the trailing-window metrics, and a check against DuckDB."""

import datetime as dt

import duckdb
import pytest

from souk.operators import analytics as A
from souk.plans import DEFAULT_AS_OF, metrics
from souk.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCT_CATEGORIES, PRODUCTS

AS_OF = "2026-06-15 12:00:00"


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def orders(spark, rows):
    full = [(oid, cid, "delivered", None, None, None, ts(d), None) for oid, cid, d in rows]
    return spark.createDataFrame(full, ORDERS.schema)


def test_window_is_calendar_dates_both_ends(spark):
    o = orders(spark, [("in1", "c", "2026-05-16 00:00:00"), ("in2", "c", "2026-06-15 23:59:59"),
                       ("out1", "c", "2026-05-15 23:59:59"), ("out2", "c", "2026-06-16 00:00:00"),
                       ("out3", "c", None)])
    got = sorted(r.order_id for r in A.recent_orders(o, AS_OF).collect())
    assert got == ["in1", "in2"]


def test_units_and_distinct_products_per_category(spark):
    o = orders(spark, [("o1", "c", "2026-06-01 10:00:00"), ("o2", "c", "2026-06-02 10:00:00")])
    items = spark.createDataFrame(
        [("o1", 1, "A", "s", None, 1.0, 1.0), ("o1", 2, "A", "s", None, 1.0, 1.0),
         ("o2", 1, "A", "s", None, 1.0, 1.0), ("o2", 2, "B", "s", None, 1.0, 1.0),
         ("o2", 3, "N", "s", None, 1.0, 1.0), ("o2", 4, "U", "s", None, 1.0, 1.0),
         ("o2", 5, None, "s", None, 1.0, 1.0)], ITEMS.schema)
    products = spark.createDataFrame(
        [("A", "cat", *[None] * 7), ("B", "cat", *[None] * 7), ("N", None, *[None] * 7),
         ("U", "untranslated", *[None] * 7)], PRODUCTS.schema)
    cats = spark.createDataFrame([("cat", "category")], PRODUCT_CATEGORIES.schema)
    recent = A.recent_orders(o, AS_OF)
    units = {r.product_id: r.units for r in A.product_units(items, recent).collect()}
    assert units == {"A": 3, "B": 1, "N": 1, "U": 1, None: 1}
    rows = A.category_sales(items, products, cats, recent).collect()
    assert [(r[0], r[1], r[2]) for r in rows] == [("category", 2, 4)]


def test_city_revenue_merges_states_and_is_exact(spark):
    o = orders(spark, [("o1", "c1", "2026-06-01 10:00:00"), ("o2", "c2", "2026-06-01 10:00:00"),
                       ("o3", None, "2026-06-01 10:00:00"), ("o4", "ghost", "2026-06-01 10:00:00")])
    pays = spark.createDataFrame([("o1", 1, "x", 1, 10.10), ("o2", 1, "x", 1, 20.20),
                                  ("o3", 1, "x", 1, 5.0), ("o4", 1, "x", 1, 7.0)],
                                 PAYMENTS.schema)
    cust = spark.createDataFrame([("c1", None, None, "Same", "AA", 0),
                                  ("c2", None, None, "Same", "BB", 0)], CUSTOMERS.schema)
    recent = A.recent_orders(o, AS_OF)
    assert [tuple(r) for r in A.city_revenue(recent, pays, cust).collect()] == [("Same", 30.3)]
    spend = {r.customer_id: r.spend for r in A.customer_spend(recent, pays).collect()}
    assert spend == {"c1": 10.1, "c2": 20.2, None: 5.0, "ghost": 7.0}


def test_null_payment_values_give_null_value(spark):
    o = orders(spark, [("o1", "c1", "2026-06-01 10:00:00")])
    pays = spark.createDataFrame([("o1", 1, "x", 1, None)], PAYMENTS.schema)
    rows = A.order_values(A.recent_orders(o, AS_OF), pays).collect()
    assert [(r.order_id, r.order_value) for r in rows] == [("o1", None)]


def test_range_filter_reaches_the_scan(spark, sf001):
    plan = metrics.previous_month_orders(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "order_delivered_customer_date" in plan and "PushedFilters" in plan
    assert "GreaterThanOrEqual(order_delivered_customer_date" in plan


def test_no_python_evaluation(spark, sf001):
    for df in (metrics.city_revenue(spark, sf001), metrics.category_sales(spark, sf001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("name,sql", [
    ("city_revenue", A.CITY_REVENUE_SQL), ("category_sales", A.CATEGORY_SALES_SQL),
    ("order_values", A.ORDER_VALUES_SQL), ("customer_spend", A.CUSTOMER_SPEND_SQL),
    ("product_units", A.PRODUCT_UNITS_SQL), ("previous_month_orders", A.RECENT_ORDERS_SQL)])
def test_matches_reference_sql(spark, data_root, name, sql):
    for sf in ("sf0.01", "odd"):
        d = f"{data_root}/{sf}"
        con = duckdb.connect()
        for t in ("shop_orders", "order_items", "order_payments", "products",
                  "product_categories", "customers"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
        want = sorted(map(tuple, con.execute(sql.format(as_of=DEFAULT_AS_OF)).fetchall()),
                      key=repr)
        got = sorted((tuple(r) for r in getattr(metrics, name)(spark, d).collect()), key=repr)
        assert got == want, (name, sf)


def test_model_chain_counts_and_rerun(spark, sf001):
    first = {r.model: r.rows for r in metrics.model_chain(spark, sf001).collect()}
    again = {r.model: r.rows for r in metrics.model_chain(spark, sf001).collect()}
    assert first == again
    assert first["previous_month_orders"] == metrics.previous_month_orders(spark, sf001).count()
    assert spark.table("city_revenue").count() == first["city_revenue"]
