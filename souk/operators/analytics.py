"""Trailing-window sales metrics: recent orders, units per product and category, revenue.

"Recent" means delivered to the customer on one of the last `days` calendar dates up to and
including the date of `as_of`. The window is written as a range on the bare delivery column
so the Parquet scan prunes row groups with it. Money is summed as decimal(18,2), exact on
the stored two-decimal values and independent of partitioning, then returned as double.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.dates import as_date, ts_literal

MONEY = "decimal(18,2)"


def recent_orders(orders: DataFrame, as_of, days: int = 31) -> DataFrame:
    """(order_id, customer_id) of orders delivered on the last `days` calendar dates."""
    day = as_date(as_of)
    first = day - dt.timedelta(days=days - 1)
    after = day + dt.timedelta(days=1)
    delivered = F.col("order_delivered_customer_date")
    return (orders
            .where((delivered >= ts_literal(first)) & (delivered < ts_literal(after)))
            .select("order_id", "customer_id"))


def product_units(items: DataFrame, recent: DataFrame) -> DataFrame:
    """(product_id, units): item rows per product over the recent orders."""
    recent_items = items.join(recent.select("order_id"), "order_id", "left_semi")
    return recent_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("units"))


def category_sales(items: DataFrame, products: DataFrame, categories: DataFrame,
                   recent: DataFrame) -> DataFrame:
    """Distinct products sold (unit_sales) and item rows sold (units_sold) per category.

    Products join by id and categories by exact native name; unknown products, null and
    untranslated categories drop out. Ordered by unit_sales descending, then name.
    """
    sold = (product_units(items, recent)
            .join(products.select("product_id", "product_category_name"), "product_id")
            .join(categories.select("product_category_name", "product_category_name_english"),
                  "product_category_name"))
    return (sold.groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("unit_sales"), F.sum("units").alias("units_sold"))
            .orderBy(F.desc("unit_sales"), F.asc("product_category_name_english")))


def _order_values_exact(recent: DataFrame, payments: DataFrame) -> DataFrame:
    paid = recent.join(payments.select("order_id", "payment_value"), "order_id")
    return paid.groupBy("order_id", "customer_id").agg(
        F.sum(F.col("payment_value").cast(MONEY)).alias("order_value"))


def order_values(recent: DataFrame, payments: DataFrame) -> DataFrame:
    """(order_id, customer_id, order_value) for recent orders with payment rows."""
    return _order_values_exact(recent, payments).select(
        "order_id", "customer_id", F.col("order_value").cast("double").alias("order_value"))


def _customer_spend_exact(recent: DataFrame, payments: DataFrame) -> DataFrame:
    # customer_id rides along from the order, so orders need no second join.
    return _order_values_exact(recent, payments).groupBy("customer_id").agg(
        F.sum("order_value").alias("spend"))


def customer_spend(recent: DataFrame, payments: DataFrame) -> DataFrame:
    """(customer_id, spend): total recent order value per customer, null id included."""
    return _customer_spend_exact(recent, payments).select(
        "customer_id", F.col("spend").cast("double").alias("spend"))


def city_revenue(recent: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """(customer_city, revenue) over recent orders, highest first, null revenue first.

    Cities are compared exactly as stored; the same name in two states is one city.
    """
    spend = _customer_spend_exact(recent, payments).join(
        customers.select("customer_id", "customer_city"), "customer_id")
    return (spend.groupBy("customer_city")
            .agg(F.round(F.sum("spend"), 2).cast("double").alias("revenue"))
            .orderBy(F.desc_nulls_first("revenue"), F.asc("customer_city")))


# Reference SQL (DuckDB) for the metrics above, with tables registered under their stored
# names and {as_of} a timestamp literal. Written with calendar-day differences rather than
# the range filter, so it checks the window arithmetic independently.
RECENT_ORDERS_SQL = """
SELECT order_id, customer_id FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL
  AND date_diff('day', CAST(order_delivered_customer_date AS DATE),
                CAST(TIMESTAMP '{as_of}' AS DATE)) BETWEEN 0 AND 30
"""

PRODUCT_UNITS_SQL = """
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS units FROM order_items
WHERE order_id IN (SELECT order_id FROM (""" + RECENT_ORDERS_SQL + """))
GROUP BY product_id
"""

CATEGORY_SALES_SQL = """
WITH pu AS (""" + PRODUCT_UNITS_SQL + """)
SELECT c.product_category_name_english,
       CAST(COUNT(*) AS BIGINT) AS unit_sales, CAST(SUM(pu.units) AS BIGINT) AS units_sold
FROM pu JOIN products p ON pu.product_id = p.product_id
        JOIN product_categories c ON p.product_category_name = c.product_category_name
GROUP BY c.product_category_name_english
ORDER BY unit_sales DESC, c.product_category_name_english
"""

ORDER_VALUES_SQL = """
SELECT o.order_id, o.customer_id,
       CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DOUBLE) AS order_value
FROM (""" + RECENT_ORDERS_SQL + """) o JOIN order_payments p ON o.order_id = p.order_id
GROUP BY o.order_id, o.customer_id
"""

CUSTOMER_SPEND_SQL = """
SELECT o.customer_id, CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DOUBLE) AS spend
FROM (""" + RECENT_ORDERS_SQL + """) o JOIN order_payments p ON o.order_id = p.order_id
GROUP BY o.customer_id
"""

CITY_REVENUE_SQL = """
WITH spend AS (
  SELECT o.customer_id, SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS spend
  FROM (""" + RECENT_ORDERS_SQL + """) o JOIN order_payments p ON o.order_id = p.order_id
  GROUP BY o.customer_id)
SELECT c.customer_city, CAST(ROUND(SUM(s.spend), 2) AS DOUBLE) AS revenue
FROM spend s JOIN customers c ON s.customer_id = c.customer_id
GROUP BY c.customer_city
ORDER BY revenue DESC NULLS FIRST, c.customer_city NULLS FIRST
"""
