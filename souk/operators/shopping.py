"""How people shop: who comes back, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customer_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """(cohort_month, months_later, cohort_size, people, orders) per month of first purchase.

    A person is a customer_unique_id and can have several accounts. Orders are first counted per
    person and month, so everything after works on a few rows per person.
    """
    people = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    active = (orders.where(F.col("order_purchase_timestamp").isNotNull()).select("customer_id", month).join(people, "customer_id")
              .groupBy("customer_unique_id", "month").agg(F.count("*").alias("n")))
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id")).alias("cohort_month")
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counted = (active.select(cohort, "month", "n").groupBy("cohort_month", later.cast("int").alias("months_later"))
               .agg(F.count("*").alias("people"), F.sum("n").alias("orders")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("people"))).over(Window.partitionBy("cohort_month"))
    return counted.select("cohort_month", "months_later", size.alias("cohort_size"), "people", "orders")


def bought_together(items: DataFrame) -> DataFrame:
    """(product_a, product_b, baskets, baskets_a, baskets_b, lift) per pair that shares an order.

    A basket is the set of products of an order. Only baskets of several products are joined with
    themselves; the number of pairs is bounded by the size of the baskets, not by how popular a
    product is.
    """
    held = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    several = held.groupBy("order_id").agg(F.count("*").alias("products")).where("products > 1").select("order_id")
    mixed = held.join(several, "order_id", "left_semi")
    a, b = (mixed.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    popular = held.groupBy("product_id").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(popular.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    every = held.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("baskets").cast("double") * every / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("product_a", "product_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


# Reference SQL (DuckDB) for both reports.
CUSTOMER_RETENTION_SQL = """
WITH bought AS (
  SELECT customer_unique_id AS person, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM shop_orders JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
firsts AS (SELECT person, MIN(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_later, cohort_size,
       COUNT(DISTINCT person) AS people, COUNT(*) AS orders
FROM bought JOIN firsts USING (person) JOIN sizes USING (cohort_month) GROUP BY ALL
"""

BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
popular AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, baskets, p.n AS baskets_a, q.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (CAST(p.n AS DOUBLE) * q.n) AS lift
FROM pairs JOIN popular p ON p.product_id = product_a JOIN popular q ON q.product_id = product_b
"""
