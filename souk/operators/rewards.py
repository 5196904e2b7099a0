"""Loyalty points: one point per ten units paid on orders delivered ten whole days ago.

A payment earns round_half_even(payment_value / 10) points, rounded per payment before any
sum. An order is eligible at time t when exactly `wait_days` whole 24-hour days have passed
since its customer delivery, whatever its status. Balances add the day's award; customers
without one keep their balance (or, in the literal single-statement form, lose it).
The ledger form pays each order once however often and in whatever order days are run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from souk.functions.dates import as_date, as_datetime, ts_literal

POINT_UNIT = 10.0
WAIT_DAYS = 10
RUN_HOUR = 12


def eligible_orders(orders: DataFrame, as_of, wait_days: int = WAIT_DAYS) -> DataFrame:
    """(order_id, customer_id) with as_of - (wait+1) days < delivery <= as_of - wait days."""
    t = as_datetime(as_of)
    d = F.col("order_delivered_customer_date")
    lo, hi = t - dt.timedelta(days=wait_days + 1), t - dt.timedelta(days=wait_days)
    return orders.where((d > ts_literal(lo)) & (d <= ts_literal(hi))).select(
        "order_id", "customer_id")


def payment_points(payments: DataFrame) -> DataFrame:
    """(order_id, payment_sequential, points) for every payment row; null value, null points."""
    return payments.select(
        "order_id", "payment_sequential",
        F.bround(F.col("payment_value") / F.lit(POINT_UNIT), 0).cast("long").alias("points"))


def points_earned(orders: DataFrame, payments: DataFrame, as_of,
                  wait_days: int = WAIT_DAYS) -> DataFrame:
    """(customer_id, points): the day's award per customer of eligible, paid orders."""
    paid = eligible_orders(orders, as_of, wait_days).join(
        payment_points(payments).select("order_id", "points"), "order_id")
    return paid.groupBy("customer_id").agg(F.sum("points").alias("points"))


def apply_awards(customers: DataFrame, awards: DataFrame, no_award: str = "keep") -> DataFrame:
    """The rows and columns of `customers` with each award added to reward_points.

    no_award='keep': an award adds to coalesce(balance, 0); no award (or a null one) keeps
    the balance. no_award='null': balance + award, null when either is missing, which is
    what an UPDATE without a WHERE clause over a correlated subquery does.
    """
    if no_award not in ("keep", "null"):
        raise ValueError("no_award must be 'keep' or 'null'")
    joined = customers.join(awards.select("customer_id", F.col("points").alias("_award")), "customer_id", "left")
    rp, award = F.col("reward_points"), F.col("_award")
    if no_award == "keep":
        new = F.when(award.isNotNull(), F.coalesce(rp, F.lit(0)) + award).otherwise(rp)
    else:
        new = rp + award
    return joined.select(*[new.cast("int").alias(c) if c == "reward_points" else c for c in customers.columns])


def balance_changes(customers: DataFrame, awards: DataFrame) -> DataFrame:
    """Update events for customers whose balance changes when the awards are applied."""
    before = customers.select("customer_id", "reward_points", F.col("reward_points").alias("reward_points_before"))
    after = apply_awards(before, awards).withColumnRenamed("reward_points", "reward_points_after")
    changed = after.where(~F.col("reward_points_before").eqNullSafe(F.col("reward_points_after")))
    return changed.select("customer_id", F.lit("u").alias("op"), "reward_points_before", "reward_points_after")


def award_date(delivered: F.Column, wait_days: int = WAIT_DAYS,
               run_hour: int = RUN_HOUR) -> F.Column:
    """First day whose run time (run_hour:00) is at or after delivery + wait_days."""
    due = delivered + F.expr(f"INTERVAL {wait_days * 24 - run_hour} HOURS")
    midnight = F.date_trunc("day", due)
    return F.when(due == midnight, F.to_date(due)).otherwise(F.date_add(F.to_date(due), 1))


def range_awards(orders: DataFrame, payments: DataFrame, start, end,
                 wait_days: int = WAIT_DAYS, run_hour: int = RUN_HOUR) -> DataFrame:
    """Ledger rows for every order paid by the daily runs from `start` to `end`.

    One row per order (order_id, customer_id, points, award_date): the orders delivered in
    (start run - (wait+1) days, end run - wait days] with a customer and a payment. Each
    has exactly one award day in the range, so this is the union of the daily runs.
    """
    first_run = dt.datetime.combine(as_date(start), dt.time(run_hour))
    last_run = dt.datetime.combine(as_date(end), dt.time(run_hour))
    d = F.col("order_delivered_customer_date")
    lo = first_run - dt.timedelta(days=wait_days + 1)
    hi = last_run - dt.timedelta(days=wait_days)
    due = (orders.where((d > ts_literal(lo)) & (d <= ts_literal(hi))
                        & F.col("customer_id").isNotNull())
           .select("order_id", "customer_id", award_date(d, wait_days, run_hour)
                   .alias("award_date")))
    # Join first, then sum: only the due orders' payments reach the aggregation, and the
    # aggregation reuses the join's partitioning on order_id.
    paid = due.join(payment_points(payments).select("order_id", "points"), "order_id")
    return (paid.groupBy("order_id", "customer_id", "award_date")
            .agg(F.sum("points").alias("points"))
            .select("order_id", "customer_id", "points", "award_date"))


def ledger_balances(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """`customers` with each one's ledger points added to reward_points."""
    return apply_awards(customers, ledger.groupBy("customer_id").agg(F.sum("points").alias("points")))


def points_statement(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """(customer_id, award_date, orders, points, balance) for every customer and day with an award.

    balance is what the customer has after that day: reward_points (null counts as 0) and all
    points awarded so far. Awards without points or of unknown customers are left out.
    """
    days = ledger.where(F.col("points").isNotNull()).groupBy("customer_id", "award_date").agg(
        F.count("*").alias("orders"), F.sum("points").alias("points"))
    # A customer has at most one row a day here.
    so_far = F.sum("points").over(Window.partitionBy("customer_id").orderBy("award_date"))
    first = F.coalesce("reward_points", F.lit(0))
    return days.join(customers.select("customer_id", "reward_points"), "customer_id").select(
        "customer_id", "award_date", "orders", "points", (first + so_far).cast("long").alias("balance"))


# Reference SQL (DuckDB); {as_of}, {start} and {end} are literals. Eligibility is written
# with whole elapsed days, the rounding with round_even.
ELIGIBLE_ORDERS_SQL = """
SELECT order_id, customer_id FROM shop_orders
WHERE order_delivered_customer_date > TIMESTAMP '{as_of}' - INTERVAL 11 DAY
  AND order_delivered_customer_date <= TIMESTAMP '{as_of}' - INTERVAL 10 DAY
"""

PAYMENT_POINTS_SQL = """
SELECT order_id, payment_sequential,
       CAST(round_even(payment_value / 10.0, 0) AS BIGINT) AS points
FROM order_payments
"""

POINTS_EARNED_SQL = """
SELECT e.customer_id, CAST(SUM(pp.points) AS BIGINT) AS points
FROM (""" + ELIGIBLE_ORDERS_SQL + """) e JOIN (""" + PAYMENT_POINTS_SQL + """) pp
  ON e.order_id = pp.order_id
GROUP BY e.customer_id
"""

REWARD_BALANCES_SQL = """
WITH earned AS (""" + POINTS_EARNED_SQL + """)
SELECT c.customer_id,
       CAST(CASE WHEN e.points IS NOT NULL THEN COALESCE(c.reward_points, 0) + e.points
                 ELSE c.reward_points END AS INTEGER) AS reward_points
FROM customers c LEFT JOIN earned e ON c.customer_id = e.customer_id
"""

REWARD_BALANCES_LITERAL_SQL = """
WITH earned AS (""" + POINTS_EARNED_SQL + """)
SELECT c.customer_id,
       CAST((SELECT c.reward_points + e.points FROM earned e
             WHERE e.customer_id = c.customer_id) AS INTEGER) AS reward_points
FROM customers c
"""

POINTS_CHANGE_FEED_SQL = """
WITH earned AS (""" + POINTS_EARNED_SQL + """),
after AS (
  SELECT c.customer_id, c.reward_points AS reward_points_before,
         CAST(CASE WHEN e.points IS NOT NULL THEN COALESCE(c.reward_points, 0) + e.points
                   ELSE c.reward_points END AS INTEGER) AS reward_points_after
  FROM customers c LEFT JOIN earned e ON c.customer_id = e.customer_id)
SELECT customer_id, 'u' AS op, reward_points_before, reward_points_after FROM after
WHERE reward_points_before IS DISTINCT FROM reward_points_after
"""

# The ledger by brute force: every daily run from {start} to {end} at noon, each order
# paid on the first run that finds it eligible.
DAILY_ACCRUAL_SQL = """
WITH runs AS (
  SELECT CAST(d AS DATE) AS award_date, CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR AS run_at
  FROM range(DATE '{start}', DATE '{end}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
pts AS (
  SELECT order_id, SUM(CAST(round_even(payment_value / 10.0, 0) AS BIGINT)) AS points
  FROM order_payments GROUP BY order_id),
paid AS (
  SELECT o.order_id, o.customer_id, p.points, r.award_date,
         ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY r.award_date) AS k
  FROM shop_orders o JOIN runs r
    ON o.order_delivered_customer_date > r.run_at - INTERVAL 11 DAY
   AND o.order_delivered_customer_date <= r.run_at - INTERVAL 10 DAY
  JOIN pts p ON o.order_id = p.order_id
  WHERE o.customer_id IS NOT NULL)
SELECT order_id, customer_id, CAST(points AS BIGINT) AS points, award_date FROM paid
WHERE k = 1
"""

ACCRUAL_BALANCES_SQL = """
WITH ledger AS (""" + DAILY_ACCRUAL_SQL + """),
totals AS (SELECT customer_id, SUM(points) AS points FROM ledger GROUP BY customer_id)
SELECT c.customer_id,
       CAST(CASE WHEN t.points IS NOT NULL THEN COALESCE(c.reward_points, 0) + t.points
                 ELSE c.reward_points END AS INTEGER) AS reward_points
FROM customers c LEFT JOIN totals t ON c.customer_id = t.customer_id
"""
