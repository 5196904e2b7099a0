"""Reports that need to know what a row looked like at an earlier time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.operators.analytics import MONEY
from souk.operators.cdc import RANK


def monthly_states(events: DataFrame) -> DataFrame:
    """What replicas held at the end of every month: (table_name, id, since, until, payload).

    `events` are flat events with the time at which their message landed. A state holds for the
    ends of the months from `since` up to, but without, `until`; the latest has no `until`. Events
    are first narrowed down to the newest per row and landing month, so one replica per month
    never has to be built.
    """
    month = F.trunc(F.to_date("landed_at"), "month").alias("since")
    newest = events.groupBy("table_name", "id", month).agg(F.max(F.struct(*RANK, "cdc_operation", "payload")).alias("event"))
    by_month = Window.partitionBy("table_name", "id").orderBy("since")
    held = newest.select("table_name", "id", "since", F.lead("since").over(by_month).alias("until"),
                         F.max("event").over(by_month.rowsBetween(Window.unboundedPreceding, 0)).alias("event"))
    return held.where("event.cdc_operation <> 'd'").select("table_name", "id", "since", "until", "event.payload")


def month_close(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """(month, orders_at_close, revenue_at_close, orders_now, revenue_now) per month of delivery.

    Both inputs are typed states (`monthly_states`) with id, since and until. An order that was
    not yet known as delivered when its month ended is missing at close.
    """
    held = lambda since, until: (F.col(since) <= F.col("month")) & (F.col(until).isNull() | (F.col("month") < F.col(until)))
    month = F.trunc(F.to_date("order_delivered_customer_date"), "month")
    views = F.array_compact(F.array(F.when(held("since", "until"), F.lit(False)), F.when(F.col("until").isNull(), F.lit(True))))
    sold = (orders.withColumn("month", month).where(F.col("month").isNotNull())
            .select("id", "order_id", "month", F.explode(views).alias("now")))
    paid = payments.select(F.col("order_id").alias("paid_order"), F.col("payment_value").cast(MONEY).alias("paid"),
                           F.col("since").alias("paid_since"), F.col("until").alias("paid_until"))
    in_view = F.when(F.col("now"), F.col("paid_until").isNull()).otherwise(held("paid_since", "paid_until"))
    per_order = (sold.join(paid, (F.col("order_id") == F.col("paid_order")) & in_view, "left")
                 .groupBy("month", "id", "now").agg(F.sum("paid").alias("paid")))
    revenue = lambda view: F.sum(F.when(view, F.col("paid"))).cast("double")
    now = F.col("now")
    return per_order.groupBy("month").agg(
        F.count_if(~now).alias("orders_at_close"), revenue(~now).alias("revenue_at_close"),
        F.count_if(now).alias("orders_now"), revenue(now).alias("revenue_now"))


def _millis(ts: Column) -> Column:
    """Whole milliseconds since 1970 of a wall-clock time taken as UTC, whatever the session's zone."""
    of_day = F.hour(ts) * 3_600_000 + F.minute(ts) * 60_000 + F.floor(F.date_part(F.lit("SECOND"), ts) * 1000)
    return F.unix_date(F.to_date(ts)).cast("long") * 86_400_000 + of_day


def category_sales_as_sold(versions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """(month, product_category_name, units, revenue) by the category at the time of purchase.

    `versions` are the products' versions with id, valid_from_ms and valid_to_ms. The category is
    null if the product had no version then.
    """
    bought = F.col("order_purchase_timestamp")
    known = orders.where(bought.isNotNull()).select("order_id", F.trunc(F.to_date(bought), "month").alias("month"), _millis(bought).alias("at"))
    product = F.when(F.col("product_id").isNotNull(), F.to_json(F.struct("product_id")))
    sold = items.select("order_id", product.alias("product"), "price").join(known, "order_id")
    held = (F.col("product") == F.col("id")) & (F.col("valid_from_ms") <= F.col("at")) & (
        F.col("valid_to_ms").isNull() | (F.col("at") < F.col("valid_to_ms")))
    named = versions.select("id", "valid_from_ms", "valid_to_ms", "product_category_name")
    return sold.join(named, held, "left").groupBy("month", "product_category_name").agg(
        F.count("*").alias("units"), F.sum(F.col("price").cast(MONEY)).cast("double").alias("revenue"))
