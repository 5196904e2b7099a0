"""Trailing 31-day sales and revenue reports over the stored snapshot tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import analytics as A
from souk.operators import shopping
from souk.operators import warehouse as W
from souk.plans import DEFAULT_AS_OF
from souk.schemas import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCT_CATEGORIES, PRODUCTS, REVIEWS, SELLERS
from souk.session import new_work_dir
from souk.sources.tables import read_entity
from souk.sources.versioned import VersionedTable


def _recent(spark, data_dir, as_of):
    return A.recent_orders(read_entity(spark, data_dir, ORDERS), as_of)


def previous_month_orders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Orders delivered on the 31 calendar dates up to as_of's date."""
    return _recent(spark, data_dir, as_of)


def product_units(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent item rows per product."""
    return A.product_units(read_entity(spark, data_dir, ITEMS), _recent(spark, data_dir, as_of))


def category_sales(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct products and units sold per English category name."""
    return A.category_sales(read_entity(spark, data_dir, ITEMS),
                            read_entity(spark, data_dir, PRODUCTS),
                            read_entity(spark, data_dir, PRODUCT_CATEGORIES),
                            _recent(spark, data_dir, as_of))


def order_values(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Payment total per recent order."""
    return A.order_values(_recent(spark, data_dir, as_of), read_entity(spark, data_dir, PAYMENTS))


def customer_spend(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent order value per customer."""
    return A.customer_spend(_recent(spark, data_dir, as_of),
                            read_entity(spark, data_dir, PAYMENTS))


def city_revenue(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Revenue per customer city, highest first."""
    return A.city_revenue(_recent(spark, data_dir, as_of), read_entity(spark, data_dir, PAYMENTS),
                          read_entity(spark, data_dir, CUSTOMERS))


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order with its customer, items, payments and reviews summed up."""
    return W.order_facts(*[read_entity(spark, data_dir, s) for s in (ORDERS, CUSTOMERS, ITEMS, PAYMENTS, REVIEWS)])


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller's sales, late deliveries and mean review score."""
    return W.seller_scorecard(*[read_entity(spark, data_dir, s) for s in (SELLERS, ITEMS, ORDERS, REVIEWS)])


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the people who first bought in a month buy again in each later month."""
    return shopping.customer_retention(read_entity(spark, data_dir, ORDERS), read_entity(spark, data_dir, CUSTOMERS))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought in the same order, and how much more often than by chance."""
    return shopping.bought_together(read_entity(spark, data_dir, ITEMS))


def materialize(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Publish a model under `name` so later models read it instead of recomputing it.

    With `root`, the rows are written as a committed table version below root/name and the
    view reads that table (which also cuts the lineage); without, it is a view of the plan.
    """
    if root is not None:
        table = VersionedTable(df.sparkSession, f"{root}/{name}")
        table.commit(df)
        df = table.read()
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def model_chain(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                root: str | None = None) -> DataFrame:
    """Materialise the report models in dependency order; (model, rows) per model.

    previous_month_orders is written as a table; category_sales and city_revenue read it
    back, then are published as tables of their own.
    """
    root = root or new_work_dir(spark, "models")
    recent = materialize(_recent(spark, data_dir, as_of), "previous_month_orders", root)
    sales = materialize(A.category_sales(read_entity(spark, data_dir, ITEMS),
                                         read_entity(spark, data_dir, PRODUCTS),
                                         read_entity(spark, data_dir, PRODUCT_CATEGORIES),
                                         recent), "category_sales", root)
    revenue = materialize(A.city_revenue(recent, read_entity(spark, data_dir, PAYMENTS),
                                         read_entity(spark, data_dir, CUSTOMERS)),
                          "city_revenue", root)
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("model"), "rows")
              for name, df in (("previous_month_orders", recent), ("category_sales", sales),
                               ("city_revenue", revenue))]
    return reduce(DataFrame.unionByName, counts)
