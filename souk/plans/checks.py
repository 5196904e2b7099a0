"""Data checks over the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators import checks as C
from souk.plans.metrics import materialize
from souk.schemas import BY_STORED, ENTITIES, PRODUCTS, REVIEWS
from souk.session import new_work_dir
from souk.sources.tables import read_entity


def check_unique_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids used on more than one order_reviews row."""
    return C.check_unique(read_entity(spark, data_dir, REVIEWS), ["review_id"])


def check_products_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose category is null."""
    return C.check_not_null(read_entity(spark, data_dir, PRODUCTS), "product_category_name")


def entity_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unique and not-null checks on the declared key of every entity table."""
    tables = {s.stored: read_entity(spark, data_dir, s) for s in ENTITIES}
    return C.entity_key_checks(tables, list(ENTITIES))


# Every column that refers to another table: (table, column, table referred to, its column).
LINKS = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("products", "product_category_name", "product_categories", "product_category_name"),
)


def project_checks(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Checks of the two starter models and of every link between the entity tables.

    starter_first is written as a table that starter_second reads. It holds a null id, so its
    not_null check fails and shows that checks do report failures.
    """
    root = root or new_work_dir(spark, "starter")
    first = materialize(spark.createDataFrame([(1,), (None,)], "id int"), "starter_first", root)
    second = materialize(first.where("id = 1"), "starter_second", root)
    models = [C.key_check_summary(df, name, ("id",)).withColumn("column_name", F.lit("id"))
              for name, df in (("starter_first", first), ("starter_second", second))]
    tables = {name: read_entity(spark, data_dir, BY_STORED[name]) for link in LINKS for name in (link[0], link[2])}
    links = [C.check_link(tables[table], table, column, tables[other], key) for table, column, other, key in LINKS]
    return reduce(DataFrame.unionByName, models + links).select("table_name", "column_name", "check_name", "failures", "passed")
