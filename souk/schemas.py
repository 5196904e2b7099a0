"""Declared entity tables: schema, key, text limits and defaults.

One spec per entity drives every job that touches it: typed loads from the record stream,
the quarantine rules, change-log replicas and their typed views, and the key checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()

# Longest text a string column may hold; the two state columns hold at most 5 characters.
MAX_TEXT = 255


@dataclass(frozen=True)
class EntitySpec:
    """One operational table.

    name: routing key of the record stream and the entity's short name.
    stored: name of the stored snapshot table.
    log_table: upper-case source table name in the change log, or None when not captured.
    """

    name: str
    stored: str
    log_table: str | None
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    max_len: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def text_limit(self, column: str) -> int:
        return self.max_len.get(column, MAX_TEXT)


CUSTOMERS = EntitySpec(
    "customers", "customers", "CUSTOMERS",
    (("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
     ("customer_city", S), ("customer_state", S), ("reward_points", I)),
    ("customer_id",), max_len={"customer_state": 5}, defaults={"reward_points": 0})

SELLERS = EntitySpec(
    "sellers", "sellers", "SELLERS",
    (("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S)),
    ("seller_id",), max_len={"seller_state": 5})

PRODUCTS = EntitySpec(
    "products", "products", "PRODUCTS",
    (("product_id", S), ("product_category_name", S), ("product_name_length", D),
     ("product_description_length", D), ("product_photos_qty", D), ("product_weight_g", D),
     ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D)),
    ("product_id",))

PRODUCT_CATEGORIES = EntitySpec(
    "product_categories", "product_categories", None,
    (("product_category_name", S), ("product_category_name_english", S)),
    ("product_category_name",))

ORDERS = EntitySpec(
    "orders", "shop_orders", "ORDERS",
    (("order_id", S), ("customer_id", S), ("order_status", S),
     ("order_purchase_timestamp", TS), ("order_approved_at", TS),
     ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
     ("order_estimated_delivery_date", TS)),
    ("order_id",))

ITEMS = EntitySpec(
    "items", "order_items", "ITEMS",
    (("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
     ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    ("order_id", "order_item_id"))

PAYMENTS = EntitySpec(
    "payments", "order_payments", "PAYMENTS",
    (("order_id", S), ("payment_sequential", I), ("payment_type", S),
     ("payment_installments", I), ("payment_value", D)),
    ("order_id", "payment_sequential"))

REVIEWS = EntitySpec(
    "reviews", "order_reviews", "REVIEWS",
    (("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
     ("review_comment_message", S), ("review_creation_date", TS),
     ("review_answer_timestamp", TS)),
    ("order_id", "review_id"))

# Routing keys of the record stream, in the order the tables are usually listed.
ENTITIES: tuple[EntitySpec, ...] = (
    CUSTOMERS, SELLERS, ORDERS, PRODUCTS, ITEMS, PAYMENTS, REVIEWS, PRODUCT_CATEGORIES)

BY_NAME = {e.name: e for e in ENTITIES}
BY_STORED = {e.stored: e for e in ENTITIES}
BY_LOG_TABLE = {e.log_table: e for e in ENTITIES if e.log_table}

# Source tables captured in the change log, by their upper-case names.
LOG_TABLES = ("CUSTOMERS", "ORDERS", "SELLERS", "ITEMS", "PRODUCTS", "PAYMENTS", "REVIEWS")

CHANGE_LOG_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("topic", S),
    T.StructField("topic_partition", I),
    T.StructField("landed_at", TS),
    T.StructField("record_metadata", S),
    T.StructField("record_content", S),
])

STREAM_RECORDS_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("shard_id", S),
    T.StructField("batch_id", T.LongType()),
    T.StructField("arrived_at", TS),
    T.StructField("partition_key", S),
    T.StructField("data", S),
])

# Columns of a stored replica row: the winning change event plus its lineage.
REPLICA_COLUMNS = (
    "table_name", "id", "sourcedb_binlog_gtid", "sourcedb_binlog_file", "sourcedb_binlog_pos",
    "payload", "cdc_operation", "cdc_source_info", "ts_ms_sourcedb", "ts_ms_cdc",
    "ts_ms_replica_sf")
