"""Hand-worked ingest cases: one record per rejection reason, and first arrival wins."""

import base64
import json

from souk.operators import ingest as I
from souk.plans import replication
from souk.schemas import CUSTOMERS, ENTITIES


def b64(text):
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def test_each_reason_and_one_good_row(spark):
    # made-up customer records, one per failure
    good = {"reward_points": 3, "CUSTOMER_CITY": "Ilha ", "customer_id": "new1",
            "customer_state": "SP", "extra": True}
    rows = [
        (1, "customers", "###"),                                          # bad base64
        (2, "customers", b64('{"customer_id": "x"')),                      # truncated JSON
        (3, "inventory", b64(json.dumps(good))),                           # unknown table
        (4, "Customers", b64(json.dumps({"customer_city": "a"}))),         # no key
        (5, "customers", b64(json.dumps({"customer_id": "y",
                                         "customer_zip_code_prefix": "12"}))),  # text in int
        (6, "customers", b64(json.dumps({"customer_id": "z", "customer_state": "ESTADO"}))),
        (7, "CUSTOMERS", b64(json.dumps(good))),                           # loads
        (8, "customers", b64(json.dumps(good))),                           # re-delivery
        (9, "customers", b64(json.dumps({"customer_id": "stored1"}))),     # key already stored
        (10, "customers", b64(json.dumps({"customer_id": "w",
                                          "customer_zip_code_prefix": 2.0}))),  # 2.0 is 2
        (11, "customers", b64(json.dumps({"customer_id": "v",
                                          "customer_zip_code_prefix": 2.5}))),  # 2.5 fails
        (12, None, b64(json.dumps(good))),                                 # null key
        (13, "customers", b64("[1, 2]")),                                  # not an object
        (14, "customers", base64.b64encode(b"\xff\xfe{}").decode()),       # not UTF-8
        (15, "customers", b64(json.dumps({"customer_id": None}))),         # null key value
    ]
    records = spark.createDataFrame(rows, "seq long, partition_key string, data string")
    stored = {s.name: spark.createDataFrame([], s.schema) for s in ENTITIES}
    stored["customers"] = spark.createDataFrame(
        [("stored1", None, None, None, None, 0)], CUSTOMERS.schema)
    verdicts = I.ingest(records, stored)
    got = {r.seq: r.reason for r in verdicts.collect()}
    assert got == {1: "bad_base64", 2: "bad_json", 3: "unknown_table", 4: "null_key",
                   5: "bad_type", 6: "too_long", 7: None, 8: "duplicate_key",
                   9: "duplicate_key", 10: None, 11: "bad_type", 12: "unknown_table",
                   13: "bad_json", 14: "bad_json", 15: "null_key"}
    loaded = {r.seq: tuple(r)[1:] for r in I.loaded_rows(verdicts, CUSTOMERS).collect()}
    assert loaded == {7: ("new1", None, None, "Ilha ", "SP", 3),
                      10: ("w", None, 2, None, None, 0)}


def test_typed_view_reads_only_its_table(spark, sf001):
    rows = replication.build_replicas(spark, sf001).live()
    plan = replication.replica_view(rows, CUSTOMERS)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(table_name" in plan and "CUSTOMERS" in plan


def test_payloads_are_not_decoded_for_every_use(spark):
    records = spark.createDataFrame([(1, "customers", "e30=")], "seq long, partition_key string, data string")
    plan = I.conform(records.where("seq > 0"))._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("try_to_binary") + plan.count("unbase64") <= 5
