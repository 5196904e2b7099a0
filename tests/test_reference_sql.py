"""Ingest and change-capture jobs against their DuckDB reference SQL."""

import glob
import os

import duckdb
import pytest

from souk.operators import cdc
from souk.operators import ingest as I
from souk.plans import ingest, replication


def duck(d):
    con = duckdb.connect()
    for path in glob.glob(f"{d}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def rows(records):
    return sorted((tuple(r) for r in records), key=repr)


CASES = [
    (ingest.decode_records, I.DECODE_RECORDS_SQL),
    (ingest.route_by_key, I.ROUTE_COUNTS_SQL),
    (ingest.batch_counts, I.BATCH_COUNTS_SQL),
    (ingest.load_categories, I.LOAD_CATEGORIES_SQL),
    (replication.route_topics, cdc.ROUTE_TOPICS_SQL),
    (replication.cdc_dead_events, cdc.DEAD_EVENTS_SQL),
    (replication.cdc_row_identity, cdc.ROW_IDENTITY_SQL),
    (replication.cdc_op_audit, cdc.OP_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    assert rows(job(spark, d).collect()) == rows(duck(d).execute(sql).fetchall())
