"""Properties: any split, order or repetition of a change log gives the bootstrap replica."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from souk.operators import cdc
from souk.operators import ingest as I
from souk.plans import ingest as PI
from souk.plans import replication

# made-up change events: key, op, capture time, log file, log position
EVENT = st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["c", "u", "d", "r"]),
                  st.integers(1, 4), st.sampled_from(["f1", "f2"]), st.integers(998, 1001))


def log_rows(events):
    rows = []
    for offset, (key, op, ts, file, pos) in enumerate(events):
        ev = {"op": op, "ts_ms": ts, "after": None if op == "d" else {"k": key, "v": offset},
              "source": {"file": file, "pos": pos, "ts_ms": ts}}
        rows.append((offset, "srv.db.ORDERS", 0, None,
                     json.dumps({"key": {"order_id": key}}), json.dumps(ev)))
    return rows


SCHEMA = ("log_offset long, topic string, topic_partition int, landed_at timestamp_ntz, "
          "record_metadata string, record_content string")


@settings(max_examples=6, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=st.lists(EVENT, min_size=1, max_size=12), cuts=st.lists(st.integers(0, 12),
       max_size=3), replay=st.booleans(), reverse=st.booleans())
def test_batches_converge_to_bootstrap(spark, events, cuts, replay, reverse):
    rows = log_rows(events)
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    if reverse:
        batches = batches[::-1]
    if replay:
        batches = batches + batches[:1]
    stored = None
    for i, batch in enumerate(batches):
        stored = cdc.merge(stored, spark.createDataFrame(batch, SCHEMA), i)
        stored = spark.createDataFrame(stored.collect(), stored.schema)
    whole = cdc.bootstrap(spark.createDataFrame(rows, SCHEMA), 0)
    cols = [c for c in cdc.REPLICA_COLUMNS if c != "ts_ms_replica_sf"]
    got = sorted(tuple(r) for r in cdc.live(stored).select(*cols).collect())
    want = sorted(tuple(r) for r in cdc.live(whole).select(*cols).collect())
    assert got == want


def test_no_python_evaluation_in_cdc_and_ingest(spark, sf001):
    frames = [replication.cdc_latest_per_key(spark, sf001), replication.cdc_flatten(spark, sf001),
              I.ingest(PI._records(spark, sf001), PI.stored_tables(spark, sf001))]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan
