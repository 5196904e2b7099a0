"""Stream ingest against a row-by-row Python version of the same rules."""

import datetime as dt

import pytest

from souk.plans import ingest as P
from souk.schemas import ENTITIES
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_root):
    import os
    d = f"{data_root}/{request.param}" if request.param != "odd" else (
        f"{data_root}/odd" if os.path.isdir(f"{data_root}/odd")
        else os.path.join(os.path.dirname(data_root.rstrip('/')), "odd"))
    sink = P.ingest_batch(spark, d)
    return d, sink, brute.ingest(d)


def test_every_record_gets_the_first_failing_reason(case):
    d, sink, expected = case
    got = {r["seq"]: (r["table_name"], r["reason"]) for r in sink.outcomes().collect()}
    want = {s: (t, reason) for s, (t, reason, _) in expected.items()}
    assert got == want


def test_loaded_rows_are_typed_exactly(case):
    d, sink, expected = case
    for spec in ENTITIES:
        got = {r["seq"]: tuple(r[c] for c in spec.column_names)
               for r in sink.loaded(spec).collect()}
        want = {s: tuple(row[c] for c in spec.column_names)
                for s, (t, reason, row) in expected.items() if t == spec.name and reason is None}
        assert got == want, spec.name


def test_rejected_plus_loaded_is_the_stream(case):
    d, sink, expected = case
    rows = sink.outcomes()
    assert rows.count() == len(expected)
    assert rows.select("seq").distinct().count() == len(expected)


def test_decode_flags_objects(spark, sf001):
    rows = P.decode_records(spark, sf001).collect()
    by_seq = {r["seq"]: r for r in rows}
    for r in brute.rows(f"{sf001}/stream_records.parquet"):
        raw = brute.strict_b64(r["data"])
        try:
            text = raw.decode("utf-8") if raw is not None else None
        except UnicodeDecodeError:
            text = None
        assert by_seq[r["seq"]]["decoded"] == text
        assert by_seq[r["seq"]]["is_object"] == (text is not None
                                                 and brute.parse_obj(text) is not None)


def test_route_counts_sum_to_stream(spark, sf001):
    counts = {r["table_name"]: r["records"] for r in P.route_by_key(spark, sf001).collect()}
    assert sum(counts.values()) == len(brute.rows(f"{sf001}/stream_records.parquet"))


def test_wallclock_forms(spark):
    from pyspark.sql import functions as F
    from souk.functions.dates import parse_wallclock
    df = spark.createDataFrame([("2026-01-02 03:04:05",), ("2026-01-02T03:04:05Z",),
                                ("2026-01-02 03:04:05.5",), ("2026-02-30 00:00:00",),
                                ("2026-01-02",), (None,),
                                ("2026-01-02 03:04:05.000500Z",), ("2026-01-02 03:04:05\n",)], "t string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("t"))).collect()]
    ts = dt.datetime(2026, 1, 2, 3, 4, 5)
    assert got == [ts, ts, *[None] * 6]
    got = [r[0] for r in df.select(parse_wallclock(F.col("t"), fractions=True)).collect()]
    assert got == [ts, ts, *[None] * 4, ts.replace(microsecond=500), None]
