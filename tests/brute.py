"""Row-by-row Python versions of the ingest and change-capture rules, for comparison.

They read the Parquet files with pyarrow and apply the rules with plain json and base64,
one record at a time; small tables only.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

import pyarrow.parquet as pq

from souk.schemas import ENTITIES

TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{6})?Z?\Z")


def rows(path):
    return pq.read_table(path).to_pylist()


def strict_b64(data):
    if data is None or len(data) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", data):
        return None
    try:
        return base64.b64decode(data, validate=True)
    except (binascii.Error, ValueError):
        return None


def parse_obj(text):
    """Field pairs of a JSON object text, or None; nested values come back as pairs too."""
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(v, dict):
        return None
    return json.loads(text, object_pairs_hook=list)


def lookup(pairs, name):
    hit = [v for k, v in pairs if k.lower() == name]
    return ("absent", None) if not hit else ("present", hit[-1])


def convert(value, dtype):
    """(ok, typed) for a present value."""
    if value is None:
        return True, None
    if dtype == "string":
        return (True, value) if isinstance(value, str) else (False, None)
    if dtype == "int":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return False, None
        if float(value) != int(value) or not -2**31 <= int(value) < 2**31:
            return False, None
        return True, int(value)
    if dtype == "double":
        if isinstance(value, bool) or not isinstance(value, (int, float)):
            return False, None
        return True, float(value)
    if dtype == "timestamp_ntz":
        if not isinstance(value, str) or not TS_RE.match(value):
            return False, None
        try:
            return True, dt.datetime.fromisoformat(value.rstrip("Z"))
        except ValueError:
            return False, None
    raise TypeError(dtype)


def ingest(data_dir):
    """{seq: (table_name, reason, typed row or None)} for every stream record."""
    specs = {e.name: e for e in ENTITIES}
    stored = {}
    for e in ENTITIES:
        stored[e.name] = {tuple(r[c] for c in e.key) for r in rows(f"{data_dir}/{e.stored}.parquet")}
    out, seen = {}, {n: set() for n in specs}
    for r in sorted(rows(f"{data_dir}/stream_records.parquet"), key=lambda r: r["seq"]):
        pk = r["partition_key"]
        t = pk.lower() if pk is not None and pk.lower() in specs else None
        if t is None:
            out[r["seq"]] = (None, "unknown_table", None)
            continue
        spec = specs[t]
        raw = strict_b64(r["data"])
        if raw is None:
            out[r["seq"]] = (t, "bad_base64", None)
            continue
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            out[r["seq"]] = (t, "bad_json", None)
            continue
        pairs = parse_obj(text)
        if pairs is None:
            out[r["seq"]] = (t, "bad_json", None)
            continue
        vals = {c: lookup(pairs, c) for c in spec.column_names}
        if any(vals[c][0] == "absent" or vals[c][1] is None for c in spec.key):
            out[r["seq"]] = (t, "null_key", None)
            continue
        typed, bad = {}, False
        for c, dtype in spec.columns:
            state, v = vals[c]
            ok, tv = convert(v, dtype.simpleString())
            bad |= not ok
            typed[c] = spec.defaults.get(c) if state == "absent" and c in spec.defaults else tv
        if bad:
            out[r["seq"]] = (t, "bad_type", None)
            continue
        if any(isinstance(typed[c], str) and len(typed[c]) > spec.text_limit(c)
               for c, d in spec.columns if d.simpleString() == "string"):
            out[r["seq"]] = (t, "too_long", None)
            continue
        key = tuple(typed[c] for c in spec.key)
        if key in stored[t] or key in seen[t]:
            out[r["seq"]] = (t, "duplicate_key", None)
            continue
        seen[t].add(key)
        out[r["seq"]] = (t, None, typed)
    return out


def _event(content):
    try:
        c = json.loads(content)
    except (ValueError, TypeError):
        return None
    if not isinstance(c, dict):
        return None
    p = c.get("payload")
    return p if isinstance(p, dict) else c


def _key(meta):
    try:
        m = json.loads(meta)
    except (ValueError, TypeError):
        return None
    return m.get("key") if isinstance(m, dict) else None


def compact_id(key):
    return json.dumps(key, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def messages(data_dir, log="change_log"):
    seen, out = set(), []
    for r in rows(f"{data_dir}/{log}.parquet"):
        mid = (r["topic"], r["topic_partition"], r["log_offset"])
        if mid in seen:
            continue
        seen.add(mid)
        out.append(r)
    return out


def dead_reason(r):
    key = _key(r["record_metadata"])
    if key is None:
        return "no_key"
    if r["record_content"] is None:
        return "tombstone"
    ev = _event(r["record_content"])
    if ev is None:
        return "bad_json"
    if ev.get("op") is None:
        return "no_op"
    return None


def flat(r):
    ev = _event(r["record_content"])
    src = ev.get("source") if isinstance(ev.get("source"), dict) else {}
    return {
        "table_name": r["topic"].split(".")[-1], "topic_partition": r["topic_partition"],
        "log_offset": r["log_offset"], "id": compact_id(_key(r["record_metadata"])),
        "sourcedb_binlog_gtid": src.get("gtid") if src.get("gtid") is not None else "",
        "sourcedb_binlog_file": src.get("file") if src.get("file") is not None else "",
        "sourcedb_binlog_pos": src.get("pos"),
        "payload": ev.get("after"), "cdc_operation": ev.get("op"),
        "cdc_source_info": ev.get("source"), "ts_ms_sourcedb": src.get("ts_ms"),
        "ts_ms_cdc": ev.get("ts_ms"),
    }


def rank(f):
    def k(v):
        return (0,) if v is None else (1, v)
    return (k(f["ts_ms_cdc"]), k(f["sourcedb_binlog_file"]), k(f["sourcedb_binlog_pos"]),
            k(f["log_offset"]))


def latest(events):
    best = {}
    for f in events:
        key = (f["table_name"], f["id"])
        if key not in best or rank(f) > rank(best[key]):
            best[key] = f
    return best


def valid_events(data_dir, log="change_log"):
    return [flat(r) for r in messages(data_dir, log) if dead_reason(r) is None]

