"""The JSON ingest against a plain-Python validator of the same rules, on the landed
messages and on hand-written bodies."""

from __future__ import annotations

import datetime as dt
import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from orderly.functions.json_events import FIELD_NAMES, parse_event_bodies
from orderly.plans import raw
from tests.conftest import data_root


class _Obj(list):
    pass


def _integer(v, lo, hi):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        n = v
    elif isinstance(v, str) and v.isascii() and v.isdigit():
        n = int(v)
    else:
        return None
    return n if lo <= n <= hi else None


def reference_parse(body, received_ms):
    """Reason (or None) and typed fields, by the ingest rules, in plain Python."""
    if body is None or body == "":
        return ("malformed", None)
    try:
        obj = json.loads(body, object_pairs_hook=_Obj)
    except ValueError:
        return ("malformed", None)
    if not isinstance(obj, _Obj):
        return ("malformed", None)
    names = [k for k, _ in obj]
    got = {}
    for field, spellings in FIELD_NAMES.items():
        hits = [v for k, v in obj if k in spellings]
        if len(hits) > 1:
            return ("bad_field", None)
        if hits:
            got[field] = hits[0]
    assert names is not None
    key, value, t, mk = (got.get(f, _MISSING) for f in ["key", "value", "time", "marker"])
    if key is not _MISSING and key is not None and not isinstance(key, str):
        return ("bad_field", None)
    if value is not _MISSING and _integer(value, -2 ** 31, 2 ** 31 - 1) is None:
        return ("bad_field", None)
    if t is not _MISSING and t is not None and _integer(t, -2 ** 63, 2 ** 63 - 1) is None:
        return ("bad_field", None)
    if mk is not _MISSING and mk is not None and not isinstance(mk, bool):
        return ("bad_field", None)
    if key is _MISSING or key is None or key == "":
        return ("no_key", None)
    if t is _MISSING or t is None or _integer(t, -2 ** 63, 2 ** 63 - 1) <= 0:
        return ("no_time", None)
    ts = _integer(t, -2 ** 63, 2 ** 63 - 1)
    if ts > received_ms:
        return ("future_time", None)
    return (None, (key, 0 if value is _MISSING else _integer(value, -2 ** 31, 2 ** 31 - 1), ts,
                   None if mk is _MISSING else mk))


_MISSING = object()

# Bodies made up for this test, one per rule.
HAND_WRITTEN = [
    '{"msgKey":"a","value":1,"eventTimestamp":1000,"isLastMsg":true}',
    '{"msg_key":"a","value":"2","event_timestamp":"1000"}',
    '{"msgKey":"a\\u0062","eventTimestamp":1000}',
    '{"msgKey":"a","value":1,"value":2,"eventTimestamp":1000}',
    '{"msgKey":"a","msg_key":"b","eventTimestamp":1000}',
    '{"msgKey":"a","value":2147483648,"eventTimestamp":1000}',
    '{"msgKey":"a","value":"x","eventTimestamp":1000}',
    '{"msgKey":"a","eventTimestamp":"2025-06-02T00:00:00Z"}',
    '{"msgKey":"a","eventTimestamp":1000,"isLastMsg":"yes"}',
    '{"msgKey":"a","eventTimestamp":1000,"isLastMsg":null}',
    '{"msgKey":5,"eventTimestamp":1000}',
    '{"msgKey":"","eventTimestamp":1000}',
    '{"value":1,"eventTimestamp":1000}',
    '{"msgKey":"a","eventTimestamp":0}',
    '{"msgKey":"a","eventTimestamp":-5}',
    '{"msgKey":"a"}',
    '{"msgKey":"a","eventTimestamp":99999999999}',
    '{"msgKey":"a","eventTimestamp":1000,"fw":"1.2","note":"long text"}',
    '{"msgKey":"a","eventTimestamp":99999999999999999999999}',
    '{"msgKey":"a","eventTimestamp":1e3}',
    '{"msgKey":"a","value":1.0,"eventTimestamp":1000}',
    '{"msgKey":"a","eventTimestamp":1000} trailing',
    '{"msgKey":"a","value":null,"eventTimestamp":1000}',
    '{"msgKey":null,"eventTimestamp":1000}',
    '{"msgKey":"a","eventTimestamp":null}',
    '{"msgKey":"a","value":-7,"eventTimestamp":1000}',
    ' {"msgKey":"a","eventTimestamp":"1000"} ',
    '{"msgKey":"a"', '[1]', '"text"', '42', 'null', '', None,
]


def test_hand_written_bodies(spark):
    received = dt.datetime(1970, 1, 1, 0, 0, 2, tzinfo=dt.timezone.utc)
    rows = [(i, b, received) for i, b in enumerate(HAND_WRITTEN)]
    df = spark.createDataFrame(rows, "i int, body string, received_ts timestamp")
    got = {r["i"]: r for r in parse_event_bodies(df).collect()}
    for i, body in enumerate(HAND_WRITTEN):
        reason, fields = reference_parse(body, 2000)
        assert got[i]["reason"] == reason, (body, got[i])
        if reason is None:
            assert (got[i]["msg_key"], got[i]["value"], got[i]["event_timestamp"],
                    got[i]["is_last_msg"]) == fields, body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landed_messages(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duckdb.connect()
    src = con.sql(f"SELECT delivery_id, body, epoch_us(received_ts) FROM '{base}/raw_messages.parquet'")
    want = {}
    for did, body, rec_us in src.fetchall():
        want[did] = reference_parse(body, rec_us // 1000)
    p = raw.parse_messages(raw.read_raw_messages(spark, base)).collect()
    assert len(p) == len(want)
    for r in p:
        reason, fields = want[r["delivery_id"]]
        assert r["reason"] == reason, (r["body"], r["reason"], reason)
        if reason is None:
            assert (r["msg_key"], r["value"], r["event_timestamp"], r["is_last_msg"]) == fields


def test_quarantine_counts_cover_every_delivery(spark, sf001):
    q = raw.quarantine_reasons(spark, sf001)
    total = q.agg(F.sum("n_rows")).first()[0]
    assert total == raw.read_raw_messages(spark, sf001).count()
