"""Session rules on hand-written cases that tell gap, marker and arrival-buffer
sessions apart. Times are seconds after an arbitrary epoch; ``*`` marks a marker.
The rows are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderly.functions.events import is_marker
from orderly.operators.sessions import collect_sessions, label_marker_sessions, session_buckets

EPOCH_MS = 1486118250000
GAP_MS = 30_000

# case: (events, gap sessions, marker sessions), times in seconds, "*" = marker
CASES = {
    "exact gap": ("0 30 59.999*", ["0", "30 59.999"], ["0 30 59.999"]),
    "silence before marker": ("0 500 510*", ["0", "500 510"], ["0 500 510"]),
    "timer restarts": ("0* 29 58 88", ["0 29 58", "88"], ["0 29 58"]),
    "state resets": ("0 10* 20 50 60* 200", ["0 10 20", "50 60", "200"], ["0 10 20", "50 60"]),
    "two markers": ("0* 10* 20", ["0 10 20"], ["0 10 20"]),
    "marker false or null": ("0 10", ["0 10"], []),
    "tied times": ("5 5* 5", ["5 5 5"], ["5 5 5"]),
    "marker alone": ("7*", ["7"], ["7"]),
}


def _events(spark, spec, key="k", flag_false=False):
    rows = []
    for i, tok in enumerate(spec.split()):
        mk = tok.endswith("*")
        sec = float(tok.rstrip("*"))
        flag = True if mk else (False if (flag_false and i % 2) else None)
        rows.append((key, i, EPOCH_MS + round(sec * 1000), flag))
    # Feed the rows in a scrambled order: the operators must not rely on it.
    rows = rows[1::2] + rows[0::2]
    return spark.createDataFrame(rows, "key string, id long, t long, is_end boolean")


def _fmt(lists):
    out = []
    for ts in lists:
        out.append(" ".join(f"{(t - EPOCH_MS) / 1000:g}" for t in ts))
    return sorted(out)


def _gap(df):
    x, s = session_buckets(df, ["key"], "t", GAP_MS)
    c = collect_sessions(x, s, "island_start", "t", ["t", "id"], [F.col("t")])
    return [[e["t"] for e in r["events"]] for r in c.collect()]


def _marker(df):
    x, s = session_buckets(df, ["key"], "t", GAP_MS, is_marker("is_end"))
    c = collect_sessions(x, s, "session_start", "t", ["t", "id"], [F.col("t")],
                         keep=F.col("closed"))
    return [[e["t"] for e in r["events"]] for r in c.collect()]


@pytest.mark.parametrize("name", list(CASES))
def test_gap_and_marker_sessions(spark, name):
    spec, gap_want, marker_want = CASES[name]
    df = _events(spark, spec, flag_false=True)
    assert _fmt(_gap(df)) == sorted(gap_want)
    assert _fmt(_marker(df)) == sorted(marker_want)


def test_positions_restart_per_session(spark):
    df = _events(spark, "0 10* 20 50 60* 200")
    x = label_marker_sessions(df, ["key"], "t", ["id"], is_marker("is_end"), GAP_MS, seq=True)
    got = sorted((r["t"] - EPOCH_MS, r["pos"], r["closed"]) for r in x.collect())
    assert got == [(0, 0, True), (10000, 1, True), (20000, 2, True), (50000, 0, True),
                   (60000, 1, True), (200000, 0, False)]


def test_null_key_is_its_own_group_and_duplicates_stay(spark):
    rows = [(None, 1, EPOCH_MS, None), (None, 1, EPOCH_MS, None), ("a", 2, EPOCH_MS, True)]
    df = spark.createDataFrame(rows, "key string, id long, t long, is_end boolean")
    x, s = session_buckets(df, ["key"], "t", GAP_MS)
    c = collect_sessions(x, s, "island_start", "t", ["t", "id"], [F.col("id")])
    got = sorted((r["_key"]["key"] or "", r["n_events"]) for r in c.collect())
    assert got == [("", 2), ("a", 1)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "key string, id long, t long, is_end boolean")
    assert _gap(df) == [] and _marker(df) == []


def test_non_positive_gap_is_rejected(spark):
    df = _events(spark, "0 1")
    with pytest.raises(ValueError):
        session_buckets(df, ["key"], "t", 0)


def test_payload_with_a_map_is_kept_in_order(spark):
    # Made-up events whose payload carries a map, which plain array sorting rejects.
    rows = [("k", 2, EPOCH_MS + 2000, {"a": "2"}), ("k", 1, EPOCH_MS + 1000, {"a": "1"}),
            ("k", 3, EPOCH_MS + 3000, None)]
    df = spark.createDataFrame(rows, "key string, id long, t long, props map<string,string>")
    x, s = session_buckets(df, ["key"], "t", GAP_MS)
    c = collect_sessions(x, s, "island_start", "t", ["t", "id"], [F.col("id"), F.col("props")])
    events = c.first()["events"]
    assert [e["id"] for e in events] == [1, 2, 3] and events[0]["props"] == {"a": "1"}
