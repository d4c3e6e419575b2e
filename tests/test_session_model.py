"""Gap and marker sessions against a row-by-row model, on random keys whose events
fall on a 10-second grid (so gaps of exactly 30 s, ties, repeated rows and bucket
edges all occur). The rows are made up for this test."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from orderly.functions.events import is_marker
from orderly.operators.sessions import collect_sessions, label_marker_sessions, session_buckets

GAP_MS = 30_000


def make_rows(seed: int, keys: int = 60):
    rng = random.Random(seed)
    rows, rid = [], 0
    for k in range(keys):
        key = None if k == 0 else f"k{k}"
        t = rng.randrange(0, 10) * 10_000
        for _ in range(rng.randrange(1, 40)):
            t += rng.choice([0, 10_000, 20_000, 30_000, 40_000, 60_000, 300_000])
            flag = rng.choice([None, False, True] + [None] * 4)
            rows.append((key, rid, t, flag))
            if rng.random() < 0.1:
                rows.append((key, rid, t, flag))
            rid += 1
    rng.shuffle(rows)
    return rows


def model(rows):
    """(gap sessions, closed marker sessions, open rows) per key, as sorted id lists."""
    by_key = defaultdict(list)
    for key, rid, t, flag in rows:
        by_key[key].append((t, rid, bool(flag)))
    gaps, markers, open_rows = set(), set(), set()
    for key, evs in by_key.items():
        evs.sort()
        islands = [[evs[0]]]
        for prev, cur in zip(evs, evs[1:]):
            if cur[0] - prev[0] >= GAP_MS:
                islands.append([])
            islands[-1].append(cur)
        for isl in islands:
            gaps.add((key, tuple(e[1] for e in isl)))
        session = []
        for isl in islands:
            session.extend(isl)
            if any(e[2] for e in isl):
                markers.add((key, tuple(e[1] for e in session)))
                session = []
        open_rows.update((key, e[1]) for e in session)
    return gaps, markers, open_rows


def test_sessions_match_model(spark):
    rows = make_rows(seed=5) + [(f"s{r[0]}", *r[1:]) for r in make_rows(seed=9) if r[0]]
    df = spark.createDataFrame(rows, "key string, id long, t long, is_end boolean")
    gaps, markers, open_rows = model(rows)

    x, s = session_buckets(df, ["key"], "t", GAP_MS)
    got_gaps = {(r["_key"]["key"], tuple(e["id"] for e in r["events"]))
                for r in collect_sessions(x, s, "island_start", "t", ["t", "id"],
                                          [F.col("id")]).collect()}
    assert got_gaps == gaps

    x, s = session_buckets(df, ["key"], "t", GAP_MS, is_marker("is_end"))
    got_markers = {(r["_key"]["key"], tuple(e["id"] for e in r["events"]))
                   for r in collect_sessions(x, s, "session_start", "t", ["t", "id"],
                                             [F.col("id")], keep=F.col("closed")).collect()}
    assert got_markers == markers

    labeled = label_marker_sessions(df, ["key"], "t", ["id"], is_marker("is_end"), GAP_MS)
    got_open = {(r["key"], r["id"]) for r in labeled.filter(~F.col("closed")).collect()}
    assert got_open == open_rows


def test_positions_match_model(spark):
    rows = make_rows(seed=13)
    df = spark.createDataFrame(rows, "key string, id long, t long, is_end boolean")
    labeled = label_marker_sessions(df, ["key"], "t", ["id"], is_marker("is_end"), GAP_MS,
                                    seq=True)
    got = defaultdict(list)
    for r in labeled.collect():
        got[(r["key"], r["session_start"])].append((r["t"], r["id"], r["seq"], r["pos"]))
    by_key = defaultdict(list)
    for key, rid, t, _flag in rows:
        by_key[key].append((t, rid))
    order = {k: sorted(v) for k, v in by_key.items()}
    for (key, _start), members in got.items():
        members.sort()
        assert [m[3] for m in members] == list(range(len(members)))
        for t, rid, seq, _pos in members:
            first = order[key].index((t, rid))
            count = order[key].count((t, rid))
            assert first <= seq < first + count
