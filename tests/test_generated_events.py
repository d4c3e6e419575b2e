"""5,000 generated events of one key in a random arrival order: exactly one session
comes out, it is sorted, and it holds exactly the input events. Also the sortedness
rule on small lists."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderly.functions.events import is_marker, list_is_sorted
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.sources.disorder import disorder
from orderly.sources.generate import generate_events

GAP_MS = 30_000


@pytest.fixture(scope="module")
def shuffled(spark):
    ev = generate_events(spark, 5000, keys=1, seed=3)
    return disorder(ev, seed=11, rows_per_batch=500).orderBy("arrival_order")


@pytest.mark.parametrize("rule", ["gap", "marker"])
def test_one_sorted_complete_session(spark, shuffled, rule):
    marker = is_marker("is_last_msg") if rule == "marker" else None
    x, s = session_buckets(shuffled, ["msg_key"], "event_timestamp", GAP_MS, marker)
    col = "session_start" if rule == "marker" else "island_start"
    keep = F.col("closed") if rule == "marker" else None
    c = collect_sessions(x, s, col, "event_timestamp", ["event_timestamp", "value"],
                         [F.col("value"), F.col("event_timestamp")], keep=keep)
    rows = c.select("n_events", list_is_sorted("events").alias("ok"),
                    F.transform("events", lambda e: e["value"]).alias("values")).collect()
    assert len(rows) == 1
    assert rows[0]["ok"] is True
    assert sorted(rows[0]["values"]) == list(range(5000))


def test_generated_times_swap_neighbours(shuffled):
    rows = shuffled.orderBy("value").select("event_timestamp").collect()
    times = [r[0] for r in rows]
    swaps = sum(1 for a, b in zip(times, times[1:]) if b < a)
    assert 0 < swaps < len(times)


@pytest.mark.parametrize("times,want", [
    ([], True), ([1], True), ([1, 1, 2], True), ([2, 1], False), (None, None),
    ([3, None, 5], True), ([5, None, 3], False)])
def test_is_sorted_rule(spark, times, want):
    events = None if times is None else [(t,) for t in times]
    df = spark.createDataFrame([(events,)], "events array<struct<event_timestamp:bigint>>")
    assert df.select(list_is_sorted("events")).first()[0] == want


def _sorted_rule(times):
    if times is None:
        return None
    present = [t for t in times if t is not None]
    return all(b >= a for a, b in zip(present, present[1:]))


def test_is_sorted_rule_on_random_lists(spark):
    import random
    rng = random.Random(21)
    lists = [None, []]
    for _ in range(300):
        n = rng.randrange(0, 8)
        lists.append([rng.choice([None, 1, 2, 2, 3, 5]) for _ in range(n)])
    rows = [(i, None if ts is None else [(t,) for t in ts]) for i, ts in enumerate(lists)]
    df = spark.createDataFrame(rows, "i int, events array<struct<event_timestamp:bigint>>")
    got = {r["i"]: r["ok"] for r in df.select("i", list_is_sorted("events").alias("ok")).collect()}
    assert got == {i: _sorted_rule(ts) for i, ts in enumerate(lists)}
