"""Rules at the edges: text after a JSON object, repeats in a shuffle, late events, dates in
other time zones, sessions made elsewhere. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from orderly.functions.events import list_is_sorted, utc_date, utc_hour
from orderly.functions.json_events import parse_event_bodies
from orderly.sources.disorder import disorder
from orderly.streaming.jobs import late_events
from tests.conftest import data_root

GOOD = '{"msgKey":"k","value":1,"eventTimestamp":1000}'


@pytest.mark.parametrize("body,reason", [
    (GOOD, None),
    (f"  {GOOD}\n", None),
    (GOOD + '{"x":1}', "malformed"),
    (GOOD + " junk }", "malformed"),
    (GOOD + "," + GOOD, "malformed"),
    (GOOD + "],[{}", "malformed"),
    (f"[{GOOD}]", "malformed"),
    ('{"msgKey":"k","eventTimestamp":"1000\\n"}', "bad_field"),
    ('{"msgKey":"k","value":"7\\n","eventTimestamp":1000}', "bad_field"),
    ('{"msgKey":"k","eventTimestamp":1000,"fw":1,"fw":2}', None),
    ('{"msgKey":"k","eventTimestamp":1000,"extra":{"a":1,"a":2}}', None),
    ('{"msgKey":"k","msgKey":"k","eventTimestamp":1000}', "bad_field"),
    ('{"msgKey":"k","eventTimestamp":null}', "no_time"),
    ("", "malformed"),
    (None, "malformed"),
])
def test_json_body_rules(spark, body, reason):
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(body, at)], "body string, received_ts timestamp")
    assert parse_event_bodies(df).first()["reason"] == reason


def test_shuffle_is_a_repeatable_permutation_that_parts_repeats(spark):
    rows = [(i % 10, 1000 * (i % 10)) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, event_timestamp long")
    first, again = (sorted(map(tuple, disorder(df, 3).collect()), key=lambda r: r[2]) for _ in range(2))
    assert first == again
    assert [r[2] for r in first] == list(range(300))
    assert sorted(r[:2] for r in first) == sorted(rows)
    neighbours = sum(a[0] == b[0] for a, b in zip(first, first[1:]))
    assert neighbours < 100  # all 290 when repeats stay together, about 30 by chance
    seen = 0
    for _, time, *_ in sorted(disorder(df, 3, max_delay_ms=2500).collect(), key=lambda r: r[2]):
        assert seen - time <= 2500
        seen = max(seen, time)


def test_sortedness_of_a_long_list_takes_one_pass(spark):
    df = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(50_000)), lambda x: F.struct(x.alias("t"))).alias("a"))
    assert df.select(list_is_sorted("a", "t")).first()[0] is True
    assert df.select(list_is_sorted(F.reverse("a"), "t")).first()[0] is False


def test_late_events_are_counted_one_by_one(spark):
    valid = spark.createDataFrame([("a", 1)] * 5 + [("b", 1)] * 2, "msg_key string, event_timestamp long")
    sessions = spark.createDataFrame([("a", 1), ("a", 2)], "msg_key string, n_events long")
    assert {tuple(r) for r in late_events(valid, sessions).collect()} == {("a", 5, 2), ("b", 2, 2)}


def test_dates_do_not_follow_the_session_time_zone(spark):
    at = dt.datetime(2025, 6, 2, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(at,)], "at timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        day, hour = df.select(utc_date("at"), F.unix_seconds(utc_hour("at"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2025, 6, 2)
    assert hour == int(at.timestamp()) - 1800


def test_stateful_stream_runs_in_a_session_made_elsewhere():
    folder = tempfile.mkdtemp(prefix="orderly-elsewhere-")
    code = f"""
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", {folder!r}).getOrCreate())
sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
from orderly.streaming.jobs import sort_marker_sessions_stream
from orderly.plans.msg_sessions import sort_marker_sessions
base = {os.path.join(data_root(), "sf0.001")!r}
got, want = sort_marker_sessions_stream(spark, base).count(), sort_marker_sessions(spark, base).count()
assert got == want > 0, (got, want)
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", code], cwd=folder, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]
