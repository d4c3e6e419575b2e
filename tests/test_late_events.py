"""Streams over events that come too late, and over a micro-batch that fails halfway.
All events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from orderly.operators.sessions import ordered_list
from orderly.plans import msg_sessions
from orderly.plans.common import EVENT_FIELDS, GAP_MS, ORDER, event_struct_fields, valid_msg_events
from orderly.sources.tables import MSG_EVENTS_SCHEMA
from orderly.streaming import jobs
from orderly.streaming.pieces import PieceTable, as_lists, sorted_pieces
from tests.compare import spark_rows

DAY = 24 * 3600
START = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def row(number: int, key: str, landed: float, lag: float, marker: bool | None = None) -> tuple:
    """An event that lands ``landed`` seconds after the start, ``lag`` seconds late."""
    at = START + dt.timedelta(seconds=landed)
    return number, key, number, int((at.timestamp() - lag) * 1000), marker, at, None


def events() -> tuple[list[tuple], list[tuple]]:
    """Rows of 16 days that come in time, and some that lag ten days and more."""
    prompt, number = [], 0
    for day in (0, 5, 10, 15):
        for key in ("a", "b", "A "):
            for second in (0, 1, 1, 29, 40, 69.999, 70, 100, 131):
                number += 1
                prompt.append(row(number, key, day * DAY + 200 + second, 150 * (number % 2), second in (40, 100) or None))
    late = [row(900, "a", 15 * DAY, 15 * DAY), row(901, "a", 15 * DAY, 15 * DAY), row(901, "a", 15 * DAY, 15 * DAY),
            row(902, "new", 15 * DAY + 5, 10 * DAY, True)]
    return prompt, late


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Tables with all rows and with those that come in time."""
    prompt, late = events()
    root = tmp_path_factory.mktemp("late")
    for name, rows in (("all", prompt + late), ("prompt", prompt)):
        spark.createDataFrame(rows, MSG_EVENTS_SCHEMA).write.parquet(f"{root}/{name}/msg_events.parquet")
    return f"{root}/all", f"{root}/prompt"


@pytest.mark.parametrize("run, batch", [
    (jobs.run_gap_sessions_stream, msg_sessions.sort_gap_sessions),
    (jobs.run_marker_sessions_stream, msg_sessions.sort_marker_sessions),
    (jobs.run_time_sorted_stream, msg_sessions.time_sorted)])
def test_late_rows_are_counted_and_the_rest_is_as_if_they_never_came(spark, folders, run, batch):
    got, report = run(spark, folders[0])
    want = batch(spark, folders[1])
    assert report.dropped_late == 4
    assert spark.read.parquet(f"{report.run_dir}/report").first()["dropped_late"] == 4
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_sessions_are_emitted_once_and_not_before_their_end(spark, folders):
    out = jobs.emit_on_watermark(spark, folders[0]).collect()
    assert len(out) == len({(r["msg_key"], r["session_start"]) for r in out}) == msg_sessions.sort_gap_sessions(spark, folders[1]).count()
    batches: dict[int, list] = {}
    for r in out:
        batches.setdefault(r["emitted_batch"], []).append(r)
    ordered = [batches[b] for b in sorted(batches)]
    assert len(ordered) > 1
    for earlier, later in zip(ordered, ordered[1:]):
        assert max(r["session_end"] for r in earlier) <= min(r["session_end"] for r in later)


def test_minutes_are_counted_without_late_rows(spark, folders):
    want = (valid_msg_events(spark, folders[1]).groupBy("msg_key", F.window(F.timestamp_millis("event_timestamp"), "1 minute"))
            .count().select("msg_key", "window.start", "count"))
    assert spark_rows(jobs.events_by_minute_stream(spark, folders[0])) == spark_rows(want)


def test_events_of_expired_windows_are_dropped_and_counted(spark, folders):
    got = {r["msg_key"]: (r["n_events"], r["dropped_late"]) for r in jobs.drop_late_events(spark, folders[0]).collect()}
    assert got == {"a": (39, 3), "b": (36, 0), "A ": (36, 0), "new": (1, 1)}


def test_arrival_buffers_hold_every_event_up_to_the_flush(spark, folders):
    lists = jobs.sort_until_marker_stream(spark, folders[1]).collect()
    assert {r["msg_key"] for r in lists} == {"a", "b", "A "}
    for r in lists:
        times = [e["event_timestamp"] for e in r["events"]]
        assert times == sorted(times) and any(e["is_last_msg"] for e in r["events"]) and r["n_events"] == len(times)
    assert sum(r["n_events"] for r in lists) == 108


def test_a_failed_micro_batch_loses_and_repeats_nothing(spark, folders):
    replay = jobs._msg_replay(spark, folders[1], "failing")
    table, calls = PieceTable(replay.path("table"), GAP_MS), []

    def fails_every_other_time(pieces):
        calls.append(1)
        if len(calls) % 2:
            raise RuntimeError("made up for the test")
        return as_lists(GAP_MS)(pieces)

    def build(df, checkpoint):
        pieces = sorted_pieces(df, ORDER, event_struct_fields(), GAP_MS, "1 hour")
        return table.sessions(pieces, checkpoint, markers=True, shape=fails_every_other_time)

    def run():
        while True:
            try:
                return replay.run({"table": build})
            except StreamingQueryException:
                pass

    for batch in replay.batch_ids:
        replay.land(batch)
        run()
    latest = valid_msg_events(spark, folders[1]).agg(F.max("event_timestamp")).first()[0]
    replay.land_rows(jobs._msg_drain(spark, latest).withColumn("arrival_batch", F.lit(-1).cast("long")), "drain")
    run()
    want = msg_sessions.sort_marker_sessions(spark, folders[1])
    assert len(calls) > 4
    assert spark_rows(table.results(spark).select(*want.columns)) == spark_rows(want)


def test_damaged_sessions_are_found(spark, folders):
    valid = valid_msg_events(spark, folders[1]).select("msg_key", *EVENT_FIELDS)
    damaged = valid.filter("msg_id <> 5").unionByName(valid.filter("msg_id = 7"))
    sessions = damaged.groupBy("msg_key").agg(ordered_list(ORDER, event_struct_fields()).alias("events"))
    found = {(r["side"], r["msg_id"], r["n"]) for r in msg_sessions.same_events(spark, folders[1], sessions).collect()}
    assert found == {("missing", 5, 1), ("extra", 7, 1)}
