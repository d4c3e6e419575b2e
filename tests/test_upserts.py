"""Daily merges rebuild the batch session tables, replace only what new rows change, and
survive a run that fails before its commit."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderly.plans import msg_sessions, upserts
from orderly.sources.tables import MSG_EVENTS_SCHEMA
from tests.compare import spark_rows
from tests.conftest import data_root

MERGES = [(upserts.merge_gap_day, msg_sessions.sort_gap_sessions),
          (upserts.merge_marker_day, msg_sessions.sort_marker_sessions)]


def check_changes(changes, sessions) -> None:
    """Applied in date order, the changes give the sessions, and each changes something."""
    state: dict[tuple, tuple] = {}
    seen = set()
    for r in changes.orderBy("run_date").collect():
        session = r["msg_key"], r["session_start"]
        assert (r["run_date"], session) not in seen and (session in state) == (r["change"] != "new")
        seen.add((r["run_date"], session))
        if r["change"] == "removed":
            assert r["events"] is None and r["n_events"] is None
            del state[session]
        else:
            assert state.get(session) != tuple(r)[4:]
            state[session] = tuple(r)[4:]
    assert {(*k, *v) for k, v in map(hashable, state.items())} == {hashable(tuple(r)) for r in sessions.collect()}


def hashable(value):
    return tuple(map(hashable, value)) if isinstance(value, (tuple, list)) else value


@pytest.mark.parametrize("merge, batch", MERGES)
def test_merges_equal_batch_and_rerun_is_noop(spark, sf0001, scratch_dir, merge, batch):
    table = upserts.DailyTable(spark, os.path.join(scratch_dir, "table"))
    days = upserts.landing_dates(spark, sf0001)
    for day in days:
        merge(spark, sf0001, table, day)
    again = upserts.DailyTable(spark, table.root)
    merge(spark, sf0001, again, days[len(days) // 2])
    assert again.days == table.days and again.partitions == table.partitions
    assert spark_rows(again.sessions()) == spark_rows(batch(spark, sf0001))
    if merge is upserts.merge_marker_day:
        check_changes(upserts.change_feed(again), again.sessions())


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory) -> str:
    """Five days of events, made up for the test. On the last day one row comes three days late."""
    start, rows = dt.datetime(2025, 6, 2, 12, tzinfo=dt.timezone.utc), []

    def add(day: int, key: str, second: float, marker: bool | None, lag_days: int = 0) -> None:
        at = start + dt.timedelta(days=day, seconds=second)
        event = at - dt.timedelta(days=lag_days)
        rows.append((len(rows), key, len(rows), int(event.timestamp() * 1000), marker, at, None))

    for day in range(4):
        for key in ("a", "b"):
            for second in (0, 20, 60, 61, 200, 230, 400):
                add(day, key, second, second in (61, 230) or None)
    add(4, "a", 40, None, lag_days=3)  # joins what two gaps kept apart
    base = str(tmp_path_factory.mktemp("days"))
    spark.createDataFrame(rows, MSG_EVENTS_SCHEMA).write.parquet(f"{base}/msg_events.parquet")
    return base


@pytest.mark.parametrize("merge, batch", MERGES)
def test_a_late_row_replaces_one_partition_even_after_a_failure(spark, made_up, scratch_dir, monkeypatch, merge, batch):
    table = upserts.DailyTable(spark, os.path.join(scratch_dir, "table"))
    *days, last = upserts.landing_dates(spark, made_up)
    for day in days:
        merge(spark, made_up, table, day)
    before = dict(table.partitions)

    def fail(*_):
        raise RuntimeError("made up for the test")
    with monkeypatch.context() as broken:
        broken.setattr(upserts.DailyTable, "commit", fail)
        with pytest.raises(RuntimeError):
            merge(spark, made_up, table, last)
    table = upserts.DailyTable(spark, table.root)
    assert table.partitions == before
    merge(spark, made_up, table, last)
    # The marker session that the row joins began the evening before.
    replaced = dt.date(2025, 6, 3 if merge is upserts.merge_gap_day else 2)
    assert [d for d in before if table.partitions[d] != before[d]] == [replaced]
    assert spark_rows(table.sessions()) == spark_rows(batch(spark, made_up))


    if merge is upserts.merge_marker_day:
        changes = upserts.change_feed(table)
        check_changes(changes, table.sessions())
        on_last_day = changes.filter(F.col("run_date") == F.lit(last)).select("change").collect()
        assert [r["change"] for r in on_last_day] == ["changed"]


@pytest.mark.parametrize("merge", [upserts.merge_gap_day, upserts.merge_marker_day])
def test_a_run_writes_only_the_sessions_that_it_forms(spark, made_up, scratch_dir, merge):
    table = upserts.DailyTable(spark, os.path.join(scratch_dir, "table"))
    for day in upserts.landing_dates(spark, made_up):
        merge(spark, made_up, table, day)
    # The late row's session, and none of the others that began on the same day.
    assert spark.read.parquet(f"{table.current()}/sessions").count() == 1
    tables = [spark.read.parquet(f"{table.current()}/{name}") for name in os.listdir(table.current())]
    replaced = spark.read.parquet(f"{table.current()}/touched").count()
    # Each session once as it was and once as it is now, for the table and its change feed alike.
    assert sum(t.count() for t in tables if "events" in t.columns) == replaced + 1


def test_a_run_reads_only_the_files_of_its_date(spark, made_up, scratch_dir):
    landed = upserts.landed_by_date(spark, made_up, scratch_dir)
    days = upserts.landing_dates(spark, landed)
    assert days == upserts.landing_dates(spark, made_up)
    for day in days:
        rows, plain = (upserts._day_rows(spark, base, day, scratch_dir) for base in (landed, made_up))
        assert spark_rows(rows) == spark_rows(plain)
        files = {r[0] for r in rows.select(F.input_file_name()).distinct().collect()}
        assert files and all(f"landing_date={day}" in f for f in files)
