"""Daily incremental session tables: merge each landing day's rows into a stored table.

Each run reads one UTC landing date of ``msg_events`` (the filter on ``ingest_ts`` reaches the
Parquet scan) and leaves out invalid rows, which go to a quarantine folder per date. Of the
stored sessions, only those that a new row can change are taken apart and formed again:

- **gap sessions** with a new row less than a gap before, inside or after them;
- **marker sessions** likewise, and the session after a new row: a row between two sessions
  belongs to the later one. Sessions further on start behind a marker as before. Rows that no
  marker has closed yet wait in a table of pending rows.

Sessions are stored in a partition per UTC date of their start. A run adds a folder to the
partitions that hold a session it formed, and lists the sessions that it took apart; readers pass
over those in the folders of earlier runs. So a run writes what changed and nothing else, however
many dates its late rows reach back to. Its log entry, one file, names the folders and thereby
makes them count: what a failed run left behind is never read, and a date already in the log is
skipped. All folders lie below ``root``; nothing is deleted.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Collection

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import utc_date
from orderly.operators.keyed_scan import running_values, with_bucket
from orderly.plans.common import BUCKET_MS, EVENT_FIELDS, GAP_MS, KEYS, TS
from orderly.plans.landing import split_valid
from orderly.plans.msg_sessions import gap_session_lists, marker_session_lists
from orderly.sources.tables import read_msg_events
from orderly.streaming.replay import new_run_dir

ROW_FIELDS = ["msg_key", *EVENT_FIELDS]
ROW_SCHEMA = "msg_key string, msg_id bigint, value int, event_timestamp bigint, is_last_msg boolean, ingest_ts timestamp"
EVENTS_TYPE = "array<struct<msg_id:bigint,value:int,event_timestamp:bigint,is_last_msg:boolean,ingest_ts:timestamp>>"
SESSION_SCHEMA = ("msg_key string, session_start timestamp, event_time timestamp, session_end timestamp, "
                  f"n_events bigint, events {EVENTS_TYPE}")
# Sessions as a run stores them, ``same`` if they came out as they were.
STORED_SCHEMA = f"run long, run_date date, change string, {SESSION_SCHEMA}"
TOUCHED_SCHEMA = "run long, msg_key string, session_start timestamp, start_date date"
CHANGE_SCHEMA = ("run_date date, msg_key string, session_start timestamp, change string, event_time timestamp, "
                 f"session_end timestamp, n_events bigint, events {EVENTS_TYPE}")
# One row per partition that a run changed. It has no folder if sessions only left it.
LOG_SCHEMA = "run long, day date, version string, start_date date, folder string, last_event timestamp"
SESSION_ID = ["msg_key", "session_start"]
SESSION_COLUMNS = [*SESSION_ID, "event_time", "session_end", "n_events", "events"]
START_DATE = "start_date"
LANDING_DATE = "landing_date"


def landing_dates(spark: SparkSession, base_dir: str) -> list[dt.date]:
    """The UTC landing dates present, in order (one row per day reaches the driver)."""
    days = (read_msg_events(spark, base_dir).select(utc_date("ingest_ts").alias("d"))
            .distinct().orderBy("d").collect())
    return [r["d"] for r in days if r["d"] is not None]


def landed_by_date(spark: SparkSession, base_dir: str, root: str) -> str:
    """Copy ``msg_events`` below ``root`` with a folder per UTC landing date, and return the copy's
    base folder. A run then reads its own date only, where files that hold many dates would be
    scanned whole for each."""
    landed = f"{root}/landed"
    (read_msg_events(spark, base_dir).withColumn(LANDING_DATE, utc_date("ingest_ts"))
     .write.partitionBy(LANDING_DATE).parquet(f"{landed}/msg_events.parquet"))
    return landed


class DailyTable:
    """A table of sessions, partitioned by the date they start, with its log, below ``root``.

    The log is read once when the table is opened and kept up to date by :meth:`commit`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.days: dict[dt.date, str] = {}
        # Folders by run, and the latest event in any of them.
        self.partitions: dict[dt.date, tuple[dict[int, str | None], dt.datetime]] = {}
        try:
            entries = spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("run").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            entries = []
        self._apply(entries)

    def _apply(self, entries: list) -> None:
        for e in entries:
            self.days[e["day"]] = e["version"]
            if e["start_date"] is not None:
                folders, last = self.partitions.get(e["start_date"], ({}, e["last_event"]))
                self.partitions[e["start_date"]] = {**folders, e["run"]: e["folder"]}, max(last, e["last_event"] or last)

    def current(self) -> str | None:
        """The folder of the latest run."""
        return list(self.days.values())[-1] if self.days else None

    def merged(self, day: dt.date) -> bool:
        return day in self.days

    def formed(self, dates: Collection[dt.date] | None = None) -> DataFrame:
        """What all runs wrote of sessions that start on one of ``dates``, or of all."""
        folders = [folder for date, (runs, _) in sorted(self.partitions.items()) if dates is None or date in dates
                   for folder in runs.values() if folder is not None]
        if not folders:
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(*folders)

    def sessions(self, dates: Collection[dt.date] | None = None, among: DataFrame | None = None) -> DataFrame:
        """Sessions that start on one of ``dates``, or all; only those listed in ``among``, if given."""
        written = self.formed(dates)
        if not self.days:
            return written.select(*SESSION_COLUMNS)
        if among is not None:
            written = written.join(among, SESSION_ID, "left_semi")
        later = self.spark.read.schema(TOUCHED_SCHEMA).parquet(*[f"{v}/touched" for v in self.days.values()]).select(
            F.col("run").alias("_later"), F.col("msg_key").alias("_touched_key"), F.col("session_start").alias("_touched_start"))
        taken_apart = ((F.col("msg_key") == F.col("_touched_key")) & (F.col("session_start") == F.col("_touched_start"))
                       & (F.col("run") < F.col("_later")))
        return written.join(later, taken_apart, "left_anti").select(*SESSION_COLUMNS)

    def stored(self, name: str, schema: str) -> DataFrame:
        """A further table that the latest run wrote; empty before the first."""
        if self.current() is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.current()}/{name}")

    def next_version(self) -> str:
        """A folder of its own for each attempt, so that what a failed run left is in nobody's
        way: only a version that the log names counts."""
        return f"{self.root}/v{len(self.days):06d}-{uuid.uuid4().hex[:12]}"

    def add(self, version: str, day: dt.date, touched: DataFrame, formed: DataFrame) -> list[tuple]:
        """Write sessions that take the place of those ``touched``, and return what the log is to
        say of their partitions."""
        folder = f"{version}/sessions"
        (formed.select(F.lit(len(self.days)).cast("long").alias("run"), F.lit(day).alias("run_date"), "change",
                       *SESSION_COLUMNS)
         .withColumn(START_DATE, utc_date("session_start")).write.partitionBy(START_DATE).parquet(folder))
        written = self.spark.read.schema(f"{STORED_SCHEMA}, {START_DATE} date").parquet(folder)
        last = dict(map(tuple, written.groupBy(START_DATE).agg(F.max("event_time")).collect()))
        left = {r[0] for r in touched.select(START_DATE).distinct().collect()}
        return [(d, f"{folder}/{START_DATE}={d.isoformat()}" if d in last else None, last.get(d)) for d in sorted(left | set(last))]

    def commit(self, day: dt.date, version: str, partitions: list[tuple]) -> None:
        rows = [(len(self.days), day, version, *p) for p in partitions or [(None, None, None)]]
        entry = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(f"{self.root}/log")
        self._apply(entry.collect())


def _day_rows(spark: SparkSession, base_dir: str, day: dt.date, root: str) -> DataFrame:
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    rows = read_msg_events(spark, base_dir).filter(
        (F.col("ingest_ts") >= F.lit(start)) & (F.col("ingest_ts") < F.lit(end)))
    if LANDING_DATE in rows.columns:
        rows = rows.filter(F.col(LANDING_DATE) == F.lit(day)).drop(LANDING_DATE)
    clean, rejected = split_valid(rows)
    rejected.write.mode("overwrite").parquet(f"{root}/quarantine/day={day.isoformat()}")
    return clean.select(*ROW_FIELDS)


def _exploded(sessions: DataFrame) -> DataFrame:
    return sessions.select("msg_key", F.explode("events").alias("e")).select(
        "msg_key", *[F.col(f"e.{c}").alias(c) for c in EVENT_FIELDS])


def touched_sessions(table: DailyTable, new: DataFrame, after: Callable[[], Column]) -> DataFrame:
    """Stored sessions that a ``new`` row can change, as ``msg_key``, ``session_start`` and
    ``start_date``: those with a row less than a gap after their end or before it, and later
    than ``after()``.

    Each session is a point on its key's time line, where it can take no further row. The
    latest new row before that point decides, so no session is compared with each row. Only
    ids and times are read, from partitions that reach the earliest new row.
    """
    first = new.agg(F.min(TS)).first()[0]
    dates = [] if first is None else [
        d for d, (_, last) in table.partitions.items() if last.timestamp() * 1000 + GAP_MS > first]
    points = table.sessions(dates).select(*SESSION_ID, F.unix_millis("event_time").alias("_last"))
    points = points.withColumn(TS, F.col("_last") + GAP_MS)
    # Most new rows are later than all sessions of their key, and most sessions earlier than its
    # first row that isn't.
    ends = points.groupBy("msg_key").agg(F.max(TS).alias("_end"))
    late = new.select("msg_key", TS).join(ends, "msg_key").filter(F.col(TS) < F.col("_end")).drop("_end")
    reached = late.groupBy("msg_key").agg(F.min(TS).alias("_from"))
    points = points.join(reached, "msg_key").filter(F.col(TS) > F.col("_from")).drop("_from")
    points = points.withColumn("_kind", F.lit(0)).unionByName(
        late.withColumns({"_row": F.col(TS), "_kind": F.lit(1)}), allowMissingColumns=True)
    points = running_values(with_bucket(points, KEYS, TS, BUCKET_MS), TS, ["_kind", "session_start"], [
        ("_row", "max", "_latest_row", "before"), ("_last", "max", "_last_before", "before")])
    return points.filter("_kind = 0").filter(F.col("_latest_row") > after()).select(
        *SESSION_ID, utc_date("session_start").alias(START_DATE))


def _merge(spark: SparkSession, base_dir: str, table: DailyTable, day: dt.date, after: Callable[[], Column],
           form: Callable[[DataFrame, str], DataFrame], keep: Callable[[DataFrame, str], None] | None = None) -> None:
    """Merge one landing date: ``form`` makes sessions of the rows to be joined anew, and ``keep``
    stores what else the next run needs, given those sessions."""
    if table.merged(day):
        return
    new = _day_rows(spark, base_dir, day, table.root)
    version = table.next_version()
    (touched_sessions(table, new, after).select(F.lit(len(table.days)).cast("long").alias("run"), *SESSION_ID, START_DATE)
     .write.parquet(f"{version}/touched"))
    touched = spark.read.schema(TOUCHED_SCHEMA).parquet(f"{version}/touched")
    dates = {r[0] for r in touched.select(START_DATE).distinct().collect()}
    table.sessions(dates, among=touched).write.parquet(f"{version}/before")
    before = spark.read.schema(SESSION_SCHEMA).parquet(f"{version}/before")
    formed = _compared(before, form(_exploded(before).unionByName(new), version))
    partitions = table.add(version, day, touched, formed)
    written = spark.read.schema(STORED_SCHEMA).parquet(f"{version}/sessions")
    (touched.select(*SESSION_ID).join(written.filter("change <> 'new'"), SESSION_ID, "left_anti")
     .select(F.lit(day).alias("run_date"), *SESSION_ID).write.parquet(f"{version}/removed"))
    if keep is not None:
        keep(written, version)
    table.commit(day, version, partitions)


def _compared(before: DataFrame, formed: DataFrame) -> DataFrame:
    """``formed`` sessions with their ``change``: what became of the one that began at the same time."""
    old = before.select(*SESSION_ID, F.col("events").alias("_before"))
    change = (F.when(F.col("_before").isNull(), "new").when(F.col("_before") == F.col("events"), "same")
              .otherwise("changed"))
    return formed.join(old, SESSION_ID, "left").withColumn("change", change).drop("_before")


def merge_gap_day(spark: SparkSession, base_dir: str, table: DailyTable, day: dt.date) -> None:
    """Merge one landing date into the gap-session table."""
    _merge(spark, base_dir, table, day, after=lambda: F.unix_millis("session_start") - GAP_MS,
           form=lambda rows, version: gap_session_lists(rows))


def merge_marker_day(spark: SparkSession, base_dir: str, table: DailyTable,
                     day: dt.date) -> None:
    """Merge one landing date into the marker-session table and its pending rows."""
    def form(rows: DataFrame, version: str) -> DataFrame:
        # Written once, as closed sessions and the rows left open both come from it.
        rows.unionByName(table.stored("pending", ROW_SCHEMA)).write.parquet(f"{version}/work")
        return marker_session_lists(spark.read.schema(ROW_SCHEMA).parquet(f"{version}/work"))

    def keep_open(formed: DataFrame, version: str) -> None:
        closed = formed.groupBy("msg_key").agg(F.max(F.unix_millis("event_time")).alias("_closed"))
        work = spark.read.schema(ROW_SCHEMA).parquet(f"{version}/work").join(closed, "msg_key", "left")
        work.filter(F.col(TS) > F.coalesce("_closed", F.lit(-1))).select(*ROW_FIELDS).write.parquet(f"{version}/pending")

    _merge(spark, base_dir, table, day, form=form, keep=keep_open,
           after=lambda: F.coalesce("_last_before", F.lit(-1)))


def _run_all(spark: SparkSession, base_dir: str, name: str, merge) -> DailyTable:
    table = DailyTable(spark, new_run_dir(spark, name))
    landed = landed_by_date(spark, base_dir, table.root)
    for day in landing_dates(spark, landed):
        merge(spark, landed, table, day)
    return table


def gap_sessions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gap-session table after merging every landing date in order."""
    return _run_all(spark, base_dir, "gap-upsert", merge_gap_day).sessions()


def marker_sessions_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The marker-session table after merging every landing date in order."""
    return _run_all(spark, base_dir, "marker-upsert", merge_marker_day).sessions()


def session_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing date, the closed marker sessions that its rows added, changed or removed, so
    that readers of the session table needn't read it whole every day."""
    return change_feed(_run_all(spark, base_dir, "session-changes", merge_marker_day))


def change_feed(table: DailyTable) -> DataFrame:
    """The changes of all runs in the table's log."""
    if not table.days:
        return table.spark.createDataFrame([], CHANGE_SCHEMA)
    formed = table.formed().filter("change <> 'same'").select("run_date", *SESSION_ID, "change", *SESSION_COLUMNS[2:])
    removed = (table.spark.read.schema("run_date date, msg_key string, session_start timestamp")
               .parquet(*[f"{v}/removed" for v in table.days.values()]).withColumn("change", F.lit("removed")))
    return formed.unionByName(removed, allowMissingColumns=True)
