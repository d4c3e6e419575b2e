"""Jobs over ``event_batches``: uploads of buffered events from devices that were
offline. Lists are handled with higher-order array functions (no Python)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import is_marker, list_is_sorted, not_after
from orderly.operators.keyed_scan import unpack_key
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.plans.common import GAP_MS, ms_ts, valid_msg_events
from orderly.sources.tables import read_event_batches


def flatten_batches(batches: DataFrame) -> DataFrame:
    """One row per element of each non-null list, with its 0-based list position."""
    return batches.select(
        "batch_id", "msg_key", "uploaded_ts",
        F.posexplode("events").alias("pos", "e")).select(
        "batch_id", "msg_key", "uploaded_ts", F.col("pos").cast("int"),
        "e.value", "e.event_timestamp", "e.is_last_msg")


def flatten_event_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded batches exploded into event rows, keeping batch and position."""
    return flatten_batches(read_event_batches(spark, base_dir))


def is_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch: whether its timed events are in non-decreasing event-time order."""
    b = read_event_batches(spark, base_dir)
    return b.select("batch_id", "msg_key", list_is_sorted("events").alias("is_sorted"))


def sorted_events(events: str = "events"):
    """The list sorted by event time (nulls first), then value, then marker flag."""
    keyed = F.transform(F.col(events), lambda e: F.struct(
        e["event_timestamp"].alias("t"), e["value"].alias("v"),
        e["is_last_msg"].alias("m"), e.alias("e")))
    return F.transform(F.sort_array(keyed), lambda p: p["e"])


def sort_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch's event list sorted by event time, ascending."""
    b = read_event_batches(spark, base_dir)
    return b.select("batch_id", "msg_key", sorted_events().alias("events"))


def batch_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device: uploads, null lists, unsorted lists, events and untimed events."""
    b = read_event_batches(spark, base_dir)
    untimed = F.size(F.filter("events", lambda e: e["event_timestamp"].isNull()))
    g = b.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum(F.col("events").isNull().cast("long")).alias("n_null"),
        F.sum((list_is_sorted("events") == F.lit(False)).cast("long")).alias("n_unsorted"),
        F.sum(F.coalesce(F.size("events"), F.lit(0))).alias("n_events"),
        F.sum(F.coalesce(untimed, F.lit(0))).alias("n_null_times"))
    return g.select("msg_key", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                 ["n_batches", "n_null", "n_unsorted", "n_events", "n_null_times"]])


def duplicate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads repeating an earlier upload of the same device with identical events.

    The first upload of each group is found by a decomposable aggregate and joined
    back on the group (adaptive execution splits a group that dominates the table).
    """
    b = read_event_batches(spark, base_dir).withColumn("_h", F.xxhash64("msg_key", "events"))
    first = (b.groupBy("_h", "msg_key", "events")
             .agg(F.min(F.struct("uploaded_ts", "batch_id")).alias("_first"),
                  F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2))
    j = b.alias("b").join(first.alias("f"), (F.col("b._h") == F.col("f._h"))
                          & (F.col("b.msg_key") == F.col("f.msg_key"))
                          & F.col("b.events").eqNullSafe(F.col("f.events")))
    j = j.filter(F.col("b.batch_id") != F.col("f._first.batch_id"))
    delay = F.floor((F.unix_micros("b.uploaded_ts") - F.unix_micros("f._first.uploaded_ts"))
                    / F.lit(1_000_000)).cast("long")
    return j.select(F.col("b.batch_id").alias("batch_id"),
                    F.col("f._first.batch_id").alias("first_batch_id"),
                    delay.alias("delay_seconds"))


BATCH_EVENT_FIELDS = ["source", "id", "pos", "value", "event_timestamp", "is_last_msg"]


def valid_batch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elements of uploaded batches with a key and a time above 0 and not after the upload."""
    ok = ((F.col("msg_key") != "") & F.col("event_timestamp").isNotNull()
          & (F.col("event_timestamp") > 0) & not_after("event_timestamp", "uploaded_ts"))
    return flatten_event_batches(spark, base_dir).filter(ok)


def live_and_batch_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid live events and valid batch elements as one event stream."""
    live = valid_msg_events(spark, base_dir).select(
        "msg_key", F.lit("live").alias("source"), F.col("msg_id").alias("id"),
        F.lit(0).alias("pos"), "value", "event_timestamp", "is_last_msg")
    batch = valid_batch_events(spark, base_dir).select(
        "msg_key", F.lit("batch").alias("source"), F.col("batch_id").alias("id"), "pos",
        "value", "event_timestamp", "is_last_msg")
    return live.unionByName(batch)


def batch_upload_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker sessions over live and batch-uploaded events together."""
    ev = live_and_batch_events(spark, base_dir)
    x, s = session_buckets(ev, ["msg_key"], "event_timestamp", GAP_MS, is_marker("is_last_msg"))
    # Copies tied on all four order fields are ordered by value and marker flag.
    order = ["event_timestamp", "source", "id", "pos", "value", "is_last_msg"]
    c = collect_sessions(x, s, "session_start", "event_timestamp", order,
                         [F.col(f) for f in BATCH_EVENT_FIELDS], keep=F.col("closed"),
                         sums={"n_batch": (F.col("source") == "batch").cast("long")})
    return c.select(*unpack_key(["msg_key"]), ms_ts("_start").alias("session_start"),
                    ms_ts("_end").alias("event_time"),
                    ms_ts(F.col("_end") + GAP_MS).alias("session_end"),
                    F.col("n_events").cast("long"), F.col("n_batch").cast("long"), "events")


# Reference SQL (DuckDB) for the jobs above, over a view ``event_batches``.
FLATTEN_EVENT_BATCHES_SQL = """SELECT batch_id, msg_key, uploaded_ts, CAST(i AS INTEGER) AS pos,
       events[i + 1].value AS value, events[i + 1].event_timestamp AS event_timestamp,
       events[i + 1].is_last_msg AS is_last_msg
FROM event_batches, range(len(events)) AS r(i)
WHERE events IS NOT NULL"""

_TIMES_SQL = ("list_filter(list_transform(events, lambda e: e.event_timestamp), lambda t: t IS NOT NULL)")

IS_SORTED_SQL = f"""SELECT batch_id, msg_key,
       CASE WHEN events IS NULL THEN NULL ELSE {_TIMES_SQL} = list_sort({_TIMES_SQL}) END AS is_sorted
FROM event_batches"""

SORT_EVENTS_SQL = """SELECT batch_id, msg_key,
       list_transform(list_sort(list_transform(events, lambda e: {
           'k': e.event_timestamp IS NOT NULL, 't': coalesce(e.event_timestamp, 0),
           'v': e.value, 'm': coalesce(CAST(e.is_last_msg AS INTEGER), -1), 'e': e})), lambda p: p.e)
         AS events
FROM event_batches"""

BATCH_ORDER_REPORT_SQL = f"""SELECT msg_key, count(*) AS n_batches,
       CAST(sum(CASE WHEN events IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN {_TIMES_SQL} <> list_sort({_TIMES_SQL}) THEN 1 ELSE 0 END) AS BIGINT)
         AS n_unsorted,
       CAST(coalesce(sum(len(events)), 0) AS BIGINT) AS n_events,
       CAST(coalesce(sum(len(list_filter(events, lambda e: e.event_timestamp IS NULL))), 0) AS BIGINT)
         AS n_null_times
FROM event_batches GROUP BY msg_key"""

DUPLICATE_UPLOADS_SQL = """SELECT batch_id, first_batch_id,
       CAST(floor((epoch_us(uploaded_ts) - epoch_us(first_ts)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT batch_id, uploaded_ts,
             first_value(batch_id) OVER w AS first_batch_id,
             first_value(uploaded_ts) OVER w AS first_ts
      FROM event_batches
      WINDOW w AS (PARTITION BY msg_key, events ORDER BY uploaded_ts, batch_id))
WHERE batch_id <> first_batch_id"""

BATCH_UPLOAD_SESSIONS_SQL = """WITH ev AS (
  SELECT msg_key, 'live' AS source, msg_id AS id, 0 AS pos, value, event_timestamp, is_last_msg
  FROM msg_events
  WHERE msg_key IS NOT NULL AND msg_key <> '' AND event_timestamp IS NOT NULL
    AND event_timestamp > 0 AND event_timestamp <= floor(epoch_us(ingest_ts) / 1000)
  UNION ALL
  SELECT msg_key, 'batch', batch_id, CAST(i AS INTEGER), events[i + 1].value,
         events[i + 1].event_timestamp, events[i + 1].is_last_msg
  FROM event_batches, range(len(events)) AS r(i)
  WHERE events IS NOT NULL AND msg_key IS NOT NULL AND msg_key <> ''
    AND events[i + 1].event_timestamp IS NOT NULL AND events[i + 1].event_timestamp > 0
    AND events[i + 1].event_timestamp <= floor(epoch_us(uploaded_ts) / 1000)),
m AS (
  SELECT *, coalesce(is_last_msg, false) AS mk,
         CASE WHEN event_timestamp - lag(event_timestamp) OVER w < 30000 THEN 0 ELSE 1 END AS brk
  FROM ev WINDOW w AS (PARTITION BY msg_key ORDER BY event_timestamp, source, id, pos, value, is_last_msg NULLS FIRST)),
i AS (SELECT *, sum(brk) OVER (PARTITION BY msg_key ORDER BY event_timestamp, source, id, pos, value, is_last_msg NULLS FIRST
                               ROWS UNBOUNDED PRECEDING) AS island FROM m),
a AS (SELECT *, max(CASE WHEN mk THEN island END) OVER (
                  PARTITION BY msg_key ORDER BY event_timestamp, source, id, pos, value, is_last_msg NULLS FIRST
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mi FROM i),
s AS (SELECT *, sum(CASE WHEN brk = 1 AND mi = island - 1 THEN 1 ELSE 0 END) OVER (
                  PARTITION BY msg_key ORDER BY event_timestamp, source, id, pos, value, is_last_msg NULLS FIRST
                  ROWS UNBOUNDED PRECEDING) AS sid FROM a)
SELECT msg_key,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(min(event_timestamp)) AS session_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(max(event_timestamp)) AS event_time,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(max(event_timestamp) + 30000)
         AS session_end,
       count(*) AS n_events, CAST(sum(CASE WHEN source = 'batch' THEN 1 ELSE 0 END) AS BIGINT) AS n_batch,
       list({'source': source, 'id': id, 'pos': pos, 'value': value,
             'event_timestamp': event_timestamp, 'is_last_msg': is_last_msg}
            ORDER BY event_timestamp, source, id, pos, value, is_last_msg NULLS FIRST) AS events
FROM s GROUP BY msg_key, sid HAVING bool_or(mk)"""
