"""Jobs that follow each key through its ordered events: lost events, offline periods, one
history across all feeds, and the latest value of every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import event_time, is_marker, reject_reason
from orderly.operators.keyed_scan import running_values, scan_in_order, with_bucket
from orderly.plans.batches import flatten_event_batches, valid_batch_events
from orderly.plans.common import BUCKET_MS, KEYS, TS, VALID_EVENTS_CTE, ts_sql, valid_msg_events
from orderly.plans.landing import split_valid
from orderly.plans.raw import ACCEPTED_MESSAGES_SQL, ingest_raw_messages, split_messages
from orderly.sources.tables import read_msg_events, read_raw_messages

# Counter values that are compared in one place.
VALUE_BUCKET = 10_000


def missing_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of numbers missing from each key's counter, and the events on either side of them.

    The numbers present are looked at in buckets of values, so a key with many is spread out.
    """
    present = (valid_msg_events(spark, base_dir).filter("value is not null").groupBy("msg_key", F.col("value").cast("bigint").alias("value"))
               .agg(F.max(TS).alias("latest"), F.min(TS).alias("earliest")))
    before = F.struct("value", "latest")
    present = running_values(with_bucket(present, KEYS, "value", VALUE_BUCKET), "value", [],
                             [(before, "max", "_before", "before")])
    missing = F.col("value") - F.col("_before.value") - 1
    return present.filter(missing > 0).select(
        "msg_key", (F.col("_before.value") + 1).cast("int").alias("first_missing"),
        (F.col("value") - 1).cast("int").alias("last_missing"), missing.alias("n_missing"),
        event_time("_before.latest").alias("time_before"), event_time("earliest").alias("time_after"))


def offline_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each offline upload, the device's last live event before its events and the first one
    after them.

    Both ends of an upload are points on the device's time line, among its live events. One scan
    over buckets of time finds the nearest live event of every point.
    """
    uploads = valid_batch_events(spark, base_dir).groupBy("batch_id", "msg_key").agg(
        F.min(TS).alias("first"), F.max(TS).alias("last"))
    # At equal times the last event of an upload comes before a live event, and the first after it.
    points = uploads.select("batch_id", "msg_key", F.inline(F.array(
        F.struct(F.col("last").alias(TS), F.lit(0).alias("_kind")), F.struct(F.col("first").alias(TS), F.lit(2).alias("_kind")))))
    live = valid_msg_events(spark, base_dir).select(F.lit(None).cast("bigint").alias("batch_id"), "msg_key", TS,
                                                    F.lit(1).alias("_kind"), F.col(TS).alias("_live")).distinct()
    line = with_bucket(live.unionByName(points, allowMissingColumns=True), KEYS, TS, BUCKET_MS)
    line = running_values(line, TS, ["_kind"], [("_live", "max", "_earlier", "before"), ("_live", "min", "_later", "after")])
    first, last = F.col("_kind") == 2, F.col("_kind") == 0
    found = line.filter("_kind <> 1").groupBy("batch_id", "msg_key").agg(
        F.max(F.when(first, F.col(TS))).alias("first"), F.max(F.when(last, F.col(TS))).alias("last"),
        F.max(F.when(first, F.col("_earlier"))).alias("before"), F.max(F.when(last, F.col("_later"))).alias("after"))
    return found.select("batch_id", "msg_key", event_time("first").alias("first_event"), event_time("last").alias("last_event"),
                        event_time("before").alias("live_before"), event_time("after").alias("live_after"),
                        (F.col("after") - F.col("before")).alias("offline_ms"))


def unified_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event once, whichever of the three feeds brought it and however often, numbered per
    key in event-time order."""
    feeds = {"n_live": valid_msg_events(spark, base_dir).withColumnRenamed("ingest_ts", "arrived"),
             "n_raw": ingest_raw_messages(spark, base_dir).withColumnRenamed("received_ts", "arrived"),
             "n_upload": valid_batch_events(spark, base_dir).withColumnRenamed("uploaded_ts", "arrived")}
    copies = None
    for name, feed in feeds.items():
        feed = feed.select("msg_key", TS, F.coalesce("value", F.lit(0)).alias("value"), is_marker().alias("is_last_msg"),
                           "arrived", F.lit(name).alias("feed"))
        copies = feed if copies is None else copies.unionByName(feed)
    events = copies.groupBy("msg_key", TS, "value").agg(
        F.max("is_last_msg").alias("is_last_msg"), *[F.count(F.when(F.col("feed") == n, 1)).alias(n) for n in feeds],
        F.min("arrived").alias("first_arrival"))
    return scan_in_order(events, KEYS, TS, ["value"], seq=True).select(
        "msg_key", "seq", TS, "value", "is_last_msg", *feeds, "first_arrival")


def rejected_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the history leaves out, by feed: row, delivery or batch id, list position, reason."""
    rows = split_valid(read_msg_events(spark, base_dir))[1].select(
        F.lit("live").alias("feed"), F.col("msg_id").alias("id"), F.lit(None).cast("int").alias("pos"), "reason")
    messages = split_messages(read_raw_messages(spark, base_dir))[1].select(
        F.lit("raw").alias("feed"), F.col("delivery_id").alias("id"), F.lit(None).cast("int").alias("pos"), "reason")
    elements = (flatten_event_batches(spark, base_dir).withColumn("reason", reject_reason(arrived="uploaded_ts"))
                .filter("reason is not null").select(F.lit("upload").alias("feed"), F.col("batch_id").alias("id"), "pos", "reason"))
    return rows.unionByName(messages).unionByName(elements)


def latest_of(events: DataFrame) -> DataFrame:
    """One row per key of valid events: the latest one, the number of events and the last arrival."""
    return events.groupBy("msg_key").agg(F.max(F.struct(TS, "msg_id", "value")).alias("latest"),
                                         F.count(F.lit(1)).alias("n_events"), F.max("ingest_ts").alias("last_ingest"))


def merged_latest(parts: DataFrame) -> DataFrame:
    """One row per key of several results of :func:`latest_of`, in whatever order they came."""
    return parts.groupBy("msg_key").agg(F.max("latest").alias("latest"), F.sum("n_events").alias("n_events"),
                                        F.max("last_ingest").alias("last_ingest"))


# Reference SQL (DuckDB) for the jobs above; see ``orderly.plans.common``.
VALID_UPLOADS_CTE = """u AS (
  SELECT batch_id, msg_key, uploaded_ts, e.event_timestamp AS event_timestamp, e.value AS value, e.is_last_msg AS is_last_msg
  FROM (SELECT batch_id, msg_key, uploaded_ts, unnest(events) AS e FROM event_batches)
  WHERE msg_key <> '' AND e.event_timestamp > 0 AND e.event_timestamp <= floor(epoch_us(uploaded_ts) / 1000))"""

MISSING_EVENTS_SQL = f"""WITH {VALID_EVENTS_CTE},
p AS (SELECT msg_key, value, max(event_timestamp) AS latest, min(event_timestamp) AS earliest FROM v GROUP BY ALL),
n AS (SELECT *, lag(value) OVER w AS before, lag(latest) OVER w AS time_before
      FROM p WINDOW w AS (PARTITION BY msg_key ORDER BY value))
SELECT msg_key, before + 1 AS first_missing, value - 1 AS last_missing,
       CAST(value AS BIGINT) - before - 1 AS n_missing, {ts_sql('time_before')} AS time_before, {ts_sql('earliest')} AS time_after
FROM n WHERE value > before + 1"""

OFFLINE_PERIODS_SQL = f"""WITH {VALID_EVENTS_CTE}, {VALID_UPLOADS_CTE},
b AS (SELECT batch_id, msg_key, min(event_timestamp) AS f, max(event_timestamp) AS l FROM u GROUP BY ALL),
n AS (SELECT *, (SELECT max(event_timestamp) FROM v WHERE v.msg_key = b.msg_key AND event_timestamp <= f) AS p,
             (SELECT min(event_timestamp) FROM v WHERE v.msg_key = b.msg_key AND event_timestamp >= l) AS q FROM b)
SELECT batch_id, msg_key, {ts_sql('f')} AS first_event, {ts_sql('l')} AS last_event, {ts_sql('p')} AS live_before,
       {ts_sql('q')} AS live_after, q - p AS offline_ms FROM n"""

LATEST_EVENTS_SQL = f"""WITH {VALID_EVENTS_CTE},
g AS (SELECT msg_key, max({{'t': event_timestamp, 'i': msg_id, 'v': value}}) AS m, count(*) AS n, max(ingest_ts) AS last_ingest
      FROM v GROUP BY msg_key)
SELECT msg_key, m.t AS event_timestamp, m.i AS msg_id, m.v AS value, n AS n_events, last_ingest FROM g"""

UNIFIED_HISTORY_SQL = f"""WITH {VALID_EVENTS_CTE}, {VALID_UPLOADS_CTE}, a AS ({ACCEPTED_MESSAGES_SQL}),
c AS (SELECT msg_key, event_timestamp, value, is_last_msg, ingest_ts AS arrived, 0 AS feed FROM v
      UNION ALL SELECT msg_key, event_timestamp, value, is_last_msg, received_ts, 1 FROM a
      UNION ALL SELECT msg_key, event_timestamp, value, is_last_msg, uploaded_ts, 2 FROM u)
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY event_timestamp, coalesce(value, 0)) - 1 AS seq,
       event_timestamp, coalesce(value, 0) AS value, coalesce(bool_or(is_last_msg), false) AS is_last_msg,
       count(*) FILTER (feed = 0) AS n_live, count(*) FILTER (feed = 1) AS n_raw, count(*) FILTER (feed = 2) AS n_upload,
       min(arrived) AS first_arrival
FROM c GROUP BY msg_key, event_timestamp, coalesce(value, 0)"""
