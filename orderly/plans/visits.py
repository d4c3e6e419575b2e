"""Jobs over the product ``events`` table: visits (6-hour gap sessions), purchase
sessions (a visit closes at the first 6-hour quiet gap after a purchase) and each
user's events numbered in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import running_values, scan_in_order, unpack_key, with_bucket
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.sources.tables import read_user_events

KEYS = ["user_id"]
TS = "ts_us"
TIEBREAK = ["event_id"]
# Six hours of quiet end a visit (in microseconds).
VISIT_GAP_US = 6 * 3600 * 1_000_000
# Buckets for numbering a user's events: one day.
VISIT_BUCKET_US = 24 * 3600 * 1_000_000


def timed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events with a time, ``ts`` read as UTC wall time and kept as epoch µs."""
    df = read_user_events(spark, base_dir).filter(F.col("ts").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return df.withColumn(TS, F.timestamp_diff("MICROSECOND", epoch, F.col("ts")))


def _id_list(events: str = "events") -> F.Column:
    return F.array_join(F.transform(F.col(events), lambda e: e["event_id"].cast("string")), ",")


def visit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each user did in each visit, in order: 6-hour gap sessions."""
    x, b = session_buckets(timed_events(spark, base_dir), KEYS, TS, VISIT_GAP_US)
    s = collect_sessions(x, b, "island_start", TS, [TS, *TIEBREAK], [F.col("event_id")])
    return s.select(*unpack_key(KEYS), F.col("_start").alias("start_us"),
                    (F.col("_end") + VISIT_GAP_US).alias("end_us"),
                    F.col("n_events").cast("long"), _id_list().alias("event_ids"))


def purchase_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits that close at the first 6-hour quiet gap after a purchase."""
    mk = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    x, b = session_buckets(timed_events(spark, base_dir), KEYS, TS, VISIT_GAP_US, mk)
    s = collect_sessions(x, b, "session_start", TS, [TS, *TIEBREAK], [F.col("event_id")],
                         keep=F.col("closed"))
    return s.select(*unpack_key(KEYS), F.col("_start").alias("start_us"),
                    F.col("_end").alias("event_time_us"), F.col("n_events").cast("long"),
                    _id_list().alias("event_ids"))


def user_event_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's events numbered 0, 1, ... in (ts, event_id) order."""
    x = scan_in_order(timed_events(spark, base_dir), KEYS, TS, TIEBREAK,
                      bucket_width=VISIT_BUCKET_US, seq=True)
    return x.select("user_id", "seq", "event_id", F.col(TS).alias("ts_us"))


def visit_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each event type follows another within a visit, and for how many users.

    A row's step is read off the row before it, whose time also tells whether the visit went
    on. Buckets of time keep a very active user's rows spread out.
    """
    x = with_bucket(timed_events(spark, base_dir), KEYS, TS, VISIT_BUCKET_US)
    row = F.struct(TS, "event_id", "event_type")
    x = running_values(x, TS, ["event_id", "event_type"], [(row, "max", "_before", "before")])
    steps = (x.filter(F.col(TS) - F.col(f"_before.{TS}") < VISIT_GAP_US)
             .groupBy(F.col("_before.event_type").alias("from_type"), F.col("event_type").alias("to_type"), "user_id")
             .agg(F.count(F.lit(1)).alias("n")))
    pairs = steps.groupBy("from_type", "to_type").agg(F.sum("n").alias("n_steps"), F.count(F.lit(1)).alias("n_users"))
    return pairs.withColumn("share", F.col("n_steps") / F.sum("n_steps").over(Window.partitionBy("from_type")))


# Reference SQL (DuckDB) for the jobs above, over a view ``events`` of the same file.
VISIT_ISLANDS_CTE = """marked AS (
  SELECT user_id, event_id, event_type, epoch_us(ts) AS t,
         CASE WHEN epoch_us(ts) - lag(epoch_us(ts)) OVER w < 21600000000 THEN 0 ELSE 1 END AS brk
  FROM events WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
islands AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_id ORDER BY t, event_id
                           ROWS UNBOUNDED PRECEDING) AS island
  FROM marked)"""

VISIT_SESSIONS_SQL = f"""WITH {VISIT_ISLANDS_CTE}
SELECT user_id, min(t) AS start_us, max(t) + 21600000000 AS end_us, count(*) AS n_events,
       string_agg(CAST(event_id AS VARCHAR), ',' ORDER BY t, event_id) AS event_ids
FROM islands GROUP BY user_id, island"""

PURCHASE_SESSIONS_SQL = f"""WITH {VISIT_ISLANDS_CTE},
armed AS (
  SELECT *, coalesce(event_type = 'purchase', false) AS is_end,
         max(CASE WHEN event_type = 'purchase' THEN island END) OVER (
           PARTITION BY user_id ORDER BY t, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS marker_island
  FROM islands),
numbered AS (
  SELECT *, sum(CASE WHEN brk = 1 AND marker_island = island - 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY user_id ORDER BY t, event_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM armed)
SELECT user_id, min(t) AS start_us, max(t) AS event_time_us, count(*) AS n_events,
       string_agg(CAST(event_id AS VARCHAR), ',' ORDER BY t, event_id) AS event_ids
FROM numbered GROUP BY user_id, sid HAVING bool_or(is_end)"""

USER_EVENT_SEQUENCE_SQL = """SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) - 1 AS seq,
       event_id, epoch_us(ts) AS ts_us
FROM events WHERE ts IS NOT NULL"""

VISIT_TRANSITIONS_SQL = """WITH n AS (
  SELECT user_id, ts, event_type, lag(event_type) OVER w AS from_type, lag(ts) OVER w AS before
  FROM events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id NULLS FIRST, event_type NULLS FIRST)),
s AS (SELECT from_type, event_type AS to_type, count(*) AS n_steps, count(DISTINCT coalesce(user_id, -1)) AS n_users
      FROM n WHERE epoch_us(ts) - epoch_us(before) < 21600000000 GROUP BY ALL)
SELECT *, n_steps / sum(n_steps) OVER (PARTITION BY from_type) AS share FROM s"""
