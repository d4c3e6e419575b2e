"""Jobs over ``raw_messages``: JSON ingest with a quarantine, producer-quality counts,
duplicate deliveries, and marker sessions built straight from the messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import is_marker
from orderly.functions.json_events import ACCEPTED, parse_event_bodies
from orderly.operators.keyed_scan import unpack_key
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.plans.common import GAP_MS, ms_ts
from orderly.sources.tables import read_raw_messages

EVENT_COLUMNS = ["delivery_id", "received_ts", "topic", "msg_key", "value", "event_timestamp",
                 "is_last_msg"]


def parse_messages(raw: DataFrame) -> DataFrame:
    """Every delivery with its parsed fields and ``reason`` (null when accepted).

    The parsed rows pass through a one-element ``inline`` generator: filters on
    ``reason`` then stay above the parse instead of being pushed below it with the
    whole parse inlined, so each body is parsed once.
    """
    parsed = parse_event_bodies(raw.select("delivery_id", "received_ts", "topic", "body"))
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def split_messages(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: typed events, and rejects with body and reason."""
    p = parse_messages(raw)
    accepted = p.filter(F.col("reason").isNull()).select(*EVENT_COLUMNS)
    rejected = p.filter(F.col("reason").isNotNull()).select(
        "delivery_id", "received_ts", "topic", "body", "reason")
    return accepted, rejected


def ingest_raw_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted deliveries as typed events (redelivered copies stay)."""
    accepted, _ = split_messages(read_raw_messages(spark, base_dir))
    return accepted


def quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries per topic and validation outcome."""
    p = parse_messages(read_raw_messages(spark, base_dir))
    outcome = F.coalesce(F.col("reason"), F.lit(ACCEPTED)).alias("reason")
    return p.groupBy("topic", outcome).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of deliveries with byte-identical bodies on the same topic.

    The aggregates are decomposable, so even a group of copies holding a large share
    of the table is combined map-side before its single row is formed.
    """
    raw = read_raw_messages(spark, base_dir)
    first = F.struct(F.col("received_ts"), F.col("delivery_id"))
    g = raw.groupBy("topic", "body").agg(
        F.min_by("delivery_id", first).alias("first_delivery_id"),
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_ts").alias("_a"), F.max("received_ts").alias("_b"))
    span = F.floor((F.unix_micros("_b") - F.unix_micros("_a")) / F.lit(1_000_000)).cast("long")
    return g.filter(F.col("n_deliveries") >= 2).select(
        "topic", "first_delivery_id", F.col("n_deliveries").cast("long"),
        span.alias("span_seconds"))


def message_sessions_of(accepted: DataFrame, gap: int = GAP_MS) -> DataFrame:
    """Closed marker sessions of accepted message events, ordered by
    (event_timestamp, delivery_id)."""
    x, s = session_buckets(accepted, ["msg_key"], "event_timestamp", gap,
                           is_marker("is_last_msg"))
    fields = [F.col(c) for c in ["delivery_id", "value", "event_timestamp", "is_last_msg"]]
    c = collect_sessions(x, s, "session_start", "event_timestamp",
                         ["event_timestamp", "delivery_id"], fields, keep=F.col("closed"))
    return c.select(*unpack_key(["msg_key"]), ms_ts("_start").alias("session_start"),
                    ms_ts("_end").alias("event_time"),
                    ms_ts(F.col("_end") + gap).alias("session_end"),
                    F.col("n_events").cast("long"), "events")


def raw_message_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """From JSON messages to ordered marker sessions (rejects are left out)."""
    accepted, _ = split_messages(read_raw_messages(spark, base_dir))
    return message_sessions_of(accepted)


# Reference SQL (DuckDB) for the duplicate-delivery report, over a view ``raw_messages``.
DUPLICATE_DELIVERIES_SQL = """SELECT topic, arg_min(delivery_id, {'r': received_ts, 'd': delivery_id})
         AS first_delivery_id, count(*) AS n_deliveries,
       CAST(floor((epoch_us(max(received_ts)) - epoch_us(min(received_ts))) / 1000000) AS BIGINT)
         AS span_seconds
FROM raw_messages GROUP BY topic, body HAVING count(*) >= 2"""

# The acceptance rules of :mod:`orderly.functions.json_events` in DuckDB's JSON
# functions: ``json_type`` tells integers, strings, booleans and nulls apart and
# ``json_keys`` lists repeated fields.
PARSED_MESSAGES_CTE = """r AS (
  SELECT *, coalesce(json_valid(body), false) AND try(json_type(body)) = 'OBJECT' AS is_obj
  FROM raw_messages),
k AS (SELECT *, CASE WHEN is_obj THEN try(json_keys(body)) END AS ks FROM r),
f AS (
  SELECT *,
    len(list_filter(ks, lambda x: x IN ('msgKey', 'msg_key'))) AS ck,
    len(list_filter(ks, lambda x: x = 'value')) AS cv,
    len(list_filter(ks, lambda x: x IN ('eventTimestamp', 'event_timestamp'))) AS ct,
    len(list_filter(ks, lambda x: x IN ('isLastMsg', 'is_last_msg'))) AS cm,
    CASE WHEN is_obj THEN coalesce(json_type(body, '$.msgKey'), json_type(body, '$.msg_key')) END AS tk,
    CASE WHEN is_obj THEN json_type(body, '$.value') END AS tv,
    CASE WHEN is_obj THEN coalesce(json_type(body, '$.eventTimestamp'),
                                   json_type(body, '$.event_timestamp')) END AS tt,
    CASE WHEN is_obj THEN coalesce(json_type(body, '$.isLastMsg'), json_type(body, '$.is_last_msg')) END AS tm,
    CASE WHEN is_obj THEN coalesce(json_extract_string(body, '$.msgKey'),
                                   json_extract_string(body, '$.msg_key')) END AS sk,
    CASE WHEN is_obj THEN json_extract_string(body, '$.value') END AS sv,
    CASE WHEN is_obj THEN coalesce(json_extract_string(body, '$.eventTimestamp'),
                                   json_extract_string(body, '$.event_timestamp')) END AS st,
    CASE WHEN is_obj THEN coalesce(json_extract_string(body, '$.isLastMsg'),
                                   json_extract_string(body, '$.is_last_msg')) END AS sm
  FROM k),
n AS (
  SELECT *,
    CASE WHEN tv IN ('BIGINT', 'UBIGINT') OR (tv = 'VARCHAR' AND regexp_full_match(sv, '[0-9]+'))
         THEN try_cast(sv AS HUGEINT) END AS nv,
    CASE WHEN tt IN ('BIGINT', 'UBIGINT') OR (tt = 'VARCHAR' AND regexp_full_match(st, '[0-9]+'))
         THEN try_cast(st AS HUGEINT) END AS nt
  FROM f),
p AS (
  SELECT delivery_id, received_ts, topic, body, sk, nv, nt, tm, sm,
    CASE WHEN NOT is_obj THEN 'malformed'
         WHEN greatest(ck, cv, ct, cm) > 1
           OR (ck = 1 AND tk NOT IN ('VARCHAR', 'NULL'))
           OR (cv = 1 AND (nv IS NULL OR nv NOT BETWEEN -2147483648 AND 2147483647))
           OR (ct = 1 AND tt <> 'NULL' AND (nt IS NULL
               OR nt NOT BETWEEN -9223372036854775808 AND 9223372036854775807))
           OR (cm = 1 AND tm NOT IN ('BOOLEAN', 'NULL')) THEN 'bad_field'
         WHEN ck = 0 OR tk = 'NULL' OR sk = '' THEN 'no_key'
         WHEN ct = 0 OR tt = 'NULL' OR nt <= 0 THEN 'no_time'
         WHEN nt > floor(epoch_us(received_ts) / 1000) THEN 'future_time'
    END AS reason
  FROM n)"""

ACCEPTED_MESSAGES_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT delivery_id, received_ts, topic, sk AS msg_key,
       CAST(CASE WHEN nv IS NULL THEN 0 ELSE nv END AS INTEGER) AS value,
       CAST(nt AS BIGINT) AS event_timestamp,
       CASE WHEN tm = 'BOOLEAN' THEN sm = 'true' END AS is_last_msg
FROM p WHERE reason IS NULL"""

QUARANTINE_REASONS_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT topic, coalesce(reason, 'accepted') AS reason, count(*) AS n_rows
FROM p GROUP BY 1, 2"""

MESSAGE_SESSIONS_SQL = f"""WITH a AS ({ACCEPTED_MESSAGES_SQL}),
m AS (
  SELECT *, coalesce(is_last_msg, false) AS mk,
         CASE WHEN event_timestamp - lag(event_timestamp) OVER w < 30000 THEN 0 ELSE 1 END AS brk
  FROM a WINDOW w AS (PARTITION BY msg_key ORDER BY event_timestamp, delivery_id)),
i AS (SELECT *, sum(brk) OVER (PARTITION BY msg_key ORDER BY event_timestamp, delivery_id
                               ROWS UNBOUNDED PRECEDING) AS island FROM m),
b AS (SELECT *, max(CASE WHEN mk THEN island END) OVER (
                  PARTITION BY msg_key ORDER BY event_timestamp, delivery_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mi FROM i),
s AS (SELECT *, sum(CASE WHEN brk = 1 AND mi = island - 1 THEN 1 ELSE 0 END) OVER (
                  PARTITION BY msg_key ORDER BY event_timestamp, delivery_id
                  ROWS UNBOUNDED PRECEDING) AS sid FROM b)
SELECT msg_key,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(min(event_timestamp)) AS session_start,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(max(event_timestamp)) AS event_time,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds(max(event_timestamp) + 30000)
         AS session_end,
       count(*) AS n_events,
       list({{'delivery_id': delivery_id, 'value': value, 'event_timestamp': event_timestamp,
              'is_last_msg': is_last_msg}} ORDER BY event_timestamp, delivery_id) AS events
FROM s GROUP BY msg_key, sid HAVING bool_or(mk)"""
