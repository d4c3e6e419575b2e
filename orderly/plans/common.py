"""Shared definitions for jobs over ``msg_events``: validity, order and record fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import event_time, is_marker, is_valid
from orderly.operators.keyed_scan import DEFAULT_BUCKET_MS
from orderly.sources.tables import read_msg_events

KEYS = ["msg_key"]
TS = "event_timestamp"
# Order of a key's events: event time, then message id, then landing time. Rows tied
# on all three are copies of one message; value and marker flag (unset first) make
# their order deterministic too.
TIEBREAK = ["msg_id", "ingest_ts", "value", "is_last_msg"]
ORDER = [TS, *TIEBREAK]
# The quiet gap that ends a session: 30 seconds, in milliseconds.
GAP_MS = 30_000
BUCKET_MS = DEFAULT_BUCKET_MS
# Fields of one event inside a session list.
EVENT_FIELDS = ["msg_id", "value", "event_timestamp", "is_last_msg", "ingest_ts"]


def event_struct_fields() -> list[str]:
    return list(EVENT_FIELDS)


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows with a non-empty key and an event time above 0 and not after landing."""
    return df.filter(is_valid())


def valid_msg_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return valid_rows(read_msg_events(spark, base_dir))


def marker() -> Column:
    return is_marker("is_last_msg")


def order_struct() -> Column:
    """The three order fields a full tie is judged on."""
    return F.struct(*[F.col(c) for c in [TS, "msg_id", "ingest_ts"]])


def total_order_struct() -> Column:
    """The full sort order as one comparable value (unset marker flag coded -1)."""
    return F.struct(F.col(TS), F.col("msg_id"), F.col("ingest_ts"), F.col("value"),
                    F.coalesce(F.col("is_last_msg").cast("int"), F.lit(-1)))


def ms_ts(c: str | Column) -> Column:
    return event_time(c)


# DuckDB SQL stating what the jobs compute, used by the tests as an independent
# check. ``msg_events`` and the other landing tables are views of the same files.

# Valid landed events (the ``v`` relation of the statements below).
VALID_EVENTS_CTE = """v AS (
  SELECT * FROM msg_events
  WHERE msg_key IS NOT NULL AND msg_key <> '' AND event_timestamp IS NOT NULL
    AND event_timestamp > 0 AND event_timestamp <= floor(epoch_us(ingest_ts) / 1000))"""

# Gap islands over ``v``: ``brk`` marks a row at least 30 s after its predecessor,
# ``island`` numbers the islands of a key.
ISLANDS_CTE = VALID_EVENTS_CTE + """,
m AS (
  SELECT *, coalesce(is_last_msg, false) AS mk,
         CASE WHEN event_timestamp - lag(event_timestamp) OVER w < 30000 THEN 0 ELSE 1 END AS brk
  FROM v WINDOW w AS (PARTITION BY msg_key ORDER BY event_timestamp, msg_id, ingest_ts, value, is_last_msg NULLS FIRST)),
i AS (
  SELECT *, sum(brk) OVER (PARTITION BY msg_key ORDER BY event_timestamp, msg_id, ingest_ts, value, is_last_msg NULLS FIRST
                           ROWS UNBOUNDED PRECEDING) AS island
  FROM m)"""

# Marker sessions over the islands: ``sid`` numbers a key's sessions; ``closed`` is
# true when the session (or open run) holds a marker.
MARKER_SESSIONS_CTE = ISLANDS_CTE + """,
a AS (
  SELECT *, max(CASE WHEN mk THEN island END) OVER (
              PARTITION BY msg_key ORDER BY event_timestamp, msg_id, ingest_ts, value, is_last_msg NULLS FIRST
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mi
  FROM i),
s AS (
  SELECT *, sum(CASE WHEN brk = 1 AND mi = island - 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY msg_key ORDER BY event_timestamp, msg_id, ingest_ts, value, is_last_msg NULLS FIRST
              ROWS UNBOUNDED PRECEDING) AS sid
  FROM a),
c AS (
  SELECT *, bool_or(mk) OVER (PARTITION BY msg_key, sid) AS closed,
         min(event_timestamp) OVER (PARTITION BY msg_key, sid) AS sstart
  FROM s)"""

EVENT_STRUCT_SQL = ("{'msg_id': msg_id, 'value': value, 'event_timestamp': event_timestamp, "
                    "'is_last_msg': is_last_msg, 'ingest_ts': ingest_ts}")
ORDER_SQL = "event_timestamp, msg_id, ingest_ts, value, is_last_msg NULLS FIRST"
TOTAL_ORDER_STRUCT_SQL = ("{'t': event_timestamp, 'id': msg_id, 'at': ingest_ts, 'v': value, "
                          "'m': coalesce(CAST(is_last_msg AS INTEGER), -1)}")


def ts_sql(ms: str) -> str:
    """DuckDB expression: epoch milliseconds as a UTC timestamp."""
    return f"(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_milliseconds({ms}))"
