"""Column expressions over the event record: time, validity, markers, list checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a landed event is rejected, in the order they are tested.
NO_KEY = "no_key"
NO_TIME = "no_time"
FUTURE_TIME = "future_time"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ms: str | Column = "event_timestamp") -> Column:
    """Epoch milliseconds as a UTC timestamp; null stays null."""
    return F.timestamp_millis(col(ms))


def epoch_ms_floor(ts: str | Column) -> Column:
    """Whole milliseconds since the epoch, rounded down, of a timestamp."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(1000)).cast("long")


def not_after(ms: str | Column, ts: str | Column) -> Column:
    """True when epoch-ms ``ms`` is not later than timestamp ``ts``.

    Compared as ``ms <= floor(ts_us / 1000)``, which is exact and cannot overflow
    even for absurd producer clocks.
    """
    return col(ms) <= epoch_ms_floor(ts)


def reject_reason(key: str = "msg_key", ms: str = "event_timestamp",
                  arrived: str = "ingest_ts") -> Column:
    """First failing validation rule of a landed event, or null when it is valid."""
    k, t = F.col(key), F.col(ms)
    return (F.when(k.isNull() | (k == ""), F.lit(NO_KEY))
            .when(t.isNull() | (t <= 0), F.lit(NO_TIME))
            .when(~not_after(t, arrived), F.lit(FUTURE_TIME)))


def is_valid(key: str = "msg_key", ms: str = "event_timestamp",
             arrived: str = "ingest_ts") -> Column:
    """The rows :func:`reject_reason` accepts, as a plain conjunction: the null,
    empty and positivity tests reach the Parquet scan as pushed filters."""
    k, t = F.col(key), F.col(ms)
    return (k.isNotNull() & (k != "") & t.isNotNull() & (t > 0)
            & not_after(t, arrived))


def is_marker(flag: str | Column = "is_last_msg") -> Column:
    """End marker: only an explicit true counts; false and unset do not."""
    return F.coalesce(col(flag), F.lit(False))


def list_is_sorted(arr: str | Column, field: str = "event_timestamp") -> Column:
    """Whether the non-null ``field`` values of an array of structs never decrease.

    Ties, empty lists and single elements are sorted; a null list gives null.
    One pass over the list, carrying the last time seen.
    """
    def step(state: Column, event: Column) -> Column:
        time = event[field].cast("bigint")
        return F.struct(F.coalesce(time, state["last"]).alias("last"),
                        (state["ok"] & F.coalesce(time >= state["last"], F.lit(True))).alias("ok"))

    start = F.struct(F.lit(None).cast("bigint").alias("last"), F.lit(True).alias("ok"))
    return F.aggregate(col(arr), start, step, lambda state: state["ok"])


def normalise_key(key: str | Column = "msg_key") -> Column:
    """Key with surrounding Unicode white space removed, then in lower case."""
    stripped = F.regexp_replace(col(key), r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return F.lower(stripped)


def utc_date(at: str | Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(col(at)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_hour(at: str | Column) -> Column:
    """The start of a timestamp's hour in UTC, whatever the session's time zone."""
    hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(col(at)) / F.lit(hour)) * F.lit(hour))
