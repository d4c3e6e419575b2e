"""Jobs over the landed ``msg_events`` table: projections, validation, redeliveries,
key hygiene, skew and arrival-disorder profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.events import (
    epoch_ms_floor, event_time, normalise_key, reject_reason, utc_date, utc_hour)
from orderly.operators.keyed_scan import running_values, with_bucket
from orderly.plans.common import GAP_MS, VALID_EVENTS_CTE, ts_sql, valid_msg_events
from orderly.sources.tables import read_msg_events

MSG_COLUMNS = ["msg_id", "msg_key", "value", "event_timestamp", "is_last_msg", "ingest_ts",
               "headers"]


def assign_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """All landed rows unchanged, plus ``event_time`` from the epoch-ms field."""
    return read_msg_events(spark, base_dir).withColumn("event_time", event_time("event_timestamp"))


def key_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The grouping key of each event (exactly as written) beside the whole event."""
    df = read_msg_events(spark, base_dir)
    return df.select(F.col("msg_key").alias("key"), F.struct(*MSG_COLUMNS).alias("event"))


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: clean rows unchanged; rejected rows with their reason."""
    r = df.withColumn("reason", reject_reason())
    clean = r.filter(F.col("reason").isNull()).drop("reason")
    rejected = r.filter(F.col("reason").isNotNull())
    return clean, rejected


def validate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine of landed events: one row per rejected row with its reason."""
    _, rejected = split_valid(read_msg_events(spark, base_dir))
    return rejected.select("msg_id", "msg_key", "event_timestamp", "ingest_ts", "reason")


def first_copies(df: DataFrame) -> DataFrame:
    """One row per msg_id: its earliest-landed copy, plus ``n_copies``.

    Copies of one message are few, so grouping by msg_id is balanced; ``min_by`` is
    combined map-side before the shuffle. Copies landed at the same instant are
    told apart by event time, value, marker flag, key and headers, so the choice is stable.
    Columns missing from ``df`` are simply not carried (callers that do not need the
    headers drop them first, which keeps them out of the shuffle).
    """
    cols = [c for c in MSG_COLUMNS if c != "msg_id" and c in df.columns]
    # Ordering fields first, each column once; an unset marker flag is coded -1.
    order = ["ingest_ts", "event_timestamp", "value", "is_last_msg", "msg_key", "headers"]
    flag = F.coalesce(F.col("is_last_msg").cast("int"), F.lit(-1)).alias("is_last_msg")
    row = F.struct(*[flag if c == "is_last_msg" else F.col(c) for c in order if c in df.columns])
    g = df.groupBy("msg_id").agg(F.min(row).alias("_first"), F.count(F.lit(1)).alias("n_copies"))
    marked = F.col("_first.is_last_msg")
    return g.select("msg_id", *[
        (F.when(marked >= 0, marked == 1) if c == "is_last_msg" else F.col(f"_first.{c}")).alias(c)
        for c in cols], "n_copies")


def drop_redeliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed messages without redelivered or repeated copies (first arrival kept)."""
    return first_copies(read_msg_events(spark, base_dir))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key: landed rows, distinct messages, extra copies and exact repeated rows.

    Three aggregations, each combined map-side: distinct rows, then messages, then
    keys. A hot key is spread over its many distinct rows and messages until the
    last, already reduced, step.
    """
    df = read_msg_events(spark, base_dir)
    rows = df.groupBy(*MSG_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    msgs = rows.groupBy("msg_key", "msg_id").agg(F.sum("_c").alias("_rows"),
                                                 F.count(F.lit(1)).alias("_distinct"))
    keys = msgs.groupBy("msg_key").agg(F.sum("_rows").alias("n_rows"),
                                       F.count(F.lit(1)).alias("n_messages"),
                                       F.sum("_distinct").alias("_distinct"))
    return keys.select("msg_key", F.col("n_rows").cast("long"), F.col("n_messages").cast("long"),
                       (F.col("n_rows") - F.col("n_messages")).cast("long").alias("n_extra_copies"),
                       (F.col("n_rows") - F.col("_distinct")).cast("long").alias("n_exact_repeats"))


def key_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys written in several spellings that differ only by case or outer white space."""
    df = read_msg_events(spark, base_dir).filter(F.col("msg_key").isNotNull())
    spell = df.groupBy("msg_key").agg(F.count(F.lit(1)).alias("_n"))
    g = spell.groupBy(normalise_key("msg_key").alias("norm_key")).agg(
        F.sort_array(F.collect_list("msg_key")).alias("variants"),
        F.sum("_n").alias("n_rows"))
    return g.filter(F.size("variants") >= 2).select(
        "norm_key", "variants", F.col("n_rows").cast("long"))


def largest_keys(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` keys by valid event count with their share of all valid rows."""
    v = valid_msg_events(spark, base_dir)
    counts = v.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows").alias("_total")).withColumn("_one", F.lit(1))
    o = [F.col("n_rows").desc(), F.col("msg_key").asc()]
    best = counts.orderBy(*o).limit(top).withColumn("_one", F.lit(1))
    # ``total`` is one row: broadcasting it is safe at any scale.
    j = best.join(F.broadcast(total), "_one")
    return j.select(F.row_number().over(Window.orderBy(*o)).cast("int").alias("rank"),
                    "msg_key", F.col("n_rows").cast("long"),
                    (F.col("n_rows") / F.col("_total")).alias("share"))


def approx_active_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event-time hour: valid rows and an estimate (HLL++) of distinct keys."""
    v = valid_msg_events(spark, base_dir)
    hour = utc_hour(event_time("event_timestamp")).alias("hour")
    return v.groupBy(hour).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.approx_count_distinct("msg_key", 0.01).cast("long").alias("approx_keys"))


def lateness_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landing date: approximate quantiles (rank error 1e-4) of arrival delay."""
    v = valid_msg_events(spark, base_dir)
    delay = epoch_ms_floor("ingest_ts") - F.col("event_timestamp")
    q = F.percentile_approx(delay, [0.5, 0.9, 0.99, 0.999], 10000)
    g = v.groupBy(utc_date("ingest_ts").alias("ingest_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return g.select("ingest_date", F.col("n_rows").cast("long"),
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in
                      enumerate(["p50_ms", "p90_ms", "p99_ms", "p999_ms"])])


# Arrival order of landed rows: landing time, then message id, then event time.
ARRIVAL_TS = "_arr_us"
ARRIVAL_TIEBREAK = ["msg_id", "event_timestamp"]
ARRIVAL_BUCKET_US = 5 * 60 * 1_000_000


def in_arrival_order(valid: DataFrame) -> DataFrame:
    """Valid rows prepared for a per-key scan in arrival order."""
    x = valid.withColumn(ARRIVAL_TS, F.unix_micros("ingest_ts"))
    return with_bucket(x, ["msg_key"], ARRIVAL_TS, ARRIVAL_BUCKET_US)


def _arrival_struct() -> Column:
    return F.struct(F.col(ARRIVAL_TS), F.col("msg_id"), F.col("event_timestamp"))


def arrival_disorder(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, how often consecutive arrivals go backwards in event time."""
    x = in_arrival_order(valid_msg_events(spark, base_dir))
    # The previous arrival is the greatest arrival tuple before the row.
    x = running_values(x, ARRIVAL_TS, ARRIVAL_TIEBREAK,
                       [(_arrival_struct(), "max", "_prev", "before")])
    rev = (F.col("_prev.event_timestamp") > F.col("event_timestamp")).cast("long")
    g = x.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.sum(F.coalesce(rev, F.lit(0))).alias("n_reversed"))
    return g.select("msg_key", F.col("n_rows").cast("long"), F.col("n_reversed").cast("long"),
                    F.when(F.col("n_rows") > 1, F.col("n_reversed") / (F.col("n_rows") - 1))
                    .alias("reversed_fraction"))


def max_lateness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, how far events arrive behind the latest event already received."""
    x = in_arrival_order(valid_msg_events(spark, base_dir))
    x = running_values(x, ARRIVAL_TS, ARRIVAL_TIEBREAK,
                       [("event_timestamp", "max", "_seen", "before")])
    late = F.greatest(F.coalesce(F.col("_seen") - F.col("event_timestamp"), F.lit(0)), F.lit(0))
    g = x.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.sum((late > 0).cast("long")).alias("n_late"),
                                 F.max(late).alias("max_lateness_ms"))
    return g.select("msg_key", F.col("n_rows").cast("long"), F.col("n_late").cast("long"),
                    F.col("max_lateness_ms").cast("long"))


# Watermark delays compared by late_rows_for_delay, in seconds.
CANDIDATE_DELAYS_S = [0, 60, 600, 3600, 21600, 172800]
# Global landing-time buckets for the all-keys running maximum: one second.
GLOBAL_BUCKET_US = 1_000_000


def behind_global_max(valid: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Each valid row with ``_m``, the greatest event time among rows landed strictly
    earlier (any key), and ``_behind = _m - event_timestamp``; null for the first
    landing. With ``tiebreak``, rows landed at the same instant are ordered by those
    columns and ``_m`` covers the rows before in that order instead.

    The running maximum is a two-level scan over one-second landing buckets: the
    rows stay spread over all buckets and only the per-bucket maxima are ordered
    in one place.
    """
    x = valid.withColumn(ARRIVAL_TS, F.unix_micros("ingest_ts")).withColumn("_all", F.lit(0))
    x = with_bucket(x, ["_all"], ARRIVAL_TS, GLOBAL_BUCKET_US)
    x = running_values(x, ARRIVAL_TS, tiebreak or [],
                       [("event_timestamp", "max", "_m", "before")],
                       strictly_earlier=tiebreak is None)
    return x.withColumn("_behind", F.col("_m") - F.col("event_timestamp"))


def late_rows_for_delay(spark: SparkSession, base_dir: str,
                        delays_s: list[int] | None = None) -> DataFrame:
    """For candidate watermark delays, the rows a watermark of that delay would drop.

    ``n_late``: event time at or behind the watermark (the stateful-operator rule);
    ``n_late_gap``: event time plus the 30 s gap at or behind it (the gap-session rule).
    """
    delays_s = delays_s or CANDIDATE_DELAYS_S
    x = behind_global_max(valid_msg_events(spark, base_dir))
    b = F.col("_behind")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for d in delays_s:
        aggs.append(F.sum((b >= d * 1000).cast("long")).alias(f"_l{d}"))
        aggs.append(F.sum((b >= d * 1000 + GAP_MS).cast("long")).alias(f"_g{d}"))
    r = x.agg(*aggs)
    per_delay = F.explode(F.array(*[F.struct(
        F.lit(d).cast("long").alias("delay_seconds"), F.col("n_rows").cast("long").alias("n_rows"),
        F.coalesce(F.col(f"_l{d}"), F.lit(0)).cast("long").alias("n_late"),
        F.coalesce(F.col(f"_g{d}"), F.lit(0)).cast("long").alias("n_late_gap"))
        for d in delays_s]))
    return r.select(per_delay.alias("_r")).select("_r.*")


# Reference SQL (DuckDB) for the jobs above; see ``orderly.plans.common``.
ASSIGN_EVENT_TIME_SQL = f"""SELECT *, {ts_sql('event_timestamp')} AS event_time
FROM msg_events"""

KEY_BY_SQL = """SELECT msg_key AS key,
       {'msg_id': msg_id, 'msg_key': msg_key, 'value': value, 'event_timestamp': event_timestamp,
        'is_last_msg': is_last_msg, 'ingest_ts': ingest_ts, 'headers': headers} AS event
FROM msg_events"""

VALIDATE_EVENTS_SQL = """SELECT msg_id, msg_key, event_timestamp, ingest_ts,
       CASE WHEN msg_key IS NULL OR msg_key = '' THEN 'no_key'
            WHEN event_timestamp IS NULL OR event_timestamp <= 0 THEN 'no_time'
            ELSE 'future_time' END AS reason
FROM msg_events
WHERE msg_key IS NULL OR msg_key = '' OR event_timestamp IS NULL OR event_timestamp <= 0
   OR event_timestamp > floor(epoch_us(ingest_ts) / 1000)"""

DROP_REDELIVERIES_SQL = """SELECT * EXCLUDE (rn, n), n AS n_copies FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts, event_timestamp NULLS FIRST,
           value, is_last_msg NULLS FIRST, msg_key NULLS FIRST, headers NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY msg_id) AS n
  FROM msg_events) WHERE rn = 1"""

REDELIVERY_REPORT_SQL = """WITH d AS (
  SELECT msg_key, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM msg_events) GROUP BY msg_key)
SELECT e.msg_key, count(*) AS n_rows, count(DISTINCT msg_id) AS n_messages,
       count(*) - count(DISTINCT msg_id) AS n_extra_copies,
       count(*) - any_value(d.distinct_rows) AS n_exact_repeats
FROM msg_events e JOIN d ON e.msg_key IS NOT DISTINCT FROM d.msg_key
GROUP BY e.msg_key"""

LARGEST_KEYS_SQL = f"""WITH {VALID_EVENTS_CTE},
k AS (SELECT msg_key, count(*) AS n_rows FROM v GROUP BY msg_key)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, msg_key) AS INTEGER) AS rank, msg_key,
       n_rows, n_rows / (SELECT sum(n_rows) FROM k) AS share
FROM k ORDER BY n_rows DESC, msg_key LIMIT 20"""

ARRIVAL_DISORDER_SQL = f"""WITH {VALID_EVENTS_CTE},
p AS (SELECT msg_key, event_timestamp, lag(event_timestamp) OVER (
        PARTITION BY msg_key ORDER BY ingest_ts, msg_id, event_timestamp) AS prev
      FROM v)
SELECT msg_key, count(*) AS n_rows,
       CAST(sum(CASE WHEN prev > event_timestamp THEN 1 ELSE 0 END) AS BIGINT) AS n_reversed,
       CASE WHEN count(*) > 1 THEN sum(CASE WHEN prev > event_timestamp THEN 1 ELSE 0 END)
                                   / (count(*) - 1) END AS reversed_fraction
FROM p GROUP BY msg_key"""

MAX_LATENESS_SQL = f"""WITH {VALID_EVENTS_CTE},
p AS (SELECT msg_key, greatest(coalesce(max(event_timestamp) OVER (
        PARTITION BY msg_key ORDER BY ingest_ts, msg_id, event_timestamp
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_timestamp, 0), 0) AS late
      FROM v)
SELECT msg_key, count(*) AS n_rows, CAST(sum(CASE WHEN late > 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(late) AS max_lateness_ms
FROM p GROUP BY msg_key"""

LATE_ROWS_FOR_DELAY_SQL = f"""WITH {VALID_EVENTS_CTE},
w AS (SELECT event_timestamp, max(event_timestamp) OVER (
        ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM v),
d AS (SELECT unnest([0, 60, 600, 3600, 21600, 172800]) AS delay_seconds)
SELECT CAST(delay_seconds AS BIGINT) AS delay_seconds, count(*) AS n_rows,
       CAST(sum(CASE WHEN event_timestamp <= m - delay_seconds * 1000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(CASE WHEN event_timestamp + 30000 <= m - delay_seconds * 1000 THEN 1 ELSE 0 END) AS BIGINT)
         AS n_late_gap
FROM w, d GROUP BY delay_seconds"""

KEY_VARIANTS_SQL = """WITH k AS (
  SELECT msg_key, lower(regexp_replace(msg_key, '^\\s+|\\s+$', '', 'g')) AS norm_key, count(*) AS n
  FROM msg_events WHERE msg_key IS NOT NULL GROUP BY msg_key)
SELECT norm_key, list_sort(list(msg_key)) AS variants, sum(n) AS n_rows
FROM k GROUP BY norm_key HAVING count(*) >= 2"""


def disorder_events(spark: SparkSession, base_dir: str, seed: int = 42,
                    rows_per_batch: int = 10_000, max_delay_ms: int | None = None) -> DataFrame:
    """Landed rows unchanged, in a seeded random arrival order with arrival batches."""
    from orderly.sources.disorder import disorder
    return disorder(read_msg_events(spark, base_dir), seed, rows_per_batch, max_delay_ms)


# Watermark delay assumed by reorder_buffer_peak: 10 minutes.
REORDER_DELAY_MS = 10 * 60 * 1000
# Buckets of the event-time scan in reorder_buffer_peak: one minute.
VALUE_BUCKET_MS = 60_000


def reorder_buffer_peak(spark: SparkSession, base_dir: str,
                        delay_ms: int = REORDER_DELAY_MS) -> DataFrame:
    """Per key, the most events a reorder buffer holds at once under a global
    watermark of (greatest event time processed) minus ``delay_ms``.

    Rows are processed in arrival order. A row at or behind the watermark is
    dropped; otherwise it is held until the watermark reaches it. The watermark only
    rises, so after row r's step (watermark ``T(r)``) every held row processed later
    is newer than ``T(r)``; the key's buffer after that step is therefore

        held rows of the key up to r (arrival order)
        - held rows of the key with event time <= T(r).

    Both are per-key prefix counts, one in arrival order and one in event-time
    order, computed with bucketed scans; the global running maximum is a scan over
    one-second landing buckets. No step is simulated row by row.
    """
    x = behind_global_max(valid_msg_events(spark, base_dir), tiebreak=ARRIVAL_TIEBREAK)
    et = F.col("event_timestamp")
    x = x.withColumn("_held", ~(F.col("_m").isNotNull() & (et <= F.col("_m") - delay_ms)))
    x = x.withColumn("_T", F.greatest(F.col("_m"), et) - delay_ms)
    k = with_bucket(x.drop("_key", "_bucket"), ["msg_key"], ARRIVAL_TS, ARRIVAL_BUCKET_US)
    held = F.col("_held").cast("long")
    k = running_values(k, ARRIVAL_TS, ARRIVAL_TIEBREAK, [(held, "sum", "_hb", "before")])
    k = k.withColumn("_H", F.col("_hb") + held)
    per_key = k.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((~F.col("_held")).cast("long")).alias("n_dropped"))
    hk = k.filter(F.col("_held"))
    rows = hk.select("msg_key", et.alias("_val"), F.lit(0).alias("_kind"),
                     F.lit(None).cast("long").alias("_H"))
    queries = hk.select("msg_key", F.col("_T").alias("_val"), F.lit(1).alias("_kind"), "_H")
    u = with_bucket(rows.unionByName(queries), ["msg_key"], "_val", VALUE_BUCKET_MS)
    u = running_values(u, "_val", ["_kind"],
                       [((F.col("_kind") == 0).cast("long"), "sum", "_rel", "before")])
    peaks = (u.filter(F.col("_kind") == 1)
             .groupBy("msg_key").agg(F.max(F.col("_H") - F.col("_rel")).alias("peak_held")))
    out = per_key.join(peaks, "msg_key", "left")
    return out.select("msg_key", F.col("n_rows").cast("long"), F.col("n_dropped").cast("long"),
                      F.coalesce("peak_held", F.lit(0)).cast("long").alias("peak_held"))


# Fan-out of the merge levels in arrival_inversions.
INVERSION_FANOUT = 8


def arrival_inversions(spark: SparkSession, base_dir: str,
                       fanout: int = INVERSION_FANOUT) -> DataFrame:
    """Per key, the pairs of rows that arrived in the wrong event-time order.

    Each row gets its position ``seq`` in the key's arrival order. Two rows are
    counted at the one level where their positions first fall in the same group of
    ``fanout ** (level + 1)``: there they sit in different sub-groups, and the later
    one counts the earlier rows of its group with a strictly greater event time,
    sub-group by sub-group, in one bucketed scan in descending event-time order.
    Levels grow with log(rows of the largest key); no group is ever scanned by a
    single task, and no pair is formed.
    """
    v = valid_msg_events(spark, base_dir).withColumn(ARRIVAL_TS, F.unix_micros("ingest_ts"))
    from orderly.operators.keyed_scan import scan_in_order
    s = scan_in_order(v, ["msg_key"], ARRIVAL_TS, ARRIVAL_TIEBREAK,
                      bucket_width=ARRIVAL_BUCKET_US, seq=True)
    s = s.select("msg_key", "seq", (-F.col("event_timestamp")).alias("_neg"))
    n_max = s.agg(F.max("seq")).first()[0]
    totals = s.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_rows"))
    level, span = 0, 1
    per_level = []
    while n_max is not None and span <= n_max:
        digit = (F.floor(F.col("seq") / F.lit(span)) % fanout).cast("int")
        group = F.floor(F.col("seq") / F.lit(span * fanout)).cast("long")
        x = with_bucket(s.withColumn("_d", digit).withColumn("_g", group),
                        ["msg_key", "_g"], "_neg", VALUE_BUCKET_MS)
        specs = [(F.when(F.col("_d") == i, 1).otherwise(0), "sum", f"_c{i}", "before")
                 for i in range(fanout - 1)]
        x = running_values(x, "_neg", [], specs, strictly_earlier=True)
        earlier = sum(F.when(F.col("_d") > i, F.col(f"_c{i}")).otherwise(0)
                      for i in range(fanout - 1))
        per_level.append(x.groupBy("msg_key").agg(F.sum(earlier).alias("_inv")))
        level, span = level + 1, span * fanout
    out = totals.withColumn("n_inversions", F.lit(0).cast("long"))
    for inv in per_level:
        out = (out.join(inv, "msg_key", "left")
               .withColumn("n_inversions", F.col("n_inversions") + F.coalesce("_inv", F.lit(0)))
               .drop("_inv"))
    return out.select("msg_key", F.col("n_rows").cast("long"),
                      F.col("n_inversions").cast("long"))

ARRIVAL_INVERSIONS_SQL = f"""WITH {VALID_EVENTS_CTE},
p AS (SELECT msg_key, event_timestamp AS t,
             row_number() OVER (PARTITION BY msg_key ORDER BY ingest_ts, msg_id, event_timestamp) AS s
      FROM v)
SELECT x.msg_key, count(DISTINCT x.s) AS n_rows, count(b.s) AS n_inversions
FROM p x LEFT JOIN p b ON b.msg_key = x.msg_key AND b.s > x.s AND b.t < x.t
GROUP BY x.msg_key"""

FIRST_COPIES_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY ingest_ts, event_timestamp NULLS FIRST,
           value, is_last_msg NULLS FIRST, msg_key NULLS FIRST, headers NULLS FIRST) AS rn
  FROM msg_events) WHERE rn = 1"""


# Watermark delay of the streaming jobs, for late_rows_by_key: 48 hours.
STREAM_DELAY_MS = 48 * 3600 * 1000


def late_rows_by_key(spark: SparkSession, base_dir: str,
                     delay_ms: int = STREAM_DELAY_MS) -> DataFrame:
    """Per key, the valid rows a streaming watermark of ``delay_ms`` would drop (event
    time at or behind the greatest event time landed earlier, minus the delay) and
    how far behind its worst row was: producers whose clocks or uplinks lag."""
    x = behind_global_max(valid_msg_events(spark, base_dir))
    late = (F.col("_behind") >= delay_ms).cast("long")
    g = x.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.sum(F.coalesce(late, F.lit(0))).alias("n_late"),
                                 F.max("_behind").alias("max_behind_ms"))
    return g.select("msg_key", F.col("n_rows").cast("long"), F.col("n_late").cast("long"),
                    F.greatest(F.col("max_behind_ms"), F.lit(0)).cast("long").alias("max_behind_ms"))


LATE_ROWS_BY_KEY_SQL = f"""WITH {VALID_EVENTS_CTE},
w AS (SELECT msg_key, max(event_timestamp) OVER (
        ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - event_timestamp AS behind
      FROM v)
SELECT msg_key, count(*) AS n_rows,
       CAST(sum(CASE WHEN behind >= 172800000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       greatest(max(behind), 0) AS max_behind_ms
FROM w GROUP BY msg_key"""
