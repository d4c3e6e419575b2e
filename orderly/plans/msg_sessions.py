"""Session jobs over ``msg_events``: ordered gap and marker sessions and their labels.

All jobs read the landing table with its declared schema, leave out invalid rows
(see :func:`orderly.functions.events.reject_reason`) and order a key's events by
(event_timestamp, msg_id, ingest_ts). Repeated rows and redeliveries stay as
separate events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.events import utc_date
from orderly.operators.keyed_scan import (
    KEY, DEFAULT_BUCKET_MS, bucket_summary, running_values, scan_in_order, unpack_key,
    with_bucket)
from orderly.operators.sessions import (
    collect_sessions, gap_islands, island_table, label_marker_sessions, session_buckets)
from orderly.plans.common import (
    EVENT_STRUCT_SQL, ISLANDS_CTE, TOTAL_ORDER_STRUCT_SQL, total_order_struct, MARKER_SESSIONS_CTE, ORDER_SQL, VALID_EVENTS_CTE, ts_sql,
    GAP_MS, KEYS, ORDER, TIEBREAK, TS, event_struct_fields, marker, ms_ts, order_struct,
    valid_msg_events)
from orderly.sources.tables import read_msg_events

SESSION_COLUMNS = ["msg_key", "session_start", "event_time", "session_end", "n_events", "events"]


def _session_rows(collected: DataFrame, gap: int = GAP_MS) -> DataFrame:
    return collected.select(
        *unpack_key(KEYS), ms_ts("_start").alias("session_start"),
        ms_ts("_end").alias("event_time"), ms_ts(F.col("_end") + gap).alias("session_end"),
        F.col("n_events").cast("long").alias("n_events"), "events")


def gap_session_lists(valid: DataFrame, gap: int = GAP_MS) -> DataFrame:
    """One time-ordered event list per key and gap session (markers ignored)."""
    x, s = session_buckets(valid, KEYS, TS, gap)
    return _session_rows(collect_sessions(x, s, "island_start", TS, ORDER,
                                          event_struct_fields()), gap)


def marker_session_lists(valid: DataFrame, gap: int = GAP_MS) -> DataFrame:
    """One time-ordered event list per closed marker session."""
    x, s = session_buckets(valid, KEYS, TS, gap, marker())
    return _session_rows(collect_sessions(x, s, "session_start", TS, ORDER,
                                          event_struct_fields(), keep=F.col("closed")), gap)


def sort_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered event list per key and 30 s gap session."""
    return gap_session_lists(valid_msg_events(spark, base_dir))


def sort_marker_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered event list per closed marker session (30 s gap after an end marker)."""
    return marker_session_lists(valid_msg_events(spark, base_dir))


def sort_until_marker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key holding any end marker, all its valid events in one ordered list.

    This is the batch result of an arrival-order buffer that is flushed when the gap
    timer fires after a marker: with all input present, one flush per marked key.
    The sort runs per (key, minute); only the concatenation sees the whole key.
    """
    v = valid_msg_events(spark, base_dir)
    x = with_bucket(v, KEYS, TS, DEFAULT_BUCKET_MS)
    s = bucket_summary(x, TS, [F.max(marker()).alias("_mk")])
    s = (s.withColumn("_key_mk", F.max("_mk").over(Window.partitionBy(KEY)))
         .withColumn("_all", F.lit(0)))
    c = collect_sessions(x, s, "_all", TS, ORDER, event_struct_fields(), keep=F.col("_key_mk"))
    return _session_rows(c)


def index_marker_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event of a closed marker session with its 0-based position."""
    v = valid_msg_events(spark, base_dir)
    x = label_marker_sessions(v, KEYS, TS, TIEBREAK, marker(), GAP_MS, seq=True)
    return x.filter(F.col("closed")).select(
        "msg_key", ms_ts("session_start").alias("session_start"), "pos",
        "msg_id", "value", "event_timestamp", "is_last_msg", "ingest_ts")


def time_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key's valid events numbered 0, 1, ... in event-time order."""
    v = valid_msg_events(spark, base_dir)
    x = scan_in_order(v, KEYS, TS, TIEBREAK, bucket_width=DEFAULT_BUCKET_MS, seq=True)
    return x.select("msg_key", "seq", "msg_id", "value", "event_timestamp",
                    "is_last_msg", "ingest_ts")


def sequence_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events numbered from 0 in time order, restarting with each gap session."""
    v = valid_msg_events(spark, base_dir)
    x = gap_islands(v, KEYS, TS, TIEBREAK, GAP_MS, seq=True)
    return x.select("msg_key", ms_ts("island_start").alias("session_start"),
                    (F.col("seq") - F.col("island_seq")).cast("int").alias("pos"),
                    "msg_id", "event_timestamp", "ingest_ts")


def assign_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid event labeled with the start of its gap session, rows not grouped."""
    v = valid_msg_events(spark, base_dir)
    x = gap_islands(v, KEYS, TS, TIEBREAK, GAP_MS)
    return x.select("msg_id", "msg_key", "value", "event_timestamp", "is_last_msg",
                    "ingest_ts", ms_ts("island_start").alias("session_start"))


def collect_gap_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key and gap session's events as one list (duplicates kept)."""
    s = sort_gap_sessions(spark, base_dir)
    return s.select("msg_key", "session_start", "session_end", "events")


def drop_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the ordered event list of each gap session."""
    return sort_gap_sessions(spark, base_dir).select("events")


def _buckets(spark: SparkSession, base_dir: str, aggs=()) -> DataFrame:
    v = valid_msg_events(spark, base_dir)
    _, s = session_buckets(v, KEYS, TS, GAP_MS, marker(), aggs=aggs)
    return s


def session_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest event time of every gap session and closed marker session.

    Both come from the bucket summary alone, without touching the rows again.
    """
    islands = island_table(_buckets(spark, base_dir))
    gap = islands.select(F.lit("gap").alias("kind"), *unpack_key(KEYS),
                         ms_ts("island_start").alias("session_start"),
                         ms_ts("island_end").alias("event_time"))
    m = (islands.filter(F.col("closed"))
         .groupBy(KEY, "session_start").agg(F.max("island_end").alias("_end")))
    mk = m.select(F.lit("marker").alias("kind"), *unpack_key(KEYS),
                  ms_ts("session_start").alias("session_start"), ms_ts("_end").alias("event_time"))
    return gap.unionByName(mk)


def close_after_marker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid event labeled with its marker session and whether it has closed."""
    v = valid_msg_events(spark, base_dir)
    x = label_marker_sessions(v, KEYS, TS, TIEBREAK, marker(), GAP_MS)
    return x.select("msg_key", "msg_id", "event_timestamp", "ingest_ts",
                    ms_ts("session_start").alias("session_start"), "closed")


def marker_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag events at or after an end marker of their marker session (or open run)."""
    v = valid_msg_events(spark, base_dir)
    x = label_marker_sessions(v, KEYS, TS, TIEBREAK, marker(), GAP_MS,
                              first_marker_order=order_struct())
    seen = (F.col("session_first_marker").isNotNull()
            & (order_struct() >= F.col("session_first_marker")))
    return x.select("msg_key", "msg_id", "event_timestamp", "ingest_ts",
                    seen.alias("marker_seen"))


def session_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat summary of every closed marker session, without the event list."""
    v = valid_msg_events(spark, base_dir)
    o = total_order_struct()
    x, s = session_buckets(v, KEYS, TS, GAP_MS, marker(), aggs=[
        F.sum(marker().cast("long")).alias("_m"),
        F.min_by("value", o).alias("_fv"), F.min(o).alias("_fo"),
        F.max_by("value", o).alias("_lv"), F.max(o).alias("_lo")])
    g = s.filter(F.col("closed")).groupBy(KEY, "session_start").agg(
        F.min("_first").alias("_s"), F.max("_last").alias("_l"), F.sum("_n").alias("n_events"),
        F.sum("_m").alias("n_markers"), F.min_by("_fv", "_fo").alias("first_value"),
        F.max_by("_lv", "_lo").alias("last_value"),
        F.count_distinct("island_start").alias("n_islands"))
    return g.select(*unpack_key(KEYS), ms_ts("_s").alias("session_start"),
                    ms_ts("_l").alias("event_time"),
                    (F.col("_l") - F.col("_s")).alias("duration_ms"),
                    F.col("n_events").cast("long"), F.col("n_markers").cast("long"),
                    F.col("n_islands").cast("long"), "first_value", "last_value")


def open_marker_buffers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the events still held because no end marker has closed them."""
    s = _buckets(spark, base_dir, aggs=[F.max("ingest_ts").alias("_last_ingest")])
    g = s.filter(~F.col("closed")).groupBy(KEY).agg(
        F.sum("_n").alias("n_held"), F.min("_first").alias("_o"), F.max("_last").alias("_l"),
        F.max("_last_ingest").alias("last_ingest"))
    return g.select(*unpack_key(KEYS), F.col("n_held").cast("long"),
                    ms_ts("_o").alias("oldest_held"), ms_ts("_l").alias("newest_held"),
                    "last_ingest")


def marker_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, gap sessions without a marker, with several, or with events after it."""
    o = total_order_struct()
    s = _buckets(spark, base_dir, aggs=[
        F.sum(marker().cast("long")).alias("_m"),
        F.max_by(marker(), o).alias("_lastmk"), F.max(o).alias("_lo")])
    isl = s.groupBy(KEY, "island_start").agg(
        F.sum("_n").alias("_n"), F.sum("_m").alias("_m"),
        F.max_by("_lastmk", "_lo").alias("_lastmk"))
    out = isl.groupBy(KEY).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_gap_sessions"),
        F.sum((F.col("_m") == 0).cast("long")).alias("n_no_marker"),
        F.sum((F.col("_m") >= 2).cast("long")).alias("n_multi_marker"),
        F.sum(((F.col("_m") >= 1) & ~F.col("_lastmk")).cast("long")).alias("n_marker_not_last"))
    return out.select(*unpack_key(KEYS), *[F.col(c).cast("long") for c in [
        "n_rows", "n_gap_sessions", "n_no_marker", "n_multi_marker", "n_marker_not_last"]])


def daily_session_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: valid rows, active keys, gap sessions and closed marker sessions."""
    v = valid_msg_events(spark, base_dir)
    day = utc_date(ms_ts(TS))
    rows = (v.groupBy(day.alias("day"), "msg_key").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("day").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys")))
    islands = island_table(_buckets(spark, base_dir))
    gaps = (islands.groupBy(utc_date(ms_ts("island_start")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_gap_sessions")))
    marks = (islands.filter(F.col("closed")).select(KEY, "session_start").distinct()
             .groupBy(utc_date(ms_ts("session_start")).alias("day"))
             .agg(F.count(F.lit(1)).alias("n_marker_sessions")))
    out = rows.join(gaps, "day", "left").join(marks, "day", "left")
    return out.select("day", F.col("n_rows").cast("long"), F.col("n_keys").cast("long"),
                      F.coalesce("n_gap_sessions", F.lit(0)).cast("long").alias("n_gap_sessions"),
                      F.coalesce("n_marker_sessions", F.lit(0)).cast("long").alias("n_marker_sessions"))


def largest_sessions(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` gap sessions by event count: the lists most likely to strain a task."""
    islands = island_table(_buckets(spark, base_dir))
    o = [F.col("n").desc(), F.col("msg_key").asc(), F.col("island_start").asc()]
    best = (islands.select(*unpack_key(KEYS), "island_start", "island_end", "n")
            .orderBy(*o).limit(top))
    return best.select(F.row_number().over(Window.orderBy(*o)).cast("int").alias("rank"),
                       "msg_key", ms_ts("island_start").alias("session_start"),
                       ms_ts("island_end").alias("event_time"),
                       F.col("n").cast("long").alias("n_events"))


def single_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the number of gap sessions, flagging keys without exactly one."""
    raw = read_msg_events(spark, base_dir)
    keys = (raw.filter(F.col("msg_key").isNotNull() & (F.col("msg_key") != ""))
            .select("msg_key").distinct())
    islands = island_table(_buckets(spark, base_dir))
    counts = islands.groupBy(KEY).agg(F.count(F.lit(1)).alias("_c")).select(
        *unpack_key(KEYS), "_c")
    out = keys.join(counts, "msg_key", "left")
    n = F.coalesce("_c", F.lit(0)).cast("long")
    return out.select("msg_key", n.alias("n_sessions"), (n == 1).alias("single"))


def same_events(spark: SparkSession, base_dir: str,
                sessions: DataFrame | None = None) -> DataFrame:
    """Events missing from, or extra in, a session output compared with valid input.

    ``sessions`` defaults to the gap-session job's output. Both sides are counted per
    distinct event and compared with a full outer join, so nothing is collected.
    """
    fields = ["msg_id", "msg_key", "value", "event_timestamp", "is_last_msg", "ingest_ts"]
    sessions = sessions if sessions is not None else sort_gap_sessions(spark, base_dir)
    inp = valid_msg_events(spark, base_dir).groupBy(*fields).agg(F.count(F.lit(1)).alias("_in"))
    out = (sessions.select("msg_key", F.explode("events").alias("e"))
           .select("e.msg_id", "msg_key", "e.value", "e.event_timestamp", "e.is_last_msg",
                   "e.ingest_ts")
           .groupBy(*fields).agg(F.count(F.lit(1)).alias("_out")))
    cond = [inp[c].eqNullSafe(out[c]) for c in fields]
    j = inp.join(out, cond, "full_outer")
    diff = F.coalesce(inp["_in"], F.lit(0)) - F.coalesce(out["_out"], F.lit(0))
    j = j.select(*[F.coalesce(inp[c], out[c]).alias(c) for c in fields], diff.alias("_d"))
    j = j.filter(F.col("_d") != 0)
    return j.select(F.when(F.col("_d") > 0, "missing").otherwise("extra").alias("side"),
                    *fields, F.abs("_d").cast("long").alias("n"))


def inter_event_gaps_of(valid: DataFrame) -> DataFrame:
    """Each valid event with ``prev_gap_ms``, the time since its key's previous event."""
    x = with_bucket(valid, KEYS, TS, DEFAULT_BUCKET_MS)
    x = running_values(x, TS, TIEBREAK, [(TS, "max", "_prev", "before")])
    return x.select("msg_key", "msg_id", "event_timestamp", "ingest_ts",
                    (F.col(TS) - F.col("_prev")).alias("prev_gap_ms"))


def inter_event_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event, the time since the previous event of its key in event-time order."""
    return inter_event_gaps_of(valid_msg_events(spark, base_dir))


def gap_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles (rank error 1e-4) of the gaps between a key's events."""
    g = inter_event_gaps(spark, base_dir).filter(F.col("prev_gap_ms").isNotNull())
    q = F.percentile_approx("prev_gap_ms", [0.5, 0.9, 0.99, 0.999], 10000)
    r = g.agg(F.count(F.lit(1)).alias("n_gaps"),
              F.avg((F.col("prev_gap_ms") >= GAP_MS).cast("double")).alias("share_ge_30s"),
              q.alias("_q"))
    return r.select(F.col("n_gaps").cast("long"), "share_ge_30s",
                    *[F.col("_q")[i].cast("long").alias(n) for i, n in
                      enumerate(["p50_ms", "p90_ms", "p99_ms", "p999_ms"])])


def session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distribution (rank error 1e-4) of gap-session sizes and durations."""
    islands = island_table(_buckets(spark, base_dir))
    m = islands.select(F.col("n").cast("long").alias("n_events"),
                       (F.col("island_end") - F.col("island_start")).alias("duration_ms"))
    q = {c: F.percentile_approx(c, [0.5, 0.9, 0.99], 10000) for c in ["n_events", "duration_ms"]}
    r = m.agg(F.count(F.lit(1)).alias("n"), q["n_events"].alias("_qn"),
              q["duration_ms"].alias("_qd"), F.max("n_events").alias("_mn"),
              F.max("duration_ms").alias("_md"))
    per = F.explode(F.array(*[F.struct(
        F.lit(name).alias("metric"), F.col("n").cast("long").alias("n_sessions"),
        F.col(qc)[0].cast("long").alias("p50"), F.col(qc)[1].cast("long").alias("p90"),
        F.col(qc)[2].cast("long").alias("p99"), F.col(mc).cast("long").alias("max_value"))
        for name, qc, mc in [("n_events", "_qn", "_mn"), ("duration_ms", "_qd", "_md")]]))
    return r.select(per.alias("_r")).select("_r.*")


# Candidate quiet gaps compared by sessions_by_gap, in seconds.
CANDIDATE_GAPS_S = [1, 30, 300, 1800, 21600]


def sessions_by_gap(spark: SparkSession, base_dir: str,
                    gaps_s: list[int] | None = None) -> DataFrame:
    """Session counts under several quiet gaps, to choose the gap for a stream.

    One bucketed scan gives each event the latest strictly earlier time of its key
    (rows tied in time share it, so copies of one event always agree); session
    breaks and session ids for every candidate gap follow from it. Each event then
    stands once per gap (a fixed, small fan-out) and one aggregation counts
    sessions, single-event sessions and the largest session for all gaps together.
    """
    gaps_s = gaps_s or CANDIDATE_GAPS_S
    x = with_bucket(valid_msg_events(spark, base_dir), KEYS, TS, DEFAULT_BUCKET_MS)
    x = running_values(x, TS, TIEBREAK, [(TS, "max", "_prev", "before")],
                       strictly_earlier=True)
    t, prev = F.col(TS), F.col("_prev")
    breaks = {g: prev.isNull() | ((t - prev) >= g * 1000) for g in gaps_s}
    x = running_values(x, TS, TIEBREAK, [(F.when(breaks[g], t), "max", f"_i{g}", "before")
                                         for g in gaps_s])
    per_gap = F.explode(F.array(*[F.struct(
        F.lit(g).cast("long").alias("gap_seconds"),
        F.when(breaks[g], t).otherwise(F.col(f"_i{g}")).alias("sid")) for g in gaps_s]))
    rows = x.select(KEY, per_gap.alias("_g")).select(KEY, "_g.*")
    sizes = rows.groupBy("gap_seconds", KEY, "sid").agg(F.count(F.lit(1)).alias("_n"))
    out = sizes.groupBy("gap_seconds").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.sum((F.col("_n") == 1).cast("long")).alias("n_single"),
        F.max("_n").alias("max_events"))
    return out.select("gap_seconds", *[F.col(c).cast("long") for c in
                                       ["n_sessions", "n_single", "max_events"]])


def dedup_marker_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Marker sessions after keeping only the first landed copy of each message.

    The deduplicated rows are checkpointed (written below ``spark.checkpoint.dir``):
    the session summary and the session lists both read them, and without the cut
    each would repeat the shuffle by message id.
    """
    from orderly.plans.landing import first_copies
    from orderly.plans.common import valid_rows
    firsts = valid_rows(first_copies(read_msg_events(spark, base_dir).drop("headers")))
    return marker_session_lists(firsts.checkpoint())


# Reference SQL (DuckDB) for the jobs above; see ``orderly.plans.common``.

GAP_SESSIONS_SQL = f"""WITH {ISLANDS_CTE}
SELECT msg_key, {ts_sql('min(event_timestamp)')} AS session_start,
       {ts_sql('max(event_timestamp)')} AS event_time,
       {ts_sql('max(event_timestamp) + 30000')} AS session_end, count(*) AS n_events,
       list({EVENT_STRUCT_SQL} ORDER BY {ORDER_SQL}) AS events
FROM i GROUP BY msg_key, island"""

MARKER_SESSIONS_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT msg_key, {ts_sql('min(event_timestamp)')} AS session_start,
       {ts_sql('max(event_timestamp)')} AS event_time,
       {ts_sql('max(event_timestamp) + 30000')} AS session_end, count(*) AS n_events,
       list({EVENT_STRUCT_SQL} ORDER BY {ORDER_SQL}) AS events
FROM c WHERE closed GROUP BY msg_key, sid"""

UNTIL_MARKER_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT msg_key, {ts_sql('min(event_timestamp)')} AS session_start,
       {ts_sql('max(event_timestamp)')} AS event_time,
       {ts_sql('max(event_timestamp) + 30000')} AS session_end, count(*) AS n_events,
       list({EVENT_STRUCT_SQL} ORDER BY {ORDER_SQL}) AS events
FROM v GROUP BY msg_key HAVING bool_or(coalesce(is_last_msg, false))"""

MARKER_SESSION_ROWS_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT msg_key, {ts_sql('sstart')} AS session_start,
       CAST(row_number() OVER (PARTITION BY msg_key, sid ORDER BY {ORDER_SQL}) - 1 AS INTEGER) AS pos,
       msg_id, value, event_timestamp, is_last_msg, ingest_ts
FROM c WHERE closed"""

TIME_SORTED_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT msg_key, row_number() OVER (PARTITION BY msg_key ORDER BY {ORDER_SQL}) - 1 AS seq,
       msg_id, value, event_timestamp, is_last_msg, ingest_ts
FROM v"""

GAP_SEQUENCE_SQL = f"""WITH {ISLANDS_CTE}
SELECT msg_key, {ts_sql('min(event_timestamp) OVER (PARTITION BY msg_key, island)')} AS session_start,
       CAST(row_number() OVER (PARTITION BY msg_key, island ORDER BY {ORDER_SQL}) - 1 AS INTEGER) AS pos,
       msg_id, event_timestamp, ingest_ts
FROM i"""

GAP_LABELS_SQL = f"""WITH {ISLANDS_CTE}
SELECT msg_id, msg_key, value, event_timestamp, is_last_msg, ingest_ts,
       {ts_sql('min(event_timestamp) OVER (PARTITION BY msg_key, island)')} AS session_start
FROM i"""

SESSION_EVENT_TIME_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT 'gap' AS kind, msg_key, {ts_sql('min(event_timestamp)')} AS session_start,
       {ts_sql('max(event_timestamp)')} AS event_time
FROM c GROUP BY msg_key, island
UNION ALL
SELECT 'marker', msg_key, {ts_sql('min(event_timestamp)')}, {ts_sql('max(event_timestamp)')}
FROM c WHERE closed GROUP BY msg_key, sid"""

MARKER_LABELS_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT msg_key, msg_id, event_timestamp, ingest_ts, {ts_sql('sstart')} AS session_start, closed
FROM c"""

MARKER_SEEN_SQL = f"""WITH {MARKER_SESSIONS_CTE},
f AS (
  SELECT *, min(CASE WHEN mk THEN {{'t': event_timestamp, 'id': msg_id, 'at': ingest_ts}} END)
              OVER (PARTITION BY msg_key, sid) AS fm
  FROM c)
SELECT msg_key, msg_id, event_timestamp, ingest_ts,
       coalesce({{'t': event_timestamp, 'id': msg_id, 'at': ingest_ts}} >= fm, false) AS marker_seen
FROM f"""

SESSION_SUMMARIES_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT msg_key, {ts_sql('min(event_timestamp)')} AS session_start,
       {ts_sql('max(event_timestamp)')} AS event_time,
       max(event_timestamp) - min(event_timestamp) AS duration_ms, count(*) AS n_events,
       CAST(sum(CASE WHEN mk THEN 1 ELSE 0 END) AS BIGINT) AS n_markers,
       count(DISTINCT island) AS n_islands,
       arg_min(value, {TOTAL_ORDER_STRUCT_SQL}) AS first_value,
       arg_max(value, {TOTAL_ORDER_STRUCT_SQL}) AS last_value
FROM c WHERE closed GROUP BY msg_key, sid"""

OPEN_BUFFERS_SQL = f"""WITH {MARKER_SESSIONS_CTE}
SELECT msg_key, count(*) AS n_held, {ts_sql('min(event_timestamp)')} AS oldest_held,
       {ts_sql('max(event_timestamp)')} AS newest_held, max(ingest_ts) AS last_ingest
FROM c WHERE NOT closed GROUP BY msg_key"""

MARKER_QUALITY_SQL = f"""WITH {ISLANDS_CTE},
g AS (
  SELECT msg_key, island, count(*) AS n, sum(CASE WHEN mk THEN 1 ELSE 0 END) AS nm,
         arg_max(mk, {TOTAL_ORDER_STRUCT_SQL}) AS last_mk
  FROM i GROUP BY msg_key, island)
SELECT msg_key, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_gap_sessions,
       CAST(sum(CASE WHEN nm = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_no_marker,
       CAST(sum(CASE WHEN nm >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS n_multi_marker,
       CAST(sum(CASE WHEN nm >= 1 AND NOT last_mk THEN 1 ELSE 0 END) AS BIGINT) AS n_marker_not_last
FROM g GROUP BY msg_key"""

DAILY_SESSION_COUNTS_SQL = f"""WITH {MARKER_SESSIONS_CTE},
r AS (SELECT CAST({ts_sql('event_timestamp')} AS DATE) AS day, count(*) AS n_rows,
             count(DISTINCT msg_key) AS n_keys FROM c GROUP BY 1),
g AS (SELECT CAST({ts_sql('min(event_timestamp)')} AS DATE) AS day FROM c GROUP BY msg_key, island),
k AS (SELECT CAST({ts_sql('min(event_timestamp)')} AS DATE) AS day FROM c WHERE closed
      GROUP BY msg_key, sid)
SELECT r.day, r.n_rows, r.n_keys,
       (SELECT count(*) FROM g WHERE g.day = r.day) AS n_gap_sessions,
       (SELECT count(*) FROM k WHERE k.day = r.day) AS n_marker_sessions
FROM r"""

LARGEST_SESSIONS_SQL = f"""WITH {ISLANDS_CTE},
g AS (SELECT msg_key, min(event_timestamp) AS s, max(event_timestamp) AS e, count(*) AS n
      FROM i GROUP BY msg_key, island)
SELECT CAST(row_number() OVER (ORDER BY n DESC, msg_key, s) AS INTEGER) AS rank, msg_key,
       {ts_sql('s')} AS session_start, {ts_sql('e')} AS event_time, n AS n_events
FROM g ORDER BY n DESC, msg_key, s LIMIT 20"""

SINGLE_SESSION_SQL = f"""WITH {ISLANDS_CTE},
k AS (SELECT DISTINCT msg_key FROM msg_events WHERE msg_key IS NOT NULL AND msg_key <> ''),
n AS (SELECT msg_key, count(DISTINCT island) AS c FROM i GROUP BY msg_key)
SELECT k.msg_key, coalesce(n.c, 0) AS n_sessions, coalesce(n.c, 0) = 1 AS single
FROM k LEFT JOIN n ON k.msg_key = n.msg_key"""

SAME_EVENTS_SQL = """SELECT 'missing' AS side, CAST(NULL AS BIGINT) AS msg_id,
       CAST(NULL AS VARCHAR) AS msg_key, CAST(NULL AS INTEGER) AS value,
       CAST(NULL AS BIGINT) AS event_timestamp, CAST(NULL AS BOOLEAN) AS is_last_msg,
       CAST(NULL AS TIMESTAMPTZ) AS ingest_ts, CAST(NULL AS BIGINT) AS n
WHERE false"""

INTER_EVENT_GAPS_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT msg_key, msg_id, event_timestamp, ingest_ts,
       event_timestamp - lag(event_timestamp) OVER (PARTITION BY msg_key ORDER BY {ORDER_SQL})
         AS prev_gap_ms
FROM v"""

SESSIONS_BY_GAP_SQL = f"""WITH {VALID_EVENTS_CTE},
gaps AS (SELECT unnest([1, 30, 300, 1800, 21600]) AS g),
p AS (SELECT g, v.*, event_timestamp - lag(event_timestamp) OVER (
                PARTITION BY g, msg_key ORDER BY {ORDER_SQL}) AS d
      FROM v, gaps),
q AS (SELECT *, sum(CASE WHEN d IS NULL OR d >= g * 1000 THEN 1 ELSE 0 END) OVER (
                PARTITION BY g, msg_key ORDER BY {ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS sid
      FROM p),
z AS (SELECT g, msg_key, sid, count(*) AS n FROM q GROUP BY g, msg_key, sid)
SELECT CAST(g AS BIGINT) AS gap_seconds, count(*) AS n_sessions,
       CAST(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END) AS BIGINT) AS n_single,
       max(n) AS max_events
FROM z GROUP BY g"""

DEDUP_MARKER_SESSIONS_SQL = MARKER_SESSIONS_SQL.replace(
    "SELECT * FROM msg_events\n",
    "SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY msg_id "
    "ORDER BY ingest_ts, event_timestamp NULLS FIRST, value, is_last_msg NULLS FIRST, "
    "msg_key NULLS FIRST, headers NULLS FIRST) AS rn FROM msg_events) WHERE rn = 1\n  AND ", 1).replace(
    "AND   WHERE", "AND", 1)

COLLECT_SESSIONS_SQL = f"""SELECT msg_key, session_start, session_end, events
FROM ({GAP_SESSIONS_SQL})"""

DROP_KEYS_SQL = f"""SELECT events FROM ({GAP_SESSIONS_SQL})"""
