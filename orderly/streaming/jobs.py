"""Streaming jobs: the landing tables replayed as streams, in landing order.

Every job reads landed files as a stream with the declared schema, writes its
results by appending to a sink table and keeps a checkpoint; each landed batch is
run as a restart from that checkpoint, so a stop and restart loses and repeats
nothing. Invalid rows go to a quarantine table. Jobs with event-time state use a
48-hour watermark delay, drain at the end of input with a row later than every
event plus the gap plus the delay, and report the rows dropped behind the
watermark in :class:`~orderly.streaming.replay.ReplayReport`.

Sinks written from ``foreachBatch`` go to one folder per micro-batch id, written
with overwrite, so a micro-batch that is replayed after a failure replaces its
earlier output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.functions.events import event_time, is_valid, reject_reason
from orderly.plans.batches import flatten_batches
from orderly.plans.common import GAP_MS, ORDER, event_struct_fields, valid_msg_events
from orderly.plans.histories import latest_of, merged_latest
from orderly.plans.raw import parse_messages
from orderly.sources.tables import (
    EVENT_BATCHES_SCHEMA, MSG_EVENTS_SCHEMA, RAW_MESSAGES_SCHEMA, read_event_batches,
    read_msg_events, read_raw_messages)
from orderly.streaming.arrivals import ArrivalBuffers, FirstCopies
from orderly.streaming.pieces import PieceTable, as_lists, as_rows, sorted_pieces
from orderly.streaming.replay import (
    ARRIVAL_BATCH, DAY_US, DRAIN_KEY, Replay, ReplayReport, drain_rows)

# Watermark delay of the event-time jobs: 48 hours.
DELAY_MS = 48 * 3600 * 1000
DELAY = "48 hours"
# Span of one replayed arrival batch: four days of landing time.
REPLAY_SPAN_US = 4 * DAY_US

_MSG_COLUMNS = [(c.split()[0], " ".join(c.split()[1:])) for c in MSG_EVENTS_SCHEMA.split(", ")]


def _msg_replay(spark: SparkSession, base_dir: str, name: str) -> Replay:
    return Replay(spark, read_msg_events(spark, base_dir), MSG_EVENTS_SCHEMA, "ingest_ts",
                  name, REPLAY_SPAN_US)


def _drain_times(latest_ms: int | None) -> list[int]:
    """Times of two rows that end a stream. The second moves the watermark past everything, the
    first included, whose window shows that a full gap of silence has passed."""
    first = (latest_ms or 0) + 2 * GAP_MS
    return [first, first + 2 * GAP_MS + DELAY_MS]


def _msg_drain(spark: SparkSession, latest_ms: int | None) -> DataFrame:
    """Valid rows on a reserved key, later than all others."""
    times = _drain_times(latest_ms)
    at = dt.datetime.fromtimestamp(times[-1] / 1000 + 1, dt.timezone.utc)
    return drain_rows(spark, _MSG_COLUMNS, [{
        "msg_id": -1, "msg_key": DRAIN_KEY, "value": 0, "event_timestamp": t, "ingest_ts": at} for t in times])


def _latest_valid_ms(valid: DataFrame) -> int | None:
    return valid.agg(F.max("event_timestamp")).first()[0]


def _parquet_sink(path: str) -> Callable[[DataFrame, str], object]:
    def build(df: DataFrame, checkpoint: str):
        return (df.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", checkpoint).outputMode("append"))
    return build


def _each_batch(write: Callable[[DataFrame, int], None]):
    """A query that hands every micro-batch to ``write``, which replaces what it wrote before if
    the micro-batch is repeated."""
    def build(df: DataFrame, checkpoint: str):
        return df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return build


def _quarantine(path: str):
    def build(df: DataFrame, checkpoint: str):
        bad = df.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
        return _parquet_sink(path)(bad, checkpoint)
    return build


def _valid_stream(df: DataFrame) -> DataFrame:
    return df.filter(is_valid()).withColumn("_et", event_time("event_timestamp"))


# ---------------------------------------------------------------- replay


def run_replay_stream(spark: SparkSession, base_dir: str) -> tuple[DataFrame, ReplayReport]:
    """Replay ``msg_events`` as a stream in landing order into a sink table."""
    rp = _msg_replay(spark, base_dir, "replay")
    sink = rp.path("sink")
    latest = _latest_valid_ms(valid_msg_events(spark, base_dir))
    report = rp.replay({"sink": _parquet_sink(sink)}, drain=_msg_drain(spark, latest))
    out = spark.read.schema(rp.schema).parquet(sink).filter(F.col(ARRIVAL_BATCH) >= 0)
    return out, report


def replay_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The replayed sink: every landed row once, with its arrival batch."""
    return run_replay_stream(spark, base_dir)[0]


# ---------------------------------------------------------------- gap sessions


def _run_pieces(spark: SparkSession, base_dir: str, name: str, write, delay: str = DELAY) -> tuple[DataFrame, ReplayReport]:
    """Replay ``msg_events`` into sorted pieces and what ``write`` makes of them. Rows dropped as
    late are the valid ones that are in no piece."""
    rp = _msg_replay(spark, base_dir, name)
    table = PieceTable(rp.path("table"), GAP_MS)

    def build(df: DataFrame, checkpoint: str):
        return write(table, sorted_pieces(df.filter(is_valid()), ORDER, event_struct_fields(), GAP_MS, delay), checkpoint)

    valid = valid_msg_events(spark, base_dir)
    report = rp.replay({"table": build}, drain=_msg_drain(spark, _latest_valid_ms(valid)),
                       once={"quarantine": _quarantine(rp.path("quarantine"))})
    rp.record_late(valid.count() - table.events(spark, DRAIN_KEY))
    return table.results(spark).filter(F.col("msg_key") != DRAIN_KEY), report


def run_gap_sessions_stream(spark: SparkSession, base_dir: str, delay: str = DELAY) -> tuple[DataFrame, ReplayReport]:
    """Gap sessions with the micro-batch (``batch``) that wrote each."""
    return _run_pieces(spark, base_dir, "gap-sessions",
                       lambda t, pieces, at: t.sessions(pieces, at, markers=False, shape=as_lists(GAP_MS)), delay)


def sort_gap_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions emitted once, in append mode, as the watermark passes their end."""
    out, _ = run_gap_sessions_stream(spark, base_dir)
    return out.select("msg_key", "session_start", "event_time", "session_end",
                      F.col("n_events").cast("long"), "events")


def emit_on_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each gap session with the micro-batch that emitted it: exactly one per session,
    never before the watermark passed its end."""
    out, _ = run_gap_sessions_stream(spark, base_dir)
    return out.select("msg_key", "session_start", "session_end",
                      F.col("n_events").cast("long"), F.col("batch").cast("long").alias("emitted_batch"))


def drop_late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap sessions with no allowed lateness (watermark delay 0): per key, its valid events
    and how many were discarded because their session's window had expired.

    Sessions are merged before the shuffle and hold a count only, so a key's rows needn't be
    in one task."""
    rp = _msg_replay(spark, base_dir, "late-events")
    sink = rp.path("sessions")

    def build(df: DataFrame, checkpoint: str):
        sessions = (_valid_stream(df).withWatermark("_et", "0 seconds")
                    .groupBy("msg_key", F.session_window("_et", f"{GAP_MS * 1000 - 1} microseconds"))
                    .agg(F.count(F.lit(1)).alias("n_events")).select("msg_key", "n_events"))
        return _parquet_sink(sink)(sessions, checkpoint)

    valid = valid_msg_events(spark, base_dir)
    rp.replay({"sessions": build}, drain=_msg_drain(spark, _latest_valid_ms(valid)),
              once={"quarantine": _quarantine(rp.path("quarantine"))})
    found = late_events(valid, spark.read.schema("msg_key string, n_events bigint").parquet(sink))
    rp.record_late(found.agg(F.sum("dropped_late")).first()[0] or 0)
    return found


def late_events(valid: DataFrame, sessions: DataFrame) -> DataFrame:
    """Events of each key that are in none of the emitted ``sessions``. Counted from the
    events themselves: the engine's own count is taken after equal times were merged."""
    emitted = sessions.groupBy("msg_key").agg(F.sum("n_events").alias("_emitted"))
    return (valid.groupBy("msg_key").agg(F.count(F.lit(1)).alias("n_events")).join(emitted, "msg_key", "left")
            .select("msg_key", "n_events", (F.col("n_events") - F.coalesce("_emitted", F.lit(0))).alias("dropped_late")))


# ---------------------------------------------------------------- latest event per key


LATEST_SCHEMA = ("msg_key string, latest struct<event_timestamp:bigint,msg_id:bigint,value:int>, "
                 "n_events bigint, last_ingest timestamp")


def latest_events_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's latest event, number of events and last arrival, kept current from the stream.

    Every micro-batch merges its own row per key into the table that the one before it left and
    writes the next version, so one that is repeated after a failure counts nothing twice. A late
    event never replaces a later one, however the stream is cut.
    """
    rp = _msg_replay(spark, base_dir, "latest-events")
    table = rp.path("table")

    def write(batch: DataFrame, batch_id: int) -> None:
        current = latest_of(batch.filter(is_valid()))
        if batch_id:
            left = batch.sparkSession.read.schema(LATEST_SCHEMA).parquet(f"{table}/{batch_id - 1}")
            current = merged_latest(left.unionByName(current))
        current.write.mode("overwrite").parquet(f"{table}/{batch_id}")
        written.append(batch_id)

    written: list[int] = []
    rp.replay({"latest": _each_batch(write)}, once={"quarantine": _quarantine(rp.path("quarantine"))})
    latest = (spark.read.schema(LATEST_SCHEMA).parquet(f"{table}/{max(written)}") if written
              else spark.createDataFrame([], LATEST_SCHEMA))
    return latest.select("msg_key", "latest.*", "n_events", "last_ingest")


# ---------------------------------------------------------------- counts per minute


def events_by_minute_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per key and minute, each minute emitted once when the watermark passes it."""
    rp = _msg_replay(spark, base_dir, "minutes")
    sink = rp.path("minutes")

    def build(df: DataFrame, checkpoint: str):
        counts = (_valid_stream(df).withWatermark("_et", DELAY).groupBy("msg_key", F.window("_et", "1 minute"))
                  .agg(F.count(F.lit(1)).alias("n_events"))
                  .select("msg_key", F.col("window.start").alias("minute"), "n_events"))
        return _parquet_sink(sink)(counts, checkpoint)

    valid = valid_msg_events(spark, base_dir)
    rp.replay({"minutes": build}, drain=_msg_drain(spark, _latest_valid_ms(valid)),
              once={"quarantine": _quarantine(rp.path("quarantine"))})
    out = spark.read.schema("msg_key string, minute timestamp, n_events bigint").parquet(sink).filter(
        F.col("msg_key") != DRAIN_KEY)
    rp.record_late(valid.count() - (out.agg(F.sum("n_events")).first()[0] or 0))
    return out


# ---------------------------------------------------------------- marker sessions and order


SESSION_COLUMNS = ["msg_key", "session_start", "event_time", "session_end", "n_events", "events"]


def run_marker_sessions_stream(spark: SparkSession, base_dir: str, rows: bool = False,
                               delay: str = DELAY) -> tuple[DataFrame, ReplayReport]:
    """Closed marker sessions, as lists or as numbered rows."""
    shape = as_rows("pos") if rows else as_lists(GAP_MS)
    return _run_pieces(spark, base_dir, "marker-rows" if rows else "marker-sessions",
                       lambda t, pieces, at: t.sessions(pieces, at, markers=True, shape=shape), delay)


def sort_marker_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Closed marker sessions, each emitted once when the watermark passes its end."""
    return run_marker_sessions_stream(spark, base_dir)[0].select(*SESSION_COLUMNS)


def index_marker_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbered marker-session rows, emitted when each session closes."""
    return run_marker_sessions_stream(spark, base_dir, rows=True)[0].select(
        "msg_key", "session_start", F.col("pos").cast("int"), "msg_id", "value", "event_timestamp",
        "is_last_msg", "ingest_ts")


def run_time_sorted_stream(spark: SparkSession, base_dir: str, delay: str = DELAY) -> tuple[DataFrame, ReplayReport]:
    return _run_pieces(spark, base_dir, "time-sorted",
                       lambda t, pieces, at: t.sequence(pieces, at, as_rows("seq")), delay)


def time_sorted_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each key's events released in event-time order, numbered per key over the whole stream."""
    return run_time_sorted_stream(spark, base_dir)[0].select(
        "msg_key", "seq", "msg_id", "value", "event_timestamp", "is_last_msg", "ingest_ts")


def sort_until_marker_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-order buffers flushed sorted when the gap timer fires after a marker."""
    rp = _msg_replay(spark, base_dir, "until-marker")
    buffers = ArrivalBuffers(rp.path("buffers"), GAP_MS, DELAY_MS)
    rp.replay({"results": _each_batch(buffers.write)},
              drain=_msg_drain(spark, _latest_valid_ms(valid_msg_events(spark, base_dir))),
              once={"quarantine": _quarantine(rp.path("quarantine"))})
    return buffers.results(spark).filter(F.col("msg_key") != DRAIN_KEY).select(*SESSION_COLUMNS)


# ---------------------------------------------------------------- stateless streams


def flatten_event_batches_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded batches exploded into event rows as uploads arrive."""
    rp = Replay(spark, read_event_batches(spark, base_dir), EVENT_BATCHES_SCHEMA,
                "uploaded_ts", "flatten", REPLAY_SPAN_US)
    sink = rp.path("events")

    def build(df: DataFrame, checkpoint: str):
        return _parquet_sink(sink)(flatten_batches(df), checkpoint)
    rp.replay({"events": build})
    return spark.read.parquet(sink)


def _raw_replay(spark: SparkSession, base_dir: str, name: str) -> Replay:
    return Replay(spark, read_raw_messages(spark, base_dir), RAW_MESSAGES_SCHEMA, "received_ts",
                  name, REPLAY_SPAN_US)


PARSED = "delivery_id bigint, received_ts timestamp, topic string, msg_key string, value int, event_timestamp bigint, is_last_msg boolean"


class IngestTable:
    """Deliveries parsed as they arrive, below ``root``: typed rows where ``rejected`` is false, and
    the quarantine, with body and reason, where it is true. Each body is parsed once for both."""

    def __init__(self, root: str):
        self.root = root

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rejected = F.col("reason").isNotNull()
        rows = parse_messages(batch).withColumn("body", F.when(rejected, F.col("body"))).withColumn("rejected", rejected)
        rows.write.mode("overwrite").partitionBy("rejected").parquet(f"{self.root}/batch={batch_id}")

    def accepted(self, spark: SparkSession) -> DataFrame:
        return (spark.read.schema(f"{PARSED}, batch bigint, rejected boolean").parquet(self.root)
                .filter("not rejected").drop("batch", "rejected"))

    def accepted_stream(self, spark: SparkSession) -> DataFrame:
        """Typed rows as a stream, for queries that follow the ingest."""
        return spark.readStream.schema(PARSED).parquet(f"{self.root}/batch=*/rejected=false")


def ingest_raw_messages_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """JSON deliveries parsed as they arrive: typed rows appended, rejects quarantined."""
    rp = _raw_replay(spark, base_dir, "ingest")
    table = IngestTable(rp.path("messages"))
    rp.replay({"messages": _each_batch(table.write)})
    return table.accepted(spark)


def raw_message_sessions_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """From JSON deliveries to marker sessions, each emitted once when it closes."""
    rp = _raw_replay(spark, base_dir, "raw-sessions")
    messages, table = IngestTable(rp.path("messages")), PieceTable(rp.path("table"), GAP_MS)
    fields = ["delivery_id", "value", "event_timestamp", "is_last_msg"]

    def build(_: DataFrame, checkpoint: str):
        pieces = sorted_pieces(messages.accepted_stream(spark), ["event_timestamp", "delivery_id"], [F.col(c) for c in fields],
                               GAP_MS, DELAY)
        return table.sessions(pieces, checkpoint, markers=True, shape=as_lists(GAP_MS))

    # No accepted event is later than its receipt.
    latest = read_raw_messages(spark, base_dir).agg(F.max(F.unix_millis("received_ts"))).first()[0]
    times = _drain_times(latest)
    at = dt.datetime.fromtimestamp(times[-1] / 1000 + 1, dt.timezone.utc)
    columns = [("delivery_id", "bigint"), ("received_ts", "timestamp"), ("topic", "string"), ("body", "string")]
    drain = drain_rows(spark, columns, [{
        "delivery_id": -1, "received_ts": at, "topic": "drain",
        "body": '{"msgKey":"\\u0000drain","value":0,"eventTimestamp":%d}' % t} for t in times])
    rp.replay({"messages": _each_batch(messages.write), "sessions": build}, drain=drain)
    count = messages.accepted(spark).filter(F.col("msg_key") != DRAIN_KEY).count()
    rp.record_late(count - table.events(spark, DRAIN_KEY))
    return table.results(spark).filter(F.col("msg_key") != DRAIN_KEY).select(*SESSION_COLUMNS)


# ---------------------------------------------------------------- redeliveries

# Copies landing within this window of the previous copy are redeliveries.
REDELIVERY_WINDOW = dt.timedelta(hours=24)


def drop_redeliveries_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows without copies that land within 24 hours of the previous copy."""
    rp = _msg_replay(spark, base_dir, "redeliveries")
    copies = FirstCopies(rp.path("table"), REDELIVERY_WINDOW)
    rp.replay({"kept": _each_batch(lambda batch, batch_id: copies.write(batch.drop(ARRIVAL_BATCH), batch_id))})
    return copies.results(spark, MSG_EVENTS_SCHEMA)
