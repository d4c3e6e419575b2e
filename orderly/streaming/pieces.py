"""Sessions and per-key sequences from streams, built of sorted pieces.

A stream's events are first aggregated by key and by windows as wide as the session gap, which
Spark does with its own state: a hot key is spread over as many tasks as it has open windows.
When the watermark passes a window, Spark emits its events once, as a sorted **piece** that
never changes. Everything after that looks at the pieces' summaries only:

- A window as wide as the gap belongs to one session as a whole, so sessions are runs of
  pieces. They are decided by the same functions that decide them for stored tables.
- All windows up to the latest one emitted are final, for every key. A session is done once
  that point is a full gap past its last event.
- Later pieces of a key are later in time, so a count per key numbers its events for good.

Each micro-batch writes its pieces, the summary of those still open and its results to folders
of its own, and reads what the micro-batch before it left. One that is repeated after a failure
finds the same input and replaces its own folders, so nothing is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from orderly.functions.events import event_time, is_marker
from orderly.operators.keyed_scan import BUCKET, KEY, scan_buckets
from orderly.operators.sessions import marker_sessions_of_buckets, ordered_list

SUMMARY = [KEY, BUCKET, "_first", "_last", "_n", "_mk", "batch"]
SUMMARY_SCHEMA = (f"{KEY} struct<msg_key:string>, {BUCKET} bigint, _first bigint, _last bigint, _n bigint, "
                  "_mk boolean, batch bigint")
TOTALS_SCHEMA = f"{KEY} struct<msg_key:string>, total bigint"

# Makes a micro-batch's results of its done or new pieces.
Shape = Callable[[DataFrame], DataFrame]


def sorted_pieces(events: DataFrame, order: Sequence[str], fields: Sequence[str | Column], gap_ms: int,
                  delay: str) -> DataFrame:
    """One row per key and window of ``gap_ms``, emitted when the watermark has passed it.

    ``events`` is a stream of valid events with ``msg_key``, ``event_timestamp`` (epoch ms) and
    ``is_last_msg``. Each piece holds its ``fields`` as ``part``, in the given order.
    """
    window = F.window("_et", f"{gap_ms} milliseconds")
    pieces = (events.withColumn("_et", event_time("event_timestamp")).withWatermark("_et", delay)
              .groupBy("msg_key", window)
              .agg(F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
                   F.count(F.lit(1)).alias("_n"), F.max(is_marker()).alias("_mk"),
                   ordered_list(order, fields).alias("part")))
    return pieces.select(F.struct("msg_key").alias(KEY), F.floor(F.col("_first") / gap_ms).alias(BUCKET),
                         "_first", "_last", "_n", "_mk", "part")


class PieceTable:
    """What a stream has written below ``root``: ``pieces``, ``summary`` (or ``totals``) and
    ``results``, a folder each per micro-batch."""

    def __init__(self, root: str, gap_ms: int):
        self.root, self.gap_ms = root, gap_ms

    def _folder(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id}"

    def _left(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """What the micro-batch before this one wrote as ``name``; nothing before the first."""
        if batch_id == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self._folder(name, batch_id - 1))

    def _store(self, batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").parquet(self._folder("pieces", batch_id))
        return (batch.sparkSession.read.schema(batch.schema).parquet(self._folder("pieces", batch_id))
                .withColumn("batch", F.lit(batch_id).cast("bigint")))

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/results")

    def events(self, spark: SparkSession, without_key: str) -> int:
        """Events in all pieces, which are those that weren't dropped as late."""
        pieces = spark.read.parquet(f"{self.root}/pieces").filter(F.col(f"{KEY}.msg_key") != without_key)
        return pieces.agg(F.sum("_n")).first()[0] or 0

    def sessions(self, pieces: DataFrame, checkpoint: str, markers: bool, shape: Shape) -> DataStreamWriter:
        """Write sessions as they are done: gap sessions, or those that end with a marker.

        ``shape`` gets their pieces with ``part``, ``session_start`` (epoch ms) and ``_before``
        (events of the session in earlier pieces).
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            new = self._store(batch, batch_id)
            reached = new.agg(F.max(BUCKET)).first()[0]
            waiting = self._left(spark, "summary", f"{SUMMARY_SCHEMA}, _done boolean", batch_id).filter("not _done")
            summary = scan_buckets(waiting.select(*SUMMARY).unionByName(new.select(*SUMMARY)), self.gap_ms)
            if markers:
                summary = marker_sessions_of_buckets(summary)
            else:
                summary = summary.withColumns({"session_start": F.col("island_start"), "_snb": F.col("_inb"),
                                               "closed": F.lit(True)})
            # Nothing is done by a micro-batch that brings no piece.
            until = -1 if reached is None else (reached + 1) * self.gap_ms
            end = F.max("_last").over(Window.partitionBy(KEY, "session_start")) + self.gap_ms
            summary.select(*SUMMARY, "session_start", (F.col("_nb") - F.col("_snb")).alias("_before"),
                           (F.col("closed") & (end <= until)).alias("_done")).write.mode("overwrite").parquet(
                self._folder("summary", batch_id))
            done = spark.read.parquet(self._folder("summary", batch_id)).filter("_done")
            oldest = done.agg(F.min("batch")).first()[0]
            parts = (spark.read.schema(f"{SUMMARY_SCHEMA}, part {pieces.schema['part'].dataType.simpleString()}")
                     .parquet(f"{self.root}/pieces")
                     .filter(F.col("batch").between(batch_id if oldest is None else oldest, batch_id)))
            shape(done.join(parts.select(KEY, BUCKET, "part"), [KEY, BUCKET])).write.mode("overwrite").parquet(
                self._folder("results", batch_id))
        return self._started_by(pieces, checkpoint, write)

    def sequence(self, pieces: DataFrame, checkpoint: str, shape: Shape) -> DataStreamWriter:
        """Write every piece as it comes, with ``_before``, the key's events in all earlier ones."""
        def write(batch: DataFrame, batch_id: int) -> None:
            new = self._store(batch, batch_id)
            totals = self._left(batch.sparkSession, "totals", TOTALS_SCHEMA, batch_id)
            earlier = Window.partitionBy(KEY).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
            before = (new.select(KEY, BUCKET, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_here"))
                      .join(totals, KEY, "left")
                      .select(KEY, BUCKET, (F.col("_here") + F.coalesce("total", F.lit(0))).alias("_before")))
            shape(new.join(before, [KEY, BUCKET])).write.mode("overwrite").parquet(self._folder("results", batch_id))
            (totals.unionByName(new.select(KEY, F.col("_n").alias("total"))).groupBy(KEY)
             .agg(F.sum("total").alias("total")).write.mode("overwrite").parquet(self._folder("totals", batch_id)))
        return self._started_by(pieces, checkpoint, write)

    def _started_by(self, pieces: DataFrame, checkpoint: str, write: Callable[[DataFrame, int], None]) -> DataStreamWriter:
        return pieces.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)


def as_lists(gap_ms: int) -> Shape:
    """One row per session, with its events in order."""
    def shape(pieces: DataFrame) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(BUCKET, "part")))
        return pieces.groupBy(KEY, "session_start").agg(
            F.max("_last").alias("_last"), F.sum("_n").alias("n_events"),
            F.flatten(F.transform(parts, lambda p: p["part"])).alias("events")).select(
            f"{KEY}.msg_key", event_time("session_start").alias("session_start"), event_time("_last").alias("event_time"),
            event_time(F.col("_last") + gap_ms).alias("session_end"), "n_events", "events")
    return shape


def as_rows(number: str) -> Shape:
    """One row per event, with its place in its session or key as ``number``."""
    def shape(pieces: DataFrame) -> DataFrame:
        start = [event_time("session_start").alias("session_start")] if "session_start" in pieces.columns else []
        return (pieces.select(f"{KEY}.msg_key", *start, "_before", F.posexplode("part").alias("_at", "_event"))
                .select("msg_key", *(["session_start"] if start else []), (F.col("_before") + F.col("_at")).alias(number),
                        "_event.*"))
    return shape
