"""Streams whose results depend on the order of arrival.

Each micro-batch is one join or window over its own rows and a small table that the one before
it left: a row per key or message id. Events stay in the files they were first written to. A
micro-batch that is repeated after a failure finds the same input and replaces its own folders,
so nothing is lost or written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.events import event_time, is_marker, is_valid
from orderly.operators.keyed_scan import BUCKET, DEFAULT_BUCKET_MS
from orderly.operators.sessions import ordered_list
from orderly.plans.common import EVENT_FIELDS, ORDER, TS, event_struct_fields

ROW_SCHEMA = "msg_key string, msg_id bigint, value int, event_timestamp bigint, is_last_msg boolean, ingest_ts timestamp"
BUFFER_SCHEMA = "msg_key string, since bigint, latest bigint, marked boolean, passed bigint, due boolean"
SEEN_SCHEMA = "msg_id bigint, ingest_ts timestamp"
# Order of copies of a message, unset values first.
COPY_ORDER = ["ingest_ts", "event_timestamp", "value", "is_last_msg", "msg_key", "headers"]


def _left(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What the micro-batch before this one wrote; nothing before the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/batch={batch_id - 1}")


class ArrivalBuffers:
    """Buffers of each key's events in order of arrival, below ``root``.

    Once an end marker has arrived, a key's buffer is emitted whole, sorted by time, when the
    watermark (``delay_ms`` behind the latest event) passes its latest event by ``gap_ms``. The
    key then starts afresh. Events behind the watermark are dropped on arrival.
    """

    def __init__(self, root: str, gap_ms: int, delay_ms: int):
        self.root, self.gap_ms, self.delay_ms = root, gap_ms, delay_ms

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        left = _left(spark, f"{self.root}/buffers", BUFFER_SCHEMA, batch_id)
        passed = left.agg(F.max("passed")).first()[0] or 0
        rows = f"{self.root}/rows"
        (batch.filter(is_valid()).filter(F.col(TS) > passed).select("msg_key", *EVENT_FIELDS)
         .write.mode("overwrite").parquet(f"{rows}/batch={batch_id}"))
        new = spark.read.schema(ROW_SCHEMA).parquet(f"{rows}/batch={batch_id}")
        newest = new.agg(F.max(TS)).first()[0]
        passed = max(passed, (newest or 0) - self.delay_ms)

        arrived = new.groupBy("msg_key").agg(F.lit(batch_id).cast("long").alias("since"), F.max(TS).alias("latest"),
                                             F.max(is_marker()).alias("marked"))
        buffers = (left.filter("not due and msg_key is not null").select(*arrived.columns).unionByName(arrived).groupBy("msg_key")
                   .agg(F.min("since").alias("since"), F.max("latest").alias("latest"), F.max("marked").alias("marked"))
                   .withColumn("due", F.col("marked") & (F.col("latest") + self.gap_ms < passed)))
        # The row without a key holds the watermark, also when no buffer is left.
        clock = spark.range(1).select(F.lit(None).cast("string").alias("msg_key"), F.lit(batch_id).cast("long").alias("since"),
                                      F.lit(0).cast("long").alias("latest"), F.lit(False).alias("marked"), F.lit(False).alias("due"))
        (buffers.unionByName(clock).withColumn("passed", F.lit(passed).cast("long"))
         .write.mode("overwrite").parquet(f"{self.root}/buffers/batch={batch_id}"))

        due = spark.read.schema(BUFFER_SCHEMA).parquet(f"{self.root}/buffers/batch={batch_id}").filter("due")
        oldest = due.agg(F.min("since")).first()[0]
        held = spark.read.schema(f"{ROW_SCHEMA}, batch bigint").parquet(rows).filter(
            F.col("batch").between(batch_id + 1 if oldest is None else oldest, batch_id))
        held = held.join(due.select("msg_key", "since"), "msg_key").filter("batch >= since")
        self._lists(held).write.mode("overwrite").parquet(f"{self.root}/results/batch={batch_id}")

    def _lists(self, rows: DataFrame) -> DataFrame:
        """One row per key. Its events are sorted minute by minute, so that a long buffer is only
        put together in one place."""
        parts = rows.groupBy("msg_key", F.floor(F.col(TS) / DEFAULT_BUCKET_MS).alias(BUCKET)).agg(
            F.min(TS).alias("_first"), F.max(TS).alias("_last"), F.count(F.lit(1)).alias("_n"),
            ordered_list(ORDER, event_struct_fields()).alias("part"))
        in_order = F.sort_array(F.collect_list(F.struct(BUCKET, "part")))
        return parts.groupBy("msg_key").agg(
            event_time(F.min("_first")).alias("session_start"), event_time(F.max("_last")).alias("event_time"),
            event_time(F.max("_last") + self.gap_ms).alias("session_end"), F.sum("_n").alias("n_events"),
            F.flatten(F.transform(in_order, lambda p: p["part"])).alias("events"))

    def results(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/results").drop("batch")


class FirstCopies:
    """Landed messages without those that arrive at most ``window`` after the copy before, below
    ``root``.

    A message id is forgotten ``window`` after its latest copy, and an hour later if files
    overlap by as much.
    """

    def __init__(self, root: str, window: dt.timedelta, disorder: dt.timedelta = dt.timedelta(hours=1)):
        self.root, self.window, self.disorder = root, window, disorder

    def write(self, batch: DataFrame, batch_id: int) -> None:
        seen = _left(batch.sparkSession, f"{self.root}/seen", SEEN_SCHEMA, batch_id)
        copies = batch.withColumn("_new", F.lit(True)).unionByName(seen.withColumn("_new", F.lit(False)), allowMissingColumns=True)
        before = Window.partitionBy("msg_id").orderBy("_new", *COPY_ORDER).rowsBetween(Window.unboundedPreceding, -1)
        kept = copies.withColumn("_before", F.max("ingest_ts").over(before)).filter(
            F.col("_new") & (F.col("_before").isNull() | (F.col("ingest_ts") > F.col("_before") + F.lit(self.window))))
        kept.select(*batch.columns).write.mode("overwrite").parquet(f"{self.root}/kept/batch={batch_id}")

        latest = seen.unionByName(batch.select("msg_id", "ingest_ts"))
        newest = latest.agg(F.max("ingest_ts")).first()[0]
        if newest is not None:
            latest = latest.filter(F.col("ingest_ts") >= F.lit(newest) - F.lit(self.window + self.disorder))
        (latest.groupBy("msg_id").agg(F.max("ingest_ts").alias("ingest_ts"))
         .write.mode("overwrite").parquet(f"{self.root}/seen/batch={batch_id}"))

    def results(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{self.root}/kept").drop("batch")
