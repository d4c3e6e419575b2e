"""Regular and replayable forms of out-of-order events: an hourly series per key, and one log of
all keys in event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.functions.events import event_time
from orderly.operators.keyed_scan import BUCKET, KEY, scan_in_order, with_bucket
from orderly.plans.batches import live_and_batch_events
from orderly.plans.common import KEYS, TS, VALID_EVENTS_CTE, ts_sql, valid_msg_events
from orderly.plans.histories import VALID_UPLOADS_CTE
from orderly.streaming.replay import new_run_dir

HOUR_MS = 3600 * 1000
LOG_FIELDS = ["log_pos", "msg_key", "msg_id", "value", TS, "is_last_msg", "ingest_ts"]


def hourly_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and hour: number of events, the value held at the end, and the mean of the held
    value weighted by time.

    A key holds a value until its next event. Each hour is summed up by itself; the value held
    when it began comes from the hour before it that has events. Hours without any follow from
    that one too, so they cost no look at the events.
    """
    events = live_and_batch_events(spark, base_dir).filter("value is not null")
    points = with_bucket(events.groupBy("msg_key", TS).agg(F.max("value").alias("value"), F.count(F.lit(1)).alias("n")),
                         KEYS, TS, HOUR_MS)
    start, end = F.col(BUCKET) * HOUR_MS, (F.col(BUCKET) + 1) * HOUR_MS
    until = F.coalesce(F.lead(TS).over(Window.partitionBy(KEY, BUCKET).orderBy(TS)), end)
    hours = points.withColumn("_area", F.col("value") * (until - F.col(TS))).groupBy(KEY, BUCKET).agg(
        F.sum("n").alias("n"), F.min(TS).alias("_first"), F.max(F.struct(TS, "value"))["value"].alias("last_value"),
        F.sum("_area").alias("_area"))
    in_order = Window.partitionBy(KEY).orderBy(BUCKET)
    hours = hours.withColumns({"_before": F.lag("last_value").over(in_order), "_next": F.lead(BUCKET).over(in_order)})
    area = F.col("_area") + F.coalesce("_before", F.lit(0)) * (F.col("_first") - start)
    hours = hours.withColumn("_mean", area / (end - F.when(F.col("_before").isNull(), F.col("_first")).otherwise(start)))
    hours = hours.select("*", F.explode(F.sequence(F.col(BUCKET), F.coalesce(F.col("_next") - 1, F.col(BUCKET)))).alias("_hour"))
    busy = F.col("_hour") == F.col(BUCKET)
    return hours.select(f"{KEY}.msg_key", event_time(F.col("_hour") * HOUR_MS).alias("hour"),
                        F.when(busy, F.col("n")).otherwise(0).alias("n_events"), "last_value",
                        F.when(busy, F.col("_mean")).otherwise(F.col("last_value").cast("double")).alias("mean_value"))


def write_replay_log(events: DataFrame, folder: str) -> None:
    """Number ``events`` in one order over all keys and write them to ``folder``.

    Read in the order of their names, the files hold consecutive positions, and rows of one event
    time share a file. So a watermark without delay drops nothing when the log is replayed. The
    numbers come from counts per minute; no task sorts more than a minute's or a file's rows.
    """
    spark = events.sparkSession
    numbered = scan_in_order(events.withColumn("_log", F.lit(0)), ["_log"], TS,
                             ["msg_id", "ingest_ts", "msg_key", "value", "is_last_msg"], seq=True)
    (numbered.withColumnRenamed("seq", "log_pos").select(*LOG_FIELDS)
     .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), TS)
     .sortWithinPartitions("log_pos").write.parquet(folder))


def ordered_replay_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """All valid events of all keys in one log, ordered by event time."""
    folder = new_run_dir(spark, "replay-log")
    write_replay_log(valid_msg_events(spark, base_dir), folder)
    return spark.read.parquet(folder)


# Reference SQL (DuckDB) for the jobs above; see ``orderly.plans.common``.
HOURLY_VALUES_SQL = f"""WITH {VALID_EVENTS_CTE}, {VALID_UPLOADS_CTE},
p AS (SELECT msg_key, event_timestamp AS t, max(value) AS value, count(*) AS n
      FROM (SELECT msg_key, event_timestamp, value FROM v UNION ALL SELECT msg_key, event_timestamp, value FROM u)
      WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY msg_key ORDER BY t), 9000000000000000) AS until FROM p),
h AS (SELECT msg_key, unnest(generate_series(min(t) // 3600000, max(t) // 3600000)) * 3600000 AS h FROM p GROUP BY msg_key)
SELECT msg_key, {ts_sql('h')} AS hour, CAST(coalesce(sum(n) FILTER (t >= h), 0) AS BIGINT) AS n_events, arg_max(value, t) AS last_value,
       sum(value * (least(until, h + 3600000) - greatest(t, h))) / sum(least(until, h + 3600000) - greatest(t, h)) AS mean_value
FROM h JOIN s USING (msg_key) WHERE t < h + 3600000 AND until > h GROUP BY msg_key, h"""

REPLAY_LOG_SQL = f"""WITH {VALID_EVENTS_CTE}
SELECT row_number() OVER (ORDER BY event_timestamp, msg_id, ingest_ts, msg_key, value, is_last_msg NULLS FIRST) - 1 AS log_pos,
       msg_key, msg_id, value, event_timestamp, is_last_msg, ingest_ts FROM v"""
