"""Sessions published early, and the corrections that late rows call for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import BUCKET, KEY
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.plans.common import EVENT_FIELDS, GAP_MS, KEYS, ORDER, TS, event_struct_fields, ms_ts, valid_msg_events
from orderly.plans.landing import behind_global_max
from orderly.plans.msg_sessions import gap_session_lists
from orderly.streaming.replay import new_run_dir

# How far a row may lie behind the latest event landed before it: 10 minutes.
PROMPT_DELAY_MS = 10 * 60 * 1000


def split_late(spark: SparkSession, base_dir: str, folder: str, delay_ms: int = PROMPT_DELAY_MS) -> tuple[DataFrame, DataFrame]:
    """Store valid rows below ``folder``, prompt ones apart from those that a watermark of
    ``delay_ms`` would drop from gap sessions, and return both."""
    rows = behind_global_max(valid_msg_events(spark, base_dir))
    late = F.coalesce(F.col("_behind") >= delay_ms + GAP_MS, F.lit(False))
    rows.select("msg_key", *EVENT_FIELDS, late.alias("late")).write.partitionBy("late").parquet(f"{folder}/rows")
    stored = spark.read.schema("msg_key string, msg_id bigint, value int, event_timestamp bigint, is_last_msg boolean, "
                               "ingest_ts timestamp, late boolean").parquet(f"{folder}/rows")
    return stored.filter("not late").drop("late"), stored.filter("late").drop("late")


def repairs(prompt: DataFrame, late: DataFrame) -> DataFrame:
    """The gap sessions that ``late`` rows belong to, with the number of late rows and of prompt
    sessions that each replaces.

    Which those are follows from summaries of buckets as wide as the gap. Only the rows of
    sessions with a late row are gathered.
    """
    rows = prompt.withColumn("_late", F.lit(0)).unionByName(late.withColumn("_late", F.lit(1)))
    rows, buckets = session_buckets(rows, KEYS, TS, GAP_MS, aggs=[F.sum("_late").alias("_n_late")])
    session = Window.partitionBy(KEY, "island_start")
    buckets = buckets.withColumn("_touched", F.sum("_n_late").over(session) > 0)
    _, before = session_buckets(prompt, KEYS, TS, GAP_MS)
    replaced = (buckets.filter("_touched").join(before.select(KEY, BUCKET, F.col("island_start").alias("_before")), [KEY, BUCKET], "left")
                .groupBy(KEY, "island_start").agg(F.count_distinct("_before").alias("n_replaced")))
    lists = collect_sessions(rows, buckets, "island_start", TS, ORDER, event_struct_fields(), keep=F.col("_touched"),
                             sums={"n_late": F.col("_late")})
    return lists.join(replaced, [KEY, "island_start"]).select(
        f"{KEY}.msg_key", ms_ts("_start").alias("session_start"), ms_ts("_end").alias("event_time"),
        ms_ts(F.col("_end") + GAP_MS).alias("session_end"), "n_events", "n_late", "n_replaced", "events")


def repaired(sessions: DataFrame, corrected: DataFrame) -> DataFrame:
    """``sessions`` with those that ``corrected`` covers replaced by it."""
    covers = corrected.select("msg_key", F.col("session_start").alias("_from"), F.col("event_time").alias("_to"))
    kept = sessions.join(covers, (sessions["msg_key"] == covers["msg_key"]) & F.col("session_start").between(F.col("_from"), F.col("_to")),
                         "left_anti")
    return kept.unionByName(corrected.select(*sessions.columns))


def repair_late_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the sessions of prompt rows as a table, keep late rows in a side table, and return
    the sessions that those rows change or add."""
    folder = new_run_dir(spark, "repairs")
    prompt, late = split_late(spark, base_dir, folder)
    gap_session_lists(prompt).write.parquet(f"{folder}/sessions")
    return repairs(prompt, late)
