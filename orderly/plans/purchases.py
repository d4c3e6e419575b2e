"""Jobs about purchases: what was known of a user just before each one, and the paths of events
that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import BUCKET, KEY, running_values, with_bucket, with_key
from orderly.operators.sessions import collect_sessions, session_buckets
from orderly.plans.visits import TS, VISIT_GAP_US, timed_events
from orderly.streaming.replay import new_run_dir

USER = ["user_id"]
DAY_US = 24 * 3600 * 1_000_000
# How many days back events and spending count.
EVENT_DAYS = 7
SPENDING_DAYS = 30
# A path is listed if this share of all sessions contains it.
PATH_PERCENT = 5


def is_purchase() -> F.Column:
    return F.coalesce(F.col("event_type") == "purchase", F.lit(False))


def purchase_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase: the user's events in the 7 days before it, all earlier purchases, money spent
    in the 30 days before it, time since the last purchase, and the type of the event before.

    Only events strictly before a purchase count, so no feature knows anything of what followed.
    Each purchase puts marks on its user's time line, at its own time and at the start of both
    periods, and the line is scanned in buckets of a day. Spending is added up from parts of days
    and whole days between them, never as a difference of running sums, which would leave rounding
    errors where nothing was spent.
    """
    events = timed_events(spark, base_dir)
    purchases = events.filter(is_purchase()).select("user_id", "event_id", TS)
    marks = purchases.select("user_id", F.col(TS).alias("_at")).distinct().select("user_id", "_at", F.inline(F.array(*[
        F.struct((F.col("_at") - days * DAY_US).alias(TS), F.lit(days).alias("_days")) for days in (0, EVENT_DAYS, SPENDING_DAYS)])))
    spent = F.when(is_purchase() & (F.abs("value") < float("inf")), F.col("value")).otherwise(0.0)
    line = with_bucket(events.select(
        "user_id", TS, F.lit(1).alias("_event"), is_purchase().cast("long").alias("_purchase"), spent.alias("_spent"),
        F.when(is_purchase(), F.col(TS)).alias("_bought"), F.struct(TS, "event_id", "event_type").alias("_row"),
    ).unionByName(marks, allowMissingColumns=True), USER, TS, DAY_US)

    between = Window.partitionBy(KEY).orderBy(BUCKET).rangeBetween(1 - SPENDING_DAYS, -1)
    days = line.groupBy(KEY, BUCKET).agg(F.sum("_spent").alias("_day")).select(
        KEY, BUCKET, F.sum("_day").over(between).alias("_whole_days"))
    day = Window.partitionBy(KEY, BUCKET)
    line = running_values(line, TS, [], [
        ("_event", "sum", "_events", "before"), ("_purchase", "sum", "_purchases", "before"),
        ("_bought", "max", "_last_bought", "before"), ("_row", "max", "_last_row", "before")], strictly_earlier=True)
    line = line.withColumns({
        "_since_midnight": F.sum("_spent").over(day.orderBy(TS).rangeBetween(Window.unboundedPreceding, -1)),
        "_until_midnight": F.sum("_spent").over(day.orderBy(F.col(TS).desc()).rangeBetween(Window.unboundedPreceding, 0))})

    def at(days_back: int, column: str) -> F.Column:
        return F.max(F.when(F.col("_days") == days_back, F.col(column)))

    features = line.filter("_days is not null").join(days, [KEY, BUCKET]).groupBy(KEY, "_at").agg(
        (at(0, "_events") - at(EVENT_DAYS, "_events")).alias("n_events_7d"), at(0, "_purchases").alias("n_purchases"),
        (F.coalesce(at(SPENDING_DAYS, "_until_midnight"), F.lit(0.0)) + F.coalesce(at(0, "_whole_days"), F.lit(0.0))
         + F.coalesce(at(0, "_since_midnight"), F.lit(0.0))).alias("spent_30d"),
        (F.col("_at") - at(0, "_last_bought")).alias("since_purchase_us"), at(0, "_last_row").alias("_last_row"))
    return with_key(purchases, USER).withColumnRenamed(TS, "_at").join(features, [KEY, "_at"]).select(
        "user_id", "event_id", F.col("_at").alias(TS), "n_events_7d", "n_purchases", "spent_30d", "since_purchase_us",
        F.col("_last_row.event_type").alias("last_type"))


def recurring_paths(sessions: DataFrame, folder: str, percent: int = PATH_PERCENT) -> DataFrame:
    """Paths that at least ``percent`` % of ``sessions`` (``user_id``, ``types``) contain in order,
    whatever lies between, with the number of sessions and of users.

    Paths grow by one type at a time. Each session keeps, for every path found in it, the types
    after the earliest place where the path is complete: what the path can still grow by. A path
    that is too rare is given up with all that would follow from it. Every length is written below
    ``folder`` before the next.
    """
    spark = sessions.sparkSession
    sessions.select("user_id", F.array().cast("array<string>").alias("path"), F.col("types").alias("rest")).write.parquet(f"{folder}/rest-0")
    held = spark.read.parquet(f"{folder}/rest-0")
    least = F.lit(held.count() * percent)
    lengths = []
    while True:
        lengths.append(f"{folder}/paths-{len(lengths) + 1}")
        longer = held.select("*", F.explode(F.array_distinct("rest")).alias("type")).select(
            "user_id", F.concat("path", F.array("type")).alias("path"),
            F.slice("rest", F.array_position("rest", F.col("type")).cast("int") + 1, F.size("rest")).alias("rest"))
        (longer.groupBy("path", "user_id").agg(F.count(F.lit(1)).alias("n"))
         .groupBy("path").agg(F.sum("n").alias("n_sessions"), F.count(F.lit(1)).alias("n_users"))
         .filter(F.col("n_sessions") * 100 >= least).write.parquet(lengths[-1]))
        found = spark.read.parquet(lengths[-1])
        if found.isEmpty():
            return spark.read.parquet(*lengths)
        rest = f"{folder}/rest-{len(lengths)}"
        longer.filter(F.size("rest") > 0).join(found.select("path"), "path", "left_semi").write.parquet(rest)
        held = spark.read.parquet(rest)


def frequent_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sequences of event types that recur in at least 5 % of the visits that end in a purchase."""
    rows, buckets = session_buckets(timed_events(spark, base_dir), USER, TS, VISIT_GAP_US, is_purchase())
    sessions = collect_sessions(rows, buckets, "session_start", TS, [TS, "event_id", "event_type"], [F.col("event_type")],
                                keep=F.col("closed"))
    types = F.filter(F.transform("events", lambda e: e["event_type"]), lambda t: t.isNotNull())
    return recurring_paths(sessions.select(f"{KEY}.user_id", types.alias("types")), new_run_dir(spark, "paths"))


# Reference SQL (DuckDB), over a view ``events`` of the same file.
PURCHASE_FEATURES_SQL = """WITH e AS (
  SELECT user_id, event_id, event_type, epoch_us(ts) AS t, coalesce(event_type = 'purchase', false) AS bought,
         CASE WHEN event_type = 'purchase' AND isfinite(value) THEN value ELSE 0 END AS spent
  FROM events WHERE ts IS NOT NULL),
f AS (
  SELECT *, count(*) OVER (w RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS n_events_7d,
         count(*) FILTER (bought) OVER past AS n_purchases,
         coalesce(sum(spent) OVER (w RANGE BETWEEN 2592000000000 PRECEDING AND 1 PRECEDING), 0) AS spent_30d,
         t - max(t) FILTER (bought) OVER past AS since_purchase_us,
         max({'t': t, 'i': event_id, 'known': event_type IS NOT NULL, 'type': coalesce(event_type, '')}) OVER past AS before
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY t),
              past AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT user_id, event_id, t AS ts_us, n_events_7d, n_purchases, spent_30d, since_purchase_us,
       CASE WHEN before.known THEN before.type END AS last_type
FROM f WHERE bought"""
