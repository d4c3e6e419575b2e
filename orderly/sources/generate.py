"""Generate keyed test events on the cluster.

Event ``k`` of a key has ``value = k`` and time ``epoch + 1000 * (k + 1) + jitter`` ms,
with the jitter drawn from [100, 2999) by a hash of the seed, key and ``k`` (so it does
not depend on partitioning); only the last event of a key carries the end marker.
Because the jitter is wider than the spacing, neighbours often swap in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Start of the generated time line: 2017-02-03T10:37:30Z, in epoch milliseconds.
EPOCH_MS = 1486118250000
JITTER_MIN_MS, JITTER_MAX_MS = 100, 2999


def generate_events(spark: SparkSession, n_events: int, keys: int = 1, seed: int = 0,
                    epoch_ms: int = EPOCH_MS, key_prefix: str = "key-") -> DataFrame:
    """``keys * n_events`` events: ``msg_key, value, event_timestamp, is_last_msg``."""
    ids = spark.range(keys * n_events)
    k = (F.col("id") % n_events).cast("int")
    key = F.concat(F.lit(key_prefix), (F.col("id") / n_events).cast("long").cast("string"))
    jitter = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(JITTER_MAX_MS - JITTER_MIN_MS)) \
        + JITTER_MIN_MS
    return ids.select(
        key.alias("msg_key"), k.alias("value"),
        (F.lit(epoch_ms) + F.lit(1000) * (k.cast("long") + 1) + jitter).alias("event_timestamp"),
        (k == n_events - 1).alias("is_last_msg"))
