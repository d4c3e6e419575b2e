"""Give rows a random arrival order, leaving their content alone.

``arrival_order`` is a permutation of 0..N-1 drawn from a seed: each row gets a
sort key from a hash of the seed and all its columns (and, with ``max_delay``, its
event time plus a hashed delay of at most ``max_delay``), and rows are ranked by it
with the bucketed scan of :mod:`orderly.operators.keyed_scan`: per-bucket counts are
combined map-side and prefix-summed over the buckets, so no single task sorts the
whole table. Identical rows get distinct positions, and the same seed and input give
the same output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import scan_in_order

ROWS_PER_BATCH = 10_000
# Width of a rank bucket on the hashed key: 2^48 of the 2^64 hash values.
HASH_BUCKET_SHIFT = 48
# Width of a rank bucket on a delayed event time: one minute.
TIME_BUCKET_MS = 60_000


def disorder(df: DataFrame, seed: int, rows_per_batch: int = ROWS_PER_BATCH,
             max_delay_ms: int | None = None, time_col: str = "event_timestamp") -> DataFrame:
    """``df`` plus ``arrival_order`` and ``arrival_batch = arrival_order div rows_per_batch``.

    Without ``max_delay_ms`` the order is a full shuffle. With it, rows arrive in
    order of event time plus a delay in [0, max_delay_ms], so no row arrives after a
    row whose event time exceeds its own by more than ``max_delay_ms`` (rows without
    an event time count as time 0).
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    # Repeated rows share a hash; their number among the repeats tells them apart.
    repeats = Window.partitionBy("_h").orderBy("_h")
    x = (df.withColumn("_h", h).withColumn("_copy", F.row_number().over(repeats))
         .withColumn("_h", F.xxhash64(F.lit(seed), "_h", "_copy")).drop("_copy").withColumn("_all", F.lit(0)))
    if max_delay_ms is None:
        x = x.withColumn("_sk", F.col("_h"))
        width = 1 << HASH_BUCKET_SHIFT
    else:
        delay = F.pmod(F.col("_h"), F.lit(max_delay_ms + 1))
        x = x.withColumn("_sk", F.coalesce(F.col(time_col), F.lit(0)) + delay)
        width = TIME_BUCKET_MS
    orderable = [c for c, t in df.dtypes if not t.startswith("map")]
    ranked = scan_in_order(x, ["_all"], "_sk", ["_h", *orderable], bucket_width=width, seq=True)
    return ranked.select(*cols, F.col("seq").alias("arrival_order"),
                         F.floor(F.col("seq") / F.lit(rows_per_batch)).cast("long")
                         .alias("arrival_batch"))
