"""Per-key scans in event-time order that stay balanced when one key is huge.

Sessions, positions and running values are sequential per key. Partitioning a window
by the key alone would send every event of a hot key (a gateway holding a third of
all rows, say) to one task. Instead each key's time line is cut into buckets:

1. a **bucket summary** (first and last time, row count, markers, ...) is
   aggregated per (key, bucket) with decomposable aggregates, so Spark combines it
   map-side and only the small summary is shuffled;
2. a window over the summary, per key and ordered by bucket, carries values from
   earlier buckets (rows before, island and session starts). Its size per key is
   bounded by time span / bucket width, not by the number of events;
3. row-level work (positions, previous rows) runs in a window per (key, bucket),
   and the carries are joined on (key, bucket), where the rows already lie.

With buckets no wider than the session gap, two rows of one bucket are always less
than a gap apart, so only a bucket's first row can start a gap session: islands are
found on the summary alone.

Null keys are their own group: the key columns are wrapped into one struct column,
which is never null and compares null fields as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "_key"
BUCKET = "_bucket"

# Default bucket width for epoch-millisecond scans without a gap: one minute.
DEFAULT_BUCKET_MS = 60 * 1000


def with_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the struct key column used for grouping, partitioning and joins."""
    return df.withColumn(KEY, F.struct(*[F.col(k) for k in keys]))


def unpack_key(keys: Sequence[str]) -> list[Column]:
    return [F.col(f"{KEY}.{k}").alias(k) for k in keys]


def with_bucket(df: DataFrame, keys: Sequence[str], ts: str, width: int) -> DataFrame:
    """Add ``_key`` and ``_bucket = floor(ts / width)``."""
    if width is None or width <= 0:
        raise ValueError(f"bucket width must be positive, got {width!r}")
    return with_key(df, keys).withColumn(
        BUCKET, F.floor(F.col(ts) / F.lit(width)).cast("long"))


def bucket_summary(x: DataFrame, ts: str, aggs: Sequence[Column] = ()) -> DataFrame:
    """Per (key, bucket): ``_first``, ``_last``, ``_n`` and any extra aggregates."""
    return x.groupBy(KEY, BUCKET).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.count(F.lit(1)).alias("_n"), *aggs)


def scan_buckets(s: DataFrame, gap: int | None = None) -> DataFrame:
    """Carry values across a key's buckets, on the bucket summary.

    Adds ``_nb`` (rows of the key in earlier buckets) and, with ``gap`` (which must
    be at least the bucket width), ``_brk`` (the bucket's first row starts an
    island), ``island_start`` and ``_inb`` (rows of the key before the island).
    """
    wk = Window.partitionBy(KEY).orderBy(BUCKET)
    run = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = wk.rowsBetween(Window.unboundedPreceding, -1)
    s = s.withColumn("_nb", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("long"))
    if gap is not None:
        s = s.withColumn("_prev_last", F.lag("_last").over(wk))
        s = s.withColumn("_brk", F.col("_prev_last").isNull()
                         | ((F.col("_first") - F.col("_prev_last")) >= F.lit(gap)))
        s = s.withColumn("island_start", F.max(F.when(F.col("_brk"), F.col("_first"))).over(run))
        s = s.withColumn("_inb", F.max(F.when(F.col("_brk"), F.col("_nb"))).over(run))
        s = s.drop("_prev_last")
    return s


def number_rows(x: DataFrame, ts: str, tiebreak: Sequence[str]) -> DataFrame:
    """Add ``_rn``, the 0-based position of each row within its (key, bucket)."""
    w = Window.partitionBy(KEY, BUCKET).orderBy(F.col(ts), *[F.col(c) for c in tiebreak])
    return x.withColumn("_rn", (F.row_number().over(w) - 1).cast("long"))


def attach(x: DataFrame, s: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Join bucket-level ``cols`` onto the rows of each (key, bucket)."""
    return x.join(s.select(KEY, BUCKET, *cols), [KEY, BUCKET], "inner")


def scan_in_order(df: DataFrame, keys: Sequence[str], ts: str,
                  tiebreak: Sequence[str] = (), gap: int | None = None,
                  bucket_width: int | None = None, seq: bool = False) -> DataFrame:
    """Annotate each row with values of its key's scan in (ts, *tiebreak) order.

    ``ts`` is a non-null long (epoch ms or µs); ``gap`` and ``bucket_width`` are in the
    same unit (the width defaults to the gap, and must not exceed it). Adds
    ``_key`` and ``_bucket`` and, on request:

    - ``island_start`` (with ``gap``): time of the first row of the row's gap island.
      A row starts an island when it is at least ``gap`` after the previous row.
    - ``seq`` (with ``seq=True``): 0-based position of the row within its key.
    - ``island_seq`` (with both): ``seq`` of the first row of the row's island.
    """
    width = bucket_width or gap or DEFAULT_BUCKET_MS
    if gap is not None and width > gap:
        raise ValueError("bucket width must not exceed the gap")
    x = with_bucket(df, keys, ts, width)
    s = scan_buckets(bucket_summary(x, ts), gap)
    cols = ["_nb"] + (["island_start", "_inb"] if gap is not None else [])
    if seq:
        x = number_rows(x, ts, tiebreak)
    x = attach(x, s, cols)
    if seq:
        x = x.withColumn("seq", F.col("_nb") + F.col("_rn"))
        if gap is not None:
            x = x.withColumn("island_seq", F.col("_inb"))
        x = x.drop("_rn")
    return x.drop("_nb", "_inb")


def running_values(df: DataFrame, ts: str, tiebreak: Sequence[str],
                   specs: Sequence[tuple[str | Column, str, str, str]],
                   strictly_earlier: bool = False) -> DataFrame:
    """Running aggregates over the rows strictly before (or after) each row of its key.

    ``df`` must carry ``_key`` and ``_bucket`` (see :func:`with_bucket`). Each spec is
    ``(value, agg, out, side)`` with ``agg`` in ``max``/``min``/``sum`` and ``side``
    ``"before"`` or ``"after"``, in (ts, *tiebreak) order. ``max`` and ``min`` are null
    when there is no such row; ``sum`` is 0. The per-bucket parts are decomposable
    aggregates of the input; all specs share one row window and one join. With
    ``strictly_earlier`` the "before" side holds only rows whose ``ts`` is strictly
    smaller (rows tied on ``ts`` with the current row are left out). Rows tied in the whole
    order may each stand before or after the other.
    """
    fns = {"max": F.max, "min": F.min, "sum": F.sum}
    part = [KEY, BUCKET]
    # Both sides grow from an end of the order. A frame that shrinks towards the last row would
    # be summed up anew for every row.
    order = [F.col(c) for c in [ts, *tiebreak]]
    frames = {"before": Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1),
              "after": Window.partitionBy(*part).orderBy(*[c.desc() for c in order]).rowsBetween(Window.unboundedPreceding, -1)}
    if strictly_earlier:
        frames["before"] = (Window.partitionBy(*part).orderBy(F.col(ts))
                            .rangeBetween(Window.unboundedPreceding, -1))
    kframes = {side: Window.partitionBy(KEY).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
               for side, bucket in [("before", F.col(BUCKET)), ("after", F.col(BUCKET).desc())]}
    x = df
    for i, (value, _a, _o, _s) in enumerate(specs):
        x = x.withColumn(f"_rv{i}", F.col(value) if isinstance(value, str) else value)
    s = x.groupBy(*part).agg(*[fns[a](f"_rv{i}").alias(f"_rb{i}")
                               for i, (_v, a, _o, _s) in enumerate(specs)])
    for i, (_v, agg, _o, side) in enumerate(specs):
        s = s.withColumn(f"_rc{i}", fns[agg](f"_rb{i}").over(kframes[side]))
    for i, (_v, agg, _o, side) in enumerate(specs):
        x = x.withColumn(f"_rl{i}", fns[agg](f"_rv{i}").over(frames[side]))
    x = x.join(s.select(*part, *[f"_rc{i}" for i in range(len(specs))]), on=part, how="inner")
    for i, (_v, agg, out, _s) in enumerate(specs):
        loc, car = F.col(f"_rl{i}"), F.col(f"_rc{i}")
        if agg == "sum":
            val = F.coalesce(loc, F.lit(0)) + F.coalesce(car, F.lit(0))
        else:
            val = (F.greatest if agg == "max" else F.least)(loc, car)
        x = x.withColumn(out, val).drop(f"_rv{i}", f"_rl{i}", f"_rc{i}")
    return x
