"""Gap sessions, marker sessions, and ordered session lists.

Two session rules are supported:

- **Gap sessions.** In time order a row starts a new session when it is at least
  ``gap`` after the previous row of its key (end markers play no part).
- **Marker sessions.** Cut a key's rows into gap islands; a marker session spans
  consecutive islands up to and including the first one holding an end marker, and
  the next session starts after it. Islands after a key's last marker-holding island
  are still open (a buffer waiting for its marker) and form one open run.

Both are decided on the per-(key, bucket) summary of :mod:`keyed_scan` with buckets
as wide as the gap: a bucket's rows all belong to one island, so island and session
boundaries are bucket boundaries. The summary is built from decomposable aggregates
and its per-key size is bounded by time span / gap, so the windows over it stay small
for the hottest key. Rows only meet the summary in a join on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderly.operators.keyed_scan import (
    BUCKET, KEY, attach, bucket_summary, number_rows, scan_buckets, scan_in_order, with_bucket)


def check_gap(gap: int) -> None:
    if gap is None or gap <= 0:
        raise ValueError(f"session gap must be positive, got {gap!r}")


def ordered_list(order: Sequence[str | Column], fields: Sequence[str | Column],
                 payload_has_map: bool = False) -> Column:
    """Aggregate: the group's rows as an array of ``struct(*fields)`` sorted by ``order``.

    ``collect_list`` promises no order, so the rows are packed behind their sort key
    and sorted with the built-in ``sort_array`` (codegen, no Python). Maps are not
    orderable, so a payload holding one is sorted with ``array_sort`` and a
    comparator that looks at the sort key only.
    """
    names = [c for c in order if isinstance(c, str)]
    if all(isinstance(f, str) and f in names for f in fields):
        # The sort key holds the whole payload, so rows are shuffled without a second copy of it.
        return F.transform(F.sort_array(F.collect_list(F.struct(*order))),
                           lambda p: F.struct(*[p[f].alias(f) for f in fields]))
    o = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    packed = F.collect_list(F.struct(o.alias("o"), F.struct(*fields).alias("e")))
    return F.transform(_sorted_by(packed, "o", payload_has_map), lambda p: p["e"])


def _sorted_by(arr: Column, field: str, payload_has_map: bool) -> Column:
    """``arr`` (structs) in ascending order of ``field``: ``sort_array`` when every
    part is orderable, otherwise ``array_sort`` comparing ``field`` alone."""
    if not payload_has_map:
        return F.sort_array(arr)
    return F.array_sort(arr, lambda a, b: F.when(a[field] < b[field], -1)
                        .when(a[field] > b[field], 1).otherwise(0))


def _has_map(dtype) -> bool:
    from pyspark.sql.types import ArrayType, MapType, StructType
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, ArrayType):
        return _has_map(dtype.elementType)
    if isinstance(dtype, StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    return False


def gap_islands(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str],
                gap: int, seq: bool = False) -> DataFrame:
    """Label each row with ``island_start``, the first time of its gap session."""
    check_gap(gap)
    return scan_in_order(df, keys, ts, tiebreak, gap=gap, bucket_width=gap, seq=seq)


def session_buckets(df: DataFrame, keys: Sequence[str], ts: str, gap: int,
                    marker: Column | None = None, first_marker_order: Column | None = None,
                    aggs: Sequence[Column] = ()) -> tuple[DataFrame, DataFrame]:
    """Bucket the rows and decide islands (and marker sessions) on the summary.

    Returns ``(rows, buckets)``: ``rows`` is ``df`` with ``_key`` and ``_bucket``;
    ``buckets`` has one row per (key, bucket) with ``_first``, ``_last``, ``_n``,
    ``_nb``, ``island_start`` and, with ``marker``, ``_mk``, ``session_start``,
    ``closed`` and ``_snb`` (rows of the key before the session); with
    ``first_marker_order`` also ``session_first_marker``.
    """
    check_gap(gap)
    x = with_bucket(df, keys, ts, gap)
    extra = list(aggs)
    if marker is not None:
        extra.append(F.max(marker).alias("_mk"))
    if first_marker_order is not None:
        extra.append(F.min(F.when(marker, first_marker_order)).alias("_fmo"))
    s = scan_buckets(bucket_summary(x, ts, extra), gap)
    if marker is not None:
        s = marker_sessions_of_buckets(s)
    return x, s


def marker_sessions_of_buckets(s: DataFrame) -> DataFrame:
    """Assign a key's buckets to marker sessions (summary from :func:`scan_buckets`).

    An island starts a session when it is its key's first island or the island
    before it holds a marker. A session is closed when it holds a marker; the islands
    after a key's last marker-holding island form its open run (``closed`` false).
    """
    wk = Window.partitionBy(KEY).orderBy(BUCKET)
    run = wk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = wk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    s = s.withColumn("_imk", F.max("_mk").over(Window.partitionBy(KEY, "island_start")))
    s = s.withColumn("_prev_imk", F.lag("_imk").over(wk))
    s = s.withColumn("_sbrk", F.col("_brk") & (F.col("_prev_imk").isNull() | F.col("_prev_imk")))
    s = s.withColumn("session_start", F.max(F.when(F.col("_sbrk"), F.col("_first"))).over(run))
    s = s.withColumn("_snb", F.max(F.when(F.col("_sbrk"), F.col("_nb"))).over(run))
    s = s.withColumn("_last_mk", F.max(F.when(F.col("_imk"), F.col("island_start"))).over(whole))
    s = s.withColumn("closed", F.col("_last_mk").isNotNull()
                     & (F.col("session_start") <= F.col("_last_mk")))
    if "_fmo" in s.columns:
        s = s.withColumn("session_first_marker",
                         F.min("_fmo").over(Window.partitionBy(KEY, "session_start")))
    return s.drop("_prev_imk", "_sbrk", "_last_mk")


def island_table(buckets: DataFrame) -> DataFrame:
    """One row per (key, island) from a bucket table: ``n``, ``island_end`` and, when
    the buckets carry markers, ``has_marker``, ``session_start`` and ``closed``."""
    aggs = [F.sum("_n").alias("n"), F.max("_last").alias("island_end")]
    if "_mk" in buckets.columns:
        aggs.append(F.max("_mk").alias("has_marker"))
    if "session_start" in buckets.columns:
        aggs += [F.first("session_start").alias("session_start"),
                 F.first("closed").alias("closed")]
    return buckets.groupBy(KEY, "island_start").agg(*aggs)


def label_marker_sessions(df: DataFrame, keys: Sequence[str], ts: str,
                          tiebreak: Sequence[str], marker: Column, gap: int,
                          seq: bool = False,
                          first_marker_order: Column | None = None) -> DataFrame:
    """Label every row with its marker session.

    Adds ``_key``, ``_bucket``, ``island_start``, ``session_start`` (first time of the
    session or open run) and ``closed``; with ``seq`` also ``seq`` (position within
    the key) and ``pos`` (position within the session); with ``first_marker_order``
    also ``session_first_marker``, the smallest order value among the session's
    markers.
    """
    x, s = session_buckets(df, keys, ts, gap, marker, first_marker_order)
    cols = ["island_start", "session_start", "closed"]
    if seq:
        cols += ["_nb", "_snb"]
        x = number_rows(x, ts, tiebreak)
    if first_marker_order is not None:
        cols.append("session_first_marker")
    x = attach(x, s, cols)
    if seq:
        x = (x.withColumn("seq", F.col("_nb") + F.col("_rn"))
             .withColumn("pos", (F.col("seq") - F.col("_snb")).cast("int"))
             .drop("_rn", "_nb", "_snb"))
    return x


def collect_sessions(rows: DataFrame, buckets: DataFrame, session_col: str, ts: str,
                     order: Sequence[str], fields: Sequence[str | Column],
                     sums: dict[str, Column] | None = None,
                     keep: Column | None = None) -> DataFrame:
    """One row per (key, session): first and last time, row count and ordered list.

    ``rows`` and ``buckets`` come from :func:`session_buckets`; ``session_col`` names
    the bucket-level session column (``island_start`` or ``session_start``) and
    ``keep`` an optional bucket-level filter (such as ``closed``). Each bucket's rows
    are sorted into a piece where they are grouped; the pieces then meet the bucket
    table on (key, bucket) and are concatenated in bucket order per session. The sort
    work is spread over all buckets of a key; only the concatenation sees a whole
    session. ``sums`` are extra per-session sums, given as per-row expressions.
    """
    sums = sums or {}
    has_map = _has_map(rows.select(F.struct(*fields)).schema)
    pieces = rows.groupBy(KEY, BUCKET).agg(
        ordered_list(order, fields, has_map).alias("_part"),
        *[F.sum(e).alias(f"_{n}") for n, e in sums.items()])
    b = buckets if keep is None else buckets.filter(keep)
    j = pieces.join(b.select(KEY, BUCKET, session_col, "_first", "_last", "_n"), [KEY, BUCKET])
    return j.groupBy(KEY, session_col).agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"),
        F.sum("_n").alias("n_events"),
        F.flatten(F.transform(_sorted_by(F.collect_list(F.struct(BUCKET, "_part")), BUCKET,
                                         has_map),
                              lambda p: p["_part"])).alias("events"),
        *[F.sum(f"_{n}").alias(n) for n in sums])
