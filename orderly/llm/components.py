"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``a``, ``b``: bigint) the smallest node it reaches.

    Returns ``node`` and ``component``. Alternates two rewrites that hang neighbours on
    the smallest node near them until every node hangs directly on its component's
    smallest one; the number of steps grows with the logarithm of the longest path.
    A node with very many neighbours is safe: minima are combined before the shuffle
    and the joins can be split. Nulls and self-links are ignored; an empty table gives
    an empty result.
    """
    links = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hang(both, links_up=True)
        links = stored(_hang(links, links_up=False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select("node", F.col("node").alias("component"))))


def _hang(links: DataFrame, links_up: bool) -> DataFrame:
    """Hang a node's larger (``links_up``) or smaller neighbours on the smallest of its
    neighbours and itself. Rows are (a, b) with b < a afterwards."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    joined = links.join(lowest, "a")
    if links_up:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = (joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(lowest.select("a", F.col("low").alias("b"))))
    return moved.filter("a <> b").distinct()
