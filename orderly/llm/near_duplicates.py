"""Groups of near-duplicate documents: a Jaccard join of word-shingle sets.

The join is exact and size-aware. Two sets that overlap enough share a token among the
rarest few of each, and also a pair of tokens among one more. Small sets are matched by
enumerating such token pairs, a key so selective that few other sets have it; large sets,
whose pairs would be too many, scan the inverted lists of single rare tokens. The boundary
between small and large is the one with the least rows to handle.

What keeps a large group of copies from growing quadratically:

- documents with equal sets are joined once, as one class;
- the members of a list are first compared with its most typical member only, and only
  pairs that are still in different groups are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderly.llm.components import connected_components
from orderly.llm.shared import for_python, id_list, stored
from orderly.llm.words import hash_words, split_words, text_slices, window_hashes

# Tokens beyond the necessary ones that a document shows in the first round, per 100: it
# must then share as many, which rules out documents that share just a passage.
EXTRA_PERCENT = 10
# Rounds of comparing list members with one typical member each before the rest is
# compared pair by pair.
PIVOT_ROUNDS = 3
# Comparisons per set up to which the pairwise step follows at once.
FEW_COMPARISONS = 50


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by word-shingle sets of Jaccard similarity >= ``percent`` %.

    Words are runs without ASCII white space, A-Z lower-cased. A document's set holds its
    distinct ``width``-word shingles, or its whole word sequence when that is shorter.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size) and
    ``component_id``, the smallest id reachable over links, itself included.

    Null, empty and blank texts have an empty set and stay alone. Rows without an id can
    link others only through rows that have one, and get the component of their text's
    class, or null. Repeated rows each return a row; different texts under one id are taken
    for one document. Other columns are ignored.
    """
    source = for_python(docs).select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).cast("string").alias("text"))
    sketches = stored(source.mapInArrow(
        _sketcher(width, percent, probes=False), "doc_id bigint, n_shingles bigint, set_key binary"))
    classes = stored(sketches.filter("n_shingles > 0 and doc_id is not null")
                     .groupBy("set_key").agg(F.min("doc_id").alias("class_id"), F.max("n_shingles").alias("n")))
    sets = stored(_candidate_sets(source, classes, width, percent))
    groups = _linked_groups(sets, percent)
    labels = (classes.join(groups, classes["class_id"] == groups["node"], "left")
              .select("set_key", F.coalesce("component", "class_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(labels, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    All columns are kept. Of rows that repeat an id, one stays; rows without an id stay,
    as nothing names the copy to drop.
    """
    groups = near_duplicate_groups(docs, id_column, text_column, width, percent)
    dropped = id_list(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct())
    repeated = id_list(docs.groupBy(F.col(id_column).alias("_repeated")).count()
                       .filter("count > 1 and _repeated is not null").select("_repeated"))
    kept = docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, kept[id_column] == repeated["_repeated"], "left_anti")
    once = kept.join(repeated, kept[id_column] == repeated["_repeated"], "left_semi")
    return single.unionByName(once.dropDuplicates([id_column]))


def _least_overlap(n: int, percent: int) -> int:
    """Tokens that a set of ``n`` shares at least with any set it links to."""
    return -(-percent * n // 100)


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """Each row's id and sorted distinct shingle hashes."""
    for batch in batches:
        for first, last in text_slices(batch.column("text")):
            part = batch.slice(first, last - first)
            offsets, words = split_words(pc.ascii_lower(part.column("text")))
            hashes = hash_words(words)
            shingles = window_hashes(hashes, width)
            for i, doc_id in enumerate(part.column("doc_id").to_pylist()):
                start, end = offsets[i], offsets[i + 1]
                if end - start >= width:
                    yield doc_id, np.unique(shingles[start:end - width + 1])
                else:
                    yield doc_id, window_hashes(hashes[start:end], end - start) if end > start else shingles[:0]


def _sketcher(width: int, percent: int, probes: bool):
    """Size and key of each row's set, with its first tokens by hash if ``probes``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, keys, first = [], [], [], []
            for doc_id, tokens in _sets([batch], width):
                n = len(tokens)
                ids.append(doc_id)
                sizes.append(n)
                keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if n else None)
                if probes:
                    first.append(tokens[:n - _least_overlap(n, percent) + _extra(n)].view(np.int64))
            columns = {"doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes, pa.int64()),
                       "set_key": pa.array(keys, pa.binary())}
            if probes:
                columns["probes"] = _lists(first)
            yield pa.RecordBatch.from_pydict(columns)
    return sketch


def _extra(n: int) -> int:
    return -(-EXTRA_PERCENT * n // 100)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _tokenizer(width: int):
    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_sets([batch], width))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()), _lists([r[1].view(np.int64) for r in rows])],
                ["class_id", "tokens"])
    return tokens


def _candidate_sets(source: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Whole sets of the classes that may link to another: ``class_id``, ``tokens``.

    Linked sets share, of their first tokens by hash, as many as were added beyond the
    necessary ones. Classes with fewer such tokens in any other class have no partner. The
    texts are read again for this, which costs less than keeping every set.
    """
    first = (source.filter("doc_id is not null")
             .mapInArrow(_sketcher(width, percent, probes=True),
                         "doc_id bigint, n_shingles bigint, set_key binary, probes array<bigint>")
             .select("doc_id", F.explode("probes").alias("token")))
    # Copies of one set share all their tokens, so their class passes whether or not it has
    # a partner.
    common = first.groupBy("token").count().filter("count > 1").select("token")
    able = (first.join(common, "token").groupBy("doc_id").count()
            .join(classes, F.col("doc_id") == F.col("class_id"))
            .filter(F.col("count") >= F.ceil(F.col("n") * EXTRA_PERCENT / 100)).select("doc_id").distinct())
    return (source.join(id_list(able), "doc_id", "left_semi")
            .mapInArrow(_tokenizer(width), "class_id bigint, tokens array<bigint>")
            .dropDuplicates(["class_id"]))


def _linked_groups(sets: DataFrame, percent: int) -> DataFrame:
    """Components (``node``, ``component``) of the links between ``sets``."""
    sized = sets.select("class_id", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    frequency = sized.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    # Tokens that no other set has come first in the order of rarity and lead nowhere, so a
    # set is represented by its shared tokens, of which it needs `least`.
    shared = (sized.join(frequency, "token").groupBy("class_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared"),
                   F.sum("df").alias("weight"))
              .withColumn("least", F.ceil(F.col("n") * percent / 100).cast("int"))
              .filter(F.size("shared") >= F.col("least"))
              .select("class_id", "n", (F.col("weight") / F.col("n")).alias("typical"),
                      F.slice("shared", 1, F.size("shared") - F.col("least") + 2).alias("rare"),
                      (F.size("shared") - F.col("least") + 1).alias("n_rare"), F.size("shared").alias("n_shared")))
    shared = stored(shared)
    # Most candidates drop out here; comparisons need the sets of the others only.
    sets = stored(sets.join(shared.select("class_id"), "class_id", "left_semi"))
    boundary = _size_boundary(shared)
    # Groups only ever merge, so lists that lie within one are left out from then on.
    mixed = stored(_lists_of(shared, boundary).withColumn("label", F.col("class_id")))
    links = None
    groups = None
    n_sets = shared.count()
    for _ in range(PIVOT_ROUNDS):
        if _comparisons(mixed) <= FEW_COMPARISONS * n_sets:
            break
        order = F.struct("typical", -F.col("class_id"))
        pivots = mixed.groupBy("key").agg(
            F.max_by(F.struct("class_id", "n", "label"), order).alias("pivot"))
        pairs = (mixed.join(pivots, "key").filter("label <> pivot.label")
                 .filter(_sizes_fit("n", "pivot.n", percent))
                 .select(F.least("class_id", "pivot.class_id").alias("a"),
                         F.greatest("class_id", "pivot.class_id").alias("b")))
        found = stored(_verified(pairs.distinct(), sets, percent))
        links = found if links is None else links.unionByName(found)
        groups = connected_components(links)
        mixed = _mixed_lists(mixed, groups)
        if found.count() * 20 < n_sets:  # other pivots would link hardly any more
            break
        # Another member of each list is its pivot next time.
        mixed = mixed.withColumn("typical", F.xxhash64("class_id", "typical").cast("double"))
    rest = stored(_verified(_pairs_between_groups(mixed, percent), sets, percent))
    if groups is not None and rest.isEmpty():
        return groups
    links = rest if links is None else links.unionByName(rest)
    return connected_components(links)


def _comparisons(mixed: DataFrame) -> int:
    """Rows that comparing the lists' groups pair by pair would meet."""
    sizes = (mixed.groupBy("key", "label").agg(F.count("*").alias("m"))
             .groupBy("key").agg(F.sum("m").alias("all"), F.max("m").alias("main")))
    return int(sizes.agg(F.sum((F.col("all") - F.col("main")) * F.col("all"))).first()[0] or 0)


def _size_boundary(shared: DataFrame) -> int:
    """Largest set size to match by token pairs, the one that costs the fewest rows.

    A small set costs a row per pair of its rare tokens. A large one costs, for each of its
    rare tokens, a comparison with every other set of the inverted list or, if the list is
    long, with the list's typical member of each round. Both are summed per power-of-two
    size class, of which there are at most 32.
    """
    by_size = (shared.withColumn("size_class", F.ceil(F.log2("n")).cast("int")).groupBy("size_class")
               .agg(F.sum(F.col("n_rare") * (F.col("n_rare") + 1) / 2).alias("pairs"),
                    F.sum(F.aggregate(F.slice("rare", 1, F.col("n_rare")), F.lit(0).cast("bigint"),
                                      lambda total, x: total + F.least(x["df"] - 1, F.lit(PIVOT_ROUNDS)))).alias("scans"))
               .orderBy("size_class").collect())
    best, boundary, cost = 0, 0, 0
    for row in by_size:
        cost += row["pairs"] - row["scans"]
        if cost < best:
            best, boundary = cost, 2 ** row["size_class"]
    return boundary


def _lists_of(shared: DataFrame, boundary: int) -> DataFrame:
    """The lists to compare within: ``key``, ``class_id``, ``n``, ``typical``, ``scans``, ``reach``.

    Every set is in the inverted lists of its rare tokens, where those above ``boundary``
    scan; sets up to it are also in the lists of their pairs of rare tokens. ``reach`` is how
    many tokens a set can share if the list's are the first shared ones: those and all after.
    """
    by_token = shared.select("class_id", "n", "typical", (F.col("n") > boundary).alias("scans"), "n_shared",
                             F.posexplode(F.slice("rare", 1, F.col("n_rare"))).alias("i", "x")) \
        .select(F.xxhash64("x.token").alias("key"), "class_id", "n", "typical", "scans",
                (F.col("n_shared") - F.col("i")).alias("reach"))
    token = F.transform("rare", lambda x: x["token"])
    by_pair = (shared.filter(F.col("n") <= boundary)
               .select("class_id", "n", "typical", "n_shared", token.alias("t"), F.posexplode(token).alias("i", "x"))
               .select("class_id", "n", "typical", "n_shared", "i", "x",
                       F.posexplode(F.expr("slice(t, i + 2, size(t))")).alias("j", "y"))
               .select(F.xxhash64(F.least("x", "y"), F.greatest("x", "y")).alias("key"), "class_id", "n", "typical",
                       F.lit(True).alias("scans"), (F.col("n_shared") - F.col("i") - F.col("j")).alias("reach")))
    lists = by_token.unionByName(by_pair)
    useful = lists.groupBy("key").agg(F.count("*").alias("m"), F.max("scans").alias("any")).filter("m > 1 and any")
    return lists.join(useful.select("key"), "key")


def _mixed_lists(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the lists that hold more than one of ``groups``, each with its group as ``label``."""
    labelled = stored(lists.drop("label").join(groups, lists["class_id"] == groups["node"], "left")
                      .withColumn("label", F.coalesce("component", "class_id")).drop("node", "component"))
    mixed = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    return stored(labelled.join(mixed.filter("low <> high").select("key"), "key"))


def _pairs_between_groups(mixed: DataFrame, percent: int) -> DataFrame:
    """All pairs of one list that are in different groups and may be similar enough.

    Each such pair has a member outside the list's largest group, so only those meet the
    whole list. Sets that link do so in the list of their first shared tokens, where either
    has enough tokens left; in later lists most pairs no longer do and are passed over.
    """
    sizes = mixed.groupBy("key", "label").agg(F.count("*").alias("m"))
    largest = sizes.groupBy("key").agg(F.max_by("label", F.struct("m", "label")).alias("main"))
    others = (mixed.join(largest, "key").filter("label <> main")
              .select("key", F.col("class_id").alias("x"), F.col("n").alias("x_n"),
                      F.col("label").alias("x_label"), F.col("scans").alias("x_scans"), F.col("reach").alias("x_reach")))
    return (mixed.join(others, "key")
            .filter((F.col("label") != F.col("x_label")) & (F.col("scans") | F.col("x_scans")))
            .filter(_sizes_fit("n", "x_n", percent))
            .filter(F.least("reach", "x_reach") * (100 + percent) >= (F.col("n") + F.col("x_n")) * percent)
            .select(F.least("class_id", "x").alias("a"), F.greatest("class_id", "x").alias("b")).distinct())


def _sizes_fit(n: str, m: str, percent: int) -> Column:
    return F.least(n, m) * 100 >= F.greatest(n, m) * percent


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, by their exact overlap."""
    left = sets.select(F.col("class_id").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("class_id").alias("b"), F.col("tokens").alias("b_tokens"))
    overlap = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", overlap.alias("both"), (F.size("a_tokens") + F.size("b_tokens")).alias("total"))
            .filter(F.col("both") * 100 >= (F.col("total") - F.col("both")) * percent).select("a", "b"))
