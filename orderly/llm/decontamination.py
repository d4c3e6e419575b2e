"""Find benchmark items inside documents, allowing for edits.

An item of m words may differ from a passage by a number of word edits in proportion to m.
Cut into one piece more than that budget, at least one piece must occur unchanged. Pieces
are found by hashing word windows of the whole text, and each hit is verified by Myers'
bit-parallel edit distance around it. Case, punctuation and white space don't count.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python, stored
from orderly.llm.words import hash_words, kept_in_worker, split_words, text_slices, window_hashes

# Word edits allowed per 100 words of an item.
EDIT_PERCENT = 20
# Item text per pass over the documents; a larger benchmark takes several passes.
PASS_CHARS = 32 << 20
# Words of a piece that are looked up before the piece is compared as a whole.
PROBE_WORDS = 4

HITS = "array<struct<item_id: bigint, edits: bigint, end_word: bigint>>"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text", edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """Documents that contain benchmark items (``item_id``, ``text``).

    Returns a row per document and item found: ``doc_id``, ``item_id``, ``edits`` (words
    inserted, deleted or replaced, the least over the document) and ``end_word`` (position
    of the passage's last word, counted from 0).

    Null and empty texts contain nothing, and items without a word are in no document.
    Repeated document rows each return their rows; repeated items count once. Other
    columns are ignored.
    """
    source = for_python(docs).select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).cast("string").alias("text"))
    found = None
    for items, last in _passes(benchmark):
        hits = (source.select("doc_id", F.explode(_finder(items, edit_percent)("text")).alias("hit"))
                .select("doc_id", "hit.*"))
        hits = hits if last else stored(hits)
        found = hits if found is None else found.unionByName(hits)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      edit_percent: int = EDIT_PERCENT) -> DataFrame:
    """Keep the documents, with all their columns, that contain no benchmark item."""
    kept = for_python(docs)
    for items, last in _passes(benchmark):
        hits = _finder(items, edit_percent)(F.col(text_column).cast("string"))
        kept = kept.filter(F.size(hits) == 0)
        kept = kept if last else stored(kept)
    return kept


def _passes(benchmark: DataFrame) -> Iterator[tuple[Broadcast, bool]]:
    """The items in portions of bounded size, and whether each is the last. A portion is fetched
    when its pass begins; results of the passes before the last are to be stored, so that their
    portions can go."""
    items = (benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
             .filter("item_id is not null and text is not null").distinct())
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    portion = F.pmod(F.xxhash64("item_id"), F.lit(passes))  # all texts of an item in one
    for k in range(passes):
        rows = [tuple(r) for r in items.filter(portion == k).orderBy("item_id", "text").collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(rows), k == passes - 1


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case runs of letters and digits, and each text's offsets."""
    offsets, words = split_words(pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN]+", " "))
    return offsets, hash_words(words)


class ItemIndex:
    """Pieces of the items, by the hash of their first words."""

    def __init__(self, items: list[tuple[int, str]], edit_percent: int):
        offsets, hashes = plain_words(pa.array([text for _, text in items], pa.string()))
        self.items = []
        pieces: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for (item_id, _), start, end in zip(items, offsets[:-1], offsets[1:]):
            words = hashes[start:end]
            if not len(words):
                continue
            budget = len(words) * edit_percent // 100
            cuts = np.linspace(0, len(words), budget + 2).astype(int)
            for first, last in zip(cuts[:-1], cuts[1:]):
                width = min(PROBE_WORDS, last - first)
                probe = window_hashes(words[first:first + width], width)[0]
                pieces[width][int(probe)].append((len(self.items), first, last))
            places = defaultdict(int)
            for i, word in enumerate(words.tolist()):
                places[word] |= 1 << i
            self.items.append((item_id, words, budget, dict(places)))
        self.pieces = {width: (np.array(sorted(found), np.uint64), found) for width, found in pieces.items()}

    def find(self, offsets: np.ndarray, words: np.ndarray) -> list[dict[int, tuple[int, int]]]:
        """For each text, the items found: the least edits and where the passage ends."""
        found: list[dict[int, tuple[int, int]]] = [{} for _ in offsets[1:]]
        checked = set()
        for width, (probes, pieces) in self.pieces.items():
            windows = window_hashes(words, width)
            at = np.searchsorted(probes, windows)
            for position in np.flatnonzero(probes[np.minimum(at, len(probes) - 1)] == windows).tolist():
                row = int(np.searchsorted(offsets, position, side="right")) - 1
                text = words[offsets[row]:offsets[row + 1]]
                position -= int(offsets[row])
                for number, first, last in pieces[int(windows[position + offsets[row]])]:
                    item_id, item, budget, places = self.items[number]
                    start = position - first
                    if ((row, number, start) in checked
                            or not np.array_equal(text[position:position + last - first], item[first:last])):
                        continue
                    checked.add((row, number, start))
                    low = max(0, start - budget)
                    edits, end = least_edits(text[low:start + len(item) + budget].tolist(), places, len(item))
                    if edits <= budget:
                        found[row][item_id] = min(found[row].get(item_id, (edits, low + end)), (edits, low + end))
        return found


def least_edits(text: list[int], places: dict[int, int], size: int) -> tuple[int, int]:
    """Fewest edits between a pattern and any run of ``text``, and where that run ends.

    Myers' algorithm: ``places`` has a bit for each position of a word in the pattern, and
    a column of the distance matrix is two bit vectors of its rises and falls.
    """
    full, top = (1 << size) - 1, 1 << (size - 1)
    rises, falls, score = full, 0, size
    best = (size, -1)
    for i, word in enumerate(text):
        equal = places.get(word, 0)
        vertical = equal | falls
        horizontal = (((equal & rises) + rises) ^ rises) | equal
        up, down = (falls | ~(horizontal | rises)) & full, rises & horizontal
        score += bool(up & top) - bool(down & top)
        best = min(best, (score, i))
        up, down = (up << 1) & full, (down << 1) & full
        rises, falls = (down | ~(vertical | up)) & full, up & vertical
    return best


def _finder(items: Broadcast, edit_percent: int):
    portion = uuid.uuid4().hex

    @F.arrow_udf(HITS)
    def find(texts: pa.Array) -> pa.Array:
        index = kept_in_worker(portion, lambda: ItemIndex(items.value, edit_percent))
        rows = []
        for first, last in text_slices(texts):
            for hits in index.find(*plain_words(texts.slice(first, last - first))):
                rows.append([{"item_id": k, "edits": e, "end_word": end} for k, (e, end) in sorted(hits.items())])
        return pa.array(rows, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("edits", pa.int64()), ("end_word", pa.int64())])))
    return find
