"""Align the tokens of two tokenisers over the same texts, and count which ids go together.

Both tokenise the same bytes, so each token is a byte range. All ranges are sorted by their
start, and a running maximum of their ends is kept; where a start reaches it, no token of
either tokeniser spans, and a new group begins. Within a group, tokens whose ranges overlap
are linked. How many documents link a pair of ids is counted over the whole corpus, and each
document is then described by the counts of its own links.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderly.llm.shared import BROADCAST_IDS, for_python, new_folder
from orderly.llm.tokenizing import broadcast_definition, byte_letters, piece_tokenizer
from orderly.llm.words import text_slices

# Text bytes aligned at once; tokens and links take some 100 times that.
SLICE_BYTES = 1 << 20

ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links array<struct<a:int,b:int,times:int>>")


def align_tokenizers(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, id_column: str = "doc_id",
                     text_column: str = "text", groups: bool = True) -> DataFrame:
    """Align every text's tokens of a byte-level ``tokenizers`` file (A, given a space and the
    text) with those of a ``sentencepiece`` model (B, which adds the space itself).

    Returns a row per document: ``doc_id``, the numbers of A and B tokens, groups and links
    (``n_a``, ``n_b``, ``n_groups``, ``n_links``), ``groups`` (ids as ``a1,a2|b1;a3|b2``) and
    ``links``, the distinct pairs of linked ids with the times that the text links them.
    Without ``groups`` that column holds the SHA-256 of its text.

    Null and empty texts, and those that either tokeniser doesn't give back byte for byte, have
    no tokens: zeros, an empty string and no links. All rows are kept, repeated ones too; other
    columns are ignored.
    """
    source = for_python(docs).select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).cast("string").alias("text"))
    with open(piece_model_file, "rb") as file:
        pieces = docs.sparkSession.sparkContext.broadcast(file.read())
    return source.mapInArrow(_aligner(broadcast_definition(docs, byte_tokenizer_file), pieces, groups), ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many documents link each pair of ids: ``a``, ``b``, ``documents``, and whether that is
    the most of any pair with the same ``a`` (``best``, ties included)."""
    pairs = aligned.select(F.explode("links").alias("link")).select("link.a", "link.b")
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    # At most the other vocabulary's size of rows for each id.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best``, the links whose pair is the most frequent one of its A id, and
    ``count_sum``, the documents that have the pair, summed over all links."""
    spark = aligned.sparkSession
    folder = new_folder(spark, "alignment")
    # A row number of its own, as ids may repeat. It is stored with the row.
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.parquet(f"{folder}/aligned")
    aligned = spark.read.parquet(f"{folder}/aligned")
    link_counts(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # The pairs are far fewer than the links. While they fit every executor, links stay where
    # they are and a document's sums are nearly complete before they are shuffled.
    if counts.count() <= BROADCAST_IDS:
        counts = F.broadcast(counts)
    links = aligned.select("_row", F.explode("links").alias("link")).select("_row", "link.a", "link.b", "link.times")
    sums = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    return (aligned.join(sums, "_row", "left").drop("_row")
            .withColumns({c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("n_best", "count_sum")}))


def coalesce_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the ranges by start, and for each range in that order whether it begins a group:
    it starts where all ranges before it have ended."""
    order = np.lexsort((ends, starts))
    starts, ends = starts[order], ends[order]
    begins = np.ones(len(order), bool)
    begins[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    return order, begins


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all overlapping A and B ranges, when either side's ranges follow each other
    without holes from the same start."""
    first = np.searchsorted(b_ends, np.concatenate([[0], a_ends[:-1]]), side="right")
    last = np.searchsorted(b_ends, a_ends, side="left")
    times = last - first + 1
    a = np.repeat(np.arange(len(a_ends)), times)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)


class Side:
    """One tokeniser's vocabulary: the bytes of each id."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))


class Aligner:
    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        self.a_tokenizer = piece_tokenizer(definition)
        vocabulary = self.a_tokenizer.tokenizer.get_vocab()
        letters = {letter: byte for byte, letter in byte_letters().items()}
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            tokens[number] = (bytes(map(letters.__getitem__, token)) if all(c in letters for c in token)
                              else token.encode())
        self.a = Side(tokens)
        self.b_tokenizer = SentencePieceProcessor(model_proto=model)
        self.b = Side([self._piece_bytes(n) for n in range(self.b_tokenizer.get_piece_size())])
        # An id's text, and what stands before it: a new group, the group's B part, or another id.
        size = max(len(self.a.tokens), len(self.b.tokens))
        self.size, self.texts = size, [mark + str(n) for mark in (";", "|", ",") for n in range(size)]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.b_tokenizer.id_to_piece(number)
        if self.b_tokenizer.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b_tokenizer.is_control(number) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[str]]:
        """For all ``texts``: token, group and link counts and the linked pairs as arrays, and
        the groups' texts."""
        spaced = [" " + t if t else "" for t in texts]
        a_ids, a_at = self.a_tokenizer.encode(pa.array(spaced, pa.string()))
        lists = self.b_tokenizer.encode([t or "" for t in texts], num_threads=1)
        b_at = np.cumsum([0, *map(len, lists)])
        b_ids = np.fromiter(chain.from_iterable(lists), np.int64, b_at[-1])
        given = [bool(t) and b"".join(map(self.a.tokens.__getitem__, a_ids[a_at[n]:a_at[n + 1]].tolist()))
                 == b"".join(map(self.b.tokens.__getitem__, lists[n])) == t.encode() for n, t in enumerate(spaced)]
        a_ids, a_at = _only(a_ids.astype(np.int64), a_at, given)
        b_ids, b_at = _only(b_ids, b_at, given)

        # One line of bytes through all texts. Texts end where tokens of both sides end, so no
        # group or link reaches from one into the next.
        a_ends, b_ends = np.cumsum(self.a.lengths[a_ids]), np.cumsum(self.b.lengths[b_ids])
        ends = np.concatenate([a_ends, b_ends])
        order, begins = coalesce_ranges(ends - np.concatenate([self.a.lengths[a_ids], self.b.lengths[b_ids]]), ends)
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(begins) - 1
        a_group, b_group = group[:len(a_ids)], group[len(a_ids):]
        group_at = np.append(a_group, begins.sum())[a_at]

        a, b = overlaps(a_ends, b_ends)
        link_at = np.searchsorted(a, a_at)
        document = np.repeat(np.arange(len(texts)), np.diff(link_at))
        pairs, times = np.unique((document * len(self.a.tokens) + a_ids[a]) * len(self.b.tokens) + b_ids[b],
                                 return_counts=True)
        pairs, pair_b = np.divmod(pairs, len(self.b.tokens))
        document, pair_a = np.divmod(pairs, len(self.a.tokens))
        numbers = [np.diff(a_at), np.diff(b_at), np.diff(group_at), np.diff(link_at),
                   np.searchsorted(document, np.arange(len(texts) + 1)), pair_a, pair_b, times]
        return numbers, self._group_texts(a_ids, a_group, b_ids, b_group, a_at + b_at)

    def _group_texts(self, a_ids: np.ndarray, a_group: np.ndarray, b_ids: np.ndarray, b_group: np.ndarray,
                     offsets: np.ndarray) -> list[str]:
        marks = [np.full(len(ids), 2) for ids in (a_ids, b_ids)]
        for mark, group, first in zip(marks, (a_group, b_group), (0, 1)):
            mark[np.flatnonzero(np.diff(group, prepend=-1))] = first
        parts = np.concatenate([marks[0] * self.size + a_ids, marks[1] * self.size + b_ids])
        # A group's A tokens, then its B tokens.
        parts = parts[np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")].tolist()
        offsets = offsets.tolist()
        return ["".join(map(self.texts.__getitem__, parts[first:last]))[1:] for first, last in zip(offsets, offsets[1:])]


def _only(ids: np.ndarray, offsets: np.ndarray, kept: list[bool]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids without those of texts that aren't kept, which become empty."""
    lengths, kept = np.diff(offsets), np.array(kept, bool)
    return ids[np.repeat(kept, lengths)], np.cumsum([0, *np.where(kept, lengths, 0)])


@lru_cache(maxsize=1)
def _aligner_of(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def _aligner(definition, model, groups: bool):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = _aligner_of(definition.value, model.value)
        for batch in batches:
            for first, last in text_slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(first, last - first)
                (*counts, link_at, a, b, times), texts = aligner.align(part.column("text").to_pylist())
                if not groups:
                    texts = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in texts]
                links = pa.ListArray.from_arrays(pa.array(link_at, pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(times, pa.int32())], ["a", "b", "times"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in counts), pa.array(texts, pa.string()), links],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
    return align
