"""Pack tokenised documents into training sequences of a fixed length.

Documents are cut into pieces of at most one sequence. Pieces are dealt at random into
groups of bounded size, and each group is packed by first-fit decreasing: longest piece
first, each into the first sequence with room, found in a tournament tree of the
sequences' free capacities in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderly.llm.shared import for_python
from orderly.llm.tokenizing import ENCODED_BYTES, broadcast_definition, piece_tokenizer
from orderly.llm.words import text_slices

# Bytes of text and rows per packing group. A group of this size leaves well under a percent of
# padding and fits a task's memory many times over.
GROUP_BYTES = 8 << 20
# What a row takes besides its text.
ROW_BYTES = 200
# Distinct documents whose copies a task counts at once.
COUNTED_DOCUMENTS = 200_000
# Distinct pieces of text whose ids a worker remembers, fewer than elsewhere: it also packs groups.
CACHED_PIECES = 200_000

PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary")
COPIES = PIECES + ", copy bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_length: int = 4096, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text",
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """Tokenise ``docs`` and place every token in exactly one sequence.

    ``tokenizer_file`` is a ``tokenizers`` JSON file whose pre-tokeniser splits at white
    space; each document's ids are followed by ``end_id``. Returns a row per piece:
    ``doc_id``, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens``, ``token_ids`` (little-endian unsigned 32-bit ids), ``sequence_id`` and
    ``offset`` in that sequence.

    Null and empty texts give just the end id. Rows with a null id and repeated rows are
    packed like any other. An empty table gives no rows; other columns are ignored.
    """
    source = for_python(docs).select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).cast("string").alias("text"))
    text_bytes, rows = source.agg(F.sum(F.octet_length("text")), F.count("*")).first()
    groups = -(-((text_bytes or 0) + rows * ROW_BYTES) // group_bytes) or 1
    pieces = source.mapInArrow(_piece_maker(broadcast_definition(docs, tokenizer_file), sequence_length, end_id), COPIES)
    # The hash covers the ids of the tokens and the number of the copy too, so rows without a
    # document id and repeated rows spread out.
    group = F.pmod(F.xxhash64("doc_id", "start", "token_ids", "copy"), F.lit(groups))
    return (pieces.withColumn("group_id", group).groupBy("group_id")
            .applyInPandas(_group_packer(sequence_length), PACKED))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ties keep their order."""
    n = len(lengths)
    leaves = 1 << max(0, n - 1).bit_length()
    free = [capacity] * (2 * leaves)  # free[i] is the larger of its two children's capacities
    sequence, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        size = int(lengths[piece])
        node = 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        sequence[piece], offset[piece] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return sequence, offset


def _group_packer(capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def pack(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "token_ids"], ignore_index=True)
        sequence, offset = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        return pieces.drop(columns=["group_id", "copy"]).assign(sequence_id=(key[0] << 32) + sequence, offset=offset)
    return pack


def _piece_maker(definition, sequence_length: int, end_id: int):
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition.value, CACHED_PIECES)
        copies: dict[tuple[int | None, int], int] = {}
        for batch in batches:
            for first, last in text_slices(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(first, last - first)
                ids, ends = tokenizer.encode(part.column("text"))
                rows = []
                for doc_id, start, stop in zip(part.column("doc_id").to_pylist(), ends[:-1], ends[1:]):
                    tokens = np.append(ids[start:stop], np.uint32(end_id)).astype("<u4")
                    document = doc_id, hash(tokens.tobytes())
                    if len(copies) >= COUNTED_DOCUMENTS:
                        copies.clear()
                    copy = copies[document] = copies.get(document, -1) + 1
                    for at in range(0, len(tokens), sequence_length):
                        piece = tokens[at:at + sequence_length]
                        rows.append((doc_id, at, len(piece), len(tokens), piece.tobytes(), copy))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary()),
                     pa.array(columns[5], pa.int64())],
                    ["doc_id", "start", "length", "doc_tokens", "token_ids", "copy"])
    return make
