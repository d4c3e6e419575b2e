"""Token ids of a corpus in binary files: fixed-width ids, readable from any position.

Documents are written in ascending order of their ids, which are dealt into ranges; a range
gives one or more files. Every id takes the fewest bits that hold the vocabulary. A file
consists of blocks of a fixed number of ids, then an index with each document's id and first
token and each block's position, then a trailer of fixed size. A reader unpacks only the
blocks that it needs, all ids of a block at once.

A file gets its final name only when complete, and counts only once the manifest, which
Spark commits as a whole, lists it. A task that runs again writes the same bytes.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderly.llm.ranges import file_per_task, id_borders
from orderly.llm.shared import for_python
from orderly.llm.tokenizing import ENCODED_BYTES, broadcast_definition, piece_tokenizer
from orderly.llm.words import text_slices

BLOCK_IDS = 8192
# Text bytes per range of ids, and bytes after which a file is closed.
RANGE_BYTES = 32 << 20
FILE_BYTES = 256 << 20
# Ids that a reader returns at once, unless a single document has more.
READ_IDS = 1 << 20

MAGIC = b"TOKENS1\n"
TRAILER = struct.Struct("<5Q8s")  # documents, ids, blocks, bits per id, position of the index, magic
MANIFEST = "file string, documents bigint, tokens bigint"
DOCUMENTS = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text", range_bytes: int = RANGE_BYTES,
                      file_bytes: int = FILE_BYTES) -> DataFrame:
    """Tokenise ``docs`` with a ``tokenizers`` JSON file and write the ids below the new
    ``folder``; returns the manifest.

    Each document's ids are followed by ``end_id``, so null and empty texts give just that.
    Rows without an id come first. Repeated rows are all written. An empty table gives an
    empty manifest; other columns are ignored.
    """
    source = for_python(docs).select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).cast("string").alias("text"))
    with_id, size = F.col("doc_id").isNotNull(), F.coalesce(F.octet_length("text"), F.lit(0)) + 16
    total, without_id, count = source.agg(F.sum(size), F.sum(F.when(~with_id, size)), F.count("doc_id")).first()
    spread = -(-(without_id or 0) // range_bytes) or 1
    borders = id_borders(source.filter(with_id), "doc_id", count,
                         -(-((total or 0) - (without_id or 0)) // range_bytes))
    definition = broadcast_definition(docs, tokenizer_file)
    bits = id_bits(definition.value, end_id)
    # Rows without an id go to the first ranges, by their text.
    rows = source.withColumn("slot", F.pmod(F.xxhash64("text"), F.lit(spread)).cast("int"))
    rows = (rows.mapInArrow(_encoder(definition, end_id, bits, borders, spread), "doc_id bigint, token_ids binary, range int")
            .repartitionById(spread + len(borders) + 1, F.col("range"))
            .sortWithinPartitions("range", "doc_id", "token_ids"))
    manifest = f"{folder}/manifest"
    rows.mapInArrow(_writer(folder, bits, file_bytes), MANIFEST).write.parquet(manifest)
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """A row per document of the files that the manifest in ``folder`` lists: ``doc_id``,
    ``start`` (ids of all documents before it), ``n_tokens`` and ``token_ids`` (little-endian
    unsigned 32-bit ids), the end id included."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/manifest").select(
        "file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))
    return file_per_task(for_python(files)).mapInArrow(_reader(folder), DOCUMENTS)


def id_bits(definition: str, end_id: int) -> int:
    """The fewest bits that hold every id of a tokeniser and ``end_id``."""
    from tokenizers import Tokenizer
    return max(1, max(end_id, *Tokenizer.from_str(definition).get_vocab().values()).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` of every id, one after the other."""
    each = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack_ids(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` ids that :func:`pack_ids` packed."""
    each = np.zeros((count, 32), np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(-1, bits)
    return np.packbits(each, bitorder="little").view("<u4")


class TokenFileWriter:
    """Writes one file, under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str, bits: int):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.name, self.path, self.bits = name, f"{path}/{name}", bits
        self.temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
        self.files.create_dir(path)
        self.stream = self.files.open_output_stream(self.temporary)
        self.position = self.tokens = 0
        self.waiting = np.empty(0, np.uint32)
        self.blocks: list[int] = []
        self.documents: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents of the given ``lengths``, whose ``ids`` follow each other."""
        self.documents.append(doc_ids)
        self.lengths.append(lengths)
        self.tokens += len(ids)
        ids = np.concatenate([self.waiting, ids.astype(np.uint32)])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for at in range(0, whole, BLOCK_IDS):
            self._block(ids[at:at + BLOCK_IDS])
        self.waiting = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.blocks.append(self.position)
        self._write(pack_ids(ids, self.bits))

    def _write(self, data: bytes) -> None:
        self.stream.write(data)
        self.position += len(data)

    def close(self) -> tuple[str, int, int]:
        if len(self.waiting):
            self._block(self.waiting)
        index, doc_ids = self.position, pa.chunked_array(self.documents, pa.int64())
        self._write(np.asarray(self.blocks, "<i8").tobytes())
        self._write(np.cumsum([0, *np.concatenate(self.lengths)]).astype("<i8").tobytes())
        self._write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._write(np.packbits(doc_ids.is_valid().to_numpy()).tobytes())
        self._write(TRAILER.pack(len(doc_ids), self.tokens, len(self.blocks), self.bits, index, MAGIC))
        self.stream.close()
        self.files.move(self.temporary, self.path)
        return self.name, len(doc_ids), self.tokens


class TokenFile:
    """One file, open for reading. ``starts`` has each document's first token and the end."""

    def __init__(self, files: fs.FileSystem, path: str):
        self.stream = files.open_input_file(path)
        size = self.stream.size()
        documents, self.tokens, blocks, self.bits, index, magic = TRAILER.unpack(
            self.stream.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"not a token file: {path}")
        data = self.stream.read_at(size - TRAILER.size - index, index)
        numbers = np.frombuffer(data, "<i8", blocks + 2 * documents + 1)
        self.blocks = np.append(numbers[:blocks], index)
        self.starts = numbers[blocks:blocks + documents + 1]
        given = np.unpackbits(np.frombuffer(data, np.uint8, offset=numbers.nbytes), count=documents).astype(bool)
        self.doc_ids = pa.array(numbers[blocks + documents + 1:], pa.int64(), mask=~given)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, of which only the blocks are read."""
        if start >= stop:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        at = int(self.blocks[first])
        data = self.stream.read_at(int(self.blocks[last]) - at, at)
        # A full block fills whole bytes, so neighbouring blocks unpack as one.
        ids = unpack_ids(data, min(last * BLOCK_IDS, self.tokens) - first * BLOCK_IDS, self.bits)
        return ids[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def document(self, number: int) -> np.ndarray:
        """The ids of one document, by its place in the file."""
        return self.ids(int(self.starts[number]), int(self.starts[number + 1]))

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *error: object) -> None:
        self.stream.close()


def _binary_rows(ids: np.ndarray, ends: np.ndarray, kind: str = "<u4") -> pa.Array:
    """A binary value per document, holding its ids as numbers of the given ``kind``."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * np.dtype(kind).itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids, kind))])


def _shuffled_kind(bits: int) -> str:
    """The smaller kind of number that holds ids on their way to the files."""
    return "<u2" if bits <= 16 else "<u4"


def _encoder(definition, end_id: int, bits: int, borders: np.ndarray, spread: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(definition.value)
        for batch in batches:
            for first, last in text_slices(batch.column("text"), ENCODED_BYTES):
                part = batch.slice(first, last - first)
                ids, ends = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, ends[1:], end_id)
                doc_ids = part.column("doc_id")
                place = np.searchsorted(borders, doc_ids.fill_null(0).to_numpy(), side="right") + spread
                place = np.where(doc_ids.is_valid().to_numpy(zero_copy_only=False), place, part.column("slot").to_numpy())
                yield pa.RecordBatch.from_arrays([doc_ids, _binary_rows(ids, ends + np.arange(len(ends)), _shuffled_kind(bits)), pa.array(place, pa.int32())],
                                                 ["doc_id", "token_ids", "range"])
    return encode


def _writer(folder: str, bits: int, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, number = [], None, 0
        for batch in batches:
            if not len(batch):
                continue
            if file is not None and file.position >= file_bytes:
                done.append(file.close())
                file, number = None, number + 1
            if file is None:
                file = TokenFileWriter(folder, f"tokens-{batch.column('range')[0].as_py():08d}-{number:05d}.bin", bits)
            for first, last in text_slices(batch.column("token_ids")):
                part = batch.slice(first, last - first)
                values = [np.frombuffer(v.as_buffer(), _shuffled_kind(bits)) for v in part.column("token_ids")]
                file.add(part.column("doc_id"), np.fromiter(map(len, values), np.int64), np.concatenate(values))
        if file is not None:
            done.append(file.close())
        names, documents, tokens = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(documents, pa.int64()),
                                          pa.array(tokens, pa.int64())], ["file", "documents", "tokens"])
    return write


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch.column("file").to_pylist(), batch.column("first").to_pylist()):
                with TokenFile(files, f"{path}/{name}") as file:
                    at, starts = 0, file.starts
                    while at < len(file.doc_ids):
                        to = max(at + 1, int(np.searchsorted(starts, starts[at] + READ_IDS, side="right")) - 1)
                        ends = starts[at:to + 1]
                        yield pa.RecordBatch.from_arrays(
                            [file.doc_ids.slice(at, to - at), pa.array(before + ends[:-1]), pa.array(np.diff(ends)),
                             _binary_rows(file.ids(int(ends[0]), int(ends[-1])), ends - ends[0])],
                            ["doc_id", "start", "n_tokens", "token_ids"])
                        at = to
    return read
