"""Write pages as WARC archives, in files that are the same on every run, and read them back.

Records are dealt into ranges of page ids and written in order, each a gzip member of its
own; a file is closed when its compressed size reaches a limit. A file gets its final name
only when complete, and counts only once the manifest, which Spark commits as a whole,
lists it. A task that runs again writes the same bytes under the same name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderly.llm.ranges import file_per_task, id_borders, range_of
from orderly.llm.shared import for_python

# Payload bytes per range of ids, and compressed bytes per file. Ranges are written side by
# side; once there are enough for that they grow, up to a size that fills several files.
RANGE_BYTES = 32 << 20
ENOUGH_RANGES = 256
LARGEST_RANGE = 4 << 30
FILE_BYTES = 256 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NAMES = uuid.uuid5(uuid.NAMESPACE_URL, PROFILE)

MANIFEST = "file string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", id_column: str = "page_id",
               url_column: str = "url", html_column: str = "html", least_revisit_bytes: int = 0,
               range_bytes: int = RANGE_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` below the new ``folder``; returns the manifest.

    The payload is the html in UTF-8. Of records with equal payloads of at least
    ``least_revisit_bytes``, the one with the smallest id is a response and the others are
    revisits that refer to it. ``date`` is every record's WARC-Date.

    A null html is an empty payload and a null url an empty one. Rows that repeat an id are
    all written. Rows without an id are responses. An empty table gives an empty manifest;
    other columns are ignored.
    """
    html = F.coalesce(F.col(html_column).cast("string"), F.lit("")).cast("binary")
    source = for_python(pages).select(F.col(id_column).cast("bigint").alias("page_id"),
                                      F.coalesce(F.col(url_column).cast("string"), F.lit("")).alias("url"),
                                      html.alias("payload"))
    size, with_id = F.octet_length("payload"), F.col("page_id").isNotNull()
    total, without_id, ids = source.agg(F.sum(size), F.sum(F.when(~with_id, size)), F.count("page_id")).first()
    range_bytes = max(range_bytes, min(LARGEST_RANGE, (total or 0) // ENOUGH_RANGES))
    borders = id_borders(source.filter(with_id), "page_id", ids, -(-((total or 0) - (without_id or 0)) // range_bytes))
    spread = F.pmod(F.xxhash64("url", "payload"), F.lit(-(-(without_id or 0) // range_bytes) or 1))

    digests = source.filter("page_id is not null").select("page_id", F.sha1("payload").alias("digest"),
                                                          F.octet_length("payload").alias("n"))
    first = (digests.filter(F.col("n") >= least_revisit_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
             .filter("last > refers_to").select("digest", "refers_to"))
    # What a page refers to travels to its writer as a row of its own, right before the
    # page, so that payloads are shuffled once.
    notes = (digests.join(first, "digest").filter("page_id > refers_to")
             .select("page_id", F.lit(None).cast("string").alias("url"), F.unhex("digest").alias("payload"), "refers_to"))
    rows = (source.withColumn("refers_to", F.lit(None).cast("bigint")).unionByName(notes)
            .withColumn("range", F.when(with_id, range_of(borders)("page_id")).otherwise(len(borders) + 1 + spread))
            .repartition("range").sortWithinPartitions("range", "page_id", F.col("url").isNotNull(), "url", "payload"))
    manifest = f"{folder}/manifest"
    rows.mapInArrow(_writer(folder, date, file_bytes), MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.parquet(manifest)


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files that the manifest in ``folder`` lists.

    Size and digest of a response are those of the payload as read, which must match its
    header; a revisit has those of the payload it stands for, and no payload itself.
    Without ``payloads`` that column is null.
    """
    files = for_python(spark.read.parquet(f"{folder}/manifest")).select("file").distinct()
    return file_per_task(files).mapInArrow(_reader(folder, payloads), RECORDS)


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record. ``Page-ID`` and ``Refers-To-Page-ID`` are extension fields."""
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if refers_to is None else b"")
    # Line breaks would end a header early.
    target = url.replace("\\", "\\\\").replace("\r", "\\r").replace("\n", "\\n")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {_record_id(page_id, base32_sha1(payload))}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{base32_sha1(payload)}", f"WARC-Block-Digest: sha1:{base32_sha1(block)}",
             f"Content-Length: {len(block)}"]
    if page_id is not None:
        lines.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {_record_id(refers_to, base32_sha1(payload))}",
                  f"Refers-To-Page-ID: {refers_to}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMES, f'{page_id} {digest}')}>"


class _File:
    """An archive under a temporary name until it is complete."""

    def __init__(self, folder: str, name: str):
        self.files, path = fs.FileSystem.from_uri(folder)
        self.name, self.path, self.records, self.bytes = name, f"{path}/{name}", 0, 0
        self.temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
        self.files.create_dir(path)
        self.stream = self.files.open_output_stream(self.temporary)

    def add(self, data: bytes) -> None:
        member = gzip.compress(data, compresslevel=5, mtime=0)
        self.stream.write(member)
        self.records += 1
        self.bytes += len(member)

    def close(self) -> tuple[str, int, int]:
        self.stream.close()
        self.files.move(self.temporary, self.path)
        return self.name, self.records, self.bytes


def _writer(folder: str, date: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, file, here, number = [], None, None, 0
        notes: dict[bytes, int] = {}
        noted = None
        for batch in batches:
            for page_id, url, payload, refers_to, range_ in zip(*(batch.column(c).to_pylist() for c in (
                    "page_id", "url", "payload", "refers_to", "range"))):
                if page_id != noted:
                    notes, noted = {}, page_id
                if url is None:
                    notes[payload] = refers_to
                    continue
                if file is None or range_ != here or file.bytes >= file_bytes:
                    if file is not None:
                        done.append(file.close())
                    number = number + 1 if range_ == here else 0
                    here = range_
                    file = _File(folder, f"pages-{range_:08d}-{number:05d}.warc.gz")
                file.add(record(page_id, url, payload, notes.get(hashlib.sha1(payload).digest()), date))
        if file is not None:
            done.append(file.close())
        names, records, sizes = zip(*done) if done else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(records, pa.int64()),
                                          pa.array(sizes, pa.int64())], ["file", "records", "bytes"])
    return write


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record in an uncompressed archive."""
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        headers = {}
        while (line := stream.readline()) != b"\r\n":
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip(" \r\n")
        block = stream.read(int(headers["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('WARC-Record-ID')} is cut short")
        yield headers, block


def _row(headers: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.decode().rpartition("Content-Length:")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = headers.get("Refers-To-Page-ID")
    if refers_to is None and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} doesn't match its digest")
    page_id = headers.get("Page-ID")
    url = "\\".join(part.replace("\\r", "\r").replace("\\n", "\n") for part in headers["WARC-Target-URI"].split("\\\\"))
    return (None if page_id is None else int(page_id), url, headers["WARC-Type"],
            None if refers_to is None else int(refers_to), size, digest, payload if refers_to is None else None)


def _reader(folder: str, payloads: bool):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("payload", pa.binary())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = fs.FileSystem.from_uri(folder)
        for names in batches:
            for name in names.column("file").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in parse_records(stream):
                        row = _row(headers, block)
                        rows.append(row if payloads else (*row[:-1], None))
                        held += len(block) if payloads else 1000
                        if held >= 8 << 20:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)
    return read
