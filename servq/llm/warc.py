"""Web archives in WARC format, compressed record by record with a shared dictionary.

Each task writes one archive.  A Zstandard dictionary is built from the first
records and put at the head of the file in a skippable frame; every record is
then a frame of its own that uses it.  Records can so be read one at a time
and are still small.  A page whose payload another page already has is written
as a revisit that names that page.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servq.llm.tables import hand_over_in_small_batches, saved

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: The dictionary is built from the first records of an archive, up to so many bytes.
SAMPLE_BYTES = 4 << 20
_PAGE = "urn:page:"


def with_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``payload_digest`` and ``refers_to`` to ``pages`` (page_id, url, html).

    ``refers_to`` is the smallest page_id with the same payload, where that is
    another page's and the payload has ``min_bytes`` or more; else null.  The
    digest is the payload's SHA-1.  Null html counts as empty.
    """
    hand_over_in_small_batches(pages.sparkSession)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("_sha1", F.sha1("html"))
    first = (
        rows.where(F.octet_length("html") >= min_bytes)
        .groupBy("_sha1").agg(F.min("page_id").alias("_first"), F.count("*").alias("_pages")).where("_pages > 1")
    )
    return rows.join(first, "_sha1", "left").select(
        "page_id", "url", "html", F.col("_sha1").alias("payload_digest"),
        F.when(F.col("_first") != F.coalesce("page_id", F.lit(-(2**63))), F.col("_first")).alias("refers_to"),
    )


def record(page_id: int | None, url: str | None, payload: bytes, sha1_hex: str, refers_to: int | None) -> bytes:
    """One WARC 1.1 record: a response with its payload, or a revisit without."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {''.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1_hex)).decode()}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <{_PAGE}{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archive(out, records: Iterator[bytes]) -> int:
    """Writes ``records`` to the binary stream ``out`` and returns how many there were."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    if len(sample) >= 8:
        try:
            dictionary = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8 + 256), sample)
        except zstandard.ZstdError:
            dictionary = None  # too little or too uniform text to learn from: records stand alone
    if dictionary is not None:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True).compress
    n = 0
    for part in (sample, records):
        for r in part:
            out.write(compress(r))
            n += 1
    return n


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one frame at a time."""
    dictionary, rest = None, b""
    head = source.read(8)
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(source.read(struct.unpack("<I", head[4:])[0]))
    else:
        rest = head
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while rest or (rest := source.read(1 << 20)):
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else source.read(1 << 20)
            if not frame.eof and not rest:
                raise EOFError("the archive ends within a record")
        head, _, tail = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")[1:]
        headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
        yield headers, tail[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes the pages of :func:`with_revisits` under ``folder``; returns (path, records), one row for each archive.

    ``folder`` is on storage that all executors share.  An archive gets a new
    name at each attempt, and only finished ones are returned, so a repeated
    task leaves no half-written file behind in the list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row) for b in batches for row in zip(
            b["page_id"].to_pylist(), b["url"].to_pylist(), b["html"].cast(pa.binary()).to_pylist(),
            b["payload_digest"].to_pylist(), b["refers_to"].to_pylist(),
        ))
        first = next(records, None)
        if first is None:
            return
        files, path = fs.FileSystem.from_uri(folder if ":" in folder else f"file://{folder}")
        files.create_dir(path, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{path}/{name}") as out:
            n = write_archive(out, _chained(first, records))
        yield pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    return saved(pages.mapInArrow(run, "path string, records long"), "archive-list")


def _chained(first: bytes, rest: Iterator[bytes]) -> Iterator[bytes]:
    yield first
    yield from rest


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of the archives listed by ``path``: page_id, url, html, payload_digest, record_type, refers_to.

    A revisit has no html of its own; ``payload_bytes`` is that of the full payload.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])
    page = lambda urn: int(urn[len(_PAGE) + 1 : -1]) if urn and urn != f"<{_PAGE}>" else None

    def row(headers: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = headers["WARC-Type"] == "revisit"
        return (
            page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], None if revisit else payload.decode(),
            int(http.rsplit(b"Content-Length: ", 1)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:"),
            headers["WARC-Type"], page(headers.get("WARC-Refers-To")),
        )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            files, name = fs.FileSystem.from_uri(path if ":" in path else f"file://{path}")
            with files.open_input_stream(name) as source:
                rows, size = [], 0
                for headers, block in read_archive(source):
                    rows.append(row(headers, block))
                    size += len(block)
                    if size > 8 << 20 or len(rows) >= 10_000:
                        yield batch(rows)
                        rows, size = [], 0
                if rows:
                    yield batch(rows)

    types = (
        "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )
    spread = archives.select("path").repartition(archives.sparkSession.sparkContext.defaultParallelism, "path")
    return spread.mapInArrow(run, types)
