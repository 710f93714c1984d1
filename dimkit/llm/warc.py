"""Web archives in WARC format, compressed with Zstandard, one frame per record.

Each archive starts with a skippable frame that holds the dictionary all its
records are compressed with.  Spark's text writer stores the frames one after
another on any file system it knows, with an empty skippable frame as the line
separator, so what it writes is a valid Zstandard file.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.llm.batches import slices
from dimkit.llm.storage import shared_folder, stored

#: Type of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: An empty skippable frame, as text: it is plain ASCII.
SEPARATOR = "P*M\x18\0\0\0\0"
#: Records at the start of an archive that its dictionary is made from, and the bytes of each and of the dictionary.
SAMPLE_RECORDS, SAMPLE_BYTES, DICTIONARY_BYTES = 200, 8 << 10, 32 << 10
#: Text that one archive holds, about.
ARCHIVE_BYTES = 64 << 20
#: Bytes that are decompressed at a time.
PART_BYTES = 4 << 10
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks its format."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def write_record(page: int | None, url: str | None, payload: bytes, digest: str, original: int | None) -> bytes:
    """A response, or with the id of the ``original`` a revisit, which has the HTTP headers but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page)}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m.group()):02X}", url))
    if original is not None:
        lines += [f"WARC-Refers-To: {_record_id(original)}", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _headers(text: bytes, first: bytes) -> dict[str, str]:
    start, *lines = text.split(b"\r\n")
    if not start.startswith(first):
        raise ArchiveError(f"expected {first.decode()}, found {start[:40]!r}")
    pairs = [line.decode().partition(":") for line in lines]
    if not all(colon for _, colon, _ in pairs):
        raise ArchiveError("a header line has no colon")
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_record(record: bytes) -> dict:
    """The parts of one record, after checking its headers, lengths and payload digest."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - headers.keys()
    if not gap or missing:
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing)) or 'the end of its headers'}")
    length = int(headers["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"a record announces {length} bytes and has {len(rest) - 4}")
    http, gap, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(_headers(http, b"HTTP/1.")["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    kind, page = headers["warc-type"], headers["warc-record-id"][10:-1]
    if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
        raise ArchiveError(f"the payload of {headers['warc-record-id']} differs from its length or digest")
    if kind == "revisit" and "warc-refers-to" not in headers:
        raise ArchiveError("a revisit names no record")
    original = headers.get("warc-refers-to", "")[10:-1]
    return {"page_id": int(page) if page else None, "url": headers.get("warc-target-uri"), "record_type": kind,
            "payload_bytes": size, "payload_digest": digest, "refers_to": int(original) if original else None,
            "payload": payload if kind == "response" else None}


def read_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive, each decompressed by itself with the dictionary from the leading frame."""
    at, reader = 0, zstandard.ZstdDecompressor()
    while at < len(data):
        if len(data) < at + 8:
            raise ArchiveError("the archive ends within a frame")
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_FRAME:
                if at:
                    raise ArchiveError("the dictionary is not at the start")
                reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data[8:8 + size]))
            at += 8 + size
            continue
        frame, record = reader.decompressobj(), []
        while not frame.eof:  # a frame does not tell its length, so it is read in small parts
            if at >= len(data):
                raise ArchiveError("the archive ends within a record")
            record.append(frame.decompress(data[at:at + PART_BYTES]))
            at += PART_BYTES
        at = min(at, len(data)) - len(frame.unused_data)
        yield read_record(b"".join(record))


def _frames(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive.  Too few records for a dictionary are compressed without."""
    first = list(islice(records, SAMPLE_RECORDS))
    options = {"level": 3}
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:SAMPLE_BYTES] for r in first])
        yield struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary.as_bytes()
        options["dict_data"] = dictionary
    except zstandard.ZstdError:
        pass
    writer = zstandard.ZstdCompressor(**options)
    for part in (first, records):
        yield from map(writer.compress, part)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to Zstandard WARC archives of about ``archive_bytes`` of text in ``folder``.

    Of pages with equal html of at least ``least_bytes``, the one with the smallest id is stored and the others
    refer to it; a repeated row of that page is stored again.  Null html is empty, and without any id among equal
    pages each of them is stored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    size = F.octet_length("html")
    repeated = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    repeated = stored(repeated.select("digest", "first"))  # of known size: pages stay where they are if it can be broadcast
    archives = -(-(pages.agg(F.sum(size)).first()[0] or 0) // archive_bytes)
    roles = pages.join(repeated, "digest", "left")
    original = F.when((size >= least_bytes) & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))  # null for a single page

    def run(batches):
        def records():
            for batch in slices(batches, "html"):
                for row in batch.to_pylist():
                    payload = row["html"].encode()
                    yield write_record(row["page_id"], row["url"], payload, payload_digest(payload), row["original"])

        for frame in _frames(records()):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    dealt = roles.select("page_id", "url", "html", original.alias("original")).repartition(max(1, archives))  # equal pages too
    frames = dealt.mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``.  A broken archive fails the read."""
    schema = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, "
              "payload binary")
    types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def run(batches):
        for batch in batches:
            for data in batch.column("content"):
                records = read_archive(data.as_py())
                while part := list(islice(records, 100)):
                    yield pa.RecordBatch.from_pylist(part, types)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    return files.mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what each record says about its payload."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
