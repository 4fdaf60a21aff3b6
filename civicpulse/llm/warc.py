"""Zstandard-compressed WARC archives, written and read by Spark.

Every archive starts with a skippable frame that holds the compression dictionary; each record is
one frame, followed by an empty skippable frame that the text writer puts between rows. Pages with
equal payloads share one stored copy: the rest are revisit records that point to it.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm.storage import join_hot, slices

# Magic numbers of the dictionary's frame and of the empty frame between records; both are skipped
# by plain Zstandard readers. The second is written as text, since all its bytes are ASCII.
_DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
_BETWEEN = "\x50\x2a\x4d\x18\0\0\0\0"
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18", re.DOTALL)

_RECORDS_PER_FILE = 4_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_CHUNK = 16 << 10


def train_dictionary(pages: DataFrame, texts: int = 400, text_chars: int = 8192,
                     size: int = 32 << 10) -> bytes:
    """A compression dictionary from at most `texts` pages, chosen by a hash of their text; empty
    if there are too few to learn from."""
    rows = (pages.where("length(html) > 0").select(F.left("html", F.lit(text_chars)).alias("t"))
            .orderBy(F.xxhash64("t"), "t").limit(texts).collect())
    try:
        return zstandard.train_dictionary(size, [r.t.encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_first_copy(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add `payload_bytes`, `payload_digest` and `refers_to`: the smallest `page_id` with the same
    payload, where it is another page and the payload has at least `least_bytes`."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    pages = (pages.select("page_id", "url", html.alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
             .withColumn("payload_digest", F.sha2("payload", 256)))
    first = (pages.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
             .drop("n"))
    return (join_hot(pages, first, "payload_digest", "page_id", "left")
            .withColumn("refers_to", F.expr("if(page_id is null or page_id > first, first, null)"))
            .drop("first"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, date: str) -> bytes:
    block = b"" if refers_to is not None else _HTTP + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = ("http://netpreserve.org/warc/1.1/revisit/"
                                   "identical-payload-digest")
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, least_bytes: int = 100,
                   date: str = "2026-01-01T00:00:00Z") -> None:
    """Write one record per row of `pages` (page_id, url, html) to `.warc.zst` archives at `path`.

    The payload is the html in UTF-8; null counts as empty. Of the pages that share a payload of at
    least `least_bytes`, the one with the smallest `page_id` is a response and the others revisit
    it. A row without `page_id` is written too, under an empty record id. Other columns are ignored.
    """
    dictionary = train_dictionary(pages)
    leading = _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary
    columns = ["page_id", "url", "payload", "payload_digest", "refers_to"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level=3, write_checksum=True,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        written = 0
        for batch in slices(batches):
            frames = []
            for row in zip(*(batch.column(c).to_pylist() for c in columns)):
                if written % _RECORDS_PER_FILE == 0:
                    frames.append(leading)
                frames.append(compressor.compress(_record(*row, date)))
                written += 1
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["value"])

    (with_first_copy(pages, least_bytes).select(*columns).mapInArrow(run, "value binary")
     .select(F.col("value").cast("string"))
     # A file takes its dictionary and the records up to the next one.
     .write.option("lineSep", _BETWEEN).option("maxRecordsPerFile", _RECORDS_PER_FILE + 1)
     .text(path))


def read_frames(content: bytes) -> Iterator[bytes]:
    """The records of one archive. Loads the dictionary from the leading skippable frame, if there
    is one, and decodes one frame at a time; fails on anything that is not a whole frame."""
    at, decompressor = 0, zstandard.ZstdDecompressor()
    while at < len(content):
        if _SKIPPABLE.match(content, at):
            size, = struct.unpack_from("<I", content, at + 4)
            if at == 0 and size and content.startswith(_DICTIONARY_MAGIC):
                decompressor = zstandard.ZstdDecompressor(
                    dict_data=zstandard.ZstdCompressionDict(content[8:8 + size]))
            at += 8 + size
            continue
        if not content.startswith(_FRAME_MAGIC, at):
            raise ValueError(f"no frame at byte {at}")
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[at:at + _CHUNK]
            if not chunk:
                raise ValueError("the last frame is cut off")
            parts.append(frame.decompress(chunk))
            at += len(chunk) - len(frame.unused_data)
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of one record; fails unless headers, lengths and digest agree."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    length = int(headers["Content-Length"])
    block = rest[:length]
    if version != "WARC/1.1" or not found or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"damaged record {headers.get('WARC-Record-ID')}")
    kind = headers["WARC-Type"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
    if payload is not None and (hashlib.sha256(payload).hexdigest() != digest
                                or len(payload) != int(headers["X-Payload-Length"])):
        raise ValueError(f"payload of {headers['WARC-Record-ID']} doesn't match its digest")

    def page(name: str) -> int | None:
        number = headers.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    return {"page_id": page("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"),
            "record_type": kind, "payload_bytes": int(headers["X-Payload-Length"]),
            "payload_digest": digest, "refers_to": page("WARC-Refers-To"), "payload": payload}


_FIELDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, url, record_type, payload_bytes, payload_digest, refers_to and
    payload (null for revisits). A damaged archive fails the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in read_frames(content.as_py()):
                    rows.append(parse_record(record))
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .where("length > 0").select("content"))
    return files.mapInArrow(run, "page_id long, url string, record_type string, payload_bytes long, "
                                 "payload_digest string, refers_to long, payload binary")
