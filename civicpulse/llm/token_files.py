"""Files of compressed token ids, written and read by Spark.

A file is a run of blocks, each followed by a line feed. A block holds whole documents and can be
read without any other: a header (magic, documents, ids, lanes, 16-bit words, CRC-32 of what
follows), the documents' ids and lengths, the lane sizes, and the words of the range coder.
"""

from __future__ import annotations

import functools
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from civicpulse.llm.byte_bpe import WordEncoder
from civicpulse.llm.range_coder import decode_ids, encode_ids
from civicpulse.llm.storage import partitions_for, slices, stored

_HEADER = struct.Struct("<4sIQIQI")
_MAGIC = b"TOK1"
_END = b"\n"
# Ids after which a block is closed at the next document.
_BLOCK_IDS = 1 << 20
# Text that goes to one file; its ids take about a sixth of that.
_FILE_BYTES = 16 << 20


class TextEncoder:
    """Ids of whole texts, as the tokenizer gives them without adding special tokens of its own.

    The tokenizer reads texts that spell out one of its special tokens, which are then one id; all
    others go through the faster word encoder."""

    def __init__(self, tokenizer: str) -> None:
        self._whole = Tokenizer.from_str(tokenizer)
        self._words = WordEncoder(self._whole.model)
        self._special = "|".join(re.escape(t.content) for t in
                                 self._whole.get_added_tokens_decoder().values()) or "a^"

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Little-endian 32-bit ids of each text; none for a null."""
        special = pc.fill_null(pc.match_substring_regex(texts, self._special), False)
        ids, places = self._words.encode(pc.if_else(special, "", texts))
        found = [ids[a:b].tobytes() for a, b in zip(places, places[1:])]
        for i in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
            whole = self._whole.encode(texts[i].as_py(), add_special_tokens=False).ids
            found[i] = np.array(whole, "<i4").tobytes()
        return found


@functools.lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> TextEncoder:
    """Tasks of one worker share an encoder, as reading the tokenizer takes a while."""
    return TextEncoder(tokenizer)


def pack_block(doc_ids: list[int], lengths: list[int], ids: np.ndarray, vocabulary: int) -> bytes:
    words, sizes = encode_ids(ids, vocabulary)
    body = b"".join([np.array(doc_ids, "<i8").tobytes(), np.array(lengths, "<u4").tobytes(),
                     struct.pack("<I", vocabulary), sizes.tobytes(), words.tobytes()])
    return _HEADER.pack(_MAGIC, len(doc_ids), len(ids), len(sizes), len(words),
                        zlib.crc32(body)) + body


def unpack_blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each block; fails on damaged files."""
    at = 0
    while at < len(content):
        magic, docs, count, lanes, n_words, crc = _HEADER.unpack_from(content, at)
        at += _HEADER.size
        end = at + 12 * docs + 4 + 4 * lanes + 2 * n_words
        body = content[at:end]
        if magic != _MAGIC or zlib.crc32(body) != crc or content[end:end + 1] != _END:
            raise ValueError(f"damaged block before byte {end}")
        doc_ids = np.frombuffer(body, "<i8", docs)
        lengths = np.frombuffer(body, "<u4", docs, 8 * docs)
        vocabulary, = struct.unpack_from("<I", body, 12 * docs)
        sizes = np.frombuffer(body, "<u4", lanes, 12 * docs + 4)
        words = np.frombuffer(body, "<u2", n_words, 12 * docs + 4 + 4 * lanes)
        yield doc_ids, lengths, decode_ids(words, sizes, count, vocabulary)
        at = end + 1


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode `text` of every document, append `end_id`, and write the ids in `doc_id` order.

    A special token's string within a text is that token's id, as the tokenizers library has it. A
    null or empty text is `end_id` alone. Rows that repeat a `doc_id` are all written, ordered by
    text; rows without one are not documents and are left out. Columns other than these two are
    not read. Files follow one another in `doc_id` order, as their names do.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    vocabulary = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    end = np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        doc_ids, parts, size = [], [], 0

        def block() -> pa.RecordBatch:
            packed = pack_block(doc_ids, [len(p) // 4 for p in parts],
                                np.frombuffer(b"".join(parts), "<i4"), vocabulary)
            return pa.RecordBatch.from_arrays([pa.array([packed], pa.binary())], ["value"])

        for batch in slices(batches, 4096):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode(batch.column("text"))):
                doc_ids.append(doc_id)
                parts.append(ids + end)
                size += len(parts[-1]) // 4
                if size >= _BLOCK_IDS:
                    yield block()
                    doc_ids, parts, size = [], [], 0
        if parts:
            yield block()

    rows = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    (rows.repartitionByRange(partitions_for(rows, "text", _FILE_BYTES), "doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(run, "value binary")
     # The text writer puts the bytes of a string as they are; a line feed ends each block.
     .select(F.col("value").cast("string"))
     .write.option("lineSep", _END.decode()).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: `file`, `doc_id`, `first` (ids before it in its file), `n_tokens` and
    `ids` (binary, little-endian 32-bit). Damaged blocks fail the job."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers that wrote files still hold the words they remembered.
        _encoder.cache_clear()
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                before = 0
                for doc_ids, lengths, ids in unpack_blocks(content.as_py()):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    raw, cuts = ids.tobytes(), [0, *(4 * ends).tolist()]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name.as_py()] * len(doc_ids)), pa.array(doc_ids),
                        pa.array(before + ends - lengths), pa.array(lengths.astype("i8")),
                        pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], ["file", "doc_id", "first", "n_tokens", "ids"])
                    before += int(ends[-1])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
             .select("path", "content").where("length > 0"))
    return files.mapInArrow(
        run, "file string, doc_id long, first long, n_tokens long, ids binary")


def with_starts(documents: DataFrame) -> DataFrame:
    """Replace `first`, the ids before a document in its file, by `start`, those in all files."""
    documents = stored(documents, "documents")
    # One row per file, so the running total stays small.
    files = documents.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    files = stored(files.select("file", F.coalesce(before, F.lit(0)).alias("before")), "files")
    return (documents.join(files, "file")
            .withColumn("start", F.col("before") + F.col("first")).drop("before", "first", "file"))
