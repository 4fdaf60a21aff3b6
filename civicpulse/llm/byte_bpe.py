"""Byte-level BPE encoding and decoding with the tokenizers library over Arrow batches.

Byte-level BPE never merges across the pieces that a split pattern cuts a text into, and such a
pattern always cuts before a single space between two words. So a text is cut at those spaces,
each distinct word is encoded once by the library, and the ids of a text are joined from the
remembered ids of its words. Texts where a space stands next to other white space are cut by the
pattern alone.
"""

from __future__ import annotations

import base64
import functools
import re
import string
from array import array
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import models

from civicpulse.llm.storage import extended, slices

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A space next to other white space, or white space other than spaces and line feeds.
_UNEVEN_SPACE = ("  |\\n | \\n|[\\t\\v\\f\\r\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
                 "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]| $")

# Distinct pieces that one worker remembers during a task: about 100 MB.
_REMEMBERED = 500_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself where it is
    printable Latin-1, else the next free character from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The content of a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())}


def model_from_ranks(ranks: dict[bytes, int]) -> models.BPE:
    """A tokenizers-library model that merges by ranks.

    Any two neighbours whose joined bytes are a token may merge, the lowest rank first, so every
    way to halve a token becomes a merge of that token's rank; a piece that is itself a token is
    taken as it is.
    """
    chars = byte_characters()
    name = {token: "".join(chars[b] for b in token) for token in ranks}
    merges = [(name[token[:cut]], name[token[cut:]])
              for token in sorted(ranks, key=ranks.__getitem__)
              for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
    return models.BPE({name[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)


class WordEncoder:
    """Encodes texts to little-endian int32 ids, remembering the pieces seen before."""

    def __init__(self, model: models.BPE, pattern: str = SPLIT_PATTERN) -> None:
        self._tokenize = model.tokenize
        self._pieces_of = regex.compile(pattern).findall
        self._names = dict(enumerate(byte_characters()))
        self._known: dict[str, bytes] = {}

    def forget(self) -> None:
        """Give back the memory of the pieces seen. Workers outlive their task, and later jobs need it."""
        self._known.clear()
        pa.default_memory_pool().release_unused()

    def _remember(self, piece: str, ids: bytes) -> bytes:
        if len(self._known) < _REMEMBERED:
            self._known[piece] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        found = self._known.get(piece)
        if found is None:
            name = piece.encode().decode("latin-1").translate(self._names)
            found = self._remember(piece, _pack_ids([t.id for t in self._tokenize(name)]))
        return found

    def _pieces(self, text: str) -> bytes:
        return b"".join([self._piece(p) for p in self._pieces_of(text)])

    def _word(self, word: str) -> bytes:
        """The ids of a word that isn't known yet, and the space before it."""
        letters = word.rstrip(string.punctuation)
        if not letters.isalpha():
            return self._remember(" " + word, self._pieces(" " + word))
        # Letters are one piece, and so are the signs after them.
        found = self._piece(" " + letters)
        if letters == word:
            return found
        return self._remember(" " + word, found + self._piece(word[len(letters):]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and where each text's ids begin and end (one
        more place than texts). A null text has no ids."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, _UNEVEN_SPACE)
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = words.offsets.to_numpy()
        spelled = words.values.dictionary_encode()
        codes = spelled.indices.to_numpy().copy()
        known, word = self._known.get, self._word
        ids = [known(" " + w) or word(w) for w in spelled.dictionary.to_numpy(zero_copy_only=False)]
        # No space stands before the first word of a text; uneven texts are cut by the pattern alone.
        first = pc.if_else(whole, texts, words.values.take(words.offsets[:-1])).to_pylist()
        codes[starts[:-1]] = len(ids) + np.arange(len(first))
        ids += [self._pieces(f) for f in first]
        joined = pa.array(ids, pa.large_binary()).take(pa.array(codes))
        _, ends, data = joined.buffers()
        places = np.frombuffer(ends, "<i8", len(codes) + 1)[starts] // 4
        return np.frombuffer(data or b"", "<i4", places[-1]), places


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


@functools.lru_cache(maxsize=2)
def _rank_encoder(rank_file: bytes, pattern: str) -> WordEncoder:
    return WordEncoder(model_from_ranks(parse_ranks(rank_file)), pattern)


def int_lists(parts: Sequence[bytes]) -> pa.ListArray:
    """One list<int32> per part, whose bytes are little-endian int32 values."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), dtype="<i4"))


def character_spans(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First and one-past-last code point of each token in the decoded text. Tokens that hold
    parts of one character all cover that character."""
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    starts = ends - [len(p) for p in pieces]
    first = (np.frombuffer(b"".join(pieces), dtype=np.uint8) & 0xC0) != 0x80
    seen = np.cumsum(first)
    return (seen[starts] - 1).astype("<i4"), seen[ends - 1].astype("<i4")


def encode(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN,
           spans: bool = False) -> DataFrame:
    """Replace the column `text` of each row by its token `ids` (array<int>).

    The ids are those of byte-level BPE by the ranks in `rank_file`, no special tokens; a string
    that looks like one is ordinary text. With `spans`, `starts` and `ends` give each token's code
    points in the text. A null or empty text has no ids. All other columns, repeated rows
    included, pass through; a column already named `ids`, `starts` or `ends` is replaced.
    """
    made = ["ids", "starts", "ends"] if spans else ["ids"]
    keep = [c for c in docs.columns if c != text and c not in made]
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _rank_encoder(ranks, pattern), _token_bytes(ranks)
        for batch in slices(batches, 1024):
            ids, places = encoder.encode(batch.column(text))
            columns = [pa.ListArray.from_arrays(places.astype("<i4"), ids)]
            if spans:
                found = [character_spans([tokens[i] for i in ids[a:b]])
                         if a < b else (np.empty(0, "<i4"),) * 2 for a, b in zip(places, places[1:])]
                columns += [int_lists([f[k].tobytes() for f in found]) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns],
                                             [*keep, *made])
        encoder.forget()

    schema = extended(docs.select(*keep), ", ".join(f"{name} array<int>" for name in made))
    return docs.select(*keep, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add `decoded` (binary): the bytes that each row's `ids` stand for.

    Characters split over several tokens come out whole, as bytes are joined before anything reads
    them as text. Null ids decode to no bytes; a null or unknown id fails the job.
    """
    keep = [c for c in encoded.columns if c != "decoded"]
    with open(rank_file, "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(ranks)
        for batch in slices(batches):
            texts = [b"".join(map(tokens.__getitem__, ids or ()))
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(texts, pa.binary())], [*keep, "decoded"])

    return encoded.select(*keep).mapInArrow(
        run, extended(encoded.select(*keep), "decoded binary"))


@functools.lru_cache(maxsize=2)
def _token_bytes(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(rank_file).items()}
