"""Secret scans that also look inside encoded text.

A text is scanned for assigned passwords and tokens, access keys and long hex strings. Then every
encoding (percent escapes, backslash escapes, base64, and compressed bytes inside base64) is undone.
Escapes are undone within the whole text, so that a value stays beside its key, and base64 also
across line breaks. What decodes becomes a new layer on a worklist, is scanned in turn, and its finds are mapped back to the code
points of the text that carry them. Layers already seen are not opened again, so the work ends
when nothing new decodes.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from civicpulse.llm.storage import extended, slices

KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LEAST_ASSIGNED, _LEAST_ACCESS = 6, 20

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
# Only tried where a run of letters begins, and never with a shorter run, so long runs are read once.
_BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+"
                           r"(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)++={0,2}")
_PRINTABLE = re.compile(r"[^\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f�]+")

# A compressed layer is opened in pieces of this size, so that a small text cannot fill memory;
# pieces overlap by the second number of characters.
_PIECE, _OVERLAP = 1 << 20, 4096

Span = tuple[str, int, int]


def direct_secrets(text: str) -> list[Span]:
    """Secrets that stand in `text` itself, as (kind, start, end), by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text)
             if m.end(2) - m.start(2) >= _LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)
                  if m.end() - m.start() >= _LEAST_ACCESS]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def _opener(data: bytes):
    """A decompressor for data that begins like gzip, zlib, bzip2 or xz, else None."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(47)
    if data[:3] == b"BZh":
        return bz2.BZ2Decompressor()
    return lzma.LZMADecompressor() if data[:6] == b"\xfd7zXZ\0" else None


def _decompressed(data: bytes) -> Iterator[bytes]:
    """The content of compressed data, in overlapping pieces; nothing if it is none. Members that
    follow one another are all opened."""
    opener, kept = _opener(data), b""
    try:
        while opener and (data or not getattr(opener, "needs_input", True)):
            piece = opener.decompress(data, _PIECE)
            data = opener.unconsumed_tail if hasattr(opener, "unconsumed_tail") else b""
            if piece:
                yield kept + piece
                kept = (kept + piece)[-_OVERLAP:]
            if opener.eof:
                data = opener.unused_data
                opener = _opener(data)
            elif not piece:
                break
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return


def _percent_decoded(m: re.Match[str]) -> Iterator[tuple[str, int]]:
    """The characters of a run of percent escapes and where each begins."""
    at = m.start()
    for char in bytes.fromhex(m.group().replace("%", "")).decode("utf-8", "surrogateescape"):
        yield "\ufffd" if "\ud800" <= char <= "\udfff" else char, at
        at += 3 * len(char.encode("utf-8", "surrogateescape"))


def _escape_decoded(m: re.Match[str]) -> Iterator[tuple[str, int]]:
    yield chr(int(m[1] or m[2], 16)), m.start()


def _base64_parts(text: str) -> Iterator[tuple[str, int, int]]:
    """Parts that may be base64, and their spans: each by itself, and lines that follow one another
    joined. Joined lines are equally long, but for the first and the last; as a short last line may
    also be a word of the text, they are given with it and without."""
    for m in _BASE64.finditer(text):
        yield m.group(), *m.span()
    for m in _BASE64_LINES.finditer(text):
        lines = [(x.group(), m.start() + x.start(), m.start() + x.end())
                 for x in re.finditer(r"\S+", m.group())]
        sizes = [len(line.rstrip("=")) for line, _, _ in lines]
        for first in range(len(lines) - 1):
            if first and sizes[first] == sizes[first - 1]:
                continue
            stop = first + 2
            while stop < len(lines) and sizes[stop] == sizes[first + 1]:
                stop += 1
            short_last = stop < len(lines) and sizes[stop] < sizes[stop - 1]
            for end in range(stop, stop + 1 + short_last):
                yield "".join(line for line, _, _ in lines[first:end]), lines[first][1], lines[end - 1][2]


def _layers(text: str) -> Iterator[tuple[str, list[int] | None, int, int]]:
    """Decoded parts of `text`: the new text, where each of its characters begins in `text` (None
    if it cannot be told), and the part's span."""
    for pattern, decoded in ((_PERCENT, _percent_decoded), (_ESCAPE, _escape_decoded)):
        out, starts, last = [], [], 0
        for m in pattern.finditer(text):
            out.append(text[last:m.start()])
            starts += range(last, m.start())
            for char, at in decoded(m):
                out.append(char)
                starts.append(at)
            last = m.end()
        if last:
            out.append(text[last:])
            starts += range(last, len(text))
            yield "".join(out), starts, 0, len(text)
    for part, start, end in _base64_parts(text):
        part = part.rstrip("=").replace("-", "+").replace("_", "/")
        part = part[:len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        for piece in _decompressed(data):
            yield piece.decode("utf-8", "replace"), None, start, end
        try:
            plain = data.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if _PRINTABLE.fullmatch(plain):
            yield plain, None, start, end


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """(secrets in the text itself, those with all found in decoded layers), sorted."""
    direct = direct_secrets(text)
    found = set(direct)
    seen = {text}
    # Each entry: a layer, where its characters begin in the text, and the span that holds it.
    work: deque[tuple[str, list[int] | None, int, int]] = deque([(text, None, 0, len(text))])
    first = True
    while work:
        layer, starts, begin, end = work.popleft()

        def place(a: int, b: int) -> tuple[int, int]:
            if layer is text:
                return a, b
            if starts is None:
                return begin, end
            return starts[a], starts[b] if b < len(starts) else end

        if not first:
            found.update((kind, *place(a, b)) for kind, a, b in direct_secrets(layer))
        first = False
        for inner, inner_starts, a, b in _layers(layer):
            if inner in seen:
                continue
            seen.add(inner)
            if inner_starts is not None and layer is not text:
                inner_starts = None if starts is None else [starts[i] for i in inner_starts]
            work.append((inner, inner_starts, *place(a, b)))
    return direct, sorted(found, key=_order)


def _struct_list(rows: list[list[Span]]) -> pa.Array:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows],
                    pa.list_(kind))


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `direct` and `secrets`: arrays of (kind, start, end) in code points, end exclusive.

    `direct` holds secrets that stand in the text as they are; `secrets` also those inside encoded
    parts. Null and empty texts have none. Every row is kept, repeated ones too; columns already
    named `direct` or `secrets` are replaced.
    """
    keep = [c for c in docs.columns if c not in ("direct", "secrets")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [find_secrets(t or "") for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), *(_struct_list([f[k] for f in found]) for k in (0, 1))],
                [*keep, "direct", "secrets"])

    schema = extended(docs.select(*keep), f"direct {_SPANS}, secrets {_SPANS}")
    return docs.select(*keep).mapInArrow(run, schema)


def redact(text: str, spans: list[Span], mark: str = "[{}]") -> str:
    """`text` with every secret replaced by its kind; overlapping ones become one."""
    out, last = [], 0
    for kind, start, end in spans:
        if start >= last:
            out += [text[last:start], mark.format(kind)]
        last = max(last, end)
    return "".join([*out, text[last:]])


def redact_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with the secrets in `text` replaced by `[assign]`, `[access]` or `[hex]`.

    A null text stays null. `n_chars`, where there is such a column, is counted anew on rows that
    change. All rows and columns are kept.
    """
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            old = batch.column("text").to_pylist()
            new = [t and redact(t, find_secrets(t)[1]) for t in old]
            columns = {n: batch.column(n) for n in names}
            columns["text"] = pa.array(new, pa.string())
            if "n_chars" in columns:
                counts = columns["n_chars"]
                columns["n_chars"] = pa.array(
                    [c if a == b else len(b)
                     for a, b, c in zip(old, new, counts.to_pylist())], counts.type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    return docs.mapInArrow(run, docs.schema)
