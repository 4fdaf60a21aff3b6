"""Fill-in-the-middle examples: texts cut at two token boundaries, with the middle moved to the end.

Cuts are drawn as ranks of token boundaries and must become character offsets. A learned rank index
answers that: line segments, fitted so that none is further than a fixed error from any boundary,
predict the offset of a rank, and a small stored residual corrects the prediction exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import extended, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Characters whose boundaries are found at a time.
_STRETCH = 1 << 20
_MADE = ("n", "form", "prefix_chars", "middle_chars", "output")


def token_boundaries(text: str) -> np.ndarray:
    """Where tokens begin, and the end of the text. A token is a run of the letters A-Z and a-z, or
    any other single character."""
    found, after_letter = [], False
    for start in range(0, len(text), _STRETCH):
        codes = np.frombuffer(text[start:start + _STRETCH].encode("utf-32-le"), "<u4")
        letter = (codes | 32) - np.uint32(97) < 26
        inside = letter & np.concatenate([[after_letter], letter[:-1]])
        found.append((np.flatnonzero(~inside) + start).astype(np.int32))
        after_letter = letter[-1]
    return np.concatenate([*found, np.array([len(text)], np.int32)])


@dataclass(frozen=True)
class RankIndex:
    """Offsets by rank. A segment begins at rank `starts[i]` and offset `firsts[i]` and rises by
    `slopes[i]` a rank; `residuals` hold what is missing at each rank."""

    starts: np.ndarray
    firsts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    def offset(self, rank: int) -> int:
        i = np.searchsorted(self.starts, rank, "right") - 1
        return _predicted(self.firsts[i], self.slopes[i], rank - self.starts[i]) + int(
            self.residuals[rank])


def _predicted(first: int, slope: float, steps):
    return first + np.floor(slope * steps).astype(np.int64)


def fit_rank_index(offsets: np.ndarray, error: int = 120) -> RankIndex:
    """The index of rising `offsets`. Each segment runs for as long as one line through its first
    point stays within `error` of all its points; residuals then fit one byte."""
    starts, slopes, residuals = [], [], []
    at, count = 0, len(offsets)
    while at < count:
        # The slopes that are still possible narrow with every point.
        low, high, end, window = 0.0, np.inf, at + 1, 64
        while end < count:
            rise = offsets[end:end + window] - offsets[at]
            steps = np.arange(end - at, end - at + len(rise))
            lows = np.maximum(np.maximum.accumulate((rise - error) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + error) / steps), high)
            fits = int(np.argmax(lows > highs)) if (lows > highs).any() else len(rise)
            if fits:
                low, high = lows[fits - 1], highs[fits - 1]
            end += fits
            if fits < len(rise):
                break
            window *= 2
        slope = (low + high) / 2 if end > at + 1 else 0.0
        starts.append(at)
        slopes.append(slope)
        residuals.append((offsets[at:end] - _predicted(int(offsets[at]), slope, np.arange(end - at)))
                         .astype(np.int8))
        at = end
    return RankIndex(np.array(starts), offsets[starts].astype(np.int64), np.array(slopes),
                     np.concatenate(residuals))


def _draws(doc_id: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))),
                    256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"_draw{i}")
            for i in range(4)]


def _example(text: str, draws: list[int], moved: int, suffix_first: int) -> tuple:
    """`_MADE` of one text."""
    boundaries = token_boundaries(text)
    n = len(boundaries) - 1
    if not text or draws[2] % 100 >= moved or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = fit_rank_index(boundaries)
    a, b = (index.offset(rank) for rank in sorted(d % (n + 1) for d in draws[:2]))
    if draws[3] % 100 < suffix_first:
        return n, "spm", a, b - a, "".join([SUFFIX, text[b:], PREFIX, text[:a], MIDDLE, text[a:b]])
    return n, "psm", a, b - a, "".join([PREFIX, text[:a], SUFFIX, text[b:], MIDDLE, text[a:b]])


def fill_in_middle(docs: DataFrame, seed: int = 1, moved: int = 90,
                   suffix_first: int = 20) -> DataFrame:
    """Add a training example to each row of `docs` (doc_id, text).

    `output` is the example; `form` says how it is built: `psm` (prefix, suffix, middle), `spm`
    (suffix, prefix, middle) or `plain` (the text as it is). About `moved` percent of the texts are
    cut, and of those `suffix_first` percent begin with the suffix; the id and `seed` decide, so a
    rerun gives the same examples. Empty and null texts, and texts that hold one of the markers, stay
    plain. `n` counts the text's tokens; `prefix_chars` and `middle_chars` are code points, null for
    plain texts. Rows that repeat an id with the same text get the same example, and so do all rows
    without an id. Other columns pass through; those with a name of a new column are replaced.
    """
    keep = [c for c in docs.columns if c not in _MADE]
    schema = extended(docs.select(*keep), "n long, form string, prefix_chars long, "
                                          "middle_chars long, output string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            draws = zip(*(batch.column(f"_draw{i}").to_pylist() for i in range(4)))
            made = [_example(text.as_py() or "", d, moved, suffix_first)
                    for text, d in zip(batch.column("text"), draws)]
            columns = [pa.array(c, t) for c, t in zip(zip(*made), (
                pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, keep), *columns], [*keep, *_MADE])

    return docs.select(*keep, *_draws("doc_id", seed)).mapInArrow(run, schema)


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an example was made from."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.col(output)))
