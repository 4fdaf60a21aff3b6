"""Languages of mixed texts: scripts narrow the candidates, and a Viterbi path labels the words.

Every word gets a log-likelihood in each language from the letter trigrams of labelled texts. Languages
that are hardly ever written in the word's script are no candidates. The best path through the words,
which pays for each change of language, gives spans; the language with most letters is the text's.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import extended, slices

UNDETERMINED = "und"

_BUCKETS = 1 << 16    # trigrams are counted by hash
_ROWS = 2048          # texts whose words are labelled together
_MADE = ("lang_pred", "score", "spans")


@dataclass(frozen=True)
class LanguageModel:
    """`trigrams`: log-probability by language and bucket. `scripts`: for each script, which
    languages are written in it. Languages are ordered from the most common one down."""

    languages: list[str]
    trigrams: np.ndarray
    scripts: np.ndarray


@functools.lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """By code point: the script (0: not part of a word) and the lower-case letter.

    A letter's script is the first word of its Unicode name, such as LATIN or CYRILLIC, so scripts are
    ranges of code points. Marks belong to the word around them and have the script 1.
    """
    script, lower = np.zeros(0x110000, np.uint16), np.arange(0x110000, dtype=np.uint32)
    number: dict[str, int] = {}
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            name = unicodedata.name(char, "").partition(" ")[0]
            script[code] = number.setdefault(name, len(number) + 2)
            if len(char.lower()) == 1:
                lower[code] = ord(char.lower())
        elif unicodedata.category(char)[0] == "M":
            script[code] = 1
    return script, lower


@dataclass(frozen=True)
class _Words:
    """The words of some texts: `first` and `last` (exclusive) place in `script` and `buckets`, which
    have an entry for every character; `texts` says where each text begins, in characters."""

    script: np.ndarray
    buckets: np.ndarray
    first: np.ndarray
    last: np.ndarray
    texts: np.ndarray


def _words(texts: list[str]) -> _Words:
    script, lower = _characters()
    # A space ends each text, so that no word runs on into the next one.
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    kind = script[codes]
    inside = kind > 0
    letters = np.where(inside, lower[codes], 0).astype(np.uint64)
    edge = np.diff(np.concatenate([[False], inside]).astype(np.int8))
    mixed = letters * np.uint64(0x9E3779B97F4A7C15)
    mixed[1:] += letters[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed[:-1] += letters[1:] * np.uint64(0x165667B19E3779F9)
    mixed ^= mixed >> np.uint64(29)
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return _Words(kind, ((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(48)).astype(np.uint16),
                  np.flatnonzero(edge == 1), np.flatnonzero(edge == -1), starts)


def fit_languages(docs: DataFrame, most_learnt: int = 50_000) -> LanguageModel | None:
    """Learn from the rows of `docs` (doc_id, text, lang) that have a lang and a letter; None without
    such rows. Of more than `most_learnt` rows, a hash of the id chooses about that many.

    What reaches the driver is at most one count per language and trigram bucket.
    """
    docs = docs.where("lang is not null and text is not null")
    total = docs.count()
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    sample = docs.where(lot * total < F.lit(most_learnt) * float(1 << 40)).select("text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for lang in set(langs):
                words = _words(list(texts[langs == lang]))
                inside = words.script > 0
                mine = counts.setdefault(lang, np.zeros(2 * _BUCKETS, np.int64))
                mine[:_BUCKETS] += np.bincount(words.buckets[inside], minlength=_BUCKETS)
                mine[_BUCKETS:] += np.bincount(words.script[words.script > 1], minlength=_BUCKETS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at),
                                              pa.array(found[at])], ["lang", "feature", "n"])

    found = (sample.mapInArrow(run, "lang string, feature long, n long")
             .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow())
    if not found.num_rows:
        return None
    langs = np.array(found.column("lang").to_pylist(), object)
    feature, n = found.column("feature").to_numpy(), found.column("n").to_numpy()
    size = {lang: int(n[(langs == lang) & (feature < _BUCKETS)].sum()) for lang in set(langs)}
    languages = sorted(size, key=lambda lang: (-size[lang], lang))
    counts = np.zeros((len(languages), 2 * _BUCKETS))
    counts[[languages.index(lang) for lang in langs], feature] = n
    trigrams, letters = counts[:, :_BUCKETS], counts[:, _BUCKETS:]
    smoothed = trigrams + 0.1
    return LanguageModel(
        languages, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(np.float32),
        (letters >= 0.01 * np.maximum(letters.sum(axis=1, keepdims=True), 1)).T)


def word_scores(words: _Words, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word in each language; far below all others where its script rules the
    language out. A script that no language is written in says nothing. Of several scripts in one word,
    that with the highest code points counts."""
    inside = words.script > 0
    spelled = np.stack([np.add.reduceat(np.where(inside, row[words.buckets], 0), words.first,
                                        dtype=np.float64) for row in model.trigrams], axis=1)
    candidates = model.scripts[np.maximum.reduceat(words.script, words.first)]
    unknown = ~candidates.any(axis=1, keepdims=True)
    return np.where(unknown, 0.0, np.where(candidates, spelled, spelled - 1e6))


def best_paths(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word: words `starts[i]` up to `starts[i + 1]` are one text, and each
    change of label within it costs `penalty`. All texts advance together, the longest ones first."""
    lengths = np.diff(starts)
    order = np.argsort(-lengths, kind="stable")
    live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    best = np.zeros((len(lengths), scores.shape[1]))
    came_from = np.empty(scores.shape, np.uint8 if scores.shape[1] < 256 else np.uint16)
    labels = np.arange(scores.shape[1])
    for step, n in enumerate(live):
        at, now = starts[order[:n]] + step, best[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - penalty
        stays = now >= switched
        came_from[at] = np.where(stays, labels, leader[:, None])
        best[:n] = np.where(stays, now, switched) + scores[at]
    path, label = np.empty(len(scores), np.int64), best.argmax(axis=1)
    for step in range(len(live) - 1, -1, -1):
        at = starts[order[:live[step]]] + step
        path[at] = label[:len(at)]
        label[:len(at)] = came_from[at, label[:len(at)]]
    return path


def _identified(texts: list[str], model: LanguageModel, penalty: float) -> list[pa.Array]:
    """`_MADE` of some texts."""
    words = _words(texts)
    starts = np.searchsorted(words.first, words.texts)
    scores = word_scores(words, model)
    path = best_paths(scores, starts, penalty)
    chance = np.exp(scores - scores.max(axis=1, initial=-np.inf, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    letters = np.add.reduceat(words.script > 1, words.first, dtype=np.int64)
    owner, width = np.repeat(np.arange(len(texts)), np.diff(starts)), len(model.languages)
    share = np.bincount(owner * width + path, letters, len(texts) * width).reshape(-1, width)
    chosen, total = share.argmax(axis=1), share.sum(axis=1)
    belief = np.bincount(owner, letters * chance[np.arange(len(path)), chosen[owner]], len(texts))

    begins = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    ends = np.append(begins[1:], len(path))[:len(begins)] - 1
    base = words.texts[owner[begins]]
    spans = pa.StructArray.from_arrays(
        [pa.array((words.first[begins] - base).astype(np.int32)),
         pa.array((words.last[ends] - base).astype(np.int32)),
         pa.array(model.languages, pa.string()).take(pa.array(path[begins]))], ["start", "end", "lang"])
    names = [model.languages[i] if n else UNDETERMINED for i, n in zip(chosen, total)]
    places = np.searchsorted(begins, starts).astype(np.int32)
    return [pa.array(names, pa.string()), pa.array(np.clip(belief / np.maximum(total, 1), 0.0, 1.0)),
            pa.ListArray.from_arrays(places, spans)]


def identify_languages(docs: DataFrame, model: LanguageModel | None,
                       penalty: float = 10.0) -> DataFrame:
    """Add to each row of `docs` the language of its `text`.

    `lang_pred` is the language that most letters are labelled with, `score` the mean probability, over
    all letters, that their word is in that language, and `spans` the stretches of one language, as
    (start, end, lang) in code points. A change of language costs `penalty` on the log scale. Equal
    shares go to the language more common among the labelled texts. Texts that are null or have no
    letter, and all texts if there is no model, are `und` with a score of 0. Only `text` is read. Other
    columns and repeated rows pass through; columns with a name of a new one are replaced.
    """
    keep = [c for c in docs.columns if c not in _MADE]
    schema = extended(docs.select(*keep), "lang_pred string, score double, "
                      "spans array<struct<start: int, end: int, lang: string>>")
    if model is None:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast(schema["spans"].dataType).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, _ROWS):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), *_identified(texts, model, penalty)], [*keep, *_MADE])

    return docs.select(*{**dict.fromkeys(keep), "text": None}).mapInArrow(run, schema)
