"""Toxic passages: maximum-scoring segments over token log-odds.

Every word has a log-odds of standing in a toxic text rather than a clean one. Its counts are
smoothed by a Dirichlet prior centred on the words that share its stem, and those by a prior centred
on the share of toxic texts, so rare inflections of an abusive word still count and chance finds
shrink towards zero. A stem speaks only for words that no labelled text holds. Copies of a text share
one vote, or else every word of an often copied toxic text would look abusive.

A linear scan then finds every maximal segment whose scores add up to more than chance explains (Ruzzo
and Tompa, 1999); extreme-value statistics (Karlin and Altschul, 1990) turn segment scores into one
number that does not depend on the length of the text, and a logistic curve turns that number into a
probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.near_duplicates import labelled_shingles
from civicpulse.llm.storage import extended, slices, stored

_WORDS = re.compile(r"\w+")
STEM, STEM_WORDS = 4, 2
#: A text without copies counts this much. Whole numbers add up to the same sum in any order.
VOTE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """`scores`: log-odds of words and, ending in `*`, stems. Words listed with 0, like all that are
    not listed, score `other`.
    `rate` and `scale` are the extreme-value parameters, `slope` and `offset` the logistic curve."""

    scores: dict[str, float]
    other: float
    rate: float
    scale: float
    slope: float
    offset: float


def segments(hits: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, as (first word, last word, score), in linear time.

    `hits` are the positions and scores of words that score above zero; all words between them
    score `other`, below zero.
    """
    # Each entry: first, last, sum before the segment, sum at its end, and the place of the nearest
    # earlier entry whose sum before it is lower. A search jumps from place to place, so every entry is
    # passed over once.
    stack: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for at, score in hits:
        first, before = at, total + (at - last - 1) * other
        total, last = before + score, at
        while True:
            j = len(stack) - 1
            while j >= 0 and stack[j][2] >= before:
                j = stack[j][4]
            if j < 0 or stack[j][3] >= total:
                break
            first, before = stack[j][0], stack[j][2]
            del stack[j:]
        stack.append((first, at, before, total, j))
    return [(a, b, up - down) for a, b, down, up, _ in stack]


def _hits(text: str, scores: dict[str, float]) -> tuple[int, list[tuple[int, float]]]:
    words = _WORDS.findall(text.lower())
    hits = []
    for i, word in enumerate(words):
        score = scores.get(word)
        if score is None:
            score = scores.get(word[:STEM] + "*")
        if score:
            hits.append((i, score))
    return len(words), hits


def _evidence(n_words: int, found: list[tuple[int, int, float]], rate: float, scale: float) -> float:
    """How far the significant segments exceed what the best segment of a clean text of this
    length reaches by chance, on the log scale."""
    if not found:
        return 0.0
    chance = math.log(max(scale * n_words, 1.0))
    return sum(max(0.0, rate * score - chance) for _, _, score in found)


def _votes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, toxic, vote) of the labelled documents, where copies with the same label share one vote.

    Texts count as copies if their shingles have the same smallest hash, which happens as often as the
    texts are similar. So nearly all of a group of near copies fall together, and other texts don't.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = (_WORDS.findall((text or "").lower()) for text in batch.column("text").to_pylist())
            least = [int(labelled_shingles(w).min().view(np.int64)) if w else 0 for w in words]
            yield batch.select(["doc_id", "toxic"]).append_column("least", pa.array(least, pa.int64()))

    signed = stored(docs.join(labels, "doc_id").select("doc_id", "toxic", "text")
                    .mapInArrow(run, "doc_id long, toxic int, least long"), "signed")
    copies = signed.groupBy("least", "toxic").agg(F.expr(f"{VOTE} div count(*)").alias("vote"))
    return stored(signed.join(copies, ["least", "toxic"]).groupBy("doc_id", "toxic")
                  .agg(F.greatest(F.min("vote"), F.lit(1)).alias("vote")), "votes")


def _term_counts(docs: DataFrame, votes: DataFrame) -> DataFrame:
    """The votes of toxic and clean texts that hold each word and each stem."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, list[int]] = {}

        def out() -> pa.RecordBatch:
            pairs = np.array(list(counts.values()), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays(
                [pa.array(counts, pa.string()), pa.array(pairs[:, 0]), pa.array(pairs[:, 1])],
                ["term", "clean", "toxic"])

        for batch in slices(batches):
            for text, toxic, vote in zip(*(batch.column(c).to_pylist() for c in ("text", "toxic", "vote"))):
                words = set(_WORDS.findall((text or "").lower()))
                for term in words | {w[:STEM] + "*" for w in words}:
                    counts.setdefault(term, [0, 0])[toxic] += vote
            if len(counts) > 200_000:
                yield out()
                counts.clear()
        yield out()

    return (docs.join(votes, "doc_id").select("text", "toxic", "vote")
            .mapInArrow(run, "term string, clean long, toxic long").groupBy("term")
            .agg(*((F.sum(c) / VOTE).alias(c) for c in ("clean", "toxic"))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float = 0.01,
                 least_odds: float = 1.0, most_terms: int = 100_000, most_labelled: int = 200_000,
                 curve_texts: int = 20_000) -> ToxicityModel | None:
    """Learn from documents that `labels` (doc_id, toxic 0 or 1) cover; None without both kinds.

    `prior` is the weight of the Dirichlet prior as a share of the labelled texts. Terms below
    `least_odds`, and words that only clean texts hold, are left to the common score; of the rest, the
    `most_terms` with the strongest support are kept, and stems only with two such words or more that
    outnumber their harmless ones. Of more than `most_labelled` labels, a hash of the id chooses about
    that many; they are few enough to broadcast, so no text is shuffled. The logistic curve is fitted on
    about `curve_texts` of them.
    """
    labels = stored(labels.where("doc_id is not null and toxic in (0, 1)")
                    .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
                    .agg(F.max("toxic").cast("int").alias("toxic")), "labels")
    n_labels = labels.count()

    def about(n: int) -> DataFrame:
        lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
        return F.broadcast(labels.where(lot * n_labels < F.lit(n) * float(1 << 40)))

    labelled = about(most_labelled)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    votes = _votes(docs, labelled)
    n_toxic, n_all = votes.agg(F.sum(F.col("toxic") * F.col("vote")) / VOTE, F.sum("vote") / VOTE).first()
    if not n_all or not 0 < n_toxic < n_all:
        return None
    share, weight = n_toxic / n_all, max(1.0, prior * n_all)
    counts = stored(_term_counts(docs, F.broadcast(votes)), "terms")
    stems = counts.where("term like '%*'").select(
        F.expr(f"left(term, {STEM})").alias("stem"),
        F.expr(f"(toxic + {weight * share}) / (toxic + clean + {weight})").alias("centre"))
    base = math.log(share / (1 - share))
    terms = (counts.withColumn("stem", F.expr(f"left(term, {STEM})")).join(stems, "stem")
             .withColumn("p", F.expr(f"if(term like '%*', centre, "
                                     f"(toxic + {weight} * centre) / (toxic + clean + {weight}))"))
             .withColumn("odds", F.expr(f"ln(p / (1 - p)) - {base}")))
    counted = F.expr(f"toxic > 0 and odds >= {least_odds}")
    strongest = (terms.where(counted).orderBy(F.desc(F.expr("odds * sqrt(toxic)")), "term")
                 .limit(most_terms).select("term", "odds").collect())
    behind = Counter(r.term[:STEM] for r in strongest if not r.term.endswith("*"))
    listed = docs.sparkSession.createDataFrame(
        [(r.term[:-1], behind[r.term[:-1]]) for r in strongest
         if r.term.endswith("*") and behind[r.term[:-1]] >= STEM_WORDS], "stem string, abusive long")
    # A new word is likelier abusive than not only if most known words of its stem are. That also
    # keeps the harmless words that reach the driver below the number of abusive ones.
    harmless = terms.where(~counted).where("term not like '%*'").select("stem", "term")
    trusted = stored(listed.join(harmless.groupBy("stem").agg(F.count("*").alias("harmless")), "stem", "left")
                     .where("coalesce(harmless, 0) < abusive").select("stem"), "stems")
    stems_kept = {r.stem for r in trusted.collect()}
    scores = {r.term: r.odds for r in strongest
              if not r.term.endswith("*") or r.term[:-1] in stems_kept}
    scores |= {r.term: 0.0 for r in harmless.join(F.broadcast(trusted), "stem", "left_semi").collect()}

    sample = docs.join(about(min(curve_texts, most_labelled)), "doc_id")
    found = [(r.n_words, [(h.at, h.odds) for h in r.hits], r.toxic)
             for r in _find_hits(sample, scores).select("n_words", "hits", "toxic").collect()]
    return _calibrate(scores, found)


def _find_hits(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("at", pa.int32()), ("odds", pa.float64())]))
        for batch in slices(batches):
            found = [_hits(t or "", scores) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").cast(pa.int32()), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[dict(zip(("at", "odds"), h)) for h in hits] for _, hits in found], kind)],
                ["toxic", "n_words", "hits"])

    return docs.mapInArrow(
        run, "toxic int, n_words long, hits array<struct<at: int, odds: double>>")


def _calibrate(scores: dict[str, float],
               found: list[tuple[int, list[tuple[int, float]], int]]) -> ToxicityModel:
    clean = [f for f in found if not f[2]]
    n_words = sum(n for n, _, _ in clean) + 1
    chance = np.array([s for _, hits, _ in clean for _, s in hits] or [1.0])
    # The expected score of a word in clean text must stay below zero.
    other = -max(0.05, 2 * float(chance.sum()) / n_words)
    rate = _karlin_rate(chance, n_words, other)
    scale = len(chance) / n_words
    x = np.array([math.log1p(_evidence(n, segments(hits, other), rate, scale))
                  for n, hits, _ in found])
    slope, offset = _logistic(x, np.array([y for _, _, y in found], dtype=float))
    return ToxicityModel(scores, other, rate, scale, slope, offset)


def _karlin_rate(hit_scores: np.ndarray, n_words: int, other: float) -> float:
    """The positive root of E[exp(rate * score)] = 1 over the words of clean texts."""
    share = len(hit_scores) / n_words
    low, high = 0.0, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (share * float(np.exp(np.minimum(rate * hit_scores, 500)).mean())
                + (1 - share) * math.exp(rate * other))
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a one-variable logistic curve, with a weak prior on both.

    The loss is convex, but a whole Newton step can overshoot where toxic and clean texts hardly
    overlap, and then swing back and forth. So each step is halved until it lowers the loss.
    """
    design, w, penalty = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2), 0.01

    def loss(w: np.ndarray) -> float:
        z = design @ w
        return float((np.logaddexp(0, z) - y * z).sum() + penalty * (w @ w) / 2)

    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (p - y) + penalty * w
        step = np.linalg.solve((design.T * (p * (1 - p))) @ design + penalty * np.eye(2), slope)
        gain = float(slope @ step)
        if gain < 1e-8 * len(x):
            return float(w[0]), float(w[1])
        size, now = 1.0, loss(w)
        while loss(w - size * step) > now - size * gain / 4:
            size /= 2
        w = w - size * step
    raise ArithmeticError("the logistic curve of the toxicity scores did not converge")


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add `toxicity` (0 to 1) and `passages`, an array of (first word, last word, score).

    Only `text` is read for the score. A null or empty text, or one without listed words, gets the
    lowest score and no passages; without a model every text gets 0. All rows and other columns are
    kept; columns already named `toxicity` or `passages` are replaced.
    """
    keep = [c for c in docs.columns if c not in ("toxicity", "passages")]
    schema = extended(docs.select(*keep), "toxicity double, passages "
                      "array<struct<first: int, last: int, score: double>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()),
                                   ("score", pa.float64())]))
        for batch in slices(batches):
            scores, passages = [], []
            for text in batch.column("text").to_pylist():
                n, hits = _hits(text or "", model.scores) if model else (0, [])
                found = segments(hits, model.other) if hits else []
                x = math.log1p(_evidence(n, found, model.rate, model.scale)) if model else 0.0
                scores.append(1 / (1 + math.exp(-model.slope * x - model.offset)) if model else 0.0)
                passages.append([dict(zip(("first", "last", "score"), f)) for f in found
                                 if _evidence(n, [f], model.rate, model.scale) > 0])
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, keep), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                [*keep, "toxicity", "passages"])

    return docs.select(*keep).mapInArrow(run, schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of documents that scores are judged on; their labels are not learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def drop_toxic(docs: DataFrame, labels: DataFrame, reject_at: float = 0.3) -> DataFrame:
    """`docs` without the rows that score `reject_at` or more, learnt from `labels` outside the
    held-out quarter. All columns stay as they are."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    own = {name: f"_own_{name}" for name in ("toxicity", "passages") if name in docs.columns}
    return (score_toxicity(docs.withColumnsRenamed(own), model).where(F.col("toxicity") < reject_at)
            .select(*(F.col(own.get(name, name)).alias(name) for name in docs.columns)))
