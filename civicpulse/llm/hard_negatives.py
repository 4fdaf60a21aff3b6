"""Hard negatives by Fagin's threshold algorithm: rows of another label that score nearly as high
with an anchor as a positive of its own label does.

Candidates are held in parts. In a part, every dimension has its own list of rows, sorted by value. An
anchor reads each list from the end that suits the sign of its own component. A row met for the first
time is scored whole, by random access. The next unread values bound the score of all rows not met yet;
once that threshold is strictly below what can still enter a result, the rest of the part is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.llm.top_k import _matrix, _products
from civicpulse.session import stored

_PART = 8192          # candidates, or anchors, that one task holds at a time
_DEPTH = 64           # rows first read from each list; doubled from step to step


class SortedLists:
    """The candidates of one part with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows met for the first time, their scores, and the threshold: no row that is still unmet
        scores higher."""
        count, width = self.vectors.shape
        anchor = np.pad(anchor, (0, max(0, width - len(anchor))))[:width]
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met = np.zeros(count, bool)
        read, depth = 0, _DEPTH
        while read < count:
            upto = min(count, read + depth)
            here = np.zeros(count, bool)
            here[self.order[count - upto:count - read, up]] = True
            here[self.order[read:upto, down]] = True
            # An anchor of zeros reads no list, so all rows are met at once.
            rows = np.flatnonzero(here & ~met) if len(up) + len(down) else np.arange(count)
            met[rows] = True
            done = upto == count or len(rows) == count or met.all()
            threshold = 0.0 if done else float(
                anchor[up] @ self.values[count - upto - 1, up] + anchor[down] @ self.values[upto, down])
            # Sums of very large products may be rounded down.
            threshold += abs(threshold) * 1e-12
            yield rows, _products(anchor[None], self.vectors[rows])[0], threshold
            if done:
                return
            read, depth = upto, 2 * depth


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the `k` highest scores, ties by the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _search(part: SortedLists, ids: np.ndarray, usable: np.ndarray, anchor: np.ndarray,
            windows: list[tuple[int, int]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window (lowest and highest score) ids and scores of its first `k` usable rows."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    for rows, scores, threshold in part.visit(anchor):
        mine = usable[rows]
        rows, scores = ids[rows[mine]], scores[mine]
        waiting = False
        for i, (low, high) in enumerate(windows):
            fits = (scores >= low) & (scores <= high)
            if fits.any():
                got = np.concatenate([found[i][0], rows[fits]]), np.concatenate([found[i][1], scores[fits]])
                best = _first(*got, k)
                found[i] = got[0][best], got[1][best]
            kth = found[i][1][-1] if len(found[i][0]) == k else low
            # An equal score could still win by its id.
            waiting |= threshold >= kth
        if not waiting:
            break
    return found


def _gathered(rows: DataFrame, columns: list[str], parts: int, names: list[str]) -> DataFrame:
    """Rows dealt by a hash of their id into `parts` parts, each column as one array."""
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("rows"))
            .select("part", *(F.col("rows")[c].alias(n) for c, n in zip(columns, names))))


def _answers(candidates: DataFrame, asked: DataFrame, parts: int, schema: str,
             answer: Callable[[SortedLists, np.ndarray, np.ndarray, dict], Iterator[tuple]]) -> DataFrame:
    """`answer` for every row of `asked` (vec_id, label, vector and more) in every part."""
    columns = asked.columns
    groups = -(-asked.count() // _PART) or 1
    asked = (_gathered(asked, ["vec_id", *(c for c in columns if c != "vec_id")], groups,
                       ["vec_id", *(c for c in columns if c != "vec_id")])
             .select(*(F.col(c).alias(f"asked_{c}") for c in columns),
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                ids = row.column("ids").flatten().to_numpy()
                labels = row.column("labels").flatten().to_numpy()
                part = SortedLists(_matrix(row.column("vectors")))
                anchors = _matrix(row.column("asked_vector"))
                others = [row.column(f"asked_{c}").flatten().to_pylist() for c in columns if c != "vector"]
                names = [c for c in columns if c != "vector"]
                out = [r for vector, *values in zip(anchors, *others)
                       for r in answer(part, ids, labels, {"vector": vector, **dict(zip(names, values))})]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(made.names, r)) for r in out], schema=made)

    made = pa.schema([(name, pa.int64()) for name in schema.replace(" long", "").split(", ")])
    # Merged, since a broadcast would take the vectors, once per part, through the driver.
    return (candidates.join(asked.withColumn("part", F.col("part").cast("long")).hint("merge"), "part")
            .drop("part").mapInArrow(run, schema))


def _ranked(rows: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80) -> DataFrame:
    """The first `negatives` rows of another label for every anchor and each of its positives.

    `rows` has `vec_id` (unique), `label` and `vector` (array<double> of whole numbers); those with a
    null in one of them take no part, and other columns are not read. An anchor's positives are the
    first `positives` other rows of its label. A negative scores at most as high as the positive with
    the anchor, and at least `least` percent of that. A score is the inner product; higher scores come
    first, equal ones by the smaller `vec_id`. Shorter vectors count as ending in zeros. Pairs without
    negatives, as all with a positive score below zero, give no rows.
    Result: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    """
    rows = stored(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector")
                  .dropna().withColumn("is_anchor", is_anchor), "vectors")
    parts = -(-rows.count() // _PART) or 1
    candidates = stored(_gathered(rows, ["vec_id", "label", "vector"], parts,
                                  ["ids", "labels", "vectors"]), "parts")
    anchors = rows.where("is_anchor").drop("is_anchor")
    everything = [(-2 ** 63, 2 ** 63 - 1)]

    def same_label(part: SortedLists, ids: np.ndarray, labels: np.ndarray, a: dict) -> Iterator[tuple]:
        usable = (labels == a["label"]) & (ids != a["vec_id"])
        for found, score in zip(*_search(part, ids, usable, a["vector"], everything, positives)[0]):
            yield a["vec_id"], found, score

    near = stored(_ranked(_answers(candidates, anchors, parts,
                                   "anchor_id long, positive_id long, positive_score long", same_label),
                          ["anchor_id"], "positive_score", "positive_id", positives).drop("rank"), "positives")

    def other_label(part: SortedLists, ids: np.ndarray, labels: np.ndarray, a: dict) -> Iterator[tuple]:
        highs = sorted(set(a["scores"]))
        windows = [(-(-least * high // 100), high) for high in highs]
        for high, found in zip(highs, _search(part, ids, labels != a["label"], a["vector"], windows, negatives)):
            for row, score in zip(*found):
                yield a["vec_id"], high, row, score

    # Positives of equal score share their negatives, so each anchor asks once per score.
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_set("positive_score").alias("scores"))
    below = _ranked(_answers(candidates, anchors.join(scores, "vec_id"), parts,
                             "anchor_id long, positive_score long, negative_id long, negative_score long",
                             other_label),
                    ["anchor_id", "positive_score"], "negative_score", "negative_id", negatives)
    return near.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
