"""Exact top-k search by inner product, with blocks visited in the order of their upper bounds.

Vectors are stored in blocks of a range of ids. A block's forward index is its integer matrix; its
bounds are the largest and smallest value of every component. For each query, the bound of a block is
the sum over components of the best product that the block allows. Blocks are scored from the highest
bound down, until no further block can reach the k-th best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = 256          # vectors of one bound
_PART = 8192          # vectors, and queries, that one task holds at a time
# Up to this magnitude a sum of products is exact in doubles.
_EXACT = 2.0 ** 53


def quantize(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component, as doubles; null if a component is null or not finite,
    or the vector is null."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x)
                   | (F.abs(x.cast("double")) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)
                                    .cast("double")))


def _packed(rows: DataFrame, part: Column) -> DataFrame:
    """Rows gathered into parts of ids and vectors."""
    return (rows.groupBy(part.alias("part"))
            .agg(F.sort_array(F.collect_list(F.struct("vec_id", "vector"))).alias("rows"))
            .select("part", F.expr("transform(rows, r -> r.vec_id)").alias("ids"),
                    F.expr("transform(rows, r -> r.vector)").alias("vectors")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one part as rows; shorter ones end in zeros."""
    flat = column.flatten()
    lengths = np.diff(flat.offsets.to_numpy())
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    width = int(lengths.max(initial=1))
    out = np.zeros((len(lengths), max(width, 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond the exact range of doubles by Python's integers."""
    limit = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1]
    if limit < _EXACT:
        return (a @ b.T).astype(np.int64)
    whole = [[int(x) for x in row] for row in a], [[int(x) for x in row] for row in b]
    top = 2 ** 63 - 1
    return np.array([[max(-top, min(top, sum(x * y for x, y in zip(p, q)))) for q in whole[1]]
                     for p in whole[0]], dtype=np.int64).reshape(len(a), len(b))


def search_part(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and scores of its `k` best among `vectors`."""
    width = max(queries.shape[1], vectors.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    starts = np.arange(0, len(ids), _BLOCK)
    highest = np.maximum.reduceat(vectors, starts, axis=0)
    lowest = np.minimum.reduceat(vectors, starts, axis=0)
    bounds = (np.maximum(queries, 0) @ highest.T + np.minimum(queries, 0) @ lowest.T)
    bounds += np.abs(bounds) * 1e-12
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), -np.inf)
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
    for turn in range(len(starts)):
        chosen = order[:, turn]
        live = np.flatnonzero(bounds[np.arange(len(queries)), chosen] >= kth)
        if not len(live):
            break
        # Queries that visit the same block now are scored together.
        for block in np.unique(chosen[live]):
            mine = live[chosen[live] == block]
            here = slice(starts[block], starts[block] + _BLOCK)
            scores = _products(queries[mine], vectors[here])
            for q, row in zip(mine, scores):
                keep = (row >= kth[q]) & (ids[here] != query_ids[q])
                if keep.any():
                    found = np.concatenate([best[q][0], ids[here][keep]])
                    score = np.concatenate([best[q][1], row[keep]])
                    top = np.lexsort((found, -score))[:k]
                    best[q] = found[top], score[top]
                    if len(top) == k:
                        kth[q] = score[top[-1]]
    for q, (found, score) in enumerate(best):
        yield query_ids[q], found, score


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` rows of `vectors` with the highest inner product for each row of `queries`.

    Both have `vec_id` and `vector` (array<double> of whole numbers); rows where either is null take
    no part, and other columns are ignored. A row is never compared with a query of its own id. Equal
    scores rank by the smaller `vec_id`. Fewer candidates than `k` give fewer rows; a repeated
    candidate ranks once per row, and a repeated query is answered once. Shorter vectors count as
    ending in zeros. Result: query_id, rank (from 1), vec_id, score.
    """
    usable = "vec_id is not null and vector is not null"
    vectors = vectors.select("vec_id", "vector").where(usable)
    queries = queries.select("vec_id", "vector").where(usable).dropDuplicates(["vec_id"])
    # Ranges of ids make the blocks, so a part holds neighbours; numbering needs no single task.
    n_vectors, n_queries = vectors.count(), queries.count()
    parts, askers = -(-n_vectors // _PART) or 1, -(-n_queries // _PART) or 1
    stored = _packed(vectors, F.pmod(F.expr(f"vec_id div {_BLOCK}"), F.lit(parts)))
    asked = (_packed(queries, F.pmod(F.xxhash64("vec_id"), F.lit(askers)))
             .select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                     F.expr(f"explode(sequence(0L, {parts - 1}L))").alias("part")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                found = list(search_part(
                    row.column("query_ids").flatten().to_numpy(), _matrix(row.column("queries")),
                    row.column("ids").flatten().to_numpy(), _matrix(row.column("vectors")), k))
                sizes = [len(ids) for _, ids, _ in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], sizes).astype(np.int64)),
                    pa.array(np.concatenate([ids for _, ids, _ in found])),
                    pa.array(np.concatenate([score for _, _, score in found]))],
                    ["query_id", "vec_id", "score"])

    # Merged, since a broadcast would take the queries, once per part, through the driver.
    found = (stored.join(asked.hint("merge"), "part")
             .select("query_ids", "queries", "ids", "vectors")
             .mapInArrow(run, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
