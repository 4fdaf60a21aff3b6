"""Near-duplicate texts by Order MinHash and banded alignment.

A text is a sequence of five-word shingles, each labelled with how often it has occurred before, so
that no two are equal. For every sketch, the shingles with the smallest hashes are kept in text order
(Marcais et al., 2019); texts agree on a sketch only if they share those shingles in the same order.
Texts that agree on a sketch are candidates, and an alignment of their shingles, limited to the band
of offsets that a similar pair can have, decides.

Copies that are equal word for word are folded into one text first. Texts are then compared with the
hub of a bucket, the member that shares the most sketches with others, which joins most of a group of
copies at one comparison per text. In small buckets that still hold several classes, all texts are
compared. Large ones, such as those of texts that only share a passage, are split by rare shingles:
similar texts always share one of their rarest ones (Bayardo et al., 2007), texts with nothing but a
common passage between them don't. Pairs whose shingles cannot overlap enough by their number and
parity (Sandes et al., 2020) need no comparison.
"""

from __future__ import annotations

import functools
import math
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import join_hot, slices, stored

SHINGLE_WORDS = 5
SKETCHES, SKETCH_SHINGLES = 16, 3
PARITY_LONGS = 16
SMALL_BUCKET = 16
SPLIT_PARTNERS = 256
FREQUENCY_BINS = 1 << 18
PAIRS_PER_TASK = 250_000

_WORDS = re.compile(r"\w+")
_U = np.uint64
_RANDOM = np.random.default_rng(20)
_PLACES = _RANDOM.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | _U(1)
_SEEDS = _RANDOM.integers(1, 1 << 63, (SKETCHES, 1), dtype=np.uint64) | _U(1)
_ORDER = _RANDOM.integers(1, 1 << 63, SKETCH_SHINGLES, dtype=np.uint64) | _U(1)


class _WordHashes(dict):
    """Hashes of the words seen by this worker."""

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < 100_000:
            self[word] = value
        return value


_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return x ^ x >> _U(32)


def words_of(text: str | None) -> list[str]:
    """Words that texts are compared by: letters and digits, in lower case."""
    return _WORDS.findall((text or "").lower())


def labelled_shingles(words: list[str]) -> np.ndarray:
    """Hashes of the shingles in text order, repeated ones told apart by their count so far. Fewer
    than five words make one shingle."""
    hashes = np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    if len(hashes) < SHINGLE_WORDS:
        return _mixed((hashes * _PLACES[:len(hashes)]).sum(keepdims=True)) if len(hashes) else hashes
    count = len(hashes) - SHINGLE_WORDS + 1
    shingles = sum(hashes[i:i + count] * _PLACES[i] for i in range(SHINGLE_WORDS))
    order = np.argsort(shingles, kind="stable")
    again = shingles[order][1:] == shingles[order][:-1]
    if again.any():
        runs = np.arange(count)
        starts = np.concatenate([[True], ~again])
        occurrence = np.empty(count, dtype=np.uint64)
        occurrence[order] = runs - np.maximum.accumulate(np.where(starts, runs, 0))
        shingles = shingles + occurrence * _U(0x9E3779B97F4A7C15)
    return _mixed(shingles)


def order_min_hash(shingles: np.ndarray) -> np.ndarray:
    """One hash per sketch, of the shingles with the smallest values in their text order."""
    kept = min(SKETCH_SHINGLES, len(shingles))
    values = _mixed(shingles ^ _SEEDS) if kept < len(shingles) else None
    places = (np.sort(np.argpartition(values, kept - 1, axis=1)[:, :kept], axis=1)
              if values is not None else np.tile(np.arange(kept), (SKETCHES, 1)))
    sketch = (shingles[places] * _ORDER[:kept]).sum(axis=1, dtype=np.uint64)
    return _mixed(sketch ^ _SEEDS[:, 0]).view(np.int64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls into each of 1,024 bins. Bits that differ between two
    texts are never more than the shingles that only one of them has."""
    bins = PARITY_LONGS * 64
    counts = np.bincount((shingles % _U(bins)).astype(np.int64), minlength=bins)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles matched in the same order, over all shingles of both texts; 0 below `threshold`."""
    need = math.ceil(threshold / (1 + threshold) * (len(a) + len(b)) - 1e-9)
    if not need or min(len(a), len(b)) < need:
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= max(len(a), len(b)) - need
    i, j = i[near], j[near]
    if len(i) < need:
        return 0.0
    j = j[np.argsort(i)]
    matched = len(j)
    if (np.diff(j) < 0).any():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect_left(tails, x)
            tails[at:at + 1] = [x]
        matched = len(tails)
    return matched / (len(a) + len(b) - matched) if matched >= need else 0.0


def _sketched(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the words, the sketches, the number of shingles and their parity bits, of
    every text that has words."""

    def lists(rows: list[np.ndarray], width: int) -> pa.Array:
        flat = np.concatenate(rows) if rows else np.empty(0, np.int64)
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * width, flat)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, digests, sketches, sizes, parities = [], [], [], [], []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
                words = words_of(text)
                if words:
                    shingles = labelled_shingles(words)
                    ids.append(doc_id)
                    digests.append(xxhash.xxh3_128_digest(" ".join(words)))
                    sketches.append(order_min_hash(shingles))
                    sizes.append(len(shingles))
                    parities.append(parity_bits(shingles))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), lists(sketches, SKETCHES),
                 pa.array(sizes, pa.int64()), lists(parities, PARITY_LONGS)],
                ["doc_id", "digest", "sketches", "size", "parity"])

    return docs.mapInArrow(run, "doc_id long, digest binary, sketches array<long>, size long, "
                                "parity array<long>")


def _shared(entries: DataFrame) -> DataFrame:
    """(sketch, id, n) of every text that shares the sketch with others, `n` texts in all."""
    shared = entries.groupBy("sketch").agg(F.count("*").alias("n")).where("n > 1")
    return join_hot(entries, shared, "sketch", "id")


def _best_hubs(entries: DataFrame) -> DataFrame:
    """(id, hub): for every text the best-connected hub of its buckets."""
    degree = entries.groupBy("id").agg(F.sum("n").alias("degree"))
    ranked = entries.select("sketch", "id").join(degree, "id")
    hubs = (ranked.groupBy("sketch").agg(F.min(F.struct(-F.col("degree"), "id")).alias("hub"))
            .select("sketch", "hub"))
    return (join_hot(entries.select("sketch", "id"), hubs, "sketch", "id").where("id != hub.id")
            .groupBy("id").agg(F.min("hub").alias("hub")).select("id", F.col("hub.id").alias("hub")))


def _with_main_class(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """(sketch, id, n, root, main) of buckets that hold several classes, `main` being the largest."""
    placed = (entries.join(roots.withColumnRenamed("node", "id"), "id", "left")
              .select("sketch", "id", "n", F.coalesce("root", "id").alias("root")))
    mixed = (placed.groupBy("sketch", "root").agg(F.count("*").alias("members"))
             .groupBy("sketch").agg(F.max(F.struct("members", "root")).alias("largest"),
                                    F.count("*").alias("classes"))
             .where("classes > 1").select("sketch", F.col("largest.root").alias("main")))
    return join_hot(placed, mixed, "sketch", "id")


def _still_apart(entries: DataFrame, texts: DataFrame, roots: DataFrame, threshold: float,
                 partners: int) -> DataFrame:
    """Pairs (id, hub) that share a bucket but no class, and may be similar.

    In each bucket, texts outside its largest class meet about `partners` of its texts, chosen by a
    hash of the id; in a bucket of at most that many, they meet all.
    """
    placed = stored(_with_main_class(entries, roots)
                    .join(texts.select("id", "size", "parity"), "id"), "mixed")
    # Few rows can make many pairs, so tasks are counted by pairs and not by bytes.
    pairs = placed.where("root != main").agg(F.sum(F.least("n", F.lit(partners)))).first()[0] or 0
    met = placed.where(f"n <= {partners} or (xxhash64(id) / {2.0 ** 64} + 0.5) * n < {partners}")
    hubs = met.select("sketch", *(F.col(c).alias(f"hub_{c}") for c in ("id", "root", "size", "parity")))
    differing = " + ".join(f"bit_count(parity[{i}] ^ hub_parity[{i}])" for i in range(PARITY_LONGS))
    most = f"(size + hub_size) * {(1 - threshold) / (1 + threshold)} + 1e-6"
    return (join_hot(placed.where("root != main"), hubs, "sketch", "id",
                     tasks=math.ceil(pairs / PAIRS_PER_TASK))
            .where("root != hub_root and (hub_root = main or id > hub_id)")
            .where(f"abs(size - hub_size) <= {most} and {differing} <= {most}")
            .select("id", F.col("hub_id").alias("hub")).distinct())


def _rare_first(texts: DataFrame) -> np.ndarray:
    """The rank of each bin of shingles by how many shingles of `texts` fall into it, rare ones first.

    There are `FREQUENCY_BINS` bins whatever the number of texts, so the ranks fit into every task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_BINS, np.int64)
        for batch in slices(batches):
            for text in batch.column("text"):
                np.add.at(counts, _bins(labelled_shingles(words_of(text.as_py()))), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bin", "n"])

    totals = np.zeros(FREQUENCY_BINS, np.int64)
    # One row per bin; an iterator over them would run a job for every partition, one after another.
    counted = (texts.select("text").mapInArrow(run, "bin long, n long")
               .groupBy("bin").agg(F.sum("n").alias("n")).toArrow())
    totals[counted["bin"].to_numpy()] = counted["n"].to_numpy()
    ranks = np.empty(FREQUENCY_BINS, np.int32)
    ranks[np.argsort(totals, kind="stable")] = np.arange(FREQUENCY_BINS)
    return ranks


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles % _U(FREQUENCY_BINS)).astype(np.int64)


def rarest_shingles(shingles: np.ndarray, ranks: np.ndarray, threshold: float) -> np.ndarray:
    """So many of the rarest shingles that every text of at least `threshold` similarity has one of
    them among its own rarest."""
    kept = len(shingles) - math.ceil(threshold * len(shingles) - 1e-9) + 1
    return shingles[np.lexsort((shingles, ranks[_bins(shingles)]))[:kept]]


def _split_by_rare_shingles(entries: DataFrame, docs: DataFrame, roots: DataFrame,
                            threshold: float) -> DataFrame:
    """Buckets (sketch, id, n) of rare shingles for the texts of all `entries` in undecided buckets."""
    undecided = stored(_with_main_class(entries, roots).select("id").distinct(), "undecided")
    texts = docs.join(undecided.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
    ranks = _rare_first(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 64):
            rare = [rarest_shingles(labelled_shingles(words_of(text.as_py())), ranks, threshold)
                    for text in batch.column("text")]
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(r) for r in rare])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(np.concatenate(rare).view(np.int64))], ["id", "sketch"])

    rare = stored(texts.mapInArrow(run, "id long, sketch long").distinct(), "rare")
    return stored(_shared(rare), "split")


@functools.lru_cache(maxsize=16)
def _shingles_of(text: str) -> np.ndarray:
    return labelled_shingles(words_of(text))


def _verified(pairs: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """The pairs (id, hub) whose texts align to at least `threshold`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            similar = [aligned_similarity(labelled_shingles(words_of(a)), _shingles_of(b), threshold)
                       >= threshold for a, b in zip(batch.column("text").to_pylist(),
                                                    batch.column("hub_text").to_pylist())]
            yield batch.select(["id", "hub"]).filter(pa.array(similar, pa.bool_()))

    of_id = pairs.join(docs.withColumnRenamed("doc_id", "id"), "id")
    of_hub = (pairs.select("hub").distinct()
              .join(docs.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")),
                    "hub"))
    return (join_hot(of_id, of_hub, "hub", "id").select("id", "hub", "text", "hub_text")
            .mapInArrow(run, "id long, hub long"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the root itself, the smallest of its component.

    Links (a, b) are rewired to ever smaller neighbours, alternating large and small stars (Kiveris
    et al., 2014), until every node but the roots has one link, to a root.
    """
    def rewired(pairs: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            pairs = pairs.union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.least(F.min("b"), "a").alias("least"))
        found = join_hot(pairs, least, "a", "b")
        if both_ways:
            found = found.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            found = found.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
        return found.where("a != b")

    def unsettled(pairs: DataFrame) -> bool:
        ends = pairs.select("a", F.lit(1).alias("up")).union(pairs.select("b", F.lit(0)))
        return bool(ends.groupBy("a").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
                    .agg(F.max(F.expr("up > 0 and n > 1"))).first()[0])

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = stored(rewired(rewired(links, True), False).distinct(), "links")
        if not unsettled(links):
            return links.toDF("node", "root")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """`roots` (node, root), as `connected` gives them, after further links (a, b). Only the classes
    that these links join are connected anew."""
    for end in ("a", "b"):
        other = "b" if end == "a" else "a"
        links = (join_hot(links, roots.withColumnRenamed("node", end), end, other, "left")
                 .select(F.coalesce("root", end).alias(end), other))
    moved = connected(links)
    kept = (join_hot(roots, moved.toDF("root", "new_root"), "root", "node", "left")
            .select("node", F.coalesce("new_root", "root").alias("root")))
    return stored(kept.union(moved), "roots")


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every document: the smallest `doc_id` among its near-duplicates.

    Documents are linked if their words are equal, or if five-word shingles matched in order make up
    at least `threshold` of all their shingles; classes are what links connect. A text without words
    (null, empty, only punctuation) is alone in its class. Rows that repeat a `doc_id` count as one
    document, rows without one are left out, and columns other than `doc_id` and `text` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sketched = stored(_sketched(docs), "sketches")
    texts = sketched.groupBy("digest").agg(
        F.min(F.struct("doc_id", "sketches", "size", "parity")).alias("t"))
    texts = stored(texts.select("digest", F.col("t.doc_id").alias("id"), "t.sketches", "t.size",
                                "t.parity"), "texts")

    entries = stored(_shared(texts.select("id", F.explode("sketches").alias("sketch"))), "buckets")
    roots = connected(stored(_verified(_best_hubs(entries), docs, threshold), "verified").toDF("a", "b"))

    def compare(buckets: DataFrame, partners: int) -> None:
        nonlocal roots
        apart = stored(_still_apart(buckets, texts, roots, threshold, partners), "apart")
        more = stored(_verified(apart, docs, threshold), "verified")
        if not more.isEmpty():
            roots = _joined(roots, more.toDF("a", "b"))

    # A few partners join most texts that the hub missed, so that few are left to meet all others.
    compare(entries, SMALL_BUCKET)
    large = entries.where(f"n > {SMALL_BUCKET}")
    if not large.isEmpty():
        split = _split_by_rare_shingles(large, docs, roots, threshold)
        largest = split.agg(F.max("n")).first()[0] or 0
        if largest:
            compare(split, SPLIT_PARTNERS)
        if largest > SPLIT_PARTNERS:
            compare(split.where(f"n > {SPLIT_PARTNERS}"), largest)

    classes = (texts.select("digest", "id").join(roots.withColumnRenamed("node", "id"), "id", "left")
               .select("digest", F.coalesce("root", "id").alias("class_id")))
    found = join_hot(sketched.select("doc_id", "digest"), classes, "digest", "doc_id")
    return (docs.select("doc_id").distinct()
            .join(found.groupBy("doc_id").agg(F.min("class_id").alias("class_id")), "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs` with one document of each class, that with the smallest `doc_id`. Of rows that repeat a
    `doc_id`, the one whose JSON form sorts first stays. Rows without a `doc_id` stay."""
    extra = (near_duplicates(docs, threshold).where("doc_id != class_id").select("doc_id"))
    left = docs.join(stored(extra, "copies"), "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n"))
                      .where("n > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    row = F.struct(*docs.columns)
    once = (left.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
            .agg(F.min_by(row, F.to_json(row)).alias("row")).select("row.*"))
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)
