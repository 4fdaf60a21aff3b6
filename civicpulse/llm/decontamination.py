"""Documents that contain benchmark items, found with SQL functions alone.

A window of a document that is similar to an item shares at least one five-word shingle with it. Each
shared shingle lines the item up with a window of the item's size; that window gets a 64-bit SimHash of
its shingles. An index of the items' fingerprints, cut into one block more than the allowed Hamming
distance, returns every fingerprint within that distance, since one block must then be equal. The
weighted similarity of the shingles themselves decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.storage import stored

SHINGLE_WORDS = 5
#: Fingerprints of windows that are 80% similar differ in 10 of 64 bits on average, with a standard
#: deviation of 3.
RADIUS = 23


def _words(text: str) -> Column:
    """Words in lower case, without punctuation."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _shingles(words: str) -> Column:
    """A hash of every five words in a row."""
    parts = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    return F.expr(f"if(size({words}) < {SHINGLE_WORDS}, array(), transform("
                  f"sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({parts})))")


def _simhash(shingles: str) -> Column:
    """Bit b is set if it is set in more than half of the shingles' hashes."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (bits, b) -> bits | if(
        2 * size(filter({shingles}, h -> getbit(h, b) = 1)) > size({shingles}),
        shiftleft(1L, b), 0L))""")


def _blocks(fingerprint: str) -> Column:
    """The fingerprint cut into RADIUS + 1 blocks, each tagged with its number."""
    cuts = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.expr(f"{i} * 1000L + (shiftrightunsigned({fingerprint}, {a}) & "
                            f"{(1 << (b - a)) - 1}L)") for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])


def _weighted_similarity(a: str, b: str) -> Column:
    """Shared weight over total weight, where a shingle weighs as often as it occurs."""
    return F.expr(f"""aggregate(
        transform(array_union({a}, {b}), s -> struct(
            size(filter({a}, x -> x = s)) as m, size(filter({b}, x -> x = s)) as n)),
        struct(0D as shared, 0D as total),
        (t, c) -> struct(t.shared + least(c.m, c.n) as shared, t.total + greatest(c.m, c.n) as total),
        t -> t.shared / t.total)""")


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words) for each document and item it contains.

    A window of the item's length, words counted from 0, must have a weighted shingle similarity of
    at least `threshold`; the most similar window is reported, the first among equals. Case and
    punctuation don't count. Items under five words are too short to tell and match nothing, as do
    null and empty texts; rows without `doc_id` or `item_id` are left out. Repeated rows change
    nothing, and columns other than the ids and `text` are not read.
    """
    items = stored(
        benchmark.where("item_id is not null").select("item_id", _words("text").alias("words"))
        .distinct().select("item_id", _shingles("words").alias("item")).where("size(item) > 0")
        .withColumn("print", _simhash("item")), "items")
    anchors = stored(items.select("item_id", F.size("item").alias("n"),
                                  F.posexplode("item").alias("at", "shingle")), "anchors")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    # The size of `anchors` is known, so a small benchmark is broadcast and a large one is not.
    windows = stored(
        docs.select("doc_id", _words("text").alias("words"))
        .select("doc_id", F.posexplode(_shingles("words")).alias("place", "shingle"))
        .join(anchors, "shingle")
        .select("doc_id", "item_id", "n", F.expr("greatest(place - at, 0)").alias("first_word"))
        .distinct(), "windows")
    # The windows grow with the corpus, so they are merged with the texts and never broadcast.
    shingled = (docs.join(windows.groupBy("doc_id").agg(F.collect_list(
                    F.struct("item_id", "n", "first_word")).alias("windows")).hint("merge"), "doc_id")
                .select("doc_id", "windows", _words("text").alias("words"))
                .select("doc_id", "windows", _shingles("words").alias("shingles"))
                .select("doc_id", F.expr("""explode(transform(windows, w -> struct(
                    w.item_id, w.n, w.first_word,
                    slice(shingles, w.first_word + 1, w.n) as window)))""").alias("w"))
                .select("doc_id", "w.*").where("size(window) > 0"))
    near = (shingled.withColumn("window_print", _simhash("window"))
            .withColumn("block", F.explode(_blocks("window_print")))
            .join(items.withColumn("block", F.explode(_blocks("print"))), ["item_id", "block"])
            .where(f"bit_count(window_print ^ print) <= {RADIUS}")
            .dropDuplicates(["doc_id", "item_id", "first_word", "print"]))
    return (near.withColumn("similarity", _weighted_similarity("window", "item"))
            .where(F.col("similarity") >= threshold).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("similarity", -F.col("first_word"), "n")).alias("best"))
            .select("doc_id", "item_id", "best.similarity", (-F.col("best.col2")).alias("first_word"),
                    (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """`docs` without those that contain a benchmark item. Rows without a `doc_id` stay."""
    leaks = stored(find_leaks(docs, benchmark, threshold).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)
