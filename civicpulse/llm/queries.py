"""The operators of this package applied to whole tables: each query takes (spark, folder) and reads
the folder's `documents`, `pages`, `embeddings`, `benchmark` or `labels`."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.llm import (byte_bpe, decontamination, fill_in_middle, language_id, main_text,
                            near_duplicates, secrets, token_files, top_k, toxicity, warc)
from civicpulse.llm.storage import read_table
from civicpulse.session import new_work_dir

TOXIC_FROM = 0.3
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, by a model that never saw the held-out quarter's labels."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").where(~toxicity.held_out())
    return (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))
            .select("doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "passages"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page after a round trip through compressed WARC archives."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, base, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return (main_text.extract_main_text(pages)
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a benchmark item, and where."""
    return decontamination.find_leaks(read_table(spark, base, "documents"),
                                      read_table(spark, base, "benchmark"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("direct", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return secrets.scan_secrets(docs).select(
        "doc_id", *map(count, secrets.KINDS),
        F.sha2(places("direct").cast("binary"), 256).alias("base_sha256"),
        places("secrets").alias("spans"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = (read_table(spark, base, "embeddings")
               .select("vec_id", top_k.quantize(F.col("embedding")).alias("vector")))
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place and checksum in compressed token files, read back from them."""
    path = new_work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, base, "documents"), path,
                                  tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_files.with_starts(token_files.read_token_files(spark, path).select(
        "file", "doc_id", "first", "n_tokens", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def fill_in_middle_examples(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example and of the text restored from it."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return fill_in_middle.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored().cast("binary"), 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out quarter's languages."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(docs.where(~toxicity.held_out()))
    return language_id.identify_languages(docs.drop("lang"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), "lang_pred", "score", "spans")
