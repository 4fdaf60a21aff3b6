"""Cleans a corpus for training and encodes it: toxic documents, near-duplicates and documents that
leak benchmark items go, secrets are blanked out, and what is left becomes token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.llm import byte_bpe, decontamination, near_duplicates, secrets, toxicity
from civicpulse.llm.queries import tokenizer_file
from civicpulse.llm.storage import read_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, learnt on `labels`, doesn't reject."""
    return toxicity.drop_toxic(docs, read_table(spark, base, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no item of `benchmark`."""
    return decontamination.drop_leaks(docs, read_table(spark, base, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents, with secrets in their text replaced by their kind."""
    return secrets.redact_secrets(docs)


def encoded(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents as token ids in place of the text."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("decontamination", without_leaks),
    ("secrets", without_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over `documents`; each result is stored before the next stage reads it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name)
    return docs
