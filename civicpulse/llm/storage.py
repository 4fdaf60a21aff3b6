"""Reading the corpus tables, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicpulse.session import stored
from civicpulse.sources.tables import read_table

__all__ = ["read_table", "stored", "partitions_for", "slices", "extended", "join_hot"]


def partitions_for(df: DataFrame, column: str, target_bytes: int) -> int:
    """How many partitions hold about `target_bytes` of `column` each."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, math.ceil(total / target_bytes))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of at most `rows` rows, so that results stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of `df` with further columns, named as in `CREATE TABLE`."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def join_hot(many: DataFrame, few: DataFrame, key: str, spread_by: str, how: str = "inner",
             salts: int = 8, tasks: int = 0) -> DataFrame:
    """Join `many` with `few`, which has one row per `key`, when one key may hold most of `many`.

    Rows of one key are spread over `salts` tasks by a hash of `spread_by`, and the few rows are
    repeated once per task. With `tasks`, the join runs in that many, however few bytes go in.
    """
    few = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    many = many.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    if tasks:
        many = many.repartition(tasks, key, "_salt")
    return many.join(few, [key, "_salt"], how).drop("_salt")
