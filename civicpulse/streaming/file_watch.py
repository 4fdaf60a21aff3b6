"""Which landed files are complete, told from a stream of their lines.

The stream keeps one bit per line number, in bitmaps of 32,768 lines. A bit stays set however often and
in whatever order its line arrives, so deliveries can be split, repeated or replayed freely.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.session import new_work_dir
from civicpulse.sources.files import FileSystem
from civicpulse.sources.tables import read_table, table_path
from civicpulse.streaming.extract_stream import read_line_stream

BITMAP_LINES = 32_768
SEEN_SCHEMA = "file_name string, bucket bigint, lines binary"


def _first_bits(bitmap: str, n: Column) -> Column:
    """How many of the first `n` bits are set."""
    whole = F.floor(n / 8).cast("int")
    next_byte = F.conv(F.hex(F.substring(bitmap, whole + 1, F.lit(1))), 16, 10).cast("int")
    rest = F.expr("shiftleft(1, _rest) - 1")
    return (F.bitmap_count(F.substring(bitmap, F.lit(1), whole))
            + F.coalesce(F.bit_count(next_byte.bitwiseAND(rest)), F.lit(0)))


def file_status(seen: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per file that has landed or is announced: lines announced, landed and missing, and
    'not_landed', 'unannounced', 'complete' or 'incomplete'.

    `seen` holds bitmaps of line numbers per file and bucket; several for one bucket are united.
    """
    announced = manifest.groupBy("file_name").agg(
        F.max("line_count").cast("bigint").alias("announced_lines"))
    bitmaps = seen.groupBy("file_name", "bucket").agg(F.bitmap_or_agg("lines").alias("lines"))
    # Bits of this bucket that stand for announced lines.
    due = F.greatest(F.lit(0), F.least(
        F.lit(BITMAP_LINES), F.col("announced_lines") - (F.col("bucket") - 1) * BITMAP_LINES))
    landed = (bitmaps.join(announced, "file_name", "left")
              .withColumn("_due", F.when(F.col("bucket") > 0, due).otherwise(0).cast("int"))
              .withColumn("_rest", F.col("_due") % 8)
              .groupBy("file_name").agg(
                  F.sum(F.bitmap_count("lines")).alias("landed_lines"),
                  F.sum(_first_bits("lines", F.col("_due"))).alias("expected_lines")))
    files = announced.join(landed, "file_name", "full").na.fill(0, ["landed_lines", "expected_lines"])
    missing = F.col("announced_lines") - F.col("expected_lines")
    status = (F.when(F.col("landed_lines") == 0, "not_landed")
              .when(F.col("announced_lines").isNull(), "unannounced")
              .when(missing == 0, "complete").otherwise("incomplete"))
    return files.select("file_name", "announced_lines", "landed_lines",
                        missing.alias("missing_lines"), status.alias("status"))


class FileWatch:
    """The state of a watch under `root`: bitmaps per micro-batch, and one marker per released file."""

    def __init__(self, spark: SparkSession, root: str, manifest: DataFrame):
        self.spark, self.root, self.manifest = spark, root.rstrip("/"), manifest
        self.fs = FileSystem(spark)

    def seen(self) -> DataFrame:
        """The bitmaps of all micro-batches; attempts that were stopped don't count."""
        base = f"{self.root}/seen"
        done = [f"{base}/{n}" for n in self.fs.children(base) if self.fs.exists(f"{base}/{n}/_SUCCESS")]
        if not done:
            return self.spark.createDataFrame([], SEEN_SCHEMA)
        return self.spark.read.schema(SEEN_SCHEMA).parquet(*done)

    def status(self) -> DataFrame:
        return file_status(self.seen(), self.manifest)

    def released(self) -> list[str]:
        """Files released for loading, in no particular order."""
        base = f"{self.root}/released"
        return [self.fs.read_text(f"{base}/{n}") for n in self.fs.children(base, files=True)
                if not n.startswith(".")]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        target = f"{self.root}/seen/{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.select("file_name", "bucket", "lines").write.parquet(target)
        touched = self.spark.read.schema(SEEN_SCHEMA).parquet(target).select("file_name").distinct()
        status = file_status(self.seen().join(touched, "file_name", "left_semi"), self.manifest)
        # At most one row per landed file; a marker can be written only once.
        for row in status.where("status = 'complete'").select("file_name").collect():
            name = hashlib.sha256(row["file_name"].encode()).hexdigest()
            self.fs.write_new(f"{self.root}/released/{name}", row["file_name"])


def watch_files(spark: SparkSession, lines_path: str, watch: FileWatch, checkpoint: str,
                available_now: bool = True, max_files_per_trigger: int | None = None):
    """Starts the stream that keeps `watch` current and releases each file once, when it becomes
    complete."""
    lines = read_line_stream(spark, lines_path, max_files_per_trigger)
    seen = (lines.select("file_name", F.bitmap_bucket_number("line_no").alias("bucket"),
                         F.bitmap_bit_position("line_no").alias("bit"))
            .groupBy("file_name", "bucket").agg(F.bitmap_construct_agg("bit").alias("lines")))
    query = (seen.writeStream.outputMode("update").foreachBatch(watch)
             .option("checkpointLocation", checkpoint))
    return (query.trigger(availableNow=True) if available_now else query).start()


def stream_landed_file_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed or announced file, whether all its lines have arrived."""
    work = new_work_dir(spark, "file-watch")
    watch = FileWatch(spark, work, read_table(spark, sf_dir, "file_manifest"))
    watch_files(spark, table_path(sf_dir, "request_lines"), watch, f"{work}/checkpoint").awaitTermination()
    return watch.status()
