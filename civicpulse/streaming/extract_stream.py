"""Structured Streaming over landed extract lines.

* ``upsert_stream``: every year-to-date file is one upsert into the request table, applied once
  all its lines have arrived, in landing order. Lines are staged by file and micro-batch; a file
  counts as complete when it has as many lines as the manifest announces. Applied files are
  recorded next to the table; a restart (Spark's checkpoint replays the last micro-batch) replaces
  what that micro-batch staged, and applying a file twice changes nothing.
* ``monthly_volume_stream``: running count of distinct requests per created month and
  neighborhood. Deduplication state keeps every (month, neighborhood, case) seen, so late lines
  still count in their own month and no file is counted twice after a restart. No watermark is
  set: nothing may be dropped for lateness.
"""

from __future__ import annotations

import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.functions import parse_timestamp, strip, year_month
from civicpulse.operators.cleaning import REQUEST_FIELDS, apply_aliases
from civicpulse.plans.table_jobs import clean_files
from civicpulse.sources import extracts
from civicpulse.sources.files import FileSystem
from civicpulse.sources.monthly import create_monthly, merge_monthly, read_monthly

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def _session_conf(spark: SparkSession, values: dict[str, str]):
    """Sets session settings for the duration of the block, restoring the previous ones."""
    old = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


LINE_SCHEMA = ("line_id bigint, file_name string, line_no int, line binary, "
               "landed_at timestamp_ntz")


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                     ) -> DataFrame:
    """Streams the Parquet files of the raw line table; `path` is a folder that new files land
    in, or a single file (then its folder is watched for that file name)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs = FileSystem(spark)
    jpath = fs._path(path)
    if not jpath.getFileSystem(fs.conf).getFileStatus(jpath).isDirectory():
        reader = reader.option("pathGlobFilter", jpath.getName())
        path = jpath.getParent().toString()
    return reader.parquet(path)


def year_to_date(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith(extracts.YEAR_TO_DATE.prefix))


def stage(rows: DataFrame, path: str, *by: str) -> None:
    """Store `rows` in partitions; a replayed micro-batch replaces its own."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


class StagedLines:
    """Lines of a stream, stored by file and micro-batch until their file is complete."""

    def __init__(self, spark: SparkSession, path: str, manifest: DataFrame | None):
        self.spark, self.path, self.manifest = spark, path, manifest

    def add(self, batch: DataFrame, batch_id: int) -> None:
        stage(batch.withColumns({"part_file": F.col("file_name"), "batch": F.lit(batch_id)}),
               self.path, "part_file", "batch")

    def read(self, files: list[str] | None = None) -> DataFrame:
        """All staged lines, or those of `files`; then only their partitions are read."""
        lines = self.spark.read.schema(f"{LINE_SCHEMA}, part_file string, batch long").parquet(self.path)
        return (lines if files is None else lines.where(F.col("part_file").isin(files))).drop("part_file", "batch")

    def landed(self, files: list[str] | None = None) -> DataFrame:
        """Landing time and number of lines of each file, and whether it is complete: it has as many lines
        as the manifest announces or, if it isn't listed, no gap up to its last line."""
        seen = self.read(files).groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at"), F.max("line_no").alias("last"),
            F.count_distinct("line_no").alias("lines"))
        announced = F.lit(None).cast("long")
        if self.manifest is not None:
            listed = self.manifest.groupBy("file_name").agg(F.max("line_count").alias("announced"))
            seen, announced = seen.join(listed, "file_name", "left"), F.col("announced")
        return seen.select("file_name", "landed_at", "lines",
                           (F.col("lines") >= F.coalesce(announced, F.col("last"))).alias("complete"))


class _FileUpserter:
    """foreachBatch sink: stage lines, then upsert every file that became complete, in landing order.

    A file that completes late, or gains lines after it was applied, is applied again together with
    every file that landed after it; an upsert overwrites whole rows, so the table ends as if all files
    had been applied in landing order.
    """

    def __init__(self, spark: SparkSession, table: str, categories: DataFrame, aliases: DataFrame,
                 manifest: DataFrame | None):
        self.spark, self.table = spark, table
        self.categories, self.aliases = categories, aliases
        self.lines = StagedLines(spark, f"{table}_stream/lines", manifest)
        self.applied = f"{table}_stream/applied"

    def _applied(self) -> dict[str, tuple[str, int]]:
        """Landing time and number of lines of every applied file."""
        if not FileSystem(self.spark).exists(self.applied):
            return {}
        latest = (self.spark.read.schema("file_name string, landed_at string, lines long, batch long")
                  .parquet(self.applied).groupBy("file_name")
                  .agg(F.max_by(F.struct("landed_at", "lines"), "batch").alias("last")))
        return {r.file_name: tuple(r.last) for r in latest.collect()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.add(batch, batch_id)
        # Only files with lines in this micro-batch can have become complete: a short list.
        touched = [r["file_name"] for r in batch.select("file_name").distinct().collect()]
        if not touched:
            return
        complete = self.lines.landed(touched).where("complete").collect()
        applied = self._applied()
        fresh = {r.file_name: (str(r.landed_at), r.lines) for r in complete
                 if applied.get(r.file_name) != (str(r.landed_at), r.lines)}
        if not fresh:
            return
        first = min((landed, f) for f, (landed, _) in fresh.items())
        due = fresh | {f: v for f, v in applied.items() if f not in fresh and (v[0], f) > first}
        for name in sorted(due, key=lambda f: (due[f][0], f)):
            rows = clean_files(self.lines.read([name]), [name], self.categories, self.aliases)
            merge_monthly(rows, self.table, order="line_no")
        # Recorded after the last of them: a batch that stops half way is done again as a whole.
        done = [(f, landed, lines, batch_id) for f, (landed, lines) in due.items()]
        stage(self.spark.createDataFrame(
            done, "file_name string, landed_at string, lines long, batch long"), self.applied, "batch")


def upsert_stream(spark: SparkSession, lines_path: str, table: str,
                  categories: DataFrame, aliases: DataFrame, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  manifest: DataFrame | None = None):
    """Starts the stream that keeps the monthly table at `table` current from landed year-to-date
    files. `manifest` (file_name, line_count) tells how many lines a file should have."""
    sink = _FileUpserter(spark, table, categories, aliases, manifest)
    source = read_line_stream(spark, lines_path, max_files_per_trigger)
    query = (year_to_date(source).writeStream
             .foreachBatch(sink).option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def monthly_volume_stream(spark: SparkSession, lines_path: str, aliases: DataFrame,
                          output: str, checkpoint: str, available_now: bool = True):
    """Starts the stream of distinct requests per (year_month, neighborhood); every trigger
    writes the complete current counts as a new folder under `output`."""
    parsed = extracts.parse_lines(year_to_date(read_line_stream(spark, lines_path)),
                                  layouts=(extracts.YEAR_TO_DATE,))
    aliased = apply_aliases(parsed, aliases, "neighborhood")
    keyed = aliased.select(
        year_month(parse_timestamp("created_date")).alias("year_month"),
        strip("neighborhood").alias("neighborhood"),
        strip("case_number").alias("case_number"))
    keyed = keyed.where(F.col("year_month").isNotNull() & F.col("case_number").isNotNull())
    counts = (keyed.dropDuplicates(["year_month", "neighborhood", "case_number"])
              .groupBy("year_month", "neighborhood")
              .agg(F.count(F.lit(1)).alias("distinct_requests")))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed trigger writes a new attempt folder instead of overwriting the old one.
        batch.write.parquet(f"{output}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint))
    query = query.trigger(availableNow=True) if available_now else query
    # The deduplication state holds every (month, neighborhood, case) seen, so it lives in
    # RocksDB (on local disk, checkpointed with the query) instead of executor memory. The
    # setting is fixed into the query's checkpoint when it first starts.
    with _session_conf(spark, {STATE_STORE_CONF: ROCKSDB_PROVIDER}):
        return query.start()


def latest_counts(spark: SparkSession, output: str) -> DataFrame:
    fs = FileSystem(spark)
    batches = sorted(n for n in fs.children(output)
                     if n.startswith("batch=") and fs.exists(f"{output}/{n}/_SUCCESS"))
    if not batches:
        return spark.createDataFrame(
            [], "year_month string, neighborhood string, distinct_requests bigint")
    return spark.read.parquet(f"{output}/{batches[-1]}")


def stream_extract_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs the upsert stream over the landed lines until they are all applied and returns the
    stored table."""
    from civicpulse.plans.table_jobs import stored_rows
    from civicpulse.session import new_work_dir
    from civicpulse.sources.tables import (read_aliases, read_categories, read_requests,
                                           read_table, table_path)
    work = new_work_dir(spark, "stream-upsert")
    table = f"{work}/service_requests"
    create_monthly(stored_rows(read_requests(spark, sf_dir)), table)
    q = upsert_stream(spark, table_path(sf_dir, "request_lines"), table,
                      read_categories(spark, sf_dir), read_aliases(spark, sf_dir),
                      f"{work}/checkpoint", manifest=read_table(spark, sf_dir, "file_manifest"))
    q.awaitTermination()
    return read_monthly(spark, table).select(*REQUEST_FIELDS)


def stream_monthly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    from civicpulse.session import new_work_dir
    from civicpulse.sources.tables import read_aliases, table_path
    work = new_work_dir(spark, "stream-volume")
    q = monthly_volume_stream(spark, table_path(sf_dir, "request_lines"),
                              read_aliases(spark, sf_dir), f"{work}/counts",
                              f"{work}/checkpoint")
    q.awaitTermination()
    out = latest_counts(spark, f"{work}/counts")
    return out.select("year_month", "neighborhood",
                      F.col("distinct_requests").cast("bigint"))

