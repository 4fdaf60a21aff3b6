"""Alarms for requests that are still open when their service level runs out, raised as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicpulse.operators.history import overdue_alarms
from civicpulse.operators.marts import sla_thresholds
from civicpulse.operators.view import request_facts
from civicpulse.plans.table_jobs import add_to_history, read_history
from civicpulse.session import new_work_dir, stored
from civicpulse.sources.files import FileSystem
from civicpulse.sources.tables import (read_aliases, read_categories, read_requests, read_table,
                                       table_path)
from civicpulse.streaming.extract_stream import StagedLines, read_line_stream, stage, year_to_date

ALARM_SCHEMA = "case_number string, category string, deadline timestamp_ntz, alarm_at timestamp_ntz"


class OverdueWatch:
    """foreachBatch sink under `root`: staged lines, the history of request versions, and the alarms
    raised so far, each by the micro-batch that raised it.

    A file counts once it is complete and so are all files seen that landed before it; until then nothing
    is known for certain about the time after it. An alarm once raised stays as it is, so files must begin
    to arrive in landing order. A replayed micro-batch replaces its own alarms.
    """

    def __init__(self, spark: SparkSession, root: str, thresholds: DataFrame, categories: DataFrame,
                 aliases: DataFrame, manifest: DataFrame | None = None):
        self.spark, self.root, self.thresholds = spark, root, thresholds
        self.categories, self.aliases = categories, aliases
        self.lines = StagedLines(spark, f"{root}/lines", manifest)

    def alarms(self) -> DataFrame:
        if not FileSystem(self.spark).exists(f"{self.root}/alarms"):
            return self.spark.createDataFrame([], f"{ALARM_SCHEMA}, batch long")
        return self.spark.read.schema(f"{ALARM_SCHEMA}, batch long").parquet(f"{self.root}/alarms")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.add(batch, batch_id)
        if not FileSystem(self.spark).exists(self.lines.path):
            return
        # One row per landed file.
        files = sorted(self.lines.landed().collect(), key=lambda f: (f.landed_at, f.file_name))
        waiting = next((i for i, f in enumerate(files) if not f.complete), len(files))
        ready = [(f.file_name, f.landed_at, f.lines) for f in files[:waiting]]
        if not ready:
            return
        history = f"{self.root}/history"
        add_to_history(self.lines.read(), ready, self.categories, self.aliases, history)
        due = overdue_alarms(read_history(self.spark, history), self.thresholds, ready[-1][1])
        raised = self.alarms().where(f"batch != {batch_id}").select("case_number")
        new = due.join(raised, "case_number", "left_anti")
        stage(new.selectExpr("*", f"{batch_id}L as batch"), f"{self.root}/alarms", "batch")


def watch_overdue(spark: SparkSession, lines_path: str, watch: OverdueWatch, checkpoint: str,
                  available_now: bool = True, max_files_per_trigger: int | None = None):
    """Starts the stream that raises the alarms of `watch`."""
    query = (year_to_date(read_line_stream(spark, lines_path, max_files_per_trigger)).writeStream
             .foreachBatch(watch).option("checkpointLocation", checkpoint))
    return (query.trigger(availableNow=True) if available_now else query).start()


def service_levels(requests: DataFrame) -> DataFrame:
    """`sla_thresholds` of the requests, counted by category alone: few rows to shuffle."""
    return sla_thresholds(request_facts(requests, ["category"]))


def stream_overdue_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One alarm per request that was open past its category's service level while the files arrived."""
    work = new_work_dir(spark, "overdue")
    watch = OverdueWatch(spark, work, stored(service_levels(read_requests(spark, sf_dir)), "thresholds"),
                         read_categories(spark, sf_dir), read_aliases(spark, sf_dir),
                         read_table(spark, sf_dir, "file_manifest"))
    watch_overdue(spark, table_path(sf_dir, "request_lines"), watch, f"{work}/checkpoint").awaitTermination()
    return watch.alarms().drop("batch")
