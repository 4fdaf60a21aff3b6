"""Backlog, refresh changes, recurring issues and file completeness, on rows made up for these tests."""

import datetime as dt
import math
import random
import uuid

import pytest
from pyspark.sql import functions as F

from civicpulse.operators.backlog import open_backlog_by_month
from civicpulse.operators.changes import change_report
from civicpulse.operators.recurrence import meeting_cells, recurring_issue_hotspots
from civicpulse.session import new_work_dir
from civicpulse.sources.tables import (REQUEST_SCHEMA, read_lines,
                                       )
from civicpulse.streaming.file_watch import FileWatch, watch_files


def request(case, created, closed=None, hood="Elm", case_type="Pothole", lat=29.7, lon=-95.4):
    def when(text):
        return text and dt.datetime.fromisoformat(text)
    return (case, when(created), when(closed), hood, "Works", None, case_type, "Roads", lat, lon)


def test_backlog_counts_what_is_open_when_a_month_ends(spark):
    rows = [request("1", "2024-01-30", "2024-02-01"), request("2", "2024-01-31", "2024-01-01"),
            request("3", "2024-02-28"), request("4", "2024-04-30", hood=None), request("5", None)]
    got = open_backlog_by_month(spark.createDataFrame(rows, REQUEST_SCHEMA))
    city = {str(r.ds)[:7]: tuple(r)[3:] for r in got.where("level = 'citywide'").collect()}
    assert city == {"2024-01": (2, 1, 1, 2.0), "2024-02": (1, 1, 1, 2.0),
                    "2024-03": (0, 0, 1, 33.0), "2024-04": (1, 0, 2, (63 + 1) / 2)}
    hoods = got.where("level = 'neighborhood'").groupBy("item").count().collect()
    assert {tuple(r) for r in hoods} == {("Elm", 4), ("None", 1)}


def test_change_report_names_each_kind_once(spark):
    day, later = "2024-01-01", "2024-01-05"
    before = [request("same", day), request("same", day), request("gone", day), request("closed", day),
              request("open again", day, later), request("moved", day), request("one of two", day),
              request("one of two", day, later)]
    now = [request("same", day), request("new", day), request("closed", day, later),
           request("open again", day), request("moved", day, hood="elm"), request("one of two", day)]
    got = change_report(*[spark.createDataFrame(r, REQUEST_SCHEMA) for r in (before, now)])
    assert {(r.case_number, r.change, r.created_date is None) for r in got.collect()} == {
        ("gone", "expired", True), ("new", "added", False), ("closed", "closed", False),
        ("open again", "reopened", False), ("moved", "corrected", False)}


def test_recurring_issues_equal_comparing_all_pairs(spark):
    rng = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = [request(str(rng.randrange(250)), str(start + dt.timedelta(hours=rng.randrange(3000))),
                    hood=rng.choice(["Elm", " ELM", "Oak"]), case_type=rng.choice(["A", "b"]),
                    lat=29.7 + rng.random() * 0.004, lon=-95.4 + rng.random() * 0.004)
            for _ in range(300)]
    rows += [request("x", "2024-01-02", lat=None), request("y", "2024-01-02", lon=float("nan"))]

    def metres(a, b):
        p, q = math.radians(a[8]), math.radians(b[8])
        h = (math.sin((q - p) / 2) ** 2
             + math.cos(p) * math.cos(q) * math.sin(math.radians(b[9] - a[9]) / 2) ** 2)
        return 2 * 6_371_000 * math.asin(math.sqrt(h))

    cases, repeats = {}, {}
    for r in rows[:300]:
        key = (r[3].strip().title(), r[6].title())
        cases.setdefault(key, set()).add(r[0])
        if any(o[0] != r[0] and o[6] == r[6] and dt.timedelta(0) < r[1] - o[1] <= dt.timedelta(days=30)
               and metres(r, o) <= 100 for o in rows[:300]):
            repeats.setdefault(key, set()).add(r[0])
    got = recurring_issue_hotspots(spark.createDataFrame(rows, REQUEST_SCHEMA)).collect()
    assert {(r.neighborhood, r.case_type): (r.requests, r.repeats) for r in got} == {
        k: (len(cases[k]), len(v)) for k, v in repeats.items()}
    assert recurring_issue_hotspots(spark.createDataFrame([], REQUEST_SCHEMA)).count() == 0


def test_files_are_released_once_when_their_last_line_arrives(spark):
    work = new_work_dir(spark, "watch-test")
    manifest = spark.createDataFrame(
        [("a", 33_000), ("b", 13), ("late", 5)], "file_name string, line_count long")
    watch = FileWatch(spark, f"{work}/state", manifest)

    def deliver(name, first, last):
        (spark.range(first, last + 1).select(
            F.col("id").alias("line_id"), F.lit(name).alias("file_name"),
            F.col("id").cast("int").alias("line_no"), F.lit(b"x").alias("line"),
            F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz").alias("landed_at"))
         .coalesce(1).write.mode("append").parquet(f"{work}/lines"))

    def status():
        watch_files(spark, f"{work}/lines", watch, f"{work}/ck").awaitTermination()
        return {r.file_name: tuple(r)[1:] for r in watch.status().collect()}

    deliver("a", 1, 32_990)
    deliver("b", 2, 20)
    deliver("c", 1, 3)
    assert status() == {"a": (33_000, 32_990, 10, "incomplete"), "b": (13, 19, 1, "incomplete"),
                        "c": (None, 3, None, "unannounced"), "late": (5, 0, 5, "not_landed")}
    assert watch.released() == []
    deliver("a", 32_980, 33_000)
    assert status()["a"] == (33_000, 33_000, 0, "complete")
    deliver("a", 1, 10)
    deliver("b", 1, 1)
    assert status()["b"] == (13, 20, 0, "complete")
    assert sorted(watch.released()) == ["a", "b"]


def test_near_rows_meet_in_one_cell_with_few_copies(spark):
    rows = spark.range(36).selectExpr(
        "cast(id as string) as case_number", "'Pothole' as case_type", "id % 6 - 3 as x", "id div 6 - 3 as y",
        "0L as t", "0D as latitude", "0D as longitude", "id as at")
    later, earlier = meeting_cells(rows)
    assert (later.count(), earlier.count()) == (2 * 36, 4 * 36)
    met = later.join(earlier, ["case_type", "x", "y", "t"]).groupBy("case_number", "other").count().collect()
    assert all(r["count"] == 1 for r in met)
    near = {(str(a), str(b)) for a in range(36) for b in range(36)
            if abs(a % 6 - b % 6) < 2 and abs(a // 6 - b // 6) < 2}
    assert near <= {(r.case_number, r.other) for r in met}
