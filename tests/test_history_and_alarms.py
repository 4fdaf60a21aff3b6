"""Version history and overdue alarms, on made-up rows and with files that arrive in pieces."""

import datetime as dt
import uuid

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from civicpulse.operators import history
from civicpulse.operators.marts import sla_thresholds
from civicpulse.operators.view import request_facts
from civicpulse.sources.tables import  read_lines
from civicpulse.streaming.overdue import service_levels, stream_overdue_alarms

DAY = dt.datetime(2025, 1, 1)
ROWS = ("case_number string, created_date timestamp_ntz, closed_date timestamp_ntz, resolution_days bigint, "
        "neighborhood string, department string, division string, case_type string, category string, "
        "latitude double, longitude double, file_name string, line_no int, valid_from timestamp_ntz")


def day(n):
    return DAY + dt.timedelta(days=n)


def row(case, file, closed=None, line=7, hood="Elm", created=0):
    return (case, day(created), closed and day(closed), closed, hood, "Works", None, "Pothole", "roads", 29.7, -95.4,
            f"f{file}", line, day(10 * file))


def _history(spark, rows):
    """Files applied one after the other."""
    rows = spark.createDataFrame(rows, ROWS)
    known = rows.limit(0).drop("line_no")
    for file in sorted({r.file_name for r in rows.select("file_name").collect()}):
        known = known.unionByName(history.opened_versions(known, rows.where(F.col("file_name") == file)))
    return history.version_history(known)


def test_versions_open_when_a_value_changes(spark):
    rows = [row("reopened", 1, 5), row("reopened", 2), row("reopened", 3, 5), row("same", 1), row("same", 3),
            row("twice", 1, line=9, hood="Oak"), row("twice", 1, line=8), row("", 1), row(None, 2)]
    found = _history(spark, rows).orderBy("case_number", "version").collect()
    assert [(r.case_number, r.version, r.valid_from, r.valid_to) for r in found] == [
        ("reopened", 1, day(10), day(20)), ("reopened", 2, day(20), day(30)), ("reopened", 3, day(30), None),
        ("same", 1, day(10), None), ("twice", 1, day(10), None)]
    assert found[-1].neighborhood == "Oak"


@pytest.mark.parametrize("sla,want", [
    # Due between landings; due before the first landing; due exactly when a file says it is closed.
    (15.5, {"open": 15.5, "closed later": 15.5}), (2.0, {"open": 10, "closed later": 10, "open again": 10}),
    (20.0, {"open": 20, "open again": 30}), (31.0, {})])
def test_each_case_alarms_at_the_first_overdue_moment(spark, sla, want):
    rows = [row("open", 1), row("open", 3), row("closed later", 1), row("closed later", 2, 19),
            row("closed", 1, 9), row("open again", 1), row("open again", 2, 12), row("open again", 3)]
    want = dict(want) if sla != 15.5 else {**want, "open again": 15.5}
    thresholds = spark.createDataFrame([("Roads", sla), ("Other", 1.0)], "category string, sla_days double")
    found = history.overdue_alarms(_history(spark, rows), thresholds, day(30)).collect()
    assert {r.case_number: r.alarm_at for r in found} == {case: day(at) for case, at in want.items()}
    assert all(r.deadline == day(sla) and r.category == "Roads" for r in found)


def test_service_levels_are_counted_by_category_alone(spark):
    rows = [(c, f"type {i}", day(0), day(i)) for c in ("Roads", " Water") for i in range(9)]
    requests = spark.createDataFrame(
        [(*r, "a", "b", "c") for r in rows], "category string, case_type string, created_date timestamp_ntz, "
        "closed_date timestamp_ntz, neighborhood string, department string, division string")
    found = service_levels(requests)
    assert rows_of_spark(found) == rows_of_spark(sla_thresholds(request_facts(requests))) and found.count() == 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(category" in plan and "hashpartitioning(neighborhood" not in plan
