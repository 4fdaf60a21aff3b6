"""Every state that requests have had in successive year-to-date files.

A file opens a new version of a request when its row differs from the version known before. Only opened
versions are kept; how long each held, and its number, follow from the next one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import normalize_label
from civicpulse.functions.temporal import add_days
from civicpulse.operators.cleaning import REQUEST_FIELDS

VALUES = REQUEST_FIELDS[1:]
_ORDER = ("valid_from", "file_name")


def opened_versions(known: DataFrame, rows: DataFrame) -> DataFrame:
    """Those of a file's cleaned `rows` (with `file_name`, `line_no` and the landing time `valid_from`)
    that differ from the latest version in `known`. The last line of a case counts; rows without a case
    number don't."""
    latest = known.groupBy("case_number").agg(
        F.max_by(F.struct(*VALUES), F.struct(*_ORDER)).alias("_known"))
    mine = (rows.where("case_number != ''").groupBy("case_number", *_ORDER)
            .agg(F.max_by(F.struct(*VALUES), "line_no").alias("_row")))
    return (mine.join(latest, "case_number", "left").where(~F.col("_known").eqNullSafe(F.col("_row")))
            .select("case_number", *_ORDER, "_row.*"))


def version_history(opened: DataFrame) -> DataFrame:
    """Versions with their number, and the time span in which each was the known one."""
    case = Window.partitionBy("case_number").orderBy(*_ORDER)
    return opened.select("case_number", F.row_number().over(case).alias("version"), "valid_from",
                         F.lead("valid_from").over(case).alias("valid_to"), *VALUES)


def overdue_alarms(history: DataFrame, thresholds: DataFrame, now: dt.datetime) -> DataFrame:
    """The first moment, up to `now`, at which each case was known to be open past its category's
    service level: `sla_days` of `thresholds`, by normalised category. A version counts until the next
    one begins."""
    due = (history.where("closed_date is null").withColumn("category", normalize_label("category"))
           .join(thresholds, "category")
           .withColumn("deadline", add_days("created_date", "sla_days"))
           .withColumn("alarm_at", F.greatest("valid_from", "deadline"))
           # Null deadlines would let greatest() fall back to the landing time.
           .where("deadline is not null and (valid_to is null or alarm_at < valid_to)"))
    return (due.where(F.col("alarm_at") <= F.lit(now)).groupBy("case_number")
            .agg(F.min_by(F.struct("category", "deadline", "alarm_at"), F.struct("alarm_at", "version"))
                 .alias("_first"))
            .select("case_number", "_first.*"))
