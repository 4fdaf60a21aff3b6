"""What changed between two states of the request table, case by case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.sources.tables import REQUEST_COLUMNS


def change_report(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per case that has no row now, or has a row now that equals none of its rows before.

    `change` is 'expired' (no row now), 'added' (no row before), 'closed' (closed now, open in every
    row before), 'reopened' (the opposite) or 'corrected'. The dates are those of the row now. Equal
    rows are folded by the first aggregate, so repeated copies of a case cost nothing later.
    """
    sides = (before.select(*REQUEST_COLUMNS, F.lit(True).alias("old"))
             .unionByName(now.select(*REQUEST_COLUMNS, F.lit(False).alias("old"))))
    rows = sides.groupBy(*REQUEST_COLUMNS).agg(
        F.bool_or("old").alias("old"), F.bool_or(~F.col("old")).alias("new"))
    is_open = F.col("closed_date").isNull()
    dates = F.struct("created_date", "closed_date")
    cases = rows.groupBy("case_number").agg(
        F.bool_or("old").alias("known"), F.bool_or("new").alias("present"),
        F.bool_and(F.when(F.col("old"), is_open)).alias("was_open"),
        F.bool_and(F.when(F.col("old"), ~is_open)).alias("was_closed"),
        F.max(F.when(F.col("new") & ~F.col("old"), dates)).alias("row"))
    closed = F.col("row.closed_date")
    change = (F.when(~F.col("present"), "expired").when(~F.col("known"), "added")
              .when(closed.isNotNull() & F.col("was_open"), "closed")
              .when(closed.isNull() & F.col("was_closed"), "reopened").otherwise("corrected"))
    return (cases.where(~F.col("present") | F.col("row").isNotNull())
            .select("case_number", change.alias("change"), "row.created_date", "row.closed_date"))
