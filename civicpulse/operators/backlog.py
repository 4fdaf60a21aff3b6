"""Open requests at the end of every month.

Every request is one opening and, once it ends, one closing. Both are counted per month and label
first, with the sum of their creation times; running totals of these small counts then give the
backlog and its mean age, so no request is ever repeated for the months it stays open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import month_end, normalize_label
from civicpulse.functions.temporal import MICROS_PER_DAY, micros_since_epoch

LEVELS = ("department", "neighborhood")


def monthly_changes(requests: DataFrame) -> DataFrame:
    """Openings and closings per level, item and month end, with summed creation times."""
    created = F.col("created_date")
    # A request closed before it was made ends when it was made.
    ended = F.when(F.col("closed_date").isNotNull(), F.greatest(created, F.col("closed_date")))
    micros = micros_since_epoch("created_date").cast("decimal(20,0)")
    events = F.array(
        F.struct(month_end(created).alias("ds"), F.lit(1).alias("opened"), F.lit(0).alias("closed"),
                 micros.alias("micros")),
        F.struct(month_end(ended).alias("ds"), F.lit(0).alias("opened"), F.lit(1).alias("closed"),
                 (-micros).cast("decimal(20,0)").alias("micros")))
    sums = [F.sum(c).alias(c) for c in ("opened", "closed", "micros")]
    counted = (requests.where(created.isNotNull()).select(*LEVELS, F.inline(events))
               .where(F.col("ds").isNotNull()).groupBy(*LEVELS, "ds").agg(*sums)
               .withColumns({c: normalize_label(c) for c in LEVELS}))
    level = F.lit("citywide")
    item = F.lit("ALL")
    for name in LEVELS:
        level = F.when(F.grouping(name) == 0, F.lit(name)).otherwise(level)
        item = F.when(F.grouping(name) == 0, F.col(name)).otherwise(item)
    return (counted.groupingSets([["ds"], *[[name, "ds"] for name in LEVELS]], *LEVELS, "ds")
            .agg(*sums, level.alias("level"), item.alias("item"))
            .select("level", "item", "ds", "opened", "closed", "micros"))


def open_backlog_by_month(requests: DataFrame) -> DataFrame:
    """Per level, item and month: requests opened and closed, still open at its end, and the mean
    age of those in days (null if there are none).

    Months run from an item's first request to the table's last one, quiet months included. Rows
    without a created date don't count; repeated rows do.
    """
    last = requests.select(month_end(F.max("created_date"))).scalar()
    item = Window.partitionBy("level", "item")
    changes = monthly_changes(requests).withColumn("first", F.min("ds").over(item))
    months = (changes.select("level", "item", "first").distinct()
              .select("level", "item", F.explode(F.sequence(
                  F.trunc("first", "month"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
              .select("level", "item", F.last_day("month").alias("ds")))
    so_far = item.orderBy("ds")
    running = (months.join(changes.drop("first"), ["level", "item", "ds"], "left")
               .na.fill(0, ["opened", "closed"])
               .withColumns({
                   "open_at_end": F.sum(F.col("opened") - F.col("closed")).over(so_far),
                   "created_sum": F.sum("micros").over(so_far)}))
    end = F.datediff(F.date_add("ds", 1), F.lit("1970-01-01").cast("date")).cast("decimal(20,0)")
    age = end * F.lit(MICROS_PER_DAY) * F.col("open_at_end") - F.col("created_sum")
    return running.select(
        "level", "item", "ds", "opened", "closed", "open_at_end",
        F.when(F.col("open_at_end") > 0,
               age.cast("double") / F.col("open_at_end") / F.lit(float(MICROS_PER_DAY)))
        .alias("mean_age_days"))
