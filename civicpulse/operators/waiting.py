"""How long people wait: closure times that count open requests too, and waits compared for the same
mix of requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import normalize_label, resolution_days

CLOSURE_LEVELS = ("department", "category", "neighborhood")


def closure_time(requests: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Days until requests are closed, citywide and per department, category and neighborhood, by the
    product-limit estimator (Kaplan and Meier, 1958).

    Requests still open at `as_of` count as long as they were watched, so a group with many old open
    requests doesn't look fast. Rows are first counted per labels and days, so a large group reaches
    the windows as one row per day.
    """
    known = requests.where(F.col("created_date") <= F.lit(as_of)).withColumn("_as_of", F.lit(as_of))
    closed = F.coalesce(F.col("closed_date") <= F.col("_as_of"), F.lit(False))
    days = F.when(closed, F.greatest(resolution_days(), F.lit(0))).otherwise(
        resolution_days("created_date", "_as_of"))
    counted = (known.groupBy(*CLOSURE_LEVELS, days.alias("days"))
               .agg(F.count("*").alias("n"), F.count_if(closed).alias("closed")))
    labels = {"citywide": F.lit("ALL"), **{c: normalize_label(c) for c in CLOSURE_LEVELS}}
    items = [F.struct(F.lit(level).alias("level"), item.alias("item")) for level, item in labels.items()]
    per_day = (counted.select("days", "n", "closed", F.inline(F.array(*items)))
               .groupBy("level", "item", "days").agg(F.sum("n").alias("n"), F.sum("closed").alias("closed")))
    group = Window.partitionBy("level", "item")
    watched = F.sum("n").over(group.orderBy(F.desc("days")))
    still = per_day.withColumn("_stay", 1 - F.col("closed") / watched)
    so_far = group.orderBy("days")
    # The product of shares, as a sum of logarithms; once nobody stays open it is 0.
    left = F.when(F.min("_stay").over(so_far) <= 0, 0.0).otherwise(
        F.exp(F.sum(F.ln(F.when(F.col("_stay") > 0, F.col("_stay")))).over(so_far)))

    def closed_within(d: int):
        return (100 * (1 - F.coalesce(F.min(F.when(F.col("days") <= d, F.col("_left"))), F.lit(1.0)))
                ).alias(f"pct_closed_{d}")

    return still.withColumn("_left", left).groupBy("level", "item").agg(
        F.sum("n").alias("requests"), F.sum(F.col("n") - F.col("closed")).alias("still_open"),
        F.min(F.when(F.col("_left") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        closed_within(3), closed_within(30))


def wait_for_same_mix(facts: DataFrame) -> DataFrame:
    """Mean resolution days of every neighborhood beside the days that its requests would have taken at
    the citywide mean of their case types."""
    pairs = (facts.where("days is not null").groupBy("neighborhood", "case_type")
             .agg(F.sum("n").alias("n"), F.sum(F.col("days") * F.col("n")).alias("days")))
    everywhere = Window.partitionBy("case_type")
    expected = F.col("n") * F.sum("days").over(everywhere) / F.sum("n").over(everywhere)
    return (pairs.withColumn("expected", expected).where("neighborhood != 'None'")
            .groupBy("neighborhood").agg(
                F.sum("n").alias("resolved"), (F.sum("days") / F.sum("n")).alias("mean_days"),
                (F.sum("expected") / F.sum("n")).alias("expected_days"))
            .withColumn("excess_days", F.col("mean_days") - F.col("expected_days")))
