"""Requests that repeat a recent, nearby request of the same type."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import normalize_label
from civicpulse.functions.temporal import MICROS_PER_DAY, micros_since_epoch
from civicpulse.session import stored

EARTH_METRES = 6_371_000.0


def _distance(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres (haversine)."""
    half_lat = F.radians(F.col(lat2) - F.col(lat1)) / 2
    half_lon = F.radians(F.col(lon2) - F.col(lon1)) / 2
    h = (F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
         * F.pow(F.sin(half_lon), 2))
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * 2 * EARTH_METRES


def meeting_cells(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """`rows` as later ones, and as the earlier ones that they may repeat, each with the cells to meet in.

    x and y count half cells, each wider than the distance, so a match lies in a row's own cell or the one
    on its nearer side. Later rows are repeated for that neighbour in x, earlier ones for those in y and
    time: two near rows meet in exactly one cell, with few copies of either.
    """
    def cell(c: str) -> Column:
        return F.shiftright(c, 1)

    # The nearer side of an even half is the cell before, of an odd one the next.
    def cells(c: str) -> Column:
        return F.explode(F.array(F.shiftright(F.col(c) - 1, 1), F.shiftright(F.col(c) + 1, 1)))

    earlier = (rows.select(F.col("case_number").alias("other"), "case_type", "x", "y", "t",
                           F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"),
                           F.col("at").alias("at2")).distinct()
               .withColumn("x", cell("x")).withColumn("y", cells("y"))
               .withColumn("t", F.explode(F.array("t", F.col("t") + 1))))
    return rows.withColumn("x", cells("x")).withColumn("y", cell("y")), earlier


def recurring_issue_hotspots(requests: DataFrame, metres: float = 100.0, days: int = 30) -> DataFrame:
    """Per neighborhood and case type with any repeats: cases, repeats and their share in percent.

    A row repeats an earlier row of another case with the same type if that is at most `days` older and
    `metres` away. Places are cut into cells by the distance and times into spans as long as the limit, so
    a row looks only into neighbouring cells, and the search for a row ends with the first match. Rows
    without a created date or coordinates are left out.
    """
    span = days * MICROS_PER_DAY
    rows = requests.where(
        F.col("created_date").isNotNull() & F.col("latitude").isNotNull() & ~F.isnan("latitude")
        & F.col("longitude").isNotNull() & ~F.isnan("longitude")).select(
        "case_number", normalize_label("neighborhood").alias("neighborhood"),
        normalize_label("case_type").alias("case_type"), "latitude", "longitude",
        micros_since_epoch("created_date").alias("at"))
    # Slightly wider than the distance, so that rounding can't push a match two cells away.
    step = math.degrees(metres / EARTH_METRES) * 1.001
    widest = rows.agg(F.max(F.abs("latitude"))).first()[0]
    # A degree of longitude is shortest at the highest latitude.
    lon_step = step / max(math.cos(math.radians(min(widest or 0.0, 89.9))), 1e-3)
    rows = stored(rows.withColumns({
        "x": F.floor(F.col("longitude") / lon_step), "y": F.floor(F.col("latitude") / step),
        "t": F.floor(F.col("at") / span)}), "located")

    later, earlier = meeting_cells(rows)
    repeats = later.join(earlier, (
        (later["case_type"] == earlier["case_type"]) & (later["x"] == earlier["x"])
        & (later["y"] == earlier["y"]) & (later["t"] == earlier["t"])
        & (F.col("other") != F.col("case_number")) & (F.col("at2") < F.col("at"))
        & (F.col("at") - F.col("at2") <= span)
        & (_distance("latitude", "longitude", "lat2", "lon2") <= metres)), "left_semi")
    group = ["neighborhood", "case_type"]
    cases = rows.groupBy(*group).agg(F.count_distinct("case_number").alias("requests"))
    repeated = repeats.groupBy(*group).agg(F.count_distinct("case_number").alias("repeats"))
    return cases.join(repeated, group).select(
        *group, "requests", "repeats",
        (F.lit(100.0) * F.col("repeats") / F.col("requests")).alias("repeat_pct"))
