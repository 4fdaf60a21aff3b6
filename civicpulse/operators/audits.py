"""Data-quality audits of landed extracts and of the stored table.

Per-key counts are computed as aggregates and joined back (never as windows over a whole file
or key), so a file or key holding a large share of rows is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.config import DEFAULTS, GRAFFITI_CATEGORY, ServiceArea
from civicpulse.functions import (inside_area, month_ends_between, parse_number,
                                  parse_timestamp)
from civicpulse.session import stored

ENTITY_DIMS = ("department", "division", "neighborhood")


def duplicate_case_rows(parsed: DataFrame) -> DataFrame:
    """Every line whose case number (exactly as written) occurs on two or more lines."""
    keyed = parsed.where(F.col("case_number").isNotNull())
    counts = (keyed.groupBy("case_number").agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") >= 2))
    return keyed.join(counts, "case_number").select(
        "file_name", "line_no", "case_number", F.col("occurrences").cast("bigint"))


def invalid_date_counts(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(parse_timestamp("created_date").isNull()).cast("bigint").alias("null_created"),
        F.count_if(parse_timestamp("closed_date").isNull()).cast("bigint").alias("null_closed"))


def outside_box_rows(parsed: DataFrame, area: ServiceArea = DEFAULTS.area) -> DataFrame:
    rows = parsed.select("file_name", "line_no", "case_number",
                         parse_number("latitude").alias("latitude"),
                         parse_number("longitude").alias("longitude"))
    out = rows.where(~inside_area("latitude", "longitude", area))
    per_file = out.groupBy("file_name").agg(F.count(F.lit(1)).cast("bigint").alias("file_count"))
    return out.join(stored(per_file, "file-counts"), "file_name")


def unmapped_case_types(parsed: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct raw case types left uncategorised by the exact lookup and the graffiti rule."""
    typed = parsed.where(F.col("case_type").isNotNull())
    keys = categories.select("case_type").distinct()
    unmapped = (typed.join(keys, "case_type", "left_anti")
                .where(~F.col("case_type").rlike("(?i)" + GRAFFITI_CATEGORY.lower())))
    return unmapped.groupBy("case_type").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def column_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column in table order, its type and non-null count (one scan)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                                 F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                                 F.col(f"_nn{i}").alias("non_null"))
                        for i, c in enumerate(cols)])
    return agg.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("rows").cast("bigint"), F.col("non_null").cast("bigint"))


def refresh_checks(requests: DataFrame, spike_ratio: float = DEFAULTS.spike_ratio) -> DataFrame:
    """Per calendar month from the first to the last created month: volume, missing months,
    negative durations and month-over-month spikes or drops."""
    r = requests.where(F.col("created_date").isNotNull()).select(
        F.last_day(F.to_date("created_date")).alias("ds"),
        (F.col("closed_date") < F.col("created_date")).alias("neg"))
    per_month = r.groupBy("ds").agg(F.count(F.lit(1)).alias("requests"),
                                    F.count_if(F.col("neg")).alias("negative_durations"))
    span = per_month.agg(F.min("ds").alias("a"), F.max("ds").alias("b"))
    cal = span.select(F.explode(month_ends_between("a", "b")).alias("ds"))
    m = cal.join(per_month, "ds", "left").select(
        "ds", F.coalesce("requests", F.lit(0)).cast("bigint").alias("requests"),
        F.coalesce("negative_durations", F.lit(0)).cast("bigint").alias("negative_durations"))
    # The calendar has one row per month, so a global ordering window over it is small.
    prev = F.lag("requests").over(Window.orderBy("ds"))
    ratio = F.when(prev > 0, F.col("requests") / prev)
    m = m.withColumns({"missing": F.col("requests") == 0, "ratio": ratio})
    flag = (F.when(F.col("missing"), "missing")
            .when(F.col("ratio") >= spike_ratio, "spike")
            .when(F.col("ratio") <= 1.0 / spike_ratio, "drop"))
    return m.select(F.date_format("ds", "yyyy-MM").alias("year_month"), "requests", "missing",
                    "negative_durations", "ratio", flag.alias("flag"))


def _entity_years(requests: DataFrame, dims=ENTITY_DIMS) -> DataFrame:
    r = requests.where(F.col("created_date").isNotNull()).withColumn("_y", F.year("created_date"))
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value"))
                      for d in dims])
    return r.select("_y", F.inline(pairs)).where(F.col("value").isNotNull())


def new_entities(requests: DataFrame, year: int = DEFAULTS.entity_boundary_year) -> DataFrame:
    """Labels (exactly as stored) seen from `year` on and never before it."""
    e = _entity_years(requests).groupBy("dimension", "value").agg(F.min("_y").alias("first"))
    return e.where(F.col("first") >= year).select("dimension", "value")


def retired_entities(requests: DataFrame, year: int = DEFAULTS.entity_boundary_year) -> DataFrame:
    """Labels seen before `year` and never after it (rows of `year` itself are ignored)."""
    e = _entity_years(requests).groupBy("dimension", "value").agg(
        F.min("_y").alias("first"), F.max(F.when(F.col("_y") > year, F.col("_y"))).alias("after"))
    return e.where((F.col("first") < year) & F.col("after").isNull()).select("dimension", "value")
