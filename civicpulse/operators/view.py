"""The request table as the reports read it.

Two shapes:

* ``analytic_view`` keeps one row per stored request, with normalised labels, resolution days
  and calendar columns. It is the public view.
* ``request_facts`` is what the marts aggregate from. It first counts requests per distinct
  combination of raw labels, created month and resolution days (a hash aggregate that Spark
  combines map-side, so a hot case type or neighborhood never reaches one task as raw rows),
  then normalises the labels of the counted table, which stops growing once combinations repeat.
  Every mart then sums the weight ``n``
  and uses frequency-weighted exact percentiles, so results equal those over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.config import LABEL_COLUMNS
from civicpulse.functions import (month_end, month_name, normalize_label, resolution_days,
                                  year_month)

FACT_LABELS = LABEL_COLUMNS


def analytic_view(requests: DataFrame) -> DataFrame:
    """One row per stored row: labels normalised, resolution days and calendar columns added."""
    created = F.col("created_date")
    return requests.select(
        "case_number", "created_date", "closed_date",
        resolution_days().alias("resolution_days"),
        *[normalize_label(c).alias(c) for c in LABEL_COLUMNS],
        "latitude", "longitude",
        F.year(created).alias("year"),
        F.month(created).alias("month_num"),
        month_name(created).alias("month_name"),
        year_month(created).alias("year_month"),
        month_end(created).alias("ds"),
    )


def request_facts(requests: DataFrame, labels=FACT_LABELS) -> DataFrame:
    """Weighted facts: normalised `labels`, ``ds`` (created month end, null when the created
    date is), ``days`` (resolution days) and ``n`` (number of stored rows)."""
    raw = requests.select(*labels, month_end("created_date").alias("ds"),
                          resolution_days().alias("days"))
    counted = raw.groupBy(*labels, "ds", "days").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(*[normalize_label(c).alias(c) for c in labels], "ds", "days", "n")


def with_month_columns(facts: DataFrame) -> DataFrame:
    """Adds month_name, month_num, year and year_month derived from ``ds``."""
    ds = F.col("ds")
    return facts.withColumns({
        "month_name": month_name(ds),
        "month_num": F.month(ds),
        "year": F.year(ds),
        "year_month": year_month(ds),
    })


# Weighted aggregate helpers over request_facts.
def rows() -> F.Column:
    return F.sum("n")


def resolved_rows() -> F.Column:
    return F.coalesce(F.sum(F.when(F.col("days").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")


def mean_days() -> F.Column:
    return F.try_divide(F.sum(F.col("days") * F.col("n")).cast("double"),
                        F.sum(F.when(F.col("days").isNotNull(), F.col("n"))))


def quantile_days(q: float) -> F.Column:
    """Exact quantile with linear interpolation between order statistics, null without days."""
    return F.percentile(F.col("days"), F.lit(q), F.col("n"))


def median_days() -> F.Column:
    return quantile_days(0.5)


def share_pct(condition: F.Column, among: F.Column | None = None) -> F.Column:
    """100 * (weighted rows meeting `condition`) / (weighted rows meeting `among`)."""
    base = F.lit(True) if among is None else among
    hit = F.sum(F.when(base & F.coalesce(condition, F.lit(False)), F.col("n")).otherwise(0))
    tot = F.sum(F.when(base, F.col("n")).otherwise(0))
    return F.try_divide(hit.cast("double") * F.lit(100.0), F.when(tot > 0, tot))
