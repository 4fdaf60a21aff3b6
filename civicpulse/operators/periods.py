"""Resolution times of any range of months, from small monthly summaries.

A summary holds counts, sums and a quantile sketch (KLL; Karnin, Lang and Liberty, 2016). Sketches of
several months merge into one with the same error bound, so any range is answered without the requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import normalize_label, resolution_days, year_month

PERIOD_DIMS = ("department", "category", "neighborhood")
# Keeps the rank error of quantiles below half a percent.
SKETCH_SIZE = 1024


def monthly_summaries(requests: DataFrame) -> DataFrame:
    """One row per created month, dim and item: requests, resolved ones, the sum and the largest of their
    days, and a sketch of the days."""
    rows = requests.where("created_date is not null").select(
        year_month("created_date").alias("month"), resolution_days().alias("days"), *PERIOD_DIMS)
    # Labels are grouped as they are stored, and only the summaries are normalised and merged.
    g = rows.groupingSets([["month"], *(["month", d] for d in PERIOD_DIMS)], "month", *PERIOD_DIMS).agg(
        F.count("*").alias("requests"), F.count("days").alias("resolved"), F.sum("days").alias("sum_days"),
        F.max("days").alias("max_days"), F.kll_sketch_agg_bigint("days", SKETCH_SIZE).alias("sketch"),
        *(F.grouping(d).alias(f"_{d}") for d in PERIOD_DIMS))
    dim, item = F.lit("citywide"), F.lit("ALL")
    for d in PERIOD_DIMS:
        here = F.col(f"_{d}") == 0
        dim, item = F.when(here, d).otherwise(dim), F.when(here, normalize_label(d)).otherwise(item)
    return merged(g.withColumns({"dim": dim, "item": item}), "month", "dim", "item")


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """Summaries united per `keys`."""
    return summaries.groupBy(*keys).agg(
        F.sum("requests").alias("requests"), F.sum("resolved").alias("resolved"),
        F.sum("sum_days").alias("sum_days"), F.max("max_days").alias("max_days"),
        F.kll_merge_agg_bigint(F.when(F.col("resolved") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"))


def period_report(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Counts, mean, median, 90th percentile and maximum of resolution days from month `first` to `last`
    ('yyyy-MM'), both included."""
    m = merged(summaries.where(F.col("month").between(first, last)), "dim", "item")
    some = F.col("resolved") > 0

    def quantile(q: float):
        return F.when(some, F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))).cast("double")

    return m.select("dim", "item", "requests", "resolved",
                    F.try_divide("sum_days", "resolved").alias("mean_days"), "max_days",
                    quantile(0.5).alias("median_days"), quantile(0.9).alias("p90_days"))
