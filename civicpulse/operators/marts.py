"""Stored aggregates behind the reports ("marts").

Every function takes weighted request facts (``view.request_facts``: normalised labels, ``ds``,
``days``, weight ``n``) and returns a small aggregate. Roll-up rows ('all' months, city level)
come from grouping sets in the same aggregate, so each mart is one scan with partial
(map-side) aggregation; medians and quantiles are exact, frequency-weighted ``percentile``
aggregates whose buffers hold one count per distinct day value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.config import DEFAULTS
from civicpulse.functions import MONTH_NAMES, round_half_even
from civicpulse.operators.view import (mean_days, median_days, quantile_days, resolved_rows,
                                       rows, share_pct, with_month_columns)
from civicpulse.session import stored

REPORT_DIMS = ("neighborhood", "department", "category")
SUMMARY_DIMS = ("department", "category", "neighborhood")
ITEM_DIMS = ("category", "department", "division")


def known_neighborhoods(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("neighborhood") != F.lit("None"))


def long_by_dim(df: DataFrame, dims: Sequence[str], dim_col: str = "dim",
                item_col: str = "item") -> DataFrame:
    """One row per input row and dim, with the dim's name and value (an unpivot)."""
    pairs = F.array(*[F.struct(F.lit(d).alias(dim_col), F.col(d).alias(item_col)) for d in dims])
    others = [c for c in df.columns]
    return df.select(*others, F.inline(pairs))


def with_all_months(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                    month_col: str = "month_name", all_label: str = "all") -> DataFrame:
    """Aggregate per (keys, month) and per keys alone; the roll-up row gets `all_label`.

    Rows whose month is null (no created date) count only in the roll-up.
    """
    g = df.groupingSets([[*keys, month_col], list(keys)], *keys, month_col).agg(
        *aggs, F.grouping(month_col).alias("_g"))
    g = g.where((F.col("_g") == 1) | F.col(month_col).isNotNull())
    return g.withColumn(month_col, F.when(F.col("_g") == 1, F.lit(all_label))
                        .otherwise(F.col(month_col))).drop("_g")


def rank_within(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
                name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


# ---------------------------------------------------------------------------------------------
# Trends
# ---------------------------------------------------------------------------------------------

def monthly_trend(facts: DataFrame) -> DataFrame:
    """Counts per calendar month, citywide ('city') and per neighborhood ('neigh')."""
    f = with_month_columns(facts).where(F.col("ds").isNotNull())
    g = f.groupingSets([["year_month"], ["neighborhood", "year_month"]],
                       "neighborhood", "year_month").agg(
        rows().alias("count"), F.grouping("neighborhood").alias("_g"))
    return g.select(F.when(F.col("_g") == 1, "city").otherwise("neigh").alias("level"),
                    F.when(F.col("_g") == 0, F.col("neighborhood")).alias("neighborhood"),
                    "year_month", F.col("count").cast("bigint"))


def seasonal_trend(facts: DataFrame) -> DataFrame:
    """Counts per year and month of year, citywide and per neighborhood."""
    f = with_month_columns(facts).where(F.col("ds").isNotNull())
    g = f.groupingSets([["year", "month_num", "month_name"],
                        ["neighborhood", "year", "month_num", "month_name"]],
                       "neighborhood", "year", "month_num", "month_name").agg(
        rows().alias("count"), F.grouping("neighborhood").alias("_g"))
    return g.select(F.when(F.col("_g") == 1, "city").otherwise("neigh").alias("level"),
                    F.when(F.col("_g") == 0, F.col("neighborhood")).alias("neighborhood"),
                    F.col("year").cast("int"), "month_name", F.col("month_num").cast("int"),
                    F.col("count").cast("bigint"))


# ---------------------------------------------------------------------------------------------
# Metrics
# ---------------------------------------------------------------------------------------------

def neighborhood_dimension_counts(facts: DataFrame, dims=ITEM_DIMS) -> DataFrame:
    f = with_month_columns(known_neighborhoods(facts)).where(F.col("ds").isNotNull())
    long = long_by_dim(f.select("neighborhood", "month_name", "n", *dims), dims)
    return (long.groupBy("dim", "item", "neighborhood", "month_name")
            .agg(rows().cast("bigint").alias("count")))


def neighborhood_dimension_counts_all_months(facts: DataFrame, dims=ITEM_DIMS) -> DataFrame:
    f = known_neighborhoods(facts).where(F.col("ds").isNotNull())
    long = long_by_dim(f.select("neighborhood", "n", *dims), dims)
    return long.groupBy("dim", "item", "neighborhood").agg(rows().cast("bigint").alias("count"))


def dimension_totals(facts: DataFrame, dims=ITEM_DIMS) -> DataFrame:
    f = known_neighborhoods(facts)
    long = long_by_dim(f.select("n", *dims), dims)
    agg = long.groupBy("dim", "item").agg(rows().cast("bigint").alias("count"))
    return rank_within(agg, ["dim"], [F.col("count").desc(), F.col("item").asc()])


def neighborhood_totals(facts: DataFrame) -> DataFrame:
    agg = (known_neighborhoods(facts).groupBy("neighborhood")
           .agg(rows().cast("bigint").alias("count")))
    return rank_within(agg, [], [F.col("count").desc(), F.col("neighborhood").asc()])


def distinct_value_lists(facts: DataFrame) -> DataFrame:
    """Sorted distinct values that drive the report filters, one list per name."""
    f = with_month_columns(facts)
    entries = F.array(
        F.struct(F.lit("neighborhood").alias("list_name"), F.col("neighborhood").alias("value"),
                 F.lit(None).cast("int").alias("num")),
        F.struct(F.lit("month_name").alias("list_name"), F.col("month_name").alias("value"),
                 F.lit(None).cast("int").alias("num")),
        F.struct(F.lit("year").alias("list_name"), F.col("year").cast("string").alias("value"),
                 F.col("year").alias("num")),
        F.struct(F.lit("category").alias("list_name"), F.col("category").alias("value"),
                 F.lit(None).cast("int").alias("num")),
        F.struct(F.lit("case_type").alias("list_name"), F.col("case_type").alias("value"),
                 F.lit(None).cast("int").alias("num")),
    )
    long = f.select(F.inline(entries)).where(F.col("value").isNotNull())
    keep = (((F.col("list_name") == "neighborhood") & (F.col("value") != "None")
             & (F.col("value") != ""))
            | F.col("list_name").isin("month_name", "year")
            | (F.col("list_name").isin("category", "case_type") & (F.col("value") != "None")))
    distinct = long.where(keep).groupBy("list_name", "value").agg(F.max("num").alias("num"))
    # Text order is binary (case-sensitive) order of the UTF-8 bytes.
    return rank_within(distinct, ["list_name"],
                       [F.col("num").asc_nulls_last(), F.col("value").cast("binary").asc()],
                       name="position").drop("num")


# ---------------------------------------------------------------------------------------------
# Resolution
# ---------------------------------------------------------------------------------------------

def _resolution_aggs() -> list[Column]:
    return [mean_days().alias("mean_days"), median_days().alias("median_days"),
            F.max("days").alias("max_days"), resolved_rows().alias("volume")]


def resolution_stats_by_month(facts: DataFrame, dims=REPORT_DIMS) -> DataFrame:
    f = with_month_columns(known_neighborhoods(facts)).where(F.col("ds").isNotNull())
    long = long_by_dim(f.select("month_name", "days", "n", *dims), dims)
    return long.groupBy("dim", "item", "month_name").agg(*_resolution_aggs())


def resolution_stats_all_months(facts: DataFrame, dims=REPORT_DIMS) -> DataFrame:
    long = long_by_dim(known_neighborhoods(facts).select("days", "n", *dims), dims)
    agg = long.groupBy("dim", "item").agg(*_resolution_aggs())
    return rank_within(agg, ["dim"], [F.col("mean_days").asc_nulls_last(), F.col("item").asc()])


def citywide_resolution_kpis(facts: DataFrame) -> DataFrame:
    f = with_month_columns(known_neighborhoods(facts))
    return with_all_months(f, [], [mean_days().alias("mean_days"),
                                   median_days().alias("median_days")])


def fastest_slowest_neighborhoods(facts: DataFrame) -> DataFrame:
    f = with_month_columns(known_neighborhoods(facts))
    means = with_all_months(f, ["neighborhood"], [mean_days().alias("mean_days")])
    means = means.where(F.col("mean_days").isNotNull())
    # Lowest mean, then highest mean; a tie goes to the first name in ascending order.
    g = means.groupBy("month_name").agg(
        F.min(F.struct("mean_days", "neighborhood")).alias("lo"),
        F.min(F.struct((-F.col("mean_days")).alias("neg"), F.col("neighborhood"))).alias("hi"))
    return g.select("month_name",
                    F.col("lo.neighborhood").alias("fastest_neighborhood"),
                    F.col("lo.mean_days").alias("fastest_mean_days"),
                    F.col("hi.neighborhood").alias("slowest_neighborhood"),
                    (-F.col("hi.neg")).alias("slowest_mean_days"))


def sla_heatmap(facts: DataFrame, days: int = DEFAULTS.heatmap_days, dims=REPORT_DIMS) -> DataFrame:
    """Percent resolved within `days` per item and month of year, always twelve columns.

    Open cases count as misses; a month without rows is 0.
    """
    f = known_neighborhoods(facts).where(F.col("ds").isNotNull()).withColumn("m", F.month("ds"))
    long = long_by_dim(f.select("m", "days", "n", *dims), dims)
    within = F.coalesce(F.col("days") <= days, F.lit(False))
    cells = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        in_month = F.col("m") == i
        hit = F.sum(F.when(in_month & within, F.col("n")).otherwise(0))
        tot = F.sum(F.when(in_month, F.col("n")).otherwise(0))
        cells.append(F.coalesce(F.try_divide(hit.cast("double") * 100.0, F.when(tot > 0, tot)),
                                F.lit(0.0)).alias(name.lower()))
    return long.groupBy("dim", "item").agg(*cells)


def resolution_trend(facts: DataFrame) -> DataFrame:
    f = known_neighborhoods(facts).where(F.col("ds").isNotNull())
    return (f.groupBy(F.trunc("ds", "month").alias("month"))
            .agg(mean_days().alias("mean_days")))


# ---------------------------------------------------------------------------------------------
# Service levels and summary
# ---------------------------------------------------------------------------------------------

def sla_thresholds(facts: DataFrame, q: float = DEFAULTS.sla_quantile) -> DataFrame:
    """Per category, the q quantile of resolution days over all history, to one decimal."""
    return facts.groupBy("category").agg(
        round_half_even(quantile_days(q), 1).alias("sla_days"))


def with_thresholds(facts: DataFrame, q: float = DEFAULTS.sla_quantile) -> DataFrame:
    """Attach each row's category threshold. The thresholds are stored first: their size is then
    known to be small, and the facts are joined without being shuffled by category."""
    return facts.join(stored(sla_thresholds(facts, q), "thresholds"), "category", "left")


def sla_risk(facts: DataFrame, q: float = DEFAULTS.sla_quantile, dims=SUMMARY_DIMS) -> DataFrame:
    f = with_month_columns(with_thresholds(facts, q))
    f = f.where(F.col("days").isNotNull() & F.col("sla_days").isNotNull())
    long = long_by_dim(f.select("month_name", "days", "sla_days", "n", *dims), dims)
    return with_all_months(long, ["dim", "item"], [
        rows().cast("bigint").alias("cases"),
        share_pct(F.col("days") <= F.col("sla_days")).alias("pct_within")])


def kpi_monthly(facts: DataFrame, q: float = DEFAULTS.sla_quantile) -> DataFrame:
    f = with_month_columns(with_thresholds(facts, q))
    scored = F.col("days").isNotNull() & F.col("sla_days").isNotNull()
    months = F.count_distinct(F.col("year_month"))
    return with_all_months(f, [], [
        rows().cast("bigint").alias("total"),
        median_days().alias("median_days"),
        share_pct(F.col("days") <= F.col("sla_days"), scored).alias("sla_pct"),
        F.try_divide(rows().cast("double"), F.when(months > 0, months)).alias("avg_per_month"),
    ])


def slowest_groups(facts: DataFrame, dims=SUMMARY_DIMS) -> DataFrame:
    f = with_month_columns(facts).where(F.col("days").isNotNull())
    long = long_by_dim(f.select("month_name", "days", "n", *dims), dims)
    return with_all_months(long, ["dim", "item"], [
        median_days().alias("median_days"), rows().cast("bigint").alias("cases")])


def volume_counts(facts: DataFrame, dims=SUMMARY_DIMS) -> DataFrame:
    f = with_month_columns(facts)
    order = ("category", "department", "neighborhood")
    long = long_by_dim(f.select("month_name", "n", *order), [d for d in order if d in dims],
                       dim_col="group_column", item_col="group_value")
    return with_all_months(long, ["group_column", "group_value"],
                           [rows().cast("bigint").alias("count")])


def category_case_types(facts: DataFrame) -> DataFrame:
    pairs = facts.select("category", "case_type").distinct()
    g = pairs.groupBy("category").agg(F.collect_list(F.col("case_type").cast("binary"))
                                      .alias("types"))
    sorted_types = F.transform(F.array_sort("types"), lambda b: b.cast("string"))
    return g.select("category", sorted_types.alias("case_types"),
                    F.size("types").cast("int").alias("n_case_types"))


def citywide_months(facts: DataFrame) -> DataFrame:
    f = facts.where(F.col("ds").isNotNull())
    g = f.groupBy("ds").agg(rows().cast("bigint").alias("count"))
    return g.select(F.date_format("ds", "yyyy-MM").alias("year_month"), "ds", "count")


def headline_stats(facts: DataFrame) -> DataFrame:
    return facts.agg(
        rows().cast("bigint").alias("total_requests"),
        F.count_distinct("ds").cast("bigint").alias("months"),
        F.count_distinct("neighborhood").cast("bigint").alias("neighborhoods"),
        mean_days().alias("mean_days"),
        median_days().alias("median_days"),
    )


def mean_group_size(facts: DataFrame) -> DataFrame:
    """Mean rows per month, neighborhood, department, division and category."""
    f = facts.withColumn("month", F.col("ds").cast("string"))
    dims = ("month", "neighborhood", "department", "division", "category")
    long = long_by_dim(f.select("n", *dims), dims, dim_col="dimension", item_col="group")
    per_group = (long.where(F.col("group").isNotNull())
                 .groupBy("dimension", "group").agg(rows().alias("size")))
    return per_group.groupBy("dimension").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        (F.sum("size") / F.count(F.lit(1))).alias("mean_size"))


def available_items(facts: DataFrame, dim: str = "category",
                    neighborhoods: Sequence[str] = ()) -> DataFrame:
    from civicpulse.functions import normalize_label
    f = facts
    if neighborhoods:
        chosen = [F.lit(x) for x in neighborhoods]
        f = f.where(F.col("neighborhood").isin(*[normalize_label(c) for c in chosen]))
    items = f.select(F.col(dim).alias("item")).distinct()
    return rank_within(items, [], [F.col("item").cast("binary").asc()], name="position")


def neighborhood_scorecard(facts: DataFrame, q: float = DEFAULTS.sla_quantile,
                           days: int = DEFAULTS.heatmap_days) -> DataFrame:
    """Volume, median, fixed-day rate and category-target rate per known neighborhood."""
    f = known_neighborhoods(with_thresholds(facts, q))
    scored = F.col("days").isNotNull() & F.col("sla_days").isNotNull()
    agg = f.groupBy("neighborhood").agg(
        rows().cast("bigint").alias("requests"),
        median_days().alias("median_days"),
        share_pct(F.col("days") <= days).alias("pct_3day"),
        share_pct(F.col("days") <= F.col("sla_days"), scored).alias("pct_target"),
    )
    return rank_within(agg, [], [F.col("requests").desc(), F.col("neighborhood").asc()])


def closure_rate(facts: DataFrame) -> DataFrame:
    """Share of each month's requests that have a closed date (days are non-null exactly
    when both dates are)."""
    f = facts.where(F.col("ds").isNotNull())
    g = f.groupBy("ds").agg(rows().cast("bigint").alias("requests"),
                            resolved_rows().alias("closed"))
    return g.withColumn("rate", F.col("closed") / F.col("requests"))


def approx_sla_thresholds(days_rows: DataFrame, q: float = DEFAULTS.sla_quantile,
                          accuracy: int = 10_000) -> DataFrame:
    """Category targets from ``percentile_approx`` for histories too large for exact counts.

    Takes one row per request with ``category`` and ``days``. The sketch aggregates map-side in
    bounded memory; its rank error is at most n / accuracy.
    """
    f = days_rows.where(F.col("days").isNotNull())
    return f.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.percentile_approx("days", q, accuracy).cast("double").alias("approx_days"))


def approx_distinct_case_types(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact request count and HyperLogLog++ estimate of distinct case types per neighborhood."""
    return facts.groupBy("neighborhood").agg(
        rows().cast("bigint").alias("requests"),
        F.greatest(F.approx_count_distinct("case_type", rsd), F.lit(1)).cast("bigint")
        .alias("approx_case_types"))
