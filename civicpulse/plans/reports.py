"""Report queries over the stored request table.

Each function takes a session and the folder holding the tables and returns the report as a
DataFrame. They all start from ``request_facts``: one hash aggregate over the raw table (with
map-side combine) followed by label normalisation on the much smaller result.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.config import DEFAULTS
from civicpulse.functions import normalize_label, resolution_days
from civicpulse.functions.temporal import to_date
from civicpulse.operators import (audits, clusters, marts, periods, recurrence, reports, view,
                                  waiting)
from civicpulse.session import new_work_dir
from civicpulse.sources.files import FileSystem
from civicpulse.sources.tables import read_categories, read_requests, table_signature


_CACHE: dict[tuple, DataFrame] = {}
_VERSIONS_KEPT = 4


def cached_for_table(spark: SparkSession, sf_dir: str, name: str, build) -> DataFrame:
    """`build()` persisted (memory, spilling to disk) once per session, table version and
    name; entries of the least recently used table versions beyond a few are released. A lost
    block is recomputed from the table."""
    version = (spark.sparkContext.applicationId, table_signature(spark, sf_dir, "service_requests"))
    key = (*version, name)
    hit = _CACHE.pop(key, None)
    if hit is None:
        hit = build().persist(StorageLevel.MEMORY_AND_DISK)
    _CACHE[key] = hit
    versions = list(dict.fromkeys(k[:2] for k in reversed(_CACHE)))
    for stale in versions[_VERSIONS_KEPT:]:
        for k in [k for k in _CACHE if k[:2] == stale]:
            _CACHE.pop(k).unpersist()
    return hit


def facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weighted request facts of the table in `sf_dir`, built once per table version and
    session for the reports that follow, the way a dashboard loads its view once."""
    return cached_for_table(spark, sf_dir, "facts",
                            lambda: view.request_facts(read_requests(spark, sf_dir)))


def analytic_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    return view.analytic_view(read_requests(spark, sf_dir))


def monthly_trend(spark, sf_dir):
    """Every stored request with normalised labels, resolution days and calendar columns."""
    return marts.monthly_trend(facts(spark, sf_dir))


def seasonal_trend(spark, sf_dir):
    """Requests per year and month of year, citywide and per neighborhood."""
    return marts.seasonal_trend(facts(spark, sf_dir))


def neighborhood_dimension_counts(spark, sf_dir):
    """Requests per neighborhood, item (category, department, division) and month of year."""
    return marts.neighborhood_dimension_counts(facts(spark, sf_dir))


def neighborhood_dimension_counts_all_months(spark, sf_dir):
    """Requests per neighborhood and item over all months."""
    return marts.neighborhood_dimension_counts_all_months(facts(spark, sf_dir))


def dimension_totals(spark, sf_dir):
    """Requests per category, department and division in known neighborhoods, ranked."""
    return marts.dimension_totals(facts(spark, sf_dir))


def neighborhood_totals(spark, sf_dir):
    """Requests per known neighborhood, largest first."""
    return marts.neighborhood_totals(facts(spark, sf_dir))


def distinct_value_lists(spark, sf_dir):
    """Sorted values behind the report filters: neighborhoods, months, years, categories
    and case types."""
    return marts.distinct_value_lists(facts(spark, sf_dir))


def resolution_stats_by_month(spark, sf_dir):
    """Mean, median and maximum resolution days per item and month of year."""
    return marts.resolution_stats_by_month(facts(spark, sf_dir))


def resolution_stats_all_months(spark, sf_dir):
    """Mean, median and maximum resolution days per item over all months, fastest first."""
    return marts.resolution_stats_all_months(facts(spark, sf_dir))


def citywide_resolution_kpis(spark, sf_dir):
    """Citywide mean and median resolution days per month of year and overall."""
    return marts.citywide_resolution_kpis(facts(spark, sf_dir))


def fastest_slowest_neighborhoods(spark, sf_dir):
    """The neighborhoods with the lowest and highest mean resolution days, per month and overall."""
    return marts.fastest_slowest_neighborhoods(facts(spark, sf_dir))


def sla_heatmap(spark, sf_dir, days: int = DEFAULTS.heatmap_days):
    """Percent resolved within a fixed number of days per item and month of year
    (twelve columns)."""
    return marts.sla_heatmap(facts(spark, sf_dir), days)


def resolution_trend(spark, sf_dir):
    """Mean resolution days per calendar month over the whole history."""
    return marts.resolution_trend(facts(spark, sf_dir))


def sla_thresholds(spark, sf_dir, q: float = DEFAULTS.sla_quantile):
    """Service-level target per category: a quantile of its resolution days, to one decimal."""
    return marts.sla_thresholds(facts(spark, sf_dir), q)


def kpi_monthly(spark, sf_dir):
    """Headline KPIs per month of year and overall: volume, median days, share within
    target and requests per month."""
    return marts.kpi_monthly(facts(spark, sf_dir))


def slowest_groups(spark, sf_dir):
    """Median resolution days and resolved cases per department, category or neighborhood."""
    return marts.slowest_groups(facts(spark, sf_dir))


def sla_risk(spark, sf_dir):
    """Share of resolved requests within their category's target per item, per month and overall."""
    return marts.sla_risk(facts(spark, sf_dir))


def volume_counts(spark, sf_dir):
    """Long table of request counts per category, department or neighborhood, per month
    and overall."""
    return marts.volume_counts(facts(spark, sf_dir))


def category_case_types(spark, sf_dir):
    """Sorted distinct case types seen per category and how many."""
    return marts.category_case_types(facts(spark, sf_dir))


def citywide_months(spark, sf_dir):
    """Citywide requests per calendar month, the latest partial month included."""
    return marts.citywide_months(facts(spark, sf_dir))


def headline_stats(spark, sf_dir):
    """Total requests, months and neighborhoods covered, mean and median resolution days."""
    return marts.headline_stats(facts(spark, sf_dir))


def mean_group_size(spark, sf_dir):
    """Mean requests per month, neighborhood, department, division and category."""
    return marts.mean_group_size(facts(spark, sf_dir))


def available_items(spark, sf_dir, dim: str = "category", neighborhoods=()):
    """Items (category, department or division) occurring in the chosen neighborhoods."""
    return marts.available_items(facts(spark, sf_dir), dim, neighborhoods)


def neighborhood_scorecard(spark, sf_dir):
    """Per neighborhood: volume, median days, fixed-day rate and category-target rate."""
    return marts.neighborhood_scorecard(facts(spark, sf_dir))


def closure_rate(spark, sf_dir):
    """Share of each month's requests that have been closed."""
    return marts.closure_rate(facts(spark, sf_dir))


def approx_distinct_case_types(spark, sf_dir):
    """Exact requests and approximate distinct case types per neighborhood."""
    return marts.approx_distinct_case_types(facts(spark, sf_dir))


def approx_sla_thresholds(spark, sf_dir, q: float = DEFAULTS.sla_quantile):
    """Category targets from approximate quantiles, for histories too large for exact ones."""
    r = read_requests(spark, sf_dir)
    rows = r.select(normalize_label("category").alias("category"),
                    resolution_days().alias("days"))
    return marts.approx_sla_thresholds(rows, q)


def recent_counts(spark, sf_dir, as_of: str | dt.date = "2026-01-12"):
    """Requests created on the day before `as_of` and in as_of's calendar month."""
    day = to_date(as_of)
    created = F.to_date("created_date")
    month = day.replace(day=1)
    first = min(month, day - dt.timedelta(days=1))
    end = (month + dt.timedelta(days=31)).replace(day=1)
    # Plain bounds on the stored column reach the scan, which skips the rest of the history.
    r = read_requests(spark, sf_dir).where(
        (F.col("created_date") >= F.lit(first).cast("timestamp_ntz"))
        & (F.col("created_date") < F.lit(end).cast("timestamp_ntz")))
    return r.agg(
        F.count_if(created == F.date_sub(F.lit(day), 1)).cast("bigint").alias("yesterday"),
        F.count_if(F.trunc(created, "month") == F.trunc(F.lit(day), "month"))
        .cast("bigint").alias("this_month"),
    ).select(F.lit(day).alias("as_of"), "yesterday", "this_month")


def mean_resolution_by_category(spark, sf_dir):
    """Mean resolution days per stored category (not normalised), fastest first."""
    r = read_requests(spark, sf_dir).where(F.col("category").isNotNull())
    g = r.groupBy("category").agg(F.avg(resolution_days()).alias("mean_days"))
    return marts.rank_within(g, [], [F.col("mean_days").asc_nulls_last(),
                                     F.col("category").asc()])


def category_lookup_inverse(spark, sf_dir):
    """For each category of the lookup, the case types configured to map to it."""
    c = read_categories(spark, sf_dir)
    g = c.groupBy("category").agg(F.collect_set(F.col("case_type").cast("binary")).alias("t"))
    return g.select("category",
                    F.transform(F.array_sort("t"), lambda b: b.cast("string")).alias("case_types"),
                    F.size("t").cast("int").alias("n_case_types"))


def top_values(spark, sf_dir, k: int = 5):
    """The most frequent neighborhoods, departments, divisions and categories."""
    return reports.top_values(facts(spark, sf_dir), k)


def resolution_ranking(spark, sf_dir, month_name: str = "all", k: int = 15):
    """The fastest-resolving neighborhoods, departments or categories, ranked."""
    return reports.resolution_ranking(facts(spark, sf_dir), month_name, k)


def top_slowest(spark, sf_dir, month_name: str = "all", k: int = 10):
    """The departments, categories or neighborhoods with the highest median resolution days."""
    return reports.top_slowest(facts(spark, sf_dir), month_name, k)


def top_sla_risk(spark, sf_dir, month_name: str = "all", k: int = 10):
    """The departments, categories or neighborhoods that miss their category's target most often."""
    return reports.top_sla_risk(facts(spark, sf_dir), month_name, k)


def top_neighborhood_item_matrix(spark, sf_dir, dim: str = "category", month_name: str = "all",
                                 top_neighborhoods: int = 30, top_items: int = 10):
    """Neighborhood by item counts cut to the all-time top neighborhoods and items."""
    return reports.top_neighborhood_item_matrix(facts(spark, sf_dir), dim, month_name,
                                                top_neighborhoods, top_items)


def top_breakdown(spark, sf_dir, dim: str = "category", month_name: str = "all",
                  neighborhood: str | None = None, k: int = 10):
    """Top items within a month and neighborhood filter, by request count."""
    return reports.top_breakdown(facts(spark, sf_dir), dim, month_name, neighborhood, k)


def last_twelve_months(spark, sf_dir, n: int = 12):
    """Citywide counts of the latest calendar months that have requests."""
    return reports.last_months(facts(spark, sf_dir), n)


def map_points_sample(spark, sf_dir, year: int | None = None, month_name: str = "all",
                      color_by: str = "category", n: int = DEFAULTS.map_sample_rows,
                      seed: int = DEFAULTS.map_sample_seed):
    """A bounded, repeatable sample of located requests of one year for the map."""
    return reports.map_points_sample(read_requests(spark, sf_dir), year, month_name, color_by,
                                     n, seed)


def column_profile(spark, sf_dir):
    """Row count and, per column, its type and non-null count."""
    return audits.column_profile(read_requests(spark, sf_dir))


def refresh_checks(spark, sf_dir, spike_ratio: float = DEFAULTS.spike_ratio):
    """Per month: volume, missing months, negative durations, spikes and drops."""
    return audits.refresh_checks(read_requests(spark, sf_dir), spike_ratio)


def new_entities(spark, sf_dir, year: int = DEFAULTS.entity_boundary_year):
    """Labels seen only from a boundary year on (new departments, divisions, neighborhoods)."""
    return audits.new_entities(read_requests(spark, sf_dir), year)


def retired_entities(spark, sf_dir, year: int = DEFAULTS.entity_boundary_year):
    """Labels that stop appearing after a boundary year."""
    return audits.retired_entities(read_requests(spark, sf_dir), year)


def recurring_issue_hotspots(spark, sf_dir, metres: float = 100.0, days: int = 30):
    """Where requests repeat a recent, nearby one of the same type, per neighborhood and type."""
    return recurrence.recurring_issue_hotspots(read_requests(spark, sf_dir), metres, days)


def closure_time_with_open_requests(spark, sf_dir, as_of: str = "2026-01-12 06:00"):
    """Days until requests are closed, those still open counted too."""
    return waiting.closure_time(read_requests(spark, sf_dir), dt.datetime.fromisoformat(as_of))


def neighborhood_wait_for_same_mix(spark, sf_dir):
    """How much longer each neighborhood waits than its kinds of requests explain."""
    return waiting.wait_for_same_mix(facts(spark, sf_dir))


def category_clusters(spark, sf_dir):
    """Map cells where a category is far more frequent than requests as a whole explain."""
    return clusters.category_clusters(read_requests(spark, sf_dir))


def period_resolution_report(spark, sf_dir, first: str = "2025-01", last: str = "2025-12",
                             summaries: str | None = None):
    """Resolution times of a range of months, answered from the monthly summaries stored at `summaries`;
    they are built first if there are none."""
    path = summaries or new_work_dir(spark, "summaries")
    if not FileSystem(spark).exists(f"{path}/_SUCCESS"):
        periods.monthly_summaries(read_requests(spark, sf_dir)).write.mode("overwrite").parquet(path)
    return periods.period_report(spark.read.parquet(path), first, last)
