"""Nightly precompute: scan the request table once and write every stored aggregate.

The raw table is read once into the weighted facts (one hash aggregate with map-side combine
and label normalisation of the compact result), which are stored by column in the shared folder.
Every mart is then a small aggregate over the few columns of the facts that it needs, written as Parquet to a new folder
of the build. A build becomes current in one step, when all its marts are there, so readers see the
marts of one build and never a mixture.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import marts, reports, series, view
from civicpulse.session import new_work_dir, stored
from civicpulse.sources.builds import new_build, publish_build, read_built
from civicpulse.sources.tables import read_requests

MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_trend": marts.monthly_trend,
    "seasonal_trend": marts.seasonal_trend,
    "neighborhood_dimension_counts": marts.neighborhood_dimension_counts,
    "neighborhood_dimension_counts_all_months": marts.neighborhood_dimension_counts_all_months,
    "dimension_totals": marts.dimension_totals,
    "neighborhood_totals": marts.neighborhood_totals,
    "distinct_value_lists": marts.distinct_value_lists,
    "resolution_stats_by_month": marts.resolution_stats_by_month,
    "resolution_stats_all_months": marts.resolution_stats_all_months,
    "citywide_resolution_kpis": marts.citywide_resolution_kpis,
    "fastest_slowest_neighborhoods": marts.fastest_slowest_neighborhoods,
    "sla_heatmap": marts.sla_heatmap,
    "resolution_trend": marts.resolution_trend,
    "sla_thresholds": marts.sla_thresholds,
    "kpi_monthly": marts.kpi_monthly,
    "slowest_groups": marts.slowest_groups,
    "sla_risk": marts.sla_risk,
    "volume_counts": marts.volume_counts,
    "category_case_types": marts.category_case_types,
    "citywide_months": marts.citywide_months,
    "last_twelve_months": reports.last_months,
    "volume_cube": series.volume_cube,
    "severity_cube": series.severity_cube,
}


def build_marts(requests: DataFrame, output: str, parallel_jobs: int = 4) -> DataFrame:
    """Writes every mart to a new build under `output` and makes it the current one; returns
    (mart, path, rows) for each.

    The marts are independent small jobs over the same stored facts, so up to
    `parallel_jobs` of them are submitted at once; Spark runs concurrent jobs of one session
    side by side, which keeps the executors busy while each job's short stages finish.
    """
    spark = requests.sparkSession
    facts = stored(view.request_facts(requests), "facts")
    build = new_build(output)

    def write(item: tuple[str, Callable[[DataFrame], DataFrame]]) -> tuple[str, str, int]:
        name, aggregate = item
        path = f"{build}/{name}"
        counted = Observation()
        aggregate(facts).observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        return name, path, counted.get["rows"]

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        written = list(pool.map(write, MARTS.items()))
    publish_build(spark, output, build)
    return spark.createDataFrame(written, "mart string, path string, rows bigint")


def build_all_marts(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    out = output or f"{new_work_dir(spark, 'marts')}"
    return build_marts(read_requests(spark, sf_dir), out)


def read_mart(spark: SparkSession, output: str, name: str) -> DataFrame:
    """A stored mart of the latest build by `build_marts`."""
    return read_built(spark, output, name)


def slice_mart(mart: DataFrame, **equals) -> DataFrame:
    """Rows of a mart whose columns equal the given values (pushed down to the Parquet scan),
    e.g. ``slice_mart(m, dim="category", month_name="July")``."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return mart.where(cond)
