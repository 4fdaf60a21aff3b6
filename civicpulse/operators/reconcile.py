"""Forecasts of all levels made to add up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions import add_month_ends
from civicpulse.operators.series import SERIES_KEYS
from civicpulse.session import stored

DIMS = ("department", "division", "category")
# Lets a neighborhood with requests in no forecast keep its share of the city.
_LEAST = 1e-6


def reconcile(points: DataFrame, horizon: int = 12, passes: int = 3) -> DataFrame:
    """Base and reconciled predictions of every series for the `horizon` months after the city's last.

    `points` are the forecast points of all eight levels (actuals and future rows). The city's forecast
    stands, and neighborhoods are scaled to it. In each of the three tables of neighborhoods by items,
    cells are scaled in turn to the items' and the neighborhoods' forecasts (iterative proportional
    fitting), the neighborhoods last. Items are then the sums of their cells, so every level adds up
    exactly, and nothing is negative. A series without a forecast counts as the mean of its last twelve
    months.
    """
    actual = ~F.col("is_future")
    city_end = points.where(actual & (F.col("level") == "citywide")).select(F.max("ds")).scalar()
    recent = points.where(actual).groupBy(*SERIES_KEYS).agg(
        (F.coalesce(F.sum(F.when(F.col("ds") > add_month_ends(city_end, -12), F.col("y"))), F.lit(0.0)) / 12)
        .alias("_recent"))
    months = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    wanted = (recent.select("*", months.alias("_j"))
              .withColumn("ds", add_month_ends(city_end, F.col("_j"))).where("ds is not null").drop("_j"))
    base = points.where("is_future").select(*SERIES_KEYS, "ds", F.col("yhat").alias("base"))
    rows = stored(wanted.join(base, [*SERIES_KEYS, "ds"], "left").withColumn(
        "_weight", F.greatest(F.coalesce("base", "_recent"), F.lit(_LEAST))).drop("_recent"), "base")

    def of(level: str, *names: str) -> DataFrame:
        return rows.where(F.col("level") == level).select("ds", *names, F.col("_weight").alias(f"_{level}"))

    def share(value: str, *by: str) -> Column:
        return F.col(value) / F.sum(value).over(Window.partitionBy("ds", *by))

    hoods = (of("neighborhood", "neighborhood").join(of("citywide"), "ds")
             .select("ds", "neighborhood", (F.col("_citywide") * share("_neighborhood")).alias("_hood")))
    parts = [of("citywide").select("ds", F.lit("citywide").alias("level"), F.col("_citywide").alias("prediction")),
             hoods.select("ds", F.lit("neighborhood").alias("level"), "neighborhood",
                          F.col("_hood").alias("prediction"))]
    for dim in DIMS:
        cells = (of(f"neighborhood_{dim}", "neighborhood", dim).withColumnRenamed(f"_neighborhood_{dim}", "_cell")
                 .join(of(dim, dim), ["ds", dim]).join(hoods, ["ds", "neighborhood"]))
        for _ in range(passes):
            cells = cells.withColumn("_cell", F.col(f"_{dim}") * share("_cell", dim))
            cells = cells.withColumn("_cell", F.col("_hood") * share("_cell", "neighborhood"))
        cells = stored(cells.select("ds", "neighborhood", dim, F.col("_cell").alias("prediction")), dim)
        parts += [cells.withColumn("level", F.lit(f"neighborhood_{dim}")),
                  cells.groupBy("ds", dim).agg(F.sum("prediction").alias("prediction"))
                  .withColumn("level", F.lit(dim))]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part, allowMissingColumns=True)
    found = found.select("ds", "level", F.coalesce("neighborhood", F.lit("CITYWIDE")).alias("neighborhood"),
                         *(F.coalesce(d, F.lit("ALL")).alias(d) for d in DIMS), "prediction")
    return rows.join(found, [*SERIES_KEYS, "ds"]).select(*SERIES_KEYS, "ds", "base", "prediction")
