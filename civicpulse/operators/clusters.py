"""Places on the map where a kind of request clusters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions import normalize_label

CELLS_PER_DEGREE = 128


def _with_surroundings(cells: DataFrame) -> DataFrame:
    """Each row of `cells` (cell_y, cell_x, n) once for its own cell and each of the eight around it;
    `own` tells its own cell."""
    steps = F.array(*[F.struct(F.lit(y).alias("_y"), F.lit(x).alias("_x"))
                      for y in (-1, 0, 1) for x in (-1, 0, 1)])
    others = [c for c in cells.columns if c not in ("cell_y", "cell_x")]
    return cells.select("cell_y", "cell_x", *others, F.inline(steps)).select(
        (F.col("cell_y") + F.col("_y")).alias("cell_y"), (F.col("cell_x") + F.col("_x")).alias("cell_x"),
        *others, ((F.col("_y") == 0) & (F.col("_x") == 0)).alias("own"))


def category_clusters(requests: DataFrame, least_score: float = 3.0) -> DataFrame:
    """Per category and map cell, the category's requests in the cell and its surroundings against what
    its citywide share leads to expect there.

    The score counts the surplus in standard deviations of a random count. Requests are counted per cell
    first; only the counts are copied to the surroundings, so a busy place costs no more than a quiet one.
    """
    def cell(degrees: str) -> Column:
        return F.floor(F.col(degrees) * CELLS_PER_DEGREE).cast("int")

    def finite(c: str) -> Column:
        return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))

    cells = (requests.where(finite("latitude") & finite("longitude"))
             .groupBy("category", cell("latitude").alias("cell_y"), cell("longitude").alias("cell_x"))
             .agg(F.count("*").alias("n"))
             .groupBy(normalize_label("category").alias("category"), "cell_y", "cell_x")
             .agg(F.sum("n").alias("n")))
    own = (_with_surroundings(cells).groupBy("category", "cell_y", "cell_x")
           .agg(F.sum(F.when(F.col("own"), F.col("n"))).alias("requests"), F.sum("n").alias("nearby"))
           .where("requests is not null"))
    everything = _with_surroundings(cells.groupBy("cell_y", "cell_x").agg(F.sum("n").alias("n"))).groupBy(
        "cell_y", "cell_x").agg(F.sum("n").alias("_all_nearby"))
    total = cells.select(F.sum("n")).scalar()
    shares = cells.groupBy("category").agg((F.sum("n") / total).alias("_share"))
    expected = F.col("_all_nearby") * F.col("_share")
    return (own.join(everything, ["cell_y", "cell_x"]).join(shares, "category")
            .withColumn("expected", expected)
            .withColumn("score", (F.col("nearby") - F.col("expected")) / F.sqrt("nearby"))
            .select("category", "cell_y", "cell_x", "requests", "nearby", "expected", "score",
                    (F.col("score") >= least_score - 1e-9).alias("cluster")))
