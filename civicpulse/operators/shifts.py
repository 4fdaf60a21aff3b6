"""Lasting level shifts in monthly series."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.operators.series import SERIES_KEYS

LEAST_ROWS, LEAST_SEGMENT = 24, 6
# Costs this close are equal.
_EQUAL = 1e-6


def level_shifts(y: np.ndarray, least: int = LEAST_SEGMENT) -> list[int]:
    """Where the segments of the cheapest split of `y` begin.

    A split costs the squared distances of all values from their segment's mean, plus 3 ln(n) times the
    noise variance for each cut. The noise is told from successive differences, which a lasting shift
    hardly touches. Of equally cheap splits, the one with fewer cuts counts, then the one that cuts
    earlier. Dynamic programming over the number of segments finds it exactly.
    """
    n = len(y)
    penalty = 3 * np.log(n) * np.mean(np.diff(y) ** 2) / 2
    y = y - y.mean()
    sums, squares = np.concatenate([[0], np.cumsum(y)]), np.concatenate([[0], np.cumsum(y * y)])
    size = np.arange(n + 1)[None] - np.arange(n + 1)[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = (squares[None] - squares[:, None]) - (sums[None] - sums[:, None]) ** 2 / size
    cost = np.where(size >= least, np.maximum(cost, 0), np.inf)
    # rest[m][i]: the least cost of the values from i on in m + 1 segments.
    rest = [cost[:, n]]
    while len(rest) < n // least:
        rest.append((cost + rest[-1]).min(axis=1))
    totals = np.array([r[0] for r in rest]) + penalty * np.arange(len(rest))
    cuts = int(np.argmax(totals <= totals.min() + _EQUAL))
    budget, starts = totals.min() + _EQUAL - penalty * cuts, [0]
    for left in range(cuts, 0, -1):
        at = starts[-1]
        fits = cost[at] + rest[left - 1] <= budget
        # The cheapest cut always fits, but for the rounding of sums.
        cut = int(np.argmax(fits)) if fits.any() else int(np.argmin(cost[at] + rest[left - 1]))
        budget -= cost[at, cut]
        starts.append(cut)
    return starts


def resolution_time_shifts(series: DataFrame) -> DataFrame:
    """The segments of every series of `series` (series keys, ds, y) with at least 24 rows: their first
    and last month, their mean, and its change from the segment before."""
    whole = (series.groupBy(*SERIES_KEYS)
             .agg(F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("rows"))
             .where(F.size("rows") >= LEAST_ROWS)
             .select(*SERIES_KEYS, F.col("rows.ds").alias("ds"), F.col("rows.y").alias("y")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.scalar(level_shifts(np.array(y.as_py())), pa.list_(pa.int32()))
                     for y in batch.column("y")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f.as_py() for f in found], pa.list_(pa.int32()))],
                [*batch.schema.names, "starts"])

    keys = ", ".join(f"{k} string" for k in SERIES_KEYS)
    # A series has one row a month, so its arrays stay short.
    split = whole.mapInArrow(run, f"{keys}, ds array<date>, y array<double>, starts array<int>")
    pieces = split.select(*SERIES_KEYS, "ds", "y", "starts", F.posexplode("starts").alias("_i", "_from"))
    end = F.coalesce(F.try_element_at("starts", F.col("_i") + 2), F.size("y"))
    before = F.lag("mean_days").over(Window.partitionBy(*SERIES_KEYS).orderBy("segment"))
    return (pieces.withColumn("_size", end - F.col("_from"))
            .select(*SERIES_KEYS, (F.col("_i") + 1).alias("segment"), F.col("ds")[F.col("_from")].alias("from_ds"),
                    F.col("ds")[F.col("_from") + F.col("_size") - 1].alias("to_ds"),
                    (F.aggregate(F.slice("y", F.col("_from") + 1, F.col("_size")), F.lit(0.0), lambda s, v: s + v)
                     / F.col("_size")).alias("mean_days"))
            .withColumn("change", F.col("mean_days") - before))
