"""Monthly series at eight levels: cubes, gap filling and window statistics.

A series is identified by five string keys (level, neighborhood, department, division,
category); all series of a cube live in one long DataFrame ``(keys, ds, y)``. Windows are
partitioned by the series keys, so each window partition holds one series (at most one row per
month) and the work spreads over as many tasks as there are series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.config import ALL, CITYWIDE, DEFAULTS
from civicpulse.functions import (add_month_ends, month_ends_between, normalize_label,
                                  percent_change)
from civicpulse.operators.view import quantile_days, rows
from civicpulse.session import stored

SERIES_KEYS = ("level", "neighborhood", "department", "division", "category")

# Level name and the labels it groups by, in output order.
LEVELS = (
    ("citywide", ()),
    ("department", ("department",)),
    ("division", ("division",)),
    ("category", ("category",)),
    ("neighborhood", ("neighborhood",)),
    ("neighborhood_department", ("neighborhood", "department")),
    ("neighborhood_division", ("neighborhood", "division")),
    ("neighborhood_category", ("neighborhood", "category")),
)
_LABELS = ("neighborhood", "department", "division", "category")


def series_window(order: str = "ds") -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy(order)


def _level_column() -> Column:
    """Level name from the grouping flags of the eight grouping sets."""
    flags = {lab: F.grouping(lab) == 0 for lab in _LABELS}
    expr = None
    for name, labels in reversed(LEVELS):
        cond = F.lit(True)
        for lab in _LABELS:
            cond = cond & (flags[lab] if lab in labels else ~flags[lab])
        labelled = F.when(cond, F.lit(name))
        expr = labelled if expr is None else labelled.otherwise(expr)
    return expr


def _eight_levels(df: DataFrame, agg: Column) -> DataFrame:
    """One aggregate per ds at the eight levels, with 'CITYWIDE' / 'ALL' sentinels."""
    sets = [["ds", *labels] for _, labels in LEVELS]
    g = df.groupingSets(sets, "ds", *_LABELS).agg(
        agg.alias("y"), _level_column().alias("level"),
        *[F.grouping(lab).alias(f"_g_{lab}") for lab in _LABELS])
    keys = [F.col("level")]
    for lab in _LABELS:
        sentinel = CITYWIDE if lab == "neighborhood" else ALL
        keys.append(F.when(F.col(f"_g_{lab}") == 1, F.lit(sentinel)).otherwise(F.col(lab))
                    .alias(lab))
    return g.select(*keys, "ds", "y")


def chosen_series(spark: SparkSession, neighborhoods: Sequence[str] = (), item: str | None = None,
                  dim: str | None = None) -> DataFrame:
    """The keys of the series that a user picks: no neighborhood means citywide, no item (or 'ALL') means
    all items together. Names are normalised, and a repeated choice counts once."""
    one = item not in (None, ALL)
    if one and dim not in ("department", "division", "category"):
        raise ValueError("an item needs dim 'department', 'division' or 'category'")
    level = "_".join([*(["neighborhood"] if neighborhoods else []), *([dim] if one else [])]) or "citywide"
    hoods = spark.createDataFrame([(h,) for h in neighborhoods or [CITYWIDE]], "hood string")
    keys = {"neighborhood": normalize_label("hood") if neighborhoods else F.col("hood"),
            **{d: F.lit(ALL) for d in _LABELS[1:]}}
    if one:
        keys[dim] = normalize_label(F.lit(item))
    return hoods.select(F.lit(level).alias("level"), *(c.alias(k) for k, c in keys.items())).distinct()


def select_series(cube: DataFrame, neighborhood: str | None = None, item: str | None = None,
                  dim: str | None = None) -> DataFrame:
    """The rows of one series of a cube, chosen as in `chosen_series`; 'CITYWIDE' means no neighborhood.
    An unknown name gives no rows."""
    hoods = () if neighborhood in (None, CITYWIDE) else (neighborhood,)
    return cube.join(chosen_series(cube.sparkSession, hoods, item, dim), list(SERIES_KEYS), "left_semi")


def drop_latest_months(facts: DataFrame, months: int) -> DataFrame:
    """Rows with a created month, minus the `months` latest calendar months of the data."""
    f = facts.where(F.col("ds").isNotNull())
    latest = f.select(F.max("ds")).scalar()
    return f.where(F.col("ds") <= add_month_ends(latest, -months))


def volume_cube(facts: DataFrame) -> DataFrame:
    """Monthly counts at eight levels, the latest (incomplete) month dropped."""
    f = drop_latest_months(facts, 1)
    return _eight_levels(f, rows().cast("bigint"))


def severity_cube(facts: DataFrame, cap_q: float = DEFAULTS.severity_cap_quantile) -> DataFrame:
    """Monthly mean of capped, imputed resolution days at eight levels.

    In order: cap at the global `cap_q` quantile (over every row), drop the two latest months,
    fill missing days with the case type's median of the remaining capped days, drop rows still
    missing, then average.
    """
    cap = facts.select(quantile_days(cap_q)).scalar()
    d = F.col("days").cast("double")
    capped = facts.withColumn("y", F.when(d > cap, cap).otherwise(d))
    kept = drop_latest_months(capped, 2)
    medians = (kept.where(F.col("y").isNotNull()).groupBy("case_type")
               .agg(F.percentile("y", F.lit(0.5), F.col("n")).alias("_med")))
    # Stored first, so the facts are not shuffled by case type to meet a few hundred medians.
    filled = (kept.join(stored(medians, "medians"), "case_type", "left")
              .withColumn("y", F.coalesce("y", "_med")).where(F.col("y").isNotNull()))
    mean = F.sum(F.col("y") * F.col("n")) / F.sum("n")
    return _eight_levels(filled, mean.cast("double"))


def citywide_counts(cube: DataFrame) -> DataFrame:
    return cube.where(F.col("level") == "citywide").select("ds", F.col("y").alias("count"))


def low_volume_months(cube: DataFrame, floor: int = DEFAULTS.city_floor) -> DataFrame:
    """Months whose citywide count is below `floor` (months without rows are not listed)."""
    return citywide_counts(cube).where(F.col("count") < floor).select(
        "ds", F.col("count").cast("bigint"))


def _calendar(observed: DataFrame, excluded: DataFrame | None,
              exempt_citywide: bool) -> DataFrame:
    """Every month end from each series' first to last observed ds, minus excluded months."""
    span = observed.groupBy(*SERIES_KEYS).agg(F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    cal = span.select(*SERIES_KEYS, F.explode(month_ends_between("_a", "_b")).alias("ds"))
    if excluded is None:
        return cal
    return _remove_excluded(cal, excluded, exempt_citywide)


def _anti_unless_citywide(cal: DataFrame, excluded: DataFrame) -> DataFrame:
    flagged = cal.join(excluded.select("ds").withColumn("_x", F.lit(True)), "ds", "left")
    return flagged.where((F.col("level") == "citywide") | F.col("_x").isNull()).drop("_x")


def _remove_excluded(cube: DataFrame, excluded: DataFrame, exempt_citywide: bool) -> DataFrame:
    if exempt_citywide:
        return _anti_unless_citywide(cube, excluded)
    return cube.join(excluded.select("ds"), "ds", "left_anti")


def volume_gap_fill(cube: DataFrame, floor: int = DEFAULTS.city_floor) -> DataFrame:
    """Complete volume series: missing months are 0, low-volume months stay out.

    One aggregation per series gathers its months into a month -> count map (at most one entry
    per calendar month, so bounded by the history's span, not by request volume); the calendar
    from its first to last remaining month is then exploded from that map in place.
    """
    excluded = low_volume_months(cube, floor)
    skip = excluded.select(F.collect_list("ds")).scalar()
    kept = cube.where(~F.array_contains(F.coalesce(skip, F.array()), F.col("ds")))
    g = kept.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("_m"),
        F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    cal = F.array_except(month_ends_between("_a", "_b"), F.coalesce(skip, F.array()))
    out = g.select(*SERIES_KEYS, "_m", F.explode(cal).alias("ds"))
    return out.select(*SERIES_KEYS, "ds",
                      F.coalesce(F.try_element_at("_m", F.col("ds")), F.lit(0))
                      .cast("bigint").alias("y"))


def severity_gap_fill(severity: DataFrame, volume: DataFrame,
                      floor: int = DEFAULTS.city_floor) -> DataFrame:
    """Complete severity series, interpolated linearly by row position; ends take the nearest
    known value. Low-volume months are removed from every level but 'citywide'.

    The calendar is built per series from a month -> value map as in `volume_gap_fill`; the
    interpolation windows then run on the series' own partition.
    """
    skip = F.coalesce(low_volume_months(volume, floor).select(F.collect_list("ds")).scalar(),
                      F.array())
    skip_here = F.when(F.col("level") == "citywide", F.array()).otherwise(skip)
    kept = severity.where(~F.array_contains(skip_here, F.col("ds")))
    g = kept.groupBy(*SERIES_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("ds", "y"))).alias("_m"),
        F.min("ds").alias("_a"), F.max("ds").alias("_b"))
    cal = F.array_except(month_ends_between("_a", "_b"), skip_here)
    s = g.select(*SERIES_KEYS, "_m", F.explode(cal).alias("ds"))
    s = s.select(*SERIES_KEYS, "ds", F.try_element_at("_m", F.col("ds")).alias("y"))
    return interpolate_by_position(s)


def interpolate_by_position(s: DataFrame) -> DataFrame:
    w = series_window()
    before = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = w.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known_i = F.when(F.col("y").isNotNull(), F.col("_i"))
    s = s.withColumn("_i", F.row_number().over(w))
    s = s.withColumns({
        "_py": F.last("y", ignorenulls=True).over(before),
        "_pi": F.last(known_i, ignorenulls=True).over(before),
        "_ny": F.first("y", ignorenulls=True).over(after),
        "_ni": F.first(known_i, ignorenulls=True).over(after),
    })
    interp = (F.col("_py") + (F.col("_ny") - F.col("_py"))
              * (F.col("_i") - F.col("_pi")) / (F.col("_ni") - F.col("_pi")))
    y = (F.when(F.col("y").isNotNull(), F.col("y"))
         .when(F.col("_py").isNull(), F.col("_ny"))
         .when(F.col("_ny").isNull(), F.col("_py"))
         .otherwise(interp))
    return s.select(*SERIES_KEYS, "ds", y.cast("double").alias("y"))


def monthly_resample_floor(facts: DataFrame, city_floor: int = DEFAULTS.city_floor,
                           neighborhood_floor: int = DEFAULTS.neighborhood_floor) -> DataFrame:
    """Counts per month for 'CITYWIDE' and each neighborhood, kept strictly above the series'
    floor, each series' latest remaining month dropped."""
    f = facts.where(F.col("ds").isNotNull())
    g = f.groupingSets([["ds"], ["neighborhood", "ds"]], "neighborhood", "ds").agg(
        rows().alias("y"), F.grouping("neighborhood").alias("_g"))
    g = g.select(F.when(F.col("_g") == 1, F.lit(CITYWIDE)).otherwise(F.col("neighborhood"))
                 .alias("series"), "ds", F.col("y").cast("bigint"),
                 F.when(F.col("_g") == 1, city_floor).otherwise(neighborhood_floor).alias("_f"))
    kept = g.where(F.col("y") > F.col("_f"))
    last = F.max("ds").over(Window.partitionBy("series"))
    return kept.withColumn("_last", last).where(F.col("ds") < F.col("_last")).select(
        "series", "ds", "y")


def holdout_split(s: DataFrame, n: int = DEFAULTS.holdout_rows) -> DataFrame:
    """Marks each series' last `n` rows (rows, not calendar months) as the test set."""
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("ds").desc())
    return s.withColumn("is_test", F.row_number().over(w) <= n)


def strict_centered_mean(s: DataFrame) -> DataFrame:
    """Mean of the previous, same and next rows; null unless all three exist."""
    frame = series_window().rowsBetween(-1, 1)
    return s.withColumn("centered_mean", F.when(F.count("y").over(frame) == 3,
                                                F.avg("y").over(frame)))


def rolling_trend(value: Column, window: int, keys=SERIES_KEYS) -> Column:
    """Centred mean over 3 rows, or previous-and-current over 2; partial frames allowed."""
    w = Window.partitionBy(*keys).orderBy("ds")
    frame = w.rowsBetween(-1, 1) if window == 3 else w.rowsBetween(-(window - 1), 0)
    return F.avg(value).over(frame)


def pct_change(value: Column, keys=SERIES_KEYS) -> Column:
    w = Window.partitionBy(*keys).orderBy("ds")
    return percent_change(value, F.lag(value).over(w))


def trend_and_change(volume: DataFrame, severity: DataFrame) -> DataFrame:
    keys = ("kind", *SERIES_KEYS)
    both = (volume.select(F.lit("volume").alias("kind"), *SERIES_KEYS, "ds",
                          F.col("y").cast("double").alias("y"), F.lit(3).alias("_w"))
            .unionByName(severity.select(F.lit("severity").alias("kind"), *SERIES_KEYS, "ds",
                                         F.col("y").cast("double").alias("y"),
                                         F.lit(2).alias("_w"))))
    y = F.col("y")
    trend = F.when(F.col("_w") == 3, rolling_trend(y, 3, keys)).otherwise(rolling_trend(y, 2, keys))
    return both.select(*keys, "ds", "y", trend.alias("rolling_trend"),
                       pct_change(y, keys).alias("pct_change"))
