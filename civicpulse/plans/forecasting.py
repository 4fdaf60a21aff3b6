"""Series and forecast queries: cubes, gap filling, window statistics, model fits and studies.

All series of a cube are processed together: cubes are grouping-set aggregates, gap filling and
window statistics are joins and windows partitioned by the series keys, and the model fits every
series in one ``mapInPandas`` pass. No loop over months, levels or series runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicpulse.config import CITYWIDE, DEFAULTS, SEVERITY, VOLUME, ForecastSettings
from civicpulse.functions import round_half_even
from civicpulse.functions.temporal import to_date
from civicpulse.operators import model, reconcile, scoring, series, shifts
from civicpulse.operators.reports import top_values
from civicpulse.operators.series import SERIES_KEYS
from civicpulse.plans.reports import cached_for_table, facts
from civicpulse.session import checkpoint, stored


def volume_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly counts at eight levels, kept per table version like the stored cube."""
    # Stored, so that a plan that reads the cube in several places never aggregates the facts again.
    return cached_for_table(spark, sf_dir, "volume_cube",
                            lambda: stored(series.volume_cube(facts(spark, sf_dir)), "volume-cube"))


def severity_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly mean capped resolution days at eight levels, kept per table version."""
    return cached_for_table(spark, sf_dir, "severity_cube",
                            lambda: stored(series.severity_cube(facts(spark, sf_dir)), "severity-cube"))


def low_volume_months(spark, sf_dir, floor: int = DEFAULTS.city_floor):
    """Months whose citywide volume is below the validity floor."""
    return series.low_volume_months(volume_cube(spark, sf_dir), floor)


def volume_series_gap_fill(spark, sf_dir, floor: int = DEFAULTS.city_floor):
    """Complete monthly volume series of every level: gaps are zero, low months stay out."""
    return series.volume_gap_fill(volume_cube(spark, sf_dir), floor)


def severity_series_gap_fill(spark, sf_dir, floor: int = DEFAULTS.city_floor):
    """Complete monthly severity series, interpolated by row position."""
    return series.severity_gap_fill(severity_cube(spark, sf_dir), volume_cube(spark, sf_dir),
                                    floor)


def monthly_resample_floor(spark, sf_dir, city_floor: int = DEFAULTS.city_floor,
                           neighborhood_floor: int = DEFAULTS.neighborhood_floor):
    """Well-filled monthly counts for the city and each neighborhood, last month dropped."""
    return series.monthly_resample_floor(facts(spark, sf_dir), city_floor, neighborhood_floor)


def holdout_split(spark, sf_dir, n: int = DEFAULTS.holdout_rows):
    """Marks the last rows of every volume series as the test set."""
    return series.holdout_split(volume_cube(spark, sf_dir), n)


def strict_centered_mean(spark, sf_dir):
    """Three-row centred mean of every volume series, only where both neighbours exist."""
    return series.strict_centered_mean(volume_cube(spark, sf_dir))


def series_trend_and_change(spark, sf_dir):
    """Rolling trend and month-on-month change of every volume and severity series."""
    return series.trend_and_change(volume_cube(spark, sf_dir), severity_cube(spark, sf_dir))


def forecast_fallback_series(spark, sf_dir, floor: int = DEFAULTS.city_floor):
    """Series too short or constant to fit, with the reason."""
    vol = volume_cube(spark, sf_dir)
    v = scoring.fallback_series(series.volume_gap_fill(vol, floor), VOLUME)
    s = scoring.fallback_series(series.severity_gap_fill(severity_cube(spark, sf_dir), vol,
                                                         floor), SEVERITY)
    return v.unionByName(s)


# -- model-based forecasts -----------------------------------------------------------------------

def forecast_points(gap_filled: DataFrame, settings: ForecastSettings,
                    horizon: int | None = None) -> DataFrame:
    """Fitted points of every series, checkpointed to the shared folder: the fit runs once
    even though scoring, gating and trends all read the points."""
    points = model.fit_predict(gap_filled, SERIES_KEYS, horizon or settings.horizon,
                               settings.interval_width, settings.min_rows,
                               settings.fallback_on_constant)
    return checkpoint(points)


def fit_status(points: DataFrame) -> DataFrame:
    return points.groupBy(*SERIES_KEYS).agg(F.first("fit_status").alias("fit_status"))


def fit_predict_all_series(spark, sf_dir, floor: int = DEFAULTS.city_floor):
    """Predictions with intervals for every volume and severity series, history and future."""
    vol = volume_cube(spark, sf_dir)
    v = forecast_points(series.volume_gap_fill(vol, floor), VOLUME)
    s = forecast_points(series.severity_gap_fill(severity_cube(spark, sf_dir), vol, floor),
                        SEVERITY)
    return (v.withColumn("kind", F.lit("volume"))
            .unionByName(s.withColumn("kind", F.lit("severity"))))


def _scored(points: DataFrame, settings: ForecastSettings) -> DataFrame:
    status = scoring.series_status(points, fit_status(points), settings)
    p = scoring.with_trend_and_change(points, settings.trend_window)
    return p.join(status.drop("fit_status"), list(SERIES_KEYS), "left")


def forecast_volume_all_series(spark, sf_dir, floor: int = DEFAULTS.city_floor,
                               horizon: int = VOLUME.horizon):
    """Every volume series at all eight levels: points with intervals, rolling trend and
    change, and per-series MAPE, reliability and display decision."""
    gap = series.volume_gap_fill(volume_cube(spark, sf_dir), floor)
    return _scored(forecast_points(gap, VOLUME, horizon), VOLUME)


def forecast_severity_all_series(spark, sf_dir, as_of: str = "2026-01-20",
                                 floor: int = DEFAULTS.city_floor,
                                 horizon: int = SEVERITY.horizon):
    """Every severity series: the horizon anchored at as_of's month, with MAPE and
    reliability per series."""
    gap = series.severity_gap_fill(severity_cube(spark, sf_dir), volume_cube(spark, sf_dir),
                                   floor)
    points = forecast_points(gap, SEVERITY, horizon)
    status = scoring.series_status(points, fit_status(points), SEVERITY)
    anchored = scoring.anchor_horizon(points, to_date(as_of), horizon)
    return anchored.join(status.drop("fit_status"), list(SERIES_KEYS), "left")


def forecast_chosen_series(spark, sf_dir, neighborhoods=(), dim: str = "department", item: str = "ALL",
                           floor: int = DEFAULTS.city_floor, horizon: int = VOLUME.horizon):
    """The forecast months of the neighborhoods and item a user picks, or why none are shown."""
    keys = list(SERIES_KEYS)
    # Stored, since joins on keys that the planner knows to be constant would become cross joins.
    chosen = checkpoint(series.chosen_series(spark, neighborhoods, item, dim))
    points = checkpoint(forecast_volume_all_series(spark, sf_dir, floor, horizon).join(
        F.broadcast(chosen), keys, "left_semi"))
    status = ("mape", "reliability", "accepted", "reject_reason")
    found = points.groupBy(*keys).agg(*(F.first(c, ignorenulls=True).alias(c) for c in status))
    # A choice that has no series is rejected like one without a score.
    states = chosen.join(found.withColumn("_known", F.lit(True)), keys, "left").select(
        *keys, "mape", F.coalesce("reliability", F.lit("Unreliable")).alias("reliability"),
        F.coalesce("accepted", F.lit(False)).alias("accepted"),
        F.when(F.col("_known"), F.col("reject_reason")).otherwise("mape").alias("reject_reason"))
    gate = scoring.selection_gate(states, points).select("level", "selection_reason")
    shown = scoring.display_table(points, states, VOLUME.trend_window)
    return (states.join(gate, "level")
            .join(shown.join(gate.where("selection_reason is null"), "level", "left_semi").drop("month"),
                  keys, "left")
            .select("level", "neighborhood", (F.col(dim) if item != "ALL" else F.lit("ALL")).alias("item"), "mape",
                    "reliability", "reject_reason", "selection_reason", "ds", "prediction", "trend", "change"))


def reconciled_volume_forecast(spark, sf_dir, floor: int = DEFAULTS.city_floor, horizon: int = VOLUME.horizon):
    """Volume forecasts of all eight levels that add up to the city's."""
    gap = series.volume_gap_fill(volume_cube(spark, sf_dir), floor)
    return reconcile.reconcile(forecast_points(gap, VOLUME, horizon), horizon)


def forecast_model_comparison(spark, sf_dir, floor: int = DEFAULTS.city_floor,
                              held_out: int = DEFAULTS.holdout_rows, min_rows: int = 24):
    """The fitted model against three simple predictions on the held-out last months of every volume
    series, and which was best."""
    keys = list(SERIES_KEYS)
    gap = series.volume_gap_fill(volume_cube(spark, sf_dir), floor)
    long_enough = gap.withColumn("_rows", F.count("*").over(Window.partitionBy(*keys))).where(
        F.col("_rows") >= min_rows).drop("_rows")
    split = series.holdout_split(long_enough, held_out).withColumn("in_train", ~F.col("is_test"))
    # Constant series are fitted too: their stand-in would repeat the held-out values.
    fitted = model.fit_predict(split, SERIES_KEYS, 0, VOLUME.interval_width, 1, False)
    predicted = fitted.where("not in_train").select(*keys, "ds", F.col("yhat").alias("model"))
    rows = scoring.held_out_rows(long_enough, held_out).join(predicted, [*keys, "ds"], "left")
    return scoring.compare_methods(rows, (*scoring.SIMPLE_METHODS, "model"))


def resolution_time_shifts(spark, sf_dir):
    """The lasting level shifts of every monthly severity series."""
    return shifts.resolution_time_shifts(severity_cube(spark, sf_dir))


# -- studies -------------------------------------------------------------------------------------

def _as_series(resampled: DataFrame) -> DataFrame:
    return resampled.select(F.lit("resampled").alias("level"),
                            F.col("series").alias("neighborhood"),
                            F.lit("ALL").alias("department"), F.lit("ALL").alias("division"),
                            F.lit("ALL").alias("category"), "ds", "y")


def citywide_volume_study(spark, sf_dir, city_floor: int = DEFAULTS.city_floor,
                          horizon: int = 12):
    """Citywide monthly volume (well-filled months only) fitted and forecast, actuals spliced
    with predictions, a trailing 3-month mean of the spliced values on future rows, and the
    in-sample error metrics."""
    f = facts(spark, sf_dir)
    s = _as_series(series.monthly_resample_floor(f, city_floor, DEFAULTS.neighborhood_floor)
                   .where(F.col("series") == CITYWIDE))
    points = model.fit_predict(s, SERIES_KEYS, horizon, VOLUME.interval_width, 2, False)
    w = Window.partitionBy(*SERIES_KEYS).orderBy("ds").rowsBetween(-2, 0)
    spliced = F.coalesce(F.col("y"), F.col("yhat"))
    p = points.withColumns({"value": spliced,
                            "trailing_mean": F.when(F.col("is_future"), F.avg(spliced).over(w))})
    metrics = scoring.error_metrics(points)
    return p.join(metrics, list(SERIES_KEYS), "left").select(
        "ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_future", "value", "trailing_mean",
        "n", "mae", "rmse", "mape")


def _busiest_neighborhoods(f: DataFrame, k: int) -> DataFrame:
    known = f.where(F.col("neighborhood") != "None")
    return top_values(known, k, dims=("neighborhood",)).select(F.col("value").alias("series"))


def neighborhood_volume_leaderboard(spark, sf_dir, k: int = 3,
                                    neighborhood_floor: int = DEFAULTS.neighborhood_floor,
                                    min_rows: int = 24, horizon: int = 12):
    """The busiest neighborhoods' monthly volume fitted and ranked by in-sample MAPE."""
    f = facts(spark, sf_dir)
    res = series.monthly_resample_floor(f, DEFAULTS.city_floor, neighborhood_floor)
    res = res.join(_busiest_neighborhoods(f, k), "series", "left_semi")
    s = _as_series(res)
    points = model.fit_predict(s, SERIES_KEYS, horizon, VOLUME.interval_width, min_rows, False)
    fitted = points.join(fit_status(points).where(F.col("fit_status") == "fitted"),
                         list(SERIES_KEYS), "left_semi")
    m = scoring.error_metrics(fitted)
    ranked = m.select(F.col("neighborhood"), "n",
                      *[round_half_even(c, 2).alias(c) for c in ("mape", "mae", "rmse")])
    w = Window.orderBy(F.col("mape").asc_nulls_last(), F.col("neighborhood"))
    return ranked.withColumn("rank", F.row_number().over(w))


def _severity_citywide(spark, sf_dir, floor: int) -> DataFrame:
    gap = series.severity_gap_fill(severity_cube(spark, sf_dir), volume_cube(spark, sf_dir),
                                   floor)
    return gap.where(F.col("level") == "citywide")


def citywide_severity_backtest(spark, sf_dir, floor: int = DEFAULTS.city_floor,
                               holdout: int = DEFAULTS.holdout_rows, horizon: int = 12):
    """Citywide severity with the last `holdout` rows held out: fit on the rest, predict `horizon`
    months after them, the held-out ones first, MAPE over fitted and held-out rows."""
    s = series.holdout_split(_severity_citywide(spark, sf_dir, floor), holdout)
    s = s.withColumn("in_train", ~F.col("is_test"))
    points = model.fit_predict(s, SERIES_KEYS, max(0, horizon - holdout), SEVERITY.interval_width,
                               SEVERITY.min_rows, False)
    m = scoring.recent_mape(points)
    return points.join(m, list(SERIES_KEYS), "left").select(
        "ds", "y", "yhat", "yhat_lower", "yhat_upper", "is_future",
        (~F.col("in_train") & ~F.col("is_future")).alias("is_test"), "mape")


def neighborhood_severity_backtest(spark, sf_dir, k: int = 3, floor: int = DEFAULTS.city_floor,
                                   holdout: int = DEFAULTS.holdout_rows, min_rows: int = 24):
    """For the busiest neighborhoods: severity with `holdout` rows held out, fitted on the
    rest; MAPE on the held-out rows only."""
    f = facts(spark, sf_dir)
    sev = severity_cube(spark, sf_dir)
    low = series.low_volume_months(volume_cube(spark, sf_dir), floor)
    hood = (sev.where(F.col("level") == "neighborhood").join(low.select("ds"), "ds", "left_anti")
            .join(_busiest_neighborhoods(f, k).withColumnRenamed("series", "neighborhood"),
                  "neighborhood", "left_semi"))
    counts = hood.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("_rows"))
    hood = hood.join(counts.where(F.col("_rows") >= min_rows).select(*SERIES_KEYS),
                     list(SERIES_KEYS), "left_semi")
    filled = series.interpolate_by_position(
        series._calendar(hood, low, exempt_citywide=False)
        .join(hood, [*SERIES_KEYS, "ds"], "left"))
    s = series.holdout_split(filled, holdout).withColumn("in_train", ~F.col("is_test"))
    points = model.fit_predict(s, SERIES_KEYS, 0, SEVERITY.interval_width, SEVERITY.min_rows,
                               False)
    test = points.where(~F.col("in_train") & ~F.col("is_future") & (F.col("y") > 0))
    return test.groupBy("neighborhood").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.avg(F.abs(F.col("y") - F.col("yhat")) / F.col("y") * 100.0).alias("holdout_mape"))

