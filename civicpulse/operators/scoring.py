"""Scoring, gating and presentation of forecasts.

These operators take forecast points as plain columns — series keys, ``ds``, ``y`` (null for
future rows), ``yhat``, ``yhat_lower``, ``yhat_upper``, ``is_future`` — so they work the same
on the model's output and on any other prediction. All per-series work is aggregates or windows
partitioned by the series keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.config import DEFAULTS, ForecastSettings
from civicpulse.functions import add_month_ends, percent_change, round_half_even
from civicpulse.operators.series import SERIES_KEYS


def fallback_series(series: DataFrame, settings: ForecastSettings,
                    keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Series that are not fitted: too short, or (volume only) constant."""
    g = series.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                                  F.min("y").alias("_lo"), F.max("y").alias("_hi"))
    reason = F.when(F.col("rows") < settings.min_rows, "short")
    if settings.fallback_on_constant:
        reason = reason.when(F.col("_lo") == F.col("_hi"), "constant")
    return (g.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(settings.kind).alias("kind"), *keys, "rows", "reason"))


def reliability(mape: Column, max_mape: float, share: float = DEFAULTS.reliable_share) -> Column:
    return (F.when(mape <= share * max_mape, "Reliable")
            .when(mape <= max_mape, "Possibly Unreliable")
            .otherwise("Unreliable"))


def recent_mape(points: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                years: int = DEFAULTS.mape_years) -> DataFrame:
    """In-sample MAPE over actual rows with y > 0 in the `years` before the last forecast
    month (counted from the last future ds), per series."""
    last = F.max("ds").over(Window.partitionBy(*keys))
    p = points.withColumn("_last", last)
    scored = (~F.col("is_future")) & (F.col("y") > 0) & F.col("yhat").isNotNull() & \
        (F.col("ds") >= add_month_ends(F.col("_last"), -12 * years))
    err = F.abs(F.col("y") - F.col("yhat")) / F.col("y") * 100.0
    return p.groupBy(*keys).agg(F.avg(F.when(scored, err)).alias("mape"))


def series_status(points: DataFrame, fit_status: DataFrame, settings: ForecastSettings,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series: MAPE (null for unfitted series), reliability and the first failed display
    check: 'fit_failed', 'mape' (null or above the limit), 'no_future', 'negative'."""
    m = recent_mape(points, keys)
    fut = points.groupBy(*keys).agg(
        F.count_if(F.col("is_future")).alias("_future"),
        F.bool_or(F.col("is_future") & (F.col("yhat") < 0)).alias("_negative"))
    s = fit_status.join(m, list(keys), "left").join(fut, list(keys), "left")
    fitted = F.col("fit_status") == "fitted"
    mape = F.when(fitted, F.col("mape"))
    reason = (F.when(F.col("fit_status") == "failed", "fit_failed")
              .when(mape.isNull() | (mape > DEFAULTS.mape_reject_above), "mape")
              .when(F.coalesce(F.col("_future"), F.lit(0)) == 0, "no_future")
              .when(F.coalesce(F.col("_negative"), F.lit(False)), "negative"))
    return s.select(*keys, "fit_status", mape.alias("mape"),
                    reliability(mape, settings.max_mape).alias("reliability"),
                    reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def selection_gate(status: DataFrame, points: DataFrame, keys: Sequence[str] = SERIES_KEYS,
                   group: str = "level", selected: DataFrame | None = None) -> DataFrame:
    """Whether a selection of series (`selected`: their keys; all by default) can be shown:
    'negative' if any selected series was
    rejected for a negative prediction, 'none_left' if none was accepted, 'zero_total' if the
    accepted series' rounded future predictions sum to 0."""
    if selected is not None:
        status = status.join(selected.select(*keys), list(keys), "left_semi")
    fut = (points.where(F.col("is_future")).join(status.where(F.col("accepted"))
                                                 .select(*keys), list(keys), "left_semi")
           .groupBy(group).agg(F.sum(F.rint("yhat")).alias("_total")))
    g = status.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("series_selected"),
        F.count_if(F.col("accepted")).cast("bigint").alias("series_accepted"),
        F.bool_or(F.col("reject_reason") == "negative").alias("_neg"))
    g = g.join(fut, group, "left")
    reason = (F.when(F.col("_neg"), "negative")
              .when(F.col("series_accepted") == 0, "none_left")
              .when(F.coalesce(F.col("_total"), F.lit(0.0)) == 0, "zero_total"))
    return g.select(group, "series_selected", "series_accepted",
                    reason.isNull().alias("accepted"), reason.alias("selection_reason"))


def with_trend_and_change(points: DataFrame, window: int,
                          keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rolling trend and percent change of coalesce(y, yhat), actuals then future rows."""
    w = Window.partitionBy(*keys).orderBy("ds")
    frame = w.rowsBetween(-1, 1) if window == 3 else w.rowsBetween(-(window - 1), 0)
    v = F.coalesce(F.col("y"), F.col("yhat"))
    return points.withColumns({"rolling_trend": F.avg(v).over(frame),
                               "pct_change": percent_change(v, F.lag(v).over(w))})


def display_table(points: DataFrame, status: DataFrame, window: int,
                  keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Future rows of accepted series as shown to users."""
    p = with_trend_and_change(points, window, keys)
    p = p.join(status.where(F.col("accepted")).select(*keys), list(keys), "left_semi")
    return p.where(F.col("is_future")).select(
        F.date_format("ds", "MMMM yyyy").alias("month"), "ds", *keys,
        F.rint("yhat").cast("bigint").alias("prediction"),
        F.rint("rolling_trend").cast("bigint").alias("trend"),
        F.when(F.col("pct_change").isin(float("inf"), float("-inf")), F.col("pct_change"))
        .otherwise(round_half_even("pct_change", 1)).alias("change"))


def anchor_horizon(points: DataFrame, as_of: dt.date, horizon: int,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Future rows from as_of's month on, at most `horizon`, padded to `horizon` rows.

    Padding repeats the last kept prediction (or the last actual when none is kept) on the
    following month ends, with change 0.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    v = F.coalesce(F.col("y"), F.col("yhat"))
    p = points.withColumn("pct_change", percent_change(v, F.lag(v).over(w)))
    anchor = F.last_day(F.lit(as_of))
    fut = p.where(F.col("is_future") & (F.col("ds") >= anchor))
    fut = fut.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= horizon)
    kept = fut.select(*keys, "ds", "yhat", "pct_change", F.lit(False).alias("padded"))
    last_actual = (p.where(~F.col("is_future")).groupBy(*keys)
                   .agg(F.max_by("y", "ds").alias("_y_last")))
    last_kept = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                        F.max("ds").alias("_ds"),
                                        F.max_by("yhat", "ds").alias("_yhat"))
    base = last_actual.join(last_kept, list(keys), "left").select(
        *keys, F.coalesce("_n", F.lit(0)).alias("_n"),
        F.coalesce("_ds", add_month_ends(anchor, -1)).alias("_ds"),
        F.coalesce("_yhat", "_y_last").alias("_v"))
    pads = base.where(F.col("_n") < horizon).select(
        *keys, "_ds", "_v", F.explode(F.sequence(F.lit(1), F.lit(horizon) - F.col("_n")))
        .alias("_j"))
    padded = pads.select(*keys, add_month_ends(F.col("_ds"), F.col("_j")).alias("ds"),
                         F.col("_v").alias("yhat"), F.lit(0.0).alias("pct_change"),
                         F.lit(True).alias("padded"))
    return kept.unionByName(padded)


def current_month(points: DataFrame, as_of: dt.date) -> DataFrame:
    """The prediction for as_of's month, without gating."""
    return points.where(F.col("is_future") & (F.col("ds") == F.last_day(F.lit(as_of)))) \
        .select("ds", "yhat")


def error_metrics(points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """In-sample MAE, RMSE and MAPE (over y > 0) of actual rows that have a prediction."""
    s = points.where(~F.col("is_future") & F.col("yhat").isNotNull() & F.col("y").isNotNull())
    e = F.col("y") - F.col("yhat")
    return s.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.when(F.col("y") > 0, F.abs(e) / F.col("y") * 100.0)).alias("mape"))


def residuals(points: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    s = points.where(~F.col("is_future") & F.col("yhat").isNotNull())
    return s.select(*keys, "ds", F.col("y").cast("double").alias("y"), "yhat", "yhat_lower",
                    "yhat_upper", (F.col("y") - F.col("yhat")).alias("residual"),
                    ((F.col("y") < F.col("yhat_lower")) | (F.col("y") > F.col("yhat_upper")))
                    .alias("outside"))


SIMPLE_METHODS = ("last", "seasonal", "mean12")


def held_out_rows(series: DataFrame, held_out: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The last `held_out` rows of every series with three simple predictions made from the rows before
    them: the last value, the value 12 rows earlier, and the mean of the last 12."""
    whole = Window.partitionBy(*keys)
    back = F.row_number().over(whole.orderBy(F.desc("ds")))
    place = F.col("_back") - held_out
    return (series.withColumns({"_back": back, "seasonal": F.lag("y", 12).over(whole.orderBy("ds"))})
            .withColumns({"last": F.max(F.when(place == 1, F.col("y"))).over(whole),
                          "mean12": F.avg(F.when(place.between(1, 12), F.col("y"))).over(whole)})
            .where(place <= 0).select(*keys, "ds", "y", *SIMPLE_METHODS))


def compare_methods(rows: DataFrame, methods: Sequence[str], keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """MAPE of each method (a column of predictions) over rows with y above 0, and the best method; of
    equal ones the first."""
    y = F.when(F.col("y") > 0, F.col("y"))
    scores = rows.groupBy(*keys).agg(*[
        F.avg(F.abs(F.col("y") - F.col(m)) / y * 100.0).alias(f"mape_{m}") for m in methods])
    least = F.least(*(f"mape_{m}" for m in methods))
    best = F.coalesce(*(F.when(F.col(f"mape_{m}") == least, F.lit(m)) for m in methods))
    return scores.withColumn("best", best)
