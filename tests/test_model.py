"""The forecasting model on planted series built by the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

KEYS = ("series",)


def planted(spark, n=48, noise=True):
    rows = []
    for i in range(n + 12):
        d = (dt.date(2020 + (i // 12), i % 12 + 1, 28))
        y = 100 + 2 * i + 20 * math.sin(2 * math.pi * (i % 12) / 12)
        y += (1.5 if i % 2 else -1.5) if noise else 0
        rows.append(("s", d, y, i < n))
    return spark.createDataFrame(rows, "series string, ds date, y double, truth boolean")


def test_volume_forecast_output_is_consistent(spark, data_root):
    from civicpulse.plans.forecasting import forecast_volume_all_series
    out = forecast_volume_all_series(spark, f"{data_root}/sf0.1")
    per = out.groupBy("level", "neighborhood", "department", "division", "category").agg(
        F.first("fit_status").alias("status"), F.count_if("is_future").alias("future"),
        F.first("mape").alias("mape"), F.first("accepted").alias("accepted"),
        F.first("reject_reason").alias("reason"),
        F.min(F.when(F.col("is_future"), F.col("yhat"))).alias("min_future")).collect()
    assert per
    for r in per:
        if r.status != "fitted":
            assert r.future == 0 and r.mape is None and r.reason == "mape"
        else:
            assert r.future == 12
            if r.accepted:
                assert r.mape <= 100 and r.min_future >= 0
    bounds = out.where("yhat_lower > yhat OR yhat > yhat_upper").count()
    assert bounds == 0
