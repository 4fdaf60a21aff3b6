"""Gap filling, window statistics, scoring and gating on small series built by the test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from civicpulse.config import VOLUME
from civicpulse.operators import scoring, series
from civicpulse.plans import forecasting

D = dt.date
KEYS = ("level", "neighborhood", "department", "division", "category")


def cube(spark, points, level="citywide"):
    rows = [(level, "CITYWIDE", "ALL", "ALL", "ALL", d, float(y)) for d, y in points]
    return spark.createDataFrame(
        rows, "level string, neighborhood string, department string, division string, "
              "category string, ds date, y double")


def test_gap_fill_zero_and_linear(spark):
    # January 2, April 8, February excluded by a low citywide count.
    vol = cube(spark, [(D(2024, 1, 31), 2000), (D(2024, 2, 29), 10), (D(2024, 4, 30), 8000)])
    sev = cube(spark, [(D(2024, 1, 31), 2.0), (D(2024, 4, 30), 8.0)], level="category")
    vfill = series.volume_gap_fill(vol, floor=1000).orderBy("ds").collect()
    assert [(r.ds, r.y) for r in vfill] == [(D(2024, 1, 31), 2000), (D(2024, 3, 31), 0),
                                            (D(2024, 4, 30), 8000)]
    sfill = series.severity_gap_fill(sev, vol, floor=1000).orderBy("ds").collect()
    assert [(r.ds, r.y) for r in sfill] == [(D(2024, 1, 31), 2.0), (D(2024, 3, 31), 5.0),
                                            (D(2024, 4, 30), 8.0)]


def test_rolling_trend_and_change(spark):
    ds = [D(2024, m, 1) for m in (1, 2, 3, 4)]
    s = cube(spark, list(zip(ds, [1.0, 2.0, 4.0, 8.0])))
    r3 = s.select(series.rolling_trend(F.col("y"), 3).alias("t"), "ds").orderBy("ds").collect()
    assert [x.t for x in r3] == pytest.approx([1.5, 7 / 3, 14 / 3, 6])
    r2 = s.select(series.rolling_trend(F.col("y"), 2).alias("t"), "ds").orderBy("ds").collect()
    assert [x.t for x in r2] == pytest.approx([1, 1.5, 3, 6])
    z = cube(spark, list(zip(ds, [0.0, 0.0, 5.0, 0.0])))
    pc = z.select(series.pct_change(F.col("y")).alias("p"), "ds").orderBy("ds").collect()
    assert [x.p for x in pc][:2] == [0.0, 0.0] and math.isinf(pc[2].p) and pc[3].p == -100.0


def points_frame(spark, rows):
    return spark.createDataFrame(
        [("citywide", "CITYWIDE", "ALL", "ALL", "ALL", *r) for r in rows],
        "level string, neighborhood string, department string, division string, "
        "category string, ds date, y double, yhat double, yhat_lower double, "
        "yhat_upper double, is_future boolean")


def test_anchor_horizon_pads(spark):
    p = points_frame(spark, [
        (D(2024, 4, 30), 9.0, 9.0, None, None, False),
        (D(2024, 5, 31), None, 10.0, None, None, True),
        (D(2024, 6, 30), None, 11.0, None, None, True),
        (D(2024, 7, 31), None, 12.0, None, None, True)])
    got = scoring.anchor_horizon(p, D(2024, 6, 15), 3).orderBy("ds").collect()
    assert [(r.ds, r.yhat, r.padded) for r in got] == [
        (D(2024, 6, 30), 11.0, False), (D(2024, 7, 31), 12.0, False),
        (D(2024, 8, 31), 12.0, True)]
    assert got[2].pct_change == 0.0


def test_recent_mape_and_reliability(spark):
    p = points_frame(spark, [
        (D(2024, 1, 31), 100.0, 110.0, None, None, False),
        (D(2024, 2, 29), 0.0, 5.0, None, None, False),
        (D(2024, 3, 31), 200.0, 160.0, None, None, False)])
    assert scoring.recent_mape(p).first().mape == pytest.approx(15.0)
    vals = spark.createDataFrame([(30.0,), (30.01,), (50.0,), (50.01,), (None,)], "m double")
    got = [r[0] for r in vals.select(scoring.reliability(F.col("m"), VOLUME.max_mape)).collect()]
    assert got == ["Reliable", "Possibly Unreliable", "Possibly Unreliable", "Unreliable",
                   "Unreliable"]


def test_series_gate_reasons(spark):
    rows = []
    status = []
    for name, err, negative in [("a", 1.0, False), ("b", 1.001, False), ("c", 0.1, True)]:
        for m in range(1, 4):
            rows.append((name, D(2024, m, 28), 100.0, 100.0 * (1 + err), False))
        rows.append((name, D(2024, 4, 30), None, -1.0 if negative else 5.0, True))
        status.append((name, "fitted"))
    p = spark.createDataFrame(
        [("neighborhood", n, "ALL", "ALL", "ALL", d, y, yh, None, None, f)
         for n, d, y, yh, f in rows],
        "level string, neighborhood string, department string, division string, "
        "category string, ds date, y double, yhat double, yhat_lower double, "
        "yhat_upper double, is_future boolean")
    st = spark.createDataFrame([("neighborhood", n, "ALL", "ALL", "ALL", s) for n, s in status],
                               "level string, neighborhood string, department string, "
                               "division string, category string, fit_status string")
    got = {r.neighborhood: (r.accepted, r.reject_reason)
           for r in scoring.series_status(p, st, VOLUME).collect()}
    assert got == {"a": (True, None), "b": (False, "mape"), "c": (False, "negative")}
    gate = scoring.selection_gate(scoring.series_status(p, st, VOLUME), p).first()
    assert (gate.accepted, gate.selection_reason) == (False, "negative")


def test_fallback_series(spark):
    short = [(D(2024, m, 28), float(m)) for m in range(1, 12)]
    const = [(D(2022 + m // 12, m % 12 + 1, 28), 5.0) for m in range(24)]
    s = cube(spark, short, level="a").unionByName(cube(spark, const, level="b"))
    got = {r.level: r.reason for r in scoring.fallback_series(s, VOLUME).collect()}
    assert got == {"a": "short", "b": "constant"}


def test_select_series_by_sentinels(spark):
    rows = [("citywide", "CITYWIDE", "ALL", "ALL", "ALL", D(2024, 1, 31), 5.0),
            ("neighborhood", "Old Town", "ALL", "ALL", "ALL", D(2024, 1, 31), 2.0),
            ("category", "CITYWIDE", "ALL", "ALL", "Roads", D(2024, 1, 31), 3.0),
            ("neighborhood_category", "Old Town", "ALL", "ALL", "Roads", D(2024, 1, 31), 1.0)]
    c = spark.createDataFrame(rows, "level string, neighborhood string, department string, "
                                    "division string, category string, ds date, y double")
    assert series.select_series(c).first().y == 5.0
    assert series.select_series(c, "  OLD  TOWN").first().y == 2.0
    assert series.select_series(c, None, "ROADS", "category").first().y == 3.0
    assert series.select_series(c, "old town", "roads", "category").first().y == 1.0
    assert series.select_series(c, "Nowhere").count() == 0


def test_cubes_are_read_from_their_stored_copy(spark, data_root):
    for cube_of in (forecasting.volume_cube, forecasting.severity_cube):
        plan = cube_of(spark, f"{data_root}/sf0.001")._jdf.queryExecution().analyzed().toString()
        assert "Aggregate" not in plan and "Relation" in plan
