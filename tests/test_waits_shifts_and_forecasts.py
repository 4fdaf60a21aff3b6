"""Waits, level shifts, period summaries and forecast comparisons against brute force, on made-up rows
and on the small tables."""

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from civicpulse.operators import periods, series, shifts, waiting
from civicpulse.operators.series import SERIES_KEYS
from civicpulse.plans import forecasting, reports
from civicpulse.sources.tables import REQUEST_SCHEMA, read_requests

DAY = dt.datetime(2024, 1, 1)


def request(case, took=None, created=DAY, hood="Elm"):
    closed = None if took is None else created + dt.timedelta(days=took)
    return (case, created, closed, hood, "Works", None, "Pothole", "Roads", 29.7, -95.4)


def test_open_requests_count_as_long_as_they_were_watched(spark):
    as_of = DAY + dt.timedelta(days=10)
    rows = [request("1", 1), request("2", 2), request("3", 4), request("4", created=as_of - dt.timedelta(days=2)),
            request("later", 1, as_of + dt.timedelta(days=1)), request("none", hood="Oak")]
    found = {(r.level, r.item): tuple(r)[2:] for r in waiting.closure_time(
        spark.createDataFrame(rows, REQUEST_SCHEMA), as_of).collect()}
    # Open after 1, 2 and 4 days: 3/4, 3/4 * 2/3 and 0.
    assert found["neighborhood", "Elm"] == (4, 1, 2, pytest.approx(50), pytest.approx(100))
    assert found["neighborhood", "Oak"] == (1, 1, None, 0, 0)
    assert found["citywide", "ALL"][:2] == (5, 2)


def _cheapest(y):
    """Starts of the cheapest split, by trying all."""
    n, penalty = len(y), 3 * math.log(len(y)) * np.mean(np.diff(y) ** 2) / 2
    best = None
    for cuts in range(n // 6):
        for at in itertools.combinations(range(6, n - 5), cuts):
            edges = [0, *at, n]
            if all(b - a >= 6 for a, b in zip(edges, edges[1:])):
                cost = penalty * cuts + sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                if best is None or cost < best[0] - 1e-6:
                    best = cost, edges[:-1]
    return best[1]


def test_level_shifts_equal_the_best_of_all_splits():
    r = np.random.default_rng(3)
    assert shifts.level_shifts(np.array([2.0] * 12 + [6.0] * 12)) == [0, 12]
    assert shifts.level_shifts(np.full(30, 4.0)) == [0]
    for n in (24, 25, 27, 30):
        for step in (0, 1, 3, 8):
            y = r.normal(size=n) + step * (np.arange(n) >= r.integers(6, n - 6)) - step * (np.arange(n) >= n - 7)
            assert shifts.level_shifts(y) == _cheapest(y)
        y = r.integers(0, 2, n).astype(float)  # many ties
        assert shifts.level_shifts(y) == _cheapest(y)


def test_segments_cover_each_series_once(spark, data_root):
    d = f"{data_root}/sf0.001"
    found = forecasting.resolution_time_shifts(spark, d).toPandas()
    rows = forecasting.severity_cube(spark, d).toPandas().groupby(list(SERIES_KEYS))
    assert len(found)
    for key, segments in found.sort_values("segment").groupby(list(SERIES_KEYS)):
        mine = rows.get_group(key).sort_values("ds")
        parts = [mine[(mine.ds >= s.from_ds) & (mine.ds <= s.to_ds)].y for s in segments.itertuples()]
        assert sum(map(len, parts)) == len(mine) and min(map(len, parts)) >= 6
        assert [p.mean() for p in parts] == pytest.approx(segments.mean_days.tolist())


@pytest.mark.parametrize("first,last", [("2025-03", "2025-03"), ("2010-01", "2030-12"), ("2024-02", "2025-01")])
def test_period_quantiles_stay_within_the_rank_error(spark, data_root, first, last):
    requests = read_requests(spark, f"{data_root}/sf0.01")
    view = reports.analytic_view(spark, f"{data_root}/sf0.01").where(f"year_month between '{first}' and '{last}'")
    rows = view.select("department", "category", "neighborhood", "resolution_days").toPandas()
    found = periods.period_report(periods.monthly_summaries(requests), first, last).collect()
    assert len(found) == 1 + sum(rows[d].nunique() for d in periods.PERIOD_DIMS)
    for f in found:
        mine = rows if f.dim == "citywide" else rows[rows[f.dim] == f["item"]]
        days = mine.resolution_days.dropna()
        assert (f.requests, f.resolved) == (len(mine), len(days))
        if f.resolved:
            assert f.max_days == days.max() and f.mean_days == pytest.approx(days.mean())
            slack = max(1, 0.01 * len(days))
            for q, value in ((0.5, f.median_days), (0.9, f.p90_days)):
                assert (days < value).sum() <= q * len(days) + slack
                assert (days > value).sum() <= (1 - q) * len(days) + slack


def test_methods_are_scored_on_rows_they_did_not_see(spark, data_root):
    d = f"{data_root}/sf0.001"
    gap = forecasting.volume_series_gap_fill(spark, d, 10).toPandas().sort_values("ds")
    found = {tuple(r)[:5]: r for r in forecasting.forecast_model_comparison(spark, d, 10).collect()}
    long = {k: g.y.astype(float).to_numpy() for k, g in gap.groupby(list(SERIES_KEYS)) if len(g) >= 24}
    assert found.keys() == long.keys() and long
    for key, y in long.items():
        old, new = y[:-6], y[-6:]
        guesses = {"last": np.full(6, old[-1]), "seasonal": y[-18:-12], "mean12": np.full(6, old[-12:].mean())}
        row, some = found[key], new > 0
        for name, guess in guesses.items():
            want = (abs(new - guess) / np.where(some, new, 1))[some].mean() * 100 if some.any() else None
            assert row[f"mape_{name}"] == (want if want is None else pytest.approx(want))
        scores = {m: row[f"mape_{m}"] for m in (*guesses, "model")}
        assert row.best == (min(scores, key=scores.get) if some.any() else None)


def test_reconciled_forecasts_add_up(spark, data_root):
    p = forecasting.reconciled_volume_forecast(spark, f"{data_root}/sf0.001", 10).toPandas()
    series_count = forecasting.volume_series_gap_fill(spark, f"{data_root}/sf0.001", 10).select(
        *SERIES_KEYS).distinct().count()
    assert len(p) == 12 * series_count and (p.prediction >= 0).all()
    city = p[p.level == "citywide"].set_index("ds").prediction
    for level, _ in series.LEVELS:
        assert p[p.level == level].groupby("ds").prediction.sum().sub(city).abs().max() < 1e-6 * city.max()
    for dim in ("department", "division", "category"):
        cells = p[p.level == f"neighborhood_{dim}"]
        for by, level in (("neighborhood", "neighborhood"), (dim, dim)):
            whole = p[p.level == level].set_index(["ds", by]).prediction
            sums = cells.groupby(["ds", by]).prediction.sum()
            assert np.allclose(sums, whole.loc[sums.index], rtol=1e-6) and len(sums) == len(whole)


def test_chosen_series_are_shown_or_explained(spark, data_root):
    d = f"{data_root}/sf0.001"
    page = forecasting.forecast_chosen_series(spark, d, floor=10).collect()
    assert len(page) == 12 and {(r.level, r.neighborhood, r["item"]) for r in page} == {("citywide", "CITYWIDE", "ALL")}
    assert all(r.prediction is not None and r.selection_reason is None for r in page)
    busy = forecasting.volume_cube(spark, d).where("level = 'neighborhood'").orderBy("y", ascending=False).first()
    names = [f"  {busy.neighborhood.upper()} ", busy.neighborhood.lower(), "Nowhere"]
    page = forecasting.forecast_chosen_series(spark, d, names, floor=10).collect()
    lost = [r for r in page if r.neighborhood == "Nowhere"]
    assert [(r.mape, r.reliability, r.reject_reason, r.ds) for r in lost] == [(None, "Unreliable", "mape", None)]
    assert {r.neighborhood for r in page} == {busy.neighborhood, "Nowhere"}
