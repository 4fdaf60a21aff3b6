"""The forecasting studies over a small table whose monthly counts and durations the test plants."""

import datetime as dt
import math

import pytest

from civicpulse.plans import forecasting
from civicpulse.session import new_work_dir

MONTHS = [dt.datetime(2020 + m // 12, m % 12 + 1, 10) for m in range(42)]
SCHEMA = ("case_number string, created_date timestamp_ntz, closed_date timestamp_ntz, neighborhood string, "
          "department string, division string, case_type string, category string, latitude double, "
          "longitude double")


def requests_in(m):
    """Made-up requests of month m: Alpha has 6, Beta 4 and 8 in turn, Gamma 1. They take 4 days, and 8
    from the 35th month on."""
    days = dt.timedelta(days=4 if m < 34 else 8)
    return [(MONTHS[m], MONTHS[m] + days, name)
            for name, n in (("Alpha", 6), ("Beta", 4 + 4 * (m % 2)), ("Gamma", 1)) for _ in range(n)]


@pytest.fixture(scope="module")
def tables(spark):
    path = new_work_dir(spark, "test-studies")
    rows = [r for m in range(len(MONTHS)) for r in requests_in(m)]
    spark.createDataFrame(
        [(f"{i:012}", created, closed, name, "Works", "Roads", "Pothole", "Streets", 29.7, -95.3)
         for i, (created, closed, name) in enumerate(rows)], SCHEMA,
    ).write.parquet(f"{path}/service_requests.parquet")
    return path


def test_volume_study_splices_and_scores(spark, tables):
    rows = forecasting.citywide_volume_study(spark, tables, city_floor=5).orderBy("ds").collect()
    known, future = rows[:-12], rows[-12:]
    assert [r.y for r in known] == [len(requests_in(m)) for m in range(len(MONTHS) - 1)]
    assert all(r.y is None and r.is_future for r in future) and not any(r.is_future for r in known)
    values = [r.yhat if r.is_future else r.y for r in rows]
    assert [r.value for r in rows] == values
    assert all(r.trailing_mean is None for r in known)
    assert [r.trailing_mean for r in future] == pytest.approx(
        [sum(values[i - 2:i + 1]) / 3 for i in range(len(known), len(rows))])
    errors = [r.y - r.yhat for r in known]
    assert (rows[0].n, rows[0].mae, rows[0].rmse, rows[0].mape) == pytest.approx((
        len(known), sum(map(abs, errors)) / len(known),
        math.sqrt(sum(e * e for e in errors) / len(known)),
        sum(abs(e) / r.y * 100 for e, r in zip(errors, known)) / len(known)))


def test_leaderboard_ranks_the_busiest_by_error(spark, tables):
    rows = forecasting.neighborhood_volume_leaderboard(
        spark, tables, k=2, neighborhood_floor=0).orderBy("rank").collect()
    assert [(r.rank, r.neighborhood, r.n) for r in rows] == [(1, "Alpha", 41), (2, "Beta", 41)]
    assert rows[0].mape == pytest.approx(0, abs=0.1) and rows[1].mape > 5


def test_severity_backtests_do_not_learn_held_out_months(spark, tables):
    # The last two months are left out, so the six before them, all of 8 days, are held out.
    rows = forecasting.citywide_severity_backtest(spark, tables, floor=5).orderBy("ds").collect()
    known = [r for r in rows if not r.is_future]
    assert [r.y for r in known] == [4.0] * 34 + [8.0] * 6
    assert [r.is_test for r in known] == [False] * 34 + [True] * 6 and len(rows) == 46
    assert [r.yhat for r in rows] == pytest.approx([4.0] * 46, abs=0.05)

    found = forecasting.neighborhood_severity_backtest(spark, tables, k=2, floor=5).collect()
    assert sorted((r.neighborhood, r.test_rows) for r in found) == [("Alpha", 6), ("Beta", 6)]
    assert [r.holdout_mape for r in found] == pytest.approx([50.0, 50.0], abs=1)
