"""Hand-worked cases for expressions and aggregates (small rows built by the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civicpulse.functions import (normalize_label, parse_number, parse_timestamp,
                                  resolution_days, retention_cutoff)
from civicpulse.operators import marts, series, view
from civicpulse.sources.tables import REQUEST_SCHEMA

T = dt.datetime


def requests(spark, rows):
    full = []
    for r in rows:
        base = dict(case_number=None, created_date=None, closed_date=None, neighborhood="Ash",
                    department="Works", division="Roads", case_type="Pothole",
                    category="Roads", latitude=29.7, longitude=-95.4)
        base.update(r)
        full.append(tuple(base[c.strip().split(" ")[0]] for c in REQUEST_SCHEMA.split(",")))
    return spark.createDataFrame(full, REQUEST_SCHEMA)


def with_days(days, month=1, **extra):
    start = T(2024, month, 1)
    out = []
    for i, d in enumerate(days):
        closed = None if d is None else start + dt.timedelta(days=d)
        out.append(dict(case_number=f"c{i}", created_date=start, closed_date=closed, **extra))
    return out


@pytest.mark.parametrize("raw,want", [
    ("WEEDS/TRASH", "Weeds/Trash"), ("1-URGENT", "1-Urgent"), (None, "None"),
    ("  new  prairie\tgardens ", "New Prairie Gardens"), ("LOS ÁLAMOS", "Los Álamos"),
    ("o'brien", "O'Brien"), ("", ""),
])
def test_normalize_label(spark, raw, want):
    got = spark.createDataFrame([(raw,)], "x string").select(normalize_label("x")).first()[0]
    assert got == want


def test_resolution_days_rounds_half_to_even(spark):
    rows = [(T(2024, 1, 1), T(2024, 1, 3, 12)), (T(2024, 1, 1), T(2024, 1, 4, 12)),
            (T(2024, 2, 10), T(2024, 2, 8)), (T(2024, 1, 1), None)]
    df = spark.createDataFrame(rows, "created_date timestamp_ntz, closed_date timestamp_ntz")
    assert [r[0] for r in df.select(resolution_days()).collect()] == [2, 4, -2, None]


def test_resolution_days_ignores_session_time_zone(spark):
    # A span over a daylight-saving change in the session zone is still 24 wall-clock hours.
    rows = [(T(2024, 3, 9, 12), T(2024, 3, 10, 12))]
    df = spark.createDataFrame(rows, "created_date timestamp_ntz, closed_date timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        assert df.select(resolution_days()).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parsing_of_extract_values(spark):
    df = spark.createDataFrame(
        [("2024-01-01 10:00:00", "29.5"), ("2024-01-01 10:00:00.000", "NaN"), ("junk", "x"),
         ("N/A", ""), ("2024-02-30 10:00:00", "-95.123456789012345"), ("2024-01-01", None)],
        "d string, n string")
    got = df.select(parse_timestamp("d"), parse_number("n")).collect()
    assert [r[0] for r in got] == [T(2024, 1, 1, 10), T(2024, 1, 1, 10), None, None, None, None]
    assert [r[1] for r in got][:4] == [29.5, None, None, None]


def test_retention_cutoff():
    assert retention_cutoff(dt.date(2026, 1, 13), 9) == T(2017, 1, 1)
    assert retention_cutoff(dt.date(2026, 1, 20), 9) == T(2017, 1, 1)
    assert retention_cutoff(dt.date(2026, 3, 2), 1) == T(2025, 3, 1)


def test_resolution_stats_and_thresholds(spark):
    df = requests(spark, with_days([1, 2, 3, 10, None]))
    f = view.request_facts(df)
    stats = marts.resolution_stats_all_months(f).where("dim = 'neighborhood'").first()
    assert (stats.mean_days, stats.median_days, stats.max_days, stats.volume) == (4, 2.5, 10, 4)
    heat = marts.sla_heatmap(f).where("dim = 'neighborhood'").first()
    assert heat.january == pytest.approx(60.0) and heat.february == 0.0
    assert marts.sla_thresholds(f).first().sla_days == pytest.approx(5.8)
    risk = marts.sla_risk(f).where("dim = 'neighborhood' AND month_name = 'all'").first()
    assert (risk.cases, risk.pct_within) == (4, pytest.approx(75.0))


def test_fastest_slowest_ties_take_first_name(spark):
    rows = []
    for name, days in [("Ash", [1]), ("Birch", [1]), ("Cedar", [9]), ("Dale", [9]),
                       ("Elm", [None])]:
        for r in with_days(days, neighborhood=name):
            r["case_number"] = name
            rows.append(r)
    got = marts.fastest_slowest_neighborhoods(view.request_facts(requests(spark, rows)))
    row = got.where("month_name = 'all'").first()
    assert (row.fastest_neighborhood, row.slowest_neighborhood) == ("Ash", "Cedar")


def test_severity_cube_caps_drops_and_imputes(spark):
    rows = (with_days([2, 4, 100, None], 1, case_type="a")
            + with_days([None], 1, case_type="b")
            + with_days([6], 2, case_type="a") + with_days([8], 3, case_type="a"))
    for i, r in enumerate(rows):
        r["case_number"] = f"r{i}"
    sev = series.severity_cube(view.request_facts(requests(spark, rows)))
    city = sev.where("level = 'citywide'").collect()
    assert len(city) == 1 and city[0].ds == dt.date(2024, 1, 31)
    # Cap 81.6 (0.95 quantile of 2, 4, 6, 8, 100); the null 'a' takes the median 4.
    assert city[0].y == pytest.approx((2 + 4 + 81.6 + 4) / 4)


def test_every_level_sums_to_citywide(spark, data_root):
    from civicpulse.sources.tables import read_requests
    cube = series.volume_cube(view.request_facts(read_requests(spark, f"{data_root}/sf0.001")))
    sums = cube.groupBy("level", "ds").agg(F.sum("y").alias("y"))
    city = sums.where("level = 'citywide'").select("ds", F.col("y").alias("c"))
    bad = sums.join(city, "ds").where("y <> c").count()
    assert bad == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from civicpulse.sources.tables import read_requests
    from compare import rows_of_spark
    req = read_requests(spark, f"{data_root}/sf0.001")
    a = rows_of_spark(marts.sla_risk(view.request_facts(req)))
    b = rows_of_spark(marts.sla_risk(view.request_facts(req.repartition(13))))
    assert a == b
