"""Both cleaning profiles on one small made-up extract, quarantine reasons, and table
maintenance on the month-partitioned table."""

import datetime as dt
import uuid

from pyspark.sql import functions as F
from civicpulse.session import new_work_dir
from civicpulse.sources import extracts

T = dt.datetime
HEADER = ("Row|Case Number|Channel|Customer SuperNeighborhood|Department|Division|"
          "Incident Case Type|Status|Created Date Local|Closed Date|Latitude|Longitude")
# Made-up extract lines: repeated keys, a bad date, a padded case type, a short line and an
# over-long line.
DATA = [
    "1|A1|Phone|OLD TOWN AREA|Works|Pipes|Leak|Closed|2024-01-01 00:00:00|2024-01-03 12:00:00|29.5|-95.9",
    "2|A1|Phone|HARBOR|Works|Streets|Pothole|Closed|2024-01-01 00:00:00|2024-01-04 12:00:00|29.7|-95.4",
    "3|A2|Phone|HARBOR|Works|Streets|Pothole|Open|2024-01-05 00:00:00||0|0",
    "4|A2|Phone|HARBOR|Works|Streets|Pothole|Open|2024-01-05 00:00:00||30.1|-94.9",
    "5|A3|Phone||FX Facilities|Cleanup|Wall GRAFFITI|Closed|2024-02-01 00:00:00|junk|29.7|-95.4",
    "6|A4|Phone|HARBOR|Test|Streets|Pothole |Closed|2024-02-10 00:00:00|2024-02-08 00:00:00|29.7|-95.4",
    "7|A5",
    "8|A6|Phone|HARBOR|Works|Streets|Pothole|Open|2024-02-10 00:00:00||29.7|-95.4|extra",
]
PREAMBLE = ["Service Request Public Extract", "Extracted 2024-03-01T00:00:00", "Records: 8",
            "Delimiter: pipe", ""]


def lines_frame(spark):
    rows, i = [], 0
    for name, text in (("ytd_2024-000.txt", PREAMBLE + [HEADER] + DATA + [""]),
                       ("archive_2024-000.txt", [HEADER] + DATA)):
        for n, line in enumerate(text, start=1):
            i += 1
            rows.append((i, name, n, line.encode("latin-1"), T(2024, 3, 1)))
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, line binary, "
              "landed_at timestamp_ntz")


def lookups(spark):
    cats = spark.createDataFrame([("Leak", "Water"), ("Pothole", "Roads")],
                                 "case_type string, category string")
    aliases = spark.createDataFrame(
        [("neighborhood", "OLD TOWN AREA", "OLD TOWN"),
         ("department", "FX Facilities", "Facilities")],
        "dimension string, old_value string, new_value string")
    denied = spark.createDataFrame([("department", "Test")], "dimension string, value string")
    return cats, aliases, denied


def test_parse_skips_preamble_header_and_long_lines(spark):
    parsed = extracts.parsed_extract_rows(lines_frame(spark)).where(
        F.col("file_name").startswith("ytd")).orderBy("line_no").collect()
    assert [r.line_no for r in parsed] == [7, 8, 9, 10, 11, 12, 13]
    short = parsed[-1]
    assert short.case_number == "A5" and short.neighborhood is None
    assert parsed[5].case_type == "Pothole "


def req(key, created, closed=None, hood="Ash"):
    return (key, created, closed, hood, "Works", "Roads", "Pothole", "Roads", 29.7, -95.4)


def test_marts_read_only_the_columns_they_need(spark, monkeypatch):
    from civicpulse.plans import precompute
    plans = []

    def total(facts):
        counted = facts.groupBy("category").sum("n")
        plans.append(counted._jdf.queryExecution().executedPlan().toString())
        return counted.toDF("category", "n")

    monkeypatch.setattr(precompute, "MARTS", {"total": total})
    requests = spark.createDataFrame(
        [("a", "b", "c", "d", "e", None, None)], "neighborhood string, department string, division string, "
        "case_type string, category string, created_date timestamp_ntz, closed_date timestamp_ntz")
    precompute.build_marts(requests, new_work_dir(spark, "marts-test"))
    assert "FileScan parquet" in plans[0] and "department" not in plans[0]
