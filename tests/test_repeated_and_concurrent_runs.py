"""Reruns and stopped runs lose no rows."""

import datetime as dt

import numpy as np
import pytest

from civicpulse.functions.numeric import parse_number
from civicpulse.plans import extract_audits
from civicpulse.session import new_work_dir

SCHEMA = "case_number string, created_date timestamp_ntz, category string"


def _rows(spark, *cases):
    return spark.createDataFrame([(c, dt.datetime(2025, m, 3), t) for c, m, t in cases], SCHEMA)


def test_every_data_line_is_clean_or_rejected(spark, data_root):
    sf, root = f"{data_root}/odd", new_work_dir(spark, "test-quarantine")
    key = ["file_name", "line_no"]
    clean = extract_audits.clean_year_to_date_lines(spark, sf, root)
    rejected = extract_audits.quarantine_rejected_lines(spark, sf, root)
    lines = extract_audits.extracts.parse_lines(
        extract_audits.read_lines(spark, sf).where("file_name like 'ytd%'"),
        layouts=(extract_audits.extracts.YEAR_TO_DATE,), keep_malformed=True)
    assert clean.join(rejected, key).count() == 0
    assert clean.select(key).union(rejected.select(key)).exceptAll(lines.select(key)).count() == 0
    assert clean.count() + rejected.count() == lines.count()


def test_only_plain_decimals_are_numbers(spark):
    texts = ["29.7", " -95.1 ", "1e2", ".5", "29.7d", "29.7f", "0x1p5", "NaN", "Infinity", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r.x for r in df.select(parse_number("t").alias("x")).collect()] == [
        29.7, -95.1, 100.0, 0.5, *[None] * 7]
