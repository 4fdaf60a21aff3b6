"""Queries over the landed extract lines: parsing, quarantine and data-quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicpulse.operators import audits
from civicpulse.operators.cleaning import REQUEST_FIELDS, clean_refresh, rejected_lines
from civicpulse.session import new_work_dir
from civicpulse.sources import extracts
from civicpulse.sources.builds import new_build, publish_build, read_built
from civicpulse.sources.tables import read_aliases, read_categories, read_lines


def parse_extract_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return extracts.parsed_extract_rows(read_lines(spark, sf_dir))


def store_clean_and_rejected(spark: SparkSession, sf_dir: str, root: str) -> None:
    """Clean every year-to-date file by itself and store the result under `root`: the rows that
    survive as `clean_lines`, the others with their first failed check as `rejected_lines`. A rerun
    replaces both tables in one step."""
    lines = read_lines(spark, sf_dir).where(
        F.col("file_name").startswith(extracts.YEAR_TO_DATE.prefix))
    parsed = extracts.parse_lines(lines, layouts=(extracts.YEAR_TO_DATE,), keep_malformed=True)
    build = new_build(root)
    rejected_lines(parsed).write.parquet(f"{build}/rejected_lines")
    clean = clean_refresh(parsed.where("not malformed"), read_categories(spark, sf_dir),
                          read_aliases(spark, sf_dir))
    clean.select("file_name", "line_no", *REQUEST_FIELDS).write.parquet(f"{build}/clean_lines")
    publish_build(spark, root, build)


def quarantine_rejected_lines(spark: SparkSession, sf_dir: str,
                              root: str | None = None) -> DataFrame:
    """Year-to-date lines that the refresh cleaning drops, with the first reason. They and the clean
    rows are stored under `root`, by default a new folder beside the checkpoints."""
    root = root or new_work_dir(spark, "quarantine")
    store_clean_and_rejected(spark, sf_dir, root)
    return read_built(spark, root, "rejected_lines")


def clean_year_to_date_lines(spark: SparkSession, sf_dir: str,
                             root: str | None = None) -> DataFrame:
    """The typed rows of all year-to-date files that pass the refresh cleaning, stored beside the
    rejected lines; every data line is in one of the two tables."""
    root = root or new_work_dir(spark, "quarantine")
    store_clean_and_rejected(spark, sf_dir, root)
    return read_built(spark, root, "clean_lines").select(
        "file_name", "line_no", *REQUEST_FIELDS)


def duplicate_case_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.duplicate_case_rows(extracts.parse_lines(read_lines(spark, sf_dir)))


def invalid_date_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.invalid_date_counts(extracts.parse_lines(read_lines(spark, sf_dir)))


def outside_box_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return audits.outside_box_rows(extracts.parse_lines(read_lines(spark, sf_dir)))


def unmapped_case_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    lines = read_lines(spark, sf_dir)
    parsed = extracts.parse_lines(lines, layouts=(extracts.LEGACY, extracts.ARCHIVE))
    return audits.unmapped_case_types(parsed, read_categories(spark, sf_dir))
