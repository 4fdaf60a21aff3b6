"""Landed extract files: pipe-delimited text stored one physical line per row.

The raw table holds ``file_name, line_no, line (bytes), line_id, landed_at``. Three layouts are
told apart by the file name's prefix; each has an encoding, a header line and a header. Parsing
is row-local (decode, split, pick fields by header position), so it runs as one narrow stage
with no shuffle however many files there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Our column name for each header name of the two header generations.
HEADER_NAMES = {
    "CASE NUMBER": "case_number", "Case Number": "case_number",
    "NEIGHBORHOOD": "neighborhood", "Customer SuperNeighborhood": "neighborhood",
    "DEPARTMENT": "department", "Department": "department",
    "DIVISION": "division", "Division": "division",
    "SR TYPE": "case_type", "Incident Case Type": "case_type",
    "SR CREATE DATE": "created_date", "Created Date Local": "created_date",
    "DATE CLOSED": "closed_date", "Closed Date": "closed_date",
    "LATITUDE": "latitude", "Latitude": "latitude",
    "LONGITUDE": "longitude", "Longitude": "longitude",
}

FIELDS = ("case_number", "neighborhood", "department", "division", "case_type",
          "created_date", "closed_date", "latitude", "longitude")


@dataclass(frozen=True)
class Layout:
    """One file layout: file-name prefix, text encoding, header line number and header."""

    name: str
    prefix: str
    encoding: str
    header_line: int
    header: str
    era: int

    @property
    def columns(self) -> list[str]:
        return self.header.split("|")

    def position(self, field: str) -> int | None:
        for i, h in enumerate(self.columns):
            if HEADER_NAMES.get(h) == field:
                return i + 1
        return None


LEGACY = Layout("legacy", "legacy_", "UTF-8", 1,
                "CASE NUMBER|CHANNEL|NEIGHBORHOOD|DEPARTMENT|DIVISION|SR TYPE|STATUS|"
                "SR CREATE DATE|DATE CLOSED|LATITUDE|LONGITUDE", era=0)
ARCHIVE = Layout("archive", "archive_", "ISO-8859-1", 1,
                 "Row|Case Number|Channel|Customer SuperNeighborhood|Department|Division|"
                 "Incident Case Type|Status|Created Date Local|Closed Date|Latitude|Longitude",
                 era=1)
YEAR_TO_DATE = Layout("ytd", "ytd_", "ISO-8859-1", 6, ARCHIVE.header, era=2)

LAYOUTS = (LEGACY, ARCHIVE, YEAR_TO_DATE)


def layout_of(file_name: Column, layouts=LAYOUTS) -> Column:
    expr = None
    for lay in layouts:
        cond = file_name.startswith(lay.prefix)
        expr = F.when(cond, F.lit(lay.name)) if expr is None else expr.when(cond, lay.name)
    return expr


def _per_layout(layout: Column, layouts, value_of) -> Column:
    expr = None
    for lay in layouts:
        v = value_of(lay)
        v = v if isinstance(v, Column) else F.lit(v)
        expr = F.when(layout == lay.name, v) if expr is None else expr.when(layout == lay.name, v)
    return expr


def _decode(line: Column, encoding: str) -> Column:
    if encoding.upper() in ("UTF-8", "UTF8"):
        # Invalid byte sequences become U+FFFD instead of failing the task.
        return F.make_valid_utf8(line.cast("string"))
    return F.decode(line, encoding)


def split_lines(lines: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Data lines of every known layout with their fields as an array.

    Preamble, header and zero-length lines are dropped. Adds ``layout``, ``era``, ``n_fields``,
    ``header_fields``, ``malformed`` (more fields than the header) and ``fields``.
    """
    layout = layout_of(F.col("file_name"), layouts)
    text = _per_layout(F.col("layout"), layouts, lambda lay: _decode(F.col("line"), lay.encoding))
    return (
        lines
        .withColumn("layout", layout)
        .where(F.col("layout").isNotNull())
        .withColumn("header_line", _per_layout(F.col("layout"), layouts, lambda l: l.header_line))
        .where((F.col("line_no") > F.col("header_line")) & (F.octet_length("line") > 0))
        .withColumn("era", _per_layout(F.col("layout"), layouts, lambda l: l.era))
        .withColumn("header_fields", _per_layout(F.col("layout"), layouts,
                                                 lambda l: len(l.columns)))
        .withColumn("fields", F.split(text, r"\|", -1))
        .withColumn("n_fields", F.size("fields"))
        .withColumn("malformed", F.col("n_fields") > F.col("header_fields"))
        .drop("line", "header_line")
    )


def _field(fields: Column, layout: Column, name: str, layouts) -> Column:
    def pick(lay: Layout):
        pos = lay.position(name)
        return F.try_element_at(fields, F.lit(pos)) if pos else F.lit(None).cast("string")
    raw = _per_layout(layout, layouts, pick)
    return F.when(raw != F.lit(""), raw)


def with_fields(split: DataFrame, layouts=LAYOUTS) -> DataFrame:
    """Named all-string fields from `split_lines` output; an empty field is null."""
    cols = [_field(F.col("fields"), F.col("layout"), f, layouts).alias(f) for f in FIELDS]
    return split.select("*", *cols).drop("fields")


def parse_lines(lines: DataFrame, layouts=LAYOUTS, keep_malformed: bool = False) -> DataFrame:
    """Every data line as all-string rows under one set of column names.

    Over-long lines (more fields than the header) are dropped unless `keep_malformed`; short
    lines have their missing fields null. Values are kept exactly, spaces and case included.
    """
    parsed = with_fields(split_lines(lines, layouts), layouts)
    return parsed if keep_malformed else parsed.where(~F.col("malformed"))


def parsed_extract_rows(lines: DataFrame) -> DataFrame:
    """The public shape of parsed lines: file, line number and the nine fields."""
    return parse_lines(lines).select("file_name", "line_no", *FIELDS)
