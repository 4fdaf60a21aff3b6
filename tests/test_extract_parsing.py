"""The extract parser against a plain-Python reading of the same raw lines."""

import os

import pyarrow.parquet as pq
import pytest
from compare import rows_of_spark

from civicpulse.sources.extracts import FIELDS, HEADER_NAMES, parsed_extract_rows
from civicpulse.sources.tables import read_lines

HEADER_LINE = {"legacy_": 1, "archive_": 1, "ytd_": 6}


def python_parse(path):
    t = pq.read_table(path, columns=["file_name", "line_no", "line"]).to_pylist()
    headers = {}
    for r in t:
        prefix = next((p for p in HEADER_LINE if r["file_name"].startswith(p)), None)
        if prefix and r["line_no"] == HEADER_LINE[prefix]:
            enc = "utf-8" if prefix == "legacy_" else "latin-1"
            headers[r["file_name"]] = r["line"].decode(enc, errors="replace").split("|")
    out = []
    for r in t:
        prefix = next((p for p in HEADER_LINE if r["file_name"].startswith(p)), None)
        if prefix is None or r["line_no"] <= HEADER_LINE[prefix] or len(r["line"]) == 0:
            continue
        enc = "utf-8" if prefix == "legacy_" else "latin-1"
        fields = r["line"].decode(enc, errors="replace").split("|")
        header = headers[r["file_name"]]
        if len(fields) > len(header):
            continue
        named = {HEADER_NAMES.get(h): (fields[i] if i < len(fields) else None)
                 for i, h in enumerate(header)}
        values = [named.get(f) or None for f in FIELDS]
        out.append((r["file_name"], r["line_no"], *values))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_parser_matches_python_reading(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        d = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = rows_of_spark(parsed_extract_rows(read_lines(spark, d)))
    from collections import Counter
    from compare import _norm
    want = Counter(tuple(_norm(x) for x in r) for r in python_parse(f"{d}/request_lines.parquet"))
    assert got == want, (list((got - want).elements())[:3], list((want - got).elements())[:3])
