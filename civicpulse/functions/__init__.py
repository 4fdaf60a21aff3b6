"""Column expressions shared by the operators (JVM-side, no Python UDFs)."""

from civicpulse.functions.labels import (collapse_whitespace, normalize_label, strip,
                                         title_runs)
from civicpulse.functions.numeric import (inside_area, parse_number, percent_change,
                                          round_half_even)
from civicpulse.functions.temporal import (MONTH_NAMES, add_month_ends, month_end,
                                           month_ends_between, month_name, month_start,
                                           parse_timestamp, resolution_days, retention_cutoff,
                                           year_month)

__all__ = [
    "MONTH_NAMES", "add_month_ends", "collapse_whitespace", "inside_area", "month_end",
    "month_ends_between", "month_name", "month_start", "normalize_label", "parse_number",
    "parse_timestamp", "percent_change", "resolution_days", "retention_cutoff", "round_half_even",
    "strip", "title_runs", "year_month",
]
