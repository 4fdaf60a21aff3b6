"""Label cleaning expressions.

Reports compare labels after normalisation: a missing label becomes the text ``'None'``, every
run of white space (tabs and no-break spaces included) becomes one space, the ends are trimmed,
and each maximal run of letters is title-cased ('WEEDS/TRASH' -> 'Weeds/Trash', '1-URGENT' ->
'1-Urgent'). Everything here is a JVM-side column expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: any Unicode white space (no-break spaces included).
_WS_RUN = r"(?U)\s+"
_EDGE_WS = r"(?U)^\s+|\s+$"
_LETTER_OR_OTHER_RUN = r"\p{L}+|\P{L}+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(c: str | Column) -> Column:
    """Collapse white-space runs to one space and trim the ends."""
    return F.trim(F.regexp_replace(_col(c), _WS_RUN, " "))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping inner spacing."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def title_runs(c: str | Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest."""
    parts = F.regexp_extract_all(_col(c), F.lit(_LETTER_OR_OTHER_RUN), 0)
    return F.array_join(F.transform(parts, lambda w: F.initcap(w)), "")


def normalize_label(c: str | Column) -> Column:
    """The normalised form used by every report; null becomes 'None'."""
    return title_runs(collapse_whitespace(F.coalesce(_col(c), F.lit("None"))))


# DuckDB spelling of normalize_label, for SQL written against the same tables.
def normalized_label_sql(column: str) -> str:
    return (
        "array_to_string(list_transform(regexp_extract_all("
        f"trim(regexp_replace(coalesce({column}, 'None'), '[\\s\\p{{Z}}]+', ' ', 'g')), "
        "'\\p{L}+|\\P{L}+'), lambda w: upper(w[1]) || lower(w[2:])), '')"
    )
