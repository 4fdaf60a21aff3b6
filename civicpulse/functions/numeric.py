"""Numeric helpers: coordinate parsing, rounding and percent change."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicpulse.config import ServiceArea


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


_DECIMAL = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_number(c: str | Column) -> Column:
    """Text to double; everything but a plain decimal number becomes null. A cast alone would also
    take `29.7d` or `0x1p5`."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def round_half_even(c: str | Column, digits: int = 0) -> Column:
    """Round half to even at `digits` decimals, as x * 10^d rounded to the nearest even integer."""
    x = _col(c)
    if digits == 0:
        return F.rint(x)
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def inside_area(lat: str | Column, lon: str | Column, area: ServiceArea) -> Column:
    """True inside the box (bounds inclusive); null coordinates give False, never null."""
    inside = (_col(lat).between(area.lat_min, area.lat_max)
              & _col(lon).between(area.lon_min, area.lon_max))
    return F.coalesce(inside, F.lit(False))


def percent_change(current: str | Column, previous: str | Column) -> Column:
    """Percent change from `previous`: 0 when there is no previous value or both are 0,
    +infinity from 0 to a non-zero value."""
    cur, prev = _col(current), _col(previous)
    return (F.when(prev.isNull(), F.lit(0.0))
            .when((prev == 0) & (cur == 0), F.lit(0.0))
            .when(prev == 0, F.lit(float("inf")))
            .otherwise((cur - prev) / prev * F.lit(100.0)))
