"""Thresholds, windows and defaults shared by the jobs.

Every number that decides which rows count lives here so a caller can override it; nothing in the
operators hard-codes a date or a floor.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ServiceArea:
    """Bounding box of valid request locations, bounds inclusive."""

    lat_min: float = 29.5
    lat_max: float = 30.1
    lon_min: float = -95.9
    lon_max: float = -94.9


@dataclass(frozen=True)
class ForecastSettings:
    """Settings of one forecast kind (monthly volume or monthly severity)."""

    kind: str
    min_rows: int
    max_mape: float
    horizon: int
    trend_window: int
    interval_width: float
    fallback_on_constant: bool


VOLUME = ForecastSettings(
    kind="volume", min_rows=12, max_mape=50.0, horizon=12, trend_window=3,
    interval_width=0.95, fallback_on_constant=True,
)
SEVERITY = ForecastSettings(
    kind="severity", min_rows=6, max_mape=60.0, horizon=6, trend_window=2,
    interval_width=0.80, fallback_on_constant=False,
)


@dataclass(frozen=True)
class Settings:
    """Defaults of the reports, series and table maintenance."""

    area: ServiceArea = field(default_factory=ServiceArea)
    retention_years: int = 9
    sla_quantile: float = 0.8
    heatmap_days: int = 3
    severity_cap_quantile: float = 0.95
    city_floor: int = 1000
    neighborhood_floor: int = 50
    mape_reject_above: float = 100.0
    reliable_share: float = 0.6
    mape_years: int = 3
    holdout_rows: int = 6
    map_sample_rows: int = 2000
    map_sample_seed: int = 42
    spike_ratio: float = 1.5
    entity_boundary_year: int = 2021


DEFAULTS = Settings()

# Category given by the refresh profile and by the backfill profile when a case type is not in
# the lookup.
REFRESH_UNKNOWN_CATEGORY = "Unknown"
BACKFILL_UNKNOWN_CATEGORY = "Uncategorized"
GRAFFITI_CATEGORY = "Graffiti"

# Sentinels of roll-up rows in the series cubes.
CITYWIDE = "CITYWIDE"
ALL = "ALL"

# Label columns of the request table, in table order.
LABEL_COLUMNS = ("neighborhood", "department", "division", "case_type", "category")
