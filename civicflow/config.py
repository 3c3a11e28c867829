"""Business rules of the pipeline, gathered in one immutable object.

Functions take an optional ``config`` so a deployment can change, say, the
bounding box without touching code.  The defaults are the rules the project's
reports are defined with.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The five accepted borough names, after trimming and upper-casing.
BOROUGHS = ("MANHATTAN", "BROOKLYN", "QUEENS", "BRONX", "STATEN ISLAND")

# Complaint types counted as housing complaints, matched case-sensitively
# (``Elevator`` is housing, ``ELEVATOR`` is not).
HOUSING_COMPLAINT_TYPES = (
    "HEAT/HOT WATER",
    "PLUMBING",
    "WATER LEAK",
    "FLOORING/STAIRS",
    "ELECTRIC",
    "APPLIANCE",
    "PAINT/PLASTER",
    "DOOR/WINDOW",
    "UNSANITARY CONDITION",
    "GENERAL",
    "Elevator",
)

# Complaint type -> reporting category; every other type, and NULL, is OTHER.
COMPLAINT_CATEGORIES = (
    ("HEAT/HOT WATER", "HEAT_HOTWATER"),
    ("PLUMBING", "PLUMBING_WATERLEAK"),
    ("WATER LEAK", "PLUMBING_WATERLEAK"),
    ("ELECTRIC", "ELECTRIC_APPLIANCE"),
    ("APPLIANCE", "ELECTRIC_APPLIANCE"),
    ("Elevator", "ELEVATOR"),
)
OTHER_CATEGORY = "OTHER"

# Lower-cased statuses the staged model accepts.
ACCEPTED_STATUSES = ("open", "closed", "pending", "in progress", "assigned", "started", "unspecified")

HEAT_COMPLAINT_TYPE = "HEAT/HOT WATER"
HEAT_CATEGORY = "HEAT_HOTWATER"

# Heating season: October to May.
HEAT_SEASON_MONTHS = (10, 11, 12, 1, 2, 3, 4, 5)
HEAT_SEASON = "heat season"
NON_HEAT_SEASON = "non-heat season"


@dataclass(frozen=True)
class PipelineConfig:
    """Every tunable rule of the pipeline, with the project's defaults."""

    boroughs: tuple = BOROUGHS
    housing_types: tuple = HOUSING_COMPLAINT_TYPES
    categories: tuple = COMPLAINT_CATEGORIES
    accepted_statuses: tuple = ACCEPTED_STATUSES
    heat_type: str = HEAT_COMPLAINT_TYPE
    heat_season_months: tuple = HEAT_SEASON_MONTHS
    # City bounding box for the map, bounds included.
    min_latitude: float = 40.4
    max_latitude: float = 40.95
    min_longitude: float = -74.3
    max_longitude: float = -73.65
    # A request resolved within this many calendar days counts as on time.
    within_days: int = 30
    # First month of history the loader backfills.
    history_start: _dt.date = field(default=_dt.date(2020, 1, 1))
    # Default as-of date of reports that need one.
    as_of: _dt.date = field(default=_dt.date(2026, 3, 2))


DEFAULT_CONFIG = PipelineConfig()
