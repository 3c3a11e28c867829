"""Scalar column expressions.

All are built-in Spark expressions, so they stay inside whole-stage codegen and
never cross into Python.  Each takes and returns a ``Column``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.config import DEFAULT_CONFIG, HEAT_SEASON, NON_HEAT_SEASON, OTHER_CATEGORY, PipelineConfig

# Leading or trailing Unicode whitespace (tabs, line breaks, no-break spaces).
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"
# Timestamp text as the source publishes it: yyyy-MM-ddTHH:mm:ss.SSS.
_WIRE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
# Plain decimal text, optionally signed, with an optional exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start, end) -> Column:
    """Seconds from one zone-free time to another, whatever the session's time zone."""
    return (col(end) - col(start)).cast("interval second").cast("decimal(20, 6)")


def strip_outer_whitespace(c) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.regexp_replace(col(c), _OUTER_WHITESPACE, "")


def clean_borough(c) -> Column:
    """Trim outer Unicode whitespace and upper-case."""
    return F.upper(strip_outer_whitespace(c))


def clean_status(c) -> Column:
    """Trim outer whitespace and lower-case (used by the change feed)."""
    return F.lower(strip_outer_whitespace(c))


def first_integer(c) -> Column:
    """First run of ASCII digits as bigint; NULL when absent or out of range."""
    return F.regexp_extract(col(c), "([0-9]+)", 1).try_cast("bigint")


def complaint_category(c, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Map a complaint type (case-sensitive) to its reporting category."""
    c = col(c)
    expr = None
    for ctype, label in config.categories:
        expr = F.when(c == ctype, label) if expr is None else expr.when(c == ctype, label)
    return expr.otherwise(OTHER_CATEGORY)


def resolution_days(created, closed) -> Column:
    """Calendar days from created to closed; NULL unless closed >= created."""
    created, closed = col(created), col(closed)
    return F.when(closed >= created, F.datediff(F.to_date(closed), F.to_date(created))).cast("bigint")


def is_resolved(status) -> Column:
    """True when the (already lower-cased) status is exactly ``closed``."""
    return F.coalesce(col(status) == "closed", F.lit(False))


def within_days(days, limit: int) -> Column:
    """True when a duration exists and is at most ``limit`` days."""
    return F.coalesce(col(days) <= limit, F.lit(False))


def time_of_day(ts) -> Column:
    h = F.hour(col(ts))
    return (
        F.when(h.between(6, 11), "morning")
        .when(h.between(12, 17), "afternoon")
        .when(h.between(18, 21), "evening")
        .otherwise("night")
    )


def day_of_week(ts) -> Column:
    """English weekday name, e.g. ``Wednesday``."""
    return F.date_format(F.to_date(col(ts)), "EEEE")


def weekday_index(ts) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(col(ts)) + 5) % 7 + 1).cast("int")


def season(month, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    return F.when(col(month).isin(*config.heat_season_months), HEAT_SEASON).otherwise(NON_HEAT_SEASON)


def map_curve(lat, lon, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Place of a point on a Z-shaped curve through the city box: places close on the curve are close on the map.

    The box is cut into 65,536 steps each way, and the bits of both step numbers take
    turns.  Points outside the box count as on its edge, a missing coordinate as the least.
    """

    def spread_bits(value, least: float, most: float) -> Column:
        step = F.floor((col(value) - F.lit(least)) * F.lit(65_536 / (most - least)))
        bits = F.least(F.greatest(step, F.lit(0)), F.lit(65_535)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask).cast("long"))
        return bits

    north = spread_bits(lat, config.min_latitude, config.max_latitude)
    east = spread_bits(lon, config.min_longitude, config.max_longitude)
    return F.shiftleft(north, 1).bitwiseOR(east)


def in_bounding_box(lat, lon, config: PipelineConfig = DEFAULT_CONFIG) -> Column:
    """Coordinates present, not NaN and inside the city box, bounds included."""
    lat, lon = col(lat), col(lon)
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & lat.between(config.min_latitude, config.max_latitude)
        & lon.between(config.min_longitude, config.max_longitude)
    )


def floor_div(n, d) -> Column:
    """Exact integer floor division of two non-negative longs."""
    n, d = col(n), col(d)
    return ((n - F.pmod(n, d)) / d).cast("bigint")


def rounded_ratio(numerator, denominator, scale: int, places: int) -> Column:
    """``numerator * scale / denominator`` rounded half away from zero.

    The rounding is done on the exact rational value with integer arithmetic,
    so ties such as 23/4000*100 = 0.575 round up to 0.58 instead of following
    the binary approximation.  Both inputs are non-negative counts or sums.
    NULL when the denominator is 0 or NULL.
    """
    num, den = col(numerator).cast("bigint"), col(denominator).cast("bigint")
    factor = scale * 10**places
    units = floor_div(num * (2 * factor) + den, den * 2)
    return F.when(den > 0, units / F.lit(float(10**places)))


def exact_mean(values) -> Column:
    """Mean of a bigint column as exact long sum / count (NULL when empty)."""
    v = col(values)
    return F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double"))


def month_index(year, month) -> Column:
    return col(year) * 12 + col(month)


def month_start(year, month) -> Column:
    return F.make_date(col(year).cast("int"), col(month).cast("int"), F.lit(1))


def parse_wire_timestamp(c) -> Column:
    """Wire timestamp text to timestamp_ntz; other or impossible text gives NULL."""
    c = col(c)
    return F.when(c.rlike(_WIRE_TIMESTAMP), c.try_cast("timestamp_ntz"))


def parse_wire_number(c) -> Column:
    """Decimal text to double; non-numeric, empty or NaN text gives NULL."""
    c = col(c)
    return F.when(c.rlike(_DECIMAL_TEXT), c.try_cast("double"))


def lit_timestamp(value: _dt.datetime | _dt.date) -> Column:
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
