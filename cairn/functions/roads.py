"""Column expressions for road attributes: travel speed, one-way flag, first values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Road classes a car may be routed over.
DRIVABLE_CLASSES = ("motorway", "primary", "residential", "secondary", "tertiary", "trunk",
                    "unclassified")

# Miles to kilometres, as used for speed limits given in mph.
MPH_TO_KMPH = 1.60934

# Speeds (km/h) assumed when a segment carries no limit.
DEFAULT_KMPH_BY_CLASS = {"service": 20.0, "residential": 30.0}
DEFAULT_KMPH = 40.0


def first(array_col: str | Column) -> Column:
    """First element of an array; NULL for a NULL or empty array."""
    c = F.col(array_col) if isinstance(array_col, str) else array_col
    return F.try_element_at(c, F.lit(1))


def first_speed_value() -> Column:
    return first("speed_limits")["max_speed"]["value"]


def first_speed_unit() -> Column:
    return first("speed_limits")["max_speed"]["unit"]


def speed_kmph(value: Column | None = None, unit: Column | None = None,
               road_class: Column | None = None) -> Column:
    """Speed in km/h, stored single precision.

    A value in ``mph`` is multiplied by 1.60934; any other unit passes through.
    Without a value the class decides: 20 for service roads, 30 residential,
    40 otherwise. A value of 0 stays 0.
    """
    value = first_speed_value() if value is None else value
    unit = first_speed_unit() if unit is None else unit
    road_class = F.col("class") if road_class is None else road_class
    given = F.when(unit == "mph", value.cast("double") * F.lit(MPH_TO_KMPH)).otherwise(
        value.cast("double"))
    default = F.lit(DEFAULT_KMPH)
    for cls, kmph in DEFAULT_KMPH_BY_CLASS.items():
        default = F.when(road_class == cls, F.lit(kmph)).otherwise(default)
    return F.when(value.isNotNull(), given).otherwise(default).cast("float")


def one_way(restrictions: str | Column = "access_restrictions") -> Column:
    """True when some restriction denies access heading backward; never NULL."""
    c = F.col(restrictions) if isinstance(restrictions, str) else restrictions
    hit = F.exists(c, lambda r: (r["access_type"] == "denied") & (r["when"]["heading"] == "backward"))
    return F.coalesce(hit, F.lit(False))


def travel_seconds(length_m: Column, kmph: Column) -> Column:
    """Seconds to drive ``length_m`` metres at ``kmph``; NULL when the speed is 0 or below."""
    speed = kmph.cast("double")
    return F.when(speed > 0, length_m / (speed * F.lit(1000.0) / F.lit(3600.0)))
