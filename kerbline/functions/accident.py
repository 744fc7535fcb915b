"""Column expressions on accident records, shared by several analyses."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, when

from kerbline.records import FEATURE_BY_FLAG


def has_valid_severity() -> Column:
    """Return whether severity is between 1 and 4, or null if it is missing."""
    return col("severity").between(1, 4)


def is_severe() -> Column:
    """Return whether severity is 3 or 4, or null if it is missing."""
    return col("severity").between(3, 4)


def is_night() -> Column:
    """Return whether the accident happened at night, or false if unknown."""
    return col("sunrise_sunset").eqNullSafe("Night")


def has_valid_location() -> Column:
    """Return whether the start point is within web map bounds and not the (0, 0) placeholder."""
    lat, lng = col("start_lat"), col("start_lng")
    in_bounds = lat.between(-85, 85) & lng.between(-180, 180)
    return lat.isNotNull() & lng.isNotNull() & in_bounds & ((lat != 0) | (lng != 0))


def road_features() -> Column:
    """Return an array of the road feature names whose flag is true."""
    names = [when(col(flag), feature) for flag, feature in FEATURE_BY_FLAG.items()]
    return array_compact(array(*names))
