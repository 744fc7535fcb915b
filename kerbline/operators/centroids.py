"""Look up a state's centroid, or the state whose centroid is nearest to a point."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_min, lit, struct, transform

from kerbline.functions.geo import great_circle_km

# Exceeds the number of possible two-letter codes. Enforced when loading all centroids into memory.
MAX_CENTROIDS = 1000


def state_centroid_lookup(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add the centroid ``lat`` and ``lon`` by exact match on state, defaulting to (0.0, 0.0).

    There is no broadcast hint: Spark broadcasts the centroids once it knows their size.
    """
    points = centroids.select("state", "lat", "lon")
    return df.join(points, "state", "left").fillna(0.0, ["lat", "lon"])


def with_known_state(df: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add ``known_state``: whether the row's state has an exact match in ``centroids``."""
    known_states = centroids.select("state", lit(True).alias("known_state"))
    return df.join(known_states, "state", "left").fillna(False, ["known_state"])


def collect_centroids(centroids: DataFrame) -> list[Row]:
    """Collect the centroids to the driver, sorted by state. Raise if there are too many."""
    points = centroids.select("state", "lat", "lon").take(MAX_CENTROIDS + 1)
    if len(points) > MAX_CENTROIDS:
        raise ValueError(
            f"expected one centroid per state, found more than {MAX_CENTROIDS}"
        )
    return sorted(points)


def nearest_state(lat: Column, lng: Column, centroids: Column) -> Column:
    """Return the nearest state from an array of ``state``, ``lat`` and ``lon`` structs."""

    def to_sort_key(centroid: Column) -> Column:
        distance = great_circle_km(lat, lng, centroid["lat"], centroid["lon"])
        return struct(distance.alias("distance"), centroid["state"].alias("state"))

    return array_min(transform(centroids, to_sort_key))["state"]
