"""Default state centroids, used by the CLI when no centroid table is provided."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.inputs import INPUT_COLUMNS, create_local_dataframe

# The geographic centres of the 50 US states and DC: postal code, latitude and longitude.
US_STATE_CENTROIDS = (
    ("AK", 64.0685, -152.2782),
    ("AL", 32.7794, -86.8287),
    ("AR", 34.8938, -92.4426),
    ("AZ", 34.2744, -111.6602),
    ("CA", 37.1841, -119.4696),
    ("CO", 38.9972, -105.5478),
    ("CT", 41.6219, -72.7273),
    ("DC", 38.9101, -77.0147),
    ("DE", 38.9896, -75.5050),
    ("FL", 28.6305, -82.4497),
    ("GA", 32.6415, -83.4426),
    ("HI", 20.2927, -156.3737),
    ("IA", 42.0751, -93.4960),
    ("ID", 44.3509, -114.6130),
    ("IL", 40.0417, -89.1965),
    ("IN", 39.8942, -86.2816),
    ("KS", 38.4937, -98.3804),
    ("KY", 37.5347, -85.3021),
    ("LA", 31.0689, -91.9968),
    ("MA", 42.2596, -71.8083),
    ("MD", 39.0550, -76.7909),
    ("ME", 45.3695, -69.2428),
    ("MI", 44.3467, -85.4102),
    ("MN", 46.2807, -94.3053),
    ("MO", 38.3566, -92.4580),
    ("MS", 32.7364, -89.6678),
    ("MT", 47.0527, -109.6333),
    ("NC", 35.5557, -79.3877),
    ("ND", 47.4501, -100.4659),
    ("NE", 41.5378, -99.7951),
    ("NH", 43.6805, -71.5811),
    ("NJ", 40.1907, -74.6728),
    ("NM", 34.4071, -106.1126),
    ("NV", 39.3289, -116.6312),
    ("NY", 42.9538, -75.5268),
    ("OH", 40.2862, -82.7937),
    ("OK", 35.5889, -97.4943),
    ("OR", 43.9336, -120.5583),
    ("PA", 40.8781, -77.7996),
    ("RI", 41.6762, -71.5562),
    ("SC", 33.9169, -80.8964),
    ("SD", 44.4443, -100.2263),
    ("TN", 35.8580, -86.3505),
    ("TX", 31.4757, -99.3312),
    ("UT", 39.3055, -111.6703),
    ("VA", 37.5215, -78.8537),
    ("VT", 44.0687, -72.6658),
    ("WA", 47.3826, -120.4472),
    ("WI", 44.6243, -89.9941),
    ("WV", 38.6409, -80.6227),
    ("WY", 42.9957, -107.5512),
)


def us_state_centroids(spark: SparkSession) -> DataFrame:
    """Return the centroids as a DataFrame of ``state``, ``lat`` and ``lon``."""
    return create_local_dataframe(
        spark, US_STATE_CENTROIDS, INPUT_COLUMNS["state_centroids"]
    )
