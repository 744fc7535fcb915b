"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results. Resource sizing is left to the cluster configuration.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches span thousands of groups; above this threshold a task uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression triples the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    name: str = "kerbline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings, overridden by ``settings``."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before it has fully scaled up."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def create_isolated_session(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> SparkSession:
    """Create an isolated session with the config of ``spark``, plus ``defaults`` for unset keys."""
    session = spark.newSession()
    inherited_config = session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_config.get(key) != value:
            session.conf.set(key, value)
    return session
