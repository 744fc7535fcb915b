"""Batch and streaming readers for the input tables, with explicit schemas."""

import glob
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.records import RECORD_COLUMNS
from kerbline.session import create_isolated_session
from kerbline.sources.files import Folder

INPUT_COLUMNS = {
    # Loaded records. For duplicate IDs, the higher record_id was loaded later.
    "accidents": {"record_id": "bigint", **RECORD_COLUMNS},
    # A feed of full-record upserts, delivered at least once and possibly out of order.
    "accident_updates": {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        **RECORD_COLUMNS,
    },
    # A CSV export, one row per line of its files.
    "accident_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line": "string",
    },
    # A dump of a schemaless collection, one JSON document per accident.
    "accident_docs": {"doc_id": "bigint", "doc": "string"},
    # Unvalidated JSON documents submitted to the summary tables by external writers.
    "summary_offers": {
        "offer_id": "bigint",
        "batch_id": "bigint",
        "target_name": "string",
        "doc": "string",
    },
    # One centroid per state.
    "state_centroids": {"state": "string", "lat": "double", "lon": "double"},
}

_RAW_TEXT_TABLES = ("accident_lines", "accident_docs", "summary_offers")

# Keep streaming state on disk and checkpoint only each micro-batch's changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_read_session(spark: SparkSession) -> SparkSession:
    """Create a session for one source, with file splits that stay stable as executors scale."""
    split_conf = {
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism
    }
    return create_isolated_session(spark, {**split_conf, **_ROCKSDB_STATE_SETTINGS})


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from column names and types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data at ``path`` as the input table ``name``."""
    df = spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(path)
    return repartition_if_small(df) if name in _RAW_TEXT_TABLES else df


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it may be too small to use them all.

    This helps when rows are expensive to process relative to their compressed size, such as when
    parsing raw text. Large scans are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder."""
    return read_table(spark, input_path(data_dir, name), name)


def stream_table(
    spark: SparkSession, path: str, name: str, **options: str | int
) -> DataFrame:
    """Read the Parquet files that arrive at ``path`` as a stream of the input table ``name``."""
    return stream_files(spark, path, "parquet", INPUT_COLUMNS[name], **options)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a data folder as a stream."""
    return stream_table(spark, input_path(data_dir, name), name)


def stream_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Mapping[str, str],
    **options,
) -> DataFrame:
    """Stream every file that arrives at ``path``, regardless of its modification time.

    ``options`` are passed to the file source. By default, a backlog is processed in micro-batches
    of 1 GiB per core, which limits the work lost if the query stops.
    """
    if Folder(spark, path).is_file():
        # The file source requires a folder or a glob, so express a single file as a glob.
        path = f"{glob.escape(path[:-1])}[{path[-1]}]"
    # By default, Spark skips files more than a week older than the newest file it has seen.
    options = {"maxFileAge": "36500d", **options}
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
        )
    return create_read_session(spark).readStream.load(
        path, file_format, to_ddl(columns), **options
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from local rows that can be read without starting Python workers."""
    rows = list(rows)
    values = {name: [row[index] for row in rows] for index, name in enumerate(columns)}
    return spark.createDataFrame(pa.table(values), to_ddl(columns))
