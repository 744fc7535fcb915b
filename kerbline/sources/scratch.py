"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbline.sources.files import TemporaryFolder

# Row groups are not splittable, so small ones allow parallel reads even from a few files.
_ROWS_PER_GROUP = 100_000


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="kerbline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Create a folder on shared storage that is deleted on application exit."""
    return TemporaryFolder(spark, shared_folder(spark), label)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint an aggregate so it can be reused without rescanning its input."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back.

    Unlike a checkpoint, the result has accurate size statistics. In a join, Spark broadcasts it
    only if it is under the broadcast threshold, and otherwise shuffles it with skew handling.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the context exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, folder)
    finally:
        folder.remove()


def _write_and_read(rows: DataFrame, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.option("parquet.block.row.count.limit", _ROWS_PER_GROUP).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
