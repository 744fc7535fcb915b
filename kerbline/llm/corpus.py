"""Corpus table access and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from kerbline.sources.inputs import input_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the corpus tables from a data directory.

    - ``documents``: doc_id, text, and any metadata columns
    - ``labels``: doc_id, quality (0 or 1) and toxic (0 or 1), for a subset of the documents
    - ``pages``: page_id, url, html
    - ``embeddings``: vec_id, embedding
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(input_path(data_dir, table_name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def select_id_and_text(df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text``, pruning other columns to avoid name collisions."""
    return df.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))


def text_hash() -> Column:
    """Hash the sanitized text to distinguish documents with a duplicate or null ``doc_id``."""
    return xxhash64(sanitize_text())


def semi_join_documents(
    df: DataFrame, selected_df: DataFrame, once: bool = False
) -> DataFrame:
    """Semi-join ``df`` to ``selected_df`` on ``doc_id`` and ``text_hash``, leaving rows unchanged.

    Null IDs match each other. With ``once``, the result is deduplicated on the join key.
    """
    # Use a string key: Spark casts struct join keys, which would reshuffle the text for the window.
    key = concat_ws(":", col("doc_id").cast("bigint"), text_hash())
    keys_df = selected_df.select(concat_ws(":", "doc_id", "text_hash").alias("key"))
    matched_df = df.select(key.alias("key"), struct("*").alias("row")).join(
        keys_df, "key", "semi"
    )
    if once:
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        matched_df = matched_df.withColumn("copy", row_number).filter("copy = 1")
    return matched_df.select("row.*")


def build_quality_examples(labels_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``good``: true if high quality and not toxic, false if low quality.

    High-quality toxic documents and documents of unknown quality are excluded.
    """
    is_positive = (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    label = when(col("quality") == 0, False).when(is_positive, True)
    return labels_df.select("doc_id", label.alias("good")).dropna()
