"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` table. Every stage except the last only filters rows and does not modify them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from kerbline.llm.corpus import build_quality_examples, read_corpus
from kerbline.llm.ngram_ratio import fit_ratio
from kerbline.llm.packing import pack_documents
from kerbline.llm.quality_rules import filter_by_quality
from kerbline.llm.queries import BYTE_PAIR_FILE, SEQUENCE_END_ID
from kerbline.llm.resampling import filter_resampled
from kerbline.llm.simhash import drop_near_duplicates
from kerbline.llm.tokens import Vocabulary, resolve_tokenizer_path
from kerbline.sources.scratch import materialize


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, with the high-quality examples as the target."""
    return filter_resampled(
        docs, build_quality_examples(read_corpus(spark, sf_dir, "labels"))
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by length, repetition and similarity to the high-quality examples."""
    positive_examples = build_quality_examples(
        read_corpus(spark, sf_dir, "labels")
    ).filter("good")
    return filter_by_quality(docs, fit_ratio(docs, positive_examples))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the one with the smallest id in each group."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk's token ids, checksum and position."""
    chunks = pack_documents(
        docs, Vocabulary.load(resolve_tokenizer_path(BYTE_PAIR_FILE)), SEQUENCE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
