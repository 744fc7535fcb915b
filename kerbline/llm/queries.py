"""Corpus queries with production settings, each a function of ``(spark, data_dir)``.

``data_dir`` contains the tables described in ``read_corpus``. Vocabulary files are loaded from
TOKENIZER_DIR. Each ``*_SQL`` constant is a DuckDB reference query for the exact expected result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import crc32, lower, lpad, size

from kerbline.llm.corpus import build_quality_examples, read_corpus
from kerbline.llm.main_text import extract_main_text
from kerbline.llm.ngram_ratio import fit_ratio
from kerbline.llm.packing import PackingConfig, chunk_documents, place_pieces
from kerbline.llm.quality_rules import evaluate_documents
from kerbline.llm.resampling import resample_documents
from kerbline.llm.simhash import near_duplicate_groups
from kerbline.llm.token_files import read_token_files, write_token_files
from kerbline.llm.tokens import Vocabulary, resolve_tokenizer_path
from kerbline.llm.unigram import UnigramModel, encode_texts
from kerbline.llm.url_filter import UrlRule, classify_urls
from kerbline.llm.vector_search import (
    build_index,
    quantise_embeddings,
    top_k_inner_products,
)
from kerbline.sources.inputs import repartition_if_small
from kerbline.sources.scratch import create_scratch_folder

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"

# End-of-document token ids for packed sequences and token files, respectively.
SEQUENCE_END_ID = 2
FILE_END_ID = 0

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its token id checksum and position in a packed sequence."""
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_PAIR_FILE))
    config = PackingConfig()
    docs = _read_documents(spark, data_dir)
    chunks = chunk_documents(docs, vocabulary, SEQUENCE_END_ID, config.longest_piece)
    return place_pieces(_with_checksum(chunks), config)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        repartition_if_small(read_corpus(spark, data_dir, "pages"))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, targeting the documents labelled good."""
    docs = _read_documents(spark, data_dir)
    good_examples = build_quality_examples(
        read_corpus(spark, data_dir, "labels")
    ).filter("good")
    return evaluate_documents(docs, fit_ratio(docs, good_examples))


BASE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER eight AS run FROM placed
    WINDOW eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(8) steps(step) GROUP BY 1
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample towards the good examples, returning each document's weight and ``kept`` flag."""
    examples = build_quality_examples(read_corpus(spark, data_dir, "labels"))
    return resample_documents(_read_documents(spark, data_dir), examples).drop(
        "text_hash"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset and checksum."""
    folder = create_scratch_folder(spark, "tokens").path
    vocabulary = Vocabulary.load(resolve_tokenizer_path(BYTE_PAIR_FILE))
    write_token_files(
        read_corpus(spark, data_dir, "documents"), folder, vocabulary, FILE_END_ID
    )
    return _with_checksum(read_token_files(spark, folder))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = UnigramModel(resolve_tokenizer_path(SENTENCE_PIECE_FILE))
    encoded = encode_texts(_read_documents(spark, data_dir), model, verify=True)
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every 50th ``vec_id``."""
    vectors = quantise_embeddings(read_corpus(spark, data_dir, "embeddings"))
    return top_k_inner_products(
        build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * CAST(x AS DOUBLE)) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id,
        CAST(list_dot_product(q.vector, v.vector) AS BIGINT) AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by its matching rule, falling back to the model."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), URL_RULES)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus(spark, data_dir, "documents"))


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")
