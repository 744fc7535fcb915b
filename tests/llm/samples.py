"""Small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from kerbline.llm.tokens import resolve_tokenizer_path
from kerbline.sources.inputs import input_path, create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "  It's  they'll\n\nend\u00a0 \u2003 x\x85 \x1c y ",
    "ÉTÉ été İstanbul 漢字 🙂🙂 \u2581marker\x00nul",
    "<|endoftext|> <s> <0x41> a1b22 3.14 'sick 'S",
    "same line\nsame line\n \n \nsame line\r\n#*$%&|<>",
    "a" * 30_000,
    "word " * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row salt rank range place number count score kept ids length start offset piece share "
    "fingerprint component component_id text_hash listed trusted host path gram good vector tree"
).split()


def generate_prose(seed: int, num_words: int = 200) -> str:
    """Generate sentences of synthetic words with Zipf-distributed frequencies."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne su ta ri vo".split()
    vocabulary = [a + b + c for a in syllables for b in syllables for c in syllables]
    words = rng.choices(vocabulary, [1 / rank for rank in range(1, 513)], k=num_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def generate_noisy_text(seed: int, num_words: int = 200) -> str:
    """Generate prose corrupted with symbols, all caps or pipe delimiters."""
    words = generate_prose(seed, num_words).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and conflicting columns."""
    df = create_local_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})
    return with_conflicting_columns(df.repartition(3))


def make_edge_case_documents() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate id and a null id."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (5, "Another text"),
        (None, "No id at all"),
    ]


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(input_path(data_dir, table_name), columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def reference_token_ids(
    texts, tokenizer_name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    """Encode each full text with the tokenizers library and return its token ids."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
