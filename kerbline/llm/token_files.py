"""Write a corpus as bit-packed token files in ``doc_id`` order, and read them back.

    FOLDER/tokens/00012-0000-3f2a....bin    see ``bit_packing``
    FOLDER/manifest/                        Parquet, one row per file

Each task attempt writes uniquely named files, and Spark commits the manifest rows of only one
attempt. A lost executor or speculative task can therefore leave orphan files, but cannot corrupt
the corpus. The folder must be shared by all executors, on a file system that PyArrow supports.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from kerbline.llm.batches import to_binary_array
from kerbline.llm.bit_packing import TokenReader, TokenWriter, bits_for
from kerbline.llm.corpus import select_id_and_text
from kerbline.llm.tokens import Vocabulary, encode_documents
from kerbline.session import get_target_parallelism

_MANIFEST = (
    "task bigint, number bigint, first_doc_id bigint, last_doc_id bigint, n_tokens bigint, "
    "name string"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    ids_per_file: int = 1 << 28,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write to ``folder``, a new absolute path.

    A task rolls over to a new file after the block that reaches ``ids_per_file``. Null or empty
    text is encoded as just ``end_id``. Null doc ids sort first, and rows with a duplicate
    ``doc_id`` are all kept, ordered by text hash. Other columns are ignored, and empty input
    writes no token files.
    """
    bit_width = bits_for(max(vocabulary.size, end_id + 1))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_token_folder(folder)
        fs.create_dir(path)
        partition_id = TaskContext.get().partitionId()
        blocks = encode_documents(batches, vocabulary, end_id)
        for file_index, first_block in enumerate(blocks):
            file_name = f"{partition_id:05}-{file_index:04}-{uuid.uuid4().hex}.bin"
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = TokenWriter(stream, bit_width)
                writer.add_block(*first_block)
                while writer.n_tokens < ids_per_file and (block := next(blocks, None)):
                    writer.add_block(*block)
                doc_ids = writer.finish()
            id_range = doc_ids[[0, -1]] if len(doc_ids) else (None, None)
            columns = [
                pa.array([n], pa.int64())
                for n in (partition_id, file_index, *id_range, writer.n_tokens)
            ]
            yield pa.record_batch(
                [*columns, pa.array([file_name])], _MANIFEST.split()[::2]
            )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write_partition, _MANIFEST).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file with its ``name``, doc id range and global token offset ``start``."""
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    running_total = F.sum("n_tokens").over(Window.orderBy("task", "number"))
    return manifest.withColumn("start", running_total - col("n_tokens"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_token_folder(folder)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{path}/{entry['name']}") as stream:
                for doc_ids, ids, offsets in TokenReader(stream).blocks():
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids,
                            "start": entry["start"] + offsets[:-1],
                            "n_tokens": np.diff(offsets),
                            "ids": to_binary_array(ids, offsets - offsets[0]),
                        }
                    )

    manifest = (
        read_manifest(spark, folder)
        .select("name", "start")
        .repartition(get_target_parallelism(spark))
    )
    return manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _resolve_token_folder(folder: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return FileSystem.from_uri(f"{folder}/tokens".replace("s3a://", "s3://", 1))
