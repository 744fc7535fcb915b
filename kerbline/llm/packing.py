"""Pack documents into training sequences using best-fit decreasing vector bin packing.

A sequence is a bin with three capacities: tokens, documents and attention cost. Document chunks are
processed from longest to shortest, and each is assigned to the best-fitting sequence across all
three (Panigrahy et al., "Heuristics for vector bin packing", 2011; Ding et al., "Fewer truncations
improve language modeling", 2024).

A chunk's demand depends only on its length, so the packing is planned on the length histogram, for
whole runs of equally filled sequences at once. Each chunk is then placed by its rank among chunks
of the same length. The result matches a single best-fit pass over the whole corpus at any scale,
with no capacity wasted at partition boundaries.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbline.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    positions_within_runs,
)
from kerbline.llm.corpus import select_id_and_text
from kerbline.llm.tokens import Vocabulary, encode_documents
from kerbline.sources.inputs import create_local_dataframe
from kerbline.sources.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacities and the heuristic for choosing the best-fitting sequence.

    Tokens attend only within their chunk, so a chunk's ``attention`` cost is its length squared.
    The default budget is the cost of one full-length chunk. Each capacity is normalized to 1 and
    weighted. The ``norm`` rule picks the sequence with the smallest residual norm after placement,
    and ``dot`` the one with the smallest dot product of residual and demand.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: Literal["norm", "dot"] = "dot"

    def __post_init__(self):
        if self.capacity.min() < 1:
            raise ValueError("every capacity must be at least 1")
        if min(self.weights) < 0 or not any(self.weights):
            raise ValueError("weights must not be negative, nor all zero")
        if self.rule not in ("norm", "dot"):
            raise ValueError(f"rule must be 'norm' or 'dot', not {self.rule!r}")

    @property
    def capacity(self) -> np.ndarray:
        """The token, document and attention capacities of an empty sequence."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum chunk length, in tokens."""
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def misfit(self, residual: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score the demand against each residual row: lower is tighter, infinity if it can't fit."""
        remaining = (residual - demand) / self.capacity
        direction = remaining if self.rule == "norm" else demand / self.capacity
        return np.where(
            (remaining >= 0).all(axis=1),
            (remaining * direction * self.weights).sum(axis=1),
            np.inf,
        )


class Slot(NamedTuple):
    """The placement of chunks of one length with ranks in ``[first_rank, end_rank)``.

    Sequences from ``first_sequence`` onwards each get ``per_sequence`` chunks at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Split documents with ``chunk_documents`` and assign the chunks with ``place_pieces``."""
    return place_pieces(
        chunk_documents(docs, vocabulary, eos_id, config.longest_piece), config
    )


def chunk_documents(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, max_length: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids``.

    Each document is tokenized, terminated with ``eos_id`` and split only if it is too long. All
    chunks but the first have ``max_length`` tokens. A null or empty text gives one one-token chunk.
    Every row is a document, even with a null or duplicate ``doc_id``. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, offsets in encode_documents(
            batches, vocabulary, eos_id
        ):
            doc_lengths = np.diff(offsets)
            n_chunks = -(-doc_lengths // max_length)
            doc_index = np.repeat(np.arange(len(doc_lengths)), n_chunks)
            chunk_index = positions_within_runs(n_chunks)
            end = (
                doc_lengths[doc_index]
                - (n_chunks[doc_index] - 1 - chunk_index) * max_length
            )
            length = np.minimum(end, max_length)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(token_ids, lengths_to_offsets(length)),
                }
            )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return select_id_and_text(docs).mapInArrow(chunk_batches, schema)


def place_pieces(
    chunks: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each row of ``doc_id``, ``piece`` and ``length``.

    Offsets are contiguous from 0. Existing columns with these two names are replaced, and others
    pass through. Ties go to the first sequence, and duplicate rows are placed separately. Chunks
    that fill a whole sequence skip the shuffle. An empty input returns no rows.
    """
    nested = chunks.drop("sequence_id", "offset").select(
        "length", struct("*").alias("row")
    )
    materialized = materialize(
        nested.withColumn("number", monotonically_increasing_id())
    )
    valid_length = when(col("length").between(1, config.longest_piece), col("length"))
    length_counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have 1 to {config.longest_piece} tokens"
        )
    length_counts.pop(config.tokens, None)

    # Each length splits at most two runs of sequences, so the number of lengths bounds the slots.
    slots, n_sequences = plan_slots(length_counts, config)
    slots = create_local_dataframe(
        chunks.sparkSession, slots, dict.fromkeys(Slot._fields, "bigint")
    )
    short_chunks = (
        _rank_within_length(
            materialized.filter(col("length") < config.tokens), length_counts
        )
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    full_chunks = materialized.filter(col("length") == config.tokens)
    placed_chunks = short_chunks.union(
        full_chunks.select("row", col("number") + n_sequences, lit(0))
    )
    return placed_chunks.select("row.*", "sequence_id", "offset")


def assemble_sequences(placed_chunks: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids``, ``doc_ids`` and ``lengths``."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = placed_chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def plan_slots(
    length_counts: Mapping[int, int], config: PackingConfig
) -> tuple[list[Slot], int]:
    """Return the slots for a histogram of chunk lengths, and the number of sequences used.

    Adding a chunk makes a sequence an even tighter fit for the next chunk of that length, so it is
    filled with as many as fit, as are the equally filled sequences after it.
    """
    # Run i covers the equally filled sequences in [starts[i], starts[i + 1]). The last run holds
    # the empty sequences, which are the worst fit and are never exhausted.
    residual = config.capacity[None]
    starts = [0, sum(length_counts.values()) + 1]
    slots = []
    for length, count in sorted(length_counts.items(), reverse=True):
        demand, rank = np.array([length, 1, length**2]), 0
        while rank < count:
            run = int(config.misfit(residual, demand).argmin())
            per_sequence = min(int((residual[run] // demand).min()), count - rank)
            n_filled = min(
                starts[run + 1] - starts[run], (count - rank) // per_sequence
            )
            offset = config.tokens - int(residual[run, 0])
            slots.append(
                Slot(
                    length,
                    rank,
                    rank + n_filled * per_sequence,
                    starts[run],
                    per_sequence,
                    offset,
                )
            )
            if starts[run] + n_filled < starts[run + 1]:
                starts.insert(run + 1, starts[run] + n_filled)
                residual = np.insert(residual, run, residual[run], axis=0)
            residual[run] -= per_sequence * demand
            rank += n_filled * per_sequence
    return slots, starts[-2]


def _rank_within_length(
    chunks: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add a 0-based ``rank`` among chunks of the same length.

    To avoid skew, the n chunks of each length are salted into sqrt(n) buckets of about sqrt(n)
    rows. This keeps both the window within a bucket and the window across buckets small.
    """
    salt_counts = [
        (length, math.isqrt(count)) for length, count in length_counts.items()
    ]
    salt_counts = create_local_dataframe(
        chunks.sparkSession, salt_counts, {"length": "bigint", "shares": "bigint"}
    )
    salt = pmod(xxhash64("row.doc_id", "row.piece"), "shares")
    salted = chunks.join(broadcast(salt_counts), "length").withColumn("share", salt)
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - col(
        "count"
    )
    bucket_offsets = (
        salted.groupBy("length", "share").count().withColumn("before", offset)
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece", "number"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return salted.join(bucket_offsets, ["length", "share"]).select(
        "length", "row", rank.alias("rank")
    )
