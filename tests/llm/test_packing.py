"""Tests for vector best-fit packing against a sequential reference implementation."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.packing import (
    PackingConfig,
    assemble_sequences,
    pack_documents,
    place_pieces,
    plan_slots,
)
from kerbline.llm.queries import packed_sequences
from kerbline.llm.tokens import ID_TYPE
from kerbline.sources.inputs import create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)


def pack_sequentially(
    lengths: list[int], config: PackingConfig
) -> list[tuple[int, int, int]]:
    """Pack pieces one at a time and return the sequence id, offset and length of each."""
    residuals = np.tile(config.capacity, (len(lengths), 1))
    placements = []
    for length in sorted(lengths, reverse=True):
        demand = np.array([length, 1, length**2])
        best_index = int(config.misfit(residuals, demand).argmin())
        placements.append(
            (best_index, int(config.tokens - residuals[best_index, 0]), length)
        )
        residuals[best_index] -= demand
    assert (residuals >= 0).all()
    return sorted(placements)


def reference_pieces(rows, max_length: int) -> list[tuple]:
    """Return the expected doc id, piece index, start, length and token ids of each piece."""
    pieces = []
    for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows)):
        ids = np.array(ids + [2], ID_TYPE)
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -max_length))):
            start = max(end - max_length, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def sequence_lengths(rows) -> list[list[int]]:
    """Return the piece lengths in each sequence, asserting that the pieces are contiguous."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(sequences[row.sequence_id])
        sequences[row.sequence_id].append(row.length)
    return list(sequences.values())


def make_pieces_df(spark, lengths):
    rows = [(index // 2, 0, length) for index, length in enumerate(lengths)]
    return create_local_dataframe(
        spark, rows, {"doc_id": "bigint", "piece": "int", "length": "bigint"}
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 20), max_size=80),
    st.integers(1, 8),
    st.integers(400, 1024),
    st.sampled_from(["norm", "dot"]),
)
def test_plan_slots_matches_sequential_packing(
    lengths, max_documents, attention_budget, rule
):
    config = PackingConfig(32, max_documents, attention_budget, (1.0, 0.5, 0.5), rule)
    slots, num_sequences = plan_slots(Counter(lengths), config)
    placements = [
        (
            first_sequence + rank // per_sequence,
            offset + rank % per_sequence * length,
            length,
        )
        for length, first_rank, end_rank, first_sequence, per_sequence, offset in slots
        for rank in range(end_rank - first_rank)
    ]
    assert sorted(placements) == pack_sequentially(lengths, config)
    assert num_sequences == len({sequence_id for sequence_id, _, _ in placements})


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_weights_select_among_sequences_with_capacity(rule):
    residuals = np.array([[3, 4, 90], [6, 1, 90], [6, 4, 5], [2, 4, 3]])
    demand = np.array([2, 1, 4])
    for best_index, weights in enumerate([(1, 0, 0), (0, 1, 0), (0, 0, 1)]):
        assert (
            PackingConfig(10, 5, 100, weights, rule).misfit(residuals, demand).argmin()
            == best_index
        )


def test_placements_match_sequential_packing_with_skewed_lengths(spark):
    lengths = [7] * 300 + np.random.default_rng(0).integers(1, 50, 600).tolist()
    config = PackingConfig(64, 5, 2600)
    pieces = make_pieces_df(spark, lengths)
    extra_columns = (
        with_conflicting_columns(pieces.select()).drop("length", "piece").columns
    )
    pieces = pieces.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in extra_columns]
    ).repartition(5)
    placements = place_pieces(pieces, config)
    assert collect_sorted(
        placements.select("sequence_id", "offset", "length")
    ) == pack_sequentially(lengths, config)
    assert collect_sorted(placements.select("rank", "row", "share").distinct()) == [
        ("extra",) * 3
    ]


def test_packs_edge_case_documents_losslessly_within_all_limits(spark, vocabulary):
    rows = make_edge_case_documents()
    config = PackingConfig(tokens=256, documents=3, attention=200**2)
    packed = pack_documents(documents(spark, rows), vocabulary, 2, config)
    actual = packed.collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        reference_pieces(rows, 200)
    )
    for lengths in sequence_lengths(actual):
        assert (
            sum(lengths) <= 256
            and len(lengths) <= 3
            and np.dot(lengths, lengths) <= 200**2
        )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for row in actual:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.doc_id in sequences[row.sequence_id].doc_ids


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        place_pieces(make_pieces_df(spark, [5, 11, None]), PackingConfig(10))


def test_sample_packing_is_lossless_and_near_optimal(spark, sample_dir):
    actual = packed_sequences(spark, sample_dir).collect()
    pieces = reference_pieces(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 1024
    )
    assert sorted(row[:5] for row in actual) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    )
    token_counts = list(map(sum, sequence_lengths(actual)))
    assert max(token_counts) == 1024
    assert len(token_counts) <= 1.003 * math.ceil(sum(token_counts) / 1024)
