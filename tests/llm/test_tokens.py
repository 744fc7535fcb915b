"""Tests for per-word encoding, bit packing and token files."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbline.llm.batches import lengths_to_offsets
from kerbline.llm.bit_packing import (
    TokenReader,
    TokenWriter,
    bits_for,
    pack_ids,
    unpack_ids,
)
from kerbline.llm.queries import stored_token_ids
from kerbline.llm.token_files import read_manifest, read_token_files, write_token_files
from kerbline.llm.tokens import (
    ID_TYPE,
    Vocabulary,
    CachedWordEncoder,
    resolve_tokenizer_path,
)
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    make_edge_case_documents,
    read_table_rows,
)


def unpack_token_ids(encoded) -> list[list[int]]:
    return [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = np.random.default_rng(0)
    alphabet = list("astlve'  \n\t\r.,1é\u00a0\u2003\x85\x1c漢")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    texts += ["".join(rng.choice(alphabet, rng.integers(30))) for _ in range(5000)]
    encode = Vocabulary.load(resolve_tokenizer_path(name)).encoder()
    actual = (
        encode(pa.array(texts[:900])).to_pylist()
        + encode(pa.array(texts[900:])).to_pylist()
    )
    assert unpack_token_ids(actual) == reference_token_ids(texts, name)


def test_full_cache_evicts_words_and_still_encodes_correctly():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [np.array([len(word)], ID_TYPE).tobytes() for word in words.to_pylist()]
        )

    split_before_space = np.tile(np.arange(256) == ord(" "), (256, 1))
    for max_bytes, expected_misses in ((1000, 3), (0, 6)):
        cache_misses.clear()
        encoder = CachedWordEncoder(split_before_space, encode_as_lengths, max_bytes)
        for _ in range(2):
            encoded = encoder.encode(pa.array(["a bb bb ccc", ""]))
            assert unpack_token_ids(encoded.to_pylist()) == [[1, 3, 3, 4], []]
        assert len(cache_misses) == expected_misses


def test_bits_for_returns_minimum_width_for_vocabulary_size():
    assert list(map(bits_for, (1, 2, 3, 32000, 50257, 65536, 65537))) == [
        1,
        1,
        2,
        15,
        16,
        16,
        17,
    ]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_is_little_endian_and_round_trips(bit_width, values):
    ids = [value >> 32 - bit_width for value in values]
    packed = pack_ids(np.array(ids, ID_TYPE), bit_width)
    assert len(packed) == -(-len(ids) // 8) * bit_width
    assert int.from_bytes(packed, "little") == sum(
        n << i * bit_width for i, n in enumerate(ids)
    )
    assert unpack_ids(packed, bit_width)[: len(ids)].tolist() == ids


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="does not fit"):
        pack_ids(np.array([8], ID_TYPE), 3)


def test_reader_supports_random_access_by_range_and_document():
    ids = np.random.default_rng(0).integers(2**13, size=41).astype(ID_TYPE)
    stream = io.BytesIO()
    writer = TokenWriter(stream, 13)
    writer.add_block(pa.array([None, 3]), ids[:11], lengths_to_offsets([4, 7]))
    writer.add_block(pa.array([5, 2**62 + 1]), ids[11:], lengths_to_offsets([1, 29]))
    writer.finish()
    reader = TokenReader(stream)
    for start in range(42):
        for stop in range(start, 42):
            assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(3).tolist() == ids[4:11].tolist()
    assert reader.document(2**62 + 1).tolist() == ids[12:].tolist()
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(IndexError):
        reader.ids(0, 42)
    with pytest.raises(ValueError, match="not a complete"):
        TokenReader(io.BytesIO(stream.getvalue()[:-1]))


def test_edge_case_documents_round_trip_in_order_ignoring_orphan_files(
    spark, vocabulary, tmp_path
):
    rows = make_edge_case_documents()
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary, end_id=0)
    (tmp_path / "tokens" / "00000-0000-of-a-lost-task.bin").write_bytes(b"cut short")
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [ids + [0] for ids in reference_token_ids(text for _, text in rows)]
    stored = zip(
        [row.doc_id for row in actual], unpack_token_ids(row.ids for row in actual)
    )
    assert sort_rows(stored) == sort_rows(zip([doc_id for doc_id, _ in rows], expected))
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in sort_rows(rows)]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]


def test_task_rolls_over_to_new_file_at_size_limit(
    spark, vocabulary, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    rows = [(doc_id, " word" * 500_000) for doc_id in range(5)]
    write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary, 0, ids_per_file=1
    )
    manifest = read_manifest(spark, str(tmp_path)).select(
        "first_doc_id", "last_doc_id", "start"
    )
    assert collect_sorted(manifest) == [(0, 1, 0), (2, 3, 1_000_002), (4, 4, 2_000_004)]
    stored = read_token_files(spark, str(tmp_path)).select("doc_id", "start")
    assert collect_sorted(stored) == [(doc_id, 500_001 * doc_id) for doc_id in range(5)]
    assert (
        sum(path.stat().st_size for path in (tmp_path / "tokens").iterdir()) < 5_001_000
    )


def test_empty_input_round_trips(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_stored_sample_ids_match_reference_tokenizer(spark, sample_dir):
    doc_ids, texts = zip(
        *sorted(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    )
    encoded = [np.array(ids + [0], ID_TYPE) for ids in reference_token_ids(texts)]
    token_counts = list(map(len, encoded))
    expected = zip(
        doc_ids,
        accumulate(token_counts, initial=0),
        token_counts,
        map(zlib.crc32, encoded),
    )
    assert collect_sorted(stored_token_ids(spark, sample_dir)) == list(expected)
