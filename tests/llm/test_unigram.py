"""Trie and unigram tokenizer tests: SentencePiece parity and encode/decode round trips."""

import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from kerbline.llm.queries import sentence_pieces
from kerbline.llm.tokens import resolve_tokenizer_path
from kerbline.llm.trie import DoubleArrayTrie
from kerbline.llm.unigram import UnigramModel, decode_ids, encode_texts
from kerbline.sources.inputs import create_local_dataframe
from tests.comparison import sort_rows, collect_sorted
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    read_table_rows,
    with_conflicting_columns,
)

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def model():
    return UnigramModel(resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a short length-delimited protobuf field."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def write_unigram_model(
    processor, scores, path: Path, collapse_spaces: bool = False
) -> str:
    """Write a unigram model file with the processor's vocabulary and the given scores."""
    pieces = []
    for i, score in enumerate(scores):
        piece_type = (
            2 * processor.is_unknown(i)
            + 3 * processor.is_control(i)
            + 6 * processor.is_byte(i)
            or 1
        )
        piece_field = field(1, processor.id_to_piece(i).encode())
        pieces.append(
            field(1, piece_field + struct.pack("<BfBB", 0x15, score, 0x18, piece_type))
        )
    unigram_with_byte_fallback = field(2, b"\x18\x01\x98\x02\x01")
    normaliser = field(3, field(1, b"identity") + bytes([0x20, collapse_spaces]))
    path.write_bytes(b"".join(pieces) + unigram_with_byte_fallback + normaliser)
    return str(path)


@settings(deadline=None)
@given(st.sets(st.text("abÿ\0", min_size=1, max_size=4)), st.text("abÿ\0", max_size=20))
def test_trie_finds_all_key_occurrences(keys, text):
    key_to_id = {key.encode(): key_id for key_id, key in enumerate(keys)}
    data = text.encode()
    offsets = np.arange(len(data))
    limits = np.full(len(data), len(data))
    actual = DoubleArrayTrie(key_to_id).matches(
        np.frombuffer(data, np.uint8), offsets, limits
    )
    expected = [
        [offset, offset + len(key), key_id]
        for key, key_id in key_to_id.items()
        for offset in offsets
        if data.startswith(key, offset)
    ]
    assert sorted(actual.T.tolist()) == sorted(expected)


def test_encoding_matches_sentencepiece_unigram(model, library, sample_dir, tmp_path):
    # Rounding scores to 1/64 keeps sums exact in SentencePiece's float32 and produces many ties.
    path = write_unigram_model(
        library, np.round(model.scores * 64) / 64, tmp_path / "unigram.model"
    )
    texts = [text for (text,) in read_table_rows(sample_dir, "documents", "text")]
    texts += ["", " ", "  two  spaces ", "tab\tand\nbreak", "漢字🙂 ᚠ", "a" * 999]
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    assert UnigramModel(path).encode(pa.array(texts)).to_pylist() == expected


@settings(deadline=None)
@given(st.lists(st.text(), max_size=5))
def test_arbitrary_text_round_trips(model, library, texts):
    encoded = model.encode(pa.array(texts, pa.string()))
    assert model.decode(encoded).to_pylist() == texts
    assert [library.decode(ids) for ids in encoded.to_pylist() if ids] == [
        t for t in texts if t
    ]


def test_rejects_model_that_normalises_text(model, library, tmp_path):
    with pytest.raises(ValueError, match="normalises"):
        UnigramModel(
            write_unigram_model(
                library, model.scores, tmp_path / "m", collapse_spaces=True
            )
        )


def test_edge_case_documents_round_trip_in_spark(spark, model):
    rows = make_edge_case_documents()
    decoded_df = decode_ids(encode_texts(documents(spark, rows), model), model)
    assert collect_sorted(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert decode_ids(encode_texts(documents(spark, []), model), model).collect() == []


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    word_id, invalid_byte_id, space_id = map(
        library.piece_to_id, ("\u2581word", "<0xFF>", "<0x20>")
    )
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [invalid_byte_id],
        [space_id, word_id],
        [0],
        [None],
        [-1],
        [32000],
    ]
    df = create_local_dataframe(
        spark, enumerate(id_lists), {"doc_id": "bigint", "given": "array<int>"}
    )
    df = with_conflicting_columns(df).withColumn("ids", df.given)
    expected = ["", "", "word word", "\ufffd", "  word", *[" \u2047 "] * 4]
    assert collect_sorted(decode_ids(df, model)) == list(enumerate(expected))


def test_all_sample_documents_round_trip(spark, sample_dir, library):
    texts = dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))
    actual = sentence_pieces(spark, sample_dir).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["ids"]) for row in actual} == texts
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["ids"]) for row in actual
    )
