"""Encode and decode text with a SentencePiece vocabulary using the unigram model (Kudo, 2018).

Each text is segmented into the pieces with the highest total log score. ``sentencepiece`` is only
used to read the model file; segmentation is a Viterbi search over a double-array trie.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from kerbline.llm.batches import (
    CONTINUATION_BYTES,
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    lengths_to_offsets,
    positions_within_runs,
    iter_slices,
)
from kerbline.llm.corpus import select_id_and_text
from kerbline.llm.tokens import (
    ENCODED_SLICE_BYTES,
    ID_TYPE,
    CachedWordEncoder,
    flatten_ids,
)
from kerbline.llm.trie import DoubleArrayTrie

# SentencePiece conventions: the whitespace marker, the decoded text of the unknown id, and the
# penalty subtracted from the lowest piece score for out-of-vocabulary characters.
_MARKER = "\u2581"
_UNKNOWN_TEXT = " \u2047 "
_UNKNOWN_PENALTY = 10.0

# Whitespace, a ligature and a full-width letter: every normalisation rule changes at least one.
_NORMALIZATION_PROBE = "A  \ufb01\t\uff21 "


class UnigramModel:
    """The vocabulary and log scores of a SentencePiece model with byte fallback.

    BPE models use integer ranks as scores. These are replaced with Zipf log probabilities, so
    encoding produces valid token ids, though not always the ones BPE merges would produce. Models
    that normalise text before encoding are rejected.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        normalised = model.normalize(_NORMALIZATION_PROBE).replace(_MARKER, " ")
        if normalised not in (_NORMALIZATION_PROBE, f" {_NORMALIZATION_PROBE}"):
            raise ValueError(f"{path} normalises texts, so they could not be decoded")
        self.prefix = normalised.removesuffix(_NORMALIZATION_PROBE)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(f"{path} has no byte fallback")

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        self.pieces = {
            model.id_to_piece(i).replace(_MARKER, " ").encode(): i for i in normal_ids
        }
        self.scores = np.zeros(len(ids))
        self.scores[normal_ids] = _log_scores(
            np.array([model.get_score(i) for i in normal_ids])
        )
        self.fallback_score = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        self.unknown_id = model.unk_id()
        self._trie = DoubleArrayTrie(self.pieces)

        # It is safe to split between two characters if no piece contains that pair of bytes.
        self._cuts = np.tile(~build_byte_mask(CONTINUATION_BYTES), (256, 1))
        for byte_pair in {pair for piece in self.pieces for pair in pairwise(piece)}:
            self._cuts[byte_pair] = False

        bytes_by_id = {i: piece for piece, i in self.pieces.items()}
        self._opens_word = np.array(
            [bytes_by_id.get(i, b"").startswith(b" ") for i in ids]
        )
        bytes_by_id |= {
            i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())
        }
        bytes_by_id[self.unknown_id] = _UNKNOWN_TEXT.encode()
        self._texts = pa.array(
            [bytes_by_id.get(i, b"") for i in ids], pa.large_binary()
        )

    def encode(
        self, texts: pa.Array, cache: CachedWordEncoder | None = None
    ) -> pa.ListArray:
        """Encode non-null texts as token ids. Pass a ``cache`` to reuse word segmentations."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self.prefix, texts, "")
        encoded = (cache or self.memory()).encode(
            pc.if_else(pc.equal(texts, ""), "", prefixed)
        )
        ids, offsets = flatten_ids(encoded)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def memory(self) -> CachedWordEncoder:
        """Create an empty word cache for ``encode``."""
        return CachedWordEncoder(self._cuts, self._segment)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._texts)), ids, self.unknown_id)
        data, piece_offsets = flatten_bytes(self._texts.take(ids))
        offsets = piece_offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        if self.prefix:
            starts = offsets[:-1][np.diff(offsets) > 0]
            first_ids = ids[np.searchsorted(piece_offsets, starts, side="right") - 1]
            prefix_pos = starts[self._opens_word[first_ids]]
            data = np.delete(data, prefix_pos)
            offsets = offsets - np.searchsorted(prefix_pos, offsets)
        texts = to_binary_array(data, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _segment(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        char_starts = np.flatnonzero(~build_byte_mask(CONTINUATION_BYTES)[data])
        word_end = np.repeat(offsets[1:], np.diff(offsets))
        matches = self._trie.matches(data, char_starts, word_end[char_starts])

        # Add a byte-fallback edge, marked with id -1, for each character that is not itself a piece.
        fallback_ends = np.zeros(len(data), np.int64)
        fallback_ends[char_starts] = np.append(char_starts[1:], len(data))
        fallback_ends[matches[0, fallback_ends[matches[0]] == matches[1]]] = 0
        oov_pos = np.flatnonzero(fallback_ends)
        start, end, piece = np.hstack(
            [matches, [oov_pos, fallback_ends[oov_pos], np.full(len(oov_pos), -1)]]
        )
        score = np.where(piece < 0, self.fallback_score, self.scores[piece])
        path = _viterbi_paths(offsets, start, end, score)

        n_ids = np.where(piece[path] < 0, end[path] - start[path], 1)
        edge = np.repeat(path, n_ids)
        positions = start[edge] + positions_within_runs(n_ids)
        ids = np.where(piece[edge] < 0, self.byte_ids[data[positions]], piece[edge])
        return to_binary_array(ids.astype(ID_TYPE), np.searchsorted(positions, offsets))


def encode_texts(
    docs: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Encode each ``text`` without a shuffle, returning ``doc_id`` and ``ids`` (no BOS or EOS).

    With ``verify``, a ``round_trip`` column reports whether the ids decode to the original text.
    Null or empty texts produce no ids. Literal whitespace markers are encoded as bytes so that they
    survive a round trip. Ties between paths go to the one with the longest last piece. Each input
    row produces one output row, regardless of ``doc_id``. Other columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = model.memory()
        for batch in batches:
            for chunk in iter_slices(batch["text"], ENCODED_SLICE_BYTES):
                texts = batch["text"][chunk]
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "ids": model.encode(texts, cache),
                }
                if verify:
                    columns["round_trip"] = pc.equal(
                        model.decode(columns["ids"]), texts
                    )
                yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>" + (
        ", round_trip boolean" if verify else ""
    )
    return select_id_and_text(docs).mapInArrow(encode_batches, schema)


def decode_ids(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Whitespace markers become spaces, and the prefix added by encoding is removed. Byte tokens are
    decoded as UTF-8, with U+FFFD for invalid sequences. Control ids are skipped, and null or
    out-of-range ids decode as the unknown id. A null list decodes to an empty string. Other columns
    are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    id_lists = encoded.select(col("doc_id").cast("bigint"), "ids")
    return id_lists.mapInArrow(decode_batches, "doc_id bigint, text string")


def _log_scores(scores: np.ndarray) -> np.ndarray:
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    # Use single precision, like native model scores, so that their sums are exact.
    return np.log(weights / weights.sum()).astype(np.float32)


def _viterbi_paths(
    offsets: np.ndarray, start: np.ndarray, end: np.ndarray, score: np.ndarray
) -> np.ndarray:
    """Return the edges on the highest-scoring path through each word, in text order.

    Step n relaxes the edges starting at the nth byte of every word. These all end at different
    positions, so each step is vectorised and the longest word bounds the number of steps.
    """
    depth = positions_within_runs(np.diff(offsets))[start]
    by_depth = np.argsort(depth)
    best = np.full(offsets[-1] + 1, -np.inf)
    last_edge = np.zeros(offsets[-1] + 1, np.int64)
    for step, edges in enumerate(
        np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)
    ):
        path_score = score[edges] + (best[start[edges]] if step else 0)
        improved = path_score > best[end[edges]]
        edges = edges[improved]
        best[end[edges]], last_edge[end[edges]] = path_score[improved], edges

    on_path = np.zeros(len(best), bool)
    positions = offsets[1:]
    while len(positions):
        on_path[positions] = True
        edges = last_edge[positions]
        positions = start[edges[depth[edges] > 0]]
    return last_edge[on_path]
