"""Tokenize text, using a per-task cache to avoid re-encoding repeated words.

Token ids are stored as a ``binary`` of little-endian unsigned 32-bit integers. Spark shuffles and
stores that as a single value, which avoids the per-element overhead of an array.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from kerbline.llm.batches import (
    SPACE_BYTES,
    to_binary_array,
    build_byte_mask,
    flatten_bytes,
    lengths_to_offsets,
    iter_slices,
)

ID_TYPE = np.dtype("<u4")

# Cached words are rehashed for every slice, so slices are comparable in size to the cache.
ENCODED_SLICE_BYTES = 1 << 22
_MAX_CACHE_BYTES = 1 << 25
_NEW_WORDS_BYTES = 1 << 15


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def flatten_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and each value's start offset, plus a final end offset."""
    data, offsets = flatten_bytes(encoded)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses.

    ``boundaries[a, b]`` is true if a text can be split between bytes ``a`` and ``b`` without
    changing its token ids. When the cache is full, the most recently added words are evicted, as
    they tend to be rare.
    """

    def __init__(
        self,
        boundaries: np.ndarray,
        encode_words: Callable[[pa.Array], pa.Array],
        max_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._cuts = boundaries.ravel()
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        words, text_offsets = self._split(texts)
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words, misses = dict_array.dictionary, dict_array.dictionary[n_cached:]
        new_ids = [
            self._encode_words(misses[part])
            for part in iter_slices(misses, _NEW_WORDS_BYTES)
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids, word_offsets = flatten_ids(self._ids.take(dict_array.indices[n_cached:]))
        while (
            len(self._words) and self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return to_binary_array(ids, word_offsets[text_offsets])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, offsets
        )


@dataclass(frozen=True)
class Vocabulary:
    """A serializable definition of a ``tokenizers`` tokenizer that can be sent to executors."""

    definition: str
    size: int
    byte_level: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file, which is only needed on the machine that submits the job."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config.get("normalizer")
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and all(token["special"] for token in config.get("added_tokens", []))
        )
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(definition, size, byte_level)

    def encoder(self) -> Callable[[pa.Array], pa.Array]:
        """Build an encoder for non-null texts that matches the library's full-text encoding.

        No special tokens are added, and any that appear in the input are treated as plain text. A
        byte-level tokenizer never merges across word boundaries, so it is applied word by word.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if not self.byte_level:
            return lambda texts: _encode_full_texts(tokenizer, texts)

        # A byte-level token string has one character per input byte.
        token_to_id = tokenizer.get_vocab()
        token_bytes = np.zeros(self.size, np.int64)
        token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        boundaries = _byte_level_boundaries()

        def encode_words(words: pa.Array) -> pa.Array:
            # Concatenate adjacent words wherever the pre-tokenizer will split them again anyway.
            data, offsets = flatten_bytes(words)
            inner_offsets = offsets[1:-1]
            split_offsets = inner_offsets[
                ~boundaries[data[inner_offsets - 1], data[inner_offsets]]
            ]
            segments = to_binary_array(data, np.r_[0, split_offsets, len(data)])
            (encoding,) = tokenizer.encode_batch_fast(
                [segments.cast(pa.string()).to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids = np.array(encoding.ids, ID_TYPE)
            return to_binary_array(
                ids, np.searchsorted(lengths_to_offsets(token_bytes[ids]), offsets)
            )

        return CachedWordEncoder(boundaries, encode_words).encode


def encode_documents(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield doc ids, flattened token ids and offsets per slice of ``doc_id``/``text`` batches.

    ``end_id`` is appended to every document, so even an empty one has one token.
    """
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encode = vocabulary.encoder()
    end_bytes = np.array([end_id], ID_TYPE).tobytes()
    for batch in batches:
        for part in iter_slices(batch["text"], ENCODED_SLICE_BYTES):
            terminated = pc.binary_join_element_wise(
                encode(batch["text"][part]), end_bytes, b""
            )
            yield batch["doc_id"][part], *flatten_ids(terminated)


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
    )


def _byte_level_boundaries() -> np.ndarray:
    """Return a mask of the byte pairs that the byte-level pre-tokenizer regex always splits.

    These are a letter followed by an ASCII non-letter, and non-whitespace followed by whitespace.
    """
    is_letter = build_byte_mask(string.ascii_letters.encode())
    is_non_letter = build_byte_mask(bytes(range(128))) & ~is_letter
    spaces = [char for char in map(chr, range(0x3001)) if char.isspace()]
    is_space_end = build_byte_mask(bytes(char.encode()[-1] for char in spaces))
    return np.outer(is_letter, is_non_letter) | np.outer(
        ~is_space_end, build_byte_mask(SPACE_BYTES)
    )
