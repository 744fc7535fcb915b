"""Flat NumPy views of Arrow string arrays, processed in slices to bound task memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 19

# Word delimiters: the same ASCII whitespace that ``bytes.split`` splits on.
SPACE_BYTES = b" \t\n\x0b\x0c\r"

# UTF-8 continuation bytes, which follow the first byte of a multibyte character.
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))


def iter_slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield contiguous slices of whole strings, each up to ``target_bytes`` plus its last one."""
    lengths = pc.binary_length(values).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // target_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to non-null strings, one slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_slices(texts)])

    return arrow_udf(apply, return_type)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets, including the end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap ``items`` as an Arrow binary array split at ``offsets``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * items.itemsize),
        pa.py_buffer(items),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_byte_strings(texts: pa.Array) -> list[bytes]:
    """Return each string as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_pylist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given consecutive run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
