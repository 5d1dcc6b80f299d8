"""Vectorized ragged-array and hashing helpers for a task's in-memory batch of rows."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_CACHE_LINE_BYTES = 64


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given byte values."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


WHITE_SPACE = build_byte_mask(b"\t\n\v\f\r ")


def translate_bytes(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute ``table[data]`` for a 256-byte lookup table without upcasting the data to indices."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal consecutive values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def segment_sums(counts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged integer array. Faster than ``reduceat`` for short rows."""
    return np.diff(lengths_to_offsets(counts).take(offsets))


def aligned_zeros(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-line-aligned array of zeros, so that each row spans few cache lines."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:num_bytes]
        .view(dtype)
        .reshape(shape)
    )


def put_rows(table: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Set ``table[indices] = rows`` for contiguous arrays of one dtype, copying whole rows."""
    row_dtype = f"V{table.itemsize * math.prod(table.shape[1:])}"
    table.ravel().view(row_dtype).put(indices, rows.ravel().view(row_dtype))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs of 31-bit values as integer codes, assigned in order of first appearance."""
    return (
        pa.array((left.astype(np.int64) << 32) | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def is_duplicate(codes: np.ndarray) -> np.ndarray:
    """Flag the :func:`factorize_pairs` codes that already occurred earlier in the array."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def chunk_row_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive row ranges of at most ``limit`` elements; a longer row gets its own."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an Arrow string or binary array."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    is_large = strings.type in (pa.large_binary(), pa.large_string())
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, strings.offset + len(strings) + 1
    )[strings.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of :func:`unpack_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """A ragged array of words: ``values[offsets[i]:offsets[i + 1]]`` are the words of text i."""

    values: pa.Array
    offsets: np.ndarray


def split_words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Split each text into words, the maximal runs of bytes that are not ``separators``."""
    data, offsets = unpack_strings(texts)
    is_word_byte = translate_bytes(data, ~separators)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(is_word_byte[1:], is_word_byte[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    bounds = is_boundary.nonzero()[0]
    runs = is_word_byte[bounds[:-1]].nonzero()[0]
    return Words(
        pack(data, bounds).take(runs),
        np.searchsorted(runs, bounds.searchsorted(offsets)),
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values with SplitMix64."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    data, offsets = unpack_strings(strings)
    positions = concat_ranges(np.zeros(len(strings), np.int64), np.diff(offsets))
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(splitmix64((positions << 8) | data), out=prefix_sums[1:])
    return splitmix64(np.diff(prefix_sums[offsets]))


def doubling_steps(width: int) -> Iterator[int]:
    """Yield the steps that grow a span from one element to ``width``, at most doubling it each."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine per-element hashes into one hash per sliding window of ``width`` elements."""
    multipliers = splitmix64(np.arange(width.bit_length())) | np.uint64(1)
    for multiplier, step in zip(multipliers, doubling_steps(width)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return hashes
