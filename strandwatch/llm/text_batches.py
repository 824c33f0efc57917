"""Vectorized text processing that represents a batch of documents as flat byte arrays."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use tens of times as much memory as the input text.
SLICE_BYTES = 2**20
# By default Spark sends 10,000 rows per Arrow batch regardless of their size,
# and both the JVM and the Python worker retain the allocated memory.
SMALL_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)
}


class Words(NamedTuple):
    """Word boundaries for a batch of texts.

    Text i is ``data[offsets[i]:offsets[i + 1]]`` and contains the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast texts to UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def bounded_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``target_bytes`` bytes. Texts stay whole, so a long one can exceed that."""
    lengths = pc.binary_length(texts).to_numpy()
    split_points = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
    )
    return map(slice, [0, *split_points.tolist()], [*split_points.tolist(), len(texts)])


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text_col: str = "text"
) -> Column:
    """Apply ``kernel`` to a text column as an Arrow UDF. It receives size-bounded slices of `as_bytes` output."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        texts = as_bytes(texts)
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in bounded_slices(texts)]
        )

    return arrow_udf(apply_kernel, return_type)(text_col)


def to_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an `as_bytes` array and the offsets of the text boundaries."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    space_mask = is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = space_mask[1:] | space_mask[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & ~space_mask)
    ends = np.flatnonzero(is_boundary[1:] & ~space_mask) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def count_between(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` between each pair of consecutive bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment, given the segment lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_words(words: Words, fold_case: bool = False) -> np.ndarray:
    """Compute a 64-bit hash of each whole word, eight bytes at a time. ``fold_case`` lowercases ASCII letters first."""
    data = np.concatenate([words.data, np.zeros(8, np.uint8)])
    if fold_case:
        data += (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    lengths = words.ends - words.starts
    n_lanes = (lengths + 7) >> 3
    lane_offsets = 8 * segment_positions(n_lanes)
    remaining_bytes = (np.repeat(lengths, n_lanes) - lane_offsets).view(np.uint64)
    lanes = np.ndarray(len(words.data), "<u8", data, strides=(1,))[
        np.repeat(words.starts, n_lanes) + lane_offsets
    ]
    lanes <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        mix64(mix64(lanes) + remaining_bytes), np.cumsum(n_lanes) - n_lanes
    )


def hash_windows(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the ``width``-word window starting at each word, and whether it fits within its text."""
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    window_hashes = hashes
    for offset in range(1, width):
        window_hashes = window_hashes * 0x9E3779B97F4A7C15 + padded[
            offset : offset + len(hashes)
        ] * (remaining > offset)
    return mix64(window_hashes), remaining >= width


def in_repeated_window(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the words covered by a ``width``-word n-gram that occurs more than once in the same text."""
    window_hashes, is_complete = hash_windows(hashes, bounds, width)
    window_hashes += np.repeat(
        np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds)
    )
    starts = np.flatnonzero(is_complete)
    starts = starts[np.argsort(window_hashes[starts])]
    duplicates = np.flatnonzero(np.diff(window_hashes[starts]) == 0)
    repeat_starts = np.concatenate([starts[duplicates], starts[duplicates + 1]])
    covered = np.zeros(len(hashes), bool)
    for offset in range(width):
        covered[repeat_starts + offset] = True
    return covered
