"""Vectorized NumPy helpers for processing batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at a time. A single longer text is processed whole.
BATCH_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BLOCK = 1 << 16


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last item, is below `limit`."""
    starts = np.flatnonzero(changes((np.cumsum(sizes) - sizes) // limit))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def slice_by_text_bytes(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> list[slice]:
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), batch_bytes)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so each has about `batch_bytes` bytes in its `text` column."""
    for batch in batches:
        for chunk in slice_by_text_bytes(batch["text"], batch_bytes):
            yield batch[chunk]


def map_in_batches(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    batch_bytes: int = BATCH_BYTES,
) -> pa.Array:
    """Apply `func` to batches of about `batch_bytes` bytes and return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in slice_by_text_bytes(texts, batch_bytes)]
    )


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of n texts and their n + 1 offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes_and_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of `to_bytes_and_offsets`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `sizes`, from 0 to the total."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Map each position to the index of the segment that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges of `sizes[i]` values that begin at `starts[i]` and advance by `step`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - step * offsets[:-1], sizes) + np.arange(
        0, step * offsets[-1], step
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def find_true_spans(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each `values[start:end]`. `starts` and `ends` must be non-decreasing."""
    hashes = np.empty(len(starts), np.uint64)
    chunks = slice_by_size(np.diff(starts, append=len(values)), _HASH_BLOCK)
    max_width = max(
        (ends[chunk.stop - 1] - starts[chunk.start] for chunk in chunks), default=0
    )
    powers = np.full(max_width, _HASH_BASE, np.uint64).cumprod()
    inverse_powers = np.full(
        min(max_width, _HASH_BLOCK) + 1, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod()
    for chunk in chunks:
        offset = starts[chunk.start]
        local_starts = starts[chunk] - offset
        local_ends = ends[chunk] - offset
        prefix_sums = np.zeros(local_ends[-1] + 1, np.uint64)
        np.cumsum(
            values[offset : offset + local_ends[-1]] * powers[: local_ends[-1]],
            out=prefix_sums[1:],
        )
        hashes[chunk] = (
            prefix_sums[local_ends] - prefix_sums[local_starts]
        ) * inverse_powers[local_starts]
    return mix64(hashes)
