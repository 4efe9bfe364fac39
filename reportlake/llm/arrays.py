"""NumPy views of Arrow batches for vectorized text processing in bounded memory."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20

_RELEASE_AFTER_BYTES = 16 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def hash_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each byte span as a signed 64-bit integer."""
    spans = map(data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist()))
    hashes = map(xxhash.xxh64_intdigest, spans, repeat(seed))
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build from the bytes of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array, missing: int = 0) -> "Ragged":
        """Build from a numeric list column.

        Null lists become empty rows, and null elements are replaced with ``missing``.
        """
        lengths = pc.list_value_length(column).fill_null(0).to_numpy()
        return cls(
            column.flatten().fill_null(missing).to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at ``indices``, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive ``group_offsets`` into one row per group."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert numeric rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``target_size`` by at most one row."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``target_bytes`` of ``text`` each."""
    pool, bytes_read = pa.default_memory_pool(), 0
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
        if (bytes_read := bytes_read + batch.nbytes) >= _RELEASE_AFTER_BYTES:
            pool.release_unused()
            bytes_read = 0
    # Workers are reused, so release unused pool memory before the next operator runs.
    pool.release_unused()
