"""Ragged arrays: variable-length lists in one flat NumPy array, for vectorised processing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Multiplying by this odd constant is a bijection that mixes any difference into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Ragged:
    """A ragged array. List ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        """Split ``values`` into consecutive lists of the given sizes."""
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Ragged:
        """Build from an Arrow list array, treating nulls as empty lists."""
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()
        )

    @classmethod
    def from_bytes(cls, column: pa.Array, dtype: type[np.integer]) -> Ragged:
        """Reinterpret each value of a null-free string or binary column as a list of ``dtype``."""
        binary = column.cast(pa.large_binary())
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            binary.offset : binary.offset + len(binary) + 1
        ]
        values = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(dtype)
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    def to_bytes(self) -> pa.BinaryArray:
        """Convert to a binary column, which Spark copies in bulk instead of element by element."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32())
        buffers = [None, offsets.buffers()[1], pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def owners_of(self, indexes: np.ndarray) -> np.ndarray:
        """Return the parent list index of each value at ``indexes``."""
        return np.searchsorted(self.offsets, indexes, side="right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each list of integers or booleans."""
        return np.diff(
            np.cumulative_sum(self.values, include_initial=True)[self.offsets]
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive item sizes to start offsets, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def group_duplicate_indexes(values: np.ndarray) -> Ragged:
    """Return a sorted list of indexes for each integer that occurs more than once.

    ``sort`` is several times faster than ``argsort``, so each index is packed into the low bits of
    its value's hash before sorting. Only entries whose high bits collide then need an ``argsort``
    on the full hash.
    """
    hashes = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = hashes & ~index_mask | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed[_has_equal_neighbour(packed | index_mask)] & index_mask).view(
        np.int64
    )
    order = order[np.argsort(hashes[order], kind="stable")]
    order = order[_has_equal_neighbour(hashes[order])]
    return Ragged(
        order, np.append(np.flatnonzero(run_start_mask(hashes[order])), len(order))
    )


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(values)
    return ~(is_run_start & np.roll(is_run_start, -1))
