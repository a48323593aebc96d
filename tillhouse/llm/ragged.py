"""Ragged arrays stored as two NumPy arrays in Arrow's layout: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa


class RaggedArray(NamedTuple):
    """Variable-length numeric lists. ``offsets`` starts at 0 and ends at ``len(values)``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        """Build from an Arrow list array, which must not contain nulls."""
        offsets = lists.offsets.to_numpy().astype(np.int64)
        return cls(lists.flatten().to_numpy(), offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> Self:
        """Build from a sequence of lists."""
        values = np.concatenate([np.asarray(values, dtype) for values in ([], *lists)])
        return cls(values, lengths_to_offsets([len(values) for values in lists]))

    @classmethod
    def from_texts(cls, texts: pa.Array) -> Self:
        """Return a zero-copy view of each text's UTF-8 bytes."""
        _, offsets, data = texts.cast(pa.large_binary()).buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def lists(self) -> Iterator[np.ndarray]:
        """Iterate over the lists."""
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at the given indices."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate each group of adjacent lists into a single list."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def sums(self, dtype: type) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        is_nonempty = self.lengths > 0
        sums = np.zeros((len(is_nonempty), *self.values.shape[1:]), dtype)
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums


def interleave(
    use_first: np.ndarray, first: RaggedArray, second: RaggedArray
) -> RaggedArray:
    """Interleave two arrays, taking the next list from ``first`` where ``use_first`` is true, else from ``second``."""
    offsets = np.append(first.offsets, second.offsets[1:] + len(first.values))
    first_counts = np.cumsum(use_first)
    indices = np.where(
        use_first,
        first_counts - 1,
        len(first.offsets) - 1 + np.arange(len(use_first)) - first_counts,
    )
    return RaggedArray(np.append(first.values, second.values), offsets).take(indices)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_balanced_chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split a sequence into chunks of similar total size. A chunk may exceed the target by less than its last item."""
    offsets = lengths_to_offsets(sizes)
    num_chunks = max(1, -(-offsets[-1] // target_size))
    boundaries = np.searchsorted(
        offsets, np.arange(num_chunks) * offsets[-1] / num_chunks
    ).tolist()
    return (
        slice(start, end)
        for start, end in pairwise([*boundaries, len(sizes)])
        if start < end
    )


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, indices, -1)
