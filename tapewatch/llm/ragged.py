"""Ragged arrays: variable-length rows stored in one flat array, so NumPy calls are vectorised across texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths (exclusive prefix sum)."""
    return np.cumsum(counts) - counts


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` for each start and count."""
    return np.repeat(starts - start_offsets(counts), counts) + np.arange(counts.sum())


@dataclass(frozen=True)
class Ragged:
    """A ragged array, with the concatenated rows in `values` and the row lengths in `counts`."""

    values: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        return cls(lists.flatten().to_numpy(zero_copy_only=False), list_lengths(lists))

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Create a zero-copy byte view of a string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            np.diff(bounds).astype(np.int64),
        )

    @property
    def starts(self) -> np.ndarray:
        return start_offsets(self.counts)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start : start + count]
            for start, count in zip(self.starts.tolist(), self.counts.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], self.count_per_row(indices))

    def count_per_row(self, positions: np.ndarray) -> np.ndarray:
        """Count the `positions` that fall in each row. They must be indices into `values`, sorted ascending."""
        return np.diff(np.searchsorted(positions, np.cumsum(self.counts)), prepend=0)

    def sums(self) -> np.ndarray:
        """Sum each row of integer or boolean values."""
        sums = np.zeros(len(self.counts), np.int64)
        is_nonempty = self.counts > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.starts[is_nonempty], dtype=np.int64
        )
        return sums

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.counts)
        for row in sorted_rows.rows():
            row.sort()
        is_first_occurrence = np.ones(len(self.values), bool)
        is_first_occurrence[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first_occurrence[self.starts[self.counts > 0]] = True
        return sorted_rows.where(is_first_occurrence)

    def to_arrow(self) -> pa.Array:
        return to_list_array(self.values, self.counts)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and the list lengths in `counts`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )
