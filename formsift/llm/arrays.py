"""Ragged array helpers using flat NumPy values and offsets, matching Arrow's list layout."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    return np.r_[np.flatnonzero(run_start_mask(values)), len(values)]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is much faster here than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def min_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return the minimum integer value in each group."""
    minima = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima


def to_list_array(values, offsets) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(column: pa.ListArray) -> np.ndarray:
    """Flatten an Arrow list array into a NumPy array."""
    return column.flatten().to_numpy(zero_copy_only=False)


def list_offsets(column: pa.ListArray) -> np.ndarray:
    """Return list offsets into the output of `flat`, treating null lists as empty."""
    return lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
