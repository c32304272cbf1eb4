"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Texts as bytes, with null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about 2 MB of `text`, which bounds what is derived at once."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries(np.cumsum(sizes) // _SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns starts, and where the last one ends."""
    edge = np.ones(len(columns[0]) + 1, bool)
    edge[1:-1] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return np.flatnonzero(edge)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, which is several times slower on hashes."""
    ordered = np.sort(values)
    return np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after another."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The elements of all lists, and the row that each came from."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
