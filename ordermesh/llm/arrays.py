"""NumPy and Arrow helpers for vectorized processing of document batches.

Ragged data is a flat array plus offsets (*bounds*): row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a zero-copy view of each sliding 8-byte window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def element_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def places(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its row."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of runs of identical rows. All columns must have the same length."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their bounds. Treat nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with about ``slice_bytes`` of text each, to limit a task's memory usage.

    Texts are never split, so an oversized text increases the slice size and memory usage to match.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // slice_bytes).tolist()
    ):
        yield slice(start, stop)


def deterministic_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``SLICE_BYTES`` of ``text``, independent of input batch boundaries."""

    def split_batches() -> Iterator[tuple[int, pa.RecordBatch]]:
        offset = 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            bounds = offset + lengths_to_bounds(sizes + 1)
            slice_ids = bounds[:-1] // SLICE_BYTES
            offset = bounds[-1]
            for start, stop in pairwise(run_bounds(slice_ids).tolist()):
                yield slice_ids[start], batch[start:stop]

    for _, group in groupby(split_batches(), itemgetter(0)):
        yield pa.concat_batches([chunk for _, chunk in group])


def map_slices(
    func: Callable[..., pa.Array], texts: pa.Array, *extra_cols: pa.Array
) -> pa.Array:
    """Apply ``func`` to each slice of the texts and extra columns, and concatenate the results."""
    return pa.concat_arrays(
        [
            func(*(col[row_slice] for col in (texts, *extra_cols)))
            for row_slice in text_slices(texts)
        ]
    )


def sparse_batch(schema: pa.Schema, **columns: object) -> pa.RecordBatch:
    """Build a record batch from the given columns, filling other schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema=schema,
    )
