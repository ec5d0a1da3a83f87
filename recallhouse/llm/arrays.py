"""Ragged NumPy arrays, and helpers to run vectorized kernels over a text column in small slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20

# Per-row overhead added to each text's size, which also bounds the number of rows in a slice.
_ROW_BYTES = 256

Kernel = Callable[[pa.Array], pa.Array | pa.ChunkedArray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``lengths[i]`` indexes that begin at ``starts[i]``, ``step`` apart."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


def batch_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total cost is at most ``limit``. An oversized item gets its own slice."""
    totals, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


class Ragged(NamedTuple):
    """A ragged array in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the strings' UTF-8 bytes."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def whole_text(text: Column | str) -> Column:
    """Sanitize text for Arrow: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield whole texts in slices of about ``limit`` bytes, regardless of Spark's batch size."""
    costs = Ragged.of_bytes(texts).lengths + _ROW_BYTES
    return (texts[batch] for batch in batch_by_cost(costs, limit))


def map_texts(
    text: Column | str,
    return_type: str,
    make_kernel: Callable[[], Kernel],
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorized kernel to a text column. ``make_kernel`` runs once per non-empty task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for texts in batches:
            kernel = kernel or make_kernel()
            for result in map(kernel, iter_text_slices(texts, limit)):
                yield from (
                    result.chunks if isinstance(result, pa.ChunkedArray) else [result]
                )

    return F.arrow_udf(apply, return_type)(whole_text(text))
