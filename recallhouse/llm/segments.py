"""Deduplicate text segments within a batch so that each is tokenized only once."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from recallhouse.llm.arrays import Ragged, batch_by_cost

# Bytes of text deduplicated together. Larger batches have a lower share of distinct segments.
TOKENIZER_BATCH_BYTES = 2**24

_ENCODE_BATCH_SIZE = 2**17


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Encode each pair of adjacent bytes as an index into a flattened 256 x 256 table."""
    return (data[:-1].astype(np.uint16) << 8) | data[1:]


def _split_segments(texts: Ragged, breaks: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the segments of all texts and each text's offset into those segments."""
    is_boundary = np.ones(len(texts.values) + 1, bool)
    is_boundary[1:-1] = breaks.take(byte_pairs(texts.values))
    is_boundary[texts.offsets] = True
    segments = Ragged(texts.values, np.flatnonzero(is_boundary))
    return segments.to_binary().cast(pa.binary()), np.searchsorted(
        segments.offsets, texts.offsets
    )


def encode_by_segment(
    slices: Iterable[pa.Array], breaks: np.ndarray, encode: Callable[[Ragged], Ragged]
) -> Iterator[Ragged]:
    """Yield the token ids for each slice of texts, encoding each distinct segment once.

    ``breaks[a, b]`` may be true only if splitting between adjacent bytes ``a`` and ``b`` never
    changes the tokenization. ``encode`` maps rows of bytes to token ids.
    """
    segments, slice_offsets = zip(
        *(_split_segments(Ragged.of_bytes(texts), breaks) for texts in slices)
    )
    segments = pa.chunked_array(segments).dictionary_encode()
    distinct_segments = (
        segments.chunk(0).dictionary if len(segments) else pa.array([], pa.binary())
    )
    codes = pa.chunked_array([chunk.indices for chunk in segments.chunks], pa.int32())
    batches = batch_by_cost(
        Ragged.of_bytes(distinct_segments).lengths, _ENCODE_BATCH_SIZE
    )
    encoded_batches = [
        encode(Ragged.of_bytes(distinct_segments[batch])).to_lists()
        for batch in batches
    ]
    encoded = pa.chunked_array(encoded_batches, pa.list_(pa.int32())).combine_chunks()
    for offsets in slice_offsets:
        ids = encoded.take(codes[: offsets[-1]].combine_chunks())
        codes = codes[offsets[-1] :]
        yield Ragged(
            ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)
        )
