"""Tokenize a batch of texts and compute 64-bit hashes of words and word shingles."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from recallhouse.llm.arrays import Ragged, lengths_to_offsets, expand_ranges

# An odd multiplier: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> 32)) * GOLDEN_RATIO_64
    return values ^ (values >> 32)


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split texts on ASCII whitespace and return dictionary-encoded words and their vocabulary."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Ragged(
        encoded.indices.to_numpy(),
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )
    empty_id = encoded.dictionary.index("").as_py()
    return (
        words if empty_id < 0 else words.where(words.values != empty_id)
    ), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def word_hashes(texts: pa.Array) -> Ragged:
    words, vocabulary = split_words(texts)
    return Ragged(hash_strings(vocabulary)[words.values], words.offsets)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, truncated at the array end."""
    combined = hashes.copy()
    for shift in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return sorted, distinct ``width``-word shingle hashes for each ASCII-lowercased text.

    A text with fewer than ``width`` words yields one shingle. A text with no words yields none.
    """
    words = word_hashes(pc.ascii_lower(texts))
    lengths = words.lengths
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width), 0)
    starts = words.offsets[:-1] + width * np.arange(len(lengths))
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = Ragged(
        rolling_hashes(padded, width)[expand_ranges(starts, counts)],
        lengths_to_offsets(counts),
    )
    for row in shingles.rows():
        row.sort()
    is_first = np.ones(len(shingles.values), bool)
    is_first[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets[:-1][counts > 0]] = True
    return shingles.where(is_first)
