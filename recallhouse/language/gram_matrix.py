"""Vectorized character n-gram scoring for a batch of texts within a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recallhouse.functions.text import MAX_NGRAM_LENGTH
from recallhouse.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__)

# Totals within this margin of the maximum are tied; ties go to the smallest language code.
TIE_MARGIN = 1e-9

# Each n-gram is packed into one integer, 21 bits per code point. The separator between the texts
# of a batch is not a valid code point, so an n-gram that spans two texts never matches.
_CODE_POINT_BITS = 21
_SEPARATOR_CODE_POINT = 2**_CODE_POINT_BITS - 1

# Texts are scored in blocks of about this many cells (characters x languages) to bound memory.
_BLOCK_CELLS = 2**18


def _code_points(text: str) -> np.ndarray:
    """Return the code points offset by one, reserving 0 to mark the end of an n-gram."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1


def _pack_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the packed n-grams of every length starting at each position."""
    shifted = [
        np.roll(code_points, -n) << (_CODE_POINT_BITS * n)
        for n in range(MAX_NGRAM_LENGTH)
    ]
    return np.column_stack(list(accumulate(shifted)))


def pack_weights(table: pa.Table) -> dict:
    """Pivot rows of ``gram``, ``language`` and ``weight`` into a language-by-n-gram matrix.

    The last column represents out-of-vocabulary n-grams. ``known`` is a bitmask of defined weights.
    """
    languages = sorted(table["language"].unique().to_pylist())
    ngrams = table["gram"].combine_chunks().dictionary_encode()
    lengths = pc.utf8_length(ngrams.dictionary).to_numpy()
    packed_ngrams = _pack_ngrams(_code_points("".join(ngrams.dictionary.to_pylist())))
    codes = packed_ngrams[np.cumsum(lengths) - lengths, lengths - 1]
    cell_indices = (
        pc.index_in(table["language"], pa.array(languages, pa.string())).to_numpy(),
        ngrams.indices.to_numpy(),
    )
    weights = np.zeros((len(languages), len(codes) + 1))
    has_weight = np.zeros(weights.shape, bool)
    weights[cell_indices] = table["weight"].to_numpy()
    has_weight[cell_indices] = True
    known_mask = np.packbits(has_weight, axis=0)
    return {
        "languages": languages,
        "codes": codes,
        "weights": weights,
        "known": known_mask,
    }


def _totals(matrix: dict, texts: Sequence[str]) -> np.ndarray:
    """Sum n-gram weights per text and language, returning -inf where no n-gram has a weight."""
    code_points = _code_points("".join(f" {text} \0" for text in texts))
    offsets = np.cumsum([0, *(len(text) + 3 for text in texts)])
    code_points[offsets[1:] - 1] = _SEPARATOR_CODE_POINT
    vocab_indices = pc.index_in(
        _pack_ngrams(code_points).ravel(), pa.array(matrix["codes"])
    )
    columns = vocab_indices.fill_null(len(matrix["codes"])).to_numpy().astype(np.intp)
    starts = offsets[:-1] * MAX_NGRAM_LENGTH
    totals = np.add.reduceat(matrix["weights"].take(columns, axis=1), starts, axis=1)
    hit_mask = np.bitwise_or.reduceat(
        matrix["known"].take(columns, axis=1), starts, axis=1
    )
    return np.where(
        np.unpackbits(hit_mask, axis=0, count=len(totals)), totals, -np.inf
    ).T


def predict_languages(matrix: dict, texts: pa.Array) -> pa.StructArray:
    """Predict ``language``, ``score`` and ``confidence`` per text, scoring duplicates once."""
    encoded = texts.dictionary_encode()
    distinct_texts = encoded.dictionary.to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(encoded.dictionary).to_numpy() + 2
    block_ids = np.cumsum(lengths) * len(matrix["languages"]) // _BLOCK_CELLS
    blocks = np.split(distinct_texts, np.flatnonzero(np.diff(block_ids)) + 1)
    totals = np.concatenate([_totals(matrix, block) for block in blocks])

    unmatched = np.isneginf(totals).all(axis=1)
    totals[unmatched] = 0
    score = totals.max(axis=1)
    score_deltas = totals - score[:, None]
    best_indices = pa.array(
        (score_deltas >= -TIE_MARGIN).argmax(axis=1), mask=unmatched
    )
    confidence = 1 / np.exp(score_deltas / np.sqrt(lengths)[:, None]).sum(axis=1)
    fields = {
        "language": pa.array(matrix["languages"]).take(best_indices),
        "score": pa.array(score, mask=unmatched),
        "confidence": pa.array(confidence, mask=unmatched),
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields)).take(
        encoded.indices
    )
