"""SentencePiece segmentation using a suffix array.

The distinct segments of a batch are concatenated and their suffixes sorted. A binary search for
each piece finds the range of its occurrences, which form the edges of a lattice. The edges are
sorted by end offset within their segment and relaxed in that order for all segments at once.

A unigram model keeps the best-scoring edge into each position (Viterbi). BPE has no path score, but
a sequence of pieces is the BPE output if and only if every adjacent pair is the BPE output for its
own text (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). One edge into each
position is therefore compatible with the preceding piece, and that edge is kept.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from recallhouse.llm.arrays import Ragged, lengths_to_offsets, expand_ranges
from recallhouse.llm.piece_model import BPE, BYTE, NORMAL, UNKNOWN, PieceModel
from recallhouse.llm.segments import byte_pairs, encode_by_segment

# Never occurs in UTF-8, so no piece matches across it.
_SEPARATOR = 0xFF

# Suffixes are sorted by this many bytes. The rest of a longer piece is compared afterwards.
_KEY_BYTES = 8

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10

_PAIR_CACHE_SIZE = 2**18

# Bytes of text per suffix array. Bounds the edges held in memory regardless of segment length.
_INDEXED_BYTES = 2**18

# Few segments are longer than this, so edges that end further in are relaxed sequentially.
_COMMON_DEPTH = 64


class _Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray


class _Lattice(NamedTuple):
    """The best segmentation of the segment prefix ending at each position."""

    depth: np.ndarray  # Prefix length in bytes
    last_start: np.ndarray
    last_piece: np.ndarray
    score: np.ndarray


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80


class PieceEncoder:
    """Encodes texts to the same ids as the SentencePiece library."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = np.flatnonzero(model.kinds == NORMAL).astype(np.int32)
        self._unknown = int(np.flatnonzero(model.kinds == UNKNOWN)[0])
        byte_ids = np.flatnonzero(model.kinds == BYTE).tolist()
        self._byte_ids = np.array(
            sorted(byte_ids, key=model.surfaces.__getitem__), np.int32
        )
        self._scores = model.scores.copy()
        self._scores[self._unknown] = model.scores[self._ids].min() - _UNKNOWN_PENALTY

        pieces = [model.surfaces[piece_id] for piece_id in self._ids]
        self._score_of = dict(
            zip(map(bytes.decode, pieces), model.scores[self._ids].tolist())
        )
        self._sizes = np.fromiter(map(len, pieces), np.int32)
        self._is_character = np.array([len(piece.decode()) == 1 for piece in pieces])
        width = -(-int(self._sizes.max()) // _KEY_BYTES) * _KEY_BYTES

        def build_keys(pad_byte: bytes) -> np.ndarray:
            padded = b"".join(piece.ljust(width, pad_byte) for piece in pieces)
            return (
                np.frombuffer(padded, ">u8")
                .reshape(len(pieces), -1)
                .T.astype(np.uint64, "C")
            )

        self._lowest = build_keys(b"\x00")
        self._highest = build_keys(b"\xff")
        self._breaks = np.tile(~_is_continuation_byte(np.arange(256)), (256, 1))
        piece_byte_pairs = byte_pairs(
            np.frombuffer(bytes([_SEPARATOR]).join(pieces), np.uint8)
        )
        self._breaks.ravel()[piece_byte_pairs] = False
        self._agree = lru_cache(_PAIR_CACHE_SIZE)(self._survives_merging)

    def encode(self, slices: Iterable[pa.Array]) -> Iterator[Ragged]:
        """Encode each slice of a batch of texts into piece ids."""
        normalized = (
            pa.array(
                [self._model.normalize(text) for text in texts.to_pylist()], pa.string()
            )
            for texts in slices
        )
        ids = encode_by_segment(normalized, self._breaks, self._segment)
        return ids if len(self._byte_ids) else map(self._join_unknown, ids)

    def _join_unknown(self, ids: Ragged) -> Ragged:
        is_repeated_unknown = (ids.values == self._unknown) & (
            np.roll(ids.values, 1) == self._unknown
        )
        is_repeated_unknown[ids.offsets[:-1][ids.lengths > 0]] = False
        return ids.where(~is_repeated_unknown)

    def _segment(self, segments: Ragged) -> Ragged:
        data = np.insert(segments.values, segments.offsets[1:], _SEPARATOR)
        segment_ends = segments.offsets[1:] + np.arange(len(segments.lengths))
        depth = expand_ranges(np.zeros_like(segment_ends), segments.lengths + 1)
        last_start = np.zeros_like(depth)
        last_piece = np.full_like(depth, self._unknown)
        lattice = _Lattice(depth, last_start, last_piece, np.where(depth, -np.inf, 0))
        overlap = int(self._sizes.max()) + _KEY_BYTES
        for chunk_start in range(0, len(data), _INDEXED_BYTES):
            offset = max(chunk_start - overlap, 0)
            chunk_end = chunk_start + _INDEXED_BYTES
            start, end, piece = self._edges(data[offset : chunk_end + overlap])
            in_chunk = (end + offset > chunk_start) & (end + offset <= chunk_end)
            self._relax(
                lattice,
                _Edges(
                    start[in_chunk] + offset, end[in_chunk] + offset, piece[in_chunk]
                ),
            )

        on_path = np.zeros(len(data), bool)
        positions = segment_ends
        while len(positions):
            on_path[positions] = True
            positions = last_start[positions]
            positions = positions[depth[positions] > 0]
        end = np.flatnonzero(on_path)
        path = _Edges(last_start[end], end, last_piece[end].astype(np.int32))
        if len(self._byte_ids):
            path = self._spell_unknown(path, data)
        return Ragged(
            path.piece, np.searchsorted(path.end, np.append(0, segment_ends), "right")
        )

    def _edges(self, data: np.ndarray) -> _Edges:
        """Return an edge for every piece occurrence and every out-of-vocabulary character."""
        padded = np.append(data, np.full(1 + _KEY_BYTES, _SEPARATOR, np.uint8))
        data = padded[:-_KEY_BYTES]
        keys = np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)
        char_starts = np.flatnonzero(~_is_continuation_byte(data)).astype(np.int32)
        suffixes = char_starts[np.argsort(keys[char_starts])]
        sorted_keys = keys[suffixes]
        first_match = np.searchsorted(sorted_keys, self._lowest[0], "left")
        counts = np.searchsorted(sorted_keys, self._highest[0], "right") - first_match
        start = suffixes[expand_ranges(first_match, counts)]
        candidates = np.repeat(np.arange(len(counts)), counts)

        size = self._sizes[candidates]
        matches = np.ones(len(start), bool)
        pending = np.flatnonzero(size > _KEY_BYTES)
        for part in range(1, len(self._lowest)):
            key = keys[start[pending] + part * _KEY_BYTES]
            piece = candidates[pending]
            lower_bound = self._lowest[part, piece]
            upper_bound = self._highest[part, piece]
            matches[pending] = (lower_bound <= key) & (key <= upper_bound)
            pending = pending[
                matches[pending] & (size[pending] > (part + 1) * _KEY_BYTES)
            ]

        covered = data == _SEPARATOR
        covered[start[self._is_character[candidates]]] = True
        unknown = np.flatnonzero(~covered[char_starts])
        return _Edges(
            np.append(start[matches], char_starts[unknown]),
            np.append((start + size)[matches], char_starts[unknown + 1]),
            np.append(
                self._ids[candidates[matches]],
                np.full(len(unknown), self._unknown, np.int32),
            ),
        )

    def _relax(self, lattice: _Lattice, edges: _Edges) -> None:
        """Relax edges in order of end offset within their segment, updating the lattice in place."""
        depth, last_start, last_piece, best_scores = lattice
        end_depth = np.minimum(depth[edges.end], _COMMON_DEPTH).astype(np.uint8)
        counts = np.bincount(end_depth, minlength=_COMMON_DEPTH + 1)
        *levels, deep_edges = Ragged(
            np.argsort(end_depth, kind="stable"), lengths_to_offsets(counts)
        ).rows()
        for level in levels:
            start, end, piece = (column[level] for column in edges)
            if self._model.algorithm == BPE:
                codes, pairs = pd.factorize(last_piece[start] << 32 | piece)
                is_compatible = np.fromiter(
                    map(self._agree, pairs.tolist()), bool, len(pairs)
                )
                selected = np.flatnonzero(is_compatible[codes])
            else:
                score = best_scores[start] + self._scores[piece]
                ranked = np.lexsort((start, -score, end))
                selected = ranked[np.diff(end[ranked], prepend=-1) > 0]
                best_scores[end[selected]] = score[selected]
            last_start[end[selected]], last_piece[end[selected]] = (
                start[selected],
                piece[selected],
            )
        deep_edges = deep_edges[
            np.lexsort((edges.start[deep_edges], edges.end[deep_edges]))
        ]
        self._relax_singly(lattice, _Edges(*(column[deep_edges] for column in edges)))

    def _relax_singly(self, lattice: _Lattice, edges: _Edges) -> None:
        _, last_start, last_piece, best_scores = map(memoryview, lattice)
        for start, end, piece in zip(*map(memoryview, edges)):
            if self._model.algorithm == BPE:
                score = 0.0 if self._agree(last_piece[start] << 32 | piece) else -np.inf
            else:
                score = best_scores[start] + self._scores[piece]
            if score > best_scores[end]:
                best_scores[end], last_start[end], last_piece[end] = score, start, piece

    def _survives_merging(self, packed_pair: int) -> bool:
        """Return whether running BPE on the characters of two pieces reproduces those pieces.

        Merges are applied highest score first. The unknown id, which also marks the start of a
        segment, never merges.
        """
        ids = [
            piece_id
            for piece_id in divmod(packed_pair, 2**32)
            if piece_id != self._unknown
        ]
        pieces = [self._model.surfaces[piece_id].decode() for piece_id in ids]
        symbols = list("".join(pieces))
        while True:
            best_score, best_index = -np.inf, None
            for index in range(1, len(symbols)):
                score = self._score_of.get(symbols[index - 1] + symbols[index])
                if score is not None and score > best_score:
                    best_score, best_index = score, index
            if best_index is None:
                return symbols == pieces
            symbols[best_index - 1 : best_index + 1] = [
                symbols[best_index - 1] + symbols[best_index]
            ]

    def _spell_unknown(self, path: _Edges, data: np.ndarray) -> _Edges:
        """Apply byte fallback: replace each unknown character with the ids of its bytes."""
        counts = np.where(path.piece == self._unknown, path.end - path.start, 1)
        start = expand_ranges(path.start, counts)
        piece = np.repeat(path.piece, counts)
        piece = np.where(piece == self._unknown, self._byte_ids[data[start]], piece)
        return _Edges(start, np.repeat(path.end, counts), piece)
