"""Detect benchmark items in documents, so that a model is not evaluated on its training data.

Windows of about an item's size slide over each document. Their SimHash fingerprints, computed over
word bigrams, are looked up in an index of the items' windows. Each hit is a candidate alignment of
an item with the document, verified by exact weighted shingle similarity. No text is shuffled.
"""

import re
import string
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.llm.arrays import (
    Ragged,
    batch_by_cost,
    map_texts,
    lengths_to_offsets,
    expand_ranges,
)
from recallhouse.llm.corpus import text_digest, exclude_by_digest
from recallhouse.llm.simhash import HammingIndex, SlidingSimHash
from recallhouse.llm.words import hash_strings, rolling_hashes, split_words, word_hashes
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import lookup_join
from recallhouse.settings import IntSetting
from recallhouse.storage.scratch import materialize

# Bytes of benchmark text to index and send to the tasks for each pass over the documents.
BENCHMARK_BLOCK_BYTES = IntSetting("spark.recallhouse.benchmarkBlockBytes", 2**19)

Items = list[tuple[int | None, str]]

_MATCHES = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, similarity: double>>"

_WORD_BATCH_SIZE = 2**15
_CANDIDATE_BATCH_SIZE = 2**16

_ASCII_SYMBOLS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_SYMBOLS = re.compile(r"[^\x00-\x7f\w]")

# Scripts written without spaces: Thai and Lao, kana, and Han.
_UNSPACED_SCRIPTS = re.compile(r"[฀-໿぀-ヿ㐀-鿿]")


@dataclass(frozen=True)
class MatchRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    A span of the item's length must contain at least the fraction ``similarity`` of its shingles.
    Shingles are weighted by byte length, so runs of short common words count less. Case and
    punctuation are ignored. A span is a candidate if one of its 64-bit fingerprints is within
    Hamming distance ``radius`` of one of the item's, which always holds for an exact copy. A
    smaller radius is much faster for large benchmarks, but lowers recall on edited copies.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 13


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Case-fold texts, replace symbols with spaces, and pad characters of unspaced scripts."""

    def normalize(text: str) -> bytes:
        if not text.isascii():
            text = unicodedata.normalize("NFKC", text).casefold()
            text = _UNSPACED_SCRIPTS.sub(r" \g<0> ", _OTHER_SYMBOLS.sub(" ", text))
        return text.encode().lower().translate(_ASCII_SYMBOLS)

    return pa.array((normalize(text.as_py()) for text in texts), pa.binary()).view(
        pa.string()
    )


def _stride(width: int) -> int:
    return 1 + width // 10


def _window_width(n_bigrams: int) -> int:
    """Return the largest width tier for which any span of ``n_bigrams`` holds a strided window."""
    width = 1
    while (next_width := width + 1 + width // 6) + _stride(next_width) - 1 <= n_bigrams:
        width = next_width
    return width


class ItemIndex:
    """A search index over one block of benchmark items."""

    def __init__(self, items: Items, rule: MatchRule):
        self._rule = rule
        self._ids = pa.array((item_id for item_id, _ in items), pa.int64())
        word_ids, vocabulary = split_words(
            normalize_texts(pa.array(text for _, text in items))
        )
        hashes = hash_strings(vocabulary)[word_ids.values]
        offsets = word_ids.offsets[:-1]
        self._n_words = np.where(
            word_ids.lengths >= max(rule.shingle_words, 2), word_ids.lengths, 0
        )

        counts = np.maximum(self._n_words - rule.shingle_words + 1, 0)
        starts = expand_ranges(offsets, counts)
        item_idx = np.repeat(np.arange(len(items)), counts)
        byte_offsets = lengths_to_offsets(
            Ragged.of_bytes(vocabulary).lengths[word_ids.values]
        )
        weights = byte_offsets[starts + rule.shingle_words] - byte_offsets[starts]
        keys = rolling_hashes(hashes, rule.shingle_words)[starts] + item_idx.astype(
            np.uint64
        )
        self._keys, first_idx, self._repeats = np.unique(
            keys, return_index=True, return_counts=True
        )
        self._weights = weights[first_idx]
        self._totals = np.bincount(item_idx, weights, len(items))

        widths = np.array(
            [
                n_words and _window_width(n_words - 1)
                for n_words in self._n_words.tolist()
            ]
        )
        self._widest = int(widths.max())
        simhash = SlidingSimHash(rolling_hashes(hashes, 2), self._widest)
        self._windows = {}
        for width in set(widths.tolist()) - {0}:
            counts = np.where(widths == width, self._n_words - width, 0)
            starts = expand_ranges(offsets, counts)
            item_idx = np.repeat(np.arange(len(items)), counts)
            index = HammingIndex(simhash.fingerprints(starts, width), rule.radius)
            self._windows[width] = index, item_idx, starts - offsets[item_idx]

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's best span for every item it contains, taking the earliest on a tie."""
        words = word_hashes(normalize_texts(texts))
        shingles = rolling_hashes(words.values, self._rule.shingle_words)
        best_matches = {}
        for text_idx, item_idx, start in self._alignments(words):
            end = np.minimum(
                start + self._n_words[item_idx], words.offsets[text_idx + 1]
            )
            start = np.maximum(start, words.offsets[text_idx])
            similarity = self._similarity(shingles, item_idx, start, end)
            columns = (
                text_idx,
                item_idx,
                -similarity,
                start - words.offsets[text_idx],
                end - start,
            )
            is_match = similarity >= self._rule.similarity
            for match in zip(*(column[is_match].tolist() for column in columns)):
                best_matches[match[:2]] = min(best_matches.get(match[:2], match), match)
        rows = [[] for _ in range(len(texts))]
        for (
            text_idx,
            item_idx,
            neg_similarity,
            first_word,
            n_words,
        ) in best_matches.values():
            rows[text_idx].append(
                (self._ids[item_idx].as_py(), first_word, n_words, -neg_similarity)
            )
        fields = dict.fromkeys(("item_id", "first_word", "n_words"), pa.int64())
        return pa.array(
            rows, pa.list_(pa.struct({**fields, "similarity": pa.float64()}))
        )

    def _alignments(
        self, words: Ragged
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidates as (text index, item index, start word offset) arrays."""
        bigrams = rolling_hashes(words.values, 2)
        starts_by_width = {}
        for width in self._windows:
            counts = np.maximum((words.lengths - 1 - width) // _stride(width) + 1, 0)
            starts_by_width[width] = expand_ranges(
                words.offsets[:-1], counts, _stride(width)
            )
        for batch_start in range(0, len(bigrams), _WORD_BATCH_SIZE):
            batch_end = batch_start + _WORD_BATCH_SIZE
            simhash = SlidingSimHash(
                bigrams[batch_start : batch_end + self._widest], self._widest
            )
            for width, (index, item_idx, window_offsets) in self._windows.items():
                starts = starts_by_width[width][
                    slice(
                        *starts_by_width[width].searchsorted([batch_start, batch_end])
                    )
                ]
                probes = simhash.fingerprints(starts - batch_start, width)
                for probe_idx, hit_idx in index.search(probes, _CANDIDATE_BATCH_SIZE):
                    text_idx = (
                        np.searchsorted(words.offsets, starts[probe_idx], "right") - 1
                    )
                    yield text_idx, item_idx[hit_idx], starts[
                        probe_idx
                    ] - window_offsets[hit_idx]

    def _similarity(
        self,
        shingles: np.ndarray,
        item_idx: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Return the fraction of each item's shingle weight found between ``start`` and ``end``."""
        counts = np.maximum(end - start - self._rule.shingle_words + 1, 0)
        shared_weight = np.zeros(len(item_idx))
        for batch in batch_by_cost(counts, _CANDIDATE_BATCH_SIZE):
            span_idx = np.repeat(np.arange(batch.start, batch.stop), counts[batch])
            keys = shingles[expand_ranges(start[batch], counts[batch])] + item_idx[
                span_idx
            ].astype(np.uint64)
            key_idx = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
            hits = (span_idx * len(self._keys) + key_idx)[self._keys[key_idx] == keys]
            unique_hits, hit_counts = np.unique(hits, return_counts=True)
            span_idx, key_idx = np.divmod(unique_hits, len(self._keys))
            overlap_counts = np.minimum(hit_counts, self._repeats[key_idx])
            np.add.at(shared_weight, span_idx, self._weights[key_idx] * overlap_counts)
        return shared_weight / self._totals[item_idx]


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """Yield at least one block of items. Only a block's last item may take it over the limit."""
    limit = BENCHMARK_BLOCK_BYTES.of(benchmark.sparkSession)
    block, size = [], 0
    for item_id, text in (
        benchmark.where("text != ''").select("item_id", "text").toLocalIterator()
    ):
        if size >= limit:
            yield block
            block, size = [], 0
        block.append((item_id, text))
        size += len(text.encode())
    yield block or [(None, "")]


def _match_items(items: Items, rule: MatchRule) -> Column:
    return map_texts("text", _MATCHES, lambda: ItemIndex(items, rule).matches)


def _matches_by_text(
    docs: DataFrame, blocks: Iterable[Items], rule: MatchRule
) -> DataFrame:
    """Materialize ``digest, matches`` for the texts that contain a benchmark item."""

    def search_block(items: Items) -> DataFrame:
        block_matches = docs.select(
            "text", F.explode(_match_items(items, rule)).alias("match")
        )
        return materialize(block_matches.select(text_digest().alias("digest"), "match"))

    all_matches = union_by_name(map(search_block, blocks))
    agg_exprs = named_exprs(matches="sort_array(collect_set(match))")
    return materialize(all_matches.groupBy("digest").agg(*agg_exprs))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and its benchmark ``matches``.

    ``benchmark`` has the columns ``item_id, text``. A match has the ``item_id``, the ``first_word``
    and ``n_words`` of the most similar span (the earliest on a tie), and its ``similarity``.

    Long texts are searched in full. Null and empty texts are clean. Items that are null or shorter
    than a shingle never match, and duplicate items count once. Null ids on either side are
    preserved, and duplicate documents are each reported. With an empty benchmark all documents are
    clean, and an empty ``docs`` returns no rows.
    """
    doc_digests = docs.select("doc_id", text_digest().alias("digest"))
    matches = _matches_by_text(docs, _iter_item_blocks(benchmark), rule)
    return lookup_join(doc_digests, matches, ["digest"], "left").selectExpr(
        "doc_id",
        "matches IS NOT NULL AS contaminated",
        "nvl(matches, array()) AS matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags, preserving all columns and clean duplicates.

    A single-block benchmark needs only a filter: one pass and no shuffle, however many rows are
    dropped. Matches from any additional blocks are removed with a single anti-join.
    """
    blocks = _iter_item_blocks(benchmark)
    is_clean = F.size(_match_items(next(blocks), rule)) == 0
    if second_block := next(blocks, None):
        docs = exclude_by_digest(
            docs,
            text_digest(),
            _matches_by_text(docs, chain([second_block], blocks), rule),
        )
    return docs.where(is_clean)
