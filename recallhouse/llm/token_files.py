"""Store token ids in Parquet list columns, with a layout optimized for selective reads.

A token store holds two tables. ``documents`` has one row per document, sorted by ``doc_id``, with
its ``part`` (file), its token ``offset`` within that part, ``n_tokens`` and ``token_ids``.
``parts`` records each part's start offset in the global token stream. As a result, texts are
shuffled once and token ids are never shuffled. All scalar columns used for lookups are sorted, so
row-group statistics and page indexes let pushed-down filters skip irrelevant pages.
"""

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recallhouse.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    iter_text_slices,
    whole_text,
)
from recallhouse.llm.segments import (
    TOKENIZER_BATCH_BYTES,
    byte_pairs,
    encode_by_segment,
)

_DOCUMENTS_SCHEMA = (
    "doc_id bigint, offset bigint, n_tokens bigint, token_ids array<int>"
)
_PARTS_SCHEMA = "part int, part_start bigint, part_tokens bigint"

# Final UTF-8 bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LAST_BYTES = [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]

_SEGMENTS_PER_CALL = 64


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. A page is the smallest unit a selective read decodes."""

    encoding: str = "dictionary"  # or "delta"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def _byte_level_breaks(definition: dict) -> np.ndarray | None:
    """Return a mask of byte pairs a plain byte-level BPE always splits, or None if unsupported."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or definition["normalizer"]
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or sum(len(token) == 1 for token in model["vocab"]) < 256
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    ):
        return None
    byte = np.arange(256)
    is_letter = np.isin(byte, list(string.ascii_letters.encode()))
    is_space = np.isin(byte, list(string.whitespace.encode()))
    ends_non_space = (byte > 32) & ~np.isin(byte, _UNICODE_SPACE_LAST_BYTES)
    breaks = np.outer(is_letter, ~is_letter & (byte < 128)) | np.outer(
        ends_non_space, is_space
    )
    for token in added_tokens:
        breaks.ravel()[
            byte_pairs(np.frombuffer(token["content"].encode(), np.uint8))
        ] = False
    return breaks


class TextEncoder:
    """Encodes full texts to the same ids as ``tokenizers``, without adding special tokens.

    For use in tasks, construct it on the driver and pass ``spark``. This broadcasts the tokenizer,
    so each worker loads it once for all its tasks. The library does not free the word cache of a
    discarded tokenizer, so loading one per task would leak worker memory.
    """

    def __init__(self, definition: str, spark: SparkSession | None = None):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._held = spark.sparkContext.broadcast(tokenizer) if spark else tokenizer
        config = json.loads(definition)
        self._breaks = _byte_level_breaks(config)
        if self._breaks is not None:
            sizes = {
                token_id: len(token)
                for token, token_id in config["model"]["vocab"].items()
            }
            sizes |= {
                token["id"]: len(token["content"].encode())
                for token in config["added_tokens"]
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            )

    @property
    def _tokenizer(self) -> Tokenizer:
        return self._held.value if isinstance(self._held, Broadcast) else self._held

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """Yield token ids in input order, one slice of texts at a time."""
        # Each task has one core, and extra threads would each retain their own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in iter_text_slices(texts, TOKENIZER_BATCH_BYTES):
            slices = iter_text_slices(batch)
            if self._breaks is None:
                yield from map(self._encode_each, slices)
            else:
                yield from encode_by_segment(
                    slices, self._breaks, self._encode_segments
                )

    def _encode_each(self, texts: pa.Array) -> Ragged:
        strings = texts.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return Ragged(
            ids, lengths_to_offsets(np.fromiter(map(len, encodings), np.int64))
        )

    def _encode_segments(self, segments: Ragged) -> Ragged:
        """Encode segments, concatenating adjacent ones that the tokenizer always splits apart."""
        data, offsets = segments
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._breaks[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_boundary[::_SEGMENTS_PER_CALL] = True
        ids = self._encode_each(Ragged(data, offsets[is_boundary]).to_binary()).values
        return Ragged(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


class TokenStore:
    """Reads and writes a tokenized corpus at a storage location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each text, append ``eos_id`` and write the ids. The location must be new.

        Null and empty texts are stored as just the EOS id, and long texts are never truncated.
        Null ids sort first, rows with the same id are ordered by text hash, and duplicates are
        preserved. Empty input produces an empty store.
        """
        encoder = TextEncoder(
            Path(tokenizer_path).read_text(encoding="utf-8"), self.spark
        )

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for batch in batches:
                row_offset = 0
                for ids, offsets in encoder.encode(batch["text"]):
                    with_eos = Ragged(
                        np.insert(ids, offsets[1:], eos_id),
                        offsets + np.arange(len(offsets)),
                    )
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"].slice(
                                row_offset, len(offsets) - 1
                            ),
                            "offset": token_offset + with_eos.offsets[:-1],
                            "n_tokens": with_eos.lengths,
                            "token_ids": with_eos.to_lists(),
                        }
                    )
                    row_offset = row_offset + len(offsets) - 1
                    token_offset = token_offset + len(with_eos.values)

        order_by = ["doc_id", F.xxhash64("text")]
        (
            docs.select(
                F.col("doc_id").cast("bigint"), whole_text("text").alias("text")
            )
            .repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
            .mapInArrow(encode_partition, _DOCUMENTS_SCHEMA)
            .withColumn("part", F.spark_partition_id())
            .write.options(**layout.writer_options())
            .parquet(f"{self.location}/documents")
        )
        self._write_parts()

    def _documents(self) -> DataFrame:
        schema = f"{_DOCUMENTS_SCHEMA}, part int"
        return self.spark.read.schema(schema).parquet(f"{self.location}/documents")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.location}/parts")

    def _write_parts(self) -> None:
        """Write the ``parts`` table, one row per file. The store is unreadable until it exists."""
        totals = (
            self._documents().groupBy("part").sum("n_tokens").toArrow().sort_by("part")
        )
        part_ids, token_counts = totals.columns
        starts = lengths_to_offsets(token_counts.to_numpy())[:-1]
        parts = pa.table(
            {"part": part_ids, "part_start": starts, "part_tokens": token_counts}
        )
        self.spark.createDataFrame(parts).coalesce(1).write.parquet(
            f"{self.location}/parts"
        )

    def _placed(self, documents: DataFrame) -> DataFrame:
        return documents.join(F.broadcast(self._parts()), "part").selectExpr(
            "doc_id", "part_start + offset AS start", "n_tokens", "token_ids"
        )

    def read(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, token_ids``; ``start`` is the global token offset.

        Filters on ``doc_id`` skip files, row groups and pages. ``token_ids`` is pruned from the
        scan unless selected.
        """
        return self._placed(self._documents())

    def read_range(self, first: int, end: int) -> DataFrame:
        """Read the global token range ``[first, end)`` as ``doc_id, start, token_ids``."""
        overlapping_parts = self._parts().where(
            f"part_start < {end} AND part_start + part_tokens > {first}"
        )
        first_part, last_part = overlapping_parts.selectExpr(
            "min(struct(*))", "max(struct(*))"
        ).first()
        predicate = "false"
        if first_part and first < end:
            start_filter = f"part = {first_part.part} AND offset <= {first - first_part.part_start}"
            start_offset = (
                self._documents().where(start_filter).agg(F.max("offset")).first()[0]
                or 0
            )
            predicate = (
                f"part BETWEEN {first_part.part} AND {last_part.part}"
                f" AND (part > {first_part.part} OR offset >= {start_offset})"
                f" AND (part < {last_part.part} OR offset < {end - last_part.part_start})"
            )
        slice_start = f"greatest(start, {first})"
        slice_length = f"least(start + n_tokens, {end}) - {slice_start}"
        return self._placed(self._documents().where(predicate)).selectExpr(
            "doc_id",
            f"{slice_start} AS start",
            f"slice(token_ids, int({slice_start} - start + 1), int({slice_length})) AS token_ids",
        )
