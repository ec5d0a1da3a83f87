"""Hash the records of WARC files, either uncompressed or with one gzip member per record.

Files are split into byte ranges and streamed by tasks. Unparseable data is reported as a corrupt
span that ends at the next complete record, so every byte of a file is covered by a hash.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.storage.files import open_file

_VERSION_LINE = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_DIGEST_NAMES = ("md5", "sha1", "sha256", "sha512")

_CHUNK_BYTES = 2**16
_MAX_HEADER_BYTES = 2**20

_SPANS_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "hash": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "intact": pa.bool_(),
    }
)
_SPANS_DDL = (
    "replica string, file string, offset bigint, length bigint, hash binary,"
    " record_id string, target_uri string, intact boolean"
)


class Record(NamedTuple):
    record_id: str | None
    target_uri: str | None
    intact: bool  # whether the record parses and matches its declared checksums


_DAMAGED = Record(None, None, False)


class _GzipMember(io.RawIOBase):
    """Decompresses a single gzip member, leaving the file positioned immediately after it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                io.DEFAULT_BUFFER_SIZE
            )
            if not compressed:
                raise ValueError("the gzip member is cut off")
            data = self._inflater.decompress(compressed, len(buffer))
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(data)] = data
        return len(data)


def _digest(stream: BinaryIO, length: int, algorithm: str = "sha256") -> bytes:
    digest = hashlib.new(algorithm)
    while length > 0:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("the record is cut off")
        digest.update(chunk)
        length -= len(chunk)
    return digest.digest()


def _parse_record(stream: BinaryIO) -> Record:
    if not re.fullmatch(rb"WARC/1\.\d\r\n", stream.readline(16)):
        raise ValueError("no record starts here")
    headers, remaining_bytes = {}, _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        if not line.endswith(b"\n"):
            raise ValueError("the header does not end")
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()], remaining_bytes = value.strip(), remaining_bytes - len(
            line
        )
    algorithm, _, expected_digest = (
        headers.get("warc-block-digest", "").lower().partition(":")
    )
    length = int(headers.get("content-length", ""))
    can_verify = algorithm in _DIGEST_NAMES
    digest = _digest(stream, length, algorithm if can_verify else "sha1")
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("the record is not as long as it says")
    digest_encodings = (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
    intact = not can_verify or expected_digest.rstrip("=") in digest_encodings
    return Record(headers.get("warc-record-id"), headers.get("warc-target-uri"), intact)


def _read_record_at(file: BinaryIO, offset: int, is_gzip: bool) -> Record | None:
    """Parse the record at ``offset``, leaving the file at its end. Return None if parsing fails."""
    file.seek(offset)
    with suppress(ValueError, zlib.error):
        stream = io.BufferedReader(_GzipMember(file)) if is_gzip else file
        record = _parse_record(stream)
        while is_gzip and stream.read(_CHUNK_BYTES):
            pass
        return record
    return None


def _find_next_record(file: BinaryIO, offset: int, end: int, is_gzip: bool) -> int:
    """Return the first offset in ``[offset, end)`` where a complete record starts, or ``end``."""
    marker = _GZIP_MAGIC if is_gzip else _VERSION_LINE
    while offset < end:
        file.seek(offset)
        marker_pos = file.read(_CHUNK_BYTES + len(marker)).find(marker)
        if marker_pos >= 0 and _read_record_at(file, offset + marker_pos, is_gzip):
            return min(offset + marker_pos, end)
        offset += marker_pos + 1 if marker_pos >= 0 else _CHUNK_BYTES
    return end


def _iter_spans(file: BinaryIO, start: int, end: int, is_gzip: bool) -> Iterator[tuple]:
    """Yield the records starting in ``[start, end)`` and any corrupt spans that follow them."""
    file_size = file.seek(0, io.SEEK_END)
    offset = start and _find_next_record(file, start, end, is_gzip)
    if offset >= end:
        return
    while offset < file_size:
        record = _read_record_at(file, offset, is_gzip)
        if record and offset >= end:
            return
        span_end = (
            file.tell()
            if record
            else _find_next_record(file, offset + 1, file_size, is_gzip)
        )
        file.seek(offset)
        yield offset, span_end - offset, _digest(file, span_end - offset), *(
            record or _DAMAGED
        )
        offset = span_end


def hash_records(files: DataFrame, split_bytes: int = 2**27) -> DataFrame:
    """Hash the records and corrupt spans of files listed as ``replica, name, path, size``.

    Each output row has ``replica, file, offset, length``, the SHA-256 ``hash`` of the stored bytes,
    ``record_id`` and ``target_uri`` if present, and an ``intact`` flag. A gzip member containing
    several records is reported as its first record. Empty files produce no rows.
    """

    def iter_split_spans(splits: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in splits:
            for replica, name, path, start, end in zip(*batch.to_pydict().values()):
                with open_file(path) as file:
                    for span in _iter_spans(file, start, end, name.endswith(".gz")):
                        yield replica, name, *span

    def read_partition(splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = iter_split_spans(splits)
        while rows := list(islice(spans, 4096)):
            yield pa.record_batch(list(zip(*rows)), schema=_SPANS_SCHEMA)

    splits = (
        files.where("size > 0")
        .withColumn("first", F.expr(f"explode(sequence(0L, size - 1, {split_bytes}L))"))
        .selectExpr(
            "replica", "name", "path", "first", f"least(first + {split_bytes}, size)"
        )
        .toDF("replica", "name", "path", "first", "end")
    )
    total_bytes = files.agg(F.sum("size")).first()[0] or 0
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(2 * parallelism, total_bytes // split_bytes)
    return splits.repartitionByRange(num_partitions, "path", "first").mapInArrow(
        read_partition, _SPANS_DDL
    )
