"""Fixity tests using synthetic, deliberately corrupted WARC archives."""

import base64
import gzip
import hashlib
import io
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from recallhouse.llm.fixity import (
    audit_replicas,
    build_merkle_trees,
    find_mismatched_records,
)
from recallhouse.llm.warc import _iter_spans, hash_records
from recallhouse.storage.files import list_files
from tests.comparing import rows
from tests.llm.corpora import generate_text


def make_warc_record(record_id, block=None):
    block = generate_text(record_id, 40).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    id_header = "" if record_id is None else f"WARC-Record-ID: <{record_id}>\r\n"
    headers = f"{id_header}WARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n"
    return f"WARC/1.0\r\n{headers}\r\n".encode() + block + b"\r\n\r\n"


def gzip_records(records):
    return [gzip.compress(record, mtime=0) for record in records]


def corrupt_byte(content, offset):
    corrupted = bytearray(content)
    corrupted[offset] ^= 1
    return bytes(corrupted)


def store(root, **replicas):
    for replica, files in replicas.items():
        (root / replica).mkdir()
        for name, records in files.items():
            (root / replica / name).parent.mkdir(exist_ok=True)
            (root / replica / name).write_bytes(b"".join(records))
    return {replica: str(root / replica) for replica in replicas}


RECORDS = [make_warc_record(n) for n in range(30)]
EDGE_CASE_RECORDS = [
    make_warc_record(None, b""),
    make_warc_record(1),
    make_warc_record(1),
    make_warc_record(2, bytes(range(256)) * 20_000),
]


@pytest.mark.parametrize("is_zipped", [False, True])
def test_spans_cover_every_byte_of_corrupted_and_split_files(is_zipped):
    original = b"".join(gzip_records(RECORDS[:4]) if is_zipped else RECORDS[:4])
    for offset in range(0, len(original), 7):
        content = corrupt_byte(original, offset)[: len(original) - offset % 3]
        spans = list(_iter_spans(io.BytesIO(content), 0, len(content), is_zipped))
        assert [*accumulate(s[1] for s in spans)] == [
            *(s[0] for s in spans[1:]),
            len(content),
        ]
        assert all(
            hashlib.sha256(content[s[0] : s[0] + s[1]]).digest() == s[2] for s in spans
        )
        assert sum(span[-1] for span in spans) >= 2
        splits = [
            (start, min(start + 150, len(content)))
            for start in range(0, len(content), 150)
        ]
        assert [
            s
            for split in splits
            for s in _iter_spans(io.BytesIO(content), *split, is_zipped)
        ] == spans


def test_audit_locates_every_fault_type(spark, tmp_path):
    members = gzip_records(RECORDS)
    intact_files = {"a.warc": RECORDS, "deep/_b.warc.gz": members}
    intact_files |= {"c.warc": RECORDS[:2], "d.warc": EDGE_CASE_RECORDS}
    first_files = intact_files | {
        "a.warc": [*RECORDS[:5], corrupt_byte(RECORDS[5], -9), *RECORDS[6:29]],
        "c.warc": [],
    }
    altered_record = make_warc_record(7, generate_text(7, 40).upper().encode())
    second_files = intact_files | {
        "a.warc": [
            *RECORDS[:7],
            altered_record,
            *RECORDS[8:28],
            b"stray",
            *RECORDS[28:],
        ],
        "deep/_b.warc.gz": [
            *members[:11],
            corrupt_byte(members[11], 30),
            *members[12:],
        ],
        "d.warc": [
            *EDGE_CASE_RECORDS[:2],
            corrupt_byte(EDGE_CASE_RECORDS[2], 0),
            corrupt_byte(EDGE_CASE_RECORDS[3], 10**6),
        ],
    }
    replicas = store(
        tmp_path, first=first_files, second=second_files, third=intact_files
    )
    findings_df = audit_replicas(spark, replicas, range_bytes=1024, split_bytes=2**20)

    def get_offset(records, index):
        return len(b"".join(records[:index]))

    assert rows(
        findings_df, "replica", "file", "offset", "record_id", "finding", "repair_from"
    ) == [
        ("first", "a.warc", get_offset(RECORDS, 5), "<5>", "corrupt", "second"),
        ("first", "a.warc", get_offset(RECORDS, 29) + 5, "<29>", "missing", "second"),
        ("first", "c.warc", 0, "<0>", "missing", "second"),
        ("first", "c.warc", get_offset(RECORDS, 1), "<1>", "missing", "second"),
        ("second", "a.warc", get_offset(RECORDS, 7), "<7>", "altered", "first"),
        ("second", "a.warc", get_offset(RECORDS, 28), None, "corrupt", None),
        ("second", "a.warc", get_offset(RECORDS, 28) + 5, "<28>", "shifted", "first"),
        (
            "second",
            "d.warc",
            get_offset(EDGE_CASE_RECORDS, 2),
            "<1>",
            "corrupt",
            "first",
        ),
        (
            "second",
            "d.warc",
            get_offset(EDGE_CASE_RECORDS, 3),
            "<2>",
            "corrupt",
            "first",
        ),
        (
            "second",
            "deep/_b.warc.gz",
            get_offset(members, 11),
            "<11>",
            "corrupt",
            "first",
        ),
        # Only two replicas contain this record, so the one listed first breaks the tie on its offset.
        ("third", "a.warc", get_offset(RECORDS, 29), "<29>", "shifted", "second"),
    ]


def test_corrupted_record_changes_single_merkle_path(spark, tmp_path):
    intact_files = {"a.warc": RECORDS, "b.warc": RECORDS}
    corrupted_files = intact_files | {
        "b.warc": [*RECORDS[:20], corrupt_byte(RECORDS[20], -9), *RECORDS[21:]]
    }
    store(tmp_path, good=intact_files, bad=corrupted_files)
    files_df = list_files(spark, str(tmp_path)).withColumns(
        {
            "replica": F.substring_index("name", "/", 1),
            "name": F.substring_index("name", "/", -1),
        }
    )
    levels = build_merkle_trees(
        hash_records(files_df.withColumn("hash", F.lit(0)), 3000), range_bytes=16
    )
    for level in levels:
        intact_df, corrupted_df = (
            level.where(F.col("replica") == name) for name in ("good", "bad")
        )
        assert (
            intact_df.select("hash").exceptAll(corrupted_df.select("hash")).count() == 1
        )
    mismatches = rows(
        find_mismatched_records(levels, 2), "replica", "record_id", "intact"
    )
    assert mismatches == [("bad", "<20>", False), ("good", "<20>", True)]


@pytest.mark.parametrize(
    "files", [{}, {"a.warc": [*EDGE_CASE_RECORDS, b"damage in both"]}]
)
def test_identical_replicas_have_no_findings(spark, tmp_path, files):
    assert rows(audit_replicas(spark, store(tmp_path, one=files, other=files))) == []
