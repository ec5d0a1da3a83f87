import random
import re
import zlib
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from recallhouse import plain_sql
from recallhouse.llm import queries
from recallhouse.llm.sharding import assign_shards, document_bytes, write_shards
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, get_executed_plan


def test_sample_shards_match_sql(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    result_df = queries.balanced_shards(spark, folder)
    actual = rows(
        result_df, "doc_id", "size", "shard", "slot", "text_crc32", "law", "grown_shard"
    )
    expected = sorted(
        connection.sql(plain_sql.build_statement("shard_slots")).fetchall()
    )
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    assert actual == [
        (*row, zlib.crc32(texts[row[0]].encode()), "bytes", None) for row in expected
    ]
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(result_df))


def test_edge_case_rows_produce_contiguous_balanced_shards(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    docs = [(n, "é" * rng.randrange(200)) for n in range(200)]
    docs += [(7, "repeated")] * 120 + [(None, text) for text in EDGE_CASE_TEXTS]
    sharded_df = assign_shards(documents(spark, docs), 7, document_bytes())
    assert sharded_df.columns.count("shard") == sharded_df.columns.count("size") == 1
    actual = rows(sharded_df, "shard", "slot", "doc_id", "text", document_bytes())
    assert Counter(row[2:4] for row in actual) == Counter(docs)
    ids = [-1 if row[2] is None else row[2] for row in actual]
    assert ids == sorted(ids)
    sizes = defaultdict(list)
    for shard, slot, *_, size in actual:
        assert slot == len(sizes[shard])
        sizes[shard].append(size)
    target_size = sum(row[-1] for row in actual) / 7
    max_doc_size = max(row[-1] for row in actual)
    assert all(
        abs(sum(sizes[shard]) - target_size) <= max_doc_size for shard in range(7)
    )


def test_oversized_document_is_written_to_its_own_shard(spark, tmp_path):
    docs = [(1, "a"), (2, "b" * 2_000_000), (3, None)]
    write_shards(documents(spark, docs), 5, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards")
    assert rows(stored_df, "doc_id", "text", "shard") == [
        (*d, s) for d, s in zip(docs, (0, 2, 4))
    ]


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = documents(
        spark, [(None, "x"), *((3 * n - 50, "x" * (n % 17)) for n in range(300))]
    )
    write_shards(docs_df, 13, f"{tmp_path}/shards")
    expected = rows(assign_shards(docs_df, 13, document_bytes()), "doc_id", "shard")
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard") == expected


def test_empty_input_produces_no_shards(spark, tmp_path):
    write_shards(documents(spark, []), 3, f"{tmp_path}/shards")
    assert not list(tmp_path.glob("shards/shard=*"))
    assert assign_shards(documents(spark, []), 3, F.lit(1)).count() == 0
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0, F.lit(1))
