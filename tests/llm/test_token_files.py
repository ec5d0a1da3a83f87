import os
import struct
import uuid
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from recallhouse.llm import queries, token_files
from recallhouse.llm.corpus import tokenizer_path
from recallhouse.llm.token_files import StorageLayout, TextEncoder, TokenStore
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

TOKENIZER_PATH = tokenizer_path(queries.BYTE_TOKENIZER)
FRAGMENTS = [*"as't1.<|>é \n\t\x1c\x85\xa0\u2003\u3000😀", "the", "'ll", "  "]
FRAGMENTS += ["<|endoftext|>", "endoftext"]


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(Path(TOKENIZER_PATH).read_text(encoding="utf-8"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_segmented_encoding_matches_full_text_encoding(encoder, library_ids, texts):
    actual = [
        ids.tolist()
        for batch in encoder.encode(pa.array(texts))
        for ids in batch.rows()
    ]
    assert actual == [library_ids(text) for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    path = tokenizer_path("word_bpe_49k.json")
    batches = TextEncoder(Path(path).read_text(encoding="utf-8")).encode(
        pa.array(EDGE_CASE_TEXTS[1:])
    )
    expected = Tokenizer.from_file(path).encode_batch(
        EDGE_CASE_TEXTS[1:], add_special_tokens=False
    )
    assert [ids.tolist() for batch in batches for ids in batch.rows()] == [
        e.ids for e in expected
    ]


def test_sample_token_ids_round_trip_in_order(spark, data_dir, library_ids, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = (
        pq.read_table(f"{data_dir}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    expected, offset = [], 0
    for doc in docs:
        ids = library_ids(doc["text"]) + [2]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append((doc["doc_id"], offset, len(ids), checksum))
        offset += len(ids)
    assert rows(queries.stored_token_ids(spark, f"{data_dir}/sf0.001")) == expected


@pytest.mark.parametrize("encoding", ["dictionary", "delta"])
def test_parquet_layout_and_selective_reads_with_edge_cases(
    spark, tmp_path, library_ids, configure, encoding
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [(None, "no id"), *enumerate(EDGE_CASE_TEXTS), (20, "twice"), (20, "twice")]
    docs += [(n, generate_text(n, 600)) for n in range(30, 130)] + [
        (200, generate_text(0, 200_000))
    ]
    store = TokenStore(spark, f"{tmp_path}/tokens")
    store.write(
        documents(spark, docs),
        TOKENIZER_PATH,
        2,
        StorageLayout(encoding, 2**13, 2**11, page_rows=2),
    )

    stored_rows = rows(store.read(), "start", "doc_id", "token_ids")
    assert [row[1:] for row in stored_rows] == [
        (n, library_ids(text) + [2]) for n, text in docs
    ]
    all_tokens = [token for row in stored_rows for token in row[2]]
    for start, end in [
        (5, 40_000),
        (stored_rows[20][0], stored_rows[22][0]),
        (len(all_tokens), 10**9),
    ]:
        range_rows = rows(store.read_range(start, end), "start", "token_ids")
        assert [token for _, ids in range_rows for token in ids] == all_tokens[
            start:end
        ]
    pruned_plan = get_executed_plan(store.read().where("doc_id = 40").select("start"))
    assert "EqualTo(doc_id,40)" in pruned_plan and "token_ids" not in pruned_plan

    metadata = pq.read_metadata(sorted(tmp_path.glob("tokens/documents/*.parquet"))[2])
    token_column = metadata.row_group(0).column(3)
    assert metadata.num_row_groups > 1 and token_column.has_offset_index
    assert metadata.row_group(0).column(0).has_column_index
    assert any(encoding.upper() in name for name in token_column.encodings)


def test_empty_input_produces_empty_store(spark, tmp_path):
    store = TokenStore(spark, f"{tmp_path}/tokens")
    store.write(documents(spark, []), TOKENIZER_PATH, 2)
    assert store.read().count() == store.read_range(0, 9).count() == 0


def test_tokenizer_is_loaded_once_per_worker(
    spark, tmp_path, library_ids, configure, monkeypatch
):
    num_tasks = 8 * spark.sparkContext.defaultParallelism
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": num_tasks})
    usage_log = tmp_path / "uses"

    class SpyEncoder(TextEncoder):
        def encode(self, texts):
            yield from super().encode(texts)
            tokenizer_id = vars(self._tokenizer).setdefault("mark", uuid.uuid4().hex)
            with usage_log.open("a") as file:
                file.write(f"{os.getpid()} {tokenizer_id}\n")

    monkeypatch.setattr(token_files, "TextEncoder", SpyEncoder)
    docs = [(n, generate_text(n, 20)) for n in range(2 * num_tasks)]
    store = TokenStore(spark, f"{tmp_path}/tokens")
    store.write(documents(spark, docs), TOKENIZER_PATH, 2)

    worker_pids, tokenizer_ids = zip(
        *map(str.split, usage_log.read_text().splitlines())
    )
    assert len(set(tokenizer_ids)) == len(set(worker_pids)) < len(worker_pids)
    stored_rows = rows(store.read(), "doc_id", "token_ids")
    assert stored_rows == [(n, library_ids(text) + [2]) for n, text in docs]
