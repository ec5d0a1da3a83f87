from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from recallhouse.llm import queries
from recallhouse.llm.arrays import iter_text_slices
from recallhouse.llm.corpus import tokenizer_path
from recallhouse.llm.piece_lattice import PieceEncoder
from recallhouse.llm.piece_model import PieceModel
from recallhouse.llm.pieces import decode_piece_ids, encode_documents
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

MODEL_PATH = tokenizer_path(queries.PIECE_MODEL)
FRAGMENTS = [
    *"aeinst1.-=*é \n▁😀𠀋",
    "the",
    "    ",
    "international",
    "информации",
    "-----",
    "<s>",
]
TEXT_STRATEGY = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text()
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(MODEL_PATH)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def encode(encoder, texts):
    slices = iter_text_slices(pa.array(texts), 600)
    return [ids.tolist() for batch in encoder.encode(slices) for ids in batch.rows()]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_lattice_encoding_matches_sentencepiece(encoder, library, texts):
    assert encode(encoder, texts) == library.encode(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31999) | st.just(0)))
def test_decoding_matches_sentencepiece(model, library, ids):
    assert model.decode(np.array([1, *ids, 2])) == library.decode([1, *ids, 2])


def test_unigram_model_selects_highest_scoring_path(tmp_path):
    # Reuse the vocabulary, appending protobuf fields for a unigram model that collapses whitespace.
    # Raise the lowest scores into the range where SentencePiece's float32 sums are exact.
    path = tmp_path / "unigram.model"
    model_proto = (
        Path(MODEL_PATH)
        .read_bytes()
        .replace(np.float32(-1e9).tobytes(), np.float32(-99).tobytes())
    )
    model_proto += b"\x12\x02\x18\x01" + b"\x1a\x02\x20\x01"
    path.write_bytes(model_proto)
    texts = [
        "international",
        "the  information station ",
        "",
        "a😀𠀋𠀋b",
        generate_text(1, 30),
        "inter" * 30,
    ]
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    assert encode(PieceEncoder(PieceModel.load(str(path))), texts) == expected


def test_sample_documents_round_trip(spark, data_dir, library):
    docs = (
        pq.read_table(f"{data_dir}/sf0.01/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    piece_ids = library.encode(docs["text"])
    expected = [
        (doc_id, ids, len(ids), True) for doc_id, ids in zip(docs["doc_id"], piece_ids)
    ]
    assert rows(queries.sentence_pieces(spark, f"{data_dir}/sf0.01")) == expected


def test_handles_edge_case_rows(spark, library):
    docs = [*enumerate(EDGE_CASE_TEXTS), (20, "a▁b"), (20, "a▁b"), (21, "aé" * 100_000)]
    docs += [(None, generate_text(2, 200_000))]
    encoded_df = encode_documents(documents(spark, docs), MODEL_PATH)
    actual = rows(
        encoded_df,
        "doc_id",
        "piece_ids",
        "lossless",
        decode_piece_ids("piece_ids", MODEL_PATH),
    )
    normalized_docs = [(n, text or "") for n, text in docs]
    assert actual == [
        (n, library.encode(t), "▁" not in t, t.replace("▁", " "))
        for n, t in normalized_docs
    ]


def test_handles_invalid_ids_and_empty_table(spark):
    ids_df = spark.sql(
        "VALUES (array(272, NULL, -1, 32000, 2)), (array()), (NULL) AS t(ids)"
    )
    assert rows(ids_df, decode_piece_ids("ids", MODEL_PATH)) == [
        ("",),
        ("the",),
        (None,),
    ]
    assert rows(encode_documents(documents(spark, []), MODEL_PATH)) == []
