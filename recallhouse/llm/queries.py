"""Corpus queries over a directory of tables. Each takes a SparkSession and returns a DataFrame."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.llm import (
    decontamination,
    near_duplicates,
    pieces,
    quality,
    sharding,
    url_filter,
)
from recallhouse.llm.arrays import Ragged
from recallhouse.llm.corpus import read_documents, read_table, tokenizer_path
from recallhouse.llm.language_id import LanguageIdentifier
from recallhouse.llm.token_files import TokenStore
from recallhouse.storage.scratch import Scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SHARDS = 24

URL_RULES = """
    VALUES ('net', '/', 'block'),
           ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        read_documents(spark, data_dir), benchmark
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best matching URL rule and the allow or block verdict for each page."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), spark.sql(URL_RULES)
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and store all documents, then read back each one's token range and checksum."""

    def compute_checksums(token_ids: pa.Array) -> pa.Array:
        rows = Ragged.of_lists(token_ids).rows()
        return pa.array((zlib.crc32(ids.astype("<u4")) for ids in rows), pa.int64())

    store = TokenStore(spark, Scratch(spark).location)
    store.write(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    checksum = F.arrow_udf(compute_checksums, "bigint")("token_ids")
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the ones to keep."""
    return near_duplicates.near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=4
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether the text round-trips."""
    return pieces.encode_documents(
        read_documents(spark, data_dir), tokenizer_path(PIECE_MODEL)
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality and flag the sampled ones."""
    docs = read_documents(spark, data_dir)
    return quality.resample(
        docs, quality.sample_target_texts(docs, read_table(spark, data_dir, "labels"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs = read_documents(spark, data_dir)
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).identify()
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select("doc_id", "held_out", "found.*")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, using contiguous shards balanced by byte size."""
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.document_bytes().alias("size"),
        F.expr("crc32(binary(nvl(text, ''))) AS text_crc32"),
    )
    return sharding.assign_shards(
        doc_sizes, SHARDS, F.col("size"), doc_sizes.columns
    ).selectExpr(
        *doc_sizes.columns,
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard"
    )
