"""From raw documents to token ids: language, quality, near copies, benchmark leaks, encoding.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last only filter rows and preserve the input
schema. Empty input produces empty output, and long texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from recallhouse.llm import decontamination, near_duplicates, pieces, quality
from recallhouse.llm.corpus import (
    read_documents,
    read_table,
    tokenizer_path,
    use_small_batches,
)
from recallhouse.llm.language_id import LanguageIdentifier
from recallhouse.llm.queries import PIECE_MODEL
from recallhouse.session import build_session
from recallhouse.storage.scratch import Scratch, write_and_reread


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or do not confidently match a corpus language.

    The language identifier is trained on rows with a language label and applied to all rows.
    """
    use_small_batches(spark)
    return LanguageIdentifier.fit(docs).keep(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the distribution of documents labelled good, dropping texts without words.

    If no document is labelled good, only texts without words are dropped. Duplicate rows are kept
    or dropped together.
    """
    use_small_batches(spark)
    target_texts = quality.sample_target_texts(
        docs, read_table(spark, sf_dir, "labels")
    )
    return quality.keep_resampled(docs, target_texts)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per cluster.

    Texts without words are never treated as duplicates.
    """
    use_small_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item. Null and empty texts are kept."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as SentencePiece ids with a round-trip check. Null or empty texts get no ids."""
    use_small_batches(spark)
    return pieces.encode_documents(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output to shared storage."""
    scratch = Scratch(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with Scratch(spark):
            docs = write_and_reread(
                stage(spark, docs, sf_dir), f"{scratch.location}/{name}"
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids as Parquet")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.source).write.parquet(args.output)
