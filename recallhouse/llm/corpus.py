"""Corpus table readers, and digest keys for joining operator results back to document rows."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.operators.skew import lookup_join
from recallhouse.sources.exports import Exports

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents, repartitioning if the input files are too small to use all cores."""
    return Exports(spark, folder).spread(
        read_table(spark, folder, "documents"), "documents"
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a limit.

    Both the JVM and the Python workers retain the memory allocated for their largest batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32))


def row_digest() -> Column:
    """Return a composite key of ``text`` and ``doc_id``, so ids may be null or duplicated."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.concat(text_digest(), doc_id.cast("binary"))


def pack_rows(docs: DataFrame, digest: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, and add a ``digest``."""
    return docs.select(F.struct("*").alias("row"), digest.alias("digest"))


def exclude_by_digest(
    docs: DataFrame, digest: Column, excluded_df: DataFrame
) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_df`` on ``digest``, preserving all columns of ``docs``."""
    filtered_df = lookup_join(
        pack_rows(docs, digest), excluded_df.select("digest"), ["digest"], "left_anti"
    )
    return filtered_df.select("row.*")
