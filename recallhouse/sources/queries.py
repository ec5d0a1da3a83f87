"""Queries over the SQLite collection files in an export directory."""

from pyspark.sql import DataFrame, SparkSession

from recallhouse.sources.collection_files import inspect_files, scan_files
from recallhouse.sources.exports import Exports


def scan_collection_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the untransformed reviews, cards and notes from every readable file."""
    return scan_files(Exports(spark, export_dir).read_spread("collection_files"))


def check_collection_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each delivered file's table row counts, or the reason it cannot be loaded."""
    return inspect_files(
        Exports(spark, export_dir).read_spread("collection_files")
    ).selectExpr(
        "file_id",
        "collection_id",
        "problem IS NULL AS readable",
        "revlog_rows AS review_rows",
        "cards_rows AS card_rows",
        "notes_rows AS note_rows",
        "problem",
    )
