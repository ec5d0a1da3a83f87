"""Deduplicate, upsert and diff DataFrames by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _struct_sql(columns: Iterable[str]) -> str:
    return "struct({})".format(", ".join(f"`{column}`" for column in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def get_latest_records(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ranked by ``order_by`` descending with nulls last.

    Spark applies the one-row limit within each input partition before the shuffle, so even a
    heavily duplicated key shuffles at most one row per partition.
    """
    sort_order = ", ".join(f"{column} DESC NULLS LAST" for column in order_by)
    row_number = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {sort_order})"
    )
    return df.withColumn("_place", row_number).where("_place = 1").drop("_place")


def merge(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``target`` with ``batch`` upserted. ``batch`` must have one row per key."""
    return target.join(batch, list(key), "left_anti").unionByName(
        batch.select(target.columns)
    )


def diff_by_key(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys whose rows differ, with each side's values in ``old`` and ``new`` structs.

    A struct is null if the key is missing on that side. Values are compared with null-safe equality.
    """
    value_struct = _struct_sql(column for column in old.columns if column not in key)
    return (
        old.selectExpr(*key, f"{value_struct} AS old")
        .join(new.selectExpr(*key, f"{value_struct} AS new"), list(key), "full")
        .where("NOT (old <=> new)")
    )
