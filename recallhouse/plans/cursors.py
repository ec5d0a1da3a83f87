"""High-watermarks that track the highest cursor value loaded per collection and table.

A row is loaded only if its cursor value is strictly above the watermark. A missing or null
watermark counts as 0, and a row with a null cursor value is never loaded.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import lookup_join
from recallhouse.schemas import CURSOR_KEY, CURSORS, ENTITIES, Entity


def _filter_table_cursors(cursors: DataFrame, entity: Entity) -> DataFrame:
    return cursors.where(f"table_name = '{entity.name}'").drop("table_name")


def with_cursor(
    df: DataFrame, entity: Entity, cursors: DataFrame, cursor_count: int | None = None
) -> DataFrame:
    """Add each row's collection watermark for this table as ``last_processed``."""
    joined_df = lookup_join(
        df,
        _filter_table_cursors(cursors, entity),
        ["collection_id"],
        "left",
        cursor_count,
    )
    return joined_df.withColumn("last_processed", F.expr("nvl(last_processed, 0)"))


def filter_above_cursor(df: DataFrame, entity: Entity, cursors: DataFrame) -> DataFrame:
    """Return the source rows above their collection's watermark.

    The lowest applicable watermark is also pushed down to the scan as a literal. It is the minimum
    stored watermark within a contiguous range of collection ids, and at most 0 elsewhere.
    """
    cursor_column = entity.source_cursor
    agg_exprs = (
        "count(*)",
        "min(nvl(last_processed, 0))",
        "min(collection_id)",
        "max(collection_id)",
    )
    cursor_count, min_watermark, min_id, max_id = (
        _filter_table_cursors(cursors, entity).selectExpr(*agg_exprs).first()
    )
    if not cursor_count:
        return df.where(f"{cursor_column} > 0")
    pushdown_filter = F.col(cursor_column) > min(min_watermark, 0)
    if cursor_count == max_id - min_id + 1:
        pushdown_filter &= (F.col(cursor_column) > min_watermark) | ~F.col(
            "collection_id"
        ).between(min_id, max_id)
    joined_df = with_cursor(df.where(pushdown_filter), entity, cursors, cursor_count)
    return joined_df.where(f"{cursor_column} > last_processed").select(df.columns)


def advance_table_cursors(
    cursors: DataFrame, entity: Entity, stored_df: DataFrame
) -> DataFrame:
    """Advance one table's watermarks to cover the stored raw rows. Watermarks never decrease."""
    cursor_values = stored_df.selectExpr(
        "collection_id",
        f"'{entity.name}' AS table_name",
        f"greatest({entity.raw_cursor}, 0) AS last_processed",
    )
    agg_exprs = named_exprs(last_processed="max(nvl(last_processed, 0))")
    return cursors.unionByName(cursor_values).groupBy(CURSOR_KEY).agg(*agg_exprs)


def cursor_keys(tables: Iterable[DataFrame]) -> DataFrame:
    """Pair every distinct collection in ``tables`` with each table name."""
    collections = union_by_name(
        table.select("collection_id") for table in tables
    ).distinct()
    table_names = F.lit([entity.name for entity in ENTITIES])
    return collections.withColumn("table_name", F.explode(table_names))


def missing_cursors(cursors: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Return an initial watermark of 0 wherever a collection in ``tables`` is missing one."""
    missing_keys = cursor_keys(tables).join(cursors, CURSOR_KEY, "left_anti")
    return missing_keys.selectExpr(*CURSOR_KEY, "0L AS last_processed")


def advance_all_cursors(
    cursors: DataFrame, loaded_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the previous and new value of every watermark, given fully loaded source tables."""
    cursor_values = [
        df.selectExpr("collection_id", f"{entity.source_cursor} AS {entity.name}")
        for entity, df in loaded_tables.items()
    ]
    table_aggs = [
        F.struct(
            *named_exprs(
                table_name=f"'{entity.name}'",
                previous=f"nvl(max(last_processed) FILTER (WHERE table_name = '{entity.name}'), 0)",
                table_max=f"max({entity.name})",
            )
        )
        for entity in loaded_tables
    ]
    return (
        union_by_name([cursors.select(*CURSORS), *cursor_values])
        .groupBy("collection_id")
        .agg(F.inline(F.array(*table_aggs)))
        .selectExpr("*", "greatest(previous, nvl(table_max, 0)) AS last_processed")
    )
