"""Audits of the incremental load: backlog, skipped rows, stalled cursors and source drift."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.units import utc_date
from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import diff_by_key, union_by_name
from recallhouse.operators.skew import find_hot_collections, salted_join
from recallhouse.plans.conform import conform
from recallhouse.plans.cursors import with_cursor
from recallhouse.plans.feeds import (
    DAY_KEY,
    get_prior_day_watermarks,
    get_latest_daily_deliveries,
)
from recallhouse.plans.file_load import get_latest_files, read_file_rows
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import ENTITIES, REVIEWS, ROW_KEY, Entity
from recallhouse.sources.collection_files import select_entity_rows


def backlog(source: DataFrame, entity: Entity, cursors: DataFrame) -> DataFrame:
    """Summarize a source table's cursor and rows pending for the next run, per collection."""
    cursor_col = entity.source_cursor
    pending_filter = f"FILTER (WHERE {cursor_col} > last_processed)"
    return (
        with_cursor(source, entity, cursors)
        .groupBy(
            "collection_id", F.lit(entity.name).alias("table_name"), "last_processed"
        )
        .agg(
            *named_exprs(
                source_rows="count(*)",
                pending_rows=f"count(*) {pending_filter}",
                unloadable_rows=f"count_if({cursor_col} IS NULL)",
                oldest_pending=f"min({cursor_col}) {pending_filter}",
                newest_pending=f"max({cursor_col}) {pending_filter}",
            )
        )
    )


def find_skipped_rows(
    snapshot: DataFrame, feed: DataFrame, entity: Entity
) -> DataFrame:
    """Return the feed rows skipped by the daily runs after a full snapshot, with the reason.

    ``key_seen`` distinguishes a missed update from a row whose key has never been seen.
    """
    cursor_col = entity.source_cursor
    daily = get_latest_daily_deliveries(feed)
    snapshot_max = snapshot.groupBy("collection_id").agg(
        *named_exprs(copy_highest=f"max({cursor_col})")
    )
    cursors = (
        get_prior_day_watermarks(daily, entity)
        .join(snapshot_max, "collection_id", "left")
        .selectExpr(
            *DAY_KEY, "greatest(0, copy_highest, earlier_highest) AS last_processed"
        )
    )
    seen_before = "batch_date > min(batch_date) OVER (PARTITION BY collection_id, id)"
    incoming = daily.selectExpr(
        "*", f"{cursor_col} AS cursor_value", f"{seen_before} AS came_before"
    )
    return (
        salted_join(incoming, cursors, DAY_KEY, find_hot_collections(feed))
        .where("cursor_value IS NULL OR cursor_value <= last_processed")
        .join(snapshot.selectExpr(*ROW_KEY, "true AS copied"), ROW_KEY, "left")
        .selectExpr(
            f"'{entity.name}' AS table_name",
            "seq",
            "batch_date",
            *ROW_KEY,
            "cursor_value",
            "last_processed",
            """CASE WHEN cursor_value IS NULL THEN 'no_cursor'
                    WHEN cursor_value = last_processed THEN 'at_cursor'
                    ELSE 'late' END AS reason""",
            "came_before OR copied IS NOT NULL AS key_seen",
        )
    )


def find_stalled_review_cursors(
    snapshot: DataFrame, feed: DataFrame, snapshot_date: date
) -> DataFrame:
    """Return the collections whose review cursor was pushed past a run date by clock skew.

    Every run skips all their reviews until the cursor's time is reached. ``stalled_since`` is the
    first day a review was skipped, or null if none has been. ``load.backfill`` recovers skipped
    reviews but moves the cursor into the future again, so it must be rerun until the stall ends.
    """
    as_of_date = feed.agg(
        F.greatest(F.max("batch_date"), F.lit(snapshot_date))
    ).first()[0]
    reviews = snapshot.select(ROW_KEY).union(feed.select(ROW_KEY))
    skipped_stats = (
        find_skipped_rows(snapshot, feed, REVIEWS)
        .where(utc_date("last_processed") > F.col("batch_date"))
        .groupBy("collection_id")
        .agg(
            *named_exprs(
                stalled_since="min(batch_date)", lost_reviews="count_if(NOT key_seen)"
            )
        )
    )
    return (
        reviews.groupBy("collection_id")
        .agg(*named_exprs(last_processed="max(id)"))
        .join(skipped_stats, "collection_id", "left")
        .where((utc_date("last_processed") > as_of_date) | F.isnotnull("stalled_since"))
        .selectExpr(
            "collection_id",
            "stalled_since",
            "timestamp_millis(last_processed) AS stalled_until",
            "nvl(lost_reviews, 0) AS lost_reviews",
        )
    )


def detect_drift(
    warehouse: Warehouse,
    files: DataFrame,
    readable_files: DataFrame,
    labeller: NoteLabeller,
) -> DataFrame:
    """Diff the raw tables against each collection's latest readable file."""
    file_rows = read_file_rows(files, get_latest_files(readable_files))

    def diff_table(entity: Entity) -> DataFrame:
        source = conform(entity, select_entity_rows(file_rows, entity), labeller)
        return diff_by_key(warehouse.read_raw(entity), source, ROW_KEY).selectExpr(
            "collection_id",
            f"'{entity.name}' AS table_name",
            "id",
            """CASE WHEN new IS NULL THEN 'deleted'
                    WHEN old IS NULL THEN 'missed'
                    ELSE 'stale' END AS drift""",
        )

    return union_by_name(diff_table(entity) for entity in ENTITIES)
