"""Deduplicate feeds with repeated and out-of-order deliveries into batches of one row per key."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.keyed import get_latest_records, merge, union_by_name
from recallhouse.operators.skew import find_hot_collections, salted_join
from recallhouse.schemas import ROW_KEY, Entity
from recallhouse.sources.exports import Exports

DAY_KEY = ["collection_id", "batch_date"]


def get_latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the delivery with the highest sequence number for each key."""
    return get_latest_records(feed, ROW_KEY, ["seq"])


def get_latest_daily_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery per key and batch date, which is the input to each daily run."""
    return get_latest_records(feed, ["batch_date", *ROW_KEY], ["seq"])


def get_current_state(full_copy: DataFrame, feed: DataFrame) -> DataFrame:
    """Rebuild the current source table by upserting each key's latest delivery into the full copy."""
    return merge(
        full_copy, get_latest_records(feed, ROW_KEY, ["batch_date", "seq"]), ROW_KEY
    )


def get_day_batches(exports: Exports, day: date) -> dict[Entity, DataFrame]:
    """Return the deduplicated source batches for one daily run."""
    return {
        entity: get_latest_deliveries(feed.where(f"batch_date = DATE '{day}'"))
        for entity, feed in exports.feeds().items()
    }


def iter_run_batches(exports: Exports) -> Iterator[dict[Entity, DataFrame]]:
    """Yield each run's source batches in order: the full copies, then each day of the feeds."""
    yield exports.full_copies()
    batch_dates = union_by_name(
        feed.select("batch_date") for feed in exports.feeds().values()
    ).distinct()
    for day in sorted(row.batch_date for row in batch_dates.collect()):
        yield get_day_batches(exports, day)


def get_prior_day_watermarks(daily_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the maximum cursor value of all prior days as ``earlier_highest``, per collection and day.

    The window runs over one pre-aggregated row per day, regardless of collection size.
    """
    prior_days_window = (
        "PARTITION BY collection_id ORDER BY batch_date"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        daily_df.groupBy(DAY_KEY)
        .agg(F.max(entity.source_cursor).alias("highest"))
        .select(
            *DAY_KEY,
            *named_exprs(earlier_highest=f"max(highest) OVER ({prior_days_window})"),
        )
    )


def filter_above_prior_watermarks(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return the deliveries that daily loads would accept, provided they also exceed the stored cursor.

    A day's maximum value either becomes the new cursor or does not exceed the current one. A row is
    therefore loaded if and only if it exceeds both the stored cursor and all values from prior days,
    so any number of days can be caught up in a single write.
    """
    daily_df = get_latest_daily_deliveries(feed).where(
        f"{entity.source_cursor} IS NOT NULL"
    )
    prior_watermarks = get_prior_day_watermarks(daily_df, entity)
    return (
        salted_join(daily_df, prior_watermarks, DAY_KEY, find_hot_collections(feed))
        .where(f"earlier_highest IS NULL OR {entity.source_cursor} > earlier_highest")
        .drop("earlier_highest")
    )


def get_latest_day_records(daily_df: DataFrame) -> DataFrame:
    return get_latest_records(daily_df, ROW_KEY, ["batch_date"])


def merge_daily_batches(feed: DataFrame, entity: Entity) -> DataFrame:
    """Build a single batch that is equivalent to loading the feed day by day."""
    return get_latest_day_records(filter_above_prior_watermarks(feed, entity))
