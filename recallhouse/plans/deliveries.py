"""Detect new source deliveries by comparing them with the warehouse's stored load state.

A delivery is a full copy or one day of a feed. An export whose files are unchanged is not read at
all. For a changed feed, only the batch dates are scanned, to count rows per day. Any day whose count
differs from the stored one is loaded, so late-arriving rows for earlier days are detected too.
"""

from collections import Counter
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.plans.load import Counts
from recallhouse.schemas import ENTITIES, Entity, to_ddl
from recallhouse.session import at_once
from recallhouse.sources.exports import Exports
from recallhouse.storage.table import Table


def create_small_df(table: Table, rows: list[tuple]) -> DataFrame:
    """Create a single-partition DataFrame with the table's schema. ``rows`` must not be empty."""
    arrow_table = pa.table(list(zip(*rows)), names=list(table.schema))
    return table.spark.createDataFrame(arrow_table, to_ddl(table.schema)).coalesce(1)


class NewDeliveries:
    """The ``full_copies`` and days of ``feeds`` not yet loaded, with their row counts in ``rows``."""

    def __init__(self, exports: Exports, state_table: Table, with_feeds: bool = True):
        self._exports, self._table = exports, state_table
        self._loaded = {
            (export, day): signature
            for export, day, signature in state_table.read().collect()
        }
        self._found: dict[tuple[str, date | None], str] = {}
        self.full_copies: dict[Entity, DataFrame] = {}
        self.feeds: dict[Entity, DataFrame] = {}
        detectors = (self._copy, self._days) if with_feeds else (self._copy,)
        jobs = [partial(detector, e) for detector in detectors for e in ENTITIES]
        self.rows: Counter[Entity] = sum(
            map(Counter, at_once(exports.spark, *jobs)), Counter()
        )

    def _is_new(self, export: str, day: date | None, signature: str) -> bool:
        self._found[export, day] = signature
        return self._loaded.get((export, day)) != signature

    def _copy(self, entity: Entity) -> Counts:
        exports = self._exports
        if not self._is_new(entity.name, None, exports.signature(entity.name)):
            return {}
        self.full_copies[entity] = exports.full_copy(entity)
        return {entity: exports.read(entity.name).count()}

    def _days(self, entity: Entity) -> Counts:
        exports = self._exports
        feed_name = f"{entity.name}_feed"
        if not exports.has(feed_name) or not self._is_new(
            feed_name, None, exports.signature(feed_name)
        ):
            return {}
        daily_counts = exports.feed(entity).groupBy("batch_date").count().collect()
        if new_day_counts := {
            day: n
            for day, n in daily_counts
            if self._is_new(feed_name, day, f"{n} rows")
        }:
            self.feeds[entity] = exports.feed(entity).where(
                F.col("batch_date").isin(*new_day_counts)
            )
        return {entity: sum(new_day_counts.values())}

    def mark_loaded(self) -> None:
        """Record the deliveries as loaded. Call only after their rows and cursors are stored."""
        signatures = self._loaded | self._found
        if signatures != self._loaded:
            self._table.replace(
                create_small_df(
                    self._table, [(*key, signatures[key]) for key in signatures]
                )
            )
