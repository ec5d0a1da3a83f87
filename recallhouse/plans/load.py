"""Incremental load: conform and upsert rows above their cursor, then advance the cursors.

A run first stages all writes, then publishes reviews, cards and notes in that order, each table
before its cursors. If it fails at any point, the cursors are never ahead of the data, so the next
run reprocesses the same rows and upserts them idempotently.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import diff_by_key
from recallhouse.plans.conform import conform
from recallhouse.plans.cursors import filter_above_cursor, advance_table_cursors
from recallhouse.plans.warehouse import Warehouse, with_lineage
from recallhouse.schemas import ENTITIES, ROW_KEY, Entity
from recallhouse.session import run_concurrently
from recallhouse.storage.scratch import materialize
from recallhouse.storage.table import ADDITIONS, CHANGES, SNAPSHOT, Commit, Table

Batches = Mapping[Entity, DataFrame]
Counts = dict[Entity, int]


class StagedWrite(NamedTuple):
    table: Table
    commit: Commit


def extract(
    sources: Batches, cursors: DataFrame, labeller: NoteLabeller | None
) -> Batches:
    """Extract the source rows above their cursors as change batches in the raw tables' schemas."""

    def extract_batch(entity: Entity) -> DataFrame:
        return conform(
            entity, filter_above_cursor(sources[entity], entity, cursors), labeller
        )

    return dict(
        zip(sources, run_concurrently(cursors.sparkSession, extract_batch, sources))
    )


def stage(
    warehouse: Warehouse, batches: Batches, above_cursors: bool = False
) -> list[StagedWrite]:
    """Stage change batches and their updated cursors, and return the writes in publish order.

    Set ``above_cursors`` only if every row is above the stored cursors. It allows new reviews to be
    appended instead of merged.
    """

    def stage_table(entity: Entity) -> list[StagedWrite]:
        table = warehouse.raw[entity]
        cursor_table = warehouse.cursors[entity]
        # Cursors that are in sync with the table can be advanced from the batch alone. Otherwise,
        # such as after a crash or a reset, they are recomputed from the whole table.
        label = table.label()
        in_sync = warehouse.cursors_in_step(entity)
        keys_are_new = in_sync and above_cursors and entity.raw_cursor in ROW_KEY
        data_commit = table.stage(
            with_lineage(batches[entity]), ADDITIONS if keys_are_new else CHANGES
        )
        if in_sync and not data_commit.rows:
            return []
        stored_df = (
            table.scan([data_commit]) if in_sync else table.read(including=data_commit)
        )
        new_cursors = advance_table_cursors(cursor_table.read(), entity, stored_df)
        cursor_commit = cursor_table.stage(
            new_cursors, SNAPSHOT, data_commit.label if data_commit.rows else label
        )
        return [
            StagedWrite(table, data_commit),
            StagedWrite(cursor_table, cursor_commit),
        ]

    entities = [entity for entity in ENTITIES if entity in batches]
    writes_per_table = run_concurrently(warehouse.spark, stage_table, entities)
    return [write for writes in writes_per_table for write in writes]


def publish(writes: Iterable[StagedWrite]) -> None:
    """Publish staged writes in order, making them visible to readers."""
    for table, commit in writes:
        table.publish(commit)


def store(
    warehouse: Warehouse, batches: Batches, above_cursors: bool = False
) -> Counts:
    """Upsert change batches into the raw tables, advance their cursors, and return the row counts."""
    writes = stage(warehouse, batches, above_cursors)
    publish(writes)
    for entity in batches:
        warehouse.raw[entity].compact_if_due()
    row_counts = {table: commit.rows for table, commit in writes}
    return {entity: row_counts.get(warehouse.raw[entity], 0) for entity in batches}


def load_run(
    warehouse: Warehouse, sources: Batches, labeller: NoteLabeller | None = None
) -> Counts:
    """Run one idempotent incremental load. The sources must have one row per key."""
    batches = extract(sources, warehouse.read_cursors(), labeller)
    return store(warehouse, batches, above_cursors=True)


def backfill(
    warehouse: Warehouse,
    entity: Entity,
    source_df: DataFrame,
    labeller: NoteLabeller | None = None,
) -> DataFrame:
    """Reset a table's cursors and reload the source's current state.

    This recovers late-arriving and corrected rows. Only new or changed rows are written; they
    are returned with ``change`` set to 'inserted' or 'updated'.
    """
    warehouse.reset_cursors(entity)
    reloaded_df = extract({entity: source_df}, warehouse.read_cursors(), labeller)[
        entity
    ]
    changes = materialize(
        diff_by_key(warehouse.read_raw(entity), reloaded_df, ROW_KEY)
        .where("new IS NOT NULL")
        .selectExpr(
            *ROW_KEY, "new.*", "if(old IS NULL, 'inserted', 'updated') AS change"
        )
    )
    store(warehouse, {entity: changes})
    return changes
