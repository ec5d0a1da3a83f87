"""Scheduled jobs that load new data incrementally and then refresh the derived tables.

A failed load raises before either derived table is modified. A rerun resumes where the previous
run stopped. If there is no new data, it reads no source rows and skips the rebuild.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.language.labeller import NoteLabeller
from recallhouse.plans.conform import conform
from recallhouse.plans.cursors import filter_above_cursor
from recallhouse.plans.deliveries import NewDeliveries, create_small_df
from recallhouse.plans.feeds import (
    filter_above_prior_watermarks,
    get_latest_day_records,
)
from recallhouse.plans.file_load import load_files, remove_deleted
from recallhouse.plans.load import Batches, Counts, load_run, store
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import ENTITIES, Entity
from recallhouse.session import at_once, run_concurrently
from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import Scratch, write_and_count, materialize
from recallhouse.storage.table import Table


def _load_days(warehouse: Warehouse, feeds: Batches, labeller: NoteLabeller) -> Counts:
    """Load daily batches together. Return the row counts that sequential loads would report."""
    cursors = warehouse.read_cursors()

    def extract_batch(entity: Entity) -> tuple[DataFrame, int]:
        daily_df = filter_above_prior_watermarks(feeds[entity], entity)
        new_df, count = write_and_count(
            materialize, filter_above_cursor(daily_df, entity, cursors)
        )
        return conform(entity, get_latest_day_records(new_df), labeller), count

    batches, counts = zip(*run_concurrently(warehouse.spark, extract_batch, feeds))
    store(warehouse, dict(zip(feeds, batches)), above_cursors=True)
    return dict(zip(feeds, counts))


def _get_last_run_no(warehouse: Warehouse) -> int:
    return warehouse.run_log.count() // len(ENTITIES)


def _log_label(warehouse: Warehouse, run_no: int) -> str:
    return f"{run_no}-{warehouse.raw_state()}"


def _get_stored_row_counts(warehouse: Warehouse) -> Counts:
    """Return raw table row counts, reusing the last logged counts if the tables are unchanged."""
    log = warehouse.run_log
    run_no = _get_last_run_no(warehouse)
    if log.label() == _log_label(warehouse, run_no):
        last_run_df = log.scan(log.commits()[-1:]).where(f"run_no = {run_no}")
        logged_counts = dict(last_run_df.select("table_name", "stored_rows").collect())
        return {entity: logged_counts[entity.name] for entity in ENTITIES}
    return dict(
        zip(
            ENTITIES,
            run_concurrently(warehouse.spark, Table.count, warehouse.raw.values()),
        )
    )


def refresh(
    spark: SparkSession,
    source: str,
    location: str,
    labeller: NoteLabeller | None = None,
    with_feeds: bool = True,
) -> Warehouse:
    """Refresh the warehouse at ``location`` from the exports in ``source``.

    A source may export new full snapshots instead of feeds. Per-table row counts for the run are
    appended to ``warehouse.run_log``. If ``with_feeds`` is false, only the full snapshots are
    loaded and the feeds are deferred to a later run.
    """
    exports = Exports(spark, source)
    warehouse = Warehouse(spark, location)
    with Scratch(spark):
        warehouse.create()
        pending = NewDeliveries(exports, warehouse.deliveries, with_feeds)
        initial_counts = _get_stored_row_counts(warehouse)
        upsert_counts = Counter()
        if pending.full_copies or pending.feeds:
            labeller = labeller or load_pretrained_labeller(exports)
        if pending.full_copies:
            upsert_counts.update(load_run(warehouse, pending.full_copies, labeller))
        if pending.feeds:
            upsert_counts.update(_load_days(warehouse, pending.feeds, labeller))
        jobs = (
            lambda: _get_stored_row_counts(warehouse),
            pending.mark_loaded,
            warehouse.rebuild_if_stale,
        )
        final_counts, *_ = at_once(spark, *jobs)

    log, entries = warehouse.run_log, []
    run_no = _get_last_run_no(warehouse) + 1
    report_rows = warehouse.report.count()
    for entity in ENTITIES:
        rows_read = pending.rows[entity]
        inserted = final_counts[entity] - initial_counts[entity]
        metrics = (
            inserted,
            upsert_counts[entity] - inserted,
            rows_read - upsert_counts[entity],
        )
        entries.append(
            (
                run_no,
                entity.name,
                rows_read,
                *metrics,
                final_counts[entity],
                report_rows,
            )
        )
    log.append(create_small_df(log, entries), _log_label(warehouse, run_no))
    log.compact_if_due()
    return warehouse


def refresh_files(
    spark: SparkSession,
    source: str,
    location: str,
    labeller: NoteLabeller | None = None,
    files: DataFrame | None = None,
    deletions: bool = False,
) -> Warehouse:
    """Refresh the warehouse at ``location`` from the learners' database files.

    Reads the ``collection_files`` export in ``source`` unless ``files`` is given, e.g. from
    ``read_folder``. If ``deletions`` is true, deletes rows absent from a learner's latest file.
    """
    exports = Exports(spark, source)
    warehouse = Warehouse(spark, location)
    files = exports.read_spread("collection_files") if files is None else files
    with Scratch(spark):
        warehouse.create()
        readable_files = load_files(
            warehouse, files, labeller or load_pretrained_labeller(exports)
        )
        if deletions:
            remove_deleted(warehouse, files, readable_files)
        warehouse.rebuild_if_stale()
    return warehouse
