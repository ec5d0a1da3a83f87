"""Warehouse jobs exposed as queries over a folder of exports.

Queries that write tables use their own temporary warehouse in scratch storage.
"""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from recallhouse.functions.expressions import named_exprs
from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import union_by_name
from recallhouse.plans import cursors, feeds, limits, load
from recallhouse.plans.card_history import CardHistory
from recallhouse.plans.conform import (
    conform,
    conform_cards,
    conform_notes,
    conform_reviews,
)
from recallhouse.plans.file_load import load_files
from recallhouse.plans.inputs import read_study_data
from recallhouse.plans.refresh import refresh, refresh_files
from recallhouse.plans.report import build_report_without_staging, staging
from recallhouse.plans.warehouse import Warehouse, with_lineage
from recallhouse.schemas import CARDS, CURSOR_KEY, ENTITIES, NOTES, REVIEWS, Entity
from recallhouse.session import run_concurrently
from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import Scratch, materialize
from recallhouse.storage.table import Table


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, Scratch(spark).location)


def transform_revlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the review log with a timestamp and with intervals and answer times in seconds."""
    return conform_reviews(Exports(spark, folder).read("revlog"))


def transform_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return cards with their interval in seconds and their remaining learning steps."""
    return conform_cards(Exports(spark, folder).read("cards"))


def transform_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Return notes with their text replaced by the studied word and its language."""
    exports = Exports(spark, folder)
    return conform_notes(
        exports.read_spread("notes"), load_pretrained_labeller(exports)
    )


def staged_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the staging table: every review with its note, word and language."""
    table = _new_warehouse(spark).staging
    table.replace(staging(read_study_data(spark, folder)))
    return table.read()


def review_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the learning report: reviews ranked per note, with progress metrics."""
    table = _new_warehouse(spark).report
    table.replace(build_report_without_staging(read_study_data(spark, folder)))
    return table.read()


def _store_full_copy(
    warehouse: Warehouse,
    exports: Exports,
    entity: Entity,
    labeller: NoteLabeller | None,
) -> None:
    conformed_df = conform(entity, exports.full_copy(entity), labeller)
    warehouse.raw[entity].replace(with_lineage(conformed_df))


def _merge_feed(
    warehouse: Warehouse,
    exports: Exports,
    entity: Entity,
    labeller: NoteLabeller | None,
) -> None:
    latest_df = feeds.get_latest_deliveries(exports.feed(entity))
    warehouse.raw[entity].upsert(conform(entity, latest_df, labeller), reduced=True)


def _run_upsert(
    exports: Exports, entity: Entity, labeller: NoteLabeller | None = None
) -> DataFrame:
    warehouse = _new_warehouse(exports.spark)
    _store_full_copy(warehouse, exports, entity, labeller)
    _merge_feed(warehouse, exports, entity, labeller)
    return warehouse.read_raw(entity)


def upsert_revlog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new, late-arriving and corrected reviews from the feed and return the raw table."""
    return _run_upsert(Exports(spark, folder), REVIEWS)


def upsert_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last delivered version of each card from the feed and return the raw table."""
    return _run_upsert(Exports(spark, folder), CARDS)


def upsert_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Label and upsert new and edited notes from the feed and return the raw table."""
    exports = Exports(spark, folder)
    return _run_upsert(exports, NOTES, load_pretrained_labeller(exports))


def rebuild_models(spark: SparkSession, folder: str) -> DataFrame:
    """Build both derived tables, upsert changed cards and notes, then rebuild.

    Returns the rebuilt staging table.
    """
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    labeller = load_pretrained_labeller(exports)
    run_concurrently(
        spark, lambda e: _store_full_copy(warehouse, exports, e, labeller), ENTITIES
    )
    warehouse.rebuild()
    run_concurrently(
        spark, lambda e: _merge_feed(warehouse, exports, e, labeller), (CARDS, NOTES)
    )
    warehouse.rebuild()
    return warehouse.staging.read()


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exported cursors, create any missing tables and cursors, and return all cursors."""
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    warehouse.write_cursors(exports.read("high_watermarks"))
    warehouse.create()
    source_dfs = [exports.read(entity.name) for entity in ENTITIES]
    missing_cursors = cursors.missing_cursors(warehouse.read_cursors(), source_dfs)
    warehouse.write_cursors(materialize(missing_cursors), Table.append)
    return warehouse.read_cursors()


def advance_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the exported cursors to the full snapshots' maximum values, never decreasing them."""
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    warehouse.write_cursors(exports.read("high_watermarks"))
    snapshots = {entity: exports.read(entity.name) for entity in ENTITIES}
    new_cursors = materialize(
        cursors.advance_all_cursors(warehouse.read_cursors(), snapshots)
    )
    warehouse.write_cursors(new_cursors)
    return new_cursors


def extract_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of reviews, cards and notes that changed since the exported cursors."""
    exports = Exports(spark, folder)
    batches = load.extract(
        exports.full_copies(),
        exports.read("high_watermarks"),
        load_pretrained_labeller(exports),
    )
    detail_exprs = {
        REVIEWS: ["card_id AS parent_id", "ivl AS interval_seconds"],
        CARDS: ["note_id AS parent_id", "`interval` AS interval_seconds"],
        NOTES: ["word", "language"],
    }
    return union_by_name(
        batch_df.selectExpr(
            "collection_id",
            f"'{entity.name}' AS table_name",
            "id",
            f"{entity.raw_cursor} AS cursor_value",
            *detail_exprs[entity],
        )
        for entity, batch_df in batches.items()
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the full snapshots, then each daily feed batch; return final row counts and cursors."""
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    labeller = load_pretrained_labeller(exports)
    for sources in feeds.iter_run_batches(exports):
        load.load_run(warehouse, sources, labeller)
    stored_df = union_by_name(
        table.read().selectExpr(
            "collection_id", f"'{entity.name}' AS table_name", "seq"
        )
        for entity, table in warehouse.raw.items()
    )
    counts = named_exprs(stored_rows="count(*)", rows_from_feed="count(seq)")
    return (
        stored_df.groupBy(CURSOR_KEY)
        .agg(*counts)
        .join(warehouse.read_cursors(), CURSOR_KEY)
    )


def resume_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure between the last run's card and cursor writes, then retry the run.

    Returns the raw cards, which match those of an uninterrupted load.
    """
    exports = Exports(spark, folder)
    location = Scratch(spark).location
    labeller = load_pretrained_labeller(exports)
    warehouse = Warehouse(spark, location)
    *earlier_runs, last_run = feeds.iter_run_batches(exports)
    for sources in earlier_runs:
        load.load_run(warehouse, sources, labeller)

    partial_sources = {entity: last_run[entity] for entity in (REVIEWS, CARDS)}
    batches = load.extract(partial_sources, warehouse.read_cursors(), labeller)
    writes = load.stage(warehouse, batches, above_cursors=True)
    load.publish(
        takewhile(lambda write: write.table is not warehouse.cursors[CARDS], writes)
    )

    restarted_warehouse = Warehouse(spark, location)
    load.load_run(restarted_warehouse, last_run, labeller)
    return restarted_warehouse.read_raw(CARDS)


def backfill_after_cursor_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill from cursor 0 and return the late and corrected reviews the daily load skipped."""
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    snapshot_df = exports.full_copy(REVIEWS)
    feed_df = exports.feed(REVIEWS)
    load.load_run(warehouse, {REVIEWS: snapshot_df})
    load.load_run(warehouse, {REVIEWS: feeds.merge_daily_batches(feed_df, REVIEWS)})
    return load.backfill(
        warehouse, REVIEWS, feeds.get_current_state(snapshot_df, feed_df)
    )


def load_with_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Load with strict column limits, aborting a collection's run on any oversized value."""
    exports = Exports(spark, folder)
    return limits.load_or_roll_back(
        _new_warehouse(spark), exports.full_copies(), load_pretrained_labeller(exports)
    )


def quarantine_oversized_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine rows over the strict column limits, load the rest, and return the violations."""
    exports = Exports(spark, folder)
    return limits.load_with_quarantine(
        _new_warehouse(spark), exports.full_copies(), load_pretrained_labeller(exports)
    )


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh on the full snapshots and all feed batches; return the report."""
    return refresh(spark, folder, Scratch(spark).location).report.read()


def refresh_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled refresh on every learner database snapshot and return the report."""
    return refresh_files(spark, folder, Scratch(spark).location).report.read()


def apply_source_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files, delete rows absent from each learner's latest file, and return the report."""
    return refresh_files(
        spark, folder, Scratch(spark).location, deletions=True
    ).report.read()


def file_intake_log(spark: SparkSession, folder: str) -> DataFrame:
    """Load all database files and return each file's loaded row counts or rejection reason."""
    exports = Exports(spark, folder)
    warehouse = _new_warehouse(spark)
    load_files(
        warehouse,
        exports.read_spread("collection_files"),
        load_pretrained_labeller(exports),
    )
    return warehouse.file_log.read().drop("copied_at", "path")


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return every version of each card with its validity period (SCD Type 2)."""
    exports = Exports(spark, folder)
    history = CardHistory(spark, Scratch(spark).location)
    history.start(exports.full_copy(CARDS))
    history.extend(exports.feed(CARDS))
    return history.table.read()
