"""Audit queries over a folder of exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from recallhouse.audits import consistency, loading
from recallhouse.audits.report_diff import diff_after_upsert
from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.conform import conform
from recallhouse.plans.feeds import get_latest_deliveries
from recallhouse.plans.file_load import load_files
from recallhouse.plans.inputs import read_reviews, read_study_data
from recallhouse.plans.study_data import StudyData
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import AS_OF, ENTITIES, Entity
from recallhouse.session import run_concurrently
from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import Scratch, materialize


def load_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cursor and load backlog per collection and table."""
    exports = Exports(spark, folder)
    cursors = exports.read("high_watermarks")
    return union_by_name(
        run_concurrently(
            spark, lambda e: loading.backlog(exports.read(e.name), e, cursors), ENTITIES
        )
    )


def skipped_rows_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find feed rows that the daily load skips because they are not above the cursor."""
    exports = Exports(spark, folder)

    def audit_table(entity: Entity) -> DataFrame:
        return loading.find_skipped_rows(
            exports.read(entity.name), exports.feed(entity), entity
        )

    return union_by_name(run_concurrently(spark, audit_table, ENTITIES))


def stalled_cursors(
    spark: SparkSession, folder: str, snapshot_date: date = AS_OF.date()
) -> DataFrame:
    """Find learners whose new reviews are all skipped because clock skew advanced the cursor."""
    exports = Exports(spark, folder)
    snapshot = exports.read("revlog")
    feed = exports.read("revlog_feed")
    return loading.find_stalled_review_cursors(snapshot, feed, snapshot_date)


def source_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files, then find rows that are deleted at the source, never loaded or stale."""
    exports = Exports(spark, folder)
    warehouse = Warehouse(spark, Scratch(spark).location)
    files = exports.read_spread("collection_files")
    labeller = load_pretrained_labeller(exports)
    return loading.detect_drift(
        warehouse, files, load_files(warehouse, files, labeller), labeller
    )


def orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find broken references among reviews, cards and notes to explain rows the report drops."""
    return consistency.find_orphans(read_study_data(spark, folder))


def reconcile_card_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Find cards whose answer and lapse counters do not match the review log."""
    return consistency.find_counter_mismatches(read_study_data(spark, folder))


def interval_chain_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find previous-interval mismatches, which indicate missing or misdated reviews."""
    return consistency.find_interval_mismatches(read_reviews(spark, folder))


def restored_backups(spark: SparkSession, folder: str) -> DataFrame:
    """Find collections that duplicate another's reviews, which global metrics double-count."""
    return consistency.find_shared_histories(read_reviews(spark, folder))


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Show report consumers which rows are added, removed or updated by merging the feeds."""
    exports = Exports(spark, folder)
    labeller = load_pretrained_labeller(exports)
    updates = [
        conform(e, get_latest_deliveries(exports.feed(e)), labeller) for e in ENTITIES
    ]
    reviews, cards, notes = [
        conform(e, exports.full_copy(e), labeller) for e in ENTITIES
    ]
    notes, *batch = run_concurrently(spark, materialize, [notes, *updates])
    return diff_after_upsert(StudyData(reviews, cards, notes), StudyData(*batch))
