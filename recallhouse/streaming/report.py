"""Incremental maintenance of the raw tables and the learning report from the three feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.conform import conform
from recallhouse.plans.feeds import get_latest_deliveries
from recallhouse.plans.impact import find_affected_notes, get_note_reviews_and_cards
from recallhouse.plans.load import Batches
from recallhouse.plans.report import build_unordered_report
from recallhouse.plans.study_data import HotKeys, StudyData
from recallhouse.plans.warehouse import derived_columns, stored_schema, with_lineage
from recallhouse.schemas import (
    CARD_KEY,
    ENTITIES,
    NOTE_KEY,
    REPORT,
    REVIEW_DATE,
    REVIEW_KEY,
    REVIEWS,
    ROW_KEY,
    Entity,
)
from recallhouse.session import run_concurrently
from recallhouse.storage.scratch import materialize
from recallhouse.storage.table import CHANGES, GroupedTable, Table
from recallhouse.streaming.live_table import LiveTable

# Push a collection id filter down to the scans when a batch touches at most this many collections.
# A longer list would match nearly every file.
_MAX_LISTED_COLLECTIONS = 200
_ALL_COLLECTIONS = "true"

# Raw review columns required by the report.
_REPORTED_COLUMNS = [*ROW_KEY, "card_id", "ease", "ivl", "time", "type"]


def _changed_collections_filter(changes: StudyData) -> str:
    """Build a SQL predicate matching the changed collections, or all rows if too many changed."""
    collections_df = union_by_name(
        df.select("collection_id") for df in changes.tables
    ).distinct()
    id_rows = (
        collections_df.orderBy("collection_id")
        .limit(_MAX_LISTED_COLLECTIONS + 1)
        .collect()
    )
    ids = ", ".join(f"{row.collection_id}L" for row in id_rows) or "NULL"
    return (
        f"collection_id IN ({ids})"
        if len(id_rows) <= _MAX_LISTED_COLLECTIONS
        else _ALL_COLLECTIONS
    )


class LiveReport(LiveTable):
    """Streaming job that rewrites only the report rows of notes affected by each micro-batch.

    Raw files are sorted by collection, so scans can use file statistics to skip other learners.
    A note with no remaining reviews gets one tombstone row, which is filtered out on read.
    """

    inputs = ["revlog_feed", "cards_feed", "notes_feed"]
    schema = REPORT
    key = REVIEW_KEY

    def __init__(self, spark: SparkSession, location: str, labeller: NoteLabeller):
        super().__init__(spark, location)
        self.table = GroupedTable(
            spark, self.table.location, self.schema, self.key, NOTE_KEY, REVIEW_DATE
        )
        self.labeller = labeller
        self.raw = {
            entity: Table(
                spark,
                f"{location}/raw_{entity.name}",
                stored_schema(entity),
                ROW_KEY,
                ["seq"],
                derived_columns(entity),
            )
            for entity in ENTITIES
        }

    def seed(self, snapshots: Batches) -> None:
        """Initialize the raw tables and the report from full snapshots, unless already seeded."""
        if self.table.commits():
            return

        def write_snapshot(entity: Entity) -> None:
            conformed_df = conform(entity, snapshots[entity], self.labeller)
            self.raw[entity].replace(
                with_lineage(conformed_df).sortWithinPartitions("collection_id")
            )

        run_concurrently(self.spark, write_snapshot, ENTITIES)
        data = StudyData(*[table.read() for table in self.raw.values()])
        cards = data.card_notes(data.note_labels)
        review_count = self.raw[REVIEWS].count()
        self.table.replace(
            build_unordered_report(data.reviews, cards, data.hot, review_count)
        )

    def updates(
        self, reviews: DataFrame, cards: DataFrame, notes: DataFrame
    ) -> DataFrame:
        # Union all three streams into one query so that the tables have a single writer.
        return union_by_name(
            stream.selectExpr(f"struct(*) AS {entity.name}")
            for entity, stream in zip(ENTITIES, (reviews, cards, notes))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert(entity: Entity) -> DataFrame:
            entity_df = batch_df.where(f"{entity.name} IS NOT NULL").select(
                f"{entity.name}.*"
            )
            table = self.raw[entity]
            commit = table.stage(
                conform(entity, get_latest_deliveries(entity_df), self.labeller),
                CHANGES,
            )
            table.publish(commit)
            return table.scan([commit])

        self._refresh_report(StudyData(*run_concurrently(self.spark, upsert, ENTITIES)))
        # Compact after the refresh, which needs superseded versions to find a moved row's old notes.
        run_concurrently(self.spark, Table.compact_if_due, self.raw.values())

    def _refresh_report(self, changes: StudyData) -> None:
        predicate = _changed_collections_filter(changes)
        tables = self.raw.values()
        versions = StudyData(
            *[table.scan(table.commits()).where(predicate) for table in tables]
        )
        # Cards are joined to notes before reviews, so that join's hot keys depend only on cards.
        without_reviews = StudyData(
            versions.reviews.limit(0), versions.cards, versions.notes
        )
        current = StudyData(
            *[table.read().where(predicate) for table in tables], within=without_reviews
        )
        affected_notes = find_affected_notes(changes, versions)
        reviews, cards = get_note_reviews_and_cards(current, affected_notes)
        # Materialize to avoid merging and filtering the whole raw table again in each step below.
        reviews = materialize(reviews.select(_REPORTED_COLUMNS))
        hot_keys = HotKeys(reviews, cards.withColumnRenamed("card_id", "id"))
        reviewed_notes = cards.join(
            reviews.select(CARD_KEY).distinct(), CARD_KEY
        ).select(NOTE_KEY)
        tombstones = affected_notes.join(
            reviewed_notes.distinct(), NOTE_KEY, "left_anti"
        )
        is_full_scan = predicate == _ALL_COLLECTIONS
        review_count = (
            self.raw[REVIEWS].count_unmerged()
            if is_full_scan
            else versions.hot.review_count
        )
        report_df = build_unordered_report(reviews, cards, hot_keys, review_count)
        self.table.upsert(union_by_name([report_df, tombstones]), reduced=True)

    def read(self) -> DataFrame:
        return self.table.read().where("total_note_reviews IS NOT NULL")
