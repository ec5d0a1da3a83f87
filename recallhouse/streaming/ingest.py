"""Streaming ingestion of change feeds into conformed tables.

These streams are stateless. Each micro-batch is deduplicated by key, first within partitions, and
merged on that key. Duplicate deliveries therefore have no effect, however late they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import get_latest_records
from recallhouse.plans.conform import conform_cards, conform_notes, conform_reviews
from recallhouse.plans.feeds import get_latest_deliveries
from recallhouse.plans.warehouse import stored_schema
from recallhouse.schemas import CARDS, DELIVERY_COLUMNS, NOTES, REVIEWS, ROW_KEY
from recallhouse.storage.scratch import broadcast_if_small
from recallhouse.storage.table import Table
from recallhouse.streaming.live_table import LiveTable


class LiveReviews(LiveTable):
    """Raw reviews, keeping the delivery with the highest sequence number for each."""

    inputs = ["revlog_feed"]
    schema = stored_schema(REVIEWS)
    key = ROW_KEY
    precedence = ["seq"]

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            conform_reviews(get_latest_deliveries(batch_df)), reduced=True
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("seq")


class LiveCards(LiveTable):
    """Each card's most recently modified version and its count of distinct deliveries."""

    inputs = ["cards_feed"]
    schema = stored_schema(CARDS)
    key = ROW_KEY
    precedence = ["modif_date", "seq"]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        delivery_schema = dict.fromkeys(["seq", *ROW_KEY], "bigint")
        self.deliveries = Table(
            spark, f"{location}/deliveries", delivery_schema, ["seq"]
        )

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return conform_cards(feed_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.deliveries.upsert(
            batch_df.select(*self.deliveries.schema).distinct(), reduced=True
        )
        self.deliveries.compact_if_due()
        self.table.upsert(
            get_latest_records(batch_df, ROW_KEY, self.precedence), reduced=True
        )

    def read(self) -> DataFrame:
        counts_df = (
            self.deliveries.read()
            .groupBy(ROW_KEY)
            .agg(*named_exprs(deliveries="count(*)"))
        )
        return self.table.read().drop("seq").join(counts_df, ROW_KEY)


class LiveNoteVersions(LiveTable):
    """The word and language of every note version, appended once per sequence number."""

    inputs = ["notes_feed"]
    schema = {**DELIVERY_COLUMNS, **NOTES.raw}
    key = ["seq"]

    def __init__(self, spark: SparkSession, location: str, labeller: NoteLabeller):
        super().__init__(spark, location)
        self.labeller = labeller

    def updates(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        count, min_seq, max_seq = batch_df.selectExpr(
            "count(*)", "min(seq)", "max(seq)"
        ).first()
        existing_df = (
            self.table.read()
            .select("seq")
            .where(F.col("seq").between(min_seq, max_seq))
        )
        duplicates_df = existing_df.join(
            broadcast_if_small(batch_df.select("seq").distinct(), count), "seq"
        )
        new_df = batch_df.distinct().join(duplicates_df, "seq", "left_anti")
        self.table.append(conform_notes(new_df, self.labeller))
