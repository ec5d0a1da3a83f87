"""Live metrics computed from a stream of reviews.

Each job stores partial aggregates, per card or per learner and minute, that late reviews can only
add to. They are rolled up at read time, so a batch never has to reread or retract stored rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.analytics.sessions import (
    SESSION_KEY,
    assign_session_numbers,
    time_slot,
)
from recallhouse.functions.expressions import FAILED, named_exprs
from recallhouse.functions.units import HOUR_MS, MINUTE_MS, period_number
from recallhouse.schemas import CARD_KEY, NOTE_KEY
from recallhouse.streaming.live_table import LiveTable


class LiveNoteProgress(LiveTable):
    """Review and failure counts and first and latest answers per note. Input must be deduplicated.

    ``card_notes`` maps each ``card_id`` to its ``note_id``. Reviews are aggregated per card and
    joined to it at read time, so micro-batches need no join and hot cards cause no skew.
    """

    inputs = ["revlog"]
    schema = {
        "collection_id": "bigint",
        "card_id": "bigint",
        "reviews": "bigint",
        "failures": "bigint",
        "first_review_id": "bigint",
        "last_review_id": "bigint",
        "first_ease": "smallint",
        "last_ease": "smallint",
    }
    key = CARD_KEY

    _ROLL_UP = {
        "reviews": "sum(reviews)",
        "failures": "sum(failures)",
        "first_review_id": "min(first_review_id)",
        "last_review_id": "max(last_review_id)",
        "first_ease": "min_by(first_ease, first_review_id)",
        "last_ease": "max_by(last_ease, last_review_id)",
    }

    def __init__(self, spark: SparkSession, location: str, card_notes: DataFrame):
        super().__init__(spark, location)
        self.card_notes = card_notes

    def updates(self, revlog_df: DataFrame) -> DataFrame:
        review_metrics_df = revlog_df.selectExpr(
            "collection_id",
            "cid AS card_id",
            "1 AS reviews",
            f"if({FAILED}, 1, 0) AS failures",
            "id AS first_review_id",
            "id AS last_review_id",
            "ease AS first_ease",
            "ease AS last_ease",
        )
        return review_metrics_df.groupBy(CARD_KEY).agg(*named_exprs(**self._ROLL_UP))

    def read(self) -> DataFrame:
        cards_df = self.table.read().join(self.card_notes, CARD_KEY)
        return cards_df.groupBy(NOTE_KEY).agg(*named_exprs(**self._ROLL_UP))


class LiveMinutes(LiveTable):
    """Distinct review counts per learner and minute of event time.

    Reviews are counted as a set of millisecond offsets within the minute, which bounds the set's
    size. Unlike dropping duplicates first, this deduplicates deliveries before the shuffle.
    """

    inputs = ["revlog_feed"]
    schema = {
        "collection_id": "bigint",
        "minute": "bigint",
        "first_id": "bigint",
        "last_id": "bigint",
        "reviews": "bigint",
    }
    key = ["collection_id", "minute"]

    def updates(self, feed_df: DataFrame) -> DataFrame:
        distinct_count = f"bigint(size(collect_set(int(pmod(id, {MINUTE_MS})))))"
        by_minute = feed_df.withColumn(
            "minute", period_number("id", MINUTE_MS)
        ).groupBy(self.key)
        return by_minute.agg(
            *named_exprs(first_id="min(id)", last_id="max(id)", reviews=distinct_count)
        )


class LiveHourlyActivity(LiveMinutes):
    """Exact counts of distinct reviews and learners per hour of event time."""

    def read(self) -> DataFrame:
        hour_start = F.timestamp_millis(period_number("first_id", HOUR_MS) * HOUR_MS)
        by_hour = self.table.read().groupBy(hour_start.alias("hour_start"))
        return by_hour.agg(
            *named_exprs(
                reviews="sum(reviews)", learners="count(DISTINCT collection_id)"
            )
        )


class LiveSessions(LiveMinutes):
    """Each learner's study sessions, which late-arriving reviews may extend or merge."""

    def read(self) -> DataFrame:
        slots_df = (
            self.table.read()
            .groupBy("collection_id", time_slot("first_id"))
            .agg(
                *named_exprs(
                    first_id="min(first_id)",
                    last_id="max(last_id)",
                    reviews="sum(reviews)",
                )
            )
        )
        session_aggs = named_exprs(
            started_at="timestamp_millis(min(first_id))",
            ended_at="timestamp_millis(max(last_id))",
            reviews="sum(reviews)",
        )
        return (
            assign_session_numbers(slots_df)
            .groupBy(SESSION_KEY)
            .agg(*session_aggs)
            .drop("session_no")
        )
