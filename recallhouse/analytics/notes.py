"""Summary metrics per note and card."""

from datetime import datetime

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import FAILED, LAPSE, named_exprs
from recallhouse.functions.units import DAY_MS, MATURE_SECONDS, utc_date
from recallhouse.operators.skew import find_hot_collections, salted_join
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import CARD_KEY, NOTE_KEY

# Card types: 0 new, 1 learning, 2 in review, 3 relearning.
STAGE = f"""CASE
    WHEN type = 0 THEN 'new'
    WHEN type IN (1, 3) THEN 'learning'
    WHEN type = 2 AND `interval` >= {MATURE_SECONDS} THEN 'mature'
    WHEN type = 2 AND `interval` < {MATURE_SECONDS} THEN 'young'
    ELSE 'unknown' END"""

# 9999-12-31. Due dates from excessively large intervals are clamped to this value.
_LAST_DATE_MS = 253_402_214_400_000


def reviews_per_note(data: StudyData) -> DataFrame:
    """Count reviews per note, grouping orphaned reviews under a null note id."""
    card_counts = data.reviews.groupBy(CARD_KEY).count()
    return (
        card_counts.join(data.card_notes(data.note_ids), CARD_KEY, "left")
        .groupBy(NOTE_KEY)
        .agg(*named_exprs(total_reviews="sum(count)"))
    )


def progress(data: StudyData) -> DataFrame:
    """Summarize study effort and the first and latest answers for each reviewed note."""
    card_stats = data.reviews.groupBy(CARD_KEY).agg(
        *named_exprs(
            reviews="count(*)",
            first_id="min(id)",
            last_id="max(id)",
            first_ease="min_by(ease, id)",
            last_ease="max_by(ease, id)",
            last_interval="max_by(ivl, id)",
            failures=f"count_if({FAILED})",
            total_seconds="sum(time)",
        )
    )
    note_stats = (
        card_stats.join(data.card_links, CARD_KEY)
        .groupBy(NOTE_KEY)
        .agg(
            *named_exprs(
                reviews="sum(reviews)",
                first_review="timestamp_millis(min(first_id))",
                last_review="timestamp_millis(max(last_id))",
                first_ease="min_by(first_ease, first_id)",
                last_ease="max_by(last_ease, last_id)",
                last_interval="max_by(last_interval, last_id)",
                ease_gain="int(max_by(last_ease, last_id)) - min_by(first_ease, first_id)",
                failures="sum(failures)",
                total_seconds="cast(nvl(sum(total_seconds), 0) AS decimal(29,3))",
            )
        )
    )
    return data.note_labels.join(note_stats, NOTE_KEY)


def maturity(data: StudyData) -> DataFrame:
    """Aggregate cards by collection, language and learning stage."""
    return (
        data.join_by_note(data.cards, data.note_labels, "left")
        .groupBy(
            "collection_id",
            *named_exprs(language="nvl(language, 'no_note')", stage=STAGE),
        )
        .agg(
            *named_exprs(
                cards="count(*)",
                lapses="sum(nvl(lapses, 0))",
                reps_left="sum(nvl(reps_left, 0))",
                mean_factor="avg(factor) FILTER (WHERE factor > 0)",
            )
        )
    )


def find_leeches(data: StudyData, min_lapses: int = 8) -> DataFrame:
    """Return notes with at least ``min_lapses`` lapses and their share of the learner's reviews."""
    collection_totals = data.reviews.groupBy("collection_id").agg(
        *named_exprs(all_reviews="count(*)")
    )
    leeches = (
        data.counts_per_note(reviews="true", lapses=LAPSE)
        .where(f"lapses >= {min_lapses}")
        .join(data.note_labels, NOTE_KEY)
    )
    hot_collections = find_hot_collections(data.note_ids)
    return salted_join(
        leeches, collection_totals, ["collection_id"], hot_collections
    ).selectExpr(
        *NOTE_KEY,
        "word",
        "language",
        "reviews",
        "lapses",
        "reviews / all_reviews AS share",
    )


def workload(data: StudyData, as_of: datetime) -> DataFrame:
    """Forecast review workload by aggregating all cards by collection, ``status`` and due date.

    A card is due one interval after its latest review up to ``as_of``, using that review's interval
    and falling back to the card's. It is 'overdue' if that day has passed and 'coming' otherwise.
    Cards with no such review are 'new' and those with no interval are 'unknown'; both have a null
    due date. ``cards_due_by`` is a running total over due dates, and ``expected_seconds`` sums each
    card's mean answer time.
    """
    as_of_ms = int(as_of.timestamp() * 1000)
    latest_review_exprs = {"last_id": "max(id)", "ivl": "max_by(ivl, id)"}
    card_stats = (
        data.reviews.where(f"id <= {as_of_ms}")
        .groupBy(CARD_KEY)
        .agg(
            *named_exprs(
                **latest_review_exprs,
                seconds="avg(double(time)) FILTER (WHERE time >= 0)",
            )
        )
    )
    due_ms = "last_id + nvl(ivl, `interval`) * 1000"
    status = f"""CASE WHEN last_id IS NULL THEN 'new' WHEN due_ms IS NULL THEN 'unknown'
                      WHEN due_ms < {as_of_ms - as_of_ms % DAY_MS} THEN 'overdue' ELSE 'coming' END"""
    scheduled_count = "nvl2(due_date, cards_due, NULL)"
    running_total = f"sum({scheduled_count}) OVER (PARTITION BY collection_id ORDER BY due_date NULLS FIRST)"
    return (
        data.cards.selectExpr("collection_id", "id AS card_id", "`interval`")
        .join(card_stats, CARD_KEY, "left")
        .selectExpr(
            "*", f"if({due_ms} > {_LAST_DATE_MS}, {_LAST_DATE_MS}, {due_ms}) AS due_ms"
        )
        .groupBy(
            "collection_id",
            *named_exprs(status=status),
            utc_date("due_ms").alias("due_date"),
        )
        .agg(
            *named_exprs(cards_due="count(*)", expected_seconds="nvl(sum(seconds), 0)")
        )
        .selectExpr("*", f"{running_total} AS cards_due_by")
    )
