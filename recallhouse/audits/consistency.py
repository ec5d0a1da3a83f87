"""Data consistency audits: orphaned records, counter mismatches and gaps in the review log."""

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import ANSWERED, LAPSE, named_exprs
from recallhouse.operators import history
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import join_with_group_sizes
from recallhouse.plans.study_data import StudyData, card_history
from recallhouse.schemas import CARD_KEY, NOTE_KEY
from recallhouse.storage.scratch import materialize


def find_orphans(data: StudyData) -> DataFrame:
    """Count orphaned reviews, cards and notes per collection."""
    review_counts = data.reviews.groupBy(CARD_KEY).agg(*named_exprs(reviews="count(*)"))
    # Union and aggregate instead of a full outer join, to avoid skew on hot or null keys.
    card_stats = (
        union_by_name(
            [review_counts, data.card_links.selectExpr("*", "true AS is_card")]
        )
        .groupBy(CARD_KEY)
        .agg(
            *named_exprs(
                reviews="nvl(sum(reviews), 0)",
                is_card="any(is_card)",
                note_id="max(note_id)",
            )
        )
    )
    note_stats = (
        union_by_name([card_stats, data.note_ids.selectExpr("*", "true AS is_note")])
        .groupBy(NOTE_KEY)
        .agg(
            *named_exprs(
                is_note="count(is_note) > 0",
                cards="count(is_card)",
                with_card="sum(if(is_card, reviews, 0))",
                without_card="sum(if(is_card, 0, nvl(reviews, 0)))",
            )
        )
    )
    return note_stats.groupBy("collection_id").agg(
        *named_exprs(
            reviews="sum(with_card + without_card)",
            reviews_without_card="sum(without_card)",
            reviews_without_note="sum(if(is_note, 0, with_card))",
            reported_reviews="sum(if(is_note, with_card, 0))",
            cards_without_note="sum(if(is_note, 0, cards))",
            notes_without_card="count_if(is_note AND cards = 0)",
            notes_without_review="count_if(is_note AND with_card = 0)",
        )
    )


def find_counter_mismatches(data: StudyData) -> DataFrame:
    """Return cards whose ``reps`` or ``lapses`` counters do not match the review log."""
    logged_counts = data.reviews.groupBy(CARD_KEY).agg(
        *named_exprs(
            logged_reps=f"count_if({ANSWERED})", logged_lapses=f"count_if({LAPSE})"
        )
    )
    return (
        data.cards.selectExpr("collection_id", "id AS card_id", "reps", "lapses")
        .join(logged_counts, CARD_KEY, "left")
        .fillna(0, ["logged_reps", "logged_lapses"])
        .where("NOT (reps <=> logged_reps AND lapses <=> logged_lapses)")
    )


def find_interval_mismatches(reviews: DataFrame) -> DataFrame:
    """Return reviews whose ``lastivl`` differs from the interval set by the card's previous review."""
    reviews_with_previous = card_history(
        reviews,
        previous_review_id=history.previous_value("id"),
        expected_seconds=history.previous_value("ivl"),
    )
    return reviews_with_previous.where("expected_seconds != lastivl").selectExpr(
        "collection_id",
        "id AS review_id",
        "card_id",
        "previous_review_id",
        "expected_seconds",
        "lastivl AS logged_seconds",
    )


def find_shared_histories(reviews: DataFrame) -> DataFrame:
    """Find collections that duplicate another collection's reviews, e.g. after a backup restore.

    Metrics across all learners double-count these reviews. Each review is keyed by timestamp and
    card and attributed to the lowest collection id containing it, which avoids a pairwise self-join.
    """
    dedup_key = ["id", "card_id"]
    reviews_with_card = reviews.where("card_id IS NOT NULL").select(
        "collection_id", *dedup_key
    )
    duplicate_keys = materialize(
        reviews_with_card.groupBy(dedup_key)
        .agg(*named_exprs(original_id="min(collection_id)", holders="count(*)"))
        .where("holders > 1")
    )
    shared_counts = (
        join_with_group_sizes(reviews_with_card, duplicate_keys, dedup_key, "holders")
        .where("collection_id != original_id")
        .groupBy("collection_id", "original_id")
        .agg(
            *named_exprs(
                shared_reviews="count(*)", last_shared="timestamp_millis(max(id))"
            )
        )
    )
    collection_totals = reviews.groupBy("collection_id").agg(
        *named_exprs(reviews="count(*)")
    )
    return shared_counts.join(collection_totals, "collection_id").selectExpr(
        "*", "shared_reviews / reviews AS share"
    )
