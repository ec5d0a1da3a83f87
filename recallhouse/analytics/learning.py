"""Metrics on how answers change over a note's review history.

Ranks, gaps and differences use the same definitions as the learning report. Each analysis requests
only the history features it needs.
"""

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import ANSWERED, PASS_RATE, RECALLED, named_exprs
from recallhouse.functions.units import utc_date
from recallhouse.operators.history import (
    earliest_value,
    group_size,
    position,
    previous_value,
)
from recallhouse.plans.report import minutes_between
from recallhouse.plans.study_data import StudyData

# Attempt numbers at or above this are grouped into one bucket.
LAST_ATTEMPT = 20


def learning_curve(data: StudyData) -> DataFrame:
    """Compute mean grade, gain and answer time per language and decile of a note's history."""
    reviews = data.note_history(
        data.note_labels,
        rank=position(),
        total=group_size(),
        first_ease=earliest_value("ease"),
    )
    decile = "int(least(10 * (rank - 1) div greatest(total - 1, 1), 9))"
    return reviews.groupBy("language", *named_exprs(decile=decile)).agg(
        *named_exprs(
            reviews="count(*)",
            notes="count(DISTINCT collection_id, note_id)",
            mean_ease="avg(ease)",
            mean_gain="avg(ease - first_ease)",
            mean_seconds="avg(double(time))",
        )
    )


def answers_by_first_ease(data: StudyData) -> DataFrame:
    """Aggregate subsequent answers by the note's first grade and the attempt number."""
    reviews = data.note_history(
        data.note_ids,
        rank=position(),
        first_ease=earliest_value("ease"),
        last_ease=previous_value("ease"),
    )
    return (
        reviews.where(f"rank > 1 AND {ANSWERED} AND first_ease BETWEEN 1 AND 4")
        .groupBy(
            "first_ease", *named_exprs(attempt=f"int(least(rank, {LAST_ATTEMPT}))")
        )
        .agg(
            *named_exprs(
                answers="count(*)",
                pass_rate=PASS_RATE,
                improved="count_if(ease > first_ease)",
                mean_change="avg(ease - last_ease)",
            )
        )
    )


def retention_by_gap(data: StudyData) -> DataFrame:
    """Compute recall by language and minutes since the previous review, in power-of-two buckets."""
    gap_bucket = f"shiftleft(1L, length(bin({minutes_between('last_id', 'id')})) - 1)"
    return (
        data.note_history(data.note_labels, last_id=previous_value("id"))
        .where(f"last_id IS NOT NULL AND {ANSWERED}")
        .groupBy("language", *named_exprs(gap_from=gap_bucket))
        .agg(
            *named_exprs(
                answers="count(*)",
                learners="count(DISTINCT collection_id)",
                recalled=f"count_if({RECALLED})",
                retention=PASS_RATE,
            )
        )
    )


def ease_transitions(data: StudyData) -> DataFrame:
    """Compute grade transition frequencies between consecutive reviews of a note, per collection."""
    outgoing_total = "sum(transitions) OVER (PARTITION BY collection_id, from_ease)"
    return (
        data.note_history(data.note_ids, from_ease=previous_value("ease"))
        .where("from_ease IS NOT NULL AND ease IS NOT NULL")
        .groupBy("collection_id", "from_ease", *named_exprs(to_ease="ease"))
        .agg(*named_exprs(transitions="count(*)"))
        .selectExpr("*", f"transitions / {outgoing_total} AS probability")
    )


def sibling_effect(data: StudyData) -> DataFrame:
    """Aggregate answers by whether the note's previous review had the same card and the same day."""
    reviews = data.note_history(
        data.note_ids, last_id=previous_value("id"), last_card=previous_value("card_id")
    )
    return (
        reviews.where(f"last_id IS NOT NULL AND {ANSWERED}")
        .groupBy(
            "collection_id",
            *named_exprs(previous_card="if(last_card = card_id, 'same', 'sibling')"),
            (utc_date("last_id") == utc_date("id")).alias("same_day"),
        )
        .agg(
            *named_exprs(
                answers="count(*)",
                pass_rate=PASS_RATE,
                mean_seconds="avg(double(time))",
            )
        )
    )
