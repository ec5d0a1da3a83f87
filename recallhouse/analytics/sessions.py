"""Sessionize each collection's reviews, splitting at inactivity gaps of more than 30 minutes.

Reviews are bucketed into time slots as long as the gap threshold, so all reviews in a slot belong
to one session. Only slots need sorting, at most 17,568 per year for a collection of any size.
"""

from pyspark.sql import Column, DataFrame

from recallhouse.functions.expressions import (
    FAILED,
    RECALLED,
    SCHEDULED_ANSWER,
    named_exprs,
)
from recallhouse.functions.units import MINUTE_MS, period_number

SESSION_GAP_MS = 30 * MINUTE_MS

SLOT_KEY = ["collection_id", "slot"]
SESSION_KEY = ["collection_id", "session_no"]


def time_slot(review_id_col: str) -> Column:
    return period_number(review_id_col, SESSION_GAP_MS).alias("slot")


def assign_session_numbers(slots: DataFrame) -> DataFrame:
    """Add ``session_no`` and ``session_start`` to slots with a ``first_id`` and a ``last_id``."""
    slot_window = "OVER (PARTITION BY collection_id ORDER BY slot)"
    is_same_session = f"first_id - lag(last_id) {slot_window} <= {SESSION_GAP_MS}"
    return slots.selectExpr(
        "*", f"if({is_same_session}, NULL, first_id) AS opening"
    ).selectExpr(
        *slots.columns,
        f"count(opening) {slot_window} AS session_no",
        f"max(opening) {slot_window} AS session_start",
    )


def _with_session(df: DataFrame, first_id_col: str, last_id_col: str) -> DataFrame:
    """Add ``session_no`` and ``session_start`` to rows whose review id range lies within one slot."""
    slots = df.groupBy(SLOT_KEY).agg(
        *named_exprs(first_id=f"min({first_id_col})", last_id=f"max({last_id_col})")
    )
    slot_sessions = assign_session_numbers(slots).drop("first_id", "last_id")
    return df.join(slot_sessions, SLOT_KEY, "left").drop("slot")


def sessions(reviews: DataFrame) -> DataFrame:
    """Return one row per session with its time range, review counts and total answer time."""
    card_slot_stats = reviews.groupBy("collection_id", time_slot("id"), "card_id").agg(
        *named_exprs(
            first_id="min(id)",
            last_id="max(id)",
            reviews="count(*)",
            failures=f"count_if({FAILED})",
            seconds="sum(time)",
        )
    )
    return (
        _with_session(card_slot_stats, "first_id", "last_id")
        .groupBy(SESSION_KEY)
        .agg(
            *named_exprs(
                started_at="timestamp_millis(min(first_id))",
                ended_at="timestamp_millis(max(last_id))",
                reviews="sum(reviews)",
                cards="count(DISTINCT card_id)",
                failures="sum(failures)",
                answer_seconds="cast(nvl(sum(seconds), 0) AS decimal(29, 3))",
            )
        )
    )


def fatigue(reviews: DataFrame) -> DataFrame:
    """Compute recall and answer time for scheduled reviews by minutes elapsed in the session.

    Buckets are powers of two. ``expected_pass_rate`` is the baseline rate of the learners in each
    bucket, which controls for survivorship bias in longer sessions.
    """
    elapsed_minutes = f"(id - session_start) div {MINUTE_MS}"
    elapsed_bucket = f"if({elapsed_minutes} = 0, 0, shiftleft(1L, length(bin({elapsed_minutes})) - 1))"
    learner_window = "OVER (PARTITION BY collection_id)"
    return (
        _with_session(reviews.select("*", time_slot("id")), "id", "id")
        .where(SCHEDULED_ANSWER)
        .groupBy("collection_id", *named_exprs(minutes_from=elapsed_bucket))
        .agg(
            *named_exprs(
                answers="count(*)",
                recalled=f"count_if({RECALLED})",
                timed="count(time)",
                seconds="double(sum(time))",
            )
        )
        .selectExpr(
            "*",
            f"sum(recalled) {learner_window} / sum(answers) {learner_window} AS own_rate",
        )
        .groupBy("minutes_from")
        .agg(
            *named_exprs(
                learners="count(*)",
                answers="sum(answers)",
                pass_rate="sum(recalled) / sum(answers)",
                expected_pass_rate="sum(own_rate * answers) / sum(answers)",
                mean_seconds="try_divide(sum(seconds), sum(timed))",
            )
        )
    )
