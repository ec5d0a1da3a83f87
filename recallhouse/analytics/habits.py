"""Metrics on when and how regularly learners study.

Windows partitioned by collection run on daily or monthly aggregates, so partition size is bounded
by the date range regardless of the number of reviews.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import (
    ANSWERED,
    FAILED,
    PASS_RATE,
    RECALLED,
    SCHEDULED_ANSWER,
    named_exprs,
)
from recallhouse.functions.units import utc_date
from recallhouse.operators.history import previous_value
from recallhouse.plans.study_data import StudyData, card_history
from recallhouse.schemas import NOTE_KEY

# Reviews more than this many days overdue are classified as 'very_late'.
LATE_DAYS = 7


def daily_activity(data: StudyData) -> DataFrame:
    """Aggregate reviews, notes, failures and study time per collection, day and language."""
    first_study_date = "min(study_date) OVER (PARTITION BY collection_id, note_id)"
    daily_note_stats = (
        data.join_by_card(data.card_notes(data.note_labels))
        .groupBy(*NOTE_KEY, utc_date("id").alias("study_date"), "language")
        .agg(
            *named_exprs(
                reviews="count(*)", failures=f"count_if({FAILED})", seconds="sum(time)"
            )
        )
        .selectExpr("*", f"study_date = {first_study_date} AS is_new")
    )
    return daily_note_stats.groupBy("collection_id", "study_date", "language").agg(
        *named_exprs(
            reviews="sum(reviews)",
            notes="count(*)",
            new_notes="count_if(is_new)",
            failures="sum(failures)",
            total_seconds="cast(nvl(sum(seconds), 0) AS decimal(29,3))",
        )
    )


def rolling_retention(reviews: DataFrame) -> DataFrame:
    """Compute daily and trailing 30-day recall on scheduled reviews per collection."""
    window_30d = (
        "OVER (PARTITION BY collection_id ORDER BY unix_date(study_date)"
        " RANGE BETWEEN 29 PRECEDING AND CURRENT ROW)"
    )
    return (
        reviews.where(SCHEDULED_ANSWER)
        .groupBy("collection_id", utc_date("id").alias("study_date"))
        .agg(*named_exprs(answers="count(*)", recalled=f"count_if({RECALLED})"))
        .selectExpr(
            "*",
            f"sum(answers) {window_30d} AS answers_30d",
            f"sum(recalled) {window_30d} / sum(answers) {window_30d} AS retention_30d",
        )
    )


def streaks(reviews: DataFrame) -> DataFrame:
    """Return each collection's longest and latest streak of consecutive study days."""
    study_days = (
        reviews.where(ANSWERED)
        .select("collection_id", utc_date("id").alias("day"))
        .distinct()
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_id = (
        "unix_date(day) - row_number() OVER (PARTITION BY collection_id ORDER BY day)"
    )
    return (
        study_days.selectExpr("*", f"{streak_id} AS run")
        .groupBy("collection_id", "run")
        .agg(*named_exprs(days="count(*)", first_day="min(day)", last_day="max(day)"))
        .groupBy("collection_id")
        .agg(
            *named_exprs(
                study_days="sum(days)",
                streaks="count(*)",
                longest_streak="max(days)",
                longest_start="min_by(first_day, struct(-days, first_day))",
                last_day="max(last_day)",
                last_streak="max_by(days, first_day)",
            )
        )
    )


def cohorts(reviews: DataFrame) -> DataFrame:
    """Count monthly active learners per cohort, defined by the month of the first review."""
    return (
        reviews.groupBy(
            "collection_id", F.trunc(utc_date("id"), "month").alias("month")
        )
        .count()
        .selectExpr("*", "min(month) OVER (PARTITION BY collection_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            *named_exprs(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(*named_exprs(active_learners="count(*)", reviews="sum(count)"))
        .selectExpr(
            "*", "max(active_learners) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr("*", "active_learners / cohort_size AS active_share")
    )


def punctuality(revlog: DataFrame) -> DataFrame:
    """Aggregate answers per collection and delay bucket, for cards scheduled in days.

    Requires the source review log, since only its interval encoding distinguishes days from seconds.
    """
    reviews = card_history(
        revlog.withColumnRenamed("cid", "card_id"),
        last_id=previous_value("id"),
        planned=previous_value("ivl"),
    )
    delay_bucket = f"""CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time'
                    WHEN delay <= {LATE_DAYS} THEN 'late' ELSE 'very_late' END"""
    return (
        reviews.where(f"planned > 0 AND {ANSWERED}")
        .withColumn(
            "delay", F.datediff(utc_date("id"), utc_date("last_id")) - F.col("planned")
        )
        .groupBy("collection_id", *named_exprs(band=delay_bucket))
        .agg(
            *named_exprs(
                answers="count(*)", pass_rate=PASS_RATE, mean_delay_days="avg(delay)"
            )
        )
    )
