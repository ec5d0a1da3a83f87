"""Query entry points that run the analyses on an export directory or a warehouse.

Three queries require exports, because the warehouse does not store note texts, intervals in days
or time zones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from recallhouse.analytics import (
    estimates,
    habits,
    learning,
    notes,
    sessions,
    vocabulary,
)
from recallhouse.analytics.due_dates import due_dates
from recallhouse.analytics.linked_notes import find_linked_groups
from recallhouse.plans.inputs import read_reviews, read_study_data
from recallhouse.schemas import AS_OF
from recallhouse.sources.exports import Exports


def count_reviews_per_note(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count reviews per note across all its cards, plus orphaned reviews per collection."""
    return notes.reviews_per_note(read_study_data(spark, input_dir))


def note_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize effort, failures and grade change since the first review for each reviewed note."""
    return notes.progress(read_study_data(spark, input_dir))


def card_maturity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each learner's cards by language and stage: new, learning, young or mature."""
    return notes.maturity(read_study_data(spark, input_dir))


def leech_notes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return notes with eight or more lapses, which are candidates for rewriting."""
    return notes.find_leeches(read_study_data(spark, input_dir))


def review_forecast(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast each learner's overdue and upcoming workload: cards and answer time per due date."""
    return notes.workload(read_study_data(spark, input_dir), as_of)


def card_due_dates(
    spark: SparkSession, input_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each card's due date and due status in the learner's time zone."""
    exports = Exports(spark, input_dir)
    return due_dates(exports.read("cards"), exports.read("collection_settings"), as_of)


def learning_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean grade and answer time per language and decile of a note's review history."""
    return learning.learning_curve(read_study_data(spark, input_dir))


def progress_by_first_ease(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure how well a note's first grade predicts subsequent answers."""
    return learning.answers_by_first_ease(read_study_data(spark, input_dir))


def retention_by_gap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the observed forgetting curve: recall by language and time since the last review."""
    return learning.retention_by_gap(read_study_data(spark, input_dir))


def ease_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each learner's grade transition probabilities between reviews of the same note."""
    return learning.ease_transitions(read_study_data(spark, input_dir))


def sibling_card_effect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare answers that follow a review of the same card with those that follow a sibling card."""
    return learning.sibling_effect(read_study_data(spark, input_dir))


def hardest_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 50 words by failure rate for each language."""
    return vocabulary.hardest_terms(read_study_data(spark, input_dir))


def vocabulary_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count new and cumulative known words per learner, language and week."""
    return vocabulary.growth(read_study_data(spark, input_dir))


def duplicate_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each learner's duplicate notes for a word and identify the one to keep."""
    return vocabulary.find_duplicate_notes(read_study_data(spark, input_dir))


def linked_note_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group each learner's easily confused notes, linked transitively by shared words or meanings."""
    return find_linked_groups(Exports(spark, input_dir).read_spread("notes"))


def daily_study_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the dashboard table: reviews, notes, failures and time per learner, day and language."""
    return habits.daily_activity(read_study_data(spark, input_dir))


def rolling_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each learner's daily and trailing 30-day recall on scheduled reviews."""
    return habits.rolling_retention(read_reviews(spark, input_dir))


def study_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize each learner's review log, splitting at gaps of more than 30 minutes."""
    return sessions.sessions(read_reviews(spark, input_dir))


def session_fatigue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute recall and answer time by elapsed session time."""
    return sessions.fatigue(read_reviews(spark, input_dir))


def study_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each learner's longest and latest streak of consecutive study days."""
    return habits.streaks(read_reviews(spark, input_dir))


def learner_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count monthly active learners per cohort, defined by the month of the first review."""
    return habits.cohorts(read_reviews(spark, input_dir))


def review_punctuality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Bucket each learner's scheduled reviews by delay and compute recall per bucket."""
    return habits.punctuality(Exports(spark, input_dir).read("revlog"))


def approx_monthly_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct active notes and learners per language, by month and overall."""
    return estimates.monthly_reach(read_study_data(spark, input_dir))


def approx_rolling_active_cards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct cards reviewed in the trailing 1, 7 and 30 days for each study day."""
    return estimates.rolling_active_cards(read_reviews(spark, input_dir))


def approx_answer_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 answer times per review type and grade."""
    return estimates.answer_time_quantiles(read_reviews(spark, input_dir))


def approx_frequent_words(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return words with at least 1 in 500 of their language's reviews across all learners."""
    return vocabulary.frequent_terms(read_study_data(spark, input_dir))
