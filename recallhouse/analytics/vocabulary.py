"""Vocabulary analytics. Words are compared as normalized terms within each language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import ANSWERED, FAILED, named_exprs
from recallhouse.functions.units import MATURE_SECONDS, utc_date
from recallhouse.operators.skew import find_hot_groups, lookup_join, salted_join
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import CARD_KEY, NOTE_KEY
from recallhouse.storage.scratch import materialize

TERM_KEY = ["language", "term"]
LEARNER_TERM_KEY = ["collection_id", *TERM_KEY]


def answers_per_term(data: StudyData) -> DataFrame:
    """Count ``answers`` and ``failures`` per learner and term, excluding unanswered terms."""
    return (
        data.counts_per_note(answers=ANSWERED, failures=FAILED)
        .where("answers > 0")
        .join(data.note_terms, NOTE_KEY)
        .groupBy(LEARNER_TERM_KEY)
        .agg(*named_exprs(answers="sum(answers)", failures="sum(failures)"))
    )


def hardest_terms(data: StudyData, top_n: int = 50, min_answers: int = 20) -> DataFrame:
    """Return each language's ``top_n`` terms by failure rate across all learners.

    Spark applies the rank limit within each partition before shuffling by language.
    """
    rank_expr = "row_number() OVER (PARTITION BY language ORDER BY failure_rate DESC, answers DESC, term)"
    measures = {
        "answers": "sum(answers)",
        "learners": "count(*)",
        "failures": "sum(failures)",
        "failure_rate": "sum(failures) / sum(answers)",
    }
    return (
        answers_per_term(data)
        .groupBy(TERM_KEY)
        .agg(*named_exprs(**measures))
        .where(f"answers >= {min_answers}")
        .selectExpr("language", f"{rank_expr} AS place", "term", *measures)
        .where(f"place <= {top_n}")
    )


def frequent_terms(data: StudyData, support_denominator: int = 500) -> DataFrame:
    """Return terms with at least ``1 / support_denominator`` of their language's reviews.

    Pre-aggregating by card before the joins leaves so few rows that exact counts are cheaper than
    building a sketch over every review.
    """
    term_counts = materialize(
        data.counts_per_note(reviews="true")
        .join(data.note_terms, NOTE_KEY)
        .groupBy(TERM_KEY)
        .agg(*named_exprs(reviews="sum(reviews)"))
    )
    language_totals = term_counts.groupBy("language").agg(
        *named_exprs(language_reviews="sum(reviews)")
    )
    terms_with_totals = lookup_join(term_counts, language_totals, ["language"])
    return terms_with_totals.where(
        f"reviews * {support_denominator} >= language_reviews"
    )


def growth(data: StudyData) -> DataFrame:
    """Count terms that first reach a mature interval, per collection, language and week."""
    first_mature_reviews = (
        data.reviews.where(f"ivl >= {MATURE_SECONDS}")
        .groupBy(CARD_KEY)
        .agg(*named_exprs(id="min(id)"))
    )
    week_start = F.date_sub(F.next_day(utc_date("id"), "Monday"), 7)
    cumulative_window = (
        "OVER (PARTITION BY collection_id, language ORDER BY week_start)"
    )
    return (
        first_mature_reviews.join(data.card_notes(data.note_terms), CARD_KEY)
        .groupBy(LEARNER_TERM_KEY)
        .agg(*named_exprs(id="min(id)"))
        .groupBy("collection_id", "language", week_start.alias("week_start"))
        .agg(*named_exprs(new_terms="count(*)"))
        .selectExpr("*", f"sum(new_terms) {cumulative_window} AS known_terms")
    )


def find_duplicate_notes(data: StudyData) -> DataFrame:
    """Find each learner's duplicate notes by term, marking the most reviewed as the one to keep."""
    notes = materialize(
        data.note_terms.join(
            data.counts_per_note(reviews="true"), NOTE_KEY, "left"
        ).fillna(0)
    )
    duplicate_groups = (
        notes.groupBy(LEARNER_TERM_KEY)
        .agg(
            *named_exprs(
                group_size="count(*)",
                keep_note_id="min(struct(-reviews, note_id)).note_id",
            )
        )
        .where("group_size > 1")
    )
    hot_groups = find_hot_groups(notes, LEARNER_TERM_KEY)
    return salted_join(notes, duplicate_groups, LEARNER_TERM_KEY, hot_groups).select(
        *NOTE_KEY, *TERM_KEY, "group_size", "reviews", "keep_note_id"
    )
