"""Labelling quality metrics: accuracy, coverage, and the impact of rule changes."""

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.text import clean_text, split_fields, word_count
from recallhouse.language.fields import predict_with_both_detectors
from recallhouse.language.labeller import NoteLabeller
from recallhouse.schemas import NOTE_KEY, UNKNOWN


def confusion_matrix(samples: DataFrame, labeller: NoteLabeller) -> DataFrame:
    """Count each detector's predictions on labelled phrases by true and predicted language.

    On the diagonal, ``share_of_label`` is the recall and ``share_of_predicted`` the precision.
    """
    phrases = samples.where("label IS NOT NULL").select(
        "label", clean_text("phrase").alias("cleaned")
    )
    short_count_expr = f"count_if(words <= {labeller.rules.most_words})"
    counts = (
        predict_with_both_detectors(
            phrases.withColumn("words", word_count("cleaned")), labeller
        )
        .groupBy(
            "detector",
            "label",
            *named_exprs(predicted=f"nvl(verdict.language, '{UNKNOWN}')"),
        )
        .agg(*named_exprs(samples="count(*)", short_samples=short_count_expr))
    )
    return counts.selectExpr(
        "*",
        "samples / sum(samples) OVER (PARTITION BY detector, label) AS share_of_label",
        "samples / sum(samples) OVER (PARTITION BY detector, predicted) AS share_of_predicted",
    )


def label_coverage(
    notes: DataFrame, review_counts: DataFrame, labeller: NoteLabeller
) -> DataFrame:
    """Count notes and reviews per collection, by detector or by the reason for having no label."""
    outcomes = (
        labeller.label(notes.withColumn("fields", split_fields("flds", 2)))
        .select(
            "collection_id",
            *named_exprs(
                note_id="id",
                is_sentence="language IS NOT NULL AND word IS NULL",
                outcome=f"""CASE
                    WHEN detector IS NOT NULL THEN detector
                    WHEN has_text THEN 'other_language'
                    WHEN array_size(fields) > {labeller.rules.skipped_fields} THEN 'no_text'
                    ELSE 'no_fields' END""",
            ),
        )
        .join(review_counts, NOTE_KEY, "left")
        .groupBy("collection_id", "outcome")
        .agg(
            *named_exprs(
                notes="count(*)",
                sentences="count_if(is_sentence)",
                reviews="sum(nvl(reviews, 0))",
            )
        )
    )
    return outcomes.selectExpr(
        "*", "notes / sum(notes) OVER (PARTITION BY collection_id) AS share"
    )


def label_changes(notes: DataFrame, old: NoteLabeller, new: NoteLabeller) -> DataFrame:
    """Return the notes whose language or word differs between two labellers, with both results."""
    old_labels = old.label(notes).selectExpr(
        "collection_id",
        "id AS note_id",
        "flds",
        "language AS old_language",
        "word AS old_word",
    )
    output_columns = [column for column in old_labels.columns if column != "flds"]
    return (
        new.label(old_labels)
        .where("NOT (old_language <=> language AND old_word <=> word)")
        .selectExpr(*output_columns, "language AS new_language", "word AS new_word")
    )
