"""Determine which part of the report a batch of changed rows can affect."""

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.key_set import KeySet
from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import CARD_KEY, NOTE_KEY, ROW_KEY
from recallhouse.storage.scratch import materialize


def _get_row_versions(changes: DataFrame, versions: DataFrame) -> DataFrame:
    return KeySet(changes.select(ROW_KEY)).split(versions)[0]


def _get_changed_values(
    changes: DataFrame, versions: DataFrame, columns: str
) -> DataFrame:
    """Return all past and current values of ``columns`` for rows that are new or changed in them."""
    agg_exprs = named_exprs(
        states=f"collect_set(struct({columns}))", deliveries="collect_set(struct(seq))"
    )
    return (
        _get_row_versions(changes, versions)
        .groupBy(ROW_KEY)
        .agg(*agg_exprs)
        .where("size(states) > 1 OR size(deliveries) = 1")
        .selectExpr(*ROW_KEY, "inline(states)")
    )


def find_affected_notes(changes: StudyData, versions: StudyData) -> DataFrame:
    """Return the materialized keys of notes whose report rows may be affected by ``changes``.

    ``versions`` holds the before and after image of every row, distinguished by ``seq``; older or
    duplicate versions are harmless. Card updates that keep the same note are ignored, as are note
    updates that keep the same word and language.
    """
    reviewed_card_keys = (
        _get_row_versions(changes.reviews, versions.reviews).select(CARD_KEY).distinct()
    )
    reviewed_cards, _ = KeySet(materialize(reviewed_card_keys)).split(
        versions.card_links
    )
    relinked_cards = _get_changed_values(changes.cards, versions.cards, "note_id")
    relabelled_notes = _get_changed_values(
        changes.notes, versions.notes, "word, language"
    )
    dfs = (
        reviewed_cards,
        relinked_cards,
        relabelled_notes.withColumnRenamed("id", "note_id"),
    )
    return materialize(
        union_by_name(df.select(NOTE_KEY) for df in dfs).dropna().distinct()
    )


def get_note_reviews_and_cards(
    data: StudyData, notes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the given notes' reviews and labelled cards. Only the reviews may include false positives."""
    note_keys = KeySet(notes)
    links = note_keys.sift(data.card_links)[0]
    labels = note_keys.split(data.note_labels)[0]
    cards = materialize(data.join_by_note(links, labels))
    return KeySet(cards.select(CARD_KEY)).sift(data.reviews)[0], cards
