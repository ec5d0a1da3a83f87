"""Conform source rows to the warehouse's column names and units, preserving all rows and nulls.

Columns outside the source schema, such as a feed's ``seq``, are passed through.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.units import interval_seconds, millis_to_seconds, steps_left
from recallhouse.language.labeller import NoteLabeller
from recallhouse.schemas import CARDS, NOTES, REVIEWS, UNKNOWN, Entity


def _raw_columns(
    entity: Entity, source_df: DataFrame, **derived: Column
) -> list[Column | str]:
    passthrough_columns = [
        column for column in source_df.columns if column not in entity.source
    ]
    entity_columns = [
        derived[name].alias(name) if name in derived else name for name in entity.raw
    ]
    return passthrough_columns + entity_columns


def conform_reviews(reviews: DataFrame) -> DataFrame:
    """Convert intervals and answer times to seconds, and derive the review timestamp from the id."""
    return reviews.select(
        _raw_columns(
            REVIEWS,
            reviews,
            card_id=F.col("cid"),
            ivl=interval_seconds("ivl"),
            lastivl=interval_seconds("lastivl"),
            time=millis_to_seconds("time"),
            review_date=F.timestamp_millis("id"),
        )
    )


def conform_cards(cards: DataFrame) -> DataFrame:
    """Convert the interval to seconds and unpack the remaining learning steps."""
    return cards.select(
        _raw_columns(
            CARDS,
            cards,
            note_id=F.col("nid"),
            modif_date=F.col("mod"),
            interval=interval_seconds("ivl"),
            reps_left=steps_left("left_packed"),
        )
    )


def conform_notes(
    notes: DataFrame, labeller: NoteLabeller, unknown: str | None = UNKNOWN
) -> DataFrame:
    """Replace the note text with the studied word and its language, defaulting to ``unknown``."""
    return labeller.label(notes).select(
        _raw_columns(
            NOTES,
            notes,
            modif_date=F.col("mod"),
            word=F.coalesce("word", F.lit(unknown)),
            language=F.coalesce("language", F.lit(unknown)),
        )
    )


def conform(
    entity: Entity, df: DataFrame, labeller: NoteLabeller | None = None
) -> DataFrame:
    """Conform the rows of any of the three tables. Only notes need the labeller."""
    if entity is NOTES:
        return conform_notes(df, labeller)
    return conform_reviews(df) if entity is REVIEWS else conform_cards(df)
