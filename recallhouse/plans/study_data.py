"""Access to the three raw tables and the joins that link reviews to notes.

Reviews far outnumber cards and notes, so cards are joined to notes first and reviews are shuffled
only once. Where possible, counts are pre-aggregated per card before any join.
"""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.text import as_term
from recallhouse.operators.history import WindowFeature, with_window_features
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import HotGroupFinder, HotGroups, salted_join
from recallhouse.schemas import CARD_KEY, NOTE_KEY, ROW_KEY, UNKNOWN
from recallhouse.storage.scratch import materialize


class HotKeys:
    """Card and note keys with too many rows for one task, detected lazily and cached."""

    def __init__(self, reviews: DataFrame, cards: DataFrame):
        self._reviews = reviews
        self._cards = cards

    @cached_property
    def review_count(self) -> int:
        return self._reviews.count()

    @cached_property
    def finder(self) -> HotGroupFinder:
        collection_id_dfs = [
            df.select("collection_id") for df in (self._reviews, self._cards)
        ]
        return HotGroupFinder(union_by_name(collection_id_dfs))

    @cached_property
    def cards(self) -> HotGroups | None:
        """Hot card keys by review count."""
        return self.finder.groups(self._reviews, CARD_KEY)

    @cached_property
    def notes(self) -> HotGroups | None:
        """Hot note keys by review count."""
        counts_per_card = self._reviews.groupBy(
            "collection_id", *named_exprs(id="card_id")
        ).count()
        return self.finder.groups(
            counts_per_card.join(self._cards, ROW_KEY), NOTE_KEY, size="count"
        )

    @cached_property
    def notes_by_cards(self) -> HotGroups | None:
        """Hot note keys by card count."""
        return self.finder.groups(self._cards, NOTE_KEY)


class StudyData:
    """Reviews, cards and notes in the warehouse's raw schemas.

    ``label`` converts ``notes`` to the raw schema and only runs when words or languages are needed.
    ``within`` is a superset of this data that is cheaper to count; its hot keys are reused.
    """

    def __init__(
        self,
        reviews: DataFrame,
        cards: DataFrame,
        notes: DataFrame,
        label: Callable[[DataFrame], DataFrame] = lambda notes: notes,
        within: "StudyData | None" = None,
    ):
        self.reviews = reviews
        self.cards = cards
        self._notes = notes
        self._label = label
        self.hot = within.hot if within else HotKeys(reviews, cards)

    @cached_property
    def notes(self) -> DataFrame:
        return self._label(self._notes)

    @property
    def tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.reviews, self.cards, self.notes

    @cached_property
    def note_ids(self) -> DataFrame:
        return self._notes.selectExpr("collection_id", "id AS note_id")

    @cached_property
    def note_labels(self) -> DataFrame:
        return self.notes.selectExpr(
            "collection_id", "id AS note_id", "word", "language"
        )

    @cached_property
    def note_terms(self) -> DataFrame:
        """Notes that have a word, with the word normalized as ``term`` for comparison."""
        notes_with_word = self.note_labels.where(f"word != '{UNKNOWN}'")
        return notes_with_word.select(
            *NOTE_KEY, "language", as_term("word").alias("term")
        )

    @cached_property
    def card_links(self) -> DataFrame:
        """Card-to-note id mapping, including cards whose note does not exist."""
        return self.cards.selectExpr("collection_id", "id AS card_id", "note_id")

    def join_by_note(
        self, cards: DataFrame, notes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join card-level rows to note-level rows, salting hot note keys."""
        return salted_join(cards, notes, NOTE_KEY, self.hot.notes_by_cards, how)

    def join_by_card(self, cards: DataFrame, how: str = "inner") -> DataFrame:
        """Join the reviews to card-level rows, salting hot card keys."""
        return salted_join(self.reviews, cards, CARD_KEY, self.hot.cards, how)

    def card_notes(self, notes: DataFrame) -> DataFrame:
        """Return the cards that belong to ``notes``, enriched with any additional note columns."""
        if notes.columns == NOTE_KEY:
            return self.join_by_note(self.card_links, notes, "left_semi")
        # Spark estimates a join's size as the product of its inputs, so it would broadcast the
        # reviews in preference to this result. Materializing gives it accurate size statistics.
        return materialize(self.join_by_note(self.card_links, notes))

    def counts_per_note(self, **conditions: str) -> DataFrame:
        """Count the reviews matching each condition, per note referenced by a reviewed card."""
        count_exprs = {
            name: f"count_if({condition})" for name, condition in conditions.items()
        }
        return (
            self.reviews.groupBy(CARD_KEY)
            .agg(*named_exprs(**count_exprs))
            .join(self.card_links, CARD_KEY)
            .groupBy(NOTE_KEY)
            .agg(*named_exprs(**{name: f"sum({name})" for name in conditions}))
        )

    def note_history(self, notes: DataFrame, **features: WindowFeature) -> DataFrame:
        """Return the reviews of ``notes`` with window features per note, across all its cards."""
        reviews = self.join_by_card(self.card_notes(notes))
        return with_window_features(reviews, NOTE_KEY, ["id"], features, self.hot.notes)


def card_history(reviews: DataFrame, **features: WindowFeature) -> DataFrame:
    """Return reviews that have a ``card_id``, with window features computed per card."""
    reviews = reviews.where("card_id IS NOT NULL")
    hot_cards = HotGroupFinder(reviews).groups(reviews, CARD_KEY)
    return with_window_features(reviews, CARD_KEY, ["id"], features, hot_cards)
