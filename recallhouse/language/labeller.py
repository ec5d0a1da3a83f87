"""Label each note with a word and language using a primary and a fallback detector.

Labelling is a row-wise transformation that needs no key, shuffle or join.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.text import (
    clean_text,
    has_enough_text,
    split_fields,
    word_count,
)


class Detector(Protocol):
    """Interface for language detectors."""

    def judge(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        """Add a prediction column for each name in ``texts``: a struct with a ``language`` field.

        The language is null if the text is null or the detector makes no prediction.
        """


@dataclass(frozen=True)
class LabelRules:
    """Rules for which note fields are examined and which predictions are accepted."""

    # The studied languages. Any other prediction is not a match, even if one of these scored close.
    accepted: tuple[str, ...] = ("pt", "pl", "it")
    # Only the leading fields are examined. The last of those is excluded by default because it
    # usually holds the translation or an example.
    leading_fields: int = 3
    include_last_field: bool = False
    # Maximum word count. A longer match is a sentence, which gives the note a language but no word.
    most_words: int = 3

    def __post_init__(self):
        if not self.positions:
            raise ValueError("these rules leave no field to examine")

    @property
    def skipped_fields(self) -> int:
        return 0 if self.include_last_field else 1

    @property
    def positions(self) -> range:
        return range(self.leading_fields - self.skipped_fields)

    def examined_fields(self, text: str) -> Column:
        """Return the array of note fields used for language detection."""
        fields = split_fields(text, self.leading_fields + 1)
        leading_count = F.least(F.array_size(fields), F.lit(self.leading_fields))
        return F.slice(fields, 1, leading_count - self.skipped_fields)


@dataclass(frozen=True)
class NoteLabeller:
    """Tries the primary detector on each examined field in order, then the fallback."""

    primary: Detector
    fallback: Detector
    rules: LabelRules = LabelRules()

    def __post_init__(self):
        if getattr(self.primary, "no_answer", ()):
            raise ValueError(
                "only the fallback detector may take an error for no answer"
            )

    def label(self, notes: DataFrame) -> DataFrame:
        """Add the first match in ``flds`` as ``language``, ``word``, ``detector`` and ``position``.

        All four are null without a match. ``has_text`` is true if any field was long enough to score.
        """
        texts = [f"_text{position}" for position in self.rules.positions]
        df = (
            notes.withColumn("_fields", self.rules.examined_fields("flds"))
            .withColumns(
                {text: clean_text(F.get("_fields", n)) for n, text in enumerate(texts)}
            )
            .withColumns(
                {text: F.when(has_enough_text(text), F.col(text)) for text in texts}
            )
        )
        df = self._attempt(df, "primary", self.primary, texts)
        unmatched = [f"if(_primary IS NULL, {text}, NULL)" for text in texts]
        df = self._attempt(df, "fallback", self.fallback, unmatched)
        is_word = word_count("_match.text") <= self.rules.most_words
        return df.withColumn("_match", F.coalesce("_primary", "_fallback")).select(
            *notes.columns,
            "_match.language",
            F.when(is_word, F.col("_match.text")).alias("word"),
            "_match.detector",
            "_match.position",
            F.expr(f"coalesce({', '.join(texts)}) IS NOT NULL AS has_text"),
        )

    def _attempt(
        self, df: DataFrame, name: str, detector: Detector, texts: list[str]
    ) -> DataFrame:
        """Add a ``_<name>`` column with the detector's first accepted prediction, or null."""
        scored = detector.judge(
            df, {f"_{name}{n}": F.expr(text) for n, text in enumerate(texts)}
        )
        matches = [
            F.when(
                F.col(f"_{name}{n}.language").isin(*self.rules.accepted),
                F.expr(
                    f"struct(_{name}{n}.language AS language, _text{n} AS text,"
                    f" '{name}' AS detector, {n} AS position)"
                ),
            )
            for n in self.rules.positions
        ]
        return scored.withColumn(f"_{name}", F.coalesce(*matches))
