"""Explode notes into one row per field to inspect text cleaning and detector predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions import text
from recallhouse.language.labeller import LabelRules, NoteLabeller

FIELD_KEY = ["collection_id", "note_id", "position"]


def _explode_fields(notes: DataFrame, fields: Column) -> DataFrame:
    return notes.select("collection_id", "id", F.posexplode(fields)).toDF(
        *FIELD_KEY, "field"
    )


def _with_cleaned_text(fields: DataFrame) -> DataFrame:
    cleaned = fields.select(*FIELD_KEY, text.clean_text("field").alias("cleaned"))
    return cleaned.withColumn("word_count", text.word_count("cleaned"))


def plain_fields(notes: DataFrame) -> DataFrame:
    """Return every field with its HTML tags removed."""
    fields = _explode_fields(notes, text.split_fields("flds"))
    return fields.select(*FIELD_KEY, text.strip_html_tags("field").alias("plain_text"))


def cleaned_fields(notes: DataFrame) -> DataFrame:
    """Return the cleaned text and word count of every field."""
    return _with_cleaned_text(_explode_fields(notes, text.split_fields("flds")))


def examined_fields(notes: DataFrame, rules: LabelRules = LabelRules()) -> DataFrame:
    """Return the cleaned fields used for labelling; only ``eligible`` ones reach a detector."""
    return _with_cleaned_text(
        _explode_fields(notes, rules.examined_fields("flds"))
    ).withColumns(
        {
            "eligible": text.has_enough_text("cleaned"),
            "is_sentence": F.col("word_count") > rules.most_words,
        }
    )


def predict_with_both_detectors(df: DataFrame, labeller: NoteLabeller) -> DataFrame:
    """Return one prediction row per detector for each input row with enough ``cleaned`` text."""
    cleaned = F.col("cleaned")
    scored = labeller.primary.judge(df, {"_primary": cleaned})
    scored = labeller.fallback.judge(scored, {"_fallback": cleaned})
    unpivot_expr = (
        "stack(2, 'primary', _primary, 'fallback', _fallback) AS (detector, verdict)"
    )
    return scored.where(text.has_enough_text(cleaned)).selectExpr(
        *df.columns, unpivot_expr
    )
