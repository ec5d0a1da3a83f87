"""Note text and language detection queries. Each one reads a folder of exports."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.language import fields, quality, training
from recallhouse.language.external import build_ngram_model_detector
from recallhouse.language.gram_detector import (
    ROLES,
    build_ngram_detectors,
    load_pretrained_labeller,
)
from recallhouse.language.labeller import Detector, LabelRules, NoteLabeller
from recallhouse.plans.conform import conform_notes
from recallhouse.plans.inputs import read_study_data
from recallhouse.session import run_concurrently
from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import Scratch

EXTENDED_RULES = LabelRules(
    accepted=("pt", "pl", "it", "es", "de"), include_last_field=True
)


def clean_note_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Strip markup, annotations, digits and symbols from each note field and count its words."""
    return fields.cleaned_fields(Exports(spark, folder).read_spread("notes"))


def strip_html_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Strip HTML tags from each note field, leaving all other text unchanged."""
    return fields.plain_fields(Exports(spark, folder).read("notes"))


def candidate_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate fields for language detection and whether each has enough text."""
    return fields.examined_fields(Exports(spark, folder).read_spread("notes"))


def detect_field_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each detector's predicted language and score for every eligible field."""
    exports = Exports(spark, folder)
    candidates = fields.examined_fields(exports.read_spread("notes"))
    return fields.predict_with_both_detectors(
        candidates, load_pretrained_labeller(exports)
    ).selectExpr(
        *fields.FIELD_KEY,
        "detector",
        "verdict.language",
        "bigint(verdict.score) AS score",
    )


def detect_note_language(spark: SparkSession, folder: str) -> DataFrame:
    """Return each note's studied language and word, with the source detector and field position."""
    exports = Exports(spark, folder)
    labelled = load_pretrained_labeller(exports).label(exports.read_spread("notes"))
    return labelled.selectExpr(
        "collection_id", "id AS note_id", "language", "word", "detector", "position"
    )


def relabel_notes(
    spark: SparkSession, folder: str, rules: LabelRules = EXTENDED_RULES
) -> DataFrame:
    """Return notes whose label changes under ``rules`` (default: more languages, one more field)."""
    exports = Exports(spark, folder)
    current = load_pretrained_labeller(exports)
    proposed = replace(current, rules=rules)
    return quality.label_changes(exports.read_spread("notes"), current, proposed)


def language_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report note and review label coverage per collection, with reasons for missing labels."""
    exports = Exports(spark, folder)
    review_counts = read_study_data(spark, folder).counts_per_note(reviews="true")
    return quality.label_coverage(
        exports.read_spread("notes"), review_counts, load_pretrained_labeller(exports)
    )


def evaluate_detectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pretrained detectors' confusion matrix, recall and precision on labelled data."""
    exports = Exports(spark, folder)
    return quality.confusion_matrix(
        exports.read_spread("language_samples"), load_pretrained_labeller(exports)
    )


def detect_with_external_models(
    spark: SparkSession, folder: str, detectors: tuple[Detector, Detector] | None = None
) -> DataFrame:
    """Label the raw notes with caller-supplied primary and fallback models.

    Defaults to the pretrained detectors, wrapped as external models regardless of their size.
    """
    exports = Exports(spark, folder)

    def build_default_detector(role: str) -> Detector:
        weights = exports.read("detector_weights").where(f"detector = '{role}'")
        return build_ngram_model_detector(
            weights, f"{Scratch(spark).location}/{role}.npz"
        )

    primary, fallback = detectors or run_concurrently(
        spark, build_default_detector, ROLES
    )
    return conform_notes(exports.read_spread("notes"), NoteLabeller(primary, fallback))


def _read_samples(spark: SparkSession, folder: str, held_out: bool) -> DataFrame:
    return training.prepare_samples(
        Exports(spark, folder).read_spread("language_samples"), held_out
    )


def _predict_held_out(
    weights: DataFrame, role: str, folder: str, score_field: str
) -> DataFrame:
    (detector,) = build_ngram_detectors(weights, [role])
    held_out = _read_samples(weights.sparkSession, folder, held_out=True)
    return detector.judge(held_out, {"verdict": F.col("cleaned")}).selectExpr(
        "sample_id", "label", "verdict.language AS predicted", f"verdict.{score_field}"
    )


def train_primary_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the primary detector, reload it, and label the held-out phrases."""
    table = training.weights_table(spark, Scratch(spark).location)
    table.replace(training.fit_classifier(_read_samples(spark, folder, held_out=False)))
    return _predict_held_out(table.read(), "primary", folder, "confidence")


def fit_fallback_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute and store the character n-gram frequencies of each language."""
    table = training.profiles_table(spark, Scratch(spark).location)
    table.replace(training.fit_profiles(_read_samples(spark, folder, held_out=False)))
    return table.read()


def score_fallback_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Label the held-out phrases deterministically using the fitted profiles."""
    profiles = training.fit_profiles(_read_samples(spark, folder, held_out=False))
    return _predict_held_out(
        training.profile_weights(profiles), "fallback", folder, "score"
    )


def learned_note_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train both detectors on the folder's labelled phrases and use them to label the raw notes."""
    exports = Exports(spark, folder)
    model_dir = Scratch(spark).location
    training.train_detectors(exports.read_spread("language_samples"), model_dir)
    return conform_notes(
        exports.read_spread("notes"), training.load_trained_labeller(spark, model_dir)
    )
