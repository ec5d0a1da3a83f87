import pytest

from recallhouse.language import training
from recallhouse.language.queries import (
    learned_note_languages,
    score_fallback_detector,
    train_primary_detector,
)
from recallhouse.plans.queries import transform_notes
from tests.comparing import rows
from tests.samples import create_df, note, write_exports

TRAINING = [
    (1, "gatto", "it", False),
    (2, "<b>gatta</b>", "it", False),
    (3, "żaba", "pl", False),
    (4, "żabka", "pl", False),
    (5, None, "pt", False),
    (6, "ação", None, False),
    (7, "1 a", "pt", False),
]


@pytest.mark.parametrize("query", [train_primary_detector, score_fallback_detector])
def test_held_out_accuracy(spark, data_dir, query):
    predictions = query(spark, f"{data_dir}/sf0.01").toPandas()
    assert (predictions.predicted == predictions.label).mean() >= 0.9


def test_trained_detectors_mostly_agree_with_pretrained_detectors(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    join_keys = ["collection_id", "id"]
    predictions = learned_note_languages(spark, folder).toPandas()
    merged = predictions.merge(
        transform_notes(spark, folder).toPandas(), "outer", join_keys, validate="1:1"
    )
    assert (merged.language_x == merged.language_y).mean() >= 0.85
    assert set(predictions.word[predictions.language == "NULL"]) == {"NULL"}


def test_held_out_samples_do_not_leak_into_training(spark, tmp_path):
    held_out = [
        (10, "gatti", "it", True),
        (11, "Żab!", "pl", True),
        (12, "ψψ", "el", True),
    ]
    mislabelled = [(n, "gatti", "pl", True) for n in range(20, 40)]
    baseline_rows, noisy_rows = (
        rows(
            train_primary_detector(
                spark, write_exports(tmp_path / name, language_samples=samples)
            )
        )
        for name, samples in (
            ("a", TRAINING + held_out),
            ("b", TRAINING + held_out + mislabelled),
        )
    )
    assert [row[2] for row in baseline_rows[:2]] == ["it", "pl"]
    for baseline_row, noisy_row in zip(baseline_rows, noisy_rows):
        assert baseline_row == pytest.approx(noisy_row)
        assert baseline_row[2] in ("it", "pl") and 0.5 <= baseline_row[3] <= 1


@pytest.mark.parametrize("coefficients", [training.MOST_COEFFICIENTS, 8])
def test_single_occurrence_ngrams_have_nonzero_weights(
    spark, monkeypatch, coefficients
):
    monkeypatch.setattr(training, "MOST_COEFFICIENTS", coefficients)
    phrases_df = create_df(
        spark, {"label": "string", "cleaned": "string"}, [("it", "ab"), ("pl", "ż")]
    )
    weights_df = training.fit_classifier(phrases_df).where(
        "language = 'pl' AND weight != 0"
    )
    ngram_weights = dict(rows(weights_df, "gram", "weight"))
    assert set(ngram_weights) >= {
        "a",
        "b",
        " a",
        "ab",
        "b ",
        " ab",
        "ab ",
        "ż",
        " ż",
        "ż ",
        " ż ",
    }
    assert coefficients == 8 or ngram_weights["ż"] > 0 > ngram_weights["ab"]


@pytest.mark.parametrize(("known", "expected"), [(0, (None, None)), (1, ("it", 1.0))])
def test_classifier_handles_zero_or_one_training_language(
    spark, tmp_path, known, expected
):
    folder = write_exports(
        tmp_path, language_samples=[*TRAINING[:known], (9, "kot", "pl", True)]
    )
    assert rows(train_primary_detector(spark, folder)) == [(9, "pl", *expected)]


def test_trained_detectors_label_edge_case_notes(spark, tmp_path):
    notes = [
        note(1, "Gatto", ""),
        note(2, "żaba i żabka żaba", ""),
        note(3, "gatto"),
        note(4),
    ]
    folder = write_exports(tmp_path, notes=notes, language_samples=TRAINING)
    assert rows(learned_note_languages(spark, folder), "id", "language", "word") == [
        (1, "it", "gatto"),
        (2, "pl", "NULL"),
        (3, "NULL", "NULL"),
        (4, "NULL", "NULL"),
    ]
