import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from recallhouse.language.external import ExternalDetector
from recallhouse.language.gram_detector import (
    BroadcastDetector,
    JoinDetector,
    build_ngram_detectors,
)
from recallhouse.language.labeller import LabelRules
from recallhouse.language.queries import (
    detect_note_language,
    detect_with_external_models,
)
from recallhouse.plans.conform import conform_notes
from recallhouse.settings import DETECTOR_CELLS
from tests.comparing import rows
from tests.samples import LABELLER, create_df, note, write_exports

LABELS = {
    ("gatto",): ("NULL", "NULL"),
    ("Gatto", "cat"): ("it", "gatto"),
    ("cat", "gatto"): ("NULL", "NULL"),
    ("cat", "gatto", ""): ("it", "gatto"),
    ("cat", "cat", "gatto", "x"): ("NULL", "NULL"),
    ("kot", "gatto", "x"): ("pl", "kot"),
    ("casa", "kot", "x"): ("pl", "kot"),
    ("casa", "cat", "x"): ("pt", "casa"),
    ("il gatto nero", "cat"): ("it", "il gatto nero"),
    ("il gatto è nero", "kot", "x"): ("it", "NULL"),
    ("a", "kot", "x"): ("pl", "kot"),
    ("o cão (m.)", "cat"): ("pt", "o cão "),
    (): ("NULL", "NULL"),
}


def labels(spark, notes, labeller=LABELLER, **options):
    notes_df = create_df(
        spark, "notes", [note(n, *fields) for n, fields in enumerate(notes)]
    )
    labelled = rows(
        conform_notes(notes_df, labeller, **options), "id", "language", "word"
    )
    return [row[1:] for row in labelled]


def test_uses_first_accepted_language_and_prefers_primary_detector(spark):
    assert labels(spark, LABELS) == list(LABELS.values())


def test_label_rules_and_unknown_placeholder_are_configurable(spark):
    labeller = replace(
        LABELLER, rules=LabelRules(accepted=("es", "it"), include_last_field=True)
    )
    notes = [("gatto",), ("cat", "kot", "casa"), ("kot", "x")]
    assert labels(spark, notes, labeller, unknown=None) == [
        ("it", "gatto"),
        ("es", "casa"),
        (None, None),
    ]


def reference_score(text, weights):
    padded, scores = f" {text} ", Counter()
    for _, ngram, language, weight in weights:
        occurrences = sum(
            padded.startswith(ngram, start) for start in range(len(padded))
        )
        if occurrences and len(ngram) <= 3:
            scores[language] += occurrences * weight
    return min(
        scores.items(), key=lambda item: (-item[1], item[0]), default=(None, None)
    )


@pytest.mark.parametrize(
    ("limit", "kind"), [(10_000, BroadcastDetector), (10, JoinDetector)]
)
def test_ngram_scores_match_reference_implementation(spark, configure, limit, kind):
    configure({DETECTOR_CELLS.key: limit})
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices("ab𠮷ż \0xyz", k=length))

    keys = {
        (random_text(rng.randint(2, 4)), rng.choice(["it", "pl", "PL"]))
        for _ in range(120)
    }
    weights = [
        ("primary", *key, rng.randint(-2, 2)) for key in sorted(keys | {("ż", "pl")})
    ]
    texts = [random_text(rng.randrange(6)) for _ in range(300)] + [
        random_text(30_000),
        None,
    ]
    (detector,) = build_ngram_detectors(
        create_df(spark, "detector_weights", weights), ["primary"]
    )
    assert isinstance(detector, kind)

    df = create_df(spark, {"n": "int", "text": "string"}, list(enumerate(texts)))
    predictions = rows(
        detector.judge(df, {"v": F.col("text")}), "n", "v.language", "v.score"
    )
    expected = [
        (None, None) if text is None else reference_score(text, weights)
        for text in texts
    ]
    assert [prediction[1:] for prediction in predictions] == expected


def test_text_exceeding_block_size_is_scored_in_full(spark):
    weights_df = create_df(spark, "detector_weights", [("primary", "ab", "it", 1)])
    df = create_df(spark, {"text": "string"}, [("ab",), ("ab" * 2_000_000,), ("abab",)])
    scored_df = build_ngram_detectors(weights_df)[0].judge(
        df.coalesce(1), {"v": F.col("text")}
    )
    assert rows(scored_df, "v.score") == [(1,), (2,), (2_000_000,)]


def test_detectors_too_large_to_broadcast_give_the_same_labels(
    spark, odd_folder, configure
):
    queries = (detect_note_language, detect_with_external_models)
    expected = [rows(query(spark, odd_folder)) for query in queries]
    configure({DETECTOR_CELLS.key: 1})
    assert [rows(query(spark, odd_folder)) for query in queries] == expected


def test_only_declared_fallback_errors_are_suppressed(spark, tmp_path):
    def stub_detector(lookup, suppressed=()):
        return ExternalDetector(
            lambda: lambda texts: [lookup[text] for text in texts], suppressed
        )

    def detect(*detectors):
        return rows(
            detect_with_external_models(spark, folder, detectors), "id", "language"
        )

    notes = [note(1, "gatto", ""), note(2, "kot", ""), note(3, "cat", ""), note(4)]
    folder = write_exports(tmp_path, notes=notes)
    primary = stub_detector({"gatto": "it", "cat": "en", "kot": None})
    strict = stub_detector({"kot": "pl"})
    lenient = stub_detector({"kot": "pl"}, (KeyError,))
    assert detect(primary, lenient) == [(1, "it"), (2, "pl"), (3, "NULL"), (4, "NULL")]
    for detectors in [
        (strict, lenient),
        (primary, strict),
        (primary, stub_detector({}, (OSError,))),
    ]:
        with pytest.raises(PySparkException, match="KeyError"):
            detect(*detectors)
    with pytest.raises(ValueError, match="only the fallback"):
        detect(lenient, primary)
