import zlib

import pytest

from recallhouse.llm import queries
from recallhouse.llm.corpus import read_table
from recallhouse.llm.language_id import LanguageIdentifier
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

# Synthetic languages. The first three differ by a single syllable.
COMMON = ("ka", "lo", "mi", "ten", "ru", "sa")
SYLLABLES = {
    "da": (*COMMON, "øj"),
    "nb": (*COMMON, "øy"),
    "sv": (*COMMON, "öj"),
    "ru": ("да", "не", "ко", "ри"),
    "xx": ("zu", "qi", "wo"),
}


def corpus(seeds):
    return [
        (seed, generate_text(seed, 80, SYLLABLES[lang]), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [(1, None, "aa"), (2, "123", "bb"), (3, "words", None)]
    docs = documents(spark, corpus(range(60)) + corpus([0]) * 30 + invalid_rows)
    return LanguageIdentifier.fit(docs, per_class=40)


def test_held_out_sample_accuracy(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.01", "documents")
    predictions = (
        queries.document_languages(spark, f"{data_dir}/sf0.01")
        .join(docs, "doc_id")
        .collect()
    )
    assert len(predictions) == docs.count() and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    is_correct = [row.lang_pred == row.lang for row in predictions if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_distinguishes_similar_languages_within_family(spark, identifier):
    assert identifier.votes[None].classes == ["germanic", "slavic", "xx"]
    assert identifier.votes["germanic"].weights.shape[1] == 3
    docs = documents(spark, corpus(range(100, 120)))
    assert all(
        lang == pred.lang_pred
        for lang, pred in rows(docs, "lang", identifier.identify())
    )


def test_handles_edge_case_rows(spark, identifier):
    long_text = f"{generate_text(1, 2000, SYLLABLES['xx'])} {generate_text(2, 200_000, SYLLABLES['ru'])}"
    docs = documents(
        spark,
        [*enumerate(EDGE_CASE_TEXTS), (None, long_text, "xx"), (None, long_text, "da")],
    )
    predictions = [pred for _, pred in rows(docs, "doc_id", identifier.identify())]
    assert [i for i, pred in enumerate(predictions) if pred == ("und", 0, None)] == [
        0,
        1,
        2,
        4,
    ]
    assert {pred.lang_pred for pred in predictions} <= {"und", *SYLLABLES}
    assert predictions[-1] == predictions[-2] and predictions[-1].lang_pred == "ru"
    filtered_df = identifier.keep(docs, ["ru"], min_score=0.9)
    assert filtered_df.columns == docs.columns and rows(filtered_df, "lang") == [
        ("da",),
        ("xx",),
    ]


def test_fit_handles_single_language_and_empty_corpus(spark):
    docs = documents(spark, [(1, "some words", "en"), (2, "42", "en")])
    monolingual = LanguageIdentifier.fit(docs)
    assert rows(docs, monolingual.identify()) == [
        (("en", 1, "germanic"),),
        (("und", 0, None),),
    ]
    untrained = LanguageIdentifier.fit(documents(spark, []))
    assert rows(docs, untrained.identify()["lang_pred"]) == [("und",), ("und",)]
    assert rows(untrained.keep(docs), "doc_id") == [(1,)]
    assert rows(monolingual.keep(documents(spark, []))) == []


def test_fit_rejects_oversized_model(spark):
    with pytest.raises(ValueError, match="machines"):
        LanguageIdentifier.fit(documents(spark, corpus([1])), most_machines=5)
