import pytest
from pyspark.sql import functions as F

from recallhouse.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    cluster_by_similarity,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    create_df,
    generate_text,
    shingles,
)


def test_estimated_similarity_approximates_jaccard(spark):
    base_text = generate_text(1, 400)
    long_text = generate_text(2, 100_000)
    pairs = [
        (base_text, replace_words(base_text, edits, edits))
        for edits in range(0, 120, 6)
    ]
    pairs += [
        (base_text, generate_text(3, 400)),
        (long_text, f"{long_text} {generate_text(4, 100_000)}"),
    ]
    pairs_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    actual = rows(
        pairs_df, "n", estimate_similarity(fingerprint("a"), fingerprint("b"))
    )
    for (_, estimate), pair in zip(actual, pairs, strict=True):
        a, b = (shingles(text, 5) for text in pair)
        assert estimate == pytest.approx(len(a & b) / len(a | b), abs=0.13)
    assert actual[0][1] == 1


def test_equal_texts_have_equal_fingerprints(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS * 2))
    fingerprints = [value for _, value in rows(docs, "doc_id", fingerprint("text"))]
    assert fingerprints[: len(EDGE_CASE_TEXTS)] == fingerprints[len(EDGE_CASE_TEXTS) :]
    assert (
        len(set(fingerprints[:3])) == 1
        and len(set(fingerprints)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert {len(value) for value in fingerprints} == {512}
    assert rows(
        spark.range(1),
        estimate_similarity(F.lit(fingerprints[0]), F.lit(None).cast("string")),
    ) == [(None,)]


def test_clusters_match_brute_force(spark):
    texts = [
        replace_words(generate_text(n % 12, 150), n, n % 5) for n in range(100)
    ] + EDGE_CASE_TEXTS * 2
    texts_by_id = dict(enumerate(texts))
    expected = brute_force_components(texts_by_id, 5)
    docs = documents(spark, [*texts_by_id.items(), (0, texts[0]), (None, texts[60])])
    assert rows(cluster_by_similarity(docs)) == [
        (0, 0),
        *expected.items(),
        (None, expected[60]),
    ]


def test_handles_empty_table(spark):
    assert rows(documents(spark, []), fingerprint("text")) == []
    assert rows(cluster_by_similarity(documents(spark, []))) == []
