import numpy as np
import pyarrow as pa
import pytest

from recallhouse.llm import queries
from recallhouse.llm.corpus import read_table
from recallhouse.llm.quality import (
    ImportanceModel,
    SampleRule,
    hashed_ngrams,
    keep_resampled,
    resample,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
)

# Synthetic clean documents and low-quality variants generated for these tests.
CLEAN_DOCS = [(n, generate_text(n, 150)) for n in range(100, 160)]
JUNK_DOCS = [
    (n, generate_text(n, 150).upper().replace(" ", "!! ")) for n in range(200, 210)
]
JUNK_DOCS += [(n, "kalo " * 150) for n in range(210, 215)]


def test_resampling_matches_held_out_labels(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs_df, labels_df = (
        read_table(spark, folder, name) for name in ("documents", "labels")
    )
    target_df = docs_df.join(
        labels_df.where("quality = 1 AND doc_id % 2 = 0"), "doc_id"
    )
    for scored_df in (
        resample(docs_df, target_df),
        queries.quality_resampling(spark, folder),
    ):
        held_out = scored_df.join(
            labels_df.where("doc_id % 2 = 1"), "doc_id"
        ).toPandas()
        keep_rates = held_out.groupby("quality").kept.mean()
        assert keep_rates[1] > 0.98 and keep_rates[0] < 0.05


def test_target_distribution_is_normalized(spark):
    model = ImportanceModel.fit(
        documents(spark, CLEAN_DOCS + JUNK_DOCS), documents(spark, CLEAN_DOCS[:20]), 0.5
    )
    buckets = hashed_ngrams(pa.array(text for _, text in CLEAN_DOCS + JUNK_DOCS)).values
    assert np.exp(model.log_ratios[buckets]).mean() == pytest.approx(1)


def test_resample_selects_gumbel_top_k(spark):
    docs_df = documents(spark, [(n, generate_text(n, 5)) for n in range(3000)])
    rule = SampleRule(k=700)
    ranked_rows = rows(
        resample(docs_df, docs_df.limit(0), rule),
        "rank",
        "sampling_key",
        "log_weight",
        "kept",
    )
    ranks, keys, weights, keep_mask = map(np.array, zip(*ranked_rows))
    assert ranks.tolist() == list(range(1, 3001)) and (np.diff(keys) <= 0).all()
    assert keep_mask.tolist() == [True] * 700 + [False] * 2300 and not weights.any()
    assert keys.mean() == pytest.approx(np.euler_gamma, abs=0.08)
    assert keys.var() == pytest.approx(np.pi**2 / 6, abs=0.25)
    repartitioned_df = resample(docs_df.repartition(5), docs_df.limit(0), rule)
    assert (
        rows(repartitioned_df, "rank", "sampling_key", "log_weight", "kept")
        == ranked_rows
    )


def test_keeps_clean_text_regardless_of_duplicate_count(spark):
    duplicates = [(n, generate_text(0, 150)) for n in range(40)]
    scored_df = resample(
        documents(spark, duplicates + CLEAN_DOCS + JUNK_DOCS),
        documents(spark, CLEAN_DOCS[:30]),
    )
    assert rows(scored_df.where("kept"), "doc_id") == [
        (n,) for n, _ in duplicates + CLEAN_DOCS
    ]


def test_per_word_scoring_rejects_short_and_long_junk(spark):
    short_docs = [(300, generate_text(300, 12)), (301, generate_text(301, 1))]
    docs_df = documents(
        spark, CLEAN_DOCS + JUNK_DOCS + short_docs + [(302, "kalo " * 10)]
    )
    scored_df = resample(docs_df, documents(spark, CLEAN_DOCS[:40]))
    assert rows(scored_df.where("kept"), "doc_id") == [
        (n,) for n, _ in CLEAN_DOCS + short_docs
    ]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("k", [0, 31])
def test_filter_returns_exact_sample_without_shuffling_text(spark, k):
    docs_df = documents(spark, CLEAN_DOCS + JUNK_DOCS)
    target_df = documents(spark, CLEAN_DOCS[:20])
    filtered_df = keep_resampled(docs_df, target_df, SampleRule(k=k))
    assert get_executed_plan(filtered_df).count("Exchange") <= get_executed_plan(
        docs_df
    ).count("Exchange")
    sample = rows(resample(docs_df, target_df, SampleRule(k=k)).where("kept"), "doc_id")
    assert rows(filtered_df, "doc_id") == sample and len(sample) == k


def test_filter_handles_edge_case_rows(spark):
    clean_rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (None, generate_text(1, 150)),
        (300, generate_text(2, 100_000)),
    ]
    junk_rows = [
        *JUNK_DOCS,
        (None, JUNK_DOCS[0][1]),
        (100, JUNK_DOCS[0][1]),
        *enumerate(EDGE_CASE_TEXTS[:3]),
    ]
    docs_df = documents(spark, clean_rows + junk_rows)
    filtered_df = keep_resampled(docs_df, documents(spark, CLEAN_DOCS[:40]))
    assert filtered_df.columns == docs_df.columns
    assert sorted(rows(filtered_df, "doc_id", "text"), key=repr) == sorted(
        clean_rows, key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(resample(documents(spark, []), documents(spark, CLEAN_DOCS))) == []
