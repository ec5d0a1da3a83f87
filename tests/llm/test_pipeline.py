import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from recallhouse.llm.corpus import TABLES
from recallhouse.storage.scratch import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    brute_force_components,
    documents,
    replace_words,
    create_df,
    generate_text,
)

OTHER_SYLLABLES = ("zu", "qi", "wo", "é", "py", "gh")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, 1, 0) for n in range(0, 60, 3)] + [
        (0, 1, 0),
        (1, None, None),
        (None, 1, 0),
    ]
    for name, table_rows in {
        "labels": labels,
        "benchmark": [(1, generate_text(999, 30))],
    }.items():
        create_df(spark, table_rows, TABLES[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_drops_expected_documents(spark, folder):
    # Synthetic text in two languages, plus low-quality, duplicate and contaminated documents.
    clean_rows = [(n, generate_text(n, 150), "en") for n in range(40)]
    clean_rows += [
        (n, generate_text(n, 150, OTHER_SYLLABLES), "fr") for n in range(40, 60)
    ]
    clean_rows += [
        (60, generate_text(60, 30_000), None),
        (None, generate_text(61, 150), "en"),
    ]
    dropped_by_stage = [
        [(100, None, "en"), (101, "", None), (102, "12 34", "fr")],
        [
            (n, generate_text(n, 400).upper().replace(" ", "!! "), "en")
            for n in range(110, 116)
        ],
        [
            clean_rows[0],
            (120, clean_rows[1][1], "en"),
            (121, replace_words(clean_rows[2][1], 0, 1), "en"),
        ],
        [(130, f"{generate_text(130, 90)} {generate_text(999, 30)}", "en")],
    ]
    docs = documents(
        spark, clean_rows + [doc for dropped in dropped_by_stage for doc in dropped]
    )
    columns = docs.columns
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES, 1):
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, folder))
        expected = clean_rows + [
            doc for dropped in dropped_by_stage[stage_number:] for doc in dropped
        ]
        assert sorted(rows(docs, "doc_id"), key=repr) == sorted(
            (doc[:1] for doc in expected), key=repr
        )
    assert docs.where("lossless AND n_pieces > 0").count() == len(clean_rows)


def test_every_stage_handles_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert rows(stage(spark, documents(spark, []), folder)) == []


def test_pipeline_deduplicates_and_filters_sample_corpus(spark, data_dir):
    docs, labels, benchmark = (
        pq.read_table(f"{data_dir}/sf0.001/{name}.parquet").to_pydict()
        for name in ("documents", "labels", "benchmark")
    )
    texts_by_id = dict(zip(docs["doc_id"], docs["text"]))
    components = brute_force_components(texts_by_id, 5)
    contaminated_ids = {
        n
        for n, text in texts_by_id.items()
        if any(item in text for item in benchmark["text"])
    }
    high_quality_ids = {
        n for n, quality in zip(labels["doc_id"], labels["quality"]) if quality
    }
    output_ids = {
        n for n, in rows(corpus_pipeline.run(spark, f"{data_dir}/sf0.001"), "doc_id")
    }
    assert len({components[n] for n in output_ids}) == len(output_ids)
    assert not output_ids & (
        contaminated_ids | set(labels["doc_id"]) - high_quality_ids
    )
    expected_ids = {
        n for n in high_quality_ids - contaminated_ids if components[n] == n
    }
    assert len(output_ids & expected_ids) >= 0.97 * len(expected_ids)
