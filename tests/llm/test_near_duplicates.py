import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recallhouse.llm import linking, queries
from recallhouse.llm.linking import BLOCK_BYTES
from recallhouse.llm.minhash import LinkRule, _CollisionCounter
from recallhouse.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from recallhouse.llm.words import shingle_sets
from recallhouse.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    replace_words,
    get_executed_plan,
    generate_text,
    shingles,
)


def expected_groups(texts_by_id, width):
    components = brute_force_components(texts_by_id, width)
    return [
        (n, len(shingles(texts_by_id[n], width)), components[n], n == components[n])
        for n in sorted(texts_by_id)
    ]


@pytest.mark.parametrize("width", [1, 4, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "a b c d",
        "a A a a a a a",
        "",
        generate_text(1, 3000),
        "a b",
    ]
    sizes = shingle_sets(pa.array(texts), width).lengths.tolist()
    assert sizes == [len(shingles(text, width)) for text in texts]


def test_collision_counts_match_brute_force_when_skipping_long_lists():
    keys = (np.random.default_rng(0).random((200, 128)) < 0.25) + 2 * np.arange(128)
    counter = _CollisionCounter(keys, 80)
    for probe in range(20):
        expected = np.flatnonzero((keys == keys[probe]).sum(axis=1) >= 80)
        assert counter.enough(probe, np.arange(200)).tolist() == expected.tolist()


def test_similarity_threshold_is_exact():
    words = [f"w{n}" for n in range(104)]
    lengths = (83, 103), (83, 104)
    roots = [
        LinkRule(4).link(pa.array(" ".join(words[:n]) for n in pair))
        for pair in lengths
    ]
    assert [pair_roots.tolist() for pair_roots in roots] == [[0, 0], [0, 1]]
    assert LinkRule().min_collisions == 80


def test_sample_groups_match_brute_force(spark, data_dir):
    docs = pq.read_table(f"{data_dir}/sf0.001/documents.parquet").to_pydict()
    expected = expected_groups(dict(zip(docs["doc_id"], docs["text"])), 4)
    assert (
        rows(queries.near_duplicate_components(spark, f"{data_dir}/sf0.001"))
        == expected
    )


def test_skewed_groups_chains_and_edge_cases_match_brute_force(spark, configure):
    configure({BLOCK_BYTES.key: 20_000, HOT_GROUP_ROWS.key: 40, BROADCAST_ROWS.key: 0})
    base_text = generate_text(1, 120)
    prefix = generate_text(2, 80)
    words = generate_text(3, 400).split()
    outliers = [replace_words(base_text, n, 4) for n in range(25)]
    texts = (
        [base_text] * 50
        + [replace_words(base_text, 100 + n, 1 + n % 3) for n in range(40)]
        + outliers
    )
    texts += [replace_words(outlier, 0, 1) for outlier in outliers]
    texts += [f"{prefix} {generate_text(200 + n, 4 + n)}" for n in range(30)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a B",
        "A\nb",
        "É",
        "é",
        generate_text(4, 50_000),
        generate_text(4, 45_000),
    ]
    texts_by_id = dict(
        zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts)
    )
    groups_df = near_duplicate_groups(
        documents(spark, texts_by_id.items()), shingle_words=4
    )
    assert rows(groups_df) == expected_groups(texts_by_id, 4)


def test_near_duplicates_and_templates_skip_cross_block_comparison(
    spark, configure, monkeypatch
):
    configure({BLOCK_BYTES.key: 20_000})
    captured_tiles = []
    original_fn = linking._tiles_across_blocks
    monkeypatch.setattr(
        linking,
        "_tiles_across_blocks",
        lambda *args: captured_tiles.append(original_fn(*args)) or captured_tiles[0],
    )
    texts = [replace_words(generate_text(1, 300), n, 1) for n in range(150)]
    texts += [
        f"{generate_text(2, 200)} {generate_text(100 + n, 35 + n % 9)}"
        for n in range(150)
    ]
    groups_df = near_duplicate_groups(documents(spark, enumerate(texts)))
    assert rows(groups_df, "doc_id", "component_id") == [
        (n, n * (n >= 150)) for n in range(300)
    ]
    assert captured_tiles[0].count() == 0


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in range(4))
    expected = [(1, a), (1, b), (3, c), (5, ""), (6, None), (6, None), (None, d)]
    duplicates = [(1, a), (2, replace_words(a, 0, 1)), (None, b), (4, c), (None, d)]
    docs = documents(spark, expected + duplicates)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(rows(deduped_df, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.usefixtures("as_if_huge")
def test_deduplication_uses_single_salted_join(spark):
    a = generate_text(1, 100)
    b = generate_text(2, 100)
    expected = [(0, a), (1, b), *((n, None) for n in range(2, 12))]
    duplicates = [(20, replace_words(a, 0, 1)), *((n, a) for n in range(21, 40))]
    deduped_df = drop_near_duplicates(documents(spark, expected + duplicates))
    assert (
        get_executed_plan(deduped_df).count("Join") == 1
        and "_salt" in get_executed_plan(deduped_df).partition("Join")[2]
    )
    assert rows(deduped_df, "doc_id", "text") == expected


def test_empty_table_has_no_groups(spark):
    assert rows(near_duplicate_groups(documents(spark, []))) == []
