import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recallhouse.llm import queries
from recallhouse.llm.decontamination import (
    BENCHMARK_BLOCK_BYTES,
    ItemIndex,
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from recallhouse.llm.simhash import HammingIndex, SlidingSimHash
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    create_df,
    get_executed_plan,
    generate_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def plain(text):
    return re.findall(r"[^\W_]+", text.casefold())


def similarity(item, passage):
    item_counts, passage_counts = (
        Counter(zip(*(w[i:] for i in range(5)))) for w in (plain(item), plain(passage))
    )

    def total_weight(counts):
        return sum(len("".join(shingle).encode()) for shingle in counts.elements())

    return total_weight(item_counts & passage_counts) / total_weight(item_counts)


@pytest.mark.parametrize("width", [1, 8, 255, 700])
def test_sliding_simhash_matches_bitwise_majority(width):
    features = np.random.default_rng(0).integers(
        0, 2**64, 2000, np.uint64
    ) | np.uint64(255)
    starts = np.arange(0, 2000 - width + 1, 97)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    expected = [
        np.packbits(2 * bits[start : start + width].sum(0) > width) for start in starts
    ]
    actual = SlidingSimHash(features, width).fingerprints(starts, width)
    assert actual.tobytes() == np.concatenate(expected).tobytes()


@pytest.mark.parametrize("radius", [0, 2, 3, 6, 13])
def test_hamming_index_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 300, np.uint64)
    bit_flips = np.packbits(rng.random((3000, 64)) < (radius + 0.5) / 64).view(
        np.uint64
    )
    probes = np.tile(indexed, 10) ^ bit_flips
    actual = {
        pair
        for batch in HammingIndex(indexed, radius).search(probes, 500)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_finds_items_of_any_length_at_any_offset():
    items = [(size, generate_text(size, size)) for size in [*range(5, 70), 300, 1000]]
    index = ItemIndex(items, MatchRule(radius=0))
    for offset in range(8):
        texts = [
            f"{generate_text(-1, offset)} {text.upper()}, {generate_text(-2, offset)}"
            for _, text in items
        ]
        matches = index.matches(pa.array(texts)).tolist()
        actual = [[tuple(match.values()) for match in row] for row in matches]
        assert actual == [[(size, offset, size, 1.0)] for size, _ in items]


def test_edited_items_are_scored_by_exact_similarity():
    items = [(n, generate_text(n, 40 + n % 20)) for n in range(200)]
    variants = [replace_words(text, n, 1 + n % 3) for n, text in items]
    texts = [
        f"{generate_text(1000, 31)} {variant} {generate_text(1001, 20)}"
        for variant in variants
    ]
    actual = ItemIndex(items, MatchRule()).matches(pa.array(texts)).tolist()
    exact_scores = [
        similarity(text, variant) for (_, text), variant in zip(items, variants)
    ]
    for matches, score in zip(actual, exact_scores):
        assert not matches or (
            score >= 0.8 and matches[0]["similarity"] == pytest.approx(score)
        )
    assert (
        sum(map(bool, actual))
        >= 0.97 * sum(score >= 0.8 for score in exact_scores)
        > 80
    )


def test_sample_contamination_matches_substring_search(spark, data_dir):
    docs, items = (
        {
            row[0]: f" {' '.join(plain(row[1]))} "
            for row in zip(*table.to_pydict().values())
        }
        for name in ("documents", "benchmark")
        for table in [pq.read_table(f"{data_dir}/sf0.01/{name}.parquet")]
    )
    matches_by_doc = {
        n: [item for item in sorted(items) if items[item] in docs[n]]
        for n in sorted(docs)
    }
    result_df = queries.benchmark_contamination(spark, f"{data_dir}/sf0.01")
    expected = [(n, bool(item_ids), item_ids) for n, item_ids in matches_by_doc.items()]
    assert rows(result_df, "doc_id", "contaminated", "matches.item_id") == expected
    assert any(matches_by_doc.values())


@pytest.mark.usefixtures("as_if_huge")
def test_multi_block_benchmark_handles_edge_case_rows(spark, configure):
    configure({BENCHMARK_BLOCK_BYTES.key: 200})
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 25)
    cjk_text = "天地玄黃宇宙洪荒日月盈昃"
    items = [
        (1, text_a),
        (1, text_a),
        (None, text_b),
        (3, None),
        (4, ""),
        (5, "x"),
        (6, cjk_text),
    ]
    benchmark = create_df(spark, items, ITEMS_SCHEMA)
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(1, 15)),
        (10, generate_text(1, 15)),
    ]
    contaminated_rows = [
        (20, f"{text_a} {text_a}"),
        (21, f"{generate_text(3, 200_000)}\n{text_a}"),
        (22, f"他说{cjk_text}。"),
    ]
    docs = documents(spark, clean_rows + contaminated_rows + [(None, text_b)] * 2)
    result_df = find_contamination(docs, benchmark)
    actual = rows(result_df, "doc_id", "matches.item_id", "matches.first_word")
    expected = [
        (20, [1], [0]),
        (21, [1], [200_000]),
        (22, [6], [2]),
        *[(None, [None], [0])] * 2,
    ]
    assert actual == [(n, [], []) for n, _ in clean_rows] + expected
    clean_df = drop_contaminated(docs, benchmark)
    assert (
        clean_df.columns == docs.columns
        and rows(clean_df, "doc_id", "text") == clean_rows
    )


@pytest.mark.usefixtures("as_if_huge")
def test_single_block_benchmark_filters_without_shuffle(spark):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(2, 40)),
        (10, generate_text(2, 40)),
    ]
    docs = documents(
        spark, clean_rows + [(20, generate_text(1, 50)), (None, generate_text(1, 30))]
    )
    clean_df = drop_contaminated(
        docs, create_df(spark, [(1, generate_text(1, 30))], ITEMS_SCHEMA)
    )
    assert get_executed_plan(clean_df).count("Exchange") == get_executed_plan(
        docs
    ).count("Exchange")
    assert (
        clean_df.columns == docs.columns
        and rows(clean_df, "doc_id", "text") == clean_rows
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, generate_text(1, 9))])
    benchmark = create_df(spark, [(1, generate_text(1, 9))], ITEMS_SCHEMA)
    assert rows(find_contamination(docs, create_df(spark, [], ITEMS_SCHEMA))) == [
        (1, False, [])
    ]
    assert rows(find_contamination(documents(spark, []), benchmark)) == []
