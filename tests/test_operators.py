import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from recallhouse import plain_sql
from recallhouse.analytics.linked_notes import find_linked_groups
from recallhouse.analytics.queries import linked_note_groups
from recallhouse.operators import history
from recallhouse.operators.components import connected_components
from recallhouse.operators.skew import HotGroupFinder, find_hot_groups, salted_join
from recallhouse.settings import HOT_GROUP_ROWS, LISTED_HOT_GROUPS
from tests.comparing import run_duckdb, rows
from tests.samples import create_df, note, read_export

EVENTS_SCHEMA = {
    "collection_id": "bigint",
    "item": "bigint",
    "id": "bigint",
    "value": "int",
}
KEY = ["collection_id", "item"]


def generate_events():
    rng = random.Random(0)
    slice_ms = history.SLICE_MS
    boundary_ids = {-1, 0, slice_ms - 1, slice_ms}
    ids = sorted(
        boundary_ids.union(rng.sample(range(-5 * slice_ms, 40 * slice_ms), 400))
    )
    items = [0] * 20 + [*range(30)]
    values = [None, 1, 2, 3]
    return [
        (rng.choice([1, 1, 2]), rng.choice(items), id, rng.choice(values)) for id in ids
    ]


@pytest.mark.parametrize(
    "limit", [1_000, 20, 1], ids=["whole", "largest sliced", "all sliced"]
)
def test_window_features_match_reference_implementation(spark, configure, limit):
    configure({HOT_GROUP_ROWS.key: limit, LISTED_HOT_GROUPS.key: 5})
    expected = []
    for _, group in groupby(sorted(generate_events()), key=lambda event: event[:2]):
        group = list(group)
        values = [event[3] for event in group]
        for n, event in enumerate(group):
            prior = values[:n]
            last = prior[-1] if n else None
            prior_max = max(filter(None, prior), default=None)
            expected.append(
                (*event, n + 1, len(group), last, values[0], prior.count(1), prior_max)
            )

    events_df = create_df(spark, EVENTS_SCHEMA, generate_events())
    features = {
        "position": history.position(),
        "size": history.group_size(),
        "last": history.previous_value("value"),
        "first": history.earliest_value("value"),
        "ones": history.count_before("value = 1"),
        "highest": history.max_before("value"),
    }
    hot_groups = HotGroupFinder(events_df).groups(events_df, KEY)
    assert (hot_groups is None) == (limit == 1_000)
    result = history.with_window_features(
        events_df, KEY, ["id"], features, hot_groups, sort=True
    )
    assert [tuple(row) for row in result.collect()] == expected


def largest_task_share(df):
    sizes = df.groupBy(F.spark_partition_id()).agg(F.count("extra")).collect()
    return max(size for _, size in sizes) / sum(size for _, size in sizes)


def test_skewed_key_is_distributed_across_partitions(spark, configure):
    configure(
        {
            HOT_GROUP_ROWS.key: 1_000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    df = spark.range(60_000).selectExpr(
        "1L AS collection_id", "if(id < 20000, 0, id div 4) AS item", "id * 10000 AS id"
    )
    hot_groups = find_hot_groups(df, KEY)
    counts_df = df.groupBy(KEY).agg(F.count("*").alias("extra"))
    ranked_df = history.with_window_features(
        df, KEY, ["id"], {"extra": history.position()}, hot_groups
    )
    assert largest_task_share(df.join(counts_df, KEY)) > 1 / 3
    assert largest_task_share(salted_join(df, counts_df, KEY, hot_groups)) < 0.2
    assert largest_task_share(ranked_df) < 0.2


def test_all_hot_groups_are_split_regardless_of_count(spark, configure):
    configure({HOT_GROUP_ROWS.key: 2})
    df = spark.range(80_000).selectExpr("if(id < 75000, id div 3, id) AS item")
    split_df = find_hot_groups(df, ["item"]).mark(df).where("_pieces > 1")
    assert split_df.where("item < 25000").count() == 75_000
    assert split_df.where("item >= 25000").count() < 100


@pytest.mark.parametrize("listed", [0, 1_000], ids=["looked up", "listed"])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, configure, how, listed):
    configure({LISTED_HOT_GROUPS.key: listed})
    df = create_df(
        spark, EVENTS_SCHEMA, generate_events() + [(1, None, n, 1) for n in range(9)]
    )
    lookup_df = df.where("collection_id = 1").groupBy(KEY).count()
    salted_df = salted_join(df, lookup_df, KEY, find_hot_groups(df, KEY), how)
    assert rows(salted_df) == rows(df.join(lookup_df, KEY, how))


def reference_components(edges):
    components = {}
    for collection, a, b in edges:
        endpoints = [(collection, a), (collection, b)]
        merged = frozenset(endpoints).union(
            *(components.get(node, ()) for node in endpoints)
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.mark.parametrize("limit", [10_000, 60], ids=["in one task", "contracted"])
def test_connected_components_of_chains_stars_and_random_graphs(
    spark, configure, limit
):
    configure({HOT_GROUP_ROWS.key: limit})
    rng = random.Random(0)
    edges = [(1, n, n + 1) for n in range(300)] + [(1, 999, n) for n in range(400, 500)]
    edges += [(2, rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(80)]
    edges += [(3, 1, 2), (3, 2, 1), (3, 5, 5)]
    schema = {"collection_id": "bigint", "a": "bigint", "b": "bigint"}
    components_df = connected_components(create_df(spark, schema, edges))
    labels = rows(components_df, "collection_id", "component", "node")
    actual = [
        [(c, node) for c, _, node in group]
        for _, group in groupby(labels, lambda r: r[:2])
    ]
    assert sorted(actual) == sorted(map(sorted, reference_components(edges)))


@pytest.mark.parametrize("limit", [10_000, 3], ids=["small", "split"])
def test_notes_are_linked_transitively_by_matching_text(spark, configure, limit):
    configure({HOT_GROUP_ROWS.key: limit})
    words = [letter * 2 for letter in "bcdefghij"]
    chain = [note(30 - n, *pair) for n, pair in enumerate(zip(words, words[1:]))]
    other_notes = [
        note(1, "<b>O  Cão</b> ", "dog"),
        note(2, "hound", "o cão (m.)"),
        note(3, "hound", "hound"),
        note(4, "a", "x", "dog"),
        note(5, "a"),
        note(6),
        note(7, "dog", collection=2),
    ]
    expected = [
        (1, 1, 1, 3),
        (1, 2, 1, 3),
        (1, 3, 1, 3),
        (1, 4, 4, 1),
        (1, 5, 5, 1),
        (1, 6, 6, 1),
    ]
    expected += [(1, id, 23, 8) for id in range(23, 31)] + [(2, 7, 7, 1)]
    assert (
        rows(find_linked_groups(create_df(spark, "notes", chain + other_notes)))
        == expected
    )


def test_linked_notes_match_reference_on_sample_exports(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    texts = run_duckdb(
        folder,
        f"""SELECT collection_id, id, term FROM notes
            JOIN ({plain_sql.build_statement("note_texts")}) USING (flds)
            JOIN ({plain_sql.build_statement("cleaned_texts")}) ON field = text
            WHERE position < 2 AND length(term) > 1""",
    )
    self_loops = [
        (row["collection_id"], row["id"], row["id"])
        for row in read_export(folder, "notes")
    ]
    expected = []
    for component in reference_components(
        self_loops + [row.values() for row in texts.to_pylist()]
    ):
        notes = sorted(node for node in component if isinstance(node[1], int))
        expected += [(*key, notes[0][1], len(notes)) for key in notes]
    assert max(size for *_, size in expected) > 2
    assert rows(linked_note_groups(spark, folder)) == sorted(expected)
