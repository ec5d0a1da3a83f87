import pytest

from recallhouse.operators.key_set import KeySet
from recallhouse.storage.table import GroupedTable
from tests.comparing import rows
from tests.samples import create_df


@pytest.fixture
def crowded(monkeypatch, as_if_huge):
    """Limit Bloom filters to one block so they saturate and match nearly every row."""
    monkeypatch.setattr("recallhouse.operators.key_set._MOST_BLOCKS", 1)


def test_large_key_set_has_low_false_positive_rate(spark, as_if_huge):
    candidates_df, unmatched_df = KeySet(spark.range(0, 20_000, 10)).sift(
        spark.range(20_000)
    )
    assert candidates_df.where("id % 10 = 0").count() == 2_000
    assert 20_000 - candidates_df.count() == unmatched_df.count() > 17_800


def test_split_is_exact_with_saturated_filter(spark, crowded):
    even, odd = ([(id,) for id in range(start, 600, 2)] for start in (0, 1))
    key_set = KeySet(create_df(spark, {"id": "bigint"}, [*even, *even, (None,)]))
    matched_df, unmatched_df = key_set.split(
        create_df(spark, {"id": "bigint"}, [(0,), *even, *odd, (None,)])
    )
    assert (rows(matched_df), rows(unmatched_df)) == ([(0,), *even], [*odd, (None,)])


def test_upsert_replaces_entire_groups(spark, tmp_path, crowded):
    schema = {"id": "bigint", "owner": "bigint"}
    table = GroupedTable(spark, str(tmp_path), schema, ["id"], ["owner"])
    table.replace(create_df(spark, schema, [(id, id // 5) for id in range(2_000)]))
    table.upsert(
        create_df(spark, schema, [(id, id // 5) for id in range(0, 1_000, 5)]),
        reduced=True,
    )
    assert rows(table.read()) == [
        (id, id // 5) for id in range(2_000) if id >= 1_000 or not id % 5
    ]
