from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from recallhouse.storage.scratch import Scratch, materialize
from recallhouse.storage.table import CHANGES, Table
from recallhouse.storage.views import create_view
from tests.comparing import rows
from tests.samples import create_df

SCHEMA = {"id": "bigint", "seq": "bigint", "value": "string"}


@pytest.fixture
def batch(spark):
    return lambda *records: create_df(spark, SCHEMA, records)


@pytest.fixture
def table(spark, tmp_path, batch):
    table = Table(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(batch((1, 5, "a"), (2, 5, "b")))
    return table


def test_latest_write_overwrites_all_columns(table, batch):
    table.upsert(batch((2, 9, "c"), (3, 9, "d")))
    table.upsert(batch((2, 1, None)))
    table.append(batch((4, 1, "e")))
    assert rows(table.read()) == [(1, 5, "a"), (2, 1, None), (3, 9, "d"), (4, 1, "e")]


def test_precedence_column_overrides_write_order(spark, table, batch):
    precedence_table = Table(spark, table.location, SCHEMA, ["id"], ["seq"])
    precedence_table.upsert(batch((1, 4, "older"), (2, 7, "newer")))
    precedence_table.upsert(batch((2, 6, "older"), (1, None, "unnumbered")))
    assert rows(precedence_table.read()) == [(1, 5, "a"), (2, 7, "newer")]


def test_upsert_deduplicates_by_key(spark, table, batch):
    table.upsert(batch((2, 1, "x"), (2, 1, "y"), (3, 1, "z"), (3, 1, "z")))
    assert rows(table.read()) == [(1, 5, "a"), (2, 1, "y"), (3, 1, "z")]
    precedence_table = Table(spark, f"{table.location}/ranked", SCHEMA, ["id"], ["seq"])
    precedence_table.upsert(batch((1, 10, "newer"), (1, 9, "older")))
    assert rows(precedence_table.read()) == [(1, 10, "newer")]


def test_repeated_create_and_empty_batches_are_noops(table, batch):
    commits_before = table.commits()
    table.create()
    table.upsert(batch())
    table.append(batch())
    assert table.commits() == commits_before


def test_append_with_same_label_is_idempotent(table, batch):
    for _ in range(2):
        table.append(batch((3, 1, "c")), label="batch7")
    assert table.read().count() == 3


@pytest.mark.parametrize("write", [Table.replace, Table.upsert])
def test_failed_write_leaves_table_unchanged(table, batch, write):
    failing_df = batch((1, 0, "x"), (9, 0, "y")).selectExpr(
        "id", "seq", "if(id = 9, raise_error('made-up failure'), value) AS value"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        write(table, failing_df)
    assert rows(table.read()) == [(1, 5, "a"), (2, 5, "b")]
    table.upsert(batch((1, 6, "z")))
    assert rows(table.read()) == [(1, 6, "z"), (2, 5, "b")]


def test_staged_write_is_isolated_and_conflicts_with_concurrent_commit(table, batch):
    staged_commit = table.stage(batch((3, 1, "c")), CHANGES)
    assert (table.read().count(), table.read(including=staged_commit).count()) == (2, 3)
    table.upsert(batch((4, 1, "d")))
    with pytest.raises(RuntimeError, match="another writer"):
        table.publish(staged_commit)


def test_compaction_preserves_rows_label_and_reader_snapshots(table, batch):
    snapshot_df = table.read()
    for seq in range(8):
        table.compact_if_due()
        table.upsert(batch((2, seq, "c")))
    label = table.label()
    assert len(table.commits()) == 9
    table.compact_if_due()
    assert (len(table.commits()), len(table.unused_folders()), table.label()) == (
        1,
        9,
        label,
    )
    assert rows(table.read()) == [(1, 5, "a"), (2, 7, "c")]
    assert rows(snapshot_df) == [(1, 5, "a"), (2, 5, "b")]


def test_small_changes_are_compacted_without_rewriting_the_table(spark, table, batch):
    table.replace(batch(*[(id, 0, "old") for id in range(100)]))
    snapshot = table.commits()[0]
    for seq in range(9):
        table.upsert(batch((seq % 3, seq, "new")), reduced=True)
        table.compact_if_due()
    assert table.commits()[0] == snapshot
    assert [commit.rows for commit in table.commits()] == [100, 3, 1]
    create_view(table, "compacted", SCHEMA)
    expected = [(id, 6 + id, "new") if id < 3 else (id, 0, "old") for id in range(100)]
    assert rows(table.read()) == rows(spark.table("compacted")) == expected


def test_cleanup_deletes_only_current_run_stale_snapshots_after_retention(
    table, batch, monkeypatch
):
    monkeypatch.setattr("recallhouse.storage.table._OWN_FOLDERS", {})
    previous_run_dir = f"{table.location}/data/{table.commits()[0].folder}"
    for value in "xy":
        table.replace(batch((1, 1, value)))
    table.stage(batch((2, 1, "unpublished")), CHANGES)
    data_dir = Path(table.location, "data")
    assert (table.free(timedelta(hours=1)), len(list(data_dir.iterdir()))) == ([], 4)
    assert (table.free(timedelta()), len(list(data_dir.iterdir()))) == (
        [previous_run_dir],
        3,
    )
    assert rows(table.read()) == [(1, 1, "y")]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_subdirectory(spark, batch):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    with Scratch(spark) as scratch:
        materialized_df = materialize(batch((1, 1, "a")))
        assert rows(materialized_df) == [(1, 1, "a")]
        assert all(
            scratch.location.removeprefix("file:") in file
            for file in materialized_df.inputFiles()
        )
    assert scratch.location.startswith(f"{checkpoint_dir}/")
    scratch_dir = Path(scratch.location.removeprefix("file:"))
    assert scratch_dir.parent.exists() and not scratch_dir.exists()


def test_scratch_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        Scratch(mock_spark)
