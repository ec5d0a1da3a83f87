"""Test how many times jobs scan their stored tables. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrameWriter

from recallhouse.plans.load import load_run
from recallhouse.plans.refresh import refresh
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, ENTITIES, REVIEWS
from recallhouse.storage.table import GroupedTable, Table
from recallhouse.streaming.report import LiveReport
from tests.comparing import rows
from tests.samples import (
    LARGE_SCALE_SETTINGS,
    LABELLER,
    card,
    feed_row,
    create_df,
    note,
    review,
    write_exports,
)

parametrize_scale = pytest.mark.parametrize(
    "settings", [{}, LARGE_SCALE_SETTINGS], ids=["small", "huge"]
)


@pytest.fixture
def scans(spark, monkeypatch, configure):
    """Capture FileScan nodes from the physical plan of every count, collect and Parquet write."""
    configure({"spark.sql.maxMetadataStringLength": 5000})
    file_scans = []

    def spy_on_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().sparkPlan().toString()
            file_scans.extend(
                [line for line in plan.splitlines() if "FileScan" in line]
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("count", "collect"):
        spy_on_action(type(spark.range(0)), method_name, lambda df: df)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    return file_scans


def filter_snapshot_scans(scans, table):
    return [scan for scan in scans if table.commits()[0].folder in scan]


def sources(spark, *tables):
    return {
        entity: create_df(spark, entity.source, records)
        for entity, records in zip(ENTITIES, tables)
    }


def create_seeded_report(spark, folder, *tables):
    job = LiveReport(spark, str(folder), LABELLER)
    job.seed(sources(spark, *tables))
    return job


def store_batch(job, *feeds):
    job.store(
        job.updates(*(create_df(job.spark, *feed) for feed in zip(job.inputs, feeds))),
        0,
    )


def test_micro_batch_with_many_collections_fully_scans_reviews_twice(
    spark, tmp_path, scans
):
    collection_ids = range(250)
    job = create_seeded_report(
        spark,
        tmp_path,
        [review(1, 1, collection=n) for n in collection_ids],
        [card(1, 1, collection=n) for n in collection_ids],
        [note(1, "gatto", "", collection=n) for n in collection_ids],
    )
    scans.clear()
    store_batch(
        job,
        [feed_row(n, 2, review(2, 1, collection=n)) for n in collection_ids],
        [],
        [],
    )
    ranks = rows(job.read(), "collection_id", "review_rank_for_note")
    assert ranks == [(n, rank) for n in collection_ids for rank in (1, 2)]
    assert (
        sum(
            "IsNotNull(seq)" not in scan
            for scan in filter_snapshot_scans(scans, job.raw[REVIEWS])
        )
        == 2
    )
    assert len(filter_snapshot_scans(scans, job.table)) == 1


@parametrize_scale
def test_micro_batch_preserves_unchanged_duplicates_and_skips_null_join_keys(
    spark, tmp_path, configure, settings
):
    configure(settings)
    job = create_seeded_report(
        spark,
        tmp_path,
        [
            *(review(n, 1) for n in (1, 1, 2, 2, 3, 4)),
            review(5, None),
            review(6, 2),
            review(7, 3),
        ],
        [card(1, 1), card(2, None), card(3, 2)],
        [note(1), note(2, "kot", "")],
    )
    changes = [feed_row(1, 2, review(2, 1, ease=None)), feed_row(2, 2, review(7, None))]
    store_batch(job, changes * 2, [], [])
    assert rows(job.read(), "review_rank_for_note", "review_id", "ease", "word") == [
        (1, 1, 3, "NULL"),
        (2, 1, 3, "NULL"),
        (3, 2, None, "NULL"),
        (4, 3, 3, "NULL"),
        (5, 4, 3, "NULL"),
    ]


@parametrize_scale
def test_upsert_keeps_existing_row_with_higher_precedence_in_any_column(
    spark, tmp_path, configure, settings
):
    configure(settings)
    schema = {"id": "int", "major": "int", "minor": "int", "text": "string"}
    table = Table(spark, str(tmp_path), schema, ["id"], ["major", "minor"])
    existing_rows = [(1, None, None), (2, None, 5), (3, 5, None), (4, None, None)]
    table.replace(create_df(spark, schema, [(*row, "old") for row in existing_rows]))
    table.upsert(create_df(spark, schema, [(n, None, None, "new") for n in (1, 2, 3)]))
    assert rows(table.read(), "id", "text") == [
        (1, "new"),
        (2, "old"),
        (3, "old"),
        (4, "old"),
    ]


@parametrize_scale
def test_grouped_table_reads_latest_write_per_group(
    spark, tmp_path, configure, settings
):
    configure(settings)
    schema = {"id": "int", "owner": "int"}
    table = GroupedTable(spark, str(tmp_path), schema, ["id"], ["owner"])
    table.replace(create_df(spark, schema, [(1, 1), (2, 2), (3, 3)]))
    for batch in ([(4, 2), (5, 4), (6, 5)], [], [(7, 2), (8, 3), (9, 4)]):
        table.upsert(create_df(spark, schema, batch), reduced=True)
    assert rows(table.read()) == [(1, 1), (6, 5), (7, 2), (8, 3), (9, 4)]


@pytest.mark.parametrize(
    ("settings", "passes"), [({}, 2), (LARGE_SCALE_SETTINGS, 4)], ids=["small", "huge"]
)
def test_rebuild_profiles_reviews_once(
    spark, tmp_path, configure, scans, settings, passes
):
    configure(settings)
    warehouse = Warehouse(spark, str(tmp_path))
    reviews = [*(review(n, 1) for n in (1, 1, 2, 3, 4)), review(5, None), review(6, 2)]
    load_run(
        warehouse,
        sources(spark, reviews, [card(1, 1), card(2, 1)], [note(1)]),
        LABELLER,
    )
    load_run(warehouse, {CARDS: create_df(spark, "cards", [card(2, None, mod=200)])})
    scans.clear()
    warehouse.rebuild()
    assert len(filter_snapshot_scans(scans, warehouse.raw[REVIEWS])) == passes
    staged_rows = rows(warehouse.staging.read(), "review_id", "word")
    assert staged_rows == [
        (n, "NULL" if n < 5 else None) for n in (1, 1, 2, 3, 4, 5, 6)
    ]
    ranks = rows(warehouse.report.read(), "review_rank_for_note", "review_id")
    assert ranks == [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4)]


def test_write_records_row_count_without_scanning_output(spark, tmp_path, scans):
    schema = {"id": "int"}
    table = Table(spark, str(tmp_path), schema, ["id"])
    input_df = create_df(spark, schema, [(1,), (1,), (None,)]).repartition(4)
    # Spark only detects that this join is empty at runtime, and then prunes the plan.
    empty_join_df = input_df.join(
        input_df.groupBy("id").count().where("count > 2"), "id"
    )
    for batch_df, expected_count in (
        (input_df, 3),
        (empty_join_df, 0),
        (input_df.limit(2), 2),
        (input_df.limit(0), 0),
    ):
        table.replace(batch_df)
        assert table.count() == expected_count
    assert not scans


def test_refresh_recounts_raw_tables_only_when_changed(spark, tmp_path, scans):
    feed = [
        feed_row(1, 2, card(1, None, mod=200)),
        feed_row(2, 2, card(2, 1, mod=None)),
    ]
    source_dir = write_exports(
        tmp_path / "source", cards=[card(1, 1)], cards_feed=feed * 2
    )

    def run_refresh():
        return refresh(spark, source_dir, str(tmp_path / "warehouse"), LABELLER)

    run_refresh()
    scans.clear()
    warehouse = run_refresh()
    assert not filter_snapshot_scans(scans, warehouse.raw[CARDS])
    load_run(warehouse, {CARDS: create_df(spark, "cards", [card(3, 1, mod=300)])})
    run_log_df = run_refresh().run_log.read().where("table_name = 'cards'")
    counts = rows(
        run_log_df,
        "run_no",
        "rows_read",
        "inserted",
        "updated",
        "skipped",
        "stored_rows",
    )
    assert counts == [(1, 5, 1, 1, 3, 1), (2, 0, 0, 0, 0, 1), (3, 0, 0, 0, 0, 2)]
