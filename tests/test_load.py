from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from recallhouse.audits.integrity import violations
from recallhouse.language.external import ExternalDetector
from recallhouse.language.labeller import NoteLabeller
from recallhouse.plans import feeds, limits, load
from recallhouse.plans.refresh import refresh
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, ENTITIES, NOTES, REVIEWS
from recallhouse.sources.exports import Exports
from tests.comparing import rows
from tests.samples import (
    LABELLER,
    T,
    card,
    feed_row,
    create_df,
    note,
    review,
    write_exports,
)

FULL_COPY = {
    "revlog": [
        review(T, 10, ease=1, ivl=-60, time=4500),
        review(T + 59_999, 10, ease=3, ivl=-600, time=1234),
        review(T + 119_999, 11, ease=4, ivl=1, time=60_000),
        review(T + 200_000, 20, ease=3, ivl=0, time=0),
        review(T + 300_000, 30),
        review(T + 400_000, 99),
        review(T + 86_519_999, 10, ease=2, ivl=3, time=1),
    ],
    "cards": [card(10, 1, 200), card(11, 1, 210), card(20, 2, 220), card(30, 9, 230)],
    "notes": [
        note(1, "<b>Gatto</b>", "cat", mod=100),
        note(2, "cat", "gatto", mod=110),
        note(3, "kot", "cat", mod=120),
    ],
}

CHANGES = {
    "revlog": [review(T + 90_000_000, 20, ease=4), review(T + 500_000, 20)],
    "cards": [card(10, 1, 240, reps=4), card(30, 9, 230, reps=9)],
    "notes": [note(2, "kot", "cat", mod=130)],
}

FEEDS = {
    f"{name}_feed": [feed_row(seq, 2, row) for seq, row in enumerate(changed_rows)]
    for name, changed_rows in CHANGES.items()
}


def sources(spark, tables):
    return {
        entity: create_df(spark, entity.source, tables.get(entity.name, []))
        for entity in ENTITIES
    }


def state(warehouse):
    return [rows(warehouse.read_raw(e)) for e in ENTITIES] + [
        rows(warehouse.read_cursors())
    ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_refresh_runs_initial_then_incremental_load(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    day1_dir = str(tmp_path / "first")
    for entity, snapshot_df in sources(spark, FULL_COPY).items():
        snapshot_df.write.parquet(f"{day1_dir}/{entity.name}.parquet")
    warehouse = refresh(spark, day1_dir, location, LABELLER)
    assert rows(
        warehouse.staging.read().where("note_id IS NULL"), "review_id", "word"
    ) == [
        (T + 300_000, None),
        (T + 400_000, None),
    ]
    assert rows(
        warehouse.report.read().drop("collection_id", "type", "review_date")
    ) == [
        (T, 1, 60, Decimal("4.5"), "gatto", "it", 1, 4, 1, 0, 1, -9, 0, 1),
        (
            T + 59_999,
            3,
            600,
            Decimal("1.234"),
            "gatto",
            "it",
            1,
            4,
            2,
            1 / 3,
            1,
            2,
            2,
            1,
        ),
        (T + 119_999, 4, 86_400, 60, "gatto", "it", 1, 4, 3, 2 / 3, 2, 1, 3, 1),
        (T + 200_000, 3, 0, 0, "NULL", "NULL", 2, 1, 1, 0, 1, -7, 0, 3),
        (
            T + 86_519_999,
            2,
            259_200,
            Decimal("0.001"),
            "gatto",
            "it",
            1,
            4,
            4,
            1,
            1441,
            -2,
            1,
            1,
        ),
    ]

    day2_dir = write_exports(tmp_path / "second", **FULL_COPY, **FEEDS)
    refresh(spark, day2_dir, location, LABELLER)
    updated_df = warehouse.report.read().where("note_id = 2")
    assert rows(
        updated_df,
        "review_id",
        "word",
        "total_note_reviews",
        "minutes_since_last_review",
    ) == [
        (T + 200_000, "kot", 2, 1),
        (T + 90_000_000, "kot", 2, 1497),
    ]
    assert rows(warehouse.read_raw(CARDS), "id", "reps") == [
        (10, 4),
        (11, 1),
        (20, 1),
        (30, 1),
    ]
    assert rows(warehouse.read_cursors(), "last_processed") == [
        (130,),
        (240,),
        (T + 90_000_000,),
    ]
    assert set(rows(violations(warehouse), "violations")) == {(0,)}

    commits = {table: table.commits() for table in warehouse.tables}
    refresh(spark, day2_dir, location, LABELLER)
    assert [table for table in commits if table.commits() != commits[table]] == [
        warehouse.run_log
    ]
    assert rows(warehouse.run_log.read().where("run_no > 1")) == [
        (2, "cards", 6, 0, 1, 5, 4, 6),
        (2, "notes", 4, 0, 1, 3, 3, 6),
        (2, "revlog", 9, 1, 0, 8, 8, 6),
        *(
            (3, name, 0, 0, 0, 0, n, 6)
            for name, n in (("cards", 4), ("notes", 3), ("revlog", 8))
        ),
    ]


def test_refresh_detects_new_data_and_completes_interrupted_rebuild(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "source")
    location = str(tmp_path / "warehouse")
    for entity, snapshot_df in sources(spark, FULL_COPY).items():
        snapshot_df.write.parquet(f"{source_dir}/{entity.name}.parquet")

    def append_to_feed(*seq_day_pairs):
        feed = [
            feed_row(seq, day, review(T + 10**9 + seq, 20))
            for seq, day in seq_day_pairs
        ]
        create_df(spark, "revlog_feed", feed).write.parquet(
            f"{source_dir}/revlog_feed.parquet", "append"
        )

    append_to_feed((1, 2), (2, 3))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("recallhouse.plans.warehouse.learning_report", lambda *_: 1 / 0)
        refresh(spark, source_dir, location, LABELLER)
    warehouse = refresh(spark, source_dir, location, LABELLER)
    warehouse.publish()
    assert rows(spark.sql("SELECT count(*) FROM review_report")) == [(7,)]

    append_to_feed((3, 3), (4, 4))
    refresh(spark, source_dir, location, LABELLER)
    assert rows(spark.sql("SELECT count(*) FROM review_report")) == [(9,)]
    log_df = warehouse.run_log.read().where("rows_read > 0")
    assert rows(log_df, "run_no", "table_name", "rows_read", "inserted") == [
        (2, "revlog", 3, 2)
    ]


def test_skipped_feeds_are_loaded_by_next_refresh(spark, tmp_path):
    source_dir = write_exports(tmp_path / "source", **FULL_COPY, **FEEDS)
    location = str(tmp_path / "warehouse")
    refresh(spark, source_dir, location, LABELLER, with_feeds=False)
    log_df = refresh(spark, source_dir, location, LABELLER).run_log.read()
    assert rows(log_df, "run_no", "table_name", "rows_read", "report_rows") == [
        *((1, name, len(FULL_COPY[name]), 5) for name in sorted(FULL_COPY)),
        *((2, name, len(CHANGES[name]), 6) for name in sorted(CHANGES)),
    ]


def test_failed_load_raises_and_commits_nothing(spark, tmp_path):
    location = str(tmp_path / "warehouse")
    warehouse = refresh(
        spark, write_exports(tmp_path / "first", **FULL_COPY), location, LABELLER
    )
    commits_before = [table.commits() for table in warehouse.tables]
    failing_detector = ExternalDetector(lambda: lambda texts: int("made-up failure"))
    source_dir = write_exports(tmp_path / "second", **FEEDS)
    with pytest.raises(PySparkException, match="made-up failure"):
        refresh(
            spark,
            source_dir,
            location,
            NoteLabeller(failing_detector, failing_detector),
        )
    assert [table.commits() for table in warehouse.tables] == commits_before


@pytest.fixture(scope="module")
def uninterrupted(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("uninterrupted")))
    for tables in (FULL_COPY, CHANGES):
        load.load_run(warehouse, sources(spark, tables), LABELLER)
    return state(warehouse)


@pytest.mark.parametrize(
    "published", [1, 3, 5], ids=[entity.name for entity in ENTITIES]
)
def test_load_interrupted_between_table_and_cursor_commits_can_be_retried(
    spark, warehouse, uninterrupted, published
):
    load.load_run(warehouse, sources(spark, FULL_COPY), LABELLER)
    batches = load.extract(sources(spark, CHANGES), warehouse.read_cursors(), LABELLER)
    load.publish(load.stage(warehouse, batches, above_cursors=True)[:published])
    assert state(warehouse) != uninterrupted
    load.load_run(warehouse, sources(spark, CHANGES), LABELLER)
    assert state(warehouse) == uninterrupted


def test_lagging_cursors_advance_to_table_max_without_new_rows(spark, warehouse):
    load.load_run(warehouse, sources(spark, FULL_COPY), LABELLER)
    cursors = rows(warehouse.read_cursors())
    warehouse.reset_cursors(CARDS)
    assert ("raw cards: no row is above its cursor", 4) in rows(violations(warehouse))
    load.load_run(warehouse, sources(spark, {}), LABELLER)
    assert rows(warehouse.read_cursors()) == cursors


def test_load_preserves_unrelated_cursors_and_skips_rows_below_cursor(spark, warehouse):
    initial_cursors = [(1, "cards", 10**9), (1, "decks", None), (1, "notes", None)]
    warehouse.write_cursors(create_df(spark, "high_watermarks", initial_cursors))
    load.load_run(warehouse, sources(spark, FULL_COPY), LABELLER)
    assert warehouse.read_raw(CARDS).count() == 0
    expected = [*initial_cursors[:2], (1, "notes", 120), (1, "revlog", T + 86_519_999)]
    assert rows(warehouse.read_cursors()) == expected


def test_single_catch_up_load_matches_daily_loads(spark, odd_folder, tmp_path):
    exports = Exports(spark, odd_folder)
    daily, catch_up = (
        Warehouse(spark, str(tmp_path / name)) for name in ("daily", "at_once")
    )
    for batches in feeds.iter_run_batches(exports):
        load.load_run(daily, batches, LABELLER)
    merged = {
        entity: feeds.merge_daily_batches(feed, entity)
        for entity, feed in exports.feeds().items()
    }
    for batches in (exports.full_copies(), merged):
        load.load_run(catch_up, batches, LABELLER)
    assert state(catch_up) == state(daily)


def test_backfill_upserts_late_and_corrected_reviews_idempotently(spark, warehouse):
    load.load_run(
        warehouse,
        {REVIEWS: create_df(spark, "revlog", [review(5, 1), review(9, None)])},
    )
    source_rows = [
        review(-1, 1),
        review(3, 1),
        review(5, 1, ease=None),
        review(9, None),
    ]
    source_df = create_df(spark, "revlog", source_rows)
    changes_df = load.backfill(warehouse, REVIEWS, source_df)
    assert rows(changes_df, "id", "change") == [(3, "inserted"), (5, "updated")]
    assert rows(load.backfill(warehouse, REVIEWS, source_df)) == []
    assert rows(warehouse.read_raw(REVIEWS), "id", "ease") == [
        (3, 3),
        (5, None),
        (9, 3),
    ]
    assert rows(warehouse.read_cursors()) == [(1, "revlog", 9)]


OVERSIZED = {
    "revlog": [review(1, 1), review(1, 1, collection=2)],
    "cards": [card(1, 1, ivl=24_856), card(2, 1), card(1, 1, ivl=24_855, collection=2)],
    "notes": [note(1, "kot", ""), note(1, "kot", "", collection=2)],
}


def stored_keys(warehouse):
    return [
        rows(warehouse.read_raw(entity), "collection_id", "id") for entity in ENTITIES
    ]


def test_rollback_preserves_earlier_tables_and_other_collections(spark, warehouse):
    limits.load_or_roll_back(warehouse, sources(spark, OVERSIZED), LABELLER)
    assert stored_keys(warehouse) == [[(1, 1), (2, 1)], [(2, 1)], [(2, 1)]]


def test_quarantines_invalid_source_row_and_loads_valid_rows(spark, warehouse):
    for _ in range(2):
        limits.load_with_quarantine(warehouse, sources(spark, OVERSIZED), LABELLER)
    assert (
        rows(warehouse.quarantine[CARDS].read(), *CARDS.source)
        == OVERSIZED["cards"][:1]
    )
    assert warehouse.quarantine[NOTES].read().count() == 0
    assert stored_keys(warehouse) == [
        [(1, 1), (2, 1)],
        [(1, 2), (2, 1)],
        [(1, 1), (2, 1)],
    ]
