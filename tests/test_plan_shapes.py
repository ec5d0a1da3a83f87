"""Tests for physical plan properties that determine performance at scale."""

import re

import pyarrow.parquet as pq
import pytest

from recallhouse.analytics.queries import hardest_words, rolling_retention
from recallhouse.operators.skew import find_hot_groups
from recallhouse.plans.cursors import filter_above_cursor
from recallhouse.plans.deliveries import NewDeliveries
from recallhouse.plans.feeds import get_latest_deliveries
from recallhouse.plans.file_load import FILE_KEY, read_file_rows
from recallhouse.plans.load import load_run
from recallhouse.plans.queries import review_report, staged_reviews, transform_notes
from recallhouse.plans.report import learning_report
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, NOTE_KEY, REVIEWS
from recallhouse.sources.exports import Exports
from recallhouse.storage import scratch
from recallhouse.streaming.jobs import JOBS
from tests.samples import T, feed_row, create_df, read_export, review


@pytest.fixture
def plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_labelling_needs_no_shuffle_and_one_pass_per_detector(spark, odd_folder, plan):
    plan_text = plan(transform_notes(spark, odd_folder).where("word != 'NULL'"))
    assert "Exchange" not in plan_text and "BatchEvalPython" not in plan_text
    assert plan_text.count("ArrowEvalPython") == 2


def test_report_windows_and_sort_share_one_shuffle(spark, odd_folder, plan):
    plan_text = plan(learning_report(staged_reviews(spark, odd_folder), hot_notes=None))
    assert [plan_text.count(node) for node in ("Exchange", "Sort", "Window")] == [
        1,
        1,
        1,
    ]


def test_stored_report_is_globally_sorted_across_files(
    spark, odd_folder, as_if_huge, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    files = sorted(review_report(spark, odd_folder).inputFiles())
    columns = ["collection_id", "note_id", "review_id"]
    parts = [pq.read_table(file, columns=columns).to_pylist() for file in files]
    keys = [tuple(row.values()) for part in parts for row in part]
    assert len(files) > 1 and keys == sorted(keys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder, plan):
    plan_text = plan(rolling_retention(spark, odd_folder))
    assert "EqualTo(type,1)" in plan_text
    assert (
        "ReadSchema: struct<collection_id:bigint,id:bigint,ease:smallint,type:smallint>"
        in plan_text
    )


def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_folder, plan):
    feed_df = Exports(spark, odd_folder).feed(REVIEWS)
    for result in (hardest_words(spark, odd_folder), get_latest_deliveries(feed_df)):
        assert re.search(r"WindowGroupLimit .* Partial", plan(result))


def test_daily_reviews_are_appended_without_merge_on_read(spark, tmp_path, plan):
    warehouse = Warehouse(spark, str(tmp_path))
    for day in (1, 2):
        load_run(warehouse, {REVIEWS: create_df(spark, "revlog", [review(day, 1)])})
    assert [commit.rows for commit in warehouse.raw[REVIEWS].commits()] == [1, 1]
    assert "Join" not in plan(warehouse.read_raw(REVIEWS))


def test_cursor_and_batch_date_filters_are_pushed_down(
    spark, odd_folder, tmp_path, plan
):
    exports = Exports(spark, odd_folder)
    warehouse = Warehouse(spark, str(tmp_path))
    cursors_df = create_df(
        spark, "high_watermarks", [(1, "cards", 105), (2, "cards", 107)]
    )
    filtered_df = filter_above_cursor(exports.read("cards"), CARDS, cursors_df)
    assert re.search(r"PushedFilters: .*GreaterThan\(mod,105\)", plan(filtered_df))
    watermarks = {1: 105, 2: 107}
    cards = read_export(odd_folder, "cards")
    assert filtered_df.count() == sum(
        (c["mod"] or 0) > watermarks.get(c["collection_id"], 0) for c in cards
    )

    pending = NewDeliveries(exports, warehouse.deliveries)
    assert re.search(r"PushedFilters: .*In\(batch_date", plan(pending.feeds[CARDS]))
    pending.mark_loaded()
    remaining = NewDeliveries(exports, warehouse.deliveries)
    assert not remaining.full_copies and not remaining.feeds


@pytest.fixture
def written_plans(monkeypatch, plan):
    """Capture the physical plan of every DataFrame materialized during the test."""
    plans = []
    original_write = scratch.write_and_reread

    def spy_write(rows, location):
        plans.append(plan(rows))
        return original_write(rows, location)

    monkeypatch.setattr(scratch, "write_and_reread", spy_write)
    return plans


def test_database_files_are_never_shuffled(spark, data_dir, as_if_huge, written_plans):
    files_df = Exports(spark, f"{data_dir}/sf0.001").read("collection_files")
    read_file_rows(files_df, files_df.select(FILE_KEY))
    content_plans = [text for text in written_plans if "content" in text]
    assert len(content_plans) == 1 and "Exchange" not in content_plans[0]


def test_report_adds_one_shuffle_for_non_skewed_notes(
    spark, odd_folder, as_if_huge, plan
):
    staged_df = staged_reviews(spark, odd_folder)
    lines = (
        plan(learning_report(staged_df, find_hot_groups(staged_df, NOTE_KEY)))
        .strip()
        .splitlines()
    )
    assert "staged_reviews" in lines[-1]
    scan_ancestors = [line for line in lines if not line.lstrip().startswith(":")]
    assert sum("Exchange" in line for line in scan_ancestors) == 1


def test_micro_batch_processes_only_affected_collection(
    spark, odd_folder, tmp_path, written_plans
):
    job = JOBS["report"](Exports(spark, odd_folder), str(tmp_path))
    feeds = [[feed_row(1, 2, review(T + 1, 1, collection=6))], [], []]
    written_plans.clear()
    job.store(
        job.updates(*(create_df(spark, *feed) for feed in zip(job.inputs, feeds))), 0
    )
    seed_folder = job.raw[REVIEWS].commits()[0].folder
    scans = [
        line
        for text in written_plans
        for line in text.splitlines()
        if seed_folder in line
    ]
    assert scans and all("EqualTo(collection_id,6)" in scan for scan in scans)
    assert job.table.commits()[-1].rows == 9
