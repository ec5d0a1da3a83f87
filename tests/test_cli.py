import shutil

import pytest

from recallhouse.analytics.queries import count_reviews_per_note, study_sessions
from recallhouse.cli import main
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import REVIEWS
from recallhouse.streaming.ingest import LiveReviews
from tests.comparing import rows
from tests.samples import build_database_file, read_export, review


def review_keys(folder, table):
    return {(row["collection_id"], row["id"]) for row in read_export(folder, table)}


def test_lists_and_runs_queries_by_name(spark, odd_folder, tmp_path, capsys):
    main(["list"])
    assert "study_streaks" in capsys.readouterr().out
    main(
        [
            "query",
            "study_streaks",
            "--source",
            odd_folder,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 6
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "streaks", "--source", odd_folder])


def test_train_refresh_check_backfill_and_analyse(spark, odd_folder, tmp_path, capsys):
    detectors_path = str(tmp_path / "detectors")
    warehouse_path = str(tmp_path / "warehouse")
    source_args = ["--source", odd_folder]
    warehouse_args = ["--warehouse", warehouse_path]
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["check", *warehouse_args])
    main(["train", *source_args, "--to", detectors_path])
    main(
        [
            "refresh",
            *source_args,
            *warehouse_args,
            "--detectors",
            detectors_path,
            "--languages",
            "it",
            "PT",
        ]
    )
    warehouse = Warehouse(spark, warehouse_path)
    assert set(rows(warehouse.report.read(), "language")) == {
        ("it",),
        ("PT",),
        ("NULL",),
    }

    main(["rebuild", *warehouse_args])
    main(["check", *warehouse_args])
    main(["unused", *warehouse_args])
    main(["unused", *warehouse_args, "--retention-days", "0"])
    assert capsys.readouterr().out.count("/review_report/data/") == 1
    main(["publish", *warehouse_args, "--database", "default"])
    warehouse.reset_cursors(REVIEWS)
    with pytest.raises(SystemExit, match="breaks"):
        main(["check", *warehouse_args])

    main(["backfill", "revlog", *source_args, *warehouse_args])
    main(["check", *warehouse_args])
    source_keys = review_keys(odd_folder, "revlog") | review_keys(
        odd_folder, "revlog_feed"
    )
    loadable_count = sum(id > 0 for _, id in source_keys)
    assert rows(spark.sql("SELECT count(*) FROM staged_reviews")) == [(loadable_count,)]
    assert (
        count_reviews_per_note(spark, warehouse_path).toPandas().total_reviews.sum()
        == loadable_count
    )
    assert (
        study_sessions(spark, warehouse_path).toPandas().reviews.sum() == loadable_count
    )


def test_loads_single_file_from_arbitrary_path(spark, odd_folder, tmp_path):
    (tmp_path / "_my collection.db").write_bytes(
        build_database_file(revlog=[review(5, 1)])
    )
    base_args = ["--source", odd_folder, "--warehouse", str(tmp_path / "warehouse")]
    file_args = ["--files", str(tmp_path / "_my collection.db"), "--pattern", "*.db"]
    main(["refresh-files", *base_args, *file_args, "--collection", "7"])
    assert rows(
        Warehouse(spark, base_args[-1]).read_raw(REVIEWS), "collection_id", "id"
    ) == [(7, 5)]


def test_stream_ingests_existing_inbox_files(spark, odd_folder, tmp_path):
    (tmp_path / "revlog_feed").mkdir()
    shutil.copy(f"{odd_folder}/revlog_feed.parquet", tmp_path / "revlog_feed")
    state_path = str(tmp_path / "state")
    main(
        [
            "stream",
            "reviews",
            "--source",
            odd_folder,
            "--inbox",
            str(tmp_path),
            "--state",
            state_path,
        ]
    )
    stored_keys = rows(LiveReviews(spark, state_path).read(), "collection_id", "id")
    assert stored_keys == sorted(review_keys(odd_folder, "revlog_feed"))
