"""Test the on-disk size of warehouse tables."""

import random
from pathlib import Path

import pytest

from recallhouse.plans.refresh import refresh
from recallhouse.schemas import REVIEWS
from tests.comparing import rows
from tests.samples import DAY, LABELLER, T, card, note, review, write_exports

IDS = sorted(random.Random(1).sample(range(T, T + 10 * DAY), 20_000))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    source_dir = write_exports(
        tmp_path_factory.mktemp("source"),
        revlog=[review(id, 1) for id in IDS],
        cards=[card(1, 1)],
        notes=[note(1, "gatto", "")],
    )
    return refresh(
        spark, source_dir, str(tmp_path_factory.mktemp("warehouse")), LABELLER
    )


def test_review_id_and_date_stay_within_bytes_per_row_limit(warehouse):
    max_bytes_per_row = {
        warehouse.raw[REVIEWS]: 4,
        warehouse.staging: 4,
        warehouse.report: 12,
    }
    for table, limit in max_bytes_per_row.items():
        total_bytes = sum(
            file.stat().st_size for file in Path(table.location).rglob("*.parquet")
        )
        assert total_bytes < limit * len(IDS)
        assert rows(table.read().selectExpr("unix_millis(review_date)")) == [
            (id,) for id in IDS
        ]


def test_published_views_expose_review_date(spark, warehouse):
    warehouse.publish()
    for name in ("raw_revlog", "staged_reviews", "review_report"):
        dates_df = spark.sql(f"SELECT unix_millis(review_date) FROM {name}")
        assert rows(dates_df) == [(id,) for id in IDS]
