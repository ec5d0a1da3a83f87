"""Tests for how rows are partitioned across tasks when building the derived tables."""

import pyarrow.parquet as pq
import pytest

from recallhouse.plans.conform import conform
from recallhouse.plans.load import load_run
from recallhouse.plans.report import build_report_without_staging, staging
from recallhouse.plans.study_data import StudyData
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import ENTITIES
from recallhouse.settings import BROADCAST_ROWS, HOT_GROUP_ROWS
from tests.comparing import rows
from tests.samples import LABELLER, T, card, create_df, note, review

NO_BROADCASTS = {BROADCAST_ROWS.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}


def sources(spark, **tables):
    return {
        entity: create_df(spark, entity.source, tables[entity.name])
        for entity in ENTITIES
    }


def max_rows_per_file(table):
    return max(pq.read_metadata(file).num_rows for file in table.read().inputFiles())


@pytest.mark.parametrize("collections", [1, 500], ids=["oversized", "ordinary"])
def test_reviews_per_task_are_bounded(spark, tmp_path, configure, collections):
    limits = {"spark.recallhouse.sortingTaskRows": 200, HOT_GROUP_ROWS.key: 100}
    configure({**NO_BROADCASTS, **limits})
    source_dfs = sources(
        spark,
        revlog=[
            review(T + n, n % 1000, collection=n % collections) for n in range(5000)
        ],
        cards=[card(n, n, collection=n % collections) for n in range(1000)],
        notes=[note(n, "gatto", "", collection=n % collections) for n in range(1000)],
    )
    warehouse = Warehouse(spark, str(tmp_path))
    load_run(warehouse, source_dfs, LABELLER)
    warehouse.rebuild()
    for table in (warehouse.staging, warehouse.report):
        assert table.count() == 5000 and max_rows_per_file(table) < 400

    report_from_staging = rows(warehouse.report.read())
    warehouse.report.replace(build_report_without_staging(warehouse.study_data()))
    assert rows(warehouse.report.read()) == report_from_staging
    assert max_rows_per_file(warehouse.report) < 400


def test_staging_keeps_collection_in_one_partition_and_preserves_reviews(
    spark, configure
):
    configure({**NO_BROADCASTS, "spark.sql.adaptive.coalescePartitions.enabled": False})
    source_dfs = sources(
        spark,
        revlog=[review(T + n, cid) for n, cid in enumerate([*range(20), 20, 99, None])],
        cards=[
            *(card(n, 1) for n in range(20)),
            card(20, 7),
            card(99, 1, collection=2),
        ],
        notes=[note(1, "gatto", ""), note(1, "kot", "", collection=2)],
    )
    staged_df = staging(
        StudyData(*(conform(e, source_dfs[e], LABELLER) for e in ENTITIES))
    )
    actual = rows(staged_df.selectExpr("review_id", "word", "spark_partition_id()"))
    assert [row[:2] for row in actual] == [
        (T + n, "gatto" if n < 20 else None) for n in range(23)
    ]
    assert len({partition_id for *_, partition_id in actual}) == 1
