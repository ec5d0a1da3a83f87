import re

from recallhouse.audits.report_diff import diff_after_upsert
from recallhouse.plans.conform import conform
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import ENTITIES
from tests.comparing import rows
from tests.samples import LABELLER, card, create_df, note, review


def test_diff_builds_each_report_with_one_shuffle(spark, configure, capsys):
    def create_study_data(*tables):
        source_dfs = [
            create_df(spark, e.source, records) for e, records in zip(ENTITIES, tables)
        ]
        return StudyData(
            *[conform(e, df, LABELLER) for e, df in zip(ENTITIES, source_dfs)]
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    existing = create_study_data(
        [review(n, n) for n in (1, 2, 3, 4)],
        [card(n, n) for n in (1, 2, 3, 4)],
        [note(n, "gatto", "") for n in (1, 2, 3, 4)],
    )
    batch = create_study_data(
        [review(5, 1)], [card(2, 9), card(3, 3, reps=8)], [note(4, "kot", "")]
    )
    diff_df = diff_after_upsert(existing, batch)
    diff_df.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffle_keys = sorted(re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan))
    assert shuffle_keys == 2 * ["collection_id"] + 2 * ["collection_id, review_id"]
    assert rows(diff_df.drop("collection_id")) == [
        (1, "updated", False, False, True),
        (2, "removed", None, None, None),
        (4, "updated", False, True, False),
        (5, "added", None, None, None),
    ]
