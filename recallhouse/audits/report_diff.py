"""Diff the learning report before and after an upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.key_set import KeySet
from recallhouse.operators.keyed import diff_by_key, union_by_name
from recallhouse.plans.impact import find_affected_notes, get_note_reviews_and_cards
from recallhouse.plans.report import build_unordered_report
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import REVIEW_KEY, ROW_KEY

# Report columns grouped by change flag. The remaining columns are derived from these.
CHANGE_COLUMN_GROUPS = {
    "answer_changed": ["ease", "ivl", "time", "type"],
    "label_changed": ["note_id", "word", "language"],
    "history_changed": [
        "total_note_reviews",
        "review_rank_for_note",
        "minutes_since_last_review",
        "ease_difference_from_last",
        "ease_difference_from_first",
        "first_ease",
    ],
}


def diff_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return reviews that differ between two reports, flagging changed column groups on updates."""
    compare_cols = [
        column for columns in CHANGE_COLUMN_GROUPS.values() for column in columns
    ]
    flags = {
        flag: "if(old IS NULL OR new IS NULL, NULL, NOT ({}))".format(
            " AND ".join(f"old.{column} <=> new.{column}" for column in columns)
        )
        for flag, columns in CHANGE_COLUMN_GROUPS.items()
    }
    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'updated' END"
    return diff_by_key(old.select(*REVIEW_KEY, *compare_cols), new, REVIEW_KEY).select(
        *REVIEW_KEY, *named_exprs(change=change, **flags)
    )


def _union_versions(target: DataFrame, batch: DataFrame) -> DataFrame:
    dfs = (target, batch.select(target.columns))
    return union_by_name(df.withColumn("seq", F.lit(seq)) for seq, df in enumerate(dfs))


def _upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    _, unchanged = KeySet(batch.select(ROW_KEY)).split(target)
    return unchanged.unionByName(batch.select(target.columns))


def diff_after_upsert(existing: StudyData, batch: StudyData) -> DataFrame:
    """Return the report rows added, removed or updated by upserting ``batch`` into ``existing``.

    Both reports are built for the affected notes only.
    """
    versions = StudyData(*map(_union_versions, existing.tables, batch.tables))
    before = StudyData(*existing.tables, within=versions)
    after = StudyData(*map(_upsert, existing.tables, batch.tables), within=versions)
    affected_notes = find_affected_notes(batch, versions)

    def build_report(data: StudyData) -> DataFrame:
        return build_unordered_report(
            *get_note_reviews_and_cards(data, affected_notes), data.hot
        )

    return diff_reports(build_report(before), build_report(after))
