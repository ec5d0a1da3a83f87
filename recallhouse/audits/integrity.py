"""Post-refresh integrity checks for a live warehouse."""

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.cursors import with_cursor
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import REVIEW_KEY, REVIEWS, ROW_KEY


def _find_unmatched_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return review keys that do not appear exactly once in each input."""
    combined = union_by_name(
        [left.selectExpr("*", "1 AS side"), right.selectExpr("*", "-1 AS side")]
    )
    key_counts = combined.groupBy(REVIEW_KEY).agg(
        *named_exprs(balance="sum(side)", times="count(*)")
    )
    return key_counts.where("balance != 0 OR times != 2")


def violations(warehouse: Warehouse) -> DataFrame:
    """Return the number of ``violations`` per ``rule``. All counts are 0 in a valid warehouse."""
    violations_by_rule = {}
    for entity, table in warehouse.raw.items():
        raw_df = table.read()
        duplicate_keys = raw_df.groupBy(ROW_KEY).count().where("count > 1")
        rows_with_cursor = with_cursor(raw_df, entity, warehouse.read_cursors())
        rows_past_cursor = rows_with_cursor.where(
            f"{entity.raw_cursor} > last_processed"
        )
        violations_by_rule[f"raw {entity.name}: keys are unique"] = duplicate_keys
        violations_by_rule[f"raw {entity.name}: no row is above its cursor"] = (
            rows_past_cursor
        )

    raw_review_keys = warehouse.read_raw(REVIEWS).select(ROW_KEY).toDF(*REVIEW_KEY)
    staging_df = warehouse.staging.read()
    report_df = warehouse.report.read()
    violations_by_rule["staging: one row per raw review"] = _find_unmatched_keys(
        raw_review_keys, staging_df.select(REVIEW_KEY)
    )
    violations_by_rule["report: one row per staged review with a note"] = (
        _find_unmatched_keys(
            staging_df.where("note_id IS NOT NULL").select(REVIEW_KEY),
            report_df.select(REVIEW_KEY),
        )
    )
    return union_by_name(
        df.selectExpr(f"'{rule}' AS rule", "count(*) AS violations")
        for rule, df in violations_by_rule.items()
    )
