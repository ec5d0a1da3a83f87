"""A helper for aliasing SQL expressions, and predicates shared across metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grades: 1 failed, 2 hard, 3 good, 4 easy. Grade 0 marks a manually rescheduled card.
ANSWERED = "ease BETWEEN 1 AND 4"
RECALLED = "ease BETWEEN 2 AND 4"
FAILED = "ease = 1"

# An answer to a scheduled review, as opposed to learning steps and extra practice.
SCHEDULED_ANSWER = f"type = 1 AND {ANSWERED}"

# A lapse is a failure on an already learned card, either in a review or in extra practice.
LAPSE = f"{FAILED} AND type IN (1, 3)"

# The fraction of answers in a group with a passing grade.
PASS_RATE = f"count_if({RECALLED}) / count(*)"


def named_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``named_exprs(reviews="count(*)")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]
