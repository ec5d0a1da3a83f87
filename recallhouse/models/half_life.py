"""Estimate each learner's half-life h, where recall probability after g days is 2 ** (-g / h).

The likelihood depends on recalled reviews only through the sum of their gaps, and varies smoothly
with the gaps of failed reviews. One aggregation therefore reduces any number of reviews to a
bounded histogram per learner, and bisection maximizes the likelihood on that single row.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import FAILED, SCHEDULED_ANSWER, named_exprs
from recallhouse.functions.units import DAY_MS
from recallhouse.operators.history import previous_value
from recallhouse.plans.study_data import card_history

MIN_HALF_LIFE_DAYS = 0.01
MAX_HALF_LIFE_DAYS = 10_000.0

# Gaps of failed reviews are grouped into bins 0.5% wide and replaced by the bin mean, which shifts
# the estimate by less than 0.01%. Every gap possible with 64-bit ids fits into 8,800 bins.
_BINS_PER_LOG_UNIT = 200
_BISECTIONS = 20


def _max_likelihood_half_life() -> Column:
    low = math.log(MIN_HALF_LIFE_DAYS)
    high = math.log(MAX_HALF_LIFE_DAYS)
    # Derivative of the log-likelihood with respect to ln(2) / h, in which it is concave.
    gradient = """aggregate(failures, -recalled_days, (total, bin) ->
        total + bin.days / expm1(ln(2) * bin.days / bin.answers / exp(log_h)))"""
    return F.expr(
        f"""exp(aggregate(sequence(1, {_BISECTIONS}), {(low + high) / 2}D, (log_h, step) ->
            log_h - signum({gradient}) * {(high - low) / 2}D / power(2, step)))"""
    )


def fit_half_lives(reviews: DataFrame) -> DataFrame:
    """Fit each collection's maximum-likelihood half-life, in days, from its scheduled reviews."""
    failure_bin = f"if({FAILED}, floor(ln(id - last_id) * {_BINS_PER_LOG_UNIT}), NULL)"
    histograms = (
        card_history(reviews, last_id=previous_value("id"))
        .where(f"last_id IS NOT NULL AND {SCHEDULED_ANSWER}")
        .groupBy("collection_id", *named_exprs(bin=failure_bin))
        .agg(
            *named_exprs(
                answers="count(*)", days=f"sum(double(id - last_id)) / {DAY_MS}"
            )
        )
        .groupBy("collection_id")
        .agg(
            *named_exprs(
                answers="sum(answers)",
                recalled="sum(if(bin IS NULL, answers, 0))",
                recalled_days="sum(if(bin IS NULL, days, 0))",
                failures="collect_list(if(bin IS NULL, NULL, struct(answers, days)))",
            )
        )
    )
    half_life = (
        F.when(F.expr("recalled = answers"), MAX_HALF_LIFE_DAYS)
        .when(F.expr("recalled = 0"), MIN_HALF_LIFE_DAYS)
        .otherwise(_max_likelihood_half_life())
    )
    return histograms.select(
        "collection_id", "answers", "recalled", half_life.alias("half_life_days")
    )
