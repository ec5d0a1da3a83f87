"""Approximate metrics across all learners, using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.units import utc_date
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import CARD_KEY

# HyperLogLog with 2**14 registers: 0.8% standard error, and nearly exact at low cardinality.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def _hll_sketch_sql(*columns: str) -> str:
    return f"hll_sketch_agg(xxhash64({', '.join(columns)}), {HLL_LG_CONFIG_K})"


def _approx_distinct_sql(sketch_expr: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}))"


def monthly_reach(data: StudyData) -> DataFrame:
    """Count reviews and estimate distinct notes and learners per language, by month and overall."""
    month = F.trunc(utc_date("id"), "month").alias("month")
    monthly_sketches = (
        data.reviews.groupBy(*CARD_KEY, month)
        .count()
        .join(data.card_notes(data.note_labels), CARD_KEY)
        .groupBy("language", "month")
        .agg(
            *named_exprs(
                reviews="sum(count)",
                notes=_hll_sketch_sql("collection_id", "note_id"),
                learners=_hll_sketch_sql("collection_id"),
            )
        )
    )
    agg_exprs = named_exprs(
        reviews="sum(reviews)",
        notes=_approx_distinct_sql("notes"),
        learners=_approx_distinct_sql("learners"),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS period"
        )
        .groupBy("language", "period")
        .agg(*agg_exprs)
    )


def rolling_active_cards(
    reviews: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct cards reviewed in the trailing windows ending on each study day.

    Reviews are scanned once to build daily sketches, which are exploded to each window they fall in.
    """
    daily_sketches = (
        reviews.where("card_id IS NOT NULL")
        .groupBy(utc_date("id").alias("day"))
        .agg(*named_exprs(reviews="count(*)", cards=_hll_sketch_sql(*CARD_KEY)))
    )
    card_count_exprs = {
        f"cards_{days}d": _approx_distinct_sql(f"if(age < {days}, cards, NULL)")
        for days in window_days
    }
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
        )
        .groupBy(*named_exprs(study_date="date_add(day, age)"))
        .agg(
            *named_exprs(reviews="max(if(age = 0, reviews, NULL))", **card_count_exprs)
        )
        .where("reviews IS NOT NULL")
    )


def answer_time_quantiles(
    reviews: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate answer time percentiles per review type and grade."""
    fractions = ", ".join(f"{p / 100}D" for p in percentiles)
    quantiles = f"percentile_approx(time, array({fractions}), {QUANTILE_ACCURACY})"
    percentile_exprs = {
        f"p{p}_seconds": f"{quantiles}[{i}]" for i, p in enumerate(percentiles)
    }
    return (
        reviews.where("type IS NOT NULL AND ease IS NOT NULL AND time >= 0")
        .groupBy("type", "ease")
        .agg(*named_exprs(reviews="count(*)", **percentile_exprs))
    )
