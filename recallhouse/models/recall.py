"""Predict whether a learner will recall a note, using point-in-time features.

To avoid leakage, no feature uses the answer itself, a later review or a card's current state.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import ANSWERED, FAILED, RECALLED, named_exprs
from recallhouse.functions.units import DAY_MS, period_number
from recallhouse.operators.history import count_before, earliest_value, previous_value
from recallhouse.operators.skew import salted_join
from recallhouse.plans.report import minutes_between
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import REVIEW_KEY
from recallhouse.session import temporarily
from recallhouse.settings import TRAINING_TASK_ROWS
from recallhouse.storage.scratch import materialize

DAY_KEY = ["collection_id", "day"]

_GAP_MINUTES = minutes_between("last_id", "id")

# Missing (null) feature values are imputed as 0.
FEATURES = {
    "log_gap": f"ln({_GAP_MINUTES})",
    "log_planned_gap": "log1p(lastivl / 60)",
    "log_overdue": f"log1p({_GAP_MINUTES} / (lastivl / 60 + 1440))",
    "log_passes": "log1p(passes)",
    "log_failures": "log1p(failures)",
    "failure_share": "failures / (passes + failures + 2)",
    "first_failed": "first_ease = 1",
    "last_failed": "last_ease = 1",
    "last_hard": "last_ease = 2",
    "last_easy": "last_ease = 4",
    "after_sibling": "last_card != card_id",
    "is_scheduled": "type = 1",
    "is_relearning": "type = 2",
    "is_extra_practice": "type = 3",
    "learner_log_odds": "learner_log_odds",
}

# Keeps every probability strictly between 0 and 1.
_MAX_LOG_ODDS = 14


def _with_day(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("day", period_number("id", DAY_MS))


def _historical_log_odds(reviews: DataFrame) -> DataFrame:
    """Compute the smoothed log odds of recall over all preceding days, per collection and day."""
    window = (
        "OVER (PARTITION BY collection_id ORDER BY day"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    # New learners start from a prior of 16 recalled answers out of 20.
    odds = f"(nvl(sum(passes) {window}, 0) + 16) / (nvl(sum(failures) {window}, 0) + 4)"
    return (
        reviews.groupBy(DAY_KEY)
        .agg(
            *named_exprs(passes=f"count_if({RECALLED})", failures=f"count_if({FAILED})")
        )
        .selectExpr(*DAY_KEY, f"ln({odds}) AS learner_log_odds")
    )


def build_examples(data: StudyData) -> DataFrame:
    """Build the ``recalled`` label and ``FEATURES`` for each answer after a note's first review."""
    reviews = data.note_history(
        data.note_ids,
        last_id=previous_value("id"),
        last_ease=previous_value("ease"),
        last_card=previous_value("card_id"),
        first_ease=earliest_value("ease"),
        passes=count_before(RECALLED),
        failures=count_before(FAILED),
    )
    answers = _with_day(reviews.where(f"last_id IS NOT NULL AND {ANSWERED}"))
    all_reviews = _with_day(data.reviews)
    hot_days = data.hot.finder.groups(all_reviews, DAY_KEY)
    return salted_join(
        answers, _historical_log_odds(all_reviews), DAY_KEY, hot_days, "left"
    ).selectExpr(
        "collection_id",
        "id AS review_id",
        "note_id",
        f"{RECALLED} AS recalled",
        *[f"nvl(float({sql}), 0F) AS {name}" for name, sql in FEATURES.items()],
    )


def _fit_log_odds(train_df: DataFrame) -> str:
    """Return SQL for the fitted log odds of recall, or the smoothed log odds if one class is absent."""
    passes, failures = train_df.selectExpr(
        "count_if(recalled)", "count_if(NOT recalled)"
    ).first()
    if not (passes and failures):
        return f"ln({passes + 1} / {failures + 1})"
    labeled_df = train_df.select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        *named_exprs(label="double(recalled)"),
    )
    model = LogisticRegression(
        regParam=10 / (passes + failures), maxIter=30, tol=1e-4
    ).fit(labeled_df)
    terms = [
        f"{weight}D * {name}" for name, weight in zip(FEATURES, model.coefficients)
    ]
    return " + ".join([f"{model.intercept}D", *terms])


def fit_and_predict(data: StudyData, train_until: datetime) -> DataFrame:
    """Fit a logistic regression on the examples before ``train_until`` and score the rest."""
    is_training = f"review_id < {int(train_until.timestamp() * 1000)}"
    spark = data.reviews.sparkSession
    # Training needs many times the on-disk size in memory, so give each task one small file.
    examples = materialize(
        build_examples(data), maxRecordsPerFile=str(TRAINING_TASK_ROWS.of(spark))
    )
    num_partitions = max(
        len(examples.inputFiles()), spark.sparkContext.defaultParallelism
    )
    with temporarily(spark, {"spark.sql.files.minPartitionNum": num_partitions}):
        log_odds = _fit_log_odds(examples.where(is_training))
    clipped = f"least(greatest({log_odds}, -{_MAX_LOG_ODDS}), {_MAX_LOG_ODDS})"
    return examples.where(f"NOT {is_training}").selectExpr(
        *REVIEW_KEY, "note_id", "recalled", f"1 / (1 + exp(-{clipped})) AS probability"
    )
