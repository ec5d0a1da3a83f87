"""Query entry points that fit the models on an export folder or a warehouse."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from recallhouse.analytics.vocabulary import answers_per_term
from recallhouse.models.difficulty import fit_difficulty_ratings
from recallhouse.models.half_life import fit_half_lives
from recallhouse.models.memory import predict_card_memory
from recallhouse.models.recall import fit_and_predict
from recallhouse.models.segments import segment_learners
from recallhouse.plans.inputs import read_reviews, read_study_data
from recallhouse.schemas import AS_OF

TRAIN_UNTIL = datetime(2025, 12, 1, tzinfo=timezone.utc)


def word_difficulty_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each word's difficulty, controlling for the ability of the learners who study it."""
    return fit_difficulty_ratings(answers_per_term(read_study_data(spark, folder)))


def forgetting_half_life(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of days until each learner forgets half of their scheduled cards."""
    return fit_half_lives(read_reviews(spark, folder))


def predict_recall(
    spark: SparkSession, folder: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Train on answers before ``train_until`` and predict recall probability for the rest."""
    return fit_and_predict(read_study_data(spark, folder), train_until)


def learner_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster learners into five segments by answer volume, pass rate and attendance."""
    return segment_learners(read_reviews(spark, folder))


def fit_memory_model(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit a memory model per learner and return each card's stability and recall probability."""
    data = read_study_data(spark, folder)
    return predict_card_memory(data.reviews, data.cards, as_of)
