"""Segment learners with k-means on answer volume, pass rate and attendance."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import ANSWERED, RECALLED, named_exprs
from recallhouse.functions.units import DAY_MS, period_number
from recallhouse.storage.scratch import materialize

_FEATURES = ("ln(answers)", "pass_rate", "attendance")

# K-means occasionally produces an empty cluster, in which case it is retried with the next seed.
_KMEANS_SEEDS = range(20)


def build_learner_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each collection's answer count, pass rate and fraction of days with an answer."""
    return (
        reviews.where(ANSWERED)
        .groupBy("collection_id", period_number("id", DAY_MS).alias("day"))
        .agg(*named_exprs(answers="count(*)", recalled=f"count_if({RECALLED})"))
        .groupBy("collection_id")
        .agg(
            *named_exprs(
                answers="sum(answers)",
                pass_rate="sum(recalled) / sum(answers)",
                attendance="count(*) / (max(day) - min(day) + 1)",
            )
        )
    )


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add a ``point`` array of feature z-scores, using 0 for constant features."""
    moments = profiles.selectExpr(
        *[
            f"array(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), 0))"
            for x in _FEATURES
        ]
    ).first()
    z_scores = [
        f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
        for feature, (mean, stddev) in zip(_FEATURES, moments)
    ]
    return profiles.withColumn("point", F.expr(f"array({', '.join(z_scores)})"))


def segment_learners(reviews: DataFrame, num_segments: int = 5) -> DataFrame:
    """Assign each profile a ``segment``. Given enough distinct profiles, no segment is empty."""
    profiles = materialize(build_learner_profiles(reviews))
    points = _standardize_features(profiles)
    k = points.select("point").distinct().limit(num_segments).count()
    if k < 2:
        return profiles.withColumn("segment", F.lit(0))
    points = points.withColumn("features", array_to_vector(F.col("point")))
    for seed in _KMEANS_SEEDS:
        kmeans = KMeans(
            k=k, seed=seed, initSteps=3, maxIter=300, predictionCol="segment"
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points).select(*profiles.columns, "segment")
    raise RuntimeError(f"k-means left one of {k} segments empty from every start")
