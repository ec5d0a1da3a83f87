"""Train both detectors on labelled phrases. Each produces a table of n-gram weights.

The primary detector is a softmax regression on bags of character n-grams (see Joulin et al., "Bag
of Tricks for Efficient Text Classification", 2017). The fallback is naive Bayes on the same n-grams
(see Dunning, "Statistical Identification of Language", 1994), which makes different errors.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexerModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.text import (
    MAX_NGRAM_LENGTH,
    character_grams,
    clean_text,
    has_enough_text,
)
from recallhouse.language.gram_detector import build_ngram_detectors
from recallhouse.language.labeller import LabelRules, NoteLabeller
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import lookup_join
from recallhouse.schemas import DETECTOR_WEIGHTS, to_ddl
from recallhouse.session import run_concurrently
from recallhouse.settings import MAX_LANGUAGES
from recallhouse.storage.scratch import materialize
from recallhouse.storage.table import Table

TRAINED_WEIGHTS_SCHEMA = {**DETECTOR_WEIGHTS, "weight": "double"}

PROFILES_SCHEMA = {
    "language": "string",
    "gram": "string",
    "occurrences": "bigint",
    "log_probability": "double",
}

# Feature hashing uses twice as many buckets as n-grams, capped by this total coefficient count.
# No n-gram is dropped; those that collide share their bucket's weights.
MOST_COEFFICIENTS = 2_000_000


def weights_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that stores trained detector weights."""
    key = ["detector", "gram", "language"]
    return Table(spark, f"{folder}/detector_weights", TRAINED_WEIGHTS_SCHEMA, key)


def profiles_table(spark: SparkSession, folder: str) -> Table:
    """Return the table that stores the fallback detector's n-gram counts."""
    return Table(
        spark, f"{folder}/language_profiles", PROFILES_SCHEMA, ["language", "gram"]
    )


def prepare_samples(samples: DataFrame, held_out: bool) -> DataFrame:
    """Return the labelled training or test phrases with enough text, in a ``cleaned`` column."""
    # The explode blocks predicate pushdown, which would clean each phrase again in the filter.
    return (
        samples.where(f"held_out = {held_out} AND label IS NOT NULL")
        .select(
            "sample_id",
            "label",
            F.explode(F.array(clean_text("phrase"))).alias("cleaned"),
        )
        .where(has_enough_text("cleaned"))
    )


def _collect_language_rows(df: DataFrame) -> list[Row]:
    """Collect a DataFrame with one row per language, raising if it exceeds ``MAX_LANGUAGES``."""
    limit = MAX_LANGUAGES.of(df.sparkSession)
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"the phrases have more than {limit} labels; see {MAX_LANGUAGES.key}"
        )
    return rows


def fit_classifier(
    training: DataFrame, iterations: int = 20, penalty: float = 1e-5
) -> DataFrame:
    """Fit the primary detector on the ``label`` and ``cleaned`` columns and return its weights."""
    spark = training.sparkSession
    phrases = materialize(training.select("label", "cleaned"))
    languages = sorted(
        row.label for row in _collect_language_rows(phrases.select("label").distinct())
    )
    if len(languages) < 2:
        placeholder_weights = [
            ("primary", " ", language, 0.0) for language in languages
        ]
        return spark.createDataFrame(
            placeholder_weights, to_ddl(TRAINED_WEIGHTS_SCHEMA)
        )

    ngrams_df = phrases.select("label", character_grams("cleaned").alias("grams"))
    vocabulary = materialize(ngrams_df.selectExpr("explode(grams) AS gram").distinct())
    n_buckets = min(
        max(2 * vocabulary.count(), 2**12), MOST_COEFFICIENTS // len(languages)
    )
    hashing_tf = HashingTF(inputCol="grams", outputCol="counts", numFeatures=n_buckets)
    # L2-normalize so that a long mislabelled passage has no more influence than a single word.
    normalizer = Normalizer(inputCol="counts", outputCol="features")
    indexer = StringIndexerModel.from_labels(
        languages, inputCol="label", outputCol="target"
    )
    features_df = indexer.transform(
        normalizer.transform(hashing_tf.transform(ngrams_df))
    )
    features_df = features_df.select("target", "features").persist()
    model = LogisticRegression(
        labelCol="target",
        family="multinomial",
        fitIntercept=False,
        standardization=False,
        regParam=penalty,
        maxIter=iterations,
    ).fit(features_df)
    features_df.unpersist()

    # Without an intercept, scaling does not change the predicted language. Detectors divide by the
    # square root of the text length, and that length is the number of n-grams of each size.
    coefficients = model.coefficientMatrix.toArray() / np.sqrt(MAX_NGRAM_LENGTH)
    bucket_weights = pa.table(
        {"bucket": np.arange(n_buckets), "weights": list(coefficients.T)}
    )
    return (
        hashing_tf.transform(vocabulary.selectExpr("gram", "array(gram) AS grams"))
        .select("gram", F.unwrap_udt("counts")["indices"][0].alias("bucket"))
        .join(F.broadcast(spark.createDataFrame(bucket_weights)), "bucket")
        .select(
            F.lit("primary").alias("detector"),
            "gram",
            F.explode(F.map_from_arrays(F.lit(languages), "weights")).alias(
                "language", "weight"
            ),
        )
    )


def fit_profiles(training: DataFrame) -> DataFrame:
    """Compute n-gram counts and add-one smoothed log probabilities for each language."""
    counts = materialize(
        training.select(
            F.col("label").alias("language"), F.explode(character_grams("cleaned"))
        )
        .where("trim(col) != ''")
        .groupBy("language", F.col("col").alias("gram"))
        .agg(*named_exprs(occurrences="count(*)"))
    )
    return lookup_join(counts, _smoothed_totals(counts), ["language"]).selectExpr(
        "language",
        "gram",
        "occurrences",
        "ln((occurrences + 1) / total) AS log_probability",
    )


def _smoothed_totals(counts: DataFrame) -> DataFrame:
    """Return each language's smoothing denominator: total occurrences plus global vocabulary size."""
    vocabulary_size = counts.select("gram").distinct().count()
    return counts.groupBy("language").agg(
        *named_exprs(total=f"sum(occurrences) + {vocabulary_size}")
    )


def profile_weights(profiles: DataFrame) -> DataFrame:
    """Return the fallback detector's weights: each known n-gram's log probability per language."""
    unseen_log_probs = [
        F.struct(
            F.lit(row.language).alias("language"),
            F.log(F.lit(1 / row.total)).alias("floor"),
        )
        for row in _collect_language_rows(_smoothed_totals(profiles))
    ]
    if not unseen_log_probs:
        return profiles.sparkSession.createDataFrame([], to_ddl(TRAINED_WEIGHTS_SCHEMA))
    return (
        profiles.groupBy("gram")
        .agg(
            *named_exprs(
                seen="map_from_entries(collect_list(struct(language, log_probability)))"
            )
        )
        .select("gram", "seen", F.inline(F.array(*unseen_log_probs)))
        .selectExpr(
            "'fallback' AS detector",
            "gram",
            "language",
            "nvl(seen[language], floor) AS weight",
        )
    )


def train_detectors(samples: DataFrame, folder: str) -> None:
    """Fit both detectors on the training split and save their weights in ``folder``."""
    spark = samples.sparkSession
    training = prepare_samples(samples, held_out=False)
    fit_functions = (fit_classifier, lambda df: profile_weights(fit_profiles(df)))
    weights = union_by_name(
        run_concurrently(spark, lambda fit: fit(training), fit_functions)
    )
    weights_table(spark, folder).replace(weights)


def load_trained_labeller(
    spark: SparkSession, folder: str, rules: LabelRules = LabelRules()
) -> NoteLabeller:
    """Build a labeller from the detectors saved by ``train_detectors``."""
    primary, fallback = build_ngram_detectors(weights_table(spark, folder).read())
    return NoteLabeller(primary, fallback, rules)
