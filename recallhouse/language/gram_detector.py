"""N-gram language detectors backed by a table of ``gram``, ``language`` and ``weight``.

Each n-gram occurrence in the padded text adds its weight to its language's total. Among languages
with at least one match, the highest total is selected. A prediction holds that ``language``, its
total as ``score``, and a ``confidence``: its softmax probability, with totals divided by the square
root of the padded text length. The pretrained detectors and both trained ones use this format.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.text import MAX_NGRAM_LENGTH, character_grams
from recallhouse.language.gram_matrix import TIE_MARGIN, predict_languages, pack_weights
from recallhouse.language.labeller import Detector, LabelRules, NoteLabeller
from recallhouse.operators.skew import find_hot_groups, salted_join
from recallhouse.session import ship_modules_with_tasks
from recallhouse.settings import DETECTOR_CELLS
from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import materialize

ship_modules_with_tasks(__name__)

ROLES = ("primary", "fallback")


class BroadcastDetector:
    """Scores texts against broadcast weights, without a shuffle."""

    def __init__(self, spark: SparkSession, weights: pa.Table):
        matrix = spark.sparkContext.broadcast(pack_weights(weights))

        @F.arrow_udf("language string, score double, confidence double")
        def predict_udf(texts: pa.Array) -> pa.Array:
            return predict_languages(matrix.value, texts)

        # Marked nondeterministic so a downstream filter does not repeat cleaning and scoring.
        self._verdict = predict_udf.asNondeterministic()

    def judge(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        return df.withColumns(
            {name: self._verdict(text) for name, text in texts.items()}
        )


class JoinDetector:
    """Scores texts by joining their n-grams with a weights table of any size."""

    def __init__(self, weights: DataFrame):
        self._weights = weights.select("gram", "language", "weight")

    def judge(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        inputs = {f"_text_of_{name}": name for name in texts}
        input_df = materialize(
            df.withColumns({col: texts[name] for col, name in inputs.items()})
        )
        distinct_texts = input_df.select(
            F.explode(F.array(*inputs)).alias("text")
        ).distinct()
        predictions = materialize(self._verdicts(distinct_texts))
        scored = input_df
        for col, name in inputs.items():
            hot_keys = find_hot_groups(input_df, [col])
            scored = salted_join(
                scored, predictions.toDF(col, name), [col], hot_keys, "left"
            )
        return scored.drop(*inputs)

    def _verdicts(self, texts: DataFrame) -> DataFrame:
        # Key by hash to avoid copying the full text onto each of its n-gram rows.
        hashed = texts.selectExpr("text", "unhex(sha2(text, 256)) AS digest")
        ngrams = hashed.select(
            "digest", F.explode(character_grams("text")).alias("gram")
        )
        totals = (
            salted_join(
                ngrams, self._weights, ["gram"], find_hot_groups(ngrams, ["gram"])
            )
            .groupBy("digest", "language")
            .agg(*named_exprs(total="cast(sum(weight) AS double)"))
            .groupBy("digest")
            .agg(
                *named_exprs(
                    score="max(total)", rivals="collect_list(struct(language, total))"
                )
            )
        )
        prediction = named_exprs(
            language=f"array_min(filter(rivals, r -> r.total >= score - {TIE_MARGIN})).language",
            score="score",
            confidence="1 / aggregate(rivals.total, 0D,"
            " (odds, total) -> odds + exp((total - score) / sqrt(length(text) + 2)))",
        )
        return hashed.join(totals, "digest").select(
            "text", F.struct(*prediction).alias("verdict")
        )


def collect_weights_if_small(weights: DataFrame) -> pa.Table | None:
    """Collect the weights of valid-length n-grams, or return None above ``DETECTOR_CELLS`` rows."""
    if weights.count() > DETECTOR_CELLS.of(weights.sparkSession):
        return None
    return weights.where(f"length(gram) BETWEEN 1 AND {MAX_NGRAM_LENGTH}").toArrow()


def can_broadcast(spark: SparkSession, weights: pa.Table | None) -> bool:
    """Check whether the n-gram-by-language matrix is non-empty and small enough to broadcast."""
    cells = (
        len(weights["gram"].unique()) * len(weights["language"].unique())
        if weights
        else 0
    )
    return 0 < cells <= DETECTOR_CELLS.of(spark)


def build_ngram_detectors(
    weights: DataFrame, names: Sequence[str] = ROLES
) -> list[Detector]:
    """Build the named detectors from a weights table with an additional ``detector`` column.

    Detectors within ``settings.DETECTOR_CELLS`` are broadcast, which is about ten times faster.
    """
    spark = weights.sparkSession
    collected = collect_weights_if_small(weights)

    def build_detector(name: str) -> Detector:
        detector_weights = collected and collected.filter(pc.field("detector") == name)
        if can_broadcast(spark, detector_weights):
            return BroadcastDetector(spark, detector_weights)
        return JoinDetector(weights.where(F.col("detector") == name))

    return [build_detector(name) for name in names]


def load_pretrained_labeller(
    exports: Exports, rules: LabelRules = LabelRules()
) -> NoteLabeller:
    """Build a labeller from the two detectors in the ``detector_weights`` export."""
    primary, fallback = build_ngram_detectors(exports.read("detector_weights"))
    return NoteLabeller(primary, fallback, rules)
