"""Adapters for pretrained Python detectors, such as model runtimes, libraries or custom models.

A loader takes no arguments and returns a function that maps a list of texts to language codes.
It runs on the executors, so the model does not need to be picklable.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.language.gram_detector import (
    JoinDetector,
    collect_weights_if_small,
    can_broadcast,
)
from recallhouse.language.gram_matrix import predict_languages, pack_weights
from recallhouse.language.labeller import Detector
from recallhouse.session import ship_modules_with_tasks
from recallhouse.storage.paths import SharedPath

ship_modules_with_tasks(__name__)

Predict = Callable[[list[str]], Sequence[str | None]]
Loader = Callable[[], Predict]
Errors = tuple[type[Exception], ...]

MAX_MODEL_FILE_BYTES = 2**29


def _predict_batch(
    predict: Predict, texts: list[str], ignored_errors: Errors
) -> list[str | None]:
    """Predict languages for a batch, with None for texts that raise one of ``ignored_errors``."""
    try:
        codes = list(predict(texts)) if texts else []
    except ignored_errors:
        if len(texts) == 1:
            return [None]
        codes = [
            code
            for text in texts
            for code in _predict_batch(predict, [text], ignored_errors)
        ]
    if len(codes) != len(texts):
        raise ValueError(f"a detector gave {len(codes)} answers for {len(texts)} texts")
    return codes


class ExternalDetector:
    """Loads a model once per task and field, and deduplicates each batch before inference.

    Any model error fails the job, so a broken model is never mistaken for undetected notes. Only a
    fallback detector may set ``ignored_errors``, the exception types that yield a null prediction.
    """

    def __init__(self, loader: Loader, ignored_errors: Errors = ()):
        self.no_answer = ignored_errors

        @F.arrow_udf("language string")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            predict = loader()
            for texts in batches:
                encoded = texts.dictionary_encode()
                codes = _predict_batch(
                    predict, encoded.dictionary.to_pylist(), ignored_errors
                )
                languages = pa.array(codes, pa.string()).take(encoded.indices)
                yield pa.StructArray.from_arrays([languages], ["language"])

        # Marked nondeterministic so a downstream filter does not run the model a second time.
        self._verdict = predict_udf.asNondeterministic()

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        path: str,
        loader: Callable[[bytes], Predict],
        ignored_errors: Errors = (),
    ) -> "ExternalDetector":
        """Broadcast a model file and pass its bytes to ``loader`` on the executors."""
        if SharedPath(spark, path).size() > MAX_MODEL_FILE_BYTES:
            raise ValueError(
                f"{path} is too large to broadcast; pass a loader that reads it"
            )
        file = spark.read.load(path, "binaryFile").first()
        content = spark.sparkContext.broadcast(bytes(file.content))
        return cls(lambda: loader(content.value), ignored_errors)

    def judge(self, df: DataFrame, texts: Mapping[str, Column]) -> DataFrame:
        return df.withColumns(
            {name: self._verdict(text) for name, text in texts.items()}
        )


def build_ngram_model_detector(weights: DataFrame, path: str) -> Detector:
    """Export one detector's weights to a model file and return a detector backed by it.

    Falls back to a ``JoinDetector`` if the weights are too large to broadcast.
    """
    spark = weights.sparkSession
    table = collect_weights_if_small(weights)
    if not can_broadcast(spark, table):
        return JoinDetector(weights)
    content = BytesIO()
    np.savez_compressed(content, **pack_weights(table))
    SharedPath(spark, path).write(content.getvalue())
    return ExternalDetector.from_file(spark, path, load_gram_model)


def load_gram_model(content: bytes) -> Predict:
    """Load a model file written by ``build_ngram_model_detector``."""
    with np.load(BytesIO(content)) as file:
        matrix = dict(file)
    return (
        lambda texts: predict_languages(matrix, pa.array(texts))
        .field("language")
        .to_pylist()
    )
