"""Two-stage language identification: predict the family, then the language within that family.

Each stage is a one-vs-one classifier with a linear SVM for every pair of classes. The SVM for two
similar languages is trained on only those two, so it can learn the features that distinguish them.
"""

import math
import string
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallhouse.llm.arrays import Ragged, map_texts, lengths_to_offsets
from recallhouse.storage.scratch import materialize

UNDETERMINED = "und"

# ISO 639-1 codes grouped by language family branch. An unlisted code is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "dravidian": ("kn", "ml", "ta", "te"),
    "finnic": ("et", "fi"),
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "iranian": ("fa", "ku", "ps", "tg"),
    "malayo-polynesian": ("id", "jv", "ms", "su", "tl"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
}

_FEATURE_BITS = 14
_FEATURES = 2**_FEATURE_BITS

# Masks that select the first 1, 2, 3 and 4 bytes of a 4-byte window.
_NGRAM_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_BATCH_BYTES = 2**16
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))

# Each training text is augmented with an excerpt of up to this many words.
_EXCERPT_WORDS = 8

# The SVM's margin violation penalty (C) and the number of passes over the training examples.
_SVM_COST = 1.0
_EPOCHS = 12

# Sigmoid slope that maps a margin of 1, the training target, to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0

_EXAMPLES_SCHEMA = "array<struct<features: array<smallint>, values: array<float>>>"


def ngram_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of square-rooted frequencies of hashed byte 1- to 4-grams."""
    data = b" " + text.lower().encode().translate(_SPACES, _NOT_LETTERS) + b"   "
    windows = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    counts = 0
    for start in range(0, len(windows), _BATCH_BYTES):
        ngrams = windows[start : start + _BATCH_BYTES].copy() & _NGRAM_MASKS
        buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
        counts += np.bincount(buckets.ravel(), minlength=_FEATURES)
    features = np.flatnonzero(counts > 0)
    return features, np.sqrt(
        counts[features] / (windows.size * _NGRAM_MASKS.size), dtype=np.float32
    )


def _build_examples(texts: pa.Array) -> pa.Array:
    """Build two feature vectors per text: one for the full text and one for a short excerpt."""
    vectors = []
    for text in texts.to_pylist():
        words = text.split()
        text_hash = zlib.crc32(text.encode())
        excerpt = words[text_hash // _EXCERPT_WORDS % len(words) :][
            : 1 + text_hash % _EXCERPT_WORDS
        ]
        vectors += [ngram_vector(text), ngram_vector(" ".join(excerpt))]
    features, values = zip(*vectors)
    offsets = lengths_to_offsets(np.fromiter(map(len, features), np.int64))
    columns = (np.concatenate(features).astype(np.int16), np.concatenate(values))
    examples = pa.StructArray.from_arrays(
        [Ragged(column, offsets).to_lists() for column in columns],
        ["features", "values"],
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(vectors) + 1, 2, np.int32), examples
    )


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Fit one linear SVM by dual coordinate descent on the hinge loss (Hsieh et al., 2008)."""
    order = np.lexsort([examples[name].to_numpy() for name in ("view", "sign", "draw")])
    features, values = (
        [
            row
            for chunk in examples[name].chunks
            for row in Ragged.of_lists(chunk).rows()
        ]
        for name in ("features", "values")
    )
    labels = examples["sign"].to_pylist()
    weights = np.zeros(_FEATURES)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(order).tolist():
            violation = 1 - labels[row] * float(
                weights.take(features[row]) @ values[row]
            )
            step = min(max(duals[row] + violation, 0.0), _SVM_COST) - duals[row]
            if step:
                duals[row] += step
                weights[features[row]] += step * labels[row] * values[row]
    return pa.table(
        {"machine": examples["machine"][:1], "weights": [weights.astype(np.float32)]}
    )


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """A linear classifier with one weight column per class pair, in ``combinations`` order."""

    classes: list[str]
    weights: np.ndarray

    def winners(
        self, vectors: list[tuple[np.ndarray, np.ndarray]]
    ) -> tuple[list, np.ndarray]:
        """Return the class with the most pairwise votes for each vector, and its confidence.

        Confidence is derived from the class's smallest pairwise margin and is used to break ties.
        """
        margins = np.full((len(vectors), len(self.classes), len(self.classes)), np.inf)
        left, right = np.triu_indices(len(self.classes), 1)
        margins[:, left, right] = [
            values @ self.weights[features] for features, values in vectors
        ]
        margins[:, right, left] = -margins[:, left, right]
        confidence = (1 + np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))) / 2
        best = ((margins > 0).sum(axis=2) + confidence / 2).argmax(axis=1)
        return [self.classes[index] for index in best], confidence[
            np.arange(len(best)), best
        ]


def _has_letter(text: Column | str) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def _sample_examples(
    labelled: DataFrame, counts: Mapping[str, int], per_language: int
) -> DataFrame:
    """Build examples from a sample of up to ``per_language`` distinct texts per language.

    Sampling is hash-based, and ``place`` is a text's rank by hash within its language.
    """
    fractions = {
        lang: min(1.5 * per_language / count, 1.0) for lang, count in counts.items()
    }
    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("lang")]
    return (
        labelled.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
        .where(F.col("draw") / 2.0**63 <= fraction)
        .distinct()
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .where(F.col("place") <= per_language)
        .repartition("draw")
        .select(
            "lang",
            "draw",
            "place",
            F.posexplode(
                map_texts("text", _EXAMPLES_SCHEMA, lambda: _build_examples)
            ).alias("view", "example"),
        )
    )


@dataclass(frozen=True)
class LanguageIdentifier:
    """A two-stage language classifier.

    ``votes`` maps None to the family classifier, and each family to its language classifier.
    """

    votes: dict[str | None, _OneVsOneClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        per_class: int = 1000,
        most_machines: int = 2000,
    ) -> "LanguageIdentifier":
        """Train on the rows whose ``text`` contains a letter and whose ``lang`` is not null.

        Each SVM is fitted in its own task on about ``per_class`` full texts per class, sampled by
        hash and deduplicated. The model is serialized with the tasks at 64 KB per SVM, so needing
        more than ``most_machines`` SVMs raises ValueError. Define more ``families`` to need fewer.
        """
        labelled = docs.select("lang", "text").where(
            F.isnotnull("lang") & _has_letter("text")
        )
        distinct_count = F.greatest(F.approx_count_distinct("text"), F.lit(1))
        counts = dict(
            labelled.groupBy("lang").agg(distinct_count).take(most_machines + 2)
        )
        family_by_lang = {
            lang: family for family, langs in families.items() for lang in langs
        }
        langs_by_family = {}
        for lang in sorted(counts):
            langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
        classes = {None: langs_by_family} if langs_by_family else {}
        classes |= {
            family: {lang: [lang] for lang in langs}
            for family, langs in langs_by_family.items()
        }
        class_pairs = [
            (key, pair)
            for key in classes
            for pair in combinations(classes[key].values(), 2)
        ]
        if len(class_pairs) > most_machines:
            raise ValueError(f"these languages need more than {most_machines} machines")

        weights = np.zeros((_FEATURES, len(class_pairs)), np.float32)
        if class_pairs:
            assignments = [
                dict(
                    lang=lang,
                    machine=svm_id,
                    sign=label,
                    quota=math.ceil(per_class / len(langs)),
                )
                for svm_id, (_, pair) in enumerate(class_pairs)
                for label, langs in zip((1, -1), pair)
                for lang in langs
            ]
            assignments = F.broadcast(
                docs.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
            )
            fitted = (
                materialize(_sample_examples(labelled, counts, per_class))
                .join(assignments, "lang")
                .where("place <= quota")
                .select("machine", "sign", "draw", "view", "example.*")
                .groupBy("machine")
                .applyInArrow(_fit_svm, "machine bigint, weights array<float>")
            )
            for svm_id, svm_weights in zip(*fitted.toArrow().columns):
                weights[:, svm_id.as_py()] = svm_weights.values
        masks = {
            key: [pair_key == key for pair_key, _ in class_pairs] for key in classes
        }
        return cls(
            {
                k: _OneVsOneClassifier(
                    list(classes[k]), weights.compress(masks[k], axis=1)
                )
                for k in classes
            }
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        vectors = [ngram_vector(text.as_py()) for text in texts]
        families, scores = self.votes[None].winners(vectors)
        langs = np.empty(len(texts), object)
        for family in set(families):
            rows = [
                row for row, predicted in enumerate(families) if predicted == family
            ]
            langs[rows], confidence = self.votes[family].winners(
                [vectors[row] for row in rows]
            )
            scores[rows] *= confidence
        names = ["lang_pred", "score", "family"]
        return pa.StructArray.from_arrays([langs, scores, families], names)

    def identify(self, text: Column | str = "text") -> Column:
        """Classify the full text into a struct of ``lang_pred``, ``score`` (0 to 1) and ``family``.

        Null texts and texts without a letter get ``und``, 0 and null, as do all texts if the model
        had no training data. Exact ties resolve to the first language by code. Identical texts get
        identical results.
        """
        unknown = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"),
            F.lit(0.0).alias("score"),
            F.lit(None).cast("string").alias("family"),
        )
        if not self.votes:
            return unknown
        return_type = "struct<lang_pred: string, score: double, family: string>"
        prediction = map_texts(text, return_type, lambda: self._identify)
        return F.when(_has_letter(text), prediction).otherwise(unknown)

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.5,
    ) -> DataFrame:
        """Filter to rows predicted as one of ``languages`` with a score of at least ``min_score``.

        By default, any trained language is accepted. All columns and duplicate rows are preserved.
        Texts without a letter are always dropped. If the model had no training data, the remaining
        texts cannot be classified and are all kept.
        """
        if not self.votes:
            return docs.where(_has_letter("text"))
        prediction = self.identify()
        is_allowed = (
            _has_letter("text")
            if languages is None
            else prediction["lang_pred"].isin(*languages)
        )
        return docs.where(is_allowed & (prediction["score"] >= min_score))
