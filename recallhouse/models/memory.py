"""Fit a memory model per learner and use it to predict the current state of every card.

A card's stability is the number of days until its recall probability falls to 90%. After ``t``
days the probability is ``0.9 ** ((t / stability) ** shape)``: a shape of 1 is exponential decay,
and smaller shapes give a flatter tail. Log stability is linear in features of the card's full
history (following Settles and Meeder, "A Trainable Spaced Repetition Model for Language
Learning", 2016). The shape and weights are first fitted globally across all learners. The weights
are then refitted per learner with the global weights as a prior, so learners with few answers stay
close to the global model.

The optimizer is Newton's method with step halving. Each iteration aggregates the loss, gradient
and Hessian over all answers in Spark, producing one row per learner regardless of answer count.
"""

from collections.abc import Iterable
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import ANSWERED, FAILED, RECALLED, named_exprs
from recallhouse.functions.units import DAY_MS, DAY_SECONDS
from recallhouse.operators import history
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import lookup_join
from recallhouse.plans.study_data import card_history
from recallhouse.schemas import CARD_KEY
from recallhouse.session import ship_modules_with_tasks
from recallhouse.storage.scratch import materialize

ship_modules_with_tasks(__name__)

TARGET_RECALL = 0.9

# Candidate forgetting curve shapes. The one with the lowest loss is selected.
CURVE_SHAPES = (1.0, 0.5, 0.25)

# Stability is clamped between about one second and a hundred years.
STABILITY_RANGE_DAYS = (0.00001, 36_500)

# Features of a card's answer history. "Held" is the time since its last failure.
FEATURES = {
    "constant": "1D",
    "log_passes": "log1p(passes)",
    "log_failures": "log1p(failures)",
    "log_days_held": f"log1p((last_id - nvl(failed_id, first_id)) / {DAY_MS})",
    "log_interval": f"ln(greatest(nvl(last_ivl, {DAY_SECONDS}), 60) / {DAY_SECONDS})",
    "last_failed": "double(last_ease = 1)",
    "last_hard": "double(last_ease = 2)",
    "last_easy": "double(last_ease = 4)",
}

# Prior precision per weight. The global prior is centered on 0, a learner's on the global weights.
_GLOBAL_PRECISION = 0.1
_LEARNER_PRECISION = 10.0

# A fit has converged at this step size, where the error of Newton's method is roughly its square.
_MIN_STEP = 1e-2
_MAX_STEP = 2.0

_FIT_STATE_SCHEMA = (
    "weights array<double>, cost double, trial array<double>, done boolean"
)


def _build_answer_features(reviews: DataFrame) -> DataFrame:
    """Return the outcome, log gap and pre-answer features for each answer after a card's first."""
    states = card_history(
        reviews.where(ANSWERED),
        first_id=history.earliest_value("id"),
        last_id=history.previous_value("id"),
        failed_id=history.max_before(f"if({FAILED}, id, NULL)"),
        last_ease=history.previous_value("ease"),
        last_ivl=history.previous_value("ivl"),
        passes=history.count_before(RECALLED),
        failures=history.count_before(FAILED),
    )
    outcome_exprs = {"recalled": RECALLED, "log_gap": f"ln((id - last_id) / {DAY_MS})"}
    repeat_answers = states.where("last_id IS NOT NULL")
    return repeat_answers.select(
        "collection_id", *named_exprs(**outcome_exprs, **FEATURES)
    )


def _scaled_log_stability(weights_col: str, features: Iterable[str]) -> str:
    """Build the SQL expression for ``shape * ln(stability)``."""
    return " + ".join(
        f"{weights_col}[{i}] * {feature}" for i, feature in enumerate(features)
    )


def _loss_and_derivatives(answers: DataFrame) -> DataFrame:
    """Aggregate the negative log-likelihood, its gradient and its Hessian per collection."""
    log_hazard = f"shape * log_gap + ln(-ln({TARGET_RECALL}D)) - ({_scaled_log_stability('trial', FEATURES)})"
    gradient = [f"sum(slope * {name})" for name in FEATURES]
    hessian = [
        f"sum(bend * {a} * {b})" for a, b in combinations_with_replacement(FEATURES, 2)
    ]
    return (
        answers.selectExpr(
            "*", f"exp(least(greatest({log_hazard}, -30), 30)) AS hazard"
        )
        .selectExpr("*", "hazard * exp(-hazard) / -expm1(-hazard) AS pull")
        .selectExpr(
            "*",
            "if(recalled, hazard, -ln(-expm1(-hazard))) AS misfit",
            "if(recalled, -hazard, pull) AS slope",
            "if(recalled, hazard, pull * greatest(hazard + pull - 1, 0)) AS bend",
        )
        .groupBy("collection_id")
        .agg(*named_exprs(sums=f"array(sum(misfit), {', '.join(gradient + hessian)})"))
    )


def _line_search_step(fits: pa.Array, prior: np.ndarray, precision: float) -> pa.Array:
    """Accept each trial and take a Newton step from it, or halve the step if the loss increased."""
    weights, trial, sums = (
        fits.field(name).flatten().to_numpy().reshape(len(fits), -1)
        for name in ("weights", "trial", "sums")
    )
    dim = len(prior)
    best_loss = fits.field("cost").to_numpy()
    loss = sums[:, 0] + precision * ((trial - prior) ** 2).sum(axis=1) / 2
    gradient = sums[:, 1 : 1 + dim] + precision * (trial - prior)
    hessian, (row_idx, col_idx) = np.empty((len(fits), dim, dim)), np.triu_indices(dim)
    hessian[:, row_idx, col_idx] = hessian[:, col_idx, row_idx] = sums[:, 1 + dim :]
    step = np.linalg.solve(hessian + precision * np.eye(dim), gradient[..., None])[
        ..., 0
    ]
    step /= np.maximum(np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP, 1)

    accepted = (loss <= best_loss)[:, None]
    next_trial = np.where(accepted, trial - step, (weights + trial) / 2)
    weights = np.where(accepted, trial, weights)
    done = ~(np.abs(next_trial - weights).max(axis=1) > _MIN_STEP)
    columns = [list(weights), np.minimum(loss, best_loss), list(next_trial), done]
    return pa.StructArray.from_arrays(columns, ["weights", "cost", "trial", "done"])


def _fit_map_weights(
    answers: DataFrame, prior: np.ndarray, precision: float
) -> DataFrame:
    """Fit maximum a posteriori ``weights`` per collection. The log posterior is concave in them."""

    @F.arrow_udf(_FIT_STATE_SCHEMA)
    def update_fits(fits: pa.Array) -> pa.Array:
        return _line_search_step(fits, prior, precision)

    key = ["collection_id"]
    initial_weights = F.lit(prior.tolist())
    initial_state = {
        "weights": initial_weights,
        "cost": F.lit(np.inf),
        "trial": initial_weights,
    }
    evaluated = _loss_and_derivatives(
        answers.withColumn("trial", initial_weights)
    ).withColumns(initial_state)
    converged = []
    while True:
        fit = update_fits(F.struct(*initial_state, "sums"))
        fits = materialize(
            evaluated.select(*key, fit.alias("fit")).select(*key, "fit.*")
        )
        converged.append(
            fits.where("done").selectExpr(*key, "trial AS weights", "cost")
        )
        fits = fits.where("NOT done")
        if not (num_active := fits.count()):
            return union_by_name(converged)
        trials = lookup_join(answers, fits.select(*key, "trial"), key, count=num_active)
        evaluated = _loss_and_derivatives(trials).join(fits, key)


def fit_model(reviews: DataFrame) -> tuple[float, list[float], DataFrame]:
    """Fit and return the curve shape, global ``FEATURES`` weights and per-collection weights."""
    answers = materialize(_build_answer_features(reviews))
    zero_prior = np.zeros(len(FEATURES))
    shapes = F.posexplode(F.lit(list(CURVE_SHAPES))).alias("collection_id", "shape")
    answers_by_shape = answers.drop("collection_id").select("*", shapes)
    fits = _fit_map_weights(answers_by_shape, zero_prior, _GLOBAL_PRECISION).collect()
    shape_idx, global_weights, _ = min(
        fits, key=lambda fit: fit.cost, default=(0, zero_prior.tolist(), 0)
    )
    answers_with_shape = answers.withColumn("shape", F.lit(CURVE_SHAPES[shape_idx]))
    learner_weights = _fit_map_weights(
        answers_with_shape, np.array(global_weights), _LEARNER_PRECISION
    )
    return CURVE_SHAPES[shape_idx], global_weights, learner_weights


def predict_card_memory(
    reviews: DataFrame, cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Predict each card's stability and recall probability at ``as_of`` (null if not yet answered).

    Answers after ``as_of`` (e.g. from clock skew) are counted but not used to fit or predict.
    """
    as_of_ms = int(as_of.timestamp() * 1000)
    shape, global_weights, learner_weights = fit_model(
        reviews.where(f"id <= {as_of_ms}")
    )
    agg_exprs = {
        "first_id": "min(id)",
        "last_id": "max(id)",
        "failed_id": f"max(if({FAILED}, id, NULL))",
        "last_ease": "max_by(ease, id)",
        "last_ivl": "max_by(ivl, id)",
        "passes": f"count_if({RECALLED})",
        "failures": f"count_if({FAILED})",
    }
    agg_exprs = {
        name: f"{sql} FILTER (WHERE id <= {as_of_ms})"
        for name, sql in agg_exprs.items()
    }
    answers_by_card = reviews.where(ANSWERED).groupBy(CARD_KEY)
    states = answers_by_card.agg(
        *named_exprs(**agg_exprs, later=f"count_if(id > {as_of_ms})")
    )
    min_days, max_days = STABILITY_RANGE_DAYS
    log_stability = (
        f"({_scaled_log_stability('weights', FEATURES.values())}) / {shape}D"
    )
    stability = f"least(greatest(exp({log_stability}), {min_days}D), {max_days}D)"
    decay_exponent = (
        f"power(({as_of_ms} - last_id) / {DAY_MS} / stability_days, {shape}D)"
    )
    cards = cards.selectExpr("collection_id", "id AS card_id").join(
        states, CARD_KEY, "left"
    )
    return (
        lookup_join(cards, learner_weights, ["collection_id"], "left")
        .withColumn("weights", F.coalesce("weights", F.lit(global_weights)))
        .selectExpr(
            *CARD_KEY,
            "nvl(passes + failures, 0) AS answers",
            "nvl(failures, 0) AS failures",
            "timestamp_millis(last_id) AS last_answer",
            f"if(last_id IS NULL, NULL, {stability}) AS stability_days",
            f"power({TARGET_RECALL}D, {decay_exponent}) AS recall_probability",
            f"{shape}D AS curve_shape",
            "nvl(later, 0) AS later_answers",
        )
    )
