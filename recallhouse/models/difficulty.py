"""Estimate word difficulty, controlling for the ability of the learners who study each word.

Ridge regression models failure as the global failure rate plus a learner effect and a term effect.
Given the learner effects, each term effect has a closed form. Substituting it leaves a linear
system in the learner effects alone, solved by preconditioned conjugate gradients. Every vector is a
DataFrame, so the number of learners and terms is not limited by a single machine.
"""

from pyspark.sql import DataFrame

from recallhouse.analytics.vocabulary import TERM_KEY
from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.skew import (
    find_hot_collections,
    find_hot_groups,
    salted_join,
)
from recallhouse.storage.scratch import materialize

MAX_ITERATIONS = 1_000


class _TwoWayRidge:
    """Ridge normal equations over ``answer_counts``, which has one row per learner and term."""

    def __init__(self, answer_counts: DataFrame, penalty: float):
        self.cells = materialize(answer_counts)
        failure_rate = self.cells.selectExpr(
            "nvl(sum(failures) / sum(answers), 0)"
        ).first()[0]
        self.excess = f"(failures - {failure_rate}D * answers)"
        self.penalty = f"{penalty}D"
        self.hot_terms = find_hot_groups(self.cells, TERM_KEY)
        self.hot_learners = find_hot_collections(self.cells)

    def _shrunk_mean(self, value_sql: str) -> str:
        return f"sum({value_sql}) / (sum(answers) + {self.penalty})"

    def _per_learner(self, terms: DataFrame, **agg_exprs: str) -> DataFrame:
        joined = salted_join(self.cells, terms, TERM_KEY, self.hot_terms)
        return joined.groupBy("collection_id").agg(*named_exprs(**agg_exprs))

    def _per_term(self, learners: DataFrame, **agg_exprs: str) -> DataFrame:
        joined = salted_join(self.cells, learners, ["collection_id"], self.hot_learners)
        return joined.groupBy(TERM_KEY).agg(*named_exprs(**agg_exprs))

    def start(self) -> DataFrame:
        """Initialize each learner's solver state: right-hand side, row sum and diagonal entry."""
        terms = self.cells.groupBy(TERM_KEY).agg(
            *named_exprs(
                mean=self._shrunk_mean(self.excess),
                weight=f"sum(answers) + {self.penalty}",
            )
        )
        return self._per_learner(
            terms,
            weight=f"sum(answers) + {self.penalty}",
            diagonal=f"sum(answers * (1 - answers / weight)) + {self.penalty}",
            row_sum=f"{self.penalty} * (1 + sum(answers / weight))",
            residual=f"sum({self.excess} - answers * mean)",
        ).selectExpr("*", "0D AS effect", "residual / diagonal AS direction")

    def multiply(self, learners: DataFrame) -> DataFrame:
        """Add a ``product`` column: the system matrix multiplied by the ``direction`` vector."""
        terms = self._per_term(learners, mean=self._shrunk_mean("answers * direction"))
        corrections = self._per_learner(terms, absorbed="sum(answers * mean)")
        return learners.join(corrections, "collection_id").selectExpr(
            *learners.columns, "weight * direction - absorbed AS product"
        )

    def term_effects(self, learners: DataFrame) -> DataFrame:
        difficulty = self._shrunk_mean(f"{self.excess} - answers * effect")
        return self._per_term(
            learners,
            answers="sum(answers)",
            failures="sum(failures)",
            difficulty=difficulty,
        )


def _conjugate_gradient_step(system: _TwoWayRidge, learners: DataFrame) -> DataFrame:
    """Run one conjugate gradient iteration, computing all inner products in a single pass."""
    learners = materialize(system.multiply(learners))
    sums = learners.selectExpr(
        "sum(direction * product) AS curvature",
        "sum(residual * residual / diagonal) AS rr",
        "sum(residual * product / diagonal) AS rp",
        "sum(product * product / diagonal) AS pp",
    ).first()
    alpha = sums.rr / sums.curvature
    beta = 1 - alpha * (2 * sums.rp - alpha * sums.pp) / sums.rr
    residual = f"(residual - {alpha}D * product)"
    return learners.selectExpr(
        "collection_id",
        "weight",
        "diagonal",
        "row_sum",
        f"{residual} AS residual",
        f"effect + {alpha}D * direction AS effect",
        f"{residual} / diagonal + {beta}D * direction AS direction",
    )


def fit_difficulty_ratings(
    answer_counts: DataFrame, penalty: float = 10, tolerance: float = 0.002
) -> DataFrame:
    """Fit each term's effect on failure probability, provably within ``tolerance`` of the optimum.

    ``answer_counts`` holds the ``answers`` and ``failures`` for each learner and term.
    """
    system = _TwoWayRidge(answer_counts, penalty)
    learners = materialize(system.start())
    for _ in range(MAX_ITERATIONS):
        # The matrix has positive row sums and no positive off-diagonal entries, so this bounds
        # the error of every learner effect, and therefore of every term effect.
        error_bound = learners.selectExpr(
            "nvl(max(abs(residual) / row_sum), 0)"
        ).first()[0]
        if error_bound < tolerance:
            return system.term_effects(learners)
        learners = _conjugate_gradient_step(system, learners)
    raise RuntimeError(
        f"the ratings are still off by up to {error_bound} after {MAX_ITERATIONS} steps"
    )
