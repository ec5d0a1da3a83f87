import random
from collections import defaultdict
from datetime import datetime, timezone
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from recallhouse import plain_sql
from recallhouse.models import queries
from recallhouse.models.recall import build_examples
from recallhouse.plans.inputs import read_study_data
from recallhouse.settings import HOT_GROUP_ROWS, TRAINING_TASK_ROWS
from tests.comparing import assert_same_table, run_duckdb, rows
from tests.samples import (
    LARGE_SCALE_SETTINGS,
    DAY,
    T,
    card,
    note,
    generate_edge_case_tables,
    read_export,
    review,
    write_exports,
)


@pytest.fixture(params=["sample", "odd and split"])
def folder(request, data_dir, odd_folder, configure):
    if request.param == "sample":
        return f"{data_dir}/sf0.01"
    configure({HOT_GROUP_ROWS.key: 2})
    return odd_folder


def millis_to_datetime(ms):
    return datetime.fromtimestamp(ms / 1000, timezone.utc)


def test_difficulty_ratings_match_normal_equations_solution(spark, folder):
    answers = run_duckdb(
        folder,
        f"""SELECT collection_id, language || ' ' || term AS term, (ease = 1)::DOUBLE AS failed
            FROM ({plain_sql.build_statement("note_reviews")})
            JOIN ({plain_sql.build_statement("note_terms")}) USING (collection_id, note_id)
            WHERE ease BETWEEN 1 AND 4""",
    ).to_pandas()
    term_idx, terms = pd.factorize(answers.term)
    learner_idx = pd.factorize(answers.collection_id)[0] + len(terms)
    matrix = 10 * np.eye(learner_idx.max() + 1)
    rhs = np.zeros(learner_idx.max() + 1)
    for effect_idx in (term_idx, learner_idx):
        np.add.at(rhs, effect_idx, answers.failed - answers.failed.mean())
        np.add.at(matrix, (effect_idx, term_idx), 1)
        np.add.at(matrix, (effect_idx, learner_idx), 1)
    expected = dict(zip(terms, np.linalg.solve(matrix, rhs)))

    ratings = rows(queries.word_difficulty_ratings(spark, folder))
    assert {f"{row[0]} {row[1]}": row[4] for row in ratings} == pytest.approx(
        expected, abs=0.002
    )
    assert sum(row[2] for row in ratings) == len(answers)
    assert sum(row[3] for row in ratings) == answers.failed.sum()


def half_life_by_grid_search(outcomes):
    gaps, recalled = map(np.array, zip(*outcomes))
    low, high = 0.01, 10_000
    for _ in range(4):
        grid = np.geomspace(low, high, 101)
        decay = np.log(2) * gaps[:, None] / grid
        log_likelihood = np.where(
            recalled[:, None], -decay, np.log(-np.expm1(-decay))
        ).sum(axis=0)
        best = log_likelihood.argmax()
        low = grid[max(best - 1, 0)]
        high = grid[min(best + 1, 100)]
    return grid[best]


def test_half_lives_match_grid_search(spark, folder):
    reviews = sorted(
        (row["collection_id"], row["cid"], row["id"], row["type"], row["ease"])
        for row in read_export(folder, "revlog")
        if row["cid"] is not None
    )
    outcomes = defaultdict(list)
    for previous, (collection, cid, id, review_type, ease) in pairwise(reviews):
        if (
            previous[:2] == (collection, cid)
            and review_type == 1
            and ease in (1, 2, 3, 4)
        ):
            outcomes[collection].append(((id - previous[2]) / DAY, ease > 1))

    fitted = rows(queries.forgetting_half_life(spark, folder))
    for row, (collection, samples) in zip(fitted, outcomes.items(), strict=True):
        assert row[:3] == (
            collection,
            len(samples),
            sum(recalled for _, recalled in samples),
        )
        assert row[3] == pytest.approx(half_life_by_grid_search(samples), rel=2e-4)


def test_half_lives_are_clamped_to_bounds(spark, tmp_path):
    cases = {
        1: [(DAY, 3)],
        2: [(DAY, 1)],
        3: [(1, 3), (2, 1)],
        4: [(1, 1), (20_000 * DAY, 3)],
    }
    revlog = [
        review(T + offset, 1, ease, collection=collection)
        for collection, answers in cases.items()
        for offset, ease in [(0, None), *answers]
    ]
    fitted = rows(
        queries.forgetting_half_life(spark, write_exports(tmp_path, revlog=revlog))
    )
    assert [row[3] for row in fitted] == pytest.approx(
        [10_000, 0.01, 0.01, 10_000], rel=1e-4
    )


def test_recall_predictions_have_no_target_or_future_leakage(
    spark, tmp_path, odd_folder
):
    def predict(folder):
        scored_df = queries.predict_recall(
            spark, folder, train_until=millis_to_datetime(T + 20 * DAY)
        )
        return {
            (row.review_id, row.collection_id): row.probability
            for row in scored_df.collect()
        }

    original = predict(odd_folder)
    assert all(0 < probability < 1 for probability in original.values())
    cutoff = sorted(original)[len(original) // 2][0]
    tables = generate_edge_case_tables(seed=1)
    tables["revlog"] = [
        (
            (*row[:3], 1 if row[3] != 1 else 4, 77, row[5], 5, row[7])
            if row[1] == cutoff
            else row
        )
        for row in tables["revlog"]
        if row[1] <= cutoff
    ]
    tables["cards"] = [
        card(id, nid, collection=collection)
        for collection, id, nid, *_ in tables["cards"]
    ]
    altered = predict(write_exports(tmp_path, **tables))
    expected = {
        key: probability for key, probability in original.items() if key[0] <= cutoff
    }
    assert {key: altered[key] for key in expected} == pytest.approx(expected)


def test_recall_training_distributes_all_examples_across_bounded_partitions(
    spark, odd_folder, configure, monkeypatch
):
    sizes, original_fit = [], LogisticRegression.fit

    def spy_fit(estimator, train_df):
        counts_df = (
            train_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        sizes.append([row["count"] for row in counts_df.collect()])
        return original_fit(estimator, train_df)

    def predict():
        scored_df = queries.predict_recall(
            spark, odd_folder, train_until=millis_to_datetime(T + 20 * DAY)
        )
        return {
            (row.review_id, row.collection_id): row.probability
            for row in scored_df.collect()
        }

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    baseline = predict()
    configure({TRAINING_TASK_ROWS.key: sum(sizes[0]) // 8})
    assert predict() == pytest.approx(baseline)
    assert sum(sizes[1]) == sum(sizes[0]) and max(sizes[1]) < sum(sizes[0]) / 3


def test_recall_features_are_unchanged_when_hot_groups_are_split(
    spark, odd_folder, configure
):
    baseline = build_examples(read_study_data(spark, odd_folder)).toArrow()
    configure(LARGE_SCALE_SETTINGS)
    assert_same_table(
        build_examples(read_study_data(spark, odd_folder)).toArrow(), baseline
    )


def test_predicts_recall_without_negative_training_examples(spark, tmp_path):
    revlog = [review(T + n * DAY, 1) for n in range(4)]
    folder = write_exports(tmp_path, revlog=revlog, cards=[card(1, 1)], notes=[note(1)])
    scored_df = queries.predict_recall(
        spark, folder, train_until=millis_to_datetime(T + 3 * DAY)
    )
    assert rows(scored_df, "probability") == [(pytest.approx(0.75),)]


def test_segments_are_compact_and_assign_learners_to_nearest_centroid(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    learners = (
        queries.learner_segments(spark, folder).toPandas().sort_values("collection_id")
    )
    profiles = run_duckdb(
        folder,
        """SELECT count(*) AS answers, avg((ease > 1)::INTEGER) AS pass_rate,
                  count(DISTINCT day) / (max(day) - min(day) + 1) AS attendance
           FROM (SELECT *, epoch_ms(id)::DATE AS day FROM revlog WHERE ease BETWEEN 1 AND 4)
           GROUP BY collection_id ORDER BY collection_id""",
    ).to_pandas()
    np.testing.assert_allclose(learners[profiles.columns], profiles)

    points = profiles.assign(answers=np.log(profiles.answers)).to_numpy()
    points, segments = (points - points.mean(0)) / points.std(
        0
    ), learners.segment.to_numpy()
    centroids = np.array(
        [points[segments == segment_id].mean(0) for segment_id in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() >= 0.99
    assert ((points - centroids[segments]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "sizes", [[3, 3, 3], [1, 1, 2], [1] * 40 + [2, 300, 301, 302]], ids=len
)
def test_segment_count_matches_distinct_profile_count(spark, tmp_path, sizes):
    revlog = [
        review(T + n, 1, collection=c)
        for c, size in enumerate(sizes)
        for n in range(size)
    ]
    segments_df = queries.learner_segments(
        spark, write_exports(tmp_path, revlog=revlog)
    )
    pairs = set(rows(segments_df, "segment", "answers"))
    assert sorted(segment for segment, _ in pairs) == list(range(len(set(sizes))))


def test_memory_model_recovers_true_stability_per_learner(spark, tmp_path):
    # Simulate two learners with stability = strength * (1 + the card's successful reviews).
    rng = random.Random(0)
    strengths = {1: 1.0, 2: 5.0}
    revlog, cards, expected = [], [card(0, 1)], {}
    for collection, strength in strengths.items():
        for cid in range(1, 401):
            id, passes = T + cid, 1
            revlog.append(review(id, cid, collection=collection))
            for _ in range(8):
                days = rng.randint(1, 60)
                recalled = rng.random() < 0.9 ** (days / (strength * (1 + passes)))
                id, passes = id + days * DAY, passes + recalled
                revlog.append(
                    review(id, cid, 3 if recalled else 1, collection=collection)
                )
            cards.append(card(cid, 1, collection=collection))
            expected[collection, cid] = (strength * (1 + passes), id)
    revlog += [
        review(1, 0, ease=0),
        review(2, None),
        review(3, 999),
        review(4, 1, ease=None),
    ]

    now = T + 500 * DAY
    revlog += [review(now + 1, 0), review(now + 2000 * DAY, 1, ease=1)]
    folder = write_exports(tmp_path, revlog=revlog, cards=cards)
    unanswered, *fitted = rows(
        queries.fit_memory_model(spark, folder, millis_to_datetime(now))
    )
    assert unanswered == (1, 0, 0, 0, None, None, None, 1.0, 1)
    assert [row[-1] for row in fitted] == [1] + [0] * 799
    assert [row[:3] for row in fitted] == [(*key, 9) for key in expected]
    errors = []
    for (*_, stability, prob, _, _), (true_stability, last_id) in zip(
        fitted, expected.values()
    ):
        errors.append(abs(np.log(stability / true_stability)))
        assert prob == pytest.approx(0.9 ** ((now - last_id) / DAY / stability))
    assert np.mean(errors) < 0.2


def test_memory_model_outperforms_constant_baseline_on_holdout(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    as_of = datetime(2025, 10, 1, tzinfo=timezone.utc)
    answers = (
        pd.DataFrame(read_export(folder, "revlog"))
        .query("1 <= ease <= 4")
        .sort_values("id")
    )
    answers["days"] = answers.groupby(["collection_id", "cid"]).id.diff() / DAY
    later_answers = answers[answers.id > as_of.timestamp() * 1000].groupby(
        ["collection_id", "cid"]
    )
    cards = queries.fit_memory_model(spark, folder, as_of).toPandas().dropna()
    holdout = (
        later_answers.head(1)
        .query("days < 365")
        .merge(cards.rename(columns={"card_id": "cid"}))
    )
    recalled = holdout.ease > 1

    def log_loss(probabilities):
        return -np.log(np.where(recalled, probabilities, 1 - probabilities)).mean()

    assert (cards.recall_probability < 1).all()
    decay = (holdout.days / holdout.stability_days) ** holdout.curve_shape
    assert log_loss(0.9**decay) < log_loss(recalled.mean())


def test_memory_model_is_unchanged_when_hot_groups_are_split(
    spark, odd_folder, configure
):
    baseline = queries.fit_memory_model(spark, odd_folder).toArrow()
    configure({HOT_GROUP_ROWS.key: 2})
    assert baseline.num_rows == len(read_export(odd_folder, "cards"))
    assert_same_table(queries.fit_memory_model(spark, odd_folder).toArrow(), baseline)
