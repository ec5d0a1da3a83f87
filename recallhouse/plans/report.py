"""Build the two derived tables: the staging table and the learning report."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.units import MINUTE_MS
from recallhouse.operators import history
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import HotGroups, salted_join
from recallhouse.plans.packing import EASE_SQL, pack_reviews, unpack_reviews
from recallhouse.plans.study_data import HotKeys, StudyData
from recallhouse.schemas import CARD_KEY, NOTE_KEY, REPORT, STAGING
from recallhouse.settings import BROADCAST_ROWS, SORTING_TASK_ROWS

# Sentinel previous ease for a note's first review. Out of range, so first reviews are identifiable.
EASE_BEFORE_FIRST = 10

_LABEL_COLUMNS = ["note_id", "word", "language"]


def minutes_between(earlier: str, later: str) -> str:
    """Return SQL for whole minutes between two review ids plus one, or 1 if ``earlier`` is null."""
    return f"(({later} - nvl({earlier}, {later})) div {MINUTE_MS} + 1)"


def _pack_with_card_key(reviews: DataFrame) -> DataFrame:
    return pack_reviews(reviews.withColumnRenamed("id", "review_id"), CARD_KEY)


def _estimate_sort_tasks(reviews: DataFrame, row_count: int | None = None) -> int:
    """Estimate the tasks needed to sort in memory. Pass ``row_count`` unless counting is cheap.

    Spark sizes tasks by compressed bytes and a fixed partition count, so they grow and spill.
    """
    spark = reviews.sparkSession
    row_count = reviews.count() if row_count is None else row_count
    required_tasks = math.ceil(row_count / SORTING_TASK_ROWS.of(spark))
    return max(required_tasks, spark.sparkContext.defaultParallelism)


def _select_card_labels(cards: DataFrame) -> DataFrame:
    label_expr = f"struct({', '.join(_LABEL_COLUMNS)}) AS label"
    return cards.dropna(subset=CARD_KEY).selectExpr(*CARD_KEY, label_expr)


def _join_within_collections(union_df: DataFrame, outer: bool = False) -> DataFrame:
    """Join the reviews and ``_select_card_labels`` rows in ``union_df`` on the card key.

    No shuffle is needed if ``union_df`` is partitioned by collection. If ``outer`` is true,
    reviews with no matching card are kept with null labels.
    """
    window_exprs = named_exprs(
        labels=f"collect_list(label) OVER (PARTITION BY {', '.join(CARD_KEY)})"
    )
    labelled_df = union_df.select("*", *window_exprs).where("label IS NULL")
    exploded_labels = F.inline_outer("labels") if outer else F.inline("labels")
    return labelled_df.select(*union_df.drop("label").columns, exploded_labels)


def staging(data: StudyData, row_count: int | None = None) -> DataFrame:
    """Return every review with its note, word and language (null if the card or note is missing).

    Except in oversized collections, reviews are co-located by collection for better compression.
    Pass an upper bound as ``row_count`` to avoid counting the reviews.
    """
    cards, hot_keys = data.join_by_note(data.card_links, data.note_labels), data.hot
    reviews, result_dfs = _pack_with_card_key(data.reviews), []
    tasks = _estimate_sort_tasks(
        reviews, hot_keys.review_count if row_count is None else row_count
    )
    if hot_collections := hot_keys.finder.collections:
        hot_reviews = hot_collections.only(reviews)
        result_dfs.append(
            salted_join(
                hot_reviews,
                hot_collections.only(cards),
                CARD_KEY,
                hot_keys.cards,
                "left",
                tasks,
            )
        )
        reviews, cards = (
            hot_collections.split(reviews)[1],
            hot_collections.split(cards)[1],
        )
    # A union preserves its inputs' shared partitioning, so repartition each before null-padding.
    union_df = union_by_name(
        df.repartition(tasks, "collection_id")
        for df in (reviews, _select_card_labels(cards))
    )
    result_dfs.append(_join_within_collections(union_df, outer=True))
    return unpack_reviews(union_by_name(result_dfs)).select(*STAGING)


def build_report_without_staging(data: StudyData) -> DataFrame:
    """Build the report directly from the raw tables, skipping the staging table."""
    cards = data.card_notes(data.note_labels)
    reviews = _pack_with_card_key(data.reviews)
    tasks = _estimate_sort_tasks(reviews, data.hot.review_count)
    # Spark may broadcast a small cards table, which avoids shuffling the reviews for this join.
    can_broadcast = cards.count() <= BROADCAST_ROWS.of(cards.sparkSession)
    labelled_df = salted_join(
        reviews, cards, CARD_KEY, data.hot.cards, tasks=None if can_broadcast else tasks
    )
    return with_progress(labelled_df, data.hot.notes, sort=True, tasks=tasks)


def build_unordered_report(
    reviews: DataFrame,
    cards: DataFrame,
    hot_keys: HotKeys,
    row_count: int | None = None,
) -> DataFrame:
    """Build unsorted report rows for labelled ``cards``, which must cover each note's every card.

    The join and the window functions share one shuffle, except in oversized collections.
    Pass an upper bound as ``row_count`` to avoid counting the reviews.
    """
    reviews = _pack_with_card_key(reviews)
    result_dfs = []
    if hot_collections := hot_keys.finder.collections:
        labelled_df = salted_join(
            hot_collections.only(reviews),
            hot_collections.only(cards),
            CARD_KEY,
            hot_keys.cards,
        )
        result_dfs.append(with_progress(labelled_df, hot_keys.notes, sort=False))
        reviews = hot_collections.split(reviews)[1]
        cards = hot_collections.split(cards)[1]
    union_df = union_by_name(
        [reviews.dropna(subset=CARD_KEY), _select_card_labels(cards)]
    )
    tasks = _estimate_sort_tasks(
        reviews, hot_keys.review_count if row_count is None else row_count
    )
    labelled_df = _join_within_collections(union_df.repartition(tasks, "collection_id"))
    return union_by_name([*result_dfs, with_progress(labelled_df, None, sort=False)])


def learning_report(
    staged_df: DataFrame,
    hot_notes: HotGroups | None,
    sort: bool = True,
    row_count: int | None = None,
) -> DataFrame:
    """Build the report by adding progress metrics to every staged review that has a note.

    Pass an upper bound as ``row_count`` to avoid counting the reviews.
    """
    reviews = pack_reviews(
        staged_df.where("note_id IS NOT NULL"), ["collection_id", *_LABEL_COLUMNS]
    )
    return with_progress(
        reviews,
        hot_notes,
        sort,
        _estimate_sort_tasks(staged_df, row_count) if sort else None,
    )


def with_progress(
    reviews: DataFrame,
    hot_notes: HotGroups | None,
    sort: bool,
    tasks: int | None = None,
) -> DataFrame:
    """Add per-note rank, time since the previous review and ease differences to packed reviews.

    If ``sort`` is true, rows are ordered by collection, note and time across ``tasks`` partitions.
    """
    features = {
        "total_note_reviews": history.group_size(),
        "review_rank_for_note": history.position(),
        "first_ease": history.earliest_value(EASE_SQL),
        "previous_id": history.previous_value("review_id"),
        "previous_ease": history.previous_value(EASE_SQL),
    }
    derived_exprs = {
        "review_rank_for_note_percentile": (
            "(review_rank_for_note - 1) / greatest(total_note_reviews - 1, 1)"
        ),
        "minutes_since_last_review": f"int({minutes_between('previous_id', 'review_id')})",
        "ease_difference_from_last": (
            f"ease - if(previous_id IS NULL, {EASE_BEFORE_FIRST}, previous_ease)"
        ),
        "ease_difference_from_first": "ease - first_ease",
    }
    windowed_df = history.with_window_features(
        reviews, NOTE_KEY, ["review_id"], features, hot_notes, sort, tasks
    )
    return (
        unpack_reviews(windowed_df)
        .select("*", *named_exprs(**derived_exprs))
        .select(*REPORT)
    )
