from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from recallhouse.schemas import ENTITIES
from recallhouse.streaming.activity import (
    LiveHourlyActivity,
    LiveNoteProgress,
    LiveSessions,
)
from recallhouse.streaming.ingest import LiveCards, LiveNoteVersions, LiveReviews
from recallhouse.streaming.replay import read_inbox
from recallhouse.streaming.report import LiveReport
from tests.comparing import rows
from tests.samples import (
    DAY,
    LABELLER,
    MINUTE,
    T,
    card,
    feed_row,
    create_df,
    note,
    review,
)


class Inbox:
    """Test harness that writes rows to a job's input streams and processes all available data."""

    def __init__(self, spark, folder, job):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.numbers = count()
        self.streams = read_inbox(spark, str(folder), job.inputs)

    def deliver(self, **tables):
        for table, records in tables.items():
            output_path = self.folder / table / str(next(self.numbers))
            create_df(self.spark, table, records).coalesce(1).write.parquet(
                str(output_path)
            )
        self.job.start(*self.streams).awaitTermination()
        return self.job.read()

    def deliver_with_crash_at(self, method_name, **tables):
        """Inject a failure into a table method before the stream checkpoints, then restart."""

        def crash(*_, **__):
            raise OSError("made-up crash")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(self.job.table, method_name, crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                self.deliver(**tables)
        return self.deliver()


@pytest.fixture
def inbox(spark, tmp_path):
    def create_inbox(job_class, *args):
        job = job_class(spark, str(tmp_path / "job"), *args)
        return Inbox(spark, tmp_path, job)

    return create_inbox


def test_late_record_does_not_overwrite_newer_version(inbox):
    reviews_inbox = inbox(LiveReviews)
    first_batch = [feed_row(5, 3, review(1, 1, None)), feed_row(1, 2, review(2, 1))]
    reviews_inbox.deliver(revlog_feed=first_batch)
    late_batch = [feed_row(2, 2, review(1, 1, 1)), feed_row(7, 3, review(2, 1, 4))]
    result_df = reviews_inbox.deliver_with_crash_at(
        "compact_if_due", revlog_feed=late_batch
    )
    assert rows(result_df, "id", "ease") == [(1, None), (2, 4)]


def test_card_state_keeps_latest_version_and_counts_distinct_deliveries(inbox):
    cards_inbox = inbox(LiveCards)
    latest_row = feed_row(2, 2, card(1, 1, mod=9, reps=None))
    cards_inbox.deliver(cards_feed=[latest_row])
    late_batch = [
        feed_row(1, 2, card(1, 1, mod=9)),
        feed_row(3, 3, card(1, 1, mod=None)),
        latest_row,
    ]
    result_df = cards_inbox.deliver_with_crash_at(
        "compact_if_due", cards_feed=late_batch
    )
    assert rows(result_df, "modif_date", "reps", "deliveries") == [(9, None, 3)]


def test_each_note_version_is_appended_once(inbox):
    notes_inbox = inbox(LiveNoteVersions, LABELLER)
    first = feed_row(1, 2, note(1, "gatto", ""))
    second = feed_row(2, 3, note(1))
    notes_inbox.deliver(notes_feed=[first, first])
    notes_inbox.deliver_with_crash_at("compact_if_due", notes_feed=[second])
    assert rows(notes_inbox.deliver(notes_feed=[first]), "seq", "word") == [
        (1, "gatto"),
        (2, "NULL"),
    ]


def test_note_progress_includes_out_of_order_review(spark, inbox):
    schema = dict.fromkeys(["collection_id", "card_id", "note_id"], "bigint")
    progress_inbox = inbox(
        LiveNoteProgress, create_df(spark, schema, [(1, 1, 7), (1, 2, 7)])
    )
    progress_inbox.deliver(revlog=[review(20, 1, ease=1), review(30, 9)])
    result_df = progress_inbox.deliver_with_crash_at(
        "compact_if_due", revlog=[review(10, 2, ease=None)]
    )
    assert rows(result_df) == [(1, 7, 2, 1, 10, 20, None, 1)]


def test_future_dated_review_does_not_drop_late_reviews(inbox):
    activity_inbox = inbox(LiveHourlyActivity)
    activity_inbox.deliver(
        revlog_feed=[feed_row(n, 2, review(T + n * 999 * DAY, 1)) for n in (0, 1)]
    )
    late_reviews = [review(T, 1, ease=1), review(T + 1, 1), review(T, 1, collection=2)]
    result_df = activity_inbox.deliver(
        revlog_feed=[feed_row(n, 3, row) for n, row in enumerate(late_reviews, 2)]
    )
    assert rows(result_df, "reviews", "learners") == [(1, 1), (3, 2)]


def test_late_review_merges_adjacent_sessions(inbox):
    sessions_inbox = inbox(LiveSessions)
    start, middle, end = (
        feed_row(n, 2, review(T + n * 30 * MINUTE, 1)) for n in range(3)
    )
    assert rows(sessions_inbox.deliver(revlog_feed=[start, end]), "reviews") == [
        (1,),
        (1,),
    ]
    assert rows(sessions_inbox.deliver(revlog_feed=[middle, end]), "reviews") == [(3,)]


def test_live_report_applies_card_review_and_note_changes(spark, inbox):
    report_inbox = inbox(LiveReport, LABELLER)
    seed = [
        [review(1, 1), review(2, 2), review(3, 3), review(4, 4), review(5, 1)],
        [card(1, 1), card(2, 1), card(3, 2)],
        [note(1, "gatto", ""), note(2, "kot", "")],
    ]
    report_inbox.job.seed(
        {e: create_df(spark, e.source, records) for e, records in zip(ENTITIES, seed)}
    )

    def collect_ranks(df):
        return rows(
            df, "review_id", "word", "review_rank_for_note", "total_note_reviews"
        )

    card_changes = [feed_row(1, 2, card(2, 2)), feed_row(2, 2, card(4, 2))]
    assert collect_ranks(
        report_inbox.deliver_with_crash_at("upsert", cards_feed=card_changes)
    ) == [
        (1, "gatto", 1, 2),
        (2, "kot", 1, 3),
        (3, "kot", 2, 3),
        (4, "kot", 3, 3),
        (5, "gatto", 2, 2),
    ]
    review_changes = [feed_row(1, 3, review(0, 1)), feed_row(2, 3, review(5, None))]
    note_changes = [feed_row(1, 3, note(1, "casa", ""))]
    assert collect_ranks(
        report_inbox.deliver(revlog_feed=review_changes, notes_feed=note_changes)
    ) == [
        (0, "casa", 1, 2),
        (1, "casa", 2, 2),
        (2, "kot", 1, 3),
        (3, "kot", 2, 3),
        (4, "kot", 3, 3),
    ]


@pytest.fixture
def small_report(spark, inbox):
    report_inbox = inbox(LiveReport, LABELLER)
    seed = [
        [review(1, 1), review(2, 2)],
        [card(1, 1), card(2, 2)],
        [note(1, "gatto", ""), note(2, "kot", "")],
    ]
    report_inbox.job.seed(
        {e: create_df(spark, e.source, records) for e, records in zip(ENTITIES, seed)}
    )
    return report_inbox


def test_changes_to_unused_columns_do_not_rewrite_report(small_report):
    commits_before = small_report.job.table.commits()
    small_report.deliver(
        cards_feed=[feed_row(1, 2, card(1, 1, mod=200, reps=7))],
        notes_feed=[feed_row(1, 2, note(2, "kot", "cat", mod=200))],
    )
    assert small_report.job.table.commits() == commits_before


def test_live_report_removes_note_with_no_remaining_reviews(small_report):
    result_df = small_report.deliver(cards_feed=[feed_row(1, 2, card(1, None))])
    assert rows(result_df, "review_id", "word") == [(2, "kot")]
