"""Test queries against hand-calculated results for one synthetic learner and a restored backup."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timezone
from math import log

import pytest

from recallhouse import catalog
from recallhouse.analytics import queries as analytics
from recallhouse.audits.queries import stalled_cursors
from recallhouse.plans import queries as plans
from recallhouse.plans.card_history import CardHistory
from recallhouse.plans.warehouse import Warehouse
from tests.comparing import rows
from tests.samples import (
    DAY,
    MINUTE,
    card,
    feed_row,
    create_df,
    note,
    review,
    write_exports,
)


def millis(day):
    return (day - date(1970, 1, 1)).days * DAY


def at(review_id):
    return datetime.fromtimestamp(review_id / 1000)


MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
APRIL = date(2025, 4, 2)
RUN, FAR_OFF = date(2026, 1, 2), date(2030, 1, 1)

R1, R4, R6, FUTURE = map(millis, (MONDAY, TUESDAY, APRIL, FAR_OFF))
R2 = R1 + 30 * MINUTE
R3 = R1 + 60 * MINUTE + 1
R5 = R4 + MINUTE
R7 = R6 + 4 * MINUTE
R8 = R6 + DAY

TABLES = {
    "revlog": [
        (1, R1, 1, 3, 1, 0, 1000, 0),
        (1, R2, 2, 4, 21, 0, -500, 1),
        (1, R3, 3, None, -600, 0, None, 0),
        (1, R4, 1, 1, 2, -86400, 2000, 1),
        (1, R5, 3, 2, None, 1, 4000, 1),
        (1, R6, 1, 4, 400, 2, None, 1),
        (1, R7, 4, 3, None, 0, 1000, 1),
        (1, R8, None, 0, 1, 0, 0, 4),
        (2, R1, 1, 3, 1, 0, 1000, 0),
        (2, FUTURE, 1, 3, 1, 1, 1000, 0),
    ],
    "cards": [
        (1, 1, 1, 100, 2, 0, 21, 2500, 3, 1, 0),
        (1, 2, 1, 110, 2, 0, 20, 0, 1, None, 1002),
        (1, 3, 3, None, 1, 0, -600, None, 5, 0, -1),
        (1, 4, 99, 120, 2, 0, None, 1300, 1, 0, None),
        (1, 5, 2, 90, 0, 0, 0, 0, 0, 0, 0),
    ],
    "notes": [
        note(1, "gatto", "cat"),
        note(2, " Gatto ", "x"),
        note(3, "cão", "dog"),
        note(4, "niño", "boy"),
        note(5, "żaba"),
        note(6, "1", "2"),
        note(7, "il gatto è nero", "x"),
    ],
    "revlog_feed": [
        feed_row(1, 2, review(R4 + DAY, 1, collection=2)),
        feed_row(2, 2, review(R8, None)),
        feed_row(3, 3, review(R8 + DAY, 3)),
    ],
    "cards_feed": [feed_row(1, 2, card(2, 99, mod=None))],
    "notes_feed": [feed_row(1, 2, note(3, "żaba", "x", mod=101))],
    "high_watermarks": [
        (1, "cards", 100),
        (1, "revlog", None),
        (1, "notes", 500),
        (2, "Revlog", 5),
    ],
    "language_samples": [
        (1, "tt", "it", False),
        (2, "ão", "pt", True),
        (3, "a tt b c", "pt", True),
        (4, "1", "it", False),
        (5, "żż", None, False),
    ],
    "detector_weights": [
        ("primary", "tt", "it", 5),
        ("primary", "ż", "pl", 4),
        ("primary", "ñ", "es", 2),
        ("fallback", "ão", "pt", 1),
    ],
}

EXPECTED = {
    "load_backlog": [
        (1, "cards", 100, 5, 2, 1, 110, 120),
        (1, "notes", 500, 7, 0, 0, None, None),
        (1, "revlog", 0, 8, 8, 0, R1, R8),
        (2, "revlog", 0, 2, 2, 0, R1, FUTURE),
    ],
    "skipped_rows_audit": [
        ("cards", 1, RUN, 1, 2, None, 120, "no_cursor", True),
        ("revlog", 1, RUN, 2, R4 + DAY, R4 + DAY, FUTURE, "late", False),
        ("revlog", 2, RUN, 1, R8, R8, R8, "at_cursor", True),
    ],
    "stalled_cursors": [(2, RUN, at(FUTURE), 1)],
    "orphan_audit": [(1, 8, 1, 1, 6, 1, 4, 5), (2, 2, 2, 0, 0, 0, 0, 0)],
    "reconcile_card_counters": [(1, 2, 1, None, 1, 0), (1, 3, 5, 0, 1, 0)],
    "interval_chain_breaks": [(1, R5, 3, R3, 600, 86_400)],
    "restored_backups": [(2, 1, 1, at(R1), 2, 0.5)],
    "report_changes": [
        (1, R1, "updated", False, False, True),
        (1, R2, "removed", None, None, None),
        (1, R3, "updated", False, True, True),
        (1, R4, "updated", False, False, True),
        (1, R5, "updated", False, True, True),
        (1, R6, "updated", False, False, True),
        (1, R8 + DAY, "added", None, None, None),
    ],
    "count_reviews_per_note": [(1, 1, 4), (1, 3, 2), (1, None, 2), (2, None, 2)],
    "note_progress": [
        (1, 1, "gatto", "it", 4, at(R1), at(R6), 3, 4, 400 * 86_400, 1, 1, 2.5),
        (1, 3, "cão", "pt", 2, at(R3), at(R5), None, 2, None, None, 0, 4),
    ],
    "card_maturity": [
        (1, "it", "mature", 1, 1, 0, 2500),
        (1, "it", "new", 1, 0, 0, None),
        (1, "it", "young", 1, 0, 2, None),
        (1, "no_note", "unknown", 1, 0, 0, 1300),
        (1, "pt", "learning", 1, 0, 999, None),
    ],
    "review_forecast": [
        (1, "coming", date(2026, 5, 7), 1, 1.5, 3),
        (1, "new", None, 1, 0, None),
        (1, "overdue", TUESDAY, 1, 4, 1),
        (1, "overdue", date(2025, 3, 24), 1, 0, 2),
        (1, "unknown", None, 1, 1, None),
    ],
    "learning_curve": [
        ("it", 0, 1, 1, 3, 0, 1),
        ("it", 3, 1, 1, 4, 1, -0.5),
        ("it", 6, 1, 1, 1, -2, 2),
        ("it", 9, 1, 1, 4, 1, None),
        ("pt", 0, 1, 1, None, None, None),
        ("pt", 9, 1, 1, 2, None, 4),
    ],
    "progress_by_first_ease": [
        (3, 2, 1, 1, 1, 1),
        (3, 3, 1, 0, 0, -3),
        (3, 4, 1, 1, 1, 3),
    ],
    "retention_by_gap": [
        ("it", 16, 1, 1, 1, 1),
        ("it", 1024, 1, 1, 0, 0),
        ("it", 32_768, 1, 1, 1, 1),
        ("pt", 1024, 1, 1, 1, 1),
    ],
    "ease_transitions": [(1, 1, 4, 1, 1), (1, 3, 4, 1, 1), (1, 4, 1, 1, 1)],
    "sibling_card_effect": [
        (1, "same", False, 2, 1, 4),
        (1, "sibling", False, 1, 0, 2),
        (1, "sibling", True, 1, 1, -0.5),
    ],
    "vocabulary_growth": [(1, "it", MONDAY, 1, 1)],
    "duplicate_words": [(1, 1, "it", "gatto", 2, 4, 1), (1, 2, "it", "gatto", 2, 0, 1)],
    "approx_frequent_words": [("it", "gatto", 4, 4), ("pt", "cão", 2, 2)],
    "daily_study_activity": [
        (1, MONDAY, "it", 2, 1, 1, 0, 0.5),
        (1, MONDAY, "pt", 1, 1, 1, 0, 0),
        (1, TUESDAY, "it", 1, 1, 0, 1, 2),
        (1, TUESDAY, "pt", 1, 1, 0, 0, 4),
        (1, APRIL, "it", 1, 1, 0, 0, 0),
    ],
    "rolling_retention": [
        (1, MONDAY, 1, 1, 1, 1),
        (1, TUESDAY, 2, 1, 3, 2 / 3),
        (1, APRIL, 2, 2, 4, 3 / 4),
    ],
    "study_sessions": [
        (1, 1, at(R1), at(R2), 2, 2, 0, 0.5),
        (1, 2, at(R3), at(R3), 1, 1, 0, 0),
        (1, 3, at(R4), at(R5), 2, 2, 1, 6),
        (1, 4, at(R6), at(R7), 2, 2, 0, 1),
        (1, 5, at(R8), at(R8), 1, 0, 0, 0),
        (2, 1, at(R1), at(R1), 1, 1, 0, 1),
        (2, 2, at(FUTURE), at(FUTURE), 1, 1, 0, 1),
    ],
    "session_fatigue": [
        (0, 1, 2, 0.5, 0.8, 2),
        (1, 1, 1, 1, 0.8, 4),
        (4, 1, 1, 1, 0.8, 1),
        (16, 1, 1, 1, 0.8, -0.5),
    ],
    "study_streaks": [(1, 3, 2, 2, MONDAY, APRIL, 1), (2, 2, 2, 1, MONDAY, FAR_OFF, 1)],
    "learner_cohorts": [
        (date(2025, 3, 1), 0, 2, 6, 2, 1),
        (date(2025, 3, 1), 1, 1, 3, 2, 0.5),
        (date(2025, 3, 1), 58, 1, 1, 2, 0.5),
    ],
    "review_punctuality": [
        (1, "on_time", 1, 0, 0),
        (1, "very_late", 1, 1, 27),
        (2, "very_late", 1, 1, 1764),
    ],
    "relabel_notes": [
        (1, 4, None, None, "es", "niño"),
        (1, 5, None, None, "pl", "żaba"),
    ],
    "language_coverage": [
        (1, "fallback", 1, 0, 2, 1 / 7),
        (1, "no_fields", 1, 0, 0, 1 / 7),
        (1, "no_text", 1, 0, 0, 1 / 7),
        (1, "other_language", 1, 0, 0, 1 / 7),
        (1, "primary", 3, 1, 4, 3 / 7),
    ],
    "evaluate_detectors": [
        ("fallback", "it", "NULL", 1, 1, 1, 0.5),
        ("fallback", "pt", "NULL", 1, 0, 0.5, 0.5),
        ("fallback", "pt", "pt", 1, 1, 0.5, 1),
        ("primary", "it", "it", 1, 1, 1, 0.5),
        ("primary", "pt", "NULL", 1, 1, 0.5, 1),
        ("primary", "pt", "it", 1, 0, 0.5, 0.5),
    ],
    "fit_fallback_profiles": [
        ("it", gram, count, log((count + 1) / 13))
        for gram, count in {
            " t": 1,
            " tt": 1,
            "t": 2,
            "t ": 1,
            "tt": 1,
            "tt ": 1,
        }.items()
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("learner"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    queries = catalog.get_all_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(lambda query: rows(query(spark, folder)), queries[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    actual = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in results[name].result()
    ]
    assert actual == EXPECTED[name]


def test_advance_watermarks_updates_cursors_and_preserves_unrelated_entries(
    spark, folder, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    monkeypatch.setattr(plans, "_new_warehouse", lambda _: warehouse)
    plans.advance_watermarks(spark, folder)
    assert rows(warehouse.read_cursors()) == [
        *((1, "cards", 120), (1, "notes", 500), (1, "revlog", R8)),
        *((2, "Revlog", 5), (2, "cards", 0), (2, "notes", 0), (2, "revlog", FUTURE)),
    ]


def test_hardest_words_require_twenty_answers_and_leeches_require_eight_lapses(
    spark, tmp_path
):
    outcomes = {"gatto": (8, 12), "letto": (7, 13), "atto": (7, 13), "otto": (19, 0)}
    cards, notes, revlog = [], [], []
    for id, (word, (fail_count, pass_count)) in enumerate(outcomes.items()):
        cards = [*cards, card(id, id)]
        notes = [*notes, note(id, word, "")]
        eases = [1] * fail_count + [3] * pass_count + [0]
        revlog += [review(100 * id + n, id, ease) for n, ease in enumerate(eases)]
    folder = write_exports(
        tmp_path, **TABLES | {"cards": cards, "notes": notes, "revlog": revlog}
    )
    assert rows(
        analytics.hardest_words(spark, folder), "place", "term", "failure_rate"
    ) == [
        (1, "gatto", 0.4),
        (2, "atto", 0.35),
        (3, "letto", 0.35),
    ]
    leeches = rows(analytics.leech_notes(spark, folder), "word", "lapses", "share")
    assert leeches == [("gatto", 8, 21 / 83), ("otto", 19, 20 / 83)]


def test_future_dated_review_stalls_cursor_and_is_excluded_from_forecast(
    spark, tmp_path
):
    revlog = [review(R1, 1), review(FUTURE, 1), review(FUTURE + 1, 2)]
    folder = write_exports(tmp_path, revlog=revlog, cards=[card(1, 1), card(2, 1)])
    assert rows(stalled_cursors(spark, folder)) == [(1, None, at(FUTURE + 1), 0)]
    forecast = rows(
        analytics.review_forecast(spark, folder), "status", "due_date", "cards_due"
    )
    assert forecast == [("new", None, 1), ("overdue", TUESDAY, 1)]


def test_due_dates_use_collection_time_zone(spark, tmp_path, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    created_at = datetime(2025, 12, 21, 23, 30, tzinfo=timezone.utc)
    new_year_ts = 1_767_225_600
    time_zones = {
        1: "Europe/Paris",
        2: "America/Lima",
        3: "europe/paris",
        4: "+01:00",
        5: "EST",
    }
    settings = [(n, zone, created_at) for n, zone in time_zones.items()] + [
        (6, None, None)
    ]
    unknown = ("unknown", None, None)
    cases = {
        (1, 2, 10): ("today", date(2026, 1, 1), 0),
        (1, 1, new_year_ts - 3601): ("overdue", date(2025, 12, 31), -1),
        (1, 3, new_year_ts - 3600): ("today", date(2026, 1, 1), 0),
        (2, 2, 10): ("today", date(2025, 12, 31), 0),
        (2, 2, 12): ("coming", date(2026, 1, 2), 2),
        (3, 2, 10): ("overdue", date(2025, 12, 31), -1),
        (4, 2, -1): ("overdue", date(2025, 12, 20), -12),
        (5, 1, new_year_ts): ("today", date(2025, 12, 31), 0),
        (6, 2, 10): unknown,
        (7, 1, new_year_ts): ("today", date(2026, 1, 1), 0),
        (1, 0, None): ("new", None, None),
        **{(1, card_type, 10): unknown for card_type in (None, 4)},
        **{
            (1, 2, due): unknown
            for due in (None, 99_999_999, -50_000, 2**63 - 1, -(2**63))
        },
    }
    cards = [
        (collection_id, id, 1, 1, card_type, due, 0, 0, 0, 0, 0)
        for id, (collection_id, card_type, due) in enumerate(cases)
    ]
    folder = write_exports(tmp_path, cards=cards, collection_settings=settings)
    actual = rows(analytics.card_due_dates(spark, folder).drop("collection_id"))
    assert actual == [(id, *expected) for id, expected in enumerate(cases.values())]


def test_card_history_applies_daily_batches_idempotently(spark, tmp_path):
    history = CardHistory(spark, str(tmp_path))
    history.start(create_df(spark, "cards", [card(1, 1), card(2, 1)]))
    daily_batches = [
        [
            feed_row(n, 2, row)
            for n, row in enumerate([card(1, 7), card(1, None), card(2, 1, 9)])
        ],
        [feed_row(4, 3, card(1, None)), *[feed_row(5, 3, card(3, 1))] * 2],
        [feed_row(6, 4, card(1, 1))],
    ]
    for batch in daily_batches:
        history.extend(create_df(spark, "cards_feed", batch))
    commits_before = history.table.commits()
    history.extend(create_df(spark, "cards_feed", daily_batches[-1]))
    assert history.table.commits() == commits_before
    assert rows(
        history.table.read(), "id", "version_no", "valid_from", "valid_to", "note_id"
    ) == [
        (1, 1, None, RUN, 1),
        (1, 2, RUN, date(2026, 1, 4), None),
        (1, 3, date(2026, 1, 4), None, 1),
        (2, 1, None, None, 1),
        (3, 1, date(2026, 1, 3), None, 1),
    ]
