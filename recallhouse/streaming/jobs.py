"""Registry of streaming job factories, which supply each job's non-streaming dependencies."""

from collections.abc import Callable

from recallhouse.language.gram_detector import load_pretrained_labeller
from recallhouse.plans.inputs import read_study_data
from recallhouse.sources.exports import Exports
from recallhouse.streaming.activity import (
    LiveHourlyActivity,
    LiveNoteProgress,
    LiveSessions,
)
from recallhouse.streaming.ingest import LiveCards, LiveNoteVersions, LiveReviews
from recallhouse.streaming.live_table import LiveTable
from recallhouse.streaming.report import LiveReport


def _create_note_versions_job(exports: Exports, location: str) -> LiveTable:
    return LiveNoteVersions(exports.spark, location, load_pretrained_labeller(exports))


def _create_note_progress_job(exports: Exports, location: str) -> LiveTable:
    study_data = read_study_data(exports.spark, exports.folder)
    return LiveNoteProgress(
        exports.spark, location, study_data.card_notes(study_data.note_ids)
    )


def _create_report_job(exports: Exports, location: str) -> LiveTable:
    job = LiveReport(exports.spark, location, load_pretrained_labeller(exports))
    job.seed(exports.full_copies())
    return job


JOBS: dict[str, Callable[[Exports, str], LiveTable]] = {
    "reviews": lambda exports, location: LiveReviews(exports.spark, location),
    "cards": lambda exports, location: LiveCards(exports.spark, location),
    "note-versions": _create_note_versions_job,
    "report": _create_report_job,
    "note-progress": _create_note_progress_job,
    "hourly-activity": lambda exports, location: LiveHourlyActivity(
        exports.spark, location
    ),
    "sessions": lambda exports, location: LiveSessions(exports.spark, location),
}
