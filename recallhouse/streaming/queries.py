"""Query wrappers that replay exports through a streaming job and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from recallhouse.sources.exports import Exports
from recallhouse.storage.scratch import Scratch
from recallhouse.streaming.jobs import JOBS
from recallhouse.streaming.replay import replay


def _replay_job(spark: SparkSession, data_dir: str, job_name: str) -> DataFrame:
    exports = Exports(spark, data_dir)
    job = JOBS[job_name](exports, Scratch(spark).location)
    replay(exports, job)
    return job.read()


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the review feed and return the raw review table."""
    return _replay_job(spark, data_dir, "reviews")


def stream_card_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each card from a stream of possibly out-of-order versions."""
    return _replay_job(spark, data_dir, "cards")


def stream_note_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each note's word and language history, labelling versions as they arrive."""
    return _replay_job(spark, data_dir, "note-versions")


def stream_report_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learning report, seeded from full snapshots and updated from the three feeds."""
    return _replay_job(spark, data_dir, "report")


def stream_note_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running progress metrics for each note from a stream of reviews."""
    return _replay_job(spark, data_dir, "note-progress")


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and active learners per hour, handling late and duplicate events."""
    return _replay_job(spark, data_dir, "hourly-activity")


def stream_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each learner's reviews. Late reviews can extend or merge existing sessions."""
    return _replay_job(spark, data_dir, "sessions")
