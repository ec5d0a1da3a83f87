"""Explicit schemas for every table that is read or written. None are inferred from files."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

Schema = Mapping[str, str]

# Ids are only unique within a collection, so every key includes the collection id.
ROW_KEY = ["collection_id", "id"]
REVIEW_KEY = ["collection_id", "review_id"]
CARD_KEY = ["collection_id", "card_id"]
NOTE_KEY = ["collection_id", "note_id"]
CURSOR_KEY = ["collection_id", "table_name"]

# Placeholder stored when a note has no word or language.
UNKNOWN = "NULL"

# Default as-of timestamp: the time the full snapshots were taken.
AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


@dataclass(frozen=True, eq=False)
class Entity:
    """The source and warehouse schemas for one of a collection's three tables.

    The cursor column increases whenever the source inserts or updates a row.
    """

    name: str
    source: Schema
    source_cursor: str
    raw: Schema
    raw_cursor: str


REVIEWS = Entity(
    name="revlog",
    source={
        "collection_id": "bigint",
        "id": "bigint",
        "cid": "bigint",
        "ease": "smallint",
        "ivl": "int",
        "lastivl": "int",
        "time": "int",
        "type": "smallint",
    },
    source_cursor="id",
    raw={
        "collection_id": "bigint",
        "id": "bigint",
        "card_id": "bigint",
        "ease": "smallint",
        "ivl": "bigint",
        "lastivl": "bigint",
        "time": "decimal(19,3)",
        "type": "smallint",
        "review_date": "timestamp",
    },
    raw_cursor="id",
)

CARDS = Entity(
    name="cards",
    source={
        "collection_id": "bigint",
        "id": "bigint",
        "nid": "bigint",
        "mod": "bigint",
        "type": "smallint",
        "due": "bigint",
        "ivl": "int",
        "factor": "bigint",
        "reps": "int",
        "lapses": "int",
        "left_packed": "int",
    },
    source_cursor="mod",
    raw={
        "collection_id": "bigint",
        "id": "bigint",
        "note_id": "bigint",
        "modif_date": "bigint",
        "type": "smallint",
        "due": "bigint",
        "interval": "bigint",
        "factor": "bigint",
        "reps": "int",
        "lapses": "int",
        "reps_left": "int",
    },
    raw_cursor="modif_date",
)

NOTES = Entity(
    name="notes",
    source={
        "collection_id": "bigint",
        "id": "bigint",
        "mod": "bigint",
        "flds": "string",
    },
    source_cursor="mod",
    raw={
        "collection_id": "bigint",
        "id": "bigint",
        "modif_date": "bigint",
        "word": "string",
        "language": "string",
    },
    raw_cursor="modif_date",
)

# Listed in load order.
ENTITIES = (REVIEWS, CARDS, NOTES)

# Feed metadata columns: the delivery sequence number and the date of the run that receives the row.
DELIVERY_COLUMNS = {"seq": "bigint", "batch_date": "date"}

# Added to quarantined source rows: the size of each value that exceeds its limit.
OVERSIZED_COLUMNS = {"oversized": "map<string,bigint>"}

CURSORS = {
    "collection_id": "bigint",
    "table_name": "string",
    "last_processed": "bigint",
}

COLLECTION_FILES = {
    "file_id": "bigint",
    "collection_id": "bigint",
    "copied_at": "timestamp",
    "content": "binary",
}

COLLECTION_SETTINGS = {
    "collection_id": "bigint",
    "time_zone": "string",
    "created_at": "timestamp",
}

FILE_LOG = {
    "file_id": "bigint",
    "collection_id": "bigint",
    "status": "string",
    "reviews_taken": "bigint",
    "cards_taken": "bigint",
    "notes_taken": "bigint",
    "rows_replaced": "bigint",
    "problem": "string",
    "copied_at": "timestamp",
    "path": "string",
}

# Tracks what a refresh has loaded: an entire export (null date) or one daily batch.
LOADED_DELIVERIES = {"export": "string", "batch_date": "date", "signature": "string"}

RUN_LOG = {
    "run_no": "int",
    "table_name": "string",
    "rows_read": "bigint",
    "inserted": "bigint",
    "updated": "bigint",
    "skipped": "bigint",
    "stored_rows": "bigint",
    "report_rows": "bigint",
}

LANGUAGE_SAMPLES = {
    "sample_id": "bigint",
    "phrase": "string",
    "label": "string",
    "held_out": "boolean",
}

DETECTOR_WEIGHTS = {
    "detector": "string",
    "gram": "string",
    "language": "string",
    "weight": "int",
}

_ANSWER_COLUMNS = {
    "collection_id": "bigint",
    "review_id": "bigint",
    "ease": "smallint",
    "ivl": "bigint",
    "time": "decimal(19,3)",
    "type": "smallint",
    "review_date": "timestamp",
}

# A review id is a timestamp in epoch milliseconds, so the review date is computed on read.
REVIEW_DATE = {"review_date": "timestamp_millis(review_id)"}
RAW_REVIEW_DATE = {"review_date": "timestamp_millis(id)"}

STAGING = {
    **_ANSWER_COLUMNS,
    "note_id": "bigint",
    "word": "string",
    "language": "string",
}

REPORT = {
    **_ANSWER_COLUMNS,
    "word": "string",
    "language": "string",
    "note_id": "bigint",
    "total_note_reviews": "bigint",
    "review_rank_for_note": "bigint",
    "review_rank_for_note_percentile": "double",
    "minutes_since_last_review": "int",
    "ease_difference_from_last": "int",
    "ease_difference_from_first": "smallint",
    "first_ease": "smallint",
}
