"""Reads one collection file within a task from an in-memory copy, never modifying the source."""

import sqlite3
from collections.abc import Iterator
from contextlib import closing, contextmanager

from recallhouse.schemas import Entity
from recallhouse.session import ship_modules_with_tasks

ship_modules_with_tasks(__name__, Entity.__module__)

# SQLite header layout: length, magic bytes, and the offsets of the page size (1 means 65,536),
# the journal mode (1 for a rollback journal, 2 for a write-ahead log) and the page count.
_HEADER_BYTES = 100
_SIGNATURE = b"SQLite format 3\x00"
_PAGE_SIZE = slice(16, 18)
_JOURNAL_MODE = slice(18, 20)
_PAGE_COUNT = slice(28, 32)

_INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
_SQLITE_COLUMN_NAMES = {"left_packed": "left"}


class UnreadableFile(Exception):
    """Raised when a file is not a complete collection database. The message gives the reason."""


def get_file_columns(entity: Entity) -> list[str]:
    """Return the source columns stored in the SQLite file: all except ``collection_id``."""
    return [column for column in entity.source if column != "collection_id"]


def _quote_column(column: str) -> str:
    # Use backticks: SQLite reads a double-quoted name as a string literal if the column is missing.
    return f"`{_SQLITE_COLUMN_NAMES.get(column, column)}`"


def _type_check_sql(column: str, data_type: str) -> str:
    quoted = _quote_column(column)
    if data_type == "string":
        return f"typeof({quoted}) IN ('null', 'text')"
    bound = 2 ** (_INTEGER_BITS[data_type] - 1)
    in_range = (
        f"typeof({quoted}) = 'integer' AND {quoted} BETWEEN {-bound} AND {bound - 1}"
    )
    return f"({quoted} IS NULL OR {in_range})"


def _has_truncated_page(content: bytes) -> bool:
    """Check for a truncated page. SQLite detects missing pages but zero-pads a partial one."""
    page_size, page_count = (
        int.from_bytes(content[field]) for field in (_PAGE_SIZE, _PAGE_COUNT)
    )
    full_pages, remainder = divmod(len(content), page_size if page_size > 1 else 2**16)
    return remainder > 0 and not 0 < page_count <= full_pages


@contextmanager
def open_copy(content: bytes | None) -> Iterator[sqlite3.Connection]:
    """Open ``content`` as an in-memory database, raising database errors as ``UnreadableFile``."""
    if not content:
        raise UnreadableFile("no content")
    if len(content) < _HEADER_BYTES or not content.startswith(_SIGNATURE):
        raise UnreadableFile("not an SQLite database")
    if _has_truncated_page(content):
        raise UnreadableFile("cut off inside a page")
    db_bytes = bytearray(content)
    if db_bytes[_JOURNAL_MODE] == b"\x02\x02":
        # In-memory databases do not support WAL mode, and a closed database does not need it.
        db_bytes[_JOURNAL_MODE] = b"\x01\x01"
    with closing(sqlite3.connect(":memory:")) as conn:
        try:
            conn.deserialize(db_bytes)
            yield conn
        except (sqlite3.Error, UnicodeDecodeError) as error:
            raise UnreadableFile(str(error)) from error


def check_table(conn: sqlite3.Connection, entity: Entity) -> tuple[int, int | None]:
    """Validate a table with a full scan and return its row count and maximum cursor value."""
    exists_query = (
        "SELECT 1 FROM sqlite_master WHERE type = 'table' AND lower(name) = ?"
    )
    if conn.execute(exists_query, (entity.name,)).fetchone() is None:
        raise UnreadableFile(f"no table {entity.name}")
    types = {column: entity.source[column] for column in get_file_columns(entity)}
    type_checks = " AND ".join(
        _type_check_sql(column, data_type) for column, data_type in types.items()
    )
    row_count, valid_count, max_cursor = conn.execute(
        f"SELECT count(*), total({type_checks}), max({_quote_column(entity.source_cursor)})"
        f" FROM {entity.name} NOT INDEXED"
    ).fetchone()
    if valid_count != row_count:
        raise UnreadableFile(
            f"{entity.name} holds values that do not fit their columns"
        )
    for column, data_type in types.items():
        if data_type == "string":
            # Decoding errors only surface when text values are fetched.
            for _ in conn.execute(f"SELECT {_quote_column(column)} FROM {entity.name}"):
                pass
    return row_count, max_cursor


def select_rows(
    conn: sqlite3.Connection, entity: Entity, watermark: int | None
) -> sqlite3.Cursor:
    """Select ``get_file_columns`` from a table, only for cursor values above any ``watermark``."""
    query = f"SELECT {', '.join(map(_quote_column, get_file_columns(entity)))} FROM {entity.name}"
    if watermark is None:
        return conn.execute(f"{query} NOT INDEXED")
    return conn.execute(
        f"{query} NOT INDEXED WHERE {_quote_column(entity.source_cursor)} > ?",
        (watermark,),
    )
