import os
import sqlite3
from contextlib import closing

import pytest

from recallhouse import plain_sql
from recallhouse.audits.queries import source_drift
from recallhouse.plans.file_load import load_files, remove_deleted
from recallhouse.plans.queries import (
    apply_source_deletions,
    file_intake_log,
    refresh_from_files,
)
from recallhouse.plans.refresh import refresh_files
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, ENTITIES, NOTES, REVIEWS
from recallhouse.session import run_concurrently
from recallhouse.settings import MAX_FILE_BYTES
from recallhouse.sources.collection_files import select_entity_rows, read_folder
from recallhouse.sources.queries import check_collection_files, scan_collection_files
from tests.comparing import assert_same_table, run_duckdb, rows
from tests.samples import (
    LABELLER,
    T,
    card,
    copied_on,
    build_database_file,
    create_df,
    note,
    read_export,
    review,
    write_exports,
)

CONTENT = {
    "revlog": [
        review(T, 1),
        review(T + 1, None, None, -(2**31), None, 2**31 - 1, None),
    ],
    "cards": [card(1, 1), card(2, None, mod=None)],
    "notes": [note(1, "gatto", "𠮷 \0 x" * 2000), note(2)],
}
VALID_FILE = build_database_file(**CONTENT)

READABLE_FILES = [
    VALID_FILE,
    build_database_file(
        **CONTENT, then="CREATE TABLE decks (id); ALTER TABLE cards ADD flags"
    ),
    build_database_file(**CONTENT, then="ALTER TABLE notes RENAME flds TO FLDS"),
    VALID_FILE + b"padding",
    VALID_FILE[:18] + b"\x02\x02" + VALID_FILE[20:],
]

# Synthetic files that are deliberately corrupt or violate the expected schema.
UNREADABLE_FILES = [
    None,
    b"",
    b"not a database" * 100,
    VALID_FILE[:-1],
    VALID_FILE[:-4096],
    VALID_FILE[:4096] + b"\xff" * (len(VALID_FILE) - 4096),
    build_database_file(**CONTENT, then="DROP TABLE revlog"),
    build_database_file(**CONTENT, then="ALTER TABLE notes RENAME flds TO body"),
    build_database_file(
        then="ALTER TABLE cards RENAME TO c; CREATE VIEW cards AS SELECT * FROM c"
    ),
    build_database_file(**CONTENT, then="UPDATE revlog SET ease = 32768"),
    build_database_file(**CONTENT, then="UPDATE cards SET due = 'soon'"),
    build_database_file(**CONTENT, then="UPDATE cards SET ivl = 1.5"),
    build_database_file(**CONTENT, then="UPDATE notes SET flds = CAST(x'ff' AS text)"),
]


def test_files_are_fully_read_or_rejected(spark, tmp_path):
    contents = [*READABLE_FILES, build_database_file(), *UNREADABLE_FILES]
    files = [(n, 1, copied_on(1), content) for n, content in enumerate(contents)]
    folder = write_exports(tmp_path, collection_files=files)

    checks = rows(check_collection_files(spark, folder))
    expected = [(True, 2, 2, 2)] * len(READABLE_FILES) + [(True, 0, 0, 0)]
    expected += [(False, None, None, None)] * len(UNREADABLE_FILES)
    assert [check[2:6] for check in checks] == expected
    assert all(check[2] == (check[6] is None) for check in checks)

    scanned_df = scan_collection_files(spark, folder)
    for entity in ENTITIES:
        expected_rows = [
            (n, *row)
            for n in range(len(READABLE_FILES))
            for row in CONTENT[entity.name]
        ]
        assert rows(select_entity_rows(scanned_df, entity)) == expected_rows


def test_reads_all_rows_when_file_exceeds_batch_size(spark, tmp_path):
    large_file = build_database_file(revlog=[review(n, 1) for n in range(25_001)])
    folder = write_exports(
        tmp_path, collection_files=[(1, 1, copied_on(1), large_file)]
    )
    assert rows(scan_collection_files(spark, folder), "id") == [
        (n,) for n in range(25_001)
    ]


def reference_read(file):
    if not file["content"]:
        return None
    with closing(sqlite3.connect(":memory:")) as connection:
        try:
            connection.deserialize(file["content"])
            tables = {}
            for entity in ENTITIES:
                columns = ", ".join(list(entity.source)[1:]).replace(
                    "left_packed", "`left`"
                )
                result = connection.execute(f"SELECT {columns} FROM {entity.name}")
                tables[entity] = [(file["collection_id"], *row) for row in result]
            return tables
        except sqlite3.Error:
            return None


def reference_load(files):
    """Load the files sequentially and return the ingestion log and three sets of source tables.

    The sets hold the loaded rows, the latest snapshots, and the loaded rows minus source deletions.
    """
    stored = {entity: {} for entity in ENTITIES}
    cursors = {}
    latest_snapshots = {}
    log = []
    for file in sorted(files, key=lambda file: (file["copied_at"], file["file_id"])):
        counts, replaced_count = [], 0
        for entity, source_rows in (reference_read(file) or {}).items():
            table_key = (file["collection_id"], entity)
            cursor_index = list(entity.source).index(entity.source_cursor)
            cursor = cursors.get(table_key, 0)
            incremental_rows = [
                row for row in source_rows if (row[cursor_index] or 0) > cursor
            ]
            counts.append(len(incremental_rows))
            replaced_count += sum(row[:2] in stored[entity] for row in incremental_rows)
            stored[entity].update({row[:2]: row for row in incremental_rows})
            cursors[table_key] = max(
                [cursor, *(row[cursor_index] for row in incremental_rows)]
            )
            latest_snapshots[table_key] = source_rows
        status = "loaded" if any(counts) else "nothing_new" if counts else "rejected"
        log.append(
            (
                file["file_id"],
                file["collection_id"],
                status,
                *(counts or [0] * 3),
                replaced_count,
            )
        )
    loaded, latest, remaining = {}, {}, {}
    for e in ENTITIES:
        loaded[e.name] = list(stored[e].values())
        latest[e.name] = [
            row
            for key in latest_snapshots
            if key[1] is e
            for row in latest_snapshots[key]
        ]
        remaining[e.name] = [
            stored[e][row[:2]] for row in latest[e.name] if row[:2] in stored[e]
        ]
    return sorted(log), loaded, latest, remaining


def assert_load_matches_reference(spark, folder, tmp_path):
    weights = [tuple(row.values()) for row in read_export(folder, "detector_weights")]
    expected_log, *states = reference_load(read_export(folder, "collection_files"))
    loaded_dir, latest_dir, remaining_dir = (
        write_exports(tmp_path / name, **tables, detector_weights=weights)
        for name, tables in zip("abc", states)
    )
    queries = (
        refresh_from_files,
        apply_source_deletions,
        file_intake_log,
        source_drift,
    )
    *report_dfs, log_df, drift_df = run_concurrently(
        spark, lambda query: query(spark, folder), queries
    )
    for report_df, source_dir in zip(report_dfs, (loaded_dir, remaining_dir)):
        assert_same_table(
            report_df.toArrow(),
            run_duckdb(source_dir, plain_sql.build_statement("review_report")),
        )
    assert (
        rows(log_df.where("(problem IS NULL) = (status != 'rejected')").drop("problem"))
        == expected_log
    )

    def get_transformed_rows(source_dir, entity):
        table = run_duckdb(
            source_dir, plain_sql.build_statement(f"transform_{entity.name}")
        )
        return {
            (row["collection_id"], entity.name, row["id"]): row
            for row in table.to_pylist()
        }

    expected_drift = []
    for entity in ENTITIES:
        old, new = get_transformed_rows(loaded_dir, entity), get_transformed_rows(
            latest_dir, entity
        )
        expected_drift += [(*key, "deleted") for key in old if key not in new]
        expected_drift += [(*key, "missed") for key in new if key not in old]
        expected_drift += [
            (*key, "stale") for key in new if old.get(key, new[key]) != new[key]
        ]
    assert {row[3] for row in expected_drift} == {"deleted", "missed", "stale"}
    assert rows(drift_df) == sorted(expected_drift)


def test_loads_files_incrementally_and_applies_deletions(spark, tmp_path):
    updated_file = build_database_file(
        revlog=CONTENT["revlog"][:1], cards=[card(1, 1, 200), card(3, 1, 200)]
    )
    files = [
        (n, 1, copied_on(n), content)
        for n, content in enumerate([VALID_FILE, updated_file], 1)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for batch in (files[:1], files):
        files_df = create_df(spark, "collection_files", batch)
        readable_files = load_files(warehouse, files_df, LABELLER)
    log_df = warehouse.file_log.read().drop("problem", "copied_at", "path")
    assert rows(log_df) == [(1, 1, "loaded", 2, 1, 2, 0), (2, 1, "loaded", 0, 2, 0, 1)]

    cursors_before = rows(warehouse.read_cursors())
    remove_deleted(warehouse, files_df.where("file_id = 1"), readable_files)
    assert [raw.count() for raw in warehouse.raw.values()] == [2, 2, 2]
    remove_deleted(warehouse, files_df, readable_files)
    assert [raw.count() for raw in warehouse.raw.values()] == [1, 2, 0]
    commits_before = [table.commits() for table in warehouse.tables]
    remove_deleted(warehouse, files_df, readable_files)
    assert [table.commits() for table in warehouse.tables] == commits_before
    assert rows(warehouse.read_cursors()) == cursors_before


def test_refresh_logs_every_input_file_without_modifying_it(spark, tmp_path, configure):
    configure({MAX_FILE_BYTES.key: len(VALID_FILE)})
    inbox = tmp_path / "files"
    (inbox / "42").mkdir(parents=True)

    def write_and_refresh(files):
        for name, content in files.items():
            (inbox / name).write_bytes(content)
        input_files = read_folder(spark, f"file://{inbox}")
        return refresh_files(
            spark, str(tmp_path), str(tmp_path / "warehouse"), LABELLER, input_files
        )

    invalid_files = {
        "42/broken.db": VALID_FILE[:-1],
        "42/.empty": b"",
        "42/huge": VALID_FILE * 2,
        "README": b"hi",
    }
    warehouse = write_and_refresh({"42/_monday.db": VALID_FILE, **invalid_files})
    assert rows(warehouse.report.read(), "collection_id", "review_id", "word") == [
        (42, T, "gatto")
    ]

    updated_tables = {**CONTENT, "revlog": [review(T - 1, 1), review(T + 2, 1)]}
    write_and_refresh({"42/tuesday 100%.db": build_database_file(**updated_tables)})
    assert rows(warehouse.read_raw(REVIEWS), "id") == [(T,), (T + 1,), (T + 2,)]
    assert [len(warehouse.raw[entity].commits()) for entity in (CARDS, NOTES)] == [1, 1]
    log_rows = rows(warehouse.file_log.read(), "path", "reviews_taken", "problem")
    assert [(os.path.relpath(path, inbox), *rest) for path, *rest in log_rows] == [
        ("42/.empty", 0, "no content"),
        ("42/_monday.db", 2, None),
        ("42/broken.db", 0, "cut off inside a page"),
        ("42/huge", 0, f"larger than {len(VALID_FILE)} bytes"),
        ("42/tuesday 100%.db", 1, None),
        ("README", 0, "not in a collection's folder"),
    ]
    assert warehouse.rejected_files().count() == 4
    assert (inbox / "42/_monday.db").read_bytes() == VALID_FILE
