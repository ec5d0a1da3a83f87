"""Incremental load from full database files, with any number of files per collection.

Successive snapshots are nearly identical, so a first pass only validates each file and records its
maximum cursor values, which determines the watermarks that apply to each snapshot. A second pass
reads only the rows above those watermarks and skips files with none. File content is never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators import history
from recallhouse.operators.keyed import get_latest_records, union_by_name
from recallhouse.operators.skew import find_hot_collections, lookup_join, salted_join
from recallhouse.plans.conform import conform
from recallhouse.plans.load import store
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, ENTITIES, NOTES, REVIEWS, ROW_KEY, Entity
from recallhouse.session import at_once, run_concurrently
from recallhouse.settings import BROADCAST_ROWS
from recallhouse.sources.collection_files import (
    UNREACHABLE,
    select_entity_rows,
    inspect_files,
    scan_files,
)
from recallhouse.storage.scratch import broadcast_if_small, materialize
from recallhouse.storage.table import CHANGES

FILE_KEY = ["collection_id", "file_id"]

_TAKEN_COLUMNS = {"reviews_taken": REVIEWS, "cards_taken": CARDS, "notes_taken": NOTES}


def _select_files(
    files: DataFrame, manifest: DataFrame, key: list[str]
) -> DataFrame | None:
    """Join files to a materialized manifest, or return None if that would shuffle their content."""
    count = manifest.count()
    if "content" in files.columns and count > BROADCAST_ROWS.of(files.sparkSession):
        return None
    return files.join(broadcast_if_small(manifest, count), key)


def read_file_rows(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Read rows from the readable files in ``manifest``, above any ``<table>_after`` watermark."""
    manifest = materialize(manifest)
    selected_files = _select_files(files, manifest, FILE_KEY)
    if selected_files is not None:
        return materialize(scan_files(selected_files, checked=True))
    df = lookup_join(materialize(scan_files(files)), manifest, FILE_KEY)
    for entity in ENTITIES:
        if (watermark_column := f"{entity.name}_after") in manifest.columns:
            df = df.where(
                f"table_name != '{entity.name}' OR {entity.source_cursor} > {watermark_column}"
            )
    return materialize(df)


def get_latest_files(readable_files: DataFrame) -> DataFrame:
    """Return the key of each collection's latest file."""
    return get_latest_records(
        readable_files, ["collection_id"], ["copied_at", "file_id"]
    ).select(FILE_KEY)


def _find_files_with_changes(
    readable_files: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return the files that have rows to load, with each table's watermark as ``<table>_after``."""
    table_names = [entity.name for entity in ENTITIES]
    hot_collections = find_hot_collections(readable_files)
    snapshots = history.with_window_features(
        readable_files.withColumn("copied_ms", F.unix_millis("copied_at")),
        ["collection_id"],
        ["copied_ms", "copied_at", "file_id"],
        {
            f"{name}_earlier": history.max_before(f"{name}_highest")
            for name in table_names
        },
        hot_collections,
    )
    stored_cursors = (
        cursors.groupBy("collection_id")
        .pivot("table_name", table_names)
        .max("last_processed")
    )
    watermarks = {
        f"{name}_after": F.expr(f"greatest(nvl({name}, 0), {name}_earlier)")
        for name in table_names
    }
    return (
        salted_join(
            snapshots, stored_cursors, ["collection_id"], hot_collections, "left"
        )
        .withColumns(watermarks)
        .where(" OR ".join(f"{name}_highest > {name}_after" for name in table_names))
        .select(*FILE_KEY, *watermarks)
    )


def _inspect_new_files(
    warehouse: Warehouse, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a superset of the files not yet logged, and inspection results for only the new ones."""
    if not warehouse.file_log.commits():
        return files, materialize(inspect_files(files))
    processed_files = warehouse.file_log.read().where(
        f"startswith(problem, '{UNREACHABLE}') IS NOT TRUE"
    )
    join_key = ["file_id", "copied_at"]
    new_files = materialize(
        files.select(join_key).join(processed_files, join_key, "left_anti")
    )
    min_copied_micros = new_files.agg(F.unix_micros(F.min("copied_at"))).first()[0]
    files = files.where(
        F.col("copied_at") >= F.timestamp_micros(F.lit(min_copied_micros))
    )
    selected_files = _select_files(files, new_files.select("file_id"), ["file_id"])
    if selected_files is not None:
        return files, materialize(inspect_files(selected_files))
    return files, materialize(
        inspect_files(files).join(new_files, "file_id", "left_semi")
    )


def _build_log_entries(
    warehouse: Warehouse, inspected_files: DataFrame, extracted_df: DataFrame
) -> DataFrame:
    """Build a log entry per file, with its status and row counts relative to the current warehouse."""
    key = ["table_name", *ROW_KEY]
    first_seen_df = extracted_df.groupBy(key).agg(
        *named_exprs(file_id="min_by(file_id, nvl(mod, id))")
    )
    # If the cursors are in sync with the table, a review above its cursor cannot already be stored.
    entities_to_check = (
        [CARDS, NOTES] if warehouse.cursors_in_step(REVIEWS) else ENTITIES
    )
    existing_keys = union_by_name(
        warehouse.read_raw(e).selectExpr(f"'{e.name}' AS table_name", *ROW_KEY)
        for e in entities_to_check
    )
    inserted_df = first_seen_df.join(existing_keys, key, "left_anti").selectExpr(
        "file_id", "true AS inserted"
    )
    count_exprs = {
        name: f"count_if(table_name = '{entity.name}')"
        for name, entity in _TAKEN_COLUMNS.items()
    }
    status = """CASE WHEN max(problem) IS NOT NULL THEN 'rejected'
                     WHEN count(table_name) > 0 THEN 'loaded' ELSE 'nothing_new' END"""
    file_columns = ["collection_id", "problem", "copied_at", "path"]
    dfs = [
        inspected_files.select("file_id", *file_columns),
        extracted_df.select("file_id", "table_name"),
        inserted_df,
    ]
    return (
        union_by_name(dfs)
        .groupBy("file_id")
        .agg(
            *named_exprs(
                status=status,
                rows_replaced="count(table_name) - count(inserted)",
                **count_exprs,
            ),
            *(F.max(column).alias(column) for column in file_columns),
        )
    )


def load_files(
    warehouse: Warehouse, files: DataFrame, labeller: NoteLabeller
) -> DataFrame:
    """Load each collection's readable files as if sequentially, by ``copied_at`` and ``file_id``.

    Every file is recorded in ``warehouse.file_log`` once the tables and cursors are stored. Later
    calls skip it, unless it could not be fetched. Returns all readable files logged so far.
    """
    files, inspected_files = _inspect_new_files(warehouse, files)
    readable_files = inspected_files.where("problem IS NULL")
    extracted_df = read_file_rows(
        files, _find_files_with_changes(readable_files, warehouse.read_cursors())
    )
    # If two versions of a row both passed their watermarks, the later has the higher cursor value.
    latest = {
        e: get_latest_records(
            select_entity_rows(extracted_df, e), ROW_KEY, [e.source_cursor]
        )
        for e in ENTITIES
    }
    batches = {
        entity: conform(entity, batch, labeller) for entity, batch in latest.items()
    }
    file_log = warehouse.file_log
    entries = _build_log_entries(warehouse, inspected_files, extracted_df)
    jobs = (
        lambda: file_log.stage(entries, CHANGES),
        lambda: store(warehouse, batches, True),
    )
    log_commit, _ = at_once(warehouse.spark, *jobs)
    file_log.publish(log_commit)
    file_log.compact_if_due()
    return file_log.read().where("problem IS NULL")


def remove_deleted(
    warehouse: Warehouse, files: DataFrame, readable_files: DataFrame
) -> None:
    """Delete raw rows whose id is missing from their collection's latest readable file.

    Deletes do not cascade and cursors are unchanged. A collection whose latest file is not in
    ``files`` is skipped, and a table with no deletes is not rewritten.
    """
    latest_files = materialize(
        get_latest_files(readable_files).join(
            files.select(FILE_KEY), FILE_KEY, "left_semi"
        )
    )
    source_df = read_file_rows(files, latest_files)

    def apply_deletes(entity: Entity) -> None:
        table = warehouse.raw[entity]
        candidate_keys = lookup_join(
            table.read().select(ROW_KEY), latest_files, ["collection_id"], "left_semi"
        )
        deleted_keys = materialize(
            candidate_keys.join(
                select_entity_rows(source_df, entity), ROW_KEY, "left_anti"
            )
        )
        if count := deleted_keys.count():
            table.replace(
                table.read().join(
                    broadcast_if_small(deleted_keys, count), ROW_KEY, "left_anti"
                )
            )

    run_concurrently(warehouse.spark, apply_deletes, ENTITIES)
