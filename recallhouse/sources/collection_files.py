"""DataFrame source for learners' SQLite files, which are read in parallel on executors.

Input DataFrames follow ``schemas.COLLECTION_FILES``. They may have ``path`` and ``size`` columns
instead of ``content``, in which case each file is fetched by the task that opens it.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recallhouse.schemas import ENTITIES, Entity, to_ddl
from recallhouse.session import ship_modules_with_tasks
from recallhouse.settings import MAX_FILE_BYTES
from recallhouse.sources.sqlite_copy import (
    UnreadableFile,
    check_table,
    get_file_columns,
    open_copy,
    select_rows,
)
from recallhouse.storage.files import list_files, open_file
from recallhouse.storage.scratch import materialize

ship_modules_with_tasks(__name__)

FILE_ROWS = {
    "file_id": "bigint",
    "collection_id": "bigint",
    "table_name": "string",
    **{
        column: data_type
        for entity in ENTITIES
        for column, data_type in entity.source.items()
    },
}

_INSPECTION_SCHEMA = {
    "problem": "string",
    **{
        f"{entity.name}_{stat}": "bigint"
        for entity in ENTITIES
        for stat in ("rows", "highest")
    },
}

# Prefix of the ``problem`` message for fetch failures, where the file itself may be valid.
UNREACHABLE = "cannot be fetched"

_ROWS_PER_BATCH = 10_000
_BYTES_PER_TASK = 2**26


def read_folder(
    spark: SparkSession,
    location: str,
    pattern: str = "*",
    collection_id: int | None = None,
) -> DataFrame:
    """List the files matching ``pattern`` under a directory. ``location`` may be a single file.

    Unless ``collection_id`` is given, it is parsed from the name of each file's parent directory.
    ``copied_at`` is the file's modification time.
    """
    files_df = list_files(spark, location, pattern)
    id_from_path = F.regexp_extract("path", r"/(-?\d+)/[^/]+$", 1).try_cast("bigint")
    resolved_id = F.coalesce(F.lit(collection_id).cast("bigint"), id_from_path)
    metadata_df = files_df.select(
        F.xxhash64("path", "modified", "size", resolved_id).alias("file_id"),
        resolved_id.alias("collection_id"),
        F.col("modified").alias("copied_at"),
        "path",
        "size",
    )
    return materialize(metadata_df)


def _repartition_by_size(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing based on its total size, unless it has a ``content`` column."""
    if "content" in files_df.columns:
        return files_df
    file_count, total_bytes = files_df.selectExpr(
        "count(*)", "nvl(sum(size), 0)"
    ).first()
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    return files_df.repartition(max(min(num_partitions, file_count), 1), "file_id")


def _read_content(file: dict) -> bytes | None:
    if "content" in file:
        return file["content"]
    try:
        with open_file(file["path"]) as stream:
            return stream.read()
    except OSError as error:
        raise UnreadableFile(f"{UNREACHABLE}: {error}") from error


def _inspect_file(file: dict, largest: int) -> dict:
    if file["collection_id"] is None:
        return {"problem": "not in a collection's folder"}
    if file.get("size", 0) > largest:
        return {"problem": f"larger than {largest} bytes"}
    stats = {}
    try:
        with open_copy(_read_content(file)) as conn:
            for entity in ENTITIES:
                row_count, max_cursor = check_table(conn, entity)
                stats |= {
                    f"{entity.name}_rows": row_count,
                    f"{entity.name}_highest": max_cursor,
                }
    except UnreadableFile as error:
        return {"problem": str(error)}
    return stats


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Validate each file, replacing its content with table statistics or an error message.

    For a readable file, ``problem`` is null and each table has a row count in ``<table>_rows``
    and a maximum cursor value in ``<table>_highest``.
    """
    schema = StructType.fromDDL(to_ddl(_INSPECTION_SCHEMA))
    max_bytes = MAX_FILE_BYTES.of(files_df.sparkSession)
    arrow_type = pa.struct(to_arrow_schema(schema))

    @F.arrow_udf(schema)
    def inspect(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_inspect_file(file.as_py(), max_bytes) for file in batch], arrow_type
        )

    # Mark the UDF nondeterministic so that a downstream filter does not evaluate it again.
    findings = inspect.asNondeterministic()(
        F.struct(*files_df.drop("copied_at").columns)
    )
    path_expr = "path" if "path" in files_df.columns else "string(NULL) AS path"
    inspected_df = _repartition_by_size(files_df).withColumn("findings", findings)
    return inspected_df.selectExpr(
        "file_id", "collection_id", "copied_at", path_expr, "findings.*"
    )


def _to_record_batch(
    entity: Entity, rows: list[tuple], schema: pa.Schema
) -> pa.RecordBatch:
    column_names = ["file_id", "collection_id", "table_name", *get_file_columns(entity)]
    column_values = dict(zip(column_names, zip(*rows)))
    columns = [
        column_values.get(field.name) or pa.nulls(len(rows), field.type)
        for field in schema
    ]
    return pa.record_batch(columns, schema=schema)


def _extract_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, checked: bool, largest: int
) -> Iterator[pa.RecordBatch]:
    buffers = {entity: [] for entity in ENTITIES}
    for file in (file for batch in batches for file in batch.to_pylist()):
        if not checked and "problem" in _inspect_file(file, largest):
            continue
        with open_copy(_read_content(file)) as conn:
            for entity, rows in buffers.items():
                metadata = (file["file_id"], file["collection_id"], entity.name)
                cursor = select_rows(conn, entity, file.get(f"{entity.name}_after"))
                while chunk := cursor.fetchmany(_ROWS_PER_BATCH):
                    rows.extend(metadata + row for row in chunk)
                    if len(rows) >= _ROWS_PER_BATCH:
                        yield _to_record_batch(entity, rows, schema)
                        rows.clear()
    yield from (
        _to_record_batch(entity, rows, schema)
        for entity, rows in buffers.items()
        if rows
    )


def scan_files(files_df: DataFrame, checked: bool = False) -> DataFrame:
    """Read the reviews, cards and notes of all readable files into one ``FILE_ROWS`` DataFrame.

    If ``files_df`` has a ``<table>_after`` column, only rows with a greater cursor value are read
    from SQLite. Set ``checked`` to skip validation when every file has passed ``inspect_files``.
    """
    schema = StructType.fromDDL(to_ddl(FILE_ROWS))
    max_bytes = MAX_FILE_BYTES.of(files_df.sparkSession)
    extract = partial(
        _extract_record_batches,
        schema=to_arrow_schema(schema),
        checked=checked,
        largest=max_bytes,
    )
    return _repartition_by_size(files_df.drop("copied_at")).mapInArrow(extract, schema)


def select_entity_rows(file_rows_df: DataFrame, entity: Entity) -> DataFrame:
    """Select one entity's rows from ``scan_files`` output, with ``file_id`` and source columns."""
    return file_rows_df.where(f"table_name = '{entity.name}'").select(
        "file_id", *entity.source
    )
