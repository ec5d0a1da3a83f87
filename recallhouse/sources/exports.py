"""Reader for exported tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from recallhouse import schemas
from recallhouse.schemas import ENTITIES, NOTES, Entity, Schema
from recallhouse.storage.paths import SharedPath

TABLES: dict[str, Schema] = {
    **{entity.name: entity.source for entity in ENTITIES},
    **{
        f"{entity.name}_feed": {**schemas.DELIVERY_COLUMNS, **entity.source}
        for entity in ENTITIES
    },
    "high_watermarks": schemas.CURSORS,
    "collection_files": schemas.COLLECTION_FILES,
    "collection_settings": schemas.COLLECTION_SETTINGS,
    "language_samples": schemas.LANGUAGE_SAMPLES,
    "detector_weights": schemas.DETECTOR_WEIGHTS,
}

# Spark assigns at least this many bytes to a scan task. Cleaning text and opening databases cost
# far more per byte than scanning, so they benefit from much smaller partitions.
_SCAN_TASK_BYTES = 4 * 2**20
_TEXT_TASK_BYTES = 2**17


class Exports:
    """Reads the tables in an export directory using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[table])).parquet(
            self._location(table)
        )

    def has(self, table: str) -> bool:
        return SharedPath(self.spark, self._location(table)).exists()

    def has_feeds(self) -> bool:
        return any(self.has(f"{entity.name}_feed") for entity in ENTITIES)

    def signature(self, table: str) -> str:
        """Fingerprint a table to detect added, removed or rewritten files without reading rows."""
        files_df = self.spark.read.load(
            self._location(table), "binaryFile", recursiveFileLookup=True
        )
        stats_df = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
        )
        return "{} files, hash {}".format(*stats_df.first())

    def size(self, table: str) -> int:
        """Return the total size of a table's files in bytes."""
        return SharedPath(self.spark, self._location(table)).size()

    def spread(self, df: DataFrame, table: str) -> DataFrame:
        """Repartition ``df`` if the table's scan is too small to keep the available cores busy."""
        size_bytes = self.size(table)
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // _TEXT_TASK_BYTES)
        underutilizes_cores = 2 * size_bytes < num_cores * _SCAN_TASK_BYTES
        return (
            df.repartition(num_partitions)
            if num_partitions > 1 and underutilizes_cores
            else df
        )

    def read_spread(self, table: str) -> DataFrame:
        """Read a table, repartitioning it as needed for expensive per-row processing."""
        return self.spread(self.read(table), table)

    def full_copy(self, entity: Entity) -> DataFrame:
        """Read the latest full export of a source table, ready to be conformed."""
        return (
            self.read_spread(entity.name) if entity is NOTES else self.read(entity.name)
        )

    def full_copies(self) -> dict[Entity, DataFrame]:
        return {entity: self.full_copy(entity) for entity in ENTITIES}

    def feed(self, entity: Entity) -> DataFrame:
        """Read the change feed of rows inserted or updated since the full export."""
        return self.read(f"{entity.name}_feed")

    def feeds(self) -> dict[Entity, DataFrame]:
        return {entity: self.feed(entity) for entity in ENTITIES}
