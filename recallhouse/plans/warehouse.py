"""The warehouse: a folder with three raw tables, their cursors and the derived tables."""

import hashlib
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.report import learning_report, staging
from recallhouse.plans.study_data import StudyData
from recallhouse.schemas import (
    CURSOR_KEY,
    CURSORS,
    ENTITIES,
    FILE_LOG,
    LOADED_DELIVERIES,
    NOTE_KEY,
    OVERSIZED_COLUMNS,
    RAW_REVIEW_DATE,
    REPORT,
    REVIEW_DATE,
    REVIEW_KEY,
    REVIEWS,
    ROW_KEY,
    RUN_LOG,
    STAGING,
    Entity,
    Schema,
)
from recallhouse.session import run_concurrently
from recallhouse.storage.paths import SharedPath
from recallhouse.storage.table import Table
from recallhouse.storage.views import create_view

_UNKNOWN_TABLE_FILTER = "table_name NOT IN ({})".format(
    ", ".join(f"'{entity.name}'" for entity in ENTITIES)
)


def stored_schema(entity: Entity) -> Schema:
    """Return the raw schema plus ``seq``, the delivery sequence number of rows from a feed."""
    return {**entity.raw, "seq": "bigint"}


def derived_columns(entity: Entity) -> Mapping[str, str]:
    """Return SQL expressions for the raw table columns that are computed on read."""
    return RAW_REVIEW_DATE if entity is REVIEWS else {}


def with_lineage(df: DataFrame) -> DataFrame:
    """Add a null ``seq`` column to data that did not come from a feed."""
    return df if "seq" in df.columns else df.selectExpr("*", "bigint(NULL) AS seq")


class Warehouse:
    """The named tables under one storage location, with their declared schemas."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.tables: list[Table] = []

        def add_table(
            name: str,
            schema: Schema,
            key: list[str],
            derived: Mapping[str, str] | None = None,
        ) -> Table:
            self.tables.append(
                Table(spark, f"{location}/{name}", schema, key, derived=derived)
            )
            return self.tables[-1]

        self.raw = {
            e: add_table(f"raw_{e.name}", stored_schema(e), ROW_KEY, derived_columns(e))
            for e in ENTITIES
        }
        # Cursors are stored in one partition per raw table so that each commits independently.
        # An extra partition holds cursors for other table names, which belong to other loaders.
        self.cursors = {
            e: add_table(f"cursors/{e.name}", CURSORS, CURSOR_KEY) for e in ENTITIES
        }
        self._cursor_parts = {
            **{
                f"table_name = '{e.name}'": partition
                for e, partition in self.cursors.items()
            },
            _UNKNOWN_TABLE_FILTER: add_table("cursors/other", CURSORS, CURSOR_KEY),
        }
        self.quarantine = {
            e: add_table(
                f"quarantine_{e.name}", {**e.source, **OVERSIZED_COLUMNS}, ROW_KEY
            )
            for e in ENTITIES
        }
        self.deliveries = add_table(
            "loaded_deliveries", LOADED_DELIVERIES, ["export", "batch_date"]
        )
        self.run_log = add_table("run_log", RUN_LOG, ["run_no", "table_name"])
        self.file_log = add_table("file_log", FILE_LOG, ["file_id"])
        self.staging = add_table("staged_reviews", STAGING, REVIEW_KEY, REVIEW_DATE)
        self.report = add_table("review_report", REPORT, REVIEW_KEY, REVIEW_DATE)

    def exists(self) -> bool:
        return any(table.commits() for table in self.raw.values())

    def create(self) -> None:
        """Create empty raw and cursor tables with their declared schemas if they do not exist."""
        for table in (*self.raw.values(), *self.cursors.values()):
            table.create()

    def read_raw(self, entity: Entity) -> DataFrame:
        return self.raw[entity].read().drop("seq")

    def study_data(self) -> StudyData:
        """Return the stored raw tables as ``StudyData`` for analysis."""
        return StudyData(*[self.read_raw(entity) for entity in ENTITIES])

    def read_cursors(self) -> DataFrame:
        return union_by_name(
            partition.read() for partition in self._cursor_parts.values()
        )

    def cursors_in_step(self, entity: Entity) -> bool:
        """Whether no stored row is above its cursor: they carry the label of the newest write."""
        return self.raw[entity].label() in (None, self.cursors[entity].label())

    def rejected_files(self) -> DataFrame:
        """Return the database files that failed to load, with the reason in ``problem``."""
        return self.file_log.read().where("problem IS NOT NULL")

    def write_cursors(
        self,
        cursors: DataFrame,
        write_fn: Callable[[Table, DataFrame], None] = partial(
            Table.upsert, reduced=True
        ),
    ) -> None:
        """Upsert cursors for any table name, preserving other rows. Input keys must be unique."""
        partitions = self._cursor_parts
        run_concurrently(
            self.spark,
            lambda predicate: write_fn(partitions[predicate], cursors.where(predicate)),
            partitions,
        )

    def reset_cursors(self, entity: Entity) -> None:
        """Reset all of a table's cursors to 0 so that the next load reprocesses every row."""
        partition = self.cursors[entity]
        partition.replace(
            partition.read().selectExpr(*CURSOR_KEY, "0L AS last_processed")
        )

    def raw_state(self) -> str:
        """Return a fingerprint that changes whenever the data in a raw table changes."""
        labels = [table.label() for table in self.raw.values()]
        return hashlib.sha256(repr(labels).encode()).hexdigest()[:32]

    def rebuild(self) -> None:
        """Rebuild the staging table, then the report derived from it, and refresh published views.

        Both are fully rebuilt because an edited note or a moved card can affect rows of any age.
        """
        fingerprint = self.raw_state()
        # Superseded rows can only overestimate group sizes, so skip merging when detecting skew.
        unmerged_data = StudyData(
            *[table.scan(table.commits()) for table in self.raw.values()]
        )
        data = StudyData(*self.study_data().tables, within=unmerged_data)
        self.staging.replace(
            staging(data, self.raw[REVIEWS].count_unmerged()), fingerprint
        )
        staged_df = self.staging.read().where("note_id IS NOT NULL")
        hot_notes = data.hot.finder.groups(staged_df, NOTE_KEY)
        sort, row_count = True, self.staging.count()
        self.report.replace(
            learning_report(staged_df, hot_notes, sort, row_count), fingerprint
        )
        self._renew_views()

    def rebuild_if_stale(self) -> None:
        """Rebuild the derived tables unless the report is up to date with the raw tables."""
        if [commit.label for commit in self.report.commits()] == [self.raw_state()]:
            self._renew_views()
        else:
            self.rebuild()

    @property
    def published(self) -> dict[str, tuple[Table, Schema]]:
        """Mapping of each view name created by ``publish`` to its table and exposed columns."""
        return {
            **{
                f"raw_{entity.name}": (table, entity.raw)
                for entity, table in self.raw.items()
            },
            "staged_reviews": (self.staging, STAGING),
            "review_report": (self.report, REPORT),
        }

    def publish(self, database: str = "default") -> None:
        """Register the tables as views in a catalog database. Every later refresh updates them."""
        SharedPath(self.spark, f"{self.location}/published/{database}").make_folder()
        self._renew_views()

    def _renew_views(self) -> None:
        for database in SharedPath(self.spark, f"{self.location}/published").children():
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
            for name, (table, columns) in self.published.items():
                create_view(table, f"`{database}`.{name}", columns)

    def free(self, retention: timedelta) -> list[str]:
        """Delete this run's table versions that were superseded more than ``retention`` ago.

        Returns the folders of expired versions from earlier runs, which are left for their owner.
        """
        self._renew_views()
        return [folder for table in self.tables for folder in table.free(retention)]
