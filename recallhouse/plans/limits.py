"""Loads for consumers with strict column types: 32-bit intervals and words up to 255 characters.

The raw tables themselves accept values of any size. These two loads exclude oversized values,
either by rejecting a collection's whole batch or by quarantining individual rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.language.labeller import NoteLabeller
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import lookup_join
from recallhouse.plans.conform import conform
from recallhouse.plans.cursors import cursor_keys
from recallhouse.plans.load import Batches, extract, store
from recallhouse.plans.warehouse import Warehouse
from recallhouse.schemas import CARDS, CURSOR_KEY, ENTITIES, NOTES, REVIEWS, Entity
from recallhouse.session import run_concurrently
from recallhouse.storage.scratch import materialize

MAX_INTERVAL = 2**31 - 1
MAX_WORD_LENGTH = 255

# Per table and constrained column: (SQL expression for the value's size, maximum allowed size).
_LIMITS = {
    REVIEWS: {"ivl": ("ivl", MAX_INTERVAL), "lastivl": ("lastivl", MAX_INTERVAL)},
    CARDS: {"interval": ("`interval`", MAX_INTERVAL)},
    NOTES: {"word": ("bigint(length(rtrim(word)))", MAX_WORD_LENGTH)},
}


def _is_oversized(entity: Entity) -> str:
    violations_sql = " OR ".join(
        f"{size_sql} > {limit}" for size_sql, limit in _LIMITS[entity].values()
    )
    return f"nvl({violations_sql}, false)"


def _oversized_values(entity: Entity) -> str:
    """Return SQL for a map from a row's oversized columns to their sizes."""
    entries = ", ".join(
        f"'{column}', if({size_sql} > {limit}, {size_sql}, NULL)"
        for column, (size_sql, limit) in _LIMITS[entity].items()
    )
    return f"map_filter(map({entries}), (name, size) -> size IS NOT NULL)"


def _materialize_labelled_batches(batches: Batches) -> Batches:
    """Materialize the notes batch. Both loads read each batch twice, and only labelling is costly."""
    return {**batches, NOTES: materialize(batches[NOTES])}


def load_or_roll_back(
    warehouse: Warehouse, sources: Batches, labeller: NoteLabeller
) -> DataFrame:
    """Run a load in which an oversized value fails its collection's batch and skips its later tables.

    Returns the ``status``, ``stored_rows`` and cursor for each collection and table.
    """
    batches = _materialize_labelled_batches(
        extract(sources, warehouse.read_cursors(), labeller)
    )
    validation_df = union_by_name(
        df.groupBy("collection_id").agg(
            *named_exprs(
                table_name=f"'{e.name}'",
                size="count(*)",
                fails=f"any({_is_oversized(e)})",
            )
        )
        for e, df in batches.items()
    )
    load_order = F.array_position(
        F.lit([entity.name for entity in ENTITIES]), F.col("table_name")
    )
    status_df = materialize(
        cursor_keys(sources.values())
        .join(validation_df, CURSOR_KEY, "left")
        .withColumn("step", load_order)
        .selectExpr(
            "*", "min(if(fails, step, NULL)) OVER (PARTITION BY collection_id) AS stop"
        )
        .selectExpr(
            *CURSOR_KEY,
            "CASE WHEN step = stop THEN 'failed' WHEN step > stop THEN 'skipped'"
            " ELSE 'loaded' END AS status",
            "if(step >= stop, 0, nvl(size, 0)) AS stored_rows",
        )
    )

    def exclude_rejected(entity: Entity) -> DataFrame:
        rejected_df = status_df.where(
            f"table_name = '{entity.name}' AND status != 'loaded'"
        )
        return lookup_join(batches[entity], rejected_df, ["collection_id"], "left_anti")

    store(
        warehouse,
        {entity: exclude_rejected(entity) for entity in batches},
        above_cursors=True,
    )
    result_df = status_df.join(warehouse.read_cursors(), CURSOR_KEY, "left")
    return result_df.fillna(0, "last_processed")


def load_with_quarantine(
    warehouse: Warehouse, sources: Batches, labeller: NoteLabeller
) -> DataFrame:
    """Store rows within the limits and quarantine the rest in their original source form.

    Rows are not filtered by cursor. Returns one row per oversized value in the quarantine.
    """
    batches = _materialize_labelled_batches(
        {
            entity: conform(
                entity, df.withColumn("sent", F.struct(*entity.source)), labeller
            )
            for entity, df in sources.items()
        }
    )

    def quarantine_oversized(entity: Entity) -> DataFrame:
        invalid_df = batches[entity].where(_is_oversized(entity))
        table = warehouse.quarantine[entity]
        table.upsert(
            invalid_df.selectExpr("sent.*", f"{_oversized_values(entity)} AS oversized")
        )
        table.compact_if_due()
        return table.read().selectExpr(
            "collection_id",
            f"'{entity.name}' AS table_name",
            "id",
            "explode(oversized) AS (column_name, value_size)",
        )

    oversized_df = union_by_name(
        run_concurrently(warehouse.spark, quarantine_oversized, batches)
    )
    store(
        warehouse, {e: df.where(f"NOT {_is_oversized(e)}") for e, df in batches.items()}
    )
    return oversized_df
