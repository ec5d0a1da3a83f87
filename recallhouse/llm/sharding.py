"""Split rows into contiguous, size-balanced shards using global prefix sums of byte sizes."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallhouse.llm.prefix_sums import prefix_sums
from recallhouse.storage.scratch import broadcast_if_small

ID_BYTES = 8


def document_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 ``text`` (0 if null) plus its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + ID_BYTES


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (position within the shard) in ``order_by`` order.

    The cumulative size is divided into equal ranges and each row is assigned by its midpoint, so
    a shard deviates from the target size by at most the size of the largest row. A row larger
    than the target size can leave adjacent shards empty.

    Nulls sort first, and a null size counts as 0. Tied and duplicate rows get distinct slots in
    unspecified order. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns
    no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    with_sums, total_size = prefix_sums(df, order_by, size)
    twice_midpoint = "cast(2 * size_before + size AS decimal(20, 0))"
    shard = F.expr(
        f"least({twice_midpoint} * {num_shards} div {2 * max(total_size, 1)}, {num_shards - 1})"
    )
    sharded = with_sums.withColumn("shard", shard.cast("int"))
    shard_starts = sharded.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return sharded.join(broadcast_if_small(shard_starts, num_shards), "shard").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (F.col("rows_before") - F.col("first_row")).alias("slot"),
    )


def write_shards(docs: DataFrame, num_shards: int, location: str) -> None:
    """Write documents to a new Parquet directory partitioned by ``shard``.

    Shard boundaries are computed from ids and sizes only, so texts are shuffled once. Each shard's
    files and rows are sorted by ``doc_id``, nulls first. Rows with the same id share a shard.
    """
    doc_sizes = docs.groupBy("doc_id").agg(F.sum(document_bytes()).alias("size"))
    shard_starts = assign_shards(doc_sizes, num_shards, F.col("size")).where("slot = 0")
    shard_starts = (
        shard_starts.select("shard", "doc_id").toArrow().sort_by("shard").to_pydict()
    )
    shard_index = _bisect_right(shard_starts["doc_id"][1:], F.col("doc_id"))
    (
        docs.withColumn(
            "shard",
            F.get(_array_literal(shard_starts["shard"]), shard_index).cast("int"),
        )
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(location)
    )


def _array_literal(values: list[int]) -> Column:
    """Build an array literal as a single expression, regardless of its length."""
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _bisect_right(sorted_values: list[int], value: Column) -> Column:
    """Count the elements <= ``value`` using binary search. A null value gives 0."""
    array = _array_literal(sorted_values)
    steps = [2**n for n in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, step: Column) -> Column:
        return F.when(F.get(array, count + step - 1) <= value, count + step).otherwise(
            count
        )

    return F.aggregate(F.lit(steps), F.lit(0), advance)
