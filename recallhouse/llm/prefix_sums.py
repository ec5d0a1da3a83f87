"""Global prefix sums over an ordered DataFrame, without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallhouse.storage.scratch import materialize


class PrefixSums(NamedTuple):
    rows: DataFrame  # the input as a ``row`` struct, plus ``size, size_before, rows_before``
    total_size: int


def prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> PrefixSums:
    """Compute exclusive prefix sums of row count and ``size`` in ascending order, nulls first.

    Rows are range-partitioned and materialized so that partition ids are stable across reads.
    Only per-partition totals are collected to the driver. Ties are broken by read order, so even
    a heavily skewed sort key is spread across partitions. A null size counts as 0.
    """
    keyed = df.select(
        F.struct("*").alias("row"),
        F.struct(*order_by).alias("key"),
        F.coalesce(size.cast("bigint"), F.lit(0)).alias("size"),
        F.monotonically_increasing_id().alias("tie"),
    )
    repartitioned = materialize(keyed).repartitionByRange("key", "tie")
    partitioned = materialize(repartitioned.withColumn("part", F.spark_partition_id()))
    totals = sorted(
        partitioned.groupBy("part").agg(F.sum("size"), F.count("*")).collect()
    )
    *size_offsets, total_size = accumulate((size for _, size, _ in totals), initial=0)
    *row_offsets, _ = accumulate((count for _, _, count in totals), initial=0)
    columns = {
        "part": [row.part for row in totals],
        "size_base": size_offsets,
        "row_base": row_offsets,
    }
    offsets = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )

    partition_window = Window.partitionBy("part").orderBy("key", "tie")
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_sums = partitioned.join(
        F.broadcast(df.sparkSession.createDataFrame(offsets)), "part"
    ).select(
        "row",
        "size",
        (F.col("size_base") + F.sum("size").over(running_window) - F.col("size")).alias(
            "size_before"
        ),
        (F.col("row_base") + F.count("*").over(running_window) - 1).alias(
            "rows_before"
        ),
    )
    return PrefixSums(with_sums, total_size)
