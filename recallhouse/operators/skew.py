"""Detect hot groups (too large for one task) and run skew-aware joins on their keys."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.settings import BROADCAST_ROWS, HOT_GROUP_ROWS, LISTED_HOT_GROUPS
from recallhouse.storage.scratch import materialize

# Enough salt buckets for hash partitioning to distribute them evenly across tasks.
_MIN_SALT_BUCKETS = 64

# Caps the hot-group table's row count so it can always be broadcast. Groups whose ids collide
# modulo this value share a row. A small group may then be salted too, which does not affect results.
_SLOTS = 2**22


@dataclass(frozen=True)
class HotGroups:
    """Oversized groups and their salt bucket counts. Callers pass None if there are no hot groups."""

    number: str  # SQL expression for a row's integer group id
    pieces: (
        dict[int, int] | DataFrame
    )  # salt buckets needed per group id to stay within the row limit
    within: "HotGroups | None" = (
        None  # parent groups that contain these and are cheaper to filter on
    )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the salt bucket count as ``_pieces``, which is 1 for rows outside the hot groups."""
        if isinstance(self.pieces, DataFrame):
            join_condition = F.expr(f"pmod({self.number}, {_SLOTS}) = _slot")
            marked_df = df.join(F.broadcast(self.pieces), join_condition, "left")
            return marked_df.drop("_slot").fillna({"_pieces": 1})
        ids_by_bucket_count = defaultdict(list)
        for group_id, num_buckets in self.pieces.items():
            ids_by_bucket_count[num_buckets].append(group_id)
        cases = " ".join(
            f"WHEN {self._among(ids_by_bucket_count[n])} THEN {n}"
            for n in ids_by_bucket_count
        )
        return df.withColumn("_pieces", F.expr(f"CASE {cases} ELSE 1 END"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split a DataFrame into hot-group rows and all remaining rows."""
        is_hot = "_pieces > 1"
        if self.within and isinstance(self.within.pieces, dict):
            is_hot += f" AND {self.within._among(list(self.within.pieces))}"
        marked_df = self.mark(df)
        return tuple(
            marked_df.where(cond).drop("_pieces")
            for cond in (is_hot, f"({is_hot}) IS NOT TRUE")
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Filter to hot-group rows. A literal list of collection ids is pushed down to the scan."""
        if isinstance(self.pieces, dict):
            return df.where(self._among(list(self.pieces)))
        return self.split(df)[0]

    def _among(self, group_ids: list[int]) -> str:
        return (
            f"{self.number} IN ({', '.join(f'{group_id}L' for group_id in group_ids)})"
        )


def _build_hot_groups(sizes: DataFrame, group_id_sql: str) -> HotGroups | None:
    """Select the hot groups from a DataFrame of group ids (``number``) and row counts (``size``)."""
    spark = sizes.sparkSession
    max_rows = HOT_GROUP_ROWS.of(spark)
    max_listed = LISTED_HOT_GROUPS.of(spark)
    max_buckets = _MIN_SALT_BUCKETS * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    buckets_sql = f"int(least(greatest(pow(4, ceil(log(4, size / {max_rows}))), {_MIN_SALT_BUCKETS}), {max_buckets}))"
    hot_df = sizes.where(f"size > {max_rows}").selectExpr(
        "number", f"{buckets_sql} AS pieces"
    )
    hot_rows = hot_df.orderBy("number").limit(max_listed + 1).collect()
    if len(hot_rows) <= max_listed:
        return HotGroups(group_id_sql, dict(hot_rows)) if hot_rows else None
    by_slot = hot_df.groupBy(*named_exprs(_slot=f"pmod(number, {_SLOTS})"))
    return HotGroups(
        group_id_sql, materialize(by_slot.agg(*named_exprs(_pieces="max(pieces)")))
    )


def _sizes(df: DataFrame, group_id_sql: str, size: str = "1") -> DataFrame:
    return df.groupBy(*named_exprs(number=group_id_sql)).agg(
        *named_exprs(size=f"sum({size})")
    )


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


def _find_oversized_keys(
    groups_df: DataFrame, key: Sequence[str], size: str
) -> HotGroups | None:
    return _build_hot_groups(
        groups_df.select(*named_exprs(number=_key_hash_sql(key), size=size)),
        _key_hash_sql(key),
    )


def find_hot_groups(
    df: DataFrame, key: Sequence[str], size: str = "1"
) -> HotGroups | None:
    """Find groups larger than ``settings.HOT_GROUP_ROWS``, weighting each row by ``size``."""
    return _build_hot_groups(_sizes(df, _key_hash_sql(key), size), _key_hash_sql(key))


def find_hot_collections(df: DataFrame) -> HotGroups | None:
    """Find the oversized collections."""
    return _build_hot_groups(_sizes(df, "collection_id"), "collection_id")


class HotGroupFinder:
    """Finds oversized groups inside collections without counting every group.

    A card or note can only be hot if its collection is. Counting rows per collection scans one
    column, shuffles very little, and narrows the search to a few collections.
    ``source_df`` must have at least as many rows in a collection as any group being checked.
    """

    def __init__(self, source_df: DataFrame):
        self._origin = source_df

    @cached_property
    def collections(self) -> HotGroups | None:
        """The oversized collections."""
        return find_hot_collections(self._origin)

    def groups(
        self, df: DataFrame, key: Sequence[str], size: str = "1"
    ) -> HotGroups | None:
        """Like ``find_hot_groups``, for a key that includes ``collection_id``."""
        if self.collections is None:
            return None
        hot_groups = find_hot_groups(self.collections.only(df), key, size)
        return hot_groups and replace(hot_groups, within=self.collections)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    hot_groups: HotGroups | None,
    how: str = "inner",
    tasks: int | None = None,
) -> DataFrame:
    """Run a many-to-one inner, left, semi or anti join, salting hot keys to spread them over tasks.

    Adaptive query execution is not enough: it splits a skewed join only if both sides are shuffled
    for it, nothing downstream relies on its partitioning, and there are many partitions. The salt
    is a hash of the row's values, so partitioning is deterministic across task retries.
    If ``tasks`` is set, both sides are repartitioned into exactly that many partitions.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if hot_groups is None:
        return join(df, lookup_df, list(key))
    # Hashing every column would prevent column pruning.
    salt_columns = ["id"] if "id" in df.columns and "id" not in key else df.columns
    salt = F.pmod(F.hash(*salt_columns), F.col("_pieces"))
    all_salts = F.expr("explode(sequence(0, _pieces - 1))")
    df = hot_groups.mark(df).withColumn("_salt", salt).drop("_pieces")
    lookup_df = (
        hot_groups.mark(lookup_df).withColumn("_salt", all_salts).drop("_pieces")
    )
    return join(df, lookup_df, [*key, "_salt"]).drop("_salt")


def join_with_group_sizes(
    df: DataFrame, groups_df: DataFrame, key: Sequence[str], size: str
) -> DataFrame:
    """Join rows to a materialized table of their groups, using its ``size`` column to find hot keys."""
    return salted_join(df, groups_df, key, _find_oversized_keys(groups_df, key, size))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    count: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a narrow lookup table, using a broadcast join if it is small and a salted join otherwise.

    The lookup's row count should be passed as ``count`` or be cheap to compute. Passing ``sizes``,
    with each key's row count in a ``size`` column, avoids an extra scan of ``df``.
    """
    if (lookup_df.count() if count is None else count) <= BROADCAST_ROWS.of(
        df.sparkSession
    ):
        return df.join(F.broadcast(lookup_df), list(key), how)
    hot_groups = (
        find_hot_groups(df, key)
        if sizes is None
        else _find_oversized_keys(sizes, key, "size")
    )
    return salted_join(df, lookup_df, key, hot_groups, how)
