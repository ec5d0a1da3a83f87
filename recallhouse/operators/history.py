"""Skew-tolerant window functions over time-ordered groups.

A standard window sorts each group in a single task. Here, hot groups are split into time slices
that are windowed independently. One summary row per slice carries state across slices, so the
results match the standard window exactly. All other groups bypass slicing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.units import MINUTE_MS, period_number
from recallhouse.operators.keyed import union_by_name
from recallhouse.operators.skew import HotGroups
from recallhouse.storage.scratch import materialize, materialize_lookup

# Review ids are unique millisecond timestamps, so a slice holds at most 900,000 reviews. A group
# has at most 35,136 slices per year.
SLICE_MS = 15 * MINUTE_MS

# Sentinel slice number for unsliced groups. No timestamp maps to it.
_UNSLICED = -(2**62)


@dataclass(frozen=True)
class WindowFeature:
    """A column computed over a row's group, defined by four SQL templates.

    ``{ordered}``, ``{before}`` and ``{all}`` expand to window specs, ``{order}`` to the sort key.
    """

    plain: str  # window expression over an entire group
    summary: str  # aggregate expression over one slice
    carry: (
        str  # window expression over a group's slice summaries, referenced as {summary}
    )
    sliced: str  # window expression over one slice, using {carry} (null for unsliced groups)


def position() -> WindowFeature:
    """Return a feature for the 1-based row number within the group."""
    return WindowFeature(
        plain="cast(row_number() OVER {ordered} AS bigint)",
        summary="count(*)",
        carry="sum({summary}) OVER {before}",
        sliced="row_number() OVER {ordered} + coalesce({carry}, 0)",
    )


def group_size() -> WindowFeature:
    """Return a feature for the number of rows in the group."""
    return WindowFeature(
        plain="count(*) OVER {all}",
        summary="count(*)",
        carry="sum({summary}) OVER {all}",
        sliced="coalesce({carry}, count(*) OVER {all})",
    )


def previous_value(expr: str) -> WindowFeature:
    """Return a feature for ``expr`` on the previous row, or null for the first row."""
    plain = f"lag({expr}) OVER {{ordered}}"
    return WindowFeature(
        plain=plain,
        summary=f"max_by({expr}, {{order}})",
        carry="lag({summary}) OVER {ordered}",
        sliced=f"if(row_number() OVER {{ordered}} = 1, {{carry}}, {plain})",
    )


def earliest_value(expr: str) -> WindowFeature:
    """Return a feature for ``expr`` on the group's first row, even if it is null."""
    plain = f"first_value({expr}) OVER {{all}}"
    return WindowFeature(
        plain=plain,
        summary=f"min_by({expr}, {{order}})",
        carry="first_value({summary}) OVER {all}",
        sliced=f"if(_slice = {_UNSLICED}, {plain}, {{carry}})",
    )


def count_before(condition: str) -> WindowFeature:
    """Return a feature for the number of preceding rows that satisfy ``condition``."""
    plain = f"count(if({condition}, 1, NULL)) OVER {{before}}"
    return WindowFeature(
        plain=plain,
        summary=f"count_if({condition})",
        carry="sum({summary}) OVER {before}",
        sliced=f"{plain} + coalesce({{carry}}, 0)",
    )


def max_before(expr: str) -> WindowFeature:
    """Return a feature for the maximum ``expr`` over preceding rows, or null if there are none."""
    plain = f"max({expr}) OVER {{before}}"
    return WindowFeature(
        plain=plain,
        summary=f"max({expr})",
        carry="max({summary}) OVER {before}",
        sliced=f"greatest({plain}, {{carry}})",
    )


def with_window_features(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    features: Mapping[str, WindowFeature],
    hot_groups: HotGroups | None,
    sort: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add one column per feature, partitioning by ``key`` and ordering by ``order_by``.

    ``order_by`` must start with an epoch-millisecond timestamp and have no ties within a group.
    ``hot_groups`` identifies the groups to slice. With ``sort``, the result is globally ordered by
    key and time, reusing the window's shuffle. Spark chooses the partition count for that shuffle
    unless ``num_partitions`` is set.
    """
    if hot_groups is None:
        partition_by = list(key)
        windows = _windows(partition_by, order_by)
        columns = {
            name: feature.plain.format(**windows) for name, feature in features.items()
        }
        prepared = df
    else:
        partition_by = [*key, "_slice"]
        windows = _windows(partition_by, order_by)
        columns = {
            name: feature.sliced.format(carry=f"_carry_{name}", **windows)
            for name, feature in features.items()
        }
        hot_df, regular_df = hot_groups.split(df)
        sliced = materialize(
            hot_df.withColumn("_slice", period_number(order_by[0], SLICE_MS))
        )
        joined = sliced.join(
            _compute_slice_carryover(sliced, key, order_by, features),
            partition_by,
            "left",
        )
        prepared = union_by_name(
            [joined, regular_df.withColumn("_slice", F.lit(_UNSLICED))]
        )
    if sort and num_partitions:
        prepared = prepared.repartitionByRange(num_partitions, *partition_by)
    elif sort:
        prepared = prepared.repartitionByRange(*partition_by)
    return prepared.select(*df.columns, *named_exprs(**columns))


def _compute_slice_carryover(
    sliced: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    features: Mapping[str, WindowFeature],
) -> DataFrame:
    """Return one row per slice with the state each feature needs from the group's other slices."""
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    windows = _windows(key, ["_slice"])
    summary_exprs = {
        name: feature.summary.format(order=sort_key)
        for name, feature in features.items()
    }
    carry_exprs = {
        f"_carry_{name}": feature.carry.format(summary=name, **windows)
        for name, feature in features.items()
    }
    carryover = (
        sliced.groupBy(*key, "_slice")
        .agg(*named_exprs(**summary_exprs))
        .select(*key, "_slice", *named_exprs(**carry_exprs))
    )
    return materialize_lookup(carryover)


def _windows(partition_by: Sequence[str], order_by: Sequence[str]) -> dict[str, str]:
    spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    return {
        "ordered": f"({spec})",
        "before": f"({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "all": f"({spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)",
    }
