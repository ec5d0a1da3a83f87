"""Lossless bit packing of reviews to reduce row size in shuffles and sorts.

A shuffled column takes at least eight bytes, however small its values, so the four fields of a
typical answer are packed into one bigint. An answer with a null or out-of-range value stays unpacked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.functions.units import DAY_SECONDS

# Per field: (SQL for its integer encoding, bit offset, bit width). The high bits are used, adjacent
# to the id's low bits, so that the bytes that differ between neighbouring rows are contiguous.
_PACKED_FIELDS = {
    "ivl": (
        f"if(ivl % {DAY_SECONDS} = 0, ivl div {DAY_SECONDS} * 2, ivl * 2 + 1)",
        24,
        16,
    ),
    "ease": ("bigint(ease)", 40, 3),
    "type": ("bigint(type)", 43, 3),
    "time": ("bigint(time * 1000)", 46, 17),
}


def _extract_bits_sql(name: str) -> str:
    _, offset, width = _PACKED_FIELDS[name]
    return f"(shiftright(_answer, {offset}) & {2**width - 1})"


def _unpack_field_sql(name: str, template: str) -> str:
    return f"if(_answer IS NULL, _odd_answer.{name}, {template.format(_extract_bits_sql(name))})"


# SQL expression for the grade (ease) of a packed review.
EASE_SQL = _unpack_field_sql("ease", "smallint({})")


def pack_reviews(reviews: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Return each review's ``review_id`` and packed answer, with ``passthrough_columns`` unchanged."""
    encoded_fields = {f"_{name}": sql for name, (sql, _, _) in _PACKED_FIELDS.items()}
    in_range_sql = " AND ".join(
        f"shiftright(_{name}, {width}) = 0"
        for name, (_, _, width) in _PACKED_FIELDS.items()
    )
    packed_sql = " | ".join(
        f"shiftleft(_{name}, {offset})"
        for name, (_, offset, _) in _PACKED_FIELDS.items()
    )
    return reviews.select("*", *named_exprs(**encoded_fields)).selectExpr(
        *passthrough_columns,
        f"if({in_range_sql}, NULL, struct({', '.join(_PACKED_FIELDS)})) AS _odd_answer",
        f"if({in_range_sql}, {packed_sql}, NULL) AS _answer",
        "review_id",
    )


def unpack_reviews(reviews: DataFrame) -> DataFrame:
    """Restore the answer columns of packed reviews and derive ``review_date`` from the id."""
    unpacked_columns = named_exprs(
        ease=EASE_SQL,
        ivl=_unpack_field_sql(
            "ivl", f"{{0}} div 2 * if({{0}} % 2 = 0, {DAY_SECONDS}, 1)"
        ),
        time=_unpack_field_sql("time", "cast(int({}) * 0.001BD AS decimal(19,3))"),
        type=_unpack_field_sql("type", "smallint({})"),
        review_date="timestamp_millis(review_id)",
    )
    return reviews.select("*", *unpacked_columns).drop("_answer", "_odd_answer")
