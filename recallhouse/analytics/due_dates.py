"""Convert a card's ``due`` value to a date in the learner's time zone."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.functions.units import DAY_SECONDS, period_number
from recallhouse.operators.skew import lookup_join

# Due values at or above this are epoch seconds. Lower values are days since collection creation.
FIRST_EPOCH_SECOND = 100_000_000

_FIRST_DAY, _LAST_DAY = (
    (day - date(1970, 1, 1)).days for day in (date(1900, 1, 1), date.max)
)

# Map IANA names missing from Java's available zone ids to equivalent zones.
_TIME_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "HST": "Etc/GMT+10",
    "MST": "Etc/GMT+7",
    "ROC": "Asia/Taipei",
}


def _valid_time_zone(spark: SparkSession) -> Column:
    """Resolve ``time_zone``, falling back to UTC unless it exactly matches an IANA name."""
    zone_ids = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    zone_literals = ", ".join(
        f"'{name}'" for name in zone_ids if not name.startswith("SystemV/")
    )
    alias_cases = " ".join(
        f"WHEN '{name}' THEN '{zone}'" for name, zone in _TIME_ZONE_ALIASES.items()
    )
    fallback_expr = f"CASE time_zone {alias_cases} ELSE 'UTC' END"
    return F.expr(f"if(time_zone IN ({zone_literals}), time_zone, {fallback_expr})")


def _local_day(timestamp_expr: str) -> Column:
    return period_number(
        f"unix_seconds(from_utc_timestamp({timestamp_expr}, zone))", DAY_SECONDS
    )


def due_dates(cards: DataFrame, settings: DataFrame, as_of: datetime) -> DataFrame:
    """Return each card's ``status``, ``due_date`` and ``days_until_due`` at ``as_of``.

    Type 0 cards are 'new'. Types 1 to 3 are 'overdue', 'today' or 'coming'. The status is 'unknown'
    for any other type, a missing value or a date outside the years 1900 to 9999.
    """
    due_timestamp = f"timestamp_seconds(least(due, {(_LAST_DAY + 3) * DAY_SECONDS}))"
    due_day = F.when(
        F.col("due") >= FIRST_EPOCH_SECOND, _local_day(due_timestamp)
    ).otherwise(F.try_add(_local_day("created_at"), "due"))
    has_due_date = f"type BETWEEN 1 AND 3 AND day BETWEEN {_FIRST_DAY} AND {_LAST_DAY}"
    return (
        lookup_join(cards, settings, ["collection_id"], "left")
        .withColumn("zone", _valid_time_zone(cards.sparkSession))
        .withColumns(
            {
                "day": due_day,
                "today": _local_day(f"timestamp_seconds({as_of.timestamp()}D)"),
            }
        )
        .withColumn("day", F.expr(f"if({has_due_date}, day, NULL)"))
        .selectExpr(
            "collection_id",
            "id AS card_id",
            """CASE WHEN type = 0 THEN 'new' WHEN day < today THEN 'overdue'
                    WHEN day = today THEN 'today' WHEN day > today THEN 'coming'
                    ELSE 'unknown' END AS status""",
            "date_from_unix_date(int(day)) AS due_date",
            "int(day - today) AS days_until_due",
        )
    )
