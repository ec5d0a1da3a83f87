"""SCD Type 2 history of the card states that merges overwrite, with their validity dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.operators.keyed import union_by_name
from recallhouse.plans.conform import conform_cards
from recallhouse.plans.feeds import get_latest_daily_deliveries
from recallhouse.schemas import CARDS, ROW_KEY
from recallhouse.storage.scratch import broadcast_if_small, materialize
from recallhouse.storage.table import Table

STATE_COLUMNS = [
    column for column in CARDS.raw if column not in (*ROW_KEY, CARDS.raw_cursor)
]

PERIODS_SCHEMA = {
    **dict.fromkeys(ROW_KEY, "bigint"),
    "version_no": "int",
    "valid_from": "date",
    "valid_to": "date",
    **{column: CARDS.raw[column] for column in STATE_COLUMNS},
}


class CardHistory:
    """SCD Type 2 table with one row per card and validity period.

    ``valid_from`` is null for rows from the full copy, and ``valid_to`` for a card's current version.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(
            spark, f"{location}/card_history", PERIODS_SCHEMA, [*ROW_KEY, "version_no"]
        )

    def start(self, cards: DataFrame) -> None:
        """Open a period for each card in a full copy, unless the history is already initialized."""
        if not self.table.commits():
            version_exprs = (
                "1 AS version_no",
                "date(NULL) AS valid_from",
                "date(NULL) AS valid_to",
            )
            self.table.replace(conform_cards(cards).selectExpr("*", *version_exprs))

    def extend(self, feed: DataFrame) -> None:
        """Atomically apply the feed's batches dated after the latest recorded change.

        A card's latest delivery of a day opens a period if its state differs from the previous one.
        """
        periods = self.table.read()
        if last_change_date := periods.agg(F.max("valid_from")).first()[0]:
            feed = feed.where(F.col("batch_date") > last_change_date)
        daily_df = get_latest_daily_deliveries(feed)
        versions = materialize(
            conform_cards(daily_df).withColumnRenamed("batch_date", "valid_from")
        )
        incoming_keys = broadcast_if_small(versions.select(ROW_KEY), versions.count())
        open_periods = periods.where("valid_to IS NULL").join(
            incoming_keys, ROW_KEY, "left_semi"
        )

        state_sql = "struct({})".format(
            ", ".join(f"`{column}`" for column in STATE_COLUMNS)
        )
        window_sql = (
            "OVER (PARTITION BY collection_id, id ORDER BY valid_from NULLS FIRST)"
        )
        version_no_sql = f"nvl(first_value(version_no) {window_sql}, 1) + row_number() {window_sql} - 1"
        valid_to_sql = f"lead(valid_from) {window_sql}"
        self.table.upsert(
            union_by_name([open_periods, versions])
            .selectExpr(
                "*", f"{state_sql} <=> lag({state_sql}) {window_sql} AS unchanged"
            )
            .where("NOT unchanged")
            .withColumns(
                {"number": F.expr(version_no_sql), "valid_to": F.expr(valid_to_sql)}
            )
            .where("version_no IS NULL OR valid_to IS NOT NULL")
            .withColumn("version_no", F.col("number")),
            reduced=True,
        )
