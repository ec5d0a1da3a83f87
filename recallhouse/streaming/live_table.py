"""Base class for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recallhouse.schemas import Schema
from recallhouse.storage.scratch import Scratch
from recallhouse.storage.table import Table


class LiveTable(ABC):
    """A table maintained by a streaming query, with the checkpoint stored alongside it.

    Each micro-batch upserts only the rows it changes, so replaying a batch is idempotent.
    """

    inputs: Sequence[str]  # source tables whose streams are passed to `updates`
    schema: Schema
    key: Sequence[str]
    precedence: Sequence[str] = ()

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.table = Table(
            spark, f"{location}/table", self.schema, self.key, self.precedence
        )

    @abstractmethod
    def updates(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. The default implementation expects one changed row per key."""
        self.table.upsert(batch_df, reduced=True)

    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        The query stops after processing all available data, unless ``every`` sets a trigger
        interval such as '1 minute'.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.updates(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.location}/progress")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark):
            self.store(batch_df, batch_id)
            self.table.compact_if_due()
