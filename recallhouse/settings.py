"""Size limits. All but the last two select an execution strategy without affecting results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with more rows than this are split across multiple tasks.
HOT_GROUP_ROWS = IntSetting("spark.recallhouse.hotGroupRows", 100_000)

# Maximum number of hot groups inlined as literals in a plan. Above this, a lookup table is used.
LISTED_HOT_GROUPS = IntSetting("spark.recallhouse.listedHotGroups", 1_000)

# Maximum row count for broadcasting a narrow numeric table of known size. Larger ones are shuffled.
BROADCAST_ROWS = IntSetting("spark.recallhouse.broadcastRows", 1_000_000)

# Approximate maximum reviews per task when building derived tables, so that sorts fit in memory.
SORTING_TASK_ROWS = IntSetting("spark.recallhouse.sortingTaskRows", 1_000_000)

# Approximate maximum training examples per partition.
TRAINING_TASK_ROWS = IntSetting("spark.recallhouse.trainingTaskRows", 250_000)

# Maximum weights (n-grams times languages) for broadcasting a detector. Larger ones are joined.
DETECTOR_CELLS = IntSetting("spark.recallhouse.detectorCells", 5_000_000)

# Training rejects data with more distinct labels than this, as they cannot be language codes.
MAX_LANGUAGES = IntSetting("spark.recallhouse.mostLanguages", 10_000)

# Each database file is loaded into one task's memory. Files above this size are logged as rejected.
MAX_FILE_BYTES = IntSetting("spark.recallhouse.largestFileBytes", 2_000_000_000)
