"""Materializes intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recallhouse.settings import BROADCAST_ROWS
from recallhouse.storage.paths import NewFolder

_CURRENT_SCRATCH: ContextVar["Scratch | None"] = ContextVar("scratch", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


class Scratch(NewFolder):
    """A new folder of its own below ``spark.checkpoint.dir``, removed when the application ends.

    As a context manager it takes in whatever is materialized inside the block, and is removed
    when the block ends.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _shared_root(spark), "recallhouse-")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def __enter__(self) -> "Scratch":
        self._outer = _CURRENT_SCRATCH.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _CURRENT_SCRATCH.reset(self._outer)
        self._system.cancelDeleteOnExit(self._path)
        self.remove()


def write_and_reread(rows: DataFrame, location: str, **options: str) -> DataFrame:
    """Write a new Parquet directory and read it back. Counting the result only needs footers."""
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame, **options: str) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, for results that are reused."""
    scratch = _CURRENT_SCRATCH.get() or Scratch(rows.sparkSession)
    return write_and_reread(rows, f"{scratch.location}/{uuid.uuid4().hex}", **options)


def write_and_count(
    write_fn: Callable[..., DataFrame], rows: DataFrame, *args: str, **options: str
) -> tuple[DataFrame, int]:
    """Call ``write_fn`` and return its result with the row count observed during the write."""
    observation = Observation()
    written_df = write_fn(
        rows.observe(observation, F.count("*").alias("rows")), *args, **options
    )
    return written_df, observation.get["rows"]


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if ``count`` is within the limit; otherwise joins shuffle."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS.of(rows.sparkSession) else rows


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the narrow side of a join and broadcast it if it is small enough."""
    rows = materialize(rows)
    return broadcast_if_small(rows, rows.count())
