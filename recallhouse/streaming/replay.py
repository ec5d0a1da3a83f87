"""File stream sources and helpers for replaying exported tables through them."""

from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallhouse.schemas import to_ddl
from recallhouse.session import run_concurrently, temporarily
from recallhouse.sources.exports import TABLES, Exports
from recallhouse.storage.paths import SharedPath
from recallhouse.storage.scratch import Scratch
from recallhouse.streaming.live_table import LiveTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 2**18

# A query copies the session config on startup, so queries must be started one at a time.
_START_LOCK = Lock()


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    tables: Sequence[str],
    max_bytes: int | None = None,
) -> list[DataFrame]:
    """Return a Parquet file stream for each table, reading from ``<inbox_dir>/<table>``.

    If ``max_bytes`` is set, a backlog is processed in micro-batches of roughly that size.
    """
    options = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}

    def read_stream(table: str) -> DataFrame:
        SharedPath(spark, f"{inbox_dir}/{table}").make_folder()
        reader = spark.readStream.schema(to_ddl(TABLES[table])).options(**options)
        return reader.parquet(f"{inbox_dir}/{table}", recursiveFileLookup=True)

    return [read_stream(table) for table in tables]


def _state_partitions(exports: Exports, tables: Sequence[str]) -> int:
    """Choose a partition count from the input size, since Spark never coalesces state partitions.

    Small tables get one partition per core. The session's shuffle partition count is the cap.
    """
    partitions_by_size = sum(map(exports.size, tables)) // _INPUT_BYTES_PER_PARTITION
    target_partitions = max(
        partitions_by_size, exports.spark.sparkContext.defaultParallelism
    )
    return min(target_partitions, int(exports.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))


def replay(exports: Exports, job: LiveTable, num_batches: int = 3) -> None:
    """Replay a job's full input tables in hash-partitioned batches, ignoring row order.

    The job is restarted for each batch and stops after processing it, simulating scheduled runs.
    """
    spark = exports.spark
    num_partitions = _state_partitions(exports, job.inputs)
    with Scratch(spark) as scratch:
        staging_dir = f"{scratch.location}/waiting"
        inbox_dir = f"{scratch.location}/inbox"

        def stage_table(table: str) -> None:
            batched_df = exports.read(table).withColumn(
                "wave", F.expr(f"pmod(xxhash64(*), {num_batches})")
            )
            batched_df.write.partitionBy("wave").parquet(f"{staging_dir}/{table}")

        run_concurrently(spark, stage_table, job.inputs)
        streams = read_inbox(spark, inbox_dir, job.inputs)
        for batch_index in range(num_batches):
            for partition_dir in (
                f"{table}/wave={batch_index}" for table in job.inputs
            ):
                staged_path = SharedPath(spark, f"{staging_dir}/{partition_dir}")
                if staged_path.exists():
                    staged_path.move_to(
                        SharedPath(spark, f"{inbox_dir}/{partition_dir}")
                    )
            with _START_LOCK, temporarily(
                spark, {_SHUFFLE_PARTITIONS_KEY: num_partitions}
            ):
                query = job.start(*streams)
            query.awaitTermination()
