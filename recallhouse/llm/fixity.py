"""Audit replicas of a web archive for consistency using Merkle trees.

A replica's records are hashed in order into offset ranges, then rolled up into extents, files,
file name buckets and a single root. Matching roots mean the archives are identical. Otherwise only
the children of mismatched nodes are compared, level by level, down to the records.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.llm.warc import hash_records
from recallhouse.operators.keyed import union_by_name
from recallhouse.storage.files import list_files
from recallhouse.storage.scratch import materialize, materialize_lookup

# A node at depth n is keyed by the first n of these columns, and a record by all of them.
PATH = ("bucket", "file", "extent", "range", "offset")

_BUCKETS = 1024
_RANGES_PER_EXTENT = 256


def build_merkle_trees(records: DataFrame, range_bytes: int = 2**16) -> list[DataFrame]:
    """Build a Merkle tree per replica and return the materialized levels, from roots to records.

    Every node has its ``replica``, its ``PATH`` prefix and a ``hash`` of its children's sorted keys
    and hashes. Ranges are split by offset, so corruption in one never shifts another's boundaries.
    """
    leaves = records.withColumns(
        {
            "bucket": F.pmod(F.xxhash64("file"), F.lit(_BUCKETS)),
            "extent": F.expr(f"offset div {range_bytes * _RANGES_PER_EXTENT}"),
            "range": F.expr(f"offset div {range_bytes}"),
        }
    )
    levels = [materialize(leaves)]
    for depth in reversed(range(len(PATH))):
        children = F.to_json(
            F.sort_array(F.collect_list(F.struct(PATH[depth], "hash")))
        )
        parents = levels[0].groupBy("replica", *PATH[:depth])
        levels.insert(
            0, materialize(parents.agg(F.unhex(F.sha2(children, 256)).alias("hash")))
        )
    return levels


def find_mismatched_records(levels: Sequence[DataFrame], n_replicas: int) -> DataFrame:
    """Return every replica's records at offsets where hashes differ or a replica has no record."""

    def find_mismatches(nodes: DataFrame, keys: list[str]) -> DataFrame:
        mismatch_expr = f"count(*) < {n_replicas} OR min(hash) != max(hash)"
        return (
            nodes.groupBy(keys)
            .agg(*named_exprs(differs=mismatch_expr))
            .where("differs")
        )

    roots, nodes, *lower_levels = levels
    if find_mismatches(roots, []).isEmpty():
        return levels[-1].limit(0)
    for depth, children in enumerate(lower_levels, 1):
        keys = list(PATH[:depth])
        nodes = children.join(
            materialize_lookup(find_mismatches(nodes, keys)), keys, "left_semi"
        )
    return nodes.join(find_mismatches(nodes, list(PATH)), list(PATH), "left_semi")


def _classify_faults(
    mismatched_records: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Group each record's versions across replicas and compare them with the trusted version."""
    # An unparseable span takes the id of another replica's intact record at the same offset.
    intact_id = F.max(F.when(F.col("intact"), F.col("record_id")))
    id_at_offset = intact_id.over(Window.partitionBy("file", "offset"))
    record_key = F.coalesce("record_id", id_at_offset, F.col("offset").cast("string"))
    occurrence_window = Window.partitionBy("file", "identity", "replica").orderBy(
        F.desc("intact"), "offset"
    )
    version_expr = (
        "struct(replica, offset, length, hash, record_id, target_uri, intact)"
    )
    hash_votes = "size(filter(versions, other -> other.hash = one.hash))"
    offset_votes = "size(filter(versions, other -> other.offset = one.offset))"
    rank_fields = f"one.intact, {hash_votes} AS votes, {offset_votes}, -array_position(replicas, one.replica)"
    finding_expr = """CASE
        WHEN found IS NULL THEN if(trusted.intact, 'missing', NULL)
        WHEN NOT found.intact THEN 'corrupt'
        WHEN found.hash != trusted.hash THEN 'altered'
        WHEN found.offset != trusted.offset THEN 'shifted'
    END"""
    return (
        mismatched_records.withColumn("identity", record_key)
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .groupBy("file", "identity", "occurrence")
        .agg(*named_exprs(versions=f"collect_list({version_expr})"))
        .withColumn("replicas", F.lit(list(replicas)))
        .selectExpr(
            "file",
            "versions",
            f"array_max(transform(versions, one -> struct({rank_fields}, one AS own))) AS best",
            "explode(replicas) AS replica",
        )
        .selectExpr(
            *("file", "replica", "best.votes", "best.own AS trusted"),
            "get(filter(versions, one -> one.replica = replica), 0) AS found",
        )
        .selectExpr(
            "replica",
            "file",
            "nvl(found.offset, trusted.offset) AS offset",
            "nvl(found.length, trusted.length) AS length",
            f"{finding_expr} AS finding",
            "trusted.record_id",
            "trusted.target_uri",
            "if(trusted.intact, trusted.replica, NULL) AS repair_from",
            "if(trusted.intact, trusted.offset, NULL) AS repair_offset",
            "if(trusted.intact, votes, 0) AS good_copies",
        )
        .where("finding IS NOT NULL")
    )


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    pattern: str = "*.warc*",
    range_bytes: int = 2**16,
    split_bytes: int = 2**27,
) -> DataFrame:
    """Compare replica folders that should hold the same WARC files and return one row per fault.

    Each row has the ``replica, file, offset, length``, the ``record_id`` and ``target_uri``, the
    repair source (``repair_from, repair_offset``), the number of ``good_copies`` and a
    ``finding``:

    - ``corrupt``: the bytes do not parse, or fail their own gzip checksum or block digest;
    - ``altered``: an intact record differs from the trusted version;
    - ``shifted``: the record matches the trusted version but is at a different offset;
    - ``missing``: the replica lacks the record. Offset and length come from the trusted version.

    The trusted version is chosen among intact records by majority vote on content, then on offset.
    Ties go to the replica listed first. Identical replicas return no rows, even if they are empty
    or share a fault. An empty file is treated as absent. Records without an id are matched by
    offset, and records with duplicate ids by order of occurrence. Empty and very long records are
    hashed like any other, in constant memory.
    """
    if not replicas:
        raise ValueError("name at least one replica")
    listings = (
        list_files(spark, folder, pattern).withColumn("replica", F.lit(name))
        for name, folder in replicas.items()
    )
    files = materialize(union_by_name(listings).where("NOT endswith(name, '.crc')"))
    levels = build_merkle_trees(hash_records(files, split_bytes), range_bytes)
    return _classify_faults(
        find_mismatched_records(levels, len(replicas)), list(replicas)
    )
