"""Cluster distinct texts into near-duplicate groups without enumerating candidate pairs.

1. Index each text by its signature keys and count the length of each posting list.
2. Apply prefix filtering. Texts that collide in ``t`` of ``n`` keys share one of their
   ``n - t + 1`` shortest lists. Keeping only this prefix skips the long lists of boilerplate.
3. Pick the most typical text of each list as its leader. Lists with the same leader form a group.
4. Split each group into blocks of bounded byte size that each include the leader. A task counts
   collisions in its block, verifies them on the full shingle sets and returns a spanning forest.
5. Compare blocks with each other, unless both are already linked to the leader. Texts with too
   many unique shingles to have any link are pruned first. Close copies and filled-in templates
   therefore take linear work, however many there are.
6. Merge the forests into connected components.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallhouse.functions.expressions import named_exprs
from recallhouse.llm.arrays import Ragged, map_texts, whole_text
from recallhouse.llm.corpus import text_digest
from recallhouse.llm.minhash import LinkRule
from recallhouse.llm.words import shingle_sets
from recallhouse.operators.components import connected_components
from recallhouse.operators.skew import join_with_group_sizes, lookup_join
from recallhouse.settings import IntSetting
from recallhouse.storage.scratch import materialize

# Approximate bytes of text per block. A task compares at most two blocks.
BLOCK_BYTES = IntSetting("spark.recallhouse.linkBlockBytes", 2 * 2**20)

# Bytes added to each text's size, which also bounds the number of texts per block.
_TEXT_OVERHEAD = 1024


def _compute_text_signatures(docs: DataFrame, rule: LinkRule) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id and its signature ``keys``."""

    def compute_keys(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, rule.shingle_words)
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * rule.n_keys
        keys = pa.ListArray.from_arrays(offsets, rule.keys(sets).ravel())
        return pa.StructArray.from_arrays([sets.lengths, keys], ["n_shingles", "keys"])

    signature = map_texts(
        "text", "struct<n_shingles: bigint, keys: array<bigint>>", lambda: compute_keys
    )
    weight = F.octet_length("text").cast("bigint") + _TEXT_OVERHEAD
    return (
        docs.select("doc_id", text_digest(), weight, signature)
        .toDF("doc_id", "digest", "weight", "signed")
        .groupBy("digest")
        .agg(
            *named_exprs(
                first_id="min(doc_id)", copies="count(*)", weight="max(weight)"
            ),
            *named_exprs(
                n_shingles="max(signed.n_shingles)", keys="any_value(signed.keys)"
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _prefix_postings(texts: DataFrame, rule: LinkRule) -> DataFrame:
    """Return each text's postings in its shortest posting lists, excluding singleton lists."""
    postings = texts.where("n_shingles > 0").selectExpr("explode(keys) AS key", "node")
    list_lengths = materialize(
        postings.groupBy("key").agg(*named_exprs(length="count(*)")).where("length > 1")
    )
    min_collisions = rule.min_collisions
    return (
        join_with_group_sizes(postings, list_lengths, ["key"], "length")
        .groupBy("node")
        .agg(
            *named_exprs(
                lists="collect_list(struct(length, key))", typicality="sum(length)"
            )
        )
        .where(f"size(lists) >= {min_collisions}")
        .join(texts.select("node", "weight", "n_shingles"), "node")
        .selectExpr(
            f"explode(slice(sort_array(lists), 1, size(lists) - {min_collisions} + 1).key) AS key",
            *("node", "weight", "n_shingles", "typicality"),
        )
    )


def _pair_with_leaders(prefixes: DataFrame) -> DataFrame:
    """Pair each text with the ``leader`` of each of its posting lists, excluding self-pairs."""
    leaders = prefixes.groupBy("key").agg(
        *named_exprs(leader="max_by(node, struct(typicality, node))", length="count(*)")
    )
    return (
        join_with_group_sizes(
            prefixes, materialize(leaders.where("length > 1")), ["key"], "length"
        )
        .where("node != leader")
        .select("leader", "node", "weight", "n_shingles")
        .distinct()
    )


def _block_count_sql(df: DataFrame, condition: str = "true") -> str:
    """Build a SQL aggregate counting the blocks needed for a group's rows that match a condition."""
    blocks_by_size = (
        f"ceil(sum(if({condition}, weight, 0)) / {BLOCK_BYTES.of(df.sparkSession)})"
    )
    return f"least({blocks_by_size}, count_if({condition}))"


def _tiles_within_blocks(followers: DataFrame, groups: DataFrame) -> DataFrame:
    members = join_with_group_sizes(followers, groups, ["leader"], "size").selectExpr(
        "leader", "node", "pmod(xxhash64(node), blocks) AS block"
    )
    leaders = groups.selectExpr(
        "leader", "leader AS node", "explode(sequence(0, blocks - 1))"
    )
    return members.union(leaders).withColumn("partner", F.col("block"))


def _prune_by_overlap(
    members: DataFrame, contents: DataFrame, rule: LinkRule
) -> DataFrame:
    """Keep the members with enough shared shingles to possibly link to a member of their group.

    The overlap of two texts is at most the smaller of their ``shared`` counts. Each text is checked
    against its group's best case in every size bucket, where buckets are 0.25% wide.
    """

    def compute_shingles(texts: pa.Array) -> pa.Array:
        values, offsets = shingle_sets(texts, rule.shingle_words)
        return Ragged(values.view(np.int64), offsets).to_lists()

    unique_counts = (
        contents.select(
            "node",
            F.explode(map_texts("text", "array<bigint>", lambda: compute_shingles)),
        )
        .groupBy("col")
        .agg(*named_exprs(node="min(node)", holders="count(*)"))
        .where("holders = 1")
        .groupBy("node")
        .agg(*named_exprs(own="count(*)"))
    )
    shared_sql = "n_shingles - nvl(own, 0) AS shared"
    members = materialize(
        members.join(unique_counts, "node", "left").selectExpr(
            *members.columns, shared_sql
        )
    )
    bucket_bounds = (
        members.groupBy("leader", F.floor(F.ln("n_shingles") * 400))
        .agg(
            *named_exprs(
                fewest="min(n_shingles)", shared="max(shared)", size="count(*)"
            )
        )
        .groupBy("leader")
        .agg(
            *named_exprs(
                offers="collect_list(struct(fewest, shared))", size="sum(size)"
            )
        )
    )
    max_overlap = "least(shared, other.shared)"
    can_link = f"{max_overlap} + 1e-6 >= {rule.similarity}D * (n_shingles + other.fewest - {max_overlap})"
    return (
        join_with_group_sizes(members, materialize(bucket_bounds), ["leader"], "size")
        .where(f"exists(offers, other -> {can_link})")
        .select(members.columns)
    )


def _tiles_across_blocks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Re-block large groups, unlinked texts first, and pair the unlinked blocks with all blocks."""
    linked_to_leader = links.where("root = leader").selectExpr(
        "leader", "node", "true AS led"
    )
    members = materialize(members.join(linked_to_leader, ["leader", "node"], "left"))
    unlinked_blocks = _block_count_sql(members, "led IS NULL")
    linked_blocks = _block_count_sql(members, "led IS NOT NULL")
    groups = members.groupBy("leader").agg(
        *named_exprs(loose=unlinked_blocks, rest=linked_blocks, size="count(*)")
    )
    block_sql = (
        "if(led, loose + pmod(xxhash64(node), rest), pmod(xxhash64(node), loose))"
    )
    unresolved_groups = materialize(groups.where("loose > 0"))
    return join_with_group_sizes(
        members, unresolved_groups, ["leader"], "size"
    ).selectExpr(
        "leader",
        "node",
        f"{block_sql} AS block",
        "explode(sequence(0, if(led, loose, loose + rest) - 1)) AS partner",
    )


def _link_tiles(tiles: DataFrame, contents: DataFrame, rule: LinkRule) -> DataFrame:
    """Link the texts of each ``block`` and ``partner`` pair, returning ``leader, node, root``."""

    def link_tile(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        blocks = tile["block"].to_numpy()
        leader = tile["leader"][0]
        order = np.lexsort((nodes, nodes != leader.as_py(), blocks))
        split = int((blocks < blocks.max()).sum())
        nodes = nodes[order]
        roots = nodes[rule.link(tile["text"].take(order).combine_chunks(), split)]
        non_root = roots != nodes
        leaders = pa.repeat(leader, int(non_root.sum()))
        return pa.table(
            {"leader": leaders, "node": nodes[non_root], "root": roots[non_root]}
        )

    return (
        tiles.join(contents, "node")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("leader", "low", "high")
        .applyInArrow(link_tile, "leader bigint, node bigint, root bigint")
    )


def _find_links(docs: DataFrame, texts: DataFrame, rule: LinkRule) -> DataFrame:
    followers = materialize(
        _pair_with_leaders(materialize(_prefix_postings(texts, rule)))
    )
    groups = materialize(
        followers.groupBy("leader").agg(
            *named_exprs(blocks=_block_count_sql(followers), size="count(*)")
        )
    )
    candidate_nodes = followers.selectExpr(
        "explode(array(leader, node)) AS node"
    ).distinct()
    candidate_digests = materialize(
        texts.select("node", "digest").join(candidate_nodes, "node")
    )
    hashed_docs = docs.select("doc_id", text_digest().alias("digest"), "text")
    sizes = texts.selectExpr("digest", "copies AS size")
    contents = materialize(
        lookup_join(hashed_docs, candidate_digests, ["digest"], sizes=sizes)
        .select("node", whole_text("text").alias("text"))
        .distinct()
    )
    links = materialize(
        _link_tiles(_tiles_within_blocks(followers, groups), contents, rule)
    )
    large_groups = groups.where("blocks > 1")
    if large_groups.isEmpty():
        return links
    members = materialize(
        join_with_group_sizes(followers, large_groups, ["leader"], "size").drop(
            "blocks", "size"
        )
    )
    contents = lookup_join(contents, members.select("node"), ["node"], "left_semi")
    cross_block_tiles = _tiles_across_blocks(
        _prune_by_overlap(members, contents, rule), links
    )
    return links.union(materialize(_link_tiles(cross_block_tiles, contents, rule)))


def _connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` rows. Only trees that share a node need the iterative search."""
    trees = links.selectExpr("explode(array(node, root)) AS node", "root").distinct()
    min_roots = materialize(
        trees.groupBy("node").agg(*named_exprs(tree="min(root)", trees="count(*)"))
    )
    shared_nodes = join_with_group_sizes(
        trees, min_roots.where("trees > 1"), ["node"], "trees"
    ).where("root != tree")
    root_edges = shared_nodes.selectExpr(
        "0L AS collection_id", "tree AS a", "root AS b"
    )
    components = connected_components(root_edges.distinct())
    tree_components = materialize(components.selectExpr("node AS tree", "component"))
    return lookup_join(min_roots, tree_components, ["tree"], "left").selectExpr(
        "node", "nvl(component, tree) AS component"
    )


def cluster_texts(docs: DataFrame, rule: LinkRule) -> DataFrame:
    """Cluster near-duplicates and return a materialized table with one row per distinct text.

    Each row has the text's ``digest``, ``n_shingles`` and number of ``copies``. ``component_id`` is
    the smallest ``doc_id`` in its cluster, and ``represents`` flags the one representative text.
    """
    texts = materialize(_compute_text_signatures(docs, rule))
    clustered = materialize(
        texts.drop("keys", "weight")
        .join(_connected_components(_find_links(docs, texts, rule)), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    clusters = clustered.groupBy("component").agg(
        *named_exprs(
            first="min(struct(first_id IS NULL, first_id, digest))", size="count(*)"
        )
    )
    return materialize(
        join_with_group_sizes(
            clustered, materialize(clusters), ["component"], "size"
        ).selectExpr(
            "digest",
            "n_shingles",
            "copies",
            "first.first_id AS component_id",
            "digest = first.digest AS represents",
        )
    )
