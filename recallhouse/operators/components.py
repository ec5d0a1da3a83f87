"""Connected components of a graph with no edges between collections.

A collection with too many edges for a single task is reduced by randomized contraction
(Bögeholz et al., "In-database connected component analysis", 2020). Each round removes a constant
fraction of the nodes, regardless of graph diameter. Once a collection is small enough, initially
or after contraction, its components are computed locally in a single task.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recallhouse.functions.expressions import named_exprs
from recallhouse.operators.skew import find_hot_groups, lookup_join, salted_join
from recallhouse.session import ship_modules_with_tasks
from recallhouse.settings import HOT_GROUP_ROWS
from recallhouse.storage.scratch import materialize

ship_modules_with_tasks(__name__)

NODE_KEY = ["collection_id", "node"]


def _find_local_components(edges: pa.Table) -> pa.Table:
    """Run union-find on one collection, linking larger roots to smaller and compressing paths."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indexes = np.unique(endpoints, return_inverse=True)
    a, b = indexes.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    collection_ids = pa.repeat(edges["collection_id"][0], len(nodes))
    return pa.table(
        {"collection_id": collection_ids, "node": nodes, "component": nodes[root]}
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    candidate = f"if(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    return (
        edges.selectExpr(
            "collection_id", "explode(array(a, b)) AS node", f"{candidate} AS candidate"
        )
        .groupBy(NODE_KEY)
        .agg(*named_exprs(merged=f"min_by(candidate, xxhash64(candidate, {seed}))"))
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    remapped = edges
    for endpoint in ("a", "b"):
        join_key = ["collection_id", endpoint]
        mapping = representatives.toDF(*join_key, f"new_{endpoint}")
        remapped = salted_join(
            remapped, mapping, join_key, find_hot_groups(edges, join_key)
        )
    return (
        remapped.where("new_a != new_b")
        .selectExpr(
            "collection_id", "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``collection_id, a, b`` with a ``component`` (a member's id)."""
    edges = materialize(edges.select("collection_id", "a", "b"))
    max_edges = HOT_GROUP_ROWS.of(edges.sparkSession)
    small_edge_sets, mappings = [], []
    for seed in count():
        edge_counts = edges.groupBy("collection_id").count()
        if edge_counts.where(f"count > {max_edges}").isEmpty():
            break
        hot_collections = materialize(edge_counts.where(f"count > {max_edges}"))
        small_edge_sets.append(
            lookup_join(edges, hot_collections, ["collection_id"], "left_anti")
        )
        edges = lookup_join(edges, hot_collections, ["collection_id"], "left_semi")
        mappings.append(materialize(_choose_representatives(edges, seed)))
        edges = materialize(_contract_edges(edges, mappings[-1]))

    def label_components(small_edges: DataFrame) -> DataFrame:
        schema = "collection_id bigint, node bigint, component bigint"
        return small_edges.groupBy("collection_id").applyInArrow(
            _find_local_components, schema
        )

    # Propagate labels back through the rounds: each node inherits its representative's component.
    labels = label_components(edges)
    for small_edges, representatives in zip(
        reversed(small_edge_sets), reversed(mappings)
    ):
        join_key = ["collection_id", "merged"]
        joined = lookup_join(
            representatives, labels.toDF(*join_key, "component"), join_key, "left"
        )
        inherited = joined.selectExpr(*NODE_KEY, "nvl(component, merged) AS component")
        labels = materialize(inherited.union(label_components(small_edges)))
    return labels
