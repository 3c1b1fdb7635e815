"""Graph algorithms that traverse paths of any length with a logarithmic number of joins."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.frames import union_all
from loadbay.operators.distribute import coalesce_by_size
from loadbay.operators.joins import join_lookup
from loadbay.storage import ScratchSpace
from loadbay.tasks import Batches, map_batches


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``group_id``, the minimum node of its connected component.

    The minimum nodes themselves are omitted. ``input_edges`` must have two bigint columns. Uses
    the alternating large-star, small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Each iteration also merges edges within each Arrow batch, which
    eliminates most iterations.
    """
    scratch = ScratchSpace(input_edges.sparkSession)
    src, dst = input_edges.columns
    edges = input_edges.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    while True:
        edges = scratch.keep(_merge_within_batches(coalesce_by_size(edges.distinct())))
        if _is_forest_of_stars(edges):
            return edges.toDF("node", "group_id")
        edges = _small_star(scratch.keep(coalesce_by_size(_large_star(edges))))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_lookup(edges, min_neighbours, ["low"])
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(high, "least")
        .toDF("high", "low")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("n_edges")
    )
    return (
        coalesce_by_size(nodes)
        .filter((F.col("points") == 1) & (F.col("n_edges") > 1))
        .isEmpty()
    )


def _merge_within_batches(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with star graphs that preserve its connectivity."""

    def merge(batches: Batches) -> Batches:
        for batch in batches:
            stars = spanning_stars(*(values.to_numpy() for values in batch.columns))
            yield pa.record_batch(list(stars), names=["high", "low"])

    return map_batches(edges, merge, "high bigint, low bigint")


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the minimum node of its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src_idx, dst_idx = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src_idx] != root[dst_idx]).any():
        a, b = root[src_idx], root[dst_idx]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def trace_to_roots(nodes: DataFrame) -> DataFrame:
    """Return ``root``, ``n_ancestors`` and ``weight_above`` (total ancestor weight) per ``node``.

    ``nodes`` must have ``node``, ``parent`` and ``weight`` columns. A null or missing parent ends
    a chain. All three results are null for a node whose chain leads into a cycle.

    Uses pointer jumping: each iteration merges a node's state with that of the ancestor it points
    to, doubling the distance covered. Every iteration resolves at least one node of each
    unresolved acyclic chain, so an iteration that resolves none means only cycles remain.
    """
    scratch = ScratchSpace(nodes.sparkSession)
    is_active = F.col("next").isNotNull()
    initial = nodes.select(
        "node",
        F.col("parent").alias("next"),
        F.col("node").alias("root"),
        F.lit(0).cast("bigint").alias("n_ancestors"),
        # Inside a cycle the sum doubles on every iteration and would overflow a bigint.
        F.lit(0).cast("decimal(38,0)").alias("weight_above"),
        "weight",
    )
    current, n_active = scratch.keep_measured(initial, F.count_if(is_active))
    resolved, prev_n_active = [], None
    while n_active and n_active != prev_n_active:
        all_nodes = union_all([*resolved, current])
        ancestors = all_nodes.select(
            F.col("node").alias("next"), F.struct("*").alias("up")
        )
        updated = join_lookup(
            current.filter(is_active), ancestors, ["next"]
        ).selectExpr(
            "node",
            "up.next",
            "coalesce(up.root, root) AS root",
            "n_ancestors + coalesce(up.n_ancestors + 1, 0) AS n_ancestors",
            "weight_above + coalesce(up.weight_above + up.weight, 0) AS weight_above",
            "weight",
        )
        resolved.append(current.filter(~is_active))
        prev_n_active = n_active
        current, n_active = scratch.keep_measured(updated, F.count_if(is_active))
    result_cols = ["root", "n_ancestors", "weight_above"]
    return union_all([*resolved, current]).select(
        "node",
        *(
            F.when(~is_active, F.col(name).cast("bigint")).alias(name)
            for name in result_cols
        )
    )
