"""Iterative join-based graph algorithms. Each iteration is written to shared storage to truncate its lineage."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from millrace.operators.keyed import lookup_join
from millrace.storage.scratch import stage

# Target number of edges per task for the local union-find.
LINKS_PER_TASK = 500_000

# The stride grows only while the average number of paths per new pair stays within this limit.
_MAX_PATHS_PER_PAIR = 16


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest path lengths (`hops`) over directed (source, target) edges.

    Self-pairs and unreachable pairs are omitted. Each iteration extends the frontier by known paths of up to
    `stride` hops. The stride doubles, so a chain of n nodes takes about log n iterations. In dense graphs, where
    that would generate many duplicate pairs, the stride shrinks back toward plain breadth-first search.
    """
    not_self_loop = col("source") != col("target")
    frontier, _ = stage(
        edges.filter(not_self_loop)
        .select("source", "target", lit(1).alias("hops"))
        .distinct()
    )
    path_dfs, depth, stride = [frontier], 1, 1
    while True:
        known_paths = reduce(DataFrame.union, path_dfs)
        extensions = known_paths.filter(col("hops") <= stride).toDF(
            "via", "target", "more"
        )
        candidate_paths = (
            frontier.toDF("source", "via", "hops")
            .join(extensions, "via")
            .select("source", "target", (col("hops") + col("more")).alias("hops"))
            .filter(not_self_loop)
        )
        new_pairs, stats = stage(
            candidate_paths.groupBy("source", "target")
            .agg(F.min("hops").alias("hops"), count("*").alias("routes"))
            .join(known_paths, ["source", "target"], "left_anti"),
            routes=F.sum("routes"),
            deepest=F.max("hops"),
        )
        path_dfs.append(new_pairs.drop("routes"))
        depth += stride
        if stats["deepest"] != depth:
            return reduce(DataFrame.union, path_dfs)
        frontier = path_dfs[-1].filter(col("hops") == depth)
        is_sparse = stats["routes"] <= _MAX_PATHS_PER_PAIR * stats["row_count"]
        stride = min(2 * stride, depth) if is_sparse else max(stride // 2, 1)


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return (`node`, `root`) for a two-column edge list, where `root` is the minimum node in the component.

    Roots themselves get no row. Uses the alternating large-star/small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), which converges quickly even on long chains and
    never increases the edge count. Before each iteration, every task runs union-find on its own partition.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges, stats = stage(edges.filter(col("node") != col("root")).distinct())
    num_partitions = max(math.ceil(stats["row_count"] / edges_per_task), 1)

    def merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, edges_per_task):
            yield from _local_union_find(table).to_batches()

    while True:
        edges, _ = stage(
            edges.repartition(num_partitions, "node", "root").mapInArrow(
                merge_locally, edges.schema
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_roots(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(col("node").alias(key_alias)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_roots(edges, "root"), "root")
    return joined.select("node", coalesce("least", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup_join(edges, _min_roots(edges, "node"), "node", "inner")
    node_to_connect = when(col("root") == col("least"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        node_to_connect.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "node")
    )
    node_flags = endpoints.groupBy("node").agg(
        ((F.max("has_root") == 1) & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of up to about twice `target_rows`, so an average-sized partition is not split."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= 2 * target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _local_union_find(edges: pa.Table) -> pa.Table:
    """Run union-find on in-memory edges, using hooking and pointer jumping on the sorted node indices."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
    ).sort()
    left, right = (pc.index_in(column, nodes).to_numpy() for column in edges.columns)
    parent = np.arange(len(nodes))
    while ((left_root := parent[left]) != (right_root := parent[right])).any():
        np.minimum.at(
            parent, np.maximum(left_root, right_root), np.minimum(left_root, right_root)
        )
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    return pa.table(
        [nodes.take(non_roots), nodes.take(parent[non_roots])], schema=edges.schema
    )
