"""Connected components of a graph given as an edge table.

Edges are contracted until each component is a star rooted at its minimum node. Across partitions
this uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), whose iteration count is logarithmic in the path length. Each step is an
aggregation and a join, so no adjacency list is ever collected in one place. Each task also
contracts its own edges locally, and converged components are excluded from later iterations.
"""

from collections.abc import Iterator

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
    explode,
    lit,
    posexplode,
    when,
)

from marketlake.operators.frames import union_all
from marketlake.operators.joins import skew_join
from marketlake.workspace import release_materialized, materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its ``component`` (the minimum node ID) and ``component_size``.

    ``nodes`` has one column of distinct node IDs, and ``edges`` has two columns of those IDs.
    """
    leaves = _contract_to_stars(edges.toDF("node", "parent"), edges_per_chunk)
    labelled = (
        nodes.toDF("node")
        .join(leaves, "node", "left")
        .select("node", coalesce("parent", "node").alias("component"))
    )
    leaf_counts = leaves.groupBy(col("parent").alias("component")).count()
    size = coalesce("count", lit(0)) + 1
    with_counts = skew_join(labelled, leaf_counts, "component", "left")
    return with_counts.select("node", "component", size.alias("component_size"))


def _contract_to_stars(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Return one edge from each non-root node to its component's root, the minimum node."""
    converged = []
    edges = edges.where(col("node") != col("parent"))
    edges = materialize(_contract_within_partitions(edges, edges_per_chunk))
    while not (non_star_nodes := _find_non_star_nodes(edges)).isEmpty():
        non_star_edges = skew_join(edges, non_star_nodes, "node", "left_semi")
        endpoints = non_star_edges.select(
            explode(array("node", "parent")).alias("parent")
        )
        active_parents = materialize(endpoints.distinct())
        converged.append(
            materialize(skew_join(edges, active_parents, "parent", "left_anti"))
        )
        relinked = materialize(
            _large_star(skew_join(edges, active_parents, "parent", "left_semi"))
        )
        release_materialized(edges, active_parents)
        edges = materialize(
            _contract_within_partitions(_small_star(relinked), edges_per_chunk)
        )
        release_materialized(relinked)
    return union_all([*converged, edges])


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that violate the star structure by having a parent and any other edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.where((col("edges") > 1) & (col("end") == 0)).select("node")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", "left")
    return joined.select("node", coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_join(edges, _get_min_parents(edges), "node")
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _contract_within_partitions(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Contract each bounded chunk of edges into equivalent stars rooted at their minimum nodes."""

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        nodes = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        root = np.arange(len(nodes))
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(root, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(root, root[root]):
                root = root[root]
            pairs = root[pairs]
        leaves = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(leaves), nodes.take(root[leaves])], ["node", "parent"]
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = None
        for batch in batches:
            buffer = pa.Table.from_batches(
                [*(buffer.to_batches() if buffer else []), batch]
            )
            while len(buffer) >= edges_per_chunk:
                yield contract_chunk(buffer.slice(0, edges_per_chunk))
                buffer = buffer.slice(edges_per_chunk)
        if buffer:
            yield contract_chunk(buffer)

    edges = edges.select("node", "parent")
    return edges.mapInArrow(contract_partition, edges.schema.toNullable())
