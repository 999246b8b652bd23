"""Connected components of a graph whose nodes are 64-bit integers.

Edges are stored as ``(node, parent)`` with the smaller endpoint as parent. Each iteration points
nodes at their grandparents (pointer jumping), repartitions by node, and contracts each partition
into stars. Tree depth halves each time, so the iteration count is logarithmic in component size.
Rows are partitioned by child rather than by root, so a very large component does not cause skew.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from tickloom.llm.documents import BROADCAST_ROWS
from tickloom.operators.rows import salted_join
from tickloom.sources.scratch import Materializer

EDGE_SCHEMA = "node BIGINT, parent BIGINT"

_CONTRACTION_BATCH_SIZE = 1_000_000


def find_component_roots(edges_df: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each non-root node with its component's root (the smallest node) as ``parent``."""
    while True:
        edges_df = materializer(edges_df)
        unconverged_df = materializer(_find_unconverged_nodes(edges_df))
        unconverged_count = unconverged_df.count()
        if not unconverged_count:
            return edges_df
        if unconverged_count <= BROADCAST_ROWS:
            joined_df = edges_df.join(broadcast(unconverged_df), "parent", "left")
        else:
            joined_df = salted_join(
                edges_df, unconverged_df, "parent", spread_by="node", how="left"
            )
        compressed_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        edges_df = compressed_df.repartition("node").mapInArrow(
            _contract_batches, EDGE_SCHEMA
        )


def contract_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract arrays of edges, removing duplicates and cycles while preserving connectivity."""
    buffer, buffered_count = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        buffered_count += len(edges)
        if buffered_count >= _CONTRACTION_BATCH_SIZE:
            yield _contract_to_stars(np.concatenate(buffer))
            buffer, buffered_count = [], 0
    if buffered_count:
        yield _contract_to_stars(np.concatenate(buffer))


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Find nodes that have multiple parent edges, or both a parent and a child."""
    parents_df = edges_df.select(col("parent").alias("node"), lit(None).alias("parent"))
    endpoints_by_node = edges_df.unionByName(parents_df).groupBy("node")
    return (
        endpoints_by_node.agg(
            F.min("parent").alias("grandparent"), count("*").alias("ends")
        )
        .filter("grandparent IS NOT NULL AND ends > 1")
        .select(col("node").alias("parent"), "grandparent")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return contract_edges(
        np.column_stack([batch["node"], batch["parent"]]) for batch in batches
    )


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[roots[is_child]]})
