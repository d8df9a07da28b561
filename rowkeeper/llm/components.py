"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least

from rowkeeper.llm.batches import map_batches
from rowkeeper.llm.joins import COUNTED, skew_safe_left_join
from rowkeeper.runtime import ScratchSpace

EDGES_PER_TASK = 1_000_000
PARENT_EDGES_SCHEMA = pa.schema([("node", pa.int64()), ("parent", pa.int64())])


def to_star_edges(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[roots] != nodes
    return nodes[is_child], nodes[roots[is_child]]


def connected_components(
    edges: DataFrame, scratch: ScratchSpace, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated `node` with its `root`, the smallest node in its component.

    `edges` must have two non-null integer columns. Each iteration contracts the edges within each
    partition and then applies pointer jumping, converging in a logarithmic number of iterations.
    Contraction leaves a node with at most one parent per partition, so the hub of a large component
    does not become a hot key.
    """
    left, right = edges.columns
    oriented_df = edges.select(
        greatest(left, right).cast("long").alias("node"),
        least(left, right).cast("long").alias("parent"),
    )
    parent_edges = scratch.save(oriented_df, COUNTED)
    pending_df, partition_cols = parent_edges.rows, []
    while True:
        num_partitions = max(
            1, math.ceil(parent_edges.metrics["rows"] / edges_per_task)
        )
        contracted_df = map_batches(
            pending_df.repartition(num_partitions, *partition_cols),
            _contract_partition_edges,
            PARENT_EDGES_SCHEMA,
        )
        parent_edges = scratch.save(contracted_df, COUNTED)
        unconverged = scratch.save(_find_unconverged_nodes(parent_edges.rows), COUNTED)
        if not unconverged.metrics["rows"]:
            roots_df = parent_edges.rows.selectExpr(
                "explode(array(node, parent)) AS node", "parent AS root"
            )
            return roots_df.distinct()
        joined_df = skew_safe_left_join(
            parent_edges.rows, unconverged, "parent", spread_by="node"
        )
        pending_df = joined_df.selectExpr(
            "node", "coalesce(grandparent, parent) AS parent"
        )
        partition_cols = ["node"]


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    if batch_list := list(batches):
        yield to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(batch_list).columns)
        )


def _find_unconverged_nodes(parent_edges: DataFrame) -> DataFrame:
    """Return nodes with multiple parents or both a parent and a child, and their smallest parent."""
    endpoints_df = parent_edges.selectExpr(
        "stack(2, node, parent, parent, bigint(NULL)) AS (node, above)"
    )
    return (
        endpoints_df.groupBy(col("node").alias("parent"))
        .agg(
            F.min("above").alias("grandparent"),
            expr("min(above) != max(above) OR count(above) < count(*)").alias(
                "is_open"
            ),
        )
        .filter("is_open AND grandparent IS NOT NULL")
        .drop("is_open")
    )
