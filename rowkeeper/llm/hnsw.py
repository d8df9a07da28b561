"""Hierarchical navigable small world (HNSW) index over one shard of unit vectors.

Implements Malkov and Yashunin (2018) with batched insertion and search. Vectors are inserted in
random order, so each layer can use a prefix of the nodes in the layer below.

A near-duplicate of an existing node is assigned to that node's cluster (its *ball*) instead of
becoming a node. Large duplicate groups therefore neither saturate the neighbour lists nor have to
be searched one vector at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Ratio of each layer's node count to that of the layer above it.
LAYER_RATIO = 16
DEGREE = 32
EF_CONSTRUCTION = 32
INSERT_BATCH_SIZE = 512
BALL_COSINE = 0.98
# Size limit for the temporary arrays used during search, in elements.
MAX_WORKING_ELEMENTS = 1 << 23
NO_NODE = -1


@dataclass
class Graph:
    """HNSW graph. `layers[0]` holds the adjacency list of every node, padded with NO_NODE."""

    nodes: np.ndarray
    layers: list[np.ndarray]

    def query_batches(self, num_queries: int, beam_width: int) -> Iterator[slice]:
        """Return slices that split the queries into batches within the working memory limit."""
        elements_per_query = max(
            len(self.nodes) // 4, max(beam_width, DEGREE) * self.nodes.shape[1]
        )
        batch_size = min(
            INSERT_BATCH_SIZE, max(1, MAX_WORKING_ELEMENTS // elements_per_query)
        )
        return (
            slice(start, min(start + batch_size, num_queries))
            for start in range(0, num_queries, batch_size)
        )

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam_width` node IDs and cosine similarities per query, nearest first."""
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            entry_points, _ = self.search_layer(layer, queries, entry_points[:, 0], 1)
        return self.search_layer(
            self.layers[0], queries, entry_points[:, 0], beam_width
        )

    def search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search. The beam is prefilled, so a layer-wide beam is exhaustive."""
        beam_width = min(beam_width, len(layer))
        rows = np.arange(len(queries))[:, None]
        seed_ids = (
            entry_points[:, None] + np.arange(beam_width, dtype=np.int32)
        ) % len(layer)
        # NO_NODE indexes the extra sentinel column, which is marked as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[rows, seed_ids] = visited[:, NO_NODE] = True
        beam_keys = np.sort(
            _encode_sort_keys(seed_ids, self.cosines(queries, seed_ids))
        )
        while len(
            active := np.flatnonzero((is_unexpanded := beam_keys & 1 == 0).any(axis=1))
        ):
            beam_index = is_unexpanded[active].argmax(axis=1)
            beam_keys[active, beam_index] |= 1
            neighbours = layer[_decode_node_ids(beam_keys[active, beam_index])]
            flat_indices = active[:, None] * visited.shape[1] + neighbours
            cosines = self.cosines(queries[active], neighbours)
            cosines[visited.take(flat_indices)] = -2
            visited.put(flat_indices, True)
            merged = np.concatenate(
                [beam_keys[active], _encode_sort_keys(neighbours, cosines)], axis=1
            )
            beam_keys[active] = np.sort(merged)[:, :beam_width]
        return _decode_node_ids(beam_keys), (beam_keys >> 32) / np.float32(-(1 << 28))

    def cosines(self, queries: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each query to the nodes in its row of `node_ids`."""
        return np.matmul(self.nodes.take(node_ids, axis=0), queries[:, :, None])[
            :, :, 0
        ]


def build_graph(vectors: np.ndarray) -> tuple[Graph, np.ndarray]:
    """Build an HNSW graph from float32 unit vectors given in random order.

    Return the graph and the node ID of each vector's cluster. The first vector in a cluster is the
    node itself.
    """
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > DEGREE:
        layer_sizes.append(layer_sizes[-1] // LAYER_RATIO)
    layers = [np.full((size, DEGREE), NO_NODE, np.int32) for size in layer_sizes]
    graph, assignments, num_nodes = Graph(np.zeros_like(vectors), layers), [], 0
    for batch_slice in graph.query_batches(len(vectors), EF_CONSTRUCTION):
        batch = vectors[batch_slice]
        candidates_by_layer = _find_candidates(graph, num_nodes, batch)
        cluster_ids, is_node = _assign_balls(
            graph, num_nodes, batch, candidates_by_layer[0][:, :1]
        )
        new_ids = np.arange(
            num_nodes, num_nodes := num_nodes + is_node.sum(), dtype=np.int32
        )
        graph.nodes[new_ids] = batch[is_node]
        assignments.append(cluster_ids)
        for layer, candidates in zip(layers, candidates_by_layer):
            if num_inserts := np.count_nonzero(new_ids < len(layer)):
                _connect_nodes(
                    graph,
                    layer,
                    new_ids[:num_inserts],
                    candidates[is_node][:num_inserts],
                )
    return Graph(
        graph.nodes[:num_nodes], [layer[:num_nodes] for layer in layers]
    ), np.concatenate(assignments)


def _encode_sort_keys(node_ids: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Pack the negated cosine, node ID and an "expanded" bit into keys that sort nearest first."""
    quantized_scores = (cosines * np.float32(-(1 << 28))).astype(np.int64)
    return quantized_scores << 32 | (node_ids << 1).view(np.uint32)


def _decode_node_ids(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int32) >> 1


def _find_candidates(
    graph: Graph, num_nodes: int, batch: np.ndarray
) -> list[np.ndarray]:
    """Return the batch's candidate neighbours per layer, among the `num_nodes` existing nodes."""
    if not num_nodes:
        return [np.full((len(batch), 1), NO_NODE, np.int32)] * len(graph.layers)
    candidates = [np.zeros((len(batch), 1), np.int32)]
    for layer in reversed(graph.layers):
        beam_width = EF_CONSTRUCTION if num_nodes < len(layer) else 1
        candidates.append(
            graph.search_layer(
                layer[:num_nodes], batch, candidates[-1][:, 0], beam_width
            )[0]
        )
    return candidates[:0:-1]


def _assign_balls(
    graph: Graph, num_nodes: int, batch: np.ndarray, nearest_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster each vector with an existing node or an earlier batch vector, or make it a node."""
    cluster_ids = nearest_ids[:, 0].copy()
    is_node = (cluster_ids == NO_NODE) | (
        graph.cosines(batch, nearest_ids)[:, 0] < BALL_COSINE
    )
    is_near_duplicate = np.triu(batch @ batch.T >= BALL_COSINE, 1) & is_node
    representatives = np.arange(len(batch))
    for index in np.flatnonzero(is_near_duplicate.any(axis=1)):
        if is_node[index]:
            is_member = is_near_duplicate[index] & is_node
            representatives[is_member], is_node[is_member] = index, False
    cluster_ids[is_node] = num_nodes + np.arange(is_node.sum())
    return cluster_ids[representatives], is_node


def _connect_nodes(
    graph: Graph, layer: np.ndarray, new_ids: np.ndarray, nearest_ids: np.ndarray
) -> None:
    """Link new nodes to neighbours among `nearest_ids` and each other, then add reverse edges."""
    pairwise_cosines = graph.nodes[new_ids] @ graph.nodes[new_ids].T
    np.fill_diagonal(pairwise_cosines, -2)
    batch_neighbours = new_ids[
        np.argsort(-pairwise_cosines)[:, : min(DEGREE, len(new_ids) - 1)]
    ]
    layer[new_ids] = _select_neighbours(
        graph, new_ids, np.concatenate([nearest_ids, batch_neighbours], axis=1)
    )

    rows, columns = np.nonzero(layer[new_ids] != NO_NODE)
    order = np.lexsort([columns, layer[new_ids[rows], columns]])
    sources = new_ids[rows[order]]
    targets = layer[new_ids[rows], columns][order]
    node_ids, group_starts, group_indices = np.unique(
        targets, return_index=True, return_inverse=True
    )
    rank = np.arange(len(targets)) - group_starts[group_indices]
    is_candidate = (rank < DEGREE // 4) & ~(layer[targets] == sources[:, None]).any(
        axis=1
    )
    reverse_candidates = np.full((len(node_ids), DEGREE // 4), NO_NODE, np.int32)
    reverse_candidates[group_indices[is_candidate], rank[is_candidate]] = sources[
        is_candidate
    ]
    for batch_slice in graph.query_batches(len(node_ids), DEGREE):
        candidates = np.concatenate(
            [layer[node_ids[batch_slice]], reverse_candidates[batch_slice]], axis=1
        )
        layer[node_ids[batch_slice]] = _select_neighbours(
            graph, node_ids[batch_slice], candidates
        )


def _select_neighbours(
    graph: Graph, node_ids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select up to DEGREE nearest candidates per node using the HNSW diversity heuristic.

    A candidate is occluded if it is more similar to a nearer candidate than to the node. Occluded
    candidates rank after the others.
    """
    cosines = np.where(
        candidates == NO_NODE, -2, graph.cosines(graph.nodes[node_ids], candidates)
    )
    vectors = graph.nodes.take(candidates, axis=0)
    is_closer_to_other = (
        vectors @ vectors.transpose(0, 2, 1).copy() > cosines[:, :, None]
    )
    is_occluded = (
        is_closer_to_other & (cosines[:, None, :] > cosines[:, :, None])
    ).any(axis=2)
    keys = np.sort(
        _encode_sort_keys(
            candidates, cosines - 2 * (is_occluded | (candidates == NO_NODE))
        )
    )
    selected_ids = _decode_node_ids(keys[:, :DEGREE])
    return np.pad(
        selected_ids,
        ((0, 0), (0, DEGREE - selected_ids.shape[1])),
        constant_values=NO_NODE,
    )
