"""Find near-duplicate embeddings using one HNSW graph per shard.

Vectors are randomly partitioned into shards, so large duplicate clusters do not cause skew. One
task builds each shard's graph and writes it to shared storage. Each query partition then searches
every shard, one at a time, and returns link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col

from rowkeeper.llm.batches import slice_by_size, expand_ranges, map_batches
from rowkeeper.llm.components import connected_components, to_star_edges
from rowkeeper.llm.hnsw import Graph, build_graph
from rowkeeper.llm.joins import materialize
from rowkeeper.llm.storage import load_arrays, save_arrays
from rowkeeper.runtime import ScratchSpace

# Every vector queries every shard, so use as few shards as memory allows, down to this minimum.
MIN_SHARDS = 3
SHARD_COMPONENTS = 8_000_000
INITIAL_BEAM_WIDTH = 16
AUDIT_QUERIES = 200
PAIRS_PER_BATCH = 1 << 19
# Allows for rounding error in float32 cosines, which are only used to select candidates to verify.
COSINE_TOLERANCE = 1e-4
ANGLE_TOLERANCE = 1e-6

SHARDS_SCHEMA = pa.schema({"dimension": pa.int32(), "address": pa.string()})
# Rows with `linked_to` set are spanning forest edges; all other rows are per-vector results.
FINDINGS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "n_links": pa.int64(),
        "audited_recall": pa.float64(),
        "linked_to": pa.int64(),
    }
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    min_recall: float = 0.98,
    shard_components: int = SHARD_COMPONENTS,
) -> DataFrame:
    """Cluster near-duplicate vectors in a DataFrame with `vec_id` and `embedding` columns.

    Returns `vec_id`, `n_links`, `component_id`, `kept` and `audited_recall` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least `min_cosine`.
    Each connected component is identified by its smallest id, and that vector is kept. Before a
    partition searches a shard, the beam width is doubled until a sample reaches `min_recall`
    against brute-force search. `audited_recall` is the lowest accepted recall.

    A row has no links if its id is null, or its vector is null, empty, zero or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link to
    each other and are all returned. Other columns are ignored, and empty input returns no rows.
    """
    spark = embeddings.sparkSession
    vectors_df = embeddings.select(col("vec_id").cast("long"), "embedding")
    total_elements = vectors_df.agg(F.sum(array_size("embedding"))).first()[0] or 0
    num_shards = max(MIN_SHARDS, math.ceil(total_elements / shard_components))
    with ScratchSpace(spark) as scratch:
        build = partial(_build_shard, scratch.folder)
        shards_df = map_batches(
            vectors_df.repartition(num_shards), build, SHARDS_SCHEMA
        )
        shards = [tuple(row) for row in shards_df.collect()]
        queries_df = vectors_df.repartition(
            max(2 * num_shards, spark.sparkContext.defaultParallelism)
        )
        search = partial(_search_shards, shards, min_cosine, min_recall)
        findings_df = scratch.save(
            map_batches(queries_df, search, FINDINGS_SCHEMA)
        ).rows
        edges_df = findings_df.filter("linked_to IS NOT NULL").select(
            "vec_id", "linked_to"
        )
        roots_df = connected_components(edges_df, scratch).withColumnRenamed(
            "node", "vec_id"
        )
        result_df = (
            findings_df.filter("linked_to IS NULL")
            .join(roots_df, "vec_id", "left")
            .selectExpr(
                "vec_id",
                # Count a link even if it was only found by the other vector's search.
                "greatest(n_links, CAST(root IS NOT NULL AS bigint)) AS n_links",
                "coalesce(root, vec_id) AS component_id",
                "coalesce(root = vec_id, true) AS kept",
                "audited_recall",
            )
        )
        return materialize(result_df, "vector-groups").rows


@dataclass
class Shard:
    """An HNSW graph and its vectors, sorted by ball (the cluster of vectors around a graph node).

    The first vector in each ball is its graph node.
    """

    graph: Graph
    ids: np.ndarray
    vectors: np.ndarray
    ball_starts: np.ndarray
    ball_sizes: np.ndarray
    ball_radii: np.ndarray

    @classmethod
    def of(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        balls: np.ndarray,
        **layers: np.ndarray,
    ):
        _, starts, sizes = np.unique(balls, return_index=True, return_counts=True)
        radii = np.maximum.reduceat(
            _cosine_to_angle(_rowwise_dot(vectors, vectors[starts[balls]])), starts
        )
        graph = Graph(vectors[starts].astype(np.float32), list(layers.values()))
        return cls(graph, ids, vectors, starts, sizes, radii)

    def audited_beam(
        self, queries: np.ndarray, min_cosine: float, min_recall: float
    ) -> tuple[int, float]:
        """Return the smallest beam width that passes both recall checks, and the lower recall.

        One check samples real queries. Since few of those may have a link, the other uses synthetic
        queries placed just inside the similarity threshold of a vector in the shard.
        """
        rng = np.random.default_rng(0)
        sampled_queries = queries[rng.permutation(len(queries))[:AUDIT_QUERIES]]
        targets = self.vectors[rng.choice(self.ball_starts, AUDIT_QUERIES)]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * _rowwise_dot(orthogonal, targets)[:, None]
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-300
        )
        angle = 0.999 * _cosine_to_angle(min_cosine)
        samples = (
            sampled_queries,
            math.cos(angle) * targets + math.sin(angle) * orthogonal,
        )
        exact_counts = [
            self._count_by_brute_force(sample, min_cosine) for sample in samples
        ]
        beam_width = INITIAL_BEAM_WIDTH
        while True:
            recall = 1.0
            for sample, expected in zip(samples, exact_counts):
                if expected.any():
                    counts = self.links(sample[expected > 0], min_cosine, beam_width)[0]
                    recall = min(recall, np.mean(counts / expected[expected > 0]))
            if recall >= min_recall or beam_width >= len(self.graph.nodes):
                return beam_width, recall
            beam_width *= 2

    def links(
        self,
        queries: np.ndarray,
        min_cosine: float,
        beam_width: int,
        ids: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's link count and, given query `ids`, a spanning forest of the links."""
        counts = np.zeros(len(queries), np.int64)
        forest = _SpanningForest()
        is_fully_matched = np.zeros(len(self.ball_starts), bool)
        for query_idx, ball_idx, cosines in self._balls_in_reach(
            queries, min_cosine, beam_width
        ):
            # By the triangle inequality, every vector in such a ball is linked to the query.
            is_contained = (
                _cosine_to_angle(cosines) + self.ball_radii[ball_idx]
                <= _cosine_to_angle(min_cosine) - ANGLE_TOLERANCE
            )
            is_fully_matched[ball_idx[is_contained]] = True
            np.add.at(
                counts,
                query_idx[is_contained],
                self.ball_sizes[ball_idx[is_contained]] - 1,
            )
            center_pairs = (
                query_idx[is_contained],
                self.ball_starts[ball_idx[is_contained]],
            )
            verified_pairs = self._verified(
                queries, query_idx[~is_contained], ball_idx[~is_contained], min_cosine
            )
            for pair_query_idx, vector_idx in chain([center_pairs], verified_pairs):
                np.add.at(counts, pair_query_idx, 1)
                if ids is not None:
                    forest.add(ids[pair_query_idx], self.ids[vector_idx])
        starts = self.ball_starts[is_fully_matched]
        ball_idx, vector_idx = expand_ranges(starts, self.ball_sizes[is_fully_matched])
        forest.add(self.ids[vector_idx], self.ids[starts[ball_idx]])
        return counts, forest.edges()

    def _balls_in_reach(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield candidate (query, ball) index pairs with the exact cosine to each ball's center.

        If candidates fill at least a quarter of a query's beam, there may be many more, so it falls
        back to a brute-force scan of all nodes. The beam width therefore never caps the link count.
        """
        thresholds = (
            np.cos(np.minimum(_cosine_to_angle(min_cosine) + self.ball_radii, np.pi))
            - COSINE_TOLERANCE
        )
        centers = self.vectors[self.ball_starts]
        for batch in self.graph.query_batches(len(queries), beam_width):
            neighbors, cosines = self.graph.search(
                queries[batch].astype(np.float32), beam_width
            )
            is_candidate = cosines >= thresholds[neighbors]
            needs_full_scan = 4 * is_candidate.sum(axis=1) >= beam_width
            is_candidate[needs_full_scan] = False
            query_idx = batch.start + np.nonzero(is_candidate)[0]
            ball_idx = neighbors[is_candidate]
            yield query_idx, ball_idx, _rowwise_dot(
                queries[query_idx], centers[ball_idx]
            )

            full_scan_idx = batch.start + np.flatnonzero(needs_full_scan)
            for chunk in slice_by_size(
                np.full(len(full_scan_idx), len(centers)), PAIRS_PER_BATCH
            ):
                cosines = queries[full_scan_idx[chunk]] @ centers.T
                row_idx, ball_idx = np.nonzero(cosines >= thresholds)
                yield full_scan_idx[chunk][row_idx], ball_idx, cosines[
                    row_idx, ball_idx
                ]

    def _verified(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        ball_idx: np.ndarray,
        min_cosine: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Check each vector in the candidate balls and yield linked (query, vector) index pairs."""
        for chunk in slice_by_size(
            self.ball_sizes[ball_idx] * queries.shape[1], PAIRS_PER_BATCH
        ):
            pair_idx, vector_idx = expand_ranges(
                self.ball_starts[ball_idx[chunk]], self.ball_sizes[ball_idx[chunk]]
            )
            pair_query_idx = query_idx[chunk][pair_idx]
            is_link = (
                _rowwise_dot(queries[pair_query_idx], self.vectors[vector_idx])
                >= min_cosine
            )
            yield pair_query_idx[is_link], vector_idx[is_link]

    def _count_by_brute_force(
        self, queries: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        chunks = np.array_split(
            self.vectors, len(self.vectors) * len(queries) // PAIRS_PER_BATCH + 1
        )
        return sum((queries @ chunk.T >= min_cosine).sum(axis=1) for chunk in chunks)


class _SpanningForest:
    """Accumulates edges, periodically compacting them into a spanning forest."""

    def __init__(self) -> None:
        self._parts = [np.empty((2, 0), np.int64)]
        self._added = 0

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        self._parts.append(np.stack([left, right]))
        self._added += len(left)
        if self._added > PAIRS_PER_BATCH:
            self._parts, self._added = [self.edges()], 0

    def edges(self) -> np.ndarray:
        return np.stack(to_star_edges(*np.concatenate(self._parts, axis=1)))


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", left, right)


def _cosine_to_angle(cosine: float | np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosine, -1, 1))


def _normalize_vectors(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices, ids and unit vectors of valid rows, grouped by dimension."""
    dimensions = pc.list_value_length(table["embedding"]).fill_null(0).to_numpy()
    dimensions = dimensions * table["vec_id"].is_valid().to_numpy()
    for dimension in np.unique(dimensions[dimensions > 0]):
        row_idx = np.flatnonzero(dimensions == dimension)
        values = pc.list_flatten(table["embedding"].take(row_idx)).cast(pa.float64())
        vectors = values.fill_null(np.nan).to_numpy().reshape(-1, dimension)
        # Scale first to avoid overflow or underflow when squaring very large or small elements.
        scales = np.abs(vectors).max(axis=1)
        if (is_valid := np.isfinite(scales) & (scales > 0)).any():
            row_idx = row_idx[is_valid]
            vectors = vectors[is_valid] / scales[is_valid, None]
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield row_idx, table["vec_id"].take(row_idx).to_numpy(), vectors


def _build_shard(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    if not (batch_list := list(batches)):
        return
    for _, ids, vectors in _normalize_vectors(pa.Table.from_batches(batch_list)):
        order = np.random.default_rng(0).permutation(np.argsort(ids))
        graph, balls = build_graph(vectors[order].astype(np.float32))
        order = order[np.argsort(balls, kind="stable")]
        arrays = {"ids": ids[order], "vectors": vectors[order], "balls": np.sort(balls)}
        layers = {
            f"layer_{layer_idx}": layer for layer_idx, layer in enumerate(graph.layers)
        }
        yield [[vectors.shape[1]], [save_arrays(folder, arrays | layers)]]


def _search_shards(
    shards: list[tuple[int, str]],
    min_cosine: float,
    min_recall: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    if not (batch_list := list(batches)):
        return
    table = pa.Table.from_batches(batch_list)
    n_links = np.zeros(len(table), np.int64)
    recalls = np.ones(len(table))
    for row_idx, ids, vectors in _normalize_vectors(table):
        for address in (
            address for dimension, address in shards if dimension == vectors.shape[1]
        ):
            shard = Shard.of(**load_arrays(address))
            beam_width, recall = shard.audited_beam(vectors, min_cosine, min_recall)
            counts, (nodes, roots) = shard.links(vectors, min_cosine, beam_width, ids)
            n_links[row_idx] += counts
            recalls[row_idx] = np.minimum(recalls[row_idx], recall)
            yield [nodes, pa.nulls(len(nodes)), pa.nulls(len(nodes)), roots]
    # Exclude each vector's self-match.
    neighbor_counts = np.maximum(n_links - 1, 0)
    yield [
        table["vec_id"].combine_chunks(),
        neighbor_counts,
        recalls,
        pa.nulls(len(table)),
    ]
