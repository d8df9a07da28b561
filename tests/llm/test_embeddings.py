"""Tests for HNSW near-duplicate search against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa

from rowkeeper.llm import hnsw
from rowkeeper.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    Shard,
    find_near_duplicate_vectors,
)
from tests.llm.corpus import find_connected_components, table
from tests.support import values

TYPES = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_shard(vectors):
    graph, cluster_ids = hnsw.build_graph(vectors.astype(np.float32))
    order = np.argsort(cluster_ids, kind="stable")
    layers = {str(level): layer for level, layer in enumerate(graph.layers)}
    return Shard.of(order, vectors[order], cluster_ids[order], **layers)


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)

    def perturb(centres, distance):
        return normalize(
            centres + distance * normalize(rng.standard_normal(centres.shape))
        )

    base = normalize(rng.standard_normal((2000, 32)))
    # Pairs on both sides of the threshold, exact duplicates, a tight cluster and a loose cluster.
    clusters = [
        perturb(base[:300], 0.48),
        base[[300] * 200],
        perturb(base[[301] * 500], 0.05),
    ]
    vectors = rng.permutation(
        np.concatenate([base, *clusters, perturb(base[[302] * 400], 0.33)])
    )
    is_link = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    ground_truth = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(is_link)).tolist()
    )

    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), TYPES)
    )
    ids, link_counts, components, is_kept = np.array(
        values(result_df, *RESULT_COLUMNS)
    ).T
    true_counts = is_link.sum(axis=1)
    true_components = np.array(list(ground_truth.values()))
    assert (link_counts <= true_counts).all() and (
        true_components[components] == true_components
    ).all()
    assert np.mean(link_counts[true_counts > 0] / true_counts[true_counts > 0]) >= 0.98
    assert np.mean(link_counts[true_counts == 1]) >= 0.95
    assert np.mean(components == true_components) >= 0.995
    assert (is_kept == (ids == components)).all()


def test_audit_widens_beam_to_reach_high_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    vectors = normalize(rng.standard_normal((6000, 64)))
    shard = make_shard(vectors)
    # The initial beam is too narrow to find neighbours reliably at this distance.
    queries = normalize(vectors[:500] + 0.17 * rng.standard_normal((500, 64)))
    beam_width, recall = shard.audited_beam(vectors[:50], 0.55, min_recall=0.99)
    assert beam_width > INITIAL_BEAM_WIDTH and recall >= 0.99
    initial_hits, tuned_hits = (
        shard.links(queries, 0.55, width)[0].sum()
        for width in (INITIAL_BEAM_WIDTH, beam_width)
    )
    assert (
        initial_hits < tuned_hits
        and tuned_hits >= 0.98 * (queries @ vectors.T >= 0.55).sum()
    )


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0])]
    rows += [
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (12, [0.89, 0.46]),
        (13, [1.0, 0.0, 0.0]),
    ]
    rows += [
        (14, [-1.0, 0.0]),
        (14, [-1.0, 0.0]),
        (15, [2.0]),
        (16, [3.0]),
        (17, [-1.0]),
    ]
    result_df = find_near_duplicate_vectors(
        table(spark, rows, TYPES, "n_links", "root")
    )
    assert values(result_df, *RESULT_COLUMNS) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))),
        *[(10, 1, 10, True), (11, 1, 10, False), (12, 0, 12, True), (13, 0, 13, True)],
        *[(14, 1, 14, True), (14, 1, 14, True)],
        *[(15, 1, 15, True), (16, 1, 15, False), (17, 0, 17, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(table(spark, [], TYPES)).count() == 0
