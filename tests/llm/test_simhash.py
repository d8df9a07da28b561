"""Tests for SimHash groups, Hamming search and connected components against brute force."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from rowkeeper.llm import joins, queries, simhash
from rowkeeper.llm.components import connected_components
from rowkeeper.runtime import ScratchSpace
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    sample,
    find_connected_components,
    table,
)
from tests.support import sample_dir, settings, values


def fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    ]
    roots = find_connected_components(fingerprints, edges)
    members = {}
    for (doc_id, _), value in zip(rows, fingerprints):
        members.setdefault(roots[value], set()).add(doc_id)
    return Counter(
        (doc_id, value, min(members[roots[value]] - {None}, default=None))
        for (doc_id, _), value in zip(rows, fingerprints)
    )


def test_sample_groups_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in sample("documents")]
    actual = values(queries.simhash_groups(spark, sample_dir("sf0.01")))
    assert all(re.fullmatch("[0-9a-f]{16}", hex_hash) for _, hex_hash, _ in actual)
    assert Counter(
        (a, int(hex_hash, 16), b) for a, hex_hash, b in actual
    ) == expected_groups(rows)


def test_edge_case_rows_match_brute_force_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    long_text = prose(70_000, 1)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, long_text + " more", "two words"]),
        (3, "one"),
    ]
    rows += [(None, "one"), (None, "without any id"), (-5, "ONE")]
    actual = values(
        simhash.find_near_duplicates(
            documents(spark, rows, "fingerprint", "component_id")
        )
    )
    assert Counter(
        (a, value % 2**64, b) for a, value, b in actual
    ) == expected_groups(rows)


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, -1])
def test_deduplication_keeps_one_row_per_group(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rows = [(2, "a b c"), (1, "A b c"), (1, "A b c"), (1, "other")]
    rows += [(None, "no id"), (4, None), (5, "")]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, rows, "fingerprint", "first")
    )
    assert deduped_df.columns == ["doc_id", "text", "fingerprint", "first"]
    expected = [(None, "no id"), (1, "A b c"), (1, "other"), (4, None)]
    assert values(deduped_df, "doc_id", "text") == expected


def test_duplicates_are_partially_aggregated_before_text_shuffle(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    documents(spark, [(1, "a b c"), *[(2, "A b c")] * 500]).write.parquet(
        f"{tmp_path}/docs"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = simhash.drop_near_duplicates(
            spark.read.parquet(f"{tmp_path}/docs")
        )
        plan = deduped_df._jdf.queryExecution().executedPlan().toString()
        assert values(deduped_df) == [(1, "a b c")]
    assert "partial_first(text" in plan and plan.count("Exchange") == 2


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(0, 256), (2, 4), (3, 256), (4, 8)]
)
def test_finds_all_hamming_pairs_with_skewed_buckets(spark, max_distance, max_bucket):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    unsigned = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for centre in centres * 100
    }
    signed = [(value - (value >> 63 << 64),) for value in unsigned]
    with ScratchSpace(spark) as scratch:
        fingerprints_df = table(spark, signed, {"fingerprint": pa.int64()})
        actual = values(
            simhash.find_hamming_pairs(
                fingerprints_df, scratch, max_distance, max_bucket
            ).distinct()
        )
    assert {frozenset((a % 2**64, b % 2**64)) for a, b in actual} == {
        frozenset((a, b))
        for a, b in combinations(unsigned, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_merges_connected_components_across_tasks(spark):
    rng = random.Random(0)
    path = rng.sample(range(-500, 500), 60)
    edges = [*zip(path, path[1:]), *((5000, n) for n in range(1000, 1200))]
    edges += [(7000, 7001), (7001, 7000)]
    with ScratchSpace(spark) as scratch:
        edges_df = table(spark, edges, {"a": pa.int64(), "b": pa.int64()})
        actual = values(connected_components(edges_df, scratch, edges_per_task=100))
    assert actual == sorted(
        find_connected_components({n for edge in edges for n in edge}, edges).items()
    )
