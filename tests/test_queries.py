"""Test each built-in query against its DuckDB SQL, or against bounds when results can vary."""

import hashlib
import json
import math
from bisect import bisect_left, bisect_right
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, when

from rowkeeper import TableFolder
from rowkeeper.queries import (
    auditing_sql,
    catalog,
    estimates_sql,
    ingestion_sql,
    loading_sql,
    merging_sql,
    reconciliation_sql,
    upkeep_sql,
)
from rowkeeper.tables import HISTORY, PUBLISHED
from tests.support import assert_matches_sql, run_sql, values

QUERIES = catalog.all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
HISTORIES = {
    "load_backlog": loading_sql.BACKLOG_VERSIONS,
    "merge_history": merging_sql.MERGED_VERSIONS,
    "recover_unmerged_runs": upkeep_sql.RECOVERED_VERSIONS,
}


def of(*names):
    """Parametrize a test to run on the `result` of each named query."""
    return pytest.mark.parametrize("name", names)


@pytest.fixture(scope="module")
def running(spark, data_dir, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if "result" in item.fixturenames]
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name):
    return running[name].result()


@of(*STATEMENTS)
def test_query_matches_reference_sql(result, name, data_dir):
    assert_matches_sql(result, STATEMENTS[name], data_dir)


@of(*HISTORIES)
def test_history_appends_expected_versions_with_new_unique_ids(
    spark, result, name, data_dir
):
    max_id = TableFolder(spark, data_dir).read(HISTORY).selectExpr("max(id)").first()[0]
    existing_id = when(col("id") <= lit(max_id), col("id"))
    assert_matches_sql(result.withColumn("id", existing_id), HISTORIES[name], data_dir)
    ids = values(result, "id")
    assert len(ids) == len(set(ids))


@of("first_load")
def test_first_load_assigns_sequential_ids_from_one(result, data_dir):
    null_id_df = result.withColumn("id", expr("bigint(NULL)"))
    assert_matches_sql(null_id_df, loading_sql.FIRST_LOAD_VERSIONS, data_dir)
    ids = values(result, "id")
    assert ids == [(n + 1,) for n in range(len(ids))]


@of("load_run_log")
def test_run_log_records_counts_for_each_fetch(result, data_dir):
    deterministic_df = result.drop("finished_at", "message")
    assert_matches_sql(deterministic_df, loading_sql.BACKLOG_RUN_COUNTS, data_dir)
    assert result.filter(
        "message IS NULL OR (finished_at >= started_at) IS NOT TRUE"
    ).isEmpty()


def _read_responses_by_id(data_dir):
    rows = pq.read_table(f"{data_dir}/api_responses.parquet").to_pylist()
    return {row["response_id"]: row for row in rows}


@of("split_payload_records")
def test_split_records_match_source_payload(result, data_dir):
    responses = _read_responses_by_id(data_dir)
    assert_matches_sql(result.drop("record"), ingestion_sql.SPLIT_RECORD_KEYS, data_dir)
    for row in result.collect():
        assert (
            json.loads(row.record)
            == json.loads(responses[row.response_id]["body"])[row.pos]
        )


@of("profile_api_records")
def test_fetch_profile_reports_first_record_of_first_valid_response(result, data_dir):
    responses = _read_responses_by_id(data_dir)
    assert_matches_sql(
        result.drop("first_record"), ingestion_sql.FETCH_PROFILE_COUNTS, data_dir
    )
    first_records = {}
    for row in (
        run_sql(ingestion_sql.CHECK_RESPONSES, data_dir)
        .sort_by("response_id")
        .to_pylist()
    ):
        if row["verdict"] == "ok":
            record = json.loads(responses[row["response_id"]]["body"])[0]
            first_records.setdefault((row["run_id"], row["dataset"]), record)
    for row in result.collect():
        assert json.loads(row.first_record or "null") == first_records.get(
            (row.run_id, row.dataset)
        )


@of("table_inventory")
def test_inventory_reports_sizes_and_keys(result, data_dir):
    deterministic_df = result.drop("size_bytes")
    assert_matches_sql(
        deterministic_df, auditing_sql.INVENTORY_COUNTS_AND_KEYS, data_dir
    )
    assert result.filter("row_count > 0 AND size_bytes <= 0").isEmpty()


@of("table_fingerprints")
def test_fingerprints_match_iff_rows_match(result, data_dir):
    rows = result.collect()
    actual = {(row.side, row.table_name): row for row in rows}
    assert len(rows) == len(actual) == 12
    for table in run_sql(reconciliation_sql.RECONCILE_TABLES, data_dir).to_pylist():
        source = actual["source", table["table_name"]]
        target = actual["target", table["table_name"]]
        assert (source.row_count, target.row_count) == (
            table["source_count"],
            table["target_count"],
        )
        assert (source.fingerprint == target.fingerprint) == (
            table["hash_status"] == "PASS"
        )
        assert len(bytes.fromhex(source.fingerprint)) == 32


@of("key_range_digests")
def test_range_digests_can_be_recomputed_without_spark(result, data_dir):
    encoder = json.JSONEncoder(
        ensure_ascii=False,
        sort_keys=True,
        separators=(",", ":"),
        default=lambda t: t.isoformat(),
    )
    expected = []
    for table in PUBLISHED:
        sorted_rows = (
            pq.read_table(f"{data_dir}/{table.name}.parquet")
            .sort_by(table.key)
            .to_pylist()
        )
        for range_start, rows in groupby(
            sorted_rows, lambda row, key=table.key: row[key] // 1000 * 1000
        ):
            lines = [encoder.encode(row) + "\n" for row in rows]
            digest = hashlib.sha256("".join(lines).encode()).hexdigest()
            expected.append((table.name, range_start, len(lines), digest))
    assert values(result) == sorted(expected)


def _query_tuples(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


@of("approx_column_profile")
def test_approx_column_profile_is_within_tolerance(result, data_dir):
    profile = values(result)
    exact = sorted(_query_tuples(estimates_sql.EXACT_COLUMN_PROFILE, data_dir))
    assert [row[:-1] for row in profile] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, distinct_count) in zip(profile, exact):
        assert abs(estimate - distinct_count) <= (
            max(0.05 * distinct_count, 2) if distinct_count else 0
        )


@of("approx_key_split_points")
def test_split_points_are_existing_keys_that_partition_evenly(result, data_dir):
    keys = dict(_query_tuples(estimates_sql.SORTED_KEYS, data_dir))
    split_points = values(result)
    assert [row[:2] for row in split_points] == [
        (t, n) for t in sorted(keys) for n in range(1, 16)
    ]
    for table, split_no, boundary, count in split_points:
        assert count == len(keys[table]) and boundary in keys[table]
        assert (
            abs(bisect_right(keys[table], boundary) - count * split_no / 16)
            <= 0.005 * count + 1
        )


@of("approx_hot_keys")
def test_detects_all_hot_keys_and_excludes_infrequent_keys(result, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in _query_tuples(estimates_sql.KEY_FREQUENCIES, data_dir)
    }
    hot_keys = {row[:2]: row[2:] for row in values(result)}
    assert {
        key for key, (count, total) in exact.items() if count >= total / 100
    } <= hot_keys.keys()
    for key, (estimate, table_rows) in hot_keys.items():
        count, total = exact[key]
        assert (
            table_rows == total
            and count >= total / 200
            and abs(estimate - count) <= total / 200
        )


@of("approx_lag_percentiles")
def test_lag_percentiles_are_observed_values_within_rank_tolerance(result, data_dir):
    lags = dict(_query_tuples(estimates_sql.SORTED_LAGS, data_dir))
    percentiles = values(result)
    assert [row[:2] for row in percentiles] == [
        (t, pct) for t in sorted(lags) for pct in (50, 95, 99)
    ]
    for table, pct, lag, count in percentiles:
        ranks = range(
            bisect_left(lags[table], lag) + 1, bisect_right(lags[table], lag) + 1
        )
        assert count == len(lags[table])
        assert any(abs(rank - count * pct / 100) <= 0.002 * count + 1 for rank in ranks)


@of("sampled_reconciliation")
def test_sampled_drift_is_within_tolerance(result, data_dir):
    sampled = values(result)
    exact = sorted(_query_tuples(estimates_sql.DRIFTED_KEY_COUNTS, data_dir))
    assert [row[0] for row in sampled] == [row[0] for row in exact]
    for (_, sample_size, sample_drift_count, estimate), (
        _,
        key_count,
        drift_count,
    ) in zip(sampled, exact):
        assert abs(sample_size - key_count / 10) <= 1.5 * math.sqrt(key_count) + 2
        assert sample_drift_count <= drift_count and estimate == 10 * sample_drift_count
        assert abs(estimate - drift_count) <= 15 * math.sqrt(drift_count) + 30


@of("post_change_forecast")
def test_forecast_scores_every_known_post(result, data_dir):
    assert_matches_sql(
        result.drop("probability"), estimates_sql.FORECAST_OUTCOMES, data_dir
    )
    assert result.filter("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
