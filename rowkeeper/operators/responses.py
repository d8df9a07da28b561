"""Validate landed API responses, group them by fetch and extract their records.

A response is *valid* if its status is below 400 and its body is a non-empty strict JSON array of
objects. Rows with the same `response_id` are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowkeeper.functions import json_text
from rowkeeper.functions.literals import quoted, quoted_list
from rowkeeper.operators.runs import Run, collect_sorted_runs, select_run
from rowkeeper.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from rowkeeper.schema import Dataset

# Records are ordered by fetch, then by response, then by position within the response.
RECORD_ORDER = ("time_us", "run_id", "response_id", "pos")

_VERDICT = f"""CASE
    WHEN http_status IS NULL THEN 'transport_error'
    WHEN http_status >= 400 THEN 'http_error'
    WHEN elements IS NULL THEN if({json_text.is_json("body")}, 'not_a_list', 'invalid_json')
    WHEN size(elements) = 0 THEN 'empty_list'
    WHEN NOT forall(elements, e -> {json_text.is_object("e")}) THEN 'non_object_element'
    ELSE 'ok' END"""


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by `response_id`."""
    return responses.dropDuplicates(["response_id"])


def filter_by_datasets(df: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Filter responses or records to the given datasets."""
    return df.filter(
        f"dataset IN ({quoted_list(dataset.name for dataset in datasets)})"
    )


def required_keys_sql(datasets: Sequence[Dataset]) -> str:
    """Build SQL for the top-level keys required by a row's dataset."""
    cases = (
        f"WHEN {quoted(d.name)} THEN array({quoted_list(d.objects[''])})"
        for d in datasets
    )
    return f"CASE dataset {' '.join(cases)} END"


def fetch_times(responses: DataFrame) -> DataFrame:
    """Return each fetch's earliest response time as `time_us`, in epoch microseconds."""
    return responses.groupBy("run_id").agg(
        expr("unix_micros(min(fetched_at)) AS time_us")
    )


def list_fetches(responses: DataFrame) -> list[Run]:
    """List the fetches as runs to process, oldest first."""
    return collect_sorted_runs(fetch_times(responses))


def filter_by_fetch(responses: DataFrame, fetch: Run) -> DataFrame:
    """Filter responses to one fetch and add its `time_us`."""
    return select_run(responses, "run_id", fetch.id).selectExpr(
        "*", f"{fetch.time_us:d}L time_us"
    )


def with_fetch_time(
    responses: DataFrame, broadcast_limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add each response's fetch time as `time_us`, unless the column already exists."""
    if "time_us" in responses.columns:
        return responses
    spark = responses.sparkSession
    times = fetch_times(responses)
    if (broadcast_times := broadcast_if_small(times, broadcast_limit)) is not None:
        return responses.join(broadcast_times, "run_id")
    # All responses in a fetch share one run id, so salt the join key to avoid skew.
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replicated = times.selectExpr("*", f"explode(sequence(0, {num_salts - 1})) AS salt")
    salted = responses.selectExpr("*", f"pmod(hash(response_id), {num_salts}) AS salt")
    return salted.join(replicated, ["run_id", "salt"]).drop("salt")


def evaluate_once(expression: str) -> str:
    """Wrap an expensive SQL expression so Spark does not inline it into downstream filters."""
    return f"explode(array({expression}))"


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add `elements` (the tagged elements of an array body) and `verdict` (validation result)."""
    elements = evaluate_once(
        f"if(http_status < 400, {json_text.parse_array_elements('body')}, NULL)"
    )
    parsed = responses.selectExpr("*", f"{elements} AS elements")
    return parsed.selectExpr("*", f"{_VERDICT} AS verdict")


def explode_records(responses: DataFrame, keep_unsound: bool = False) -> DataFrame:
    """Explode valid responses into one row per element, with its `pos` and tagged JSON `record`.

    With `keep_unsound`, each invalid response is kept as one row with a null `record`, its
    `verdict` and its `unsound_body`. Other columns pass through, except for `body`.
    """
    passthrough_cols = [f"`{name}`" for name in responses.columns if name != "body"]
    validated = with_verdict(responses).selectExpr(
        *passthrough_cols,
        "verdict",
        "if(verdict = 'ok', NULL, body) AS unsound_body",
        "if(verdict = 'ok', elements, NULL) AS records",
    )
    exploded = validated.selectExpr(
        *passthrough_cols,
        "verdict",
        "unsound_body",
        "posexplode_outer(records) AS (pos, record)",
    )
    return (
        exploded
        if keep_unsound
        else exploded.filter("pos IS NOT NULL").drop("verdict", "unsound_body")
    )


def check_responses(responses: DataFrame) -> DataFrame:
    """Return each response's validation result and, for array bodies, its element count."""
    results = with_verdict(responses).selectExpr(
        "response_id",
        "run_id",
        "dataset",
        "verdict",
        "array_size(elements) AS element_count",
    )
    return results.distinct()


def split_records(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return each record of the given datasets as plain JSON, with its position and sorted keys."""
    return explode_records(
        deduplicate_responses(filter_by_datasets(responses, datasets))
    ).selectExpr(
        "response_id",
        "pos",
        "run_id",
        "dataset",
        f"array_join({json_text.key_names('record')}, ',') AS key_names",
        f"{json_text.untag_literals('record')} AS record",
    )


def profile_fetches(responses: DataFrame) -> DataFrame:
    """Report response counts, record counts and the first record for each fetch and dataset."""
    summaries = with_verdict(responses).selectExpr(
        "response_id",
        "run_id",
        "dataset",
        "if(verdict = 'ok', size(elements), 0) AS records",
        "if(verdict = 'ok', elements[0], NULL) AS record",
    )
    totals = (
        summaries.distinct()
        .groupBy("run_id", "dataset")
        .agg(
            expr("count(*) AS response_count"),
            expr("count(record) AS sound_responses"),
            expr("sum(records) AS record_count"),
            expr("min_by(record, if(records > 0, response_id, NULL)) AS record"),
        )
    )
    return totals.selectExpr(
        "* EXCEPT (record)",
        f"array_join({json_text.key_names('record')}, ',') AS first_keys",
        f"{json_text.untag_literals('record')} AS first_record",
    )


def key_drift(responses: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Count records by fetch, dataset, top-level key and JSON type to show schema drift."""
    # Most records share a handful of schemas, so aggregate by schema before exploding the keys.
    schema_counts = (
        explode_records(deduplicate_responses(filter_by_datasets(responses, datasets)))
        .groupBy(
            "run_id",
            "dataset",
            expr(f"{json_text.get_member_types('record')} AS shape"),
        )
        .agg(expr("count(*) AS records"))
    )
    last_member_per_key = """if(
        size(array_distinct(shape.key_name)) = size(shape),
        shape,
        filter(shape, (member, place) ->
            NOT array_contains(slice(shape.key_name, place + 2, size(shape)), member.key_name)))"""
    key_counts = (
        schema_counts.selectExpr(
            "run_id", "dataset", "records", f"inline({last_member_per_key})"
        )
        .groupBy("run_id", "dataset", "key_name", "json_type")
        .agg(expr("sum(records) AS record_count"))
    )
    totals = schema_counts.groupBy("run_id", "dataset").agg(
        expr("sum(records) AS dataset_records")
    )
    return key_counts.join(totals, ["run_id", "dataset"]).selectExpr(
        "*", f"array_contains({required_keys_sql(datasets)}, key_name) AS is_required"
    )
