"""Tests for the physical plan properties that let jobs scale to large tables."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from rowkeeper import TableFolder
from rowkeeper.operators import enrich, merge
from rowkeeper.operators.keyed import Patch, last_per_key
from rowkeeper.operators.skew import find_hot_key_salts
from rowkeeper.queries import enrichment, ingestion, merging, reconciliation, versions
from rowkeeper.tables import HISTORY, STAGE
from tests.support import sample_dir, settings

# Simulate cluster-scale plans on small data: disable auto-broadcast and lower the AQE thresholds.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}
ROW_COUNT = 90_000
HOT_KEY_EXPR = "if(id % 3 = 0, 7, id)"


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def _rows(spark, *columns):
    return spark.range(0, ROW_COUNT, 1, 8).selectExpr(
        "id", *columns, "sha(string(id)) AS body"
    )


def test_skewed_joins_have_balanced_partitions_without_aqe(spark):
    posts_df = _rows(spark, f"{HOT_KEY_EXPR} AS user_id", "'' AS title")
    users_df = _rows(spark, "'' AS name", "'' AS email").drop("body")
    comments_df = _rows(spark, f"{HOT_KEY_EXPR} AS post_id")
    history_df = comments_df.selectExpr("*", "body AS row_hash", "true AS is_current")
    actions_df = users_df.selectExpr(
        "id AS post_id", "'new' AS row_hash", "1 AS versions_closed"
    )
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        for joined_df, expected_count in (
            (
                enrich.enrich_posts(
                    posts_df, users_df, enrich.comment_counts(comments_df)
                ),
                ROW_COUNT,
            ),
            (
                enrich.find_orphans(posts_df, users_df.filter("id != 7"), comments_df),
                2 * (ROW_COUNT // 3 + 1),
            ),
            (merge.close_versions(history_df, actions_df, "post_id"), ROW_COUNT),
        ):
            counts_df = (
                joined_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            partition_sizes = [size for _, size in counts_df.collect()]
            assert (
                sum(partition_sizes) == expected_count
                and max(partition_sizes) < expected_count / 10
            )


def test_patch_on_hot_key_uses_aqe_skew_join(spark, plan):
    target_df = _rows(spark, f"{HOT_KEY_EXPR} AS key")
    with settings(spark, LARGE_TABLE_SETTINGS):
        patched_df = Patch(drop=_rows(spark, "id * 2 AS key").select("key")).apply(
            target_df
        )
        patched_df.collect()
        assert "skew=true" in plan(patched_df)


def test_last_per_key_uses_partial_aggregation_before_shuffle(spark, plan):
    latest_df = last_per_key(_rows(spark, f"{HOT_KEY_EXPR} AS key"), ["key"], ["id"])
    assert re.search(r"Exchange.*partial_max_by", plan(latest_df), re.DOTALL)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.flatten_users,
        ingestion.check_record_values,
        ingestion.check_nested_objects,
    ],
)
def test_json_is_preprocessed_once_without_python_udfs(spark, plan, query):
    physical_plan = plan(query(spark, sample_dir("sf0.001")))
    assert physical_plan.count("regexp_replace(body") == 1
    assert physical_plan.count("from_json(StructField(~id") <= 1
    assert "Python" not in physical_plan and "Arrow" not in physical_plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (merging.select_run, "EqualTo(load_run_id"),
        (versions.snapshot_as_of, "LessThanOrEqual(valid_from_epoch_ms"),
        (ingestion.map_posts, "EqualTo(dataset,posts)"),
        (enrichment.child_counts, "ReadSchema: struct<post_id:bigint>"),
    ],
)
def test_filters_and_projections_are_pushed_down(spark, plan, query, pushed):
    assert pushed in plan(query(spark, sample_dir("sf0.001")), "formatted")


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.row_level_diff,
        reconciliation.reconcile_after_catch_up,
        merging.load_metrics,
    ],
)
def test_comparisons_do_not_shuffle_text_columns(spark, plan, query):
    physical_plan = plan(query(spark, sample_dir("sf0.001")), "formatted")
    shuffle_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", physical_plan)
    assert shuffle_inputs and not any(
        re.search("body|title", columns) for columns in shuffle_inputs
    )


def test_merge_shuffles_text_of_new_rows_once(spark, plan):
    tables = TableFolder(spark, sample_dir("sf0.001"))
    batch_df = tables.read(STAGE)
    history_df = tables.read(HISTORY)
    actions_df = merge.merge_actions(batch_df, "post_id", history=history_df)
    version_ids = merge.version_ids(actions_df, "post_id", 1, count=1)
    with settings(spark, LARGE_TABLE_SETTINGS):
        for patch in (
            merge.snapshot_patch(batch_df, actions_df, "post_id"),
            merge.history_patch(
                history_df.limit(0), batch_df, actions_df, "post_id", version_ids
            ),
        ):
            shuffle_inputs = re.findall(
                r"Exchange\nInput \[\d+\]: (.*)", plan(patch.add, "formatted")
            )
            assert sum("body" in columns for columns in shuffle_inputs) == 1


def test_key_with_high_count_but_low_share_is_salted(spark):
    df = spark.range(5_000_000).selectExpr("if(id % 160 = 0, 7, id % 1000 + 10) AS key")
    assert list(find_hot_key_salts(df, "key")) == [7]


def test_salted_patch_has_balanced_partitions_without_aqe(spark):
    target_df = _rows(spark, f"{HOT_KEY_EXPR} AS key")
    deletes_df = _rows(spark, "id * 2 AS key").select("key")
    with settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.adaptive.enabled": "false"}
    ):
        patched_df = Patch(deletes_df, hot=find_hot_key_salts(target_df, "key")).apply(
            target_df
        )
        partition_sizes = [
            size
            for _, size in patched_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == ROW_COUNT * 2 / 3
        and max(partition_sizes) < ROW_COUNT / 10
    )
