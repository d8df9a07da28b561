"""Tests that compare range-sliced ordering with standard window functions."""

import pytest
from pyspark.sql import Row

from rowkeeper.operators import history
from rowkeeper.operators.changes import with_truncate_bounds
from rowkeeper.operators.ordering import KeyOrder, row_numbers
from tests.support import values

ROW_COUNT = 90_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows have post_id 7, most with the same timestamp."""
    return spark.range(ROW_COUNT).selectExpr(
        f"(id * 7919) % {ROW_COUNT} AS id",
        "if(id % 3 = 0, 7, id % 5000) AS post_id",
        "if(id % 5 = 0, id % 11, 3) AS valid_from_epoch_ms",
        "id % 2 = 0 AS is_current",
    )


def test_only_hot_key_is_split(skewed):
    split_points = KeyOrder.of(skewed, ["post_id"], history.VERSION_ORDER).cuts
    assert len(split_points) >= 6 and {point.post_id for point in split_points} == {7}


def test_hot_key_validity_intervals_match_standard_window(skewed):
    over_clause = "OVER (PARTITION BY post_id ORDER BY valid_from_epoch_ms, id)"
    expected_df = skewed.selectExpr(
        "id", f"row_number() {over_clause}", f"lead(valid_from_epoch_ms) {over_clause}"
    )
    actual_df = history.with_validity_intervals(skewed, "post_id").select(
        "id", "version_no", "valid_to_epoch_ms"
    )
    assert actual_df.count() == ROW_COUNT and expected_df.exceptAll(actual_df).isEmpty()


def test_scan_result_is_independent_of_split_points(spark):
    df = spark.range(120).selectExpr(
        "string(id % 3) k", "id", "if(id % 17 = 0, id, NULL) rare"
    )
    boundaries = [
        ("0", -5),
        *(("1", n) for n in range(0, 120, 7)),
        ("2", 60),
        ("2", 60),
        ("9", 0),
    ]
    split_points = tuple(Row(k=key, id=boundary) for key, boundary in boundaries)
    scan_kwargs = {
        "number": "n",
        "previous": {"p": "rare", "q": "id"},
        "following": {"f": "rare"},
    }
    expected_df, actual_df = (
        KeyOrder(("k",), ("id",), p).scan(df, **scan_kwargs) for p in ((), split_points)
    )
    assert expected_df.dtypes == actual_df.dtypes and values(expected_df) == values(
        actual_df
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_row_numbers_are_contiguous_for_any_partitioning(skewed, partitions):
    df = skewed.repartition(partitions).selectExpr(
        "id", "id * id * id - 1000000 AS sparse"
    )
    numbered_df = df.withColumn("n", row_numbers(df, ["sparse"], first=2**40))
    assert numbered_df.filter(f"n = id + {2**40}").count() == ROW_COUNT


def test_truncate_bounds_match_above_and_below_inline_limit(spark):
    changes_df = spark.range(-50, 250).selectExpr(
        "id AS seq", "string(id % 4) AS table_name", "if(id % 14 = 0, 'T', 'U') AS op"
    )
    updates_df = changes_df.filter("op != 'T'").selectExpr("*", "7L AS row_key")
    inlined, ordered = (
        values(with_truncate_bounds(updates_df, changes_df, limit))
        for limit in (100, 3)
    )
    assert inlined == ordered
    assert (32, "0", "U", 7, 28, 56) in inlined and (
        33,
        "1",
        "U",
        7,
        None,
        None,
    ) in inlined
