"""Tests that the change forecast is predictive and has no data leakage past its cutoff."""

import pytest

from rowkeeper import TableFolder
from rowkeeper.functions.times import MILLIS_PER_DAY
from rowkeeper.plans.forecast import backtest
from rowkeeper.queries.estimates import post_change_forecast
from rowkeeper.tables import HISTORY
from tests.support import sample_dir, values


def test_scores_do_not_depend_on_data_after_cutoff(spark):
    history_df = (
        TableFolder(spark, sample_dir("sf0.01")).read(HISTORY).drop("is_current")
    )
    end_ms = history_df.selectExpr("max(valid_from_epoch_ms)").first()[0]
    cutoff_ms = end_ms - 14 * MILLIS_PER_DAY
    altered_df = history_df.where(
        f"valid_from_epoch_ms <= {cutoff_ms} OR valid_from_epoch_ms = {end_ms}"
    )
    original = backtest(history_df, "post_id")
    altered = backtest(altered_df, "post_id")
    scores = [
        dict(values(result.scores, "post_id", "probability"))
        for result in (original, altered)
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert original.model_quality > original.baseline_quality > 0.5


def test_forecast_beats_recent_versions_baseline_on_holdout(spark):
    scores = post_change_forecast(spark, sample_dir("sf0.1")).toPandas()
    num_changed = scores.changed.sum()
    num_unchanged = (~scores.changed).sum()

    def compute_auc(score):
        u_statistic = (
            score.rank()[scores.changed].sum() - num_changed * (num_changed + 1) / 2
        )
        return u_statistic / num_changed / num_unchanged

    assert min(num_changed, num_unchanged) >= 200
    assert compute_auc(scores.probability) > compute_auc(scores.recent_versions)


def test_model_trains_on_history_shorter_than_two_periods(spark):
    history_df = TableFolder(spark, sample_dir("sf0.1")).read(HISTORY)
    end_ms = history_df.selectExpr("max(valid_from_epoch_ms)").first()[0]
    recent_df = history_df.where(
        f"valid_from_epoch_ms > {end_ms - 27 * MILLIS_PER_DAY}"
    )
    result = backtest(recent_df, "post_id")
    predicted_rate, actual_rate = result.scores.selectExpr(
        "avg(probability)", "avg(int(changed))"
    ).first()
    assert predicted_rate == pytest.approx(actual_rate, abs=0.12)
    assert result.model_quality > result.baseline_quality - 0.02


def test_small_training_set_still_affects_scores(spark):
    history_df = TableFolder(spark, sample_dir("sf0.001")).read(HISTORY)
    cutoff_ms = (
        history_df.selectExpr("max(valid_from_epoch_ms)").first()[0]
        - 14 * MILLIS_PER_DAY
    )
    # Add posts that all change just before the cutoff, leaving existing posts' history intact.
    synthetic_df = history_df.selectExpr(
        "-1 - post_id AS post_id", f"explode(array(valid_from_epoch_ms, {cutoff_ms}))"
    )
    original_df = history_df.select("post_id", "valid_from_epoch_ms")
    before, after = (
        dict(values(backtest(df, "post_id").scores, "post_id", "probability"))
        for df in (original_df, original_df.union(synthetic_df))
    )
    assert sum(after[post_id] - before[post_id] for post_id in before) > 0.1 * len(
        before
    )
