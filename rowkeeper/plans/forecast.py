"""Backtest the change forecast: train on earlier history and evaluate on the latest period."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowkeeper.functions.times import MILLIS_PER_DAY
from rowkeeper.operators import forecast
from rowkeeper.runtime import run_concurrently, new_work_path, write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Per-key scores, with the AUC of the model and of a baseline that counts recent versions.

    Both AUCs are None unless the test set contains both changed and unchanged keys.
    """

    scores: DataFrame
    model_quality: float | None
    baseline_quality: float | None


def backtest(history_df: DataFrame, key: str, days: int = 14) -> Backtest:
    """Score every key as of `days` before the history ends, using only rows up to that cutoff.

    The model is trained on changes in the period ending at the cutoff, or in the second half of
    the pre-cutoff history if that is shorter.
    """
    spark = history_df.sparkSession
    period_ms = days * MILLIS_PER_DAY
    bound_exprs = (f"coalesce({agg}(valid_from_epoch_ms), 0)" for agg in ("min", "max"))
    start_ms, end_ms = history_df.selectExpr(*bound_exprs).first()
    cutoff = end_ms - period_ms
    available_ms = max(cutoff - start_ms, 2)
    horizon_ms = min(period_ms, available_ms // 2)
    windows = [
        forecast.ObservationWindow(
            cutoff - horizon_ms, min(period_ms, available_ms - horizon_ms), horizon_ms
        ),
        forecast.ObservationWindow(cutoff, min(period_ms, available_ms), period_ms),
    ]
    is_training = f"cutoff < {cutoff}"
    is_test = f"cutoff = {cutoff}"
    minority_count_expr = (
        f"least(count_if({is_test} AND changed), count_if({is_test} AND NOT changed))"
    )
    observations = write_table(
        forecast.build_observations(history_df, key, windows, period_ms),
        new_work_path(spark, "forecast"),
        metrics={"rarer_in_test": minority_count_expr},
    )
    probability_expr = forecast.fit_change_model(observations.rows.filter(is_training))
    scores_df = observations.rows.filter(is_test).selectExpr(
        key, "recent_versions", "changed", f"{probability_expr} AS probability"
    )
    aucs = [None, None]
    if observations.metrics["rarer_in_test"]:
        aucs = run_concurrently(
            spark,
            lambda: forecast.compute_auc(scores_df, "probability"),
            lambda: forecast.compute_auc(scores_df, "recent_versions"),
        )
    log.info("forecast quality: model %s, baseline %s", *aucs)
    return Backtest(scores_df, *aucs)
