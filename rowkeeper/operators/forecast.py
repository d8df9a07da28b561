"""Predict which keys in a version history will change soon, so they can be refreshed first."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, ln

from rowkeeper.functions.literals import literal_rows

# A key's recent and lifetime change rates (versions per period, log-scaled). `span` is the fraction
# of a period that the history covers before the cutoff, which is 1 unless the history is short.
FEATURES = (
    "log1p(recent_versions / span)",
    "ln((known_versions - 0.5D) / (age + span))",
)

# Two pseudo-observations form a weak prior: inactive keys rarely change, and active keys often do.
# This keeps coefficients finite when all real labels are equal, and real data quickly outweighs it.
PRIOR_EXAMPLES = [
    {
        "recent_versions": 0,
        "known_versions": 1,
        "age": 2,
        "span": 1,
        "horizon": 1,
        "label": 0.2,
    },
    {
        "recent_versions": 3,
        "known_versions": 7,
        "age": 2,
        "span": 1,
        "horizon": 1,
        "label": 0.8,
    },
]


class ObservationWindow(NamedTuple):
    """A cutoff in epoch milliseconds, with its lookback span and forecast horizon."""

    cutoff: int
    span_ms: int
    horizon_ms: int


def build_observations(
    history: DataFrame, key: str, windows: list[ObservationWindow], period_ms: int
) -> DataFrame:
    """Compute features at the cutoff per key and window, and whether it `changed` in the horizon."""
    ts_col = "valid_from_epoch_ms"
    windows_sql = ", ".join(
        "struct({:d}L, {:d}L, {:d}L)".format(*window) for window in windows
    )
    return (
        history.selectExpr(
            key,
            ts_col,
            f"inline(array({windows_sql})) AS (cutoff, span_ms, horizon_ms)",
        )
        .groupBy(key, *ObservationWindow._fields)
        .agg(
            expr(f"count_if({ts_col} <= cutoff) AS known_versions"),
            expr(
                f"count_if({ts_col} <= cutoff AND {ts_col} > cutoff - {period_ms}) recent_versions"
            ),
            expr(f"(cutoff - min({ts_col})) / {period_ms} AS age"),
            expr(f"span_ms / {period_ms} AS span"),
            expr(f"horizon_ms / {period_ms} AS horizon"),
            expr(
                f"bool_or({ts_col} > cutoff AND {ts_col} <= cutoff + horizon_ms) AS changed"
            ),
        )
        .filter("known_versions > 0")
    )


def fit_change_model(training_df: DataFrame) -> str:
    """Fit a logistic regression on zero or more `build_observations` rows and return it as SQL.

    It gives the probability of a change within a full period, even if training horizons were shorter.
    """
    ddl = ", ".join(f"{name} double" for name in PRIOR_EXAMPLES[0])
    prior = literal_rows(training_df.sparkSession, PRIOR_EXAMPLES, ddl)
    observed = training_df.withColumn("label", expr("double(changed)")).select(
        *prior.columns
    )
    examples = prior.union(observed).select(
        array_to_vector(expr(f"array({', '.join(FEATURES)})")).alias("features"),
        "label",
        ln("horizon").alias("offset"),
    )
    model = GeneralizedLinearRegression(
        family="binomial", offsetCol="offset", regParam=1e-3, tol=1e-2
    ).fit(examples)
    terms = (
        f"{float(w)!r}D * {feature}" for w, feature in zip(model.coefficients, FEATURES)
    )
    return f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))"


def compute_auc(scored_df: DataFrame, score_sql: str) -> float:
    """Compute the ROC AUC of `score_sql` against the `changed` label. Tied scores count as half."""
    predictions = scored_df.selectExpr(
        f"double({score_sql}) AS rawPrediction", "double(changed) AS label"
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(predictions)
