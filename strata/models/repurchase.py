"""Predict each customer's probability of purchasing in the next month."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lit,
    log1p,
    when,
)

from strata.plans.metrics import MetricsObserver
from strata.storage.scratch import materialize

_RECENT_DAYS = (30, 90)


def _build_snapshots(sales: DataFrame, cutoffs: Sequence[Column]) -> DataFrame:
    """Build point-in-time features and a next-month ``bought`` label per customer and cutoff."""
    sale_date, cutoff = col("dt"), col("cutoff")
    age_days = when(sale_date < cutoff, datediff(cutoff, sale_date))
    return (
        sales.select("id_cliente", "dt", explode(array(*cutoffs)).alias("cutoff"))
        .groupBy("cutoff", "id_cliente")
        .agg(
            count(age_days).alias("n_history"),
            F.min(age_days).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            *[
                count_if(age_days <= days).alias(f"n_last_{days}")
                for days in _RECENT_DAYS
            ],
            F.max((sale_date >= cutoff) & (sale_date < add_months(cutoff, 1))).alias(
                "bought"
            ),
        )
        .filter(col("n_history") > 0)
    )


def _build_features() -> list[Column]:
    feature_names = [
        "n_history",
        "recency_days",
        "tenure_days",
        *[f"n_last_{d}" for d in _RECENT_DAYS],
    ]
    return [log1p(name) for name in feature_names]


def score_repurchase(sales: DataFrame, cutoff: date) -> DataFrame:
    """Score the next-month purchase probability of each customer with sales before ``cutoff``.

    A logistic regression is trained on a snapshot from one month before the cutoff and applied to
    the snapshot at the cutoff. Sales on or after the cutoff never leak into ``score``; they only
    populate the ``bought`` label, which can be used to evaluate the scores.
    """
    snapshots = _build_snapshots(sales, [add_months(lit(cutoff), -1), lit(cutoff)])
    is_training = col("cutoff") < cutoff
    observer = MetricsObserver(
        snapshots,
        past=count_if(is_training),
        buyers=count_if(is_training & col("bought")),
    )
    snapshots = materialize(observer.frame)
    score = _fit_logistic_regression(
        snapshots.filter(is_training), observer.get("past"), observer.get("buyers")
    )
    scoring_df = snapshots.filter(~is_training)
    return scoring_df.select(
        "id_cliente", "n_history", "recency_days", "bought", score.alias("score")
    )


def _fit_logistic_regression(
    snapshots: DataFrame, num_examples: int, num_buyers: int
) -> Column:
    """Fit the model and return its predicted probability as an expression over snapshot columns."""
    if not 0 < num_buyers < num_examples:
        # A classifier needs both classes, so fall back to the Laplace-smoothed purchase rate.
        return lit((num_buyers + 1) / (num_examples + 2))
    features = _build_features()
    training_df = snapshots.select(
        array_to_vector(array(*features)).alias("features"),
        col("bought").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1 / num_examples, maxIter=25, tol=1e-4).fit(
        training_df
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = sum(
        (x * weight for x, weight in zip(features, weights)), lit(model.intercept)
    )
    return 1 / (1 + exp(-log_odds))
