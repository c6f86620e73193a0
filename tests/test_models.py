"""Tests for the fit quality of the segmentation, repurchase and forecast models."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from strata.models.forecast import forecast_revenue
from strata.models.queries import customer_segments
from strata.models.repurchase import score_repurchase
from strata.models.segments import segment_customers
from strata.session import create_local_dataframe
from strata.silver.sales import get_valid_sales
from strata.sources.dataset import load
from tests.builders import make_bronze_df, make_sale
from tests.compare import rows, values

CUTOFF = date(2026, 6, 1)


@pytest.mark.parametrize("data", ["sample_data", "larger_data"])
def test_segments_have_low_inertia_and_are_ordered_by_revenue(spark, request, data):
    customers = customer_segments(spark, request.getfixturevalue(data)).toPandas()
    features = np.log1p(customers[["recency_days", "qtd_vendas", "receita"]])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("receita").index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * features.size
    )


def test_identical_customers_share_segment(spark):
    sales_df = get_valid_sales(
        make_bronze_df(spark, [make_sale(n, id_cliente=n) for n in range(3)])
    )
    assert values(segment_customers(sales_df, CUTOFF), "segment") == [0, 0, 0]


def test_repurchase_scores_predict_holdout_month_without_leakage(spark, larger_data):
    sales_df = get_valid_sales(load(spark, larger_data, "vendas"))
    scored = score_repurchase(sales_df, CUTOFF).sort("id_cliente").toPandas()
    n_positive = scored.bought.sum()
    n_negative = (~scored.bought).sum()
    roc_auc = (
        scored.score.rank()[scored.bought].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc >= 0.8
    assert scored.score.mean() == pytest.approx(scored.bought.mean(), abs=0.1)

    pre_cutoff_scores_df = score_repurchase(
        sales_df.where(col("dt") < CUTOFF), CUTOFF
    ).sort("id_cliente")
    assert list(pre_cutoff_scores_df.toPandas().score) == pytest.approx(
        list(scored.score), abs=1e-6
    )


def test_repurchase_score_is_half_with_insufficient_history(spark):
    sales_df = get_valid_sales(
        make_bronze_df(
            spark, [make_sale(1, data_venda=datetime(2026, 5, 31)), make_sale(2)]
        )
    )
    assert rows(score_repurchase(sales_df, CUTOFF)) == [(1, 1, 1, True, 0.5)]


def test_forecast_matches_numpy_least_squares(spark):
    rng = np.random.default_rng(0)
    cents = rng.integers(1, 10_000, 28) * (rng.random(28) < 0.7)
    days = np.arange(-28, 14)
    records = [
        ("a", CUTOFF + timedelta(int(d)), int(c)) for d, c in zip(days, cents) if c
    ]
    sales_df = create_local_dataframe(
        spark, [*records, ("a", CUTOFF, 1)], "key string, dt date, cents bigint"
    )
    design_matrix = np.c_[np.eye(7)[days % 7], days]
    weights = np.linalg.lstsq(design_matrix[:28], cents / 100)[0]
    actual = forecast_revenue(sales_df, ["key"], CUTOFF, weeks=4).sort("dt").toPandas()
    assert list(actual.forecast) == pytest.approx(list(design_matrix[28:] @ weights))
    assert list(actual.daily_trend) == pytest.approx([weights[-1]] * 14)
