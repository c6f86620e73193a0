"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    datediff,
    get,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from strata.gold.marts import summarize
from strata.storage.scratch import materialize

_RFM_FEATURES = ("recency_days", "qtd_vendas", "receita")


def segment_customers(
    sales: DataFrame, today: date, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each buyer's RFM features and zero-based k-means ``segment``.

    The features are heavy-tailed and on different scales, so they are log-transformed and
    standardized. Segments are numbered in ascending order of centroid spend.
    """
    recency = greatest(datediff(lit(today), F.max("dt")), lit(0)).alias("recency_days")
    customers = materialize(
        summarize(sales, ["id_cliente"], [recency, "qtd_vendas", "receita"])
    )
    log_features = [log1p(name) for name in _RFM_FEATURES]
    moments = customers.agg(
        *[array(avg(x), stddev_pop(x)) for x in log_features]
    ).first()
    if not any(stddev for _, stddev in moments):
        return customers.withColumn("segment", lit(0))

    scaled = [
        (x - mean) / (stddev or 1.0) for x, (mean, stddev) in zip(log_features, moments)
    ]
    features_df = customers.withColumn("features", array_to_vector(array(*scaled)))
    model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    centroid_spend = [centroid[-1] for centroid in model.clusterCenters()]
    segment_ids = np.argsort(np.argsort(centroid_spend)).tolist()
    segment = get(lit(segment_ids), "prediction").alias("segment")
    return model.transform(features_df).select(*customers.columns, segment)
