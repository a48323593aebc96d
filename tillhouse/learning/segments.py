"""Customer segmentation by clustering on recency, frequency and monetary value (RFM) instead of fixed score bands."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.sources.scratch import materialize

FEATURES = {
    "recency": "days_since_last_order",
    "frequency": "total_orders",
    "monetary": "total_spent",
}
NUM_CLUSTERS = 5
SEED = 7


def rfm_clusters(
    analytics_customer_summary: DataFrame, clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each customer's log-transformed RFM features and k-means cluster.

    Features are standardized before clustering so that none dominates because of its scale.
    """
    features = materialize(
        analytics_customer_summary.select(
            "customer_id",
            *(
                log1p(greatest(source_col, lit(0))).alias(name)
                for name, source_col in FEATURES.items()
            )
        )
    )
    stats = features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats)
        if stddev
    ]
    if not z_scores:
        return features.withColumn("cluster_id", lit(0))
    vectors = features.withColumn("features", array_to_vector(array(*z_scores)))
    model = KMeans(
        k=clusters, seed=SEED, maxIter=60, tol=0.005, predictionCol="cluster_id"
    ).fit(vectors)
    return model.transform(vectors).drop("features")
