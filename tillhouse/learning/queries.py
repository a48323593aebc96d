"""Jobs that train and apply the customer models on an extract."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.extract import (
    FACT_FIELDS,
    MODEL_FIELDS,
    NOW,
    ORDER_FIELDS,
    TODAY,
    Extract,
)
from tillhouse.learning import (
    lifetime_value,
    recommendations,
    repeat_purchase,
    segments,
)
from tillhouse.sources.scratch import materialize

# Backtested models are trained only on data from before this cutoff.
TRAINING_CUTOFF = datetime(2026, 1, 1)


def rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    models = Extract(spark, data_dir).fulfilment_models(MODEL_FIELDS)
    return segments.rfm_clusters(models["analytics_customer_summary"])


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's probability of reordering in the two months after the cutoff, with the actual outcome."""
    events = (
        Extract(spark, data_dir)
        .events(["event_type"])
        .select("customer_id", "event_at", "event_type")
    )
    return repeat_purchase.repeat_purchase_scores(
        materialize(events), TRAINING_CUTOFF, NOW - TRAINING_CUTOFF
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products per buyer, excluding those they purchased before the cutoff."""
    models = Extract(spark, data_dir).fulfilment_models(FACT_FIELDS)
    return recommendations.recommend_products(
        models["fct_orders"], models["fct_order_items"], TRAINING_CUTOFF
    )


def lifetime_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of being active, next-year revenue and lifetime value."""
    orders = Extract(spark, data_dir).fulfilment_models(ORDER_FIELDS)["fct_orders"]
    return lifetime_value.lifetime_value_forecast(orders, TODAY)
