"""Top-k recommendations of products that a customer hasn't purchased yet.

The model assumes a customer chooses a category by preference, then a product within it by popularity.
Preferences are estimated from the customer's purchases and shrunk towards the global distribution, more
strongly with fewer purchases. A product's score is the probability that it is the customer's next purchase.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    mode,
    row_number,
    sequence,
    when,
)

from tillhouse.functions.clock import moment
from tillhouse.models.analytics import aggregate_order_items
from tillhouse.operators import running
from tillhouse.operators.balance import skew_safe_join
from tillhouse.sources.scratch import materialize

DEFAULT_TOP_K = 10
# Weight of the global prior, as a pseudo-count of the customer's own purchases.
PRIOR_PURCHASES = 1.0
_ALL_CATEGORIES = "all"


def recommend_products(
    fct_orders: DataFrame,
    fct_order_items: DataFrame,
    cutoff: datetime,
    top_k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the ``top_k`` unpurchased products per buyer, using only purchases made before the cutoff.

    The ranking is exact without scoring the whole catalogue. Within a category, and across all categories
    a customer has never purchased from, products rank by popularity alone. Each best-seller list therefore
    only needs to supply ``top_k`` candidates plus the number of its products the customer already owns.
    """
    past_orders = fct_orders.filter(col("ordered_at") < moment(cutoff))
    purchases = materialize(
        aggregate_order_items(
            past_orders, fct_order_items, ["customer_id"], ["product_id", "category"]
        )
        .filter(isnotnull("product_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.min("category").alias("category"))
    )
    best_sellers = materialize(_rank_best_sellers(purchases))
    rank_range = sequence(lit(1), col("owned") + top_k)
    candidate_ranks = _compute_category_preferences(purchases, best_sellers).withColumn(
        "place", explode(rank_range)
    )
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return (
        skew_safe_join(candidate_ranks, best_sellers, ["shelf", "place"])
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("chance_per_buyer") * col("buyers")).alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
        .select(
            "customer_id",
            row_number().over(score_window).alias("recommendation_rank"),
            "product_id",
            "score",
        )
        .filter(col("recommendation_rank") <= top_k)
    )


def _rank_best_sellers(purchases: DataFrame) -> DataFrame:
    """Compute each product's ``buyers`` count and rank (``place``), both in its most common category and overall."""
    category = concat_ws(" ", lit("category"), mode("category", deterministic=True))
    products = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), category.alias("shelf")
    )
    exploded_products = products.withColumn(
        "shelf", explode(array("shelf", lit(_ALL_CATEGORIES)))
    )
    rank_measure = {"place": running.row_number()}
    return running.with_running_measures(
        exploded_products,
        rank_measure,
        group=["shelf"],
        order=[desc("buyers"), "product_id"],
    )


def _compute_category_preferences(
    purchases: DataFrame, best_sellers: DataFrame
) -> DataFrame:
    """Compute the ``owned`` product count and scoring weight for each category (``shelf``) a customer purchased from.

    The ``_ALL_CATEGORIES`` row omits the customer's own preference, which is zero outside their purchased categories.
    """
    category_totals = best_sellers.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_purchases")
    )
    owned_counts = (
        skew_safe_join(purchases, best_sellers, "product_id")
        .groupBy("customer_id", "shelf")
        .count()
    )
    customer_weight = when(col("shelf") == _ALL_CATEGORIES, 0).otherwise(
        col("owned") / col("shelf_purchases")
    )
    prior_weight = PRIOR_PURCHASES / purchases.agg(count("*")).scalar()
    normalizer = (
        F.max("owned").over(Window.partitionBy("customer_id")) + PRIOR_PURCHASES
    )
    preferences = skew_safe_join(
        owned_counts.withColumnRenamed("count", "owned"), category_totals, "shelf"
    )
    return preferences.withColumn(
        "chance_per_buyer", (customer_weight + prior_weight) / normalizer
    )
