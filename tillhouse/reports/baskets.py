"""Market basket analysis of products that are bought together.

A basket is the set of distinct products for one order ID, so its size is bounded by the catalogue even
if orders or line items are duplicated. Large baskets are neither truncated nor excluded.
"""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    try_divide,
)

from tillhouse.operators.balance import skew_safe_join
from tillhouse.operators.cooccurrence import count_cooccurrences
from tillhouse.sources.scratch import materialize

MIN_PAIR_ORDERS = 2
MIN_SET_ORDERS = 3
MIN_SET_SUPPORT = Fraction(1, 500)


def _build_baskets(fct_order_items: DataFrame) -> DataFrame:
    lines_df = fct_order_items.dropna(subset=["order_id", "product_id"])
    return (
        lines_df.groupBy("order_id")
        .agg(sort_array(collect_set("product_id")).alias("products"))
        .drop("order_id")
    )


def basket_pairs(
    fct_order_items: DataFrame, min_orders: int = MIN_PAIR_ORDERS
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with support, confidence and lift."""
    baskets_df = materialize(_build_baskets(fct_order_items))
    basket_count = baskets_df.agg(count("*").cast("double")).scalar()
    product_counts_df = (
        baskets_df.select(explode("products").alias("product"))
        .groupBy("product")
        .count()
    )
    pairs_df = count_cooccurrences(baskets_df, "products").filter(
        col("sets") >= min_orders
    )
    pairs_df = pairs_df.toDF("product_a", "product_b", "pair_orders")
    for side in "ab":
        pairs_df = skew_safe_join(
            pairs_df,
            product_counts_df.toDF(f"product_{side}", f"orders_{side}"),
            f"product_{side}",
        )
    pair_orders = col("pair_orders")
    return pairs_df.select(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        (pair_orders / basket_count).alias("support"),
        (pair_orders / col("orders_a")).alias("confidence_a_to_b"),
        (pair_orders / col("orders_b")).alias("confidence_b_to_a"),
        (
            pair_orders
            * basket_count
            / (col("orders_a").cast("double") * col("orders_b"))
        ).alias("lift"),
    )


def frequent_product_sets(
    fct_order_items: DataFrame,
    min_orders: int = MIN_SET_ORDERS,
    min_support: Fraction = MIN_SET_SUPPORT,
) -> DataFrame:
    """Mine itemsets of any size that meet ``min_orders`` and ``min_support``, using Spark's parallel FP-growth."""
    baskets_df = materialize(_build_baskets(fct_order_items))
    basket_count = baskets_df.count()
    min_count = max(min_orders, math.ceil(basket_count * min_support))
    # FP-growth rounds minSupport up to a basket count. Subtract 0.5 so floating-point error can't raise that count.
    fp_growth = FPGrowth(
        itemsCol="products", minSupport=(min_count - 0.5) / max(basket_count, min_count)
    )
    fp_growth.setNumPartitions(baskets_df.sparkSession.sparkContext.defaultParallelism)
    itemsets_df = fp_growth.fit(
        baskets_df if basket_count >= min_count else baskets_df.limit(0).coalesce(1)
    ).freqItemsets
    return itemsets_df.select(
        sort_array("items").alias("product_ids"),
        size("items").alias("set_size"),
        col("freq").alias("orders"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
