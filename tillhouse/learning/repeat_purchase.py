"""Repeat purchase propensity scoring."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, log1p, when

from tillhouse.functions.clock import elapsed_seconds, moment
from tillhouse.models.staging import is_fulfilment
from tillhouse.sources.scratch import ScratchFolder

REGULARISATION = 0.01


def repeat_purchase_scores(
    stg_events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Predict the probability of reordering within the horizon for each customer with an order before the cutoff.

    A logistic regression is trained on a snapshot from one horizon earlier, so events at or after the cutoff
    never leak into training or scoring. ``ordered_again`` is the actual outcome within the available events.
    If the training data has only one class, every customer gets the smoothed base rate.
    """
    scoring_df = _build_labeled_features(stg_events, cutoff, horizon)
    past_events = stg_events.filter(col("event_at") < moment(cutoff))
    with ScratchFolder(stg_events.sparkSession) as scratch:
        training_features = _build_labeled_features(
            past_events, cutoff - horizon, horizon
        )
        training_df = scratch.keep(
            training_features.select(
                "features", col("ordered_again").cast("double").alias("label")
            )
        )
        num_examples, num_positives = training_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        if 0 < num_positives < num_examples:
            model = LogisticRegression(
                regParam=REGULARISATION, maxIter=50, tol=1e-4
            ).fit(training_df)
            predictions = model.transform(scoring_df).withColumn(
                "score", vector_to_array("probability")[1]
            )
        else:
            predictions = scoring_df.withColumn(
                "score", lit((num_positives + 1) / (num_examples + 2))
            )
    return predictions.select(
        "customer_id", "past_orders", "last_ordered_at", "ordered_again", "score"
    )


def _build_labeled_features(
    events: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each buyer's pre-cutoff ``features`` and the ``ordered_again`` label for the following horizon."""
    event_time = col("event_at")
    is_past = event_time < moment(cutoff)
    is_recent = event_time >= moment(cutoff - horizon)
    is_past_order = is_fulfilment() & is_past

    def days_since(column: str) -> Column:
        return (
            elapsed_seconds(column, moment(cutoff)) / timedelta(days=1).total_seconds()
        )

    history = (
        events.filter(event_time < moment(cutoff + horizon))
        .groupBy("customer_id")
        .agg(
            count_if(is_past_order).alias("past_orders"),
            count_if(is_past_order & is_recent).alias("recent_orders"),
            count_if(is_past & is_recent).alias("recent_events"),
            F.min(when(is_past_order, event_time)).alias("first_ordered_at"),
            F.max(when(is_past_order, event_time)).alias("last_ordered_at"),
            F.max(when(is_past, event_time)).alias("last_seen_at"),
            (count_if(is_fulfilment() & ~is_past) > 0).alias("ordered_again"),
        )
        .filter(col("past_orders") > 0)
    )
    count_features = ["past_orders", "recent_orders", "recent_events"]
    recency_features = [
        days_since(name)
        for name in ("first_ordered_at", "last_ordered_at", "last_seen_at")
    ]
    return history.withColumn(
        "features",
        array_to_vector(array(*map(log1p, count_features + recency_features))),
    )
