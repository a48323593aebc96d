"""Customer lifetime value (CLV) forecasting.

A customer orders at a constant rate until an unobserved churn event (Schmittlein, Morrison and Colombo,
"Counting Your Customers", 1987). Order and churn rates vary by customer, so each belongs to a *latent class*
on a fixed grid of rates. Class priors are fitted to the data, and each customer's history determines their
posterior. With more orders, a customer's estimated rate moves from the class rate towards their observed
rate, even beyond the grid. Order value is a credibility-weighted average (Bühlmann, 1967).

Time is scaled by the shop's order volume, so high-volume days count for more. Otherwise a seasonal peak would
be mistaken for a permanent increase in order rates. Forecasts assume the last year's average volume.
"""

import math
from collections.abc import Callable
from datetime import date, timedelta
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log,
    log1p,
    transform,
    try_divide,
    var_samp,
)

from tillhouse.functions.clock import to_calendar_date, moment
from tillhouse.functions.columns import with_columns_computed_once
from tillhouse.functions.measures import null_to_zero
from tillhouse.models.staging import MIN_EVENT_TIME
from tillhouse.sources.frames import create_small_df
from tillhouse.sources.scratch import materialize

YEAR = timedelta(days=365)
ANNUAL_DISCOUNT_RATE = 0.1
# Each class is a pair of orders per year and annual churn rate (the inverse of expected lifetime).
LATENT_CLASSES = np.array(
    [
        (2.0**power, churn_rate)
        for power in range(-1, 9)
        for churn_rate in (0.1, 0.3, 1, 3, 10, 30)
    ]
)
# Shape of the gamma prior on order rates within a class: the weight of the class rate, in pseudo-orders.
CLASS_PRIOR_ORDERS = 10
EM_ITERATIONS = 200
# Histories are binned on a log scale for fitting, with this many bins per factor of e.
BINS_PER_LOG_UNIT = 4


def lifetime_value_forecast(
    fct_orders: DataFrame, today: date, horizon: timedelta = YEAR
) -> DataFrame:
    """Forecast lifetime value for each customer with orders before ``today``, using only those orders.

    ``orders_in_horizon`` and ``revenue_in_horizon`` can be backtested against actuals.
    ``remaining_revenue`` covers the customer's remaining lifetime, discounted to today, and ``lifetime_value``
    adds their historical revenue.
    """
    histories = materialize(_build_customer_histories(fct_orders, today))
    tenure_years = col("years_ordering") + col("years_silent")

    def posterior_mean(value_if_active: Callable[[Column], Column]) -> Column:
        return _sum_over_classes(
            lambda latent_class: latent_class["active_weight"]
            * value_if_active(latent_class)
        ) / col("evidence")

    def forecast_orders(exposure_fn: Callable[[Column], Column]) -> Column:
        return posterior_mean(
            lambda latent_class: _expected_order_rate(latent_class, tenure_years)
            * exposure_fn(latent_class["leaving"])
        )

    forecasts = (
        _with_class_weights(histories, _fit_class_priors(histories))
        .withColumn(
            "evidence", _sum_over_classes(lambda latent_class: latent_class["weight"])
        )
        .select(
            "customer_id",
            "past_orders",
            "past_revenue",
            posterior_mean(lambda latent_class: lit(1.0)).alias("probability_active"),
            _expected_order_value(histories).alias("expected_order_value"),
            forecast_orders(
                lambda churn_rate: -expm1(-churn_rate * (horizon / YEAR)) / churn_rate
            ).alias("orders_in_horizon"),
            forecast_orders(
                lambda churn_rate: 1 / (churn_rate + math.log1p(ANNUAL_DISCOUNT_RATE))
            ).alias("discounted_orders"),
        )
    )
    remaining_revenue = col("discounted_orders") * col("expected_order_value")
    return forecasts.withColumns(
        {
            "revenue_in_horizon": col("orders_in_horizon")
            * col("expected_order_value"),
            "remaining_revenue": remaining_revenue,
            "lifetime_value": col("past_revenue") + remaining_revenue,
        }
    ).drop("discounted_orders")


def _build_customer_histories(orders: DataFrame, today: date) -> DataFrame:
    """Aggregate past orders per customer. Orders before ``MIN_EVENT_TIME`` are counted but don't extend tenure."""
    past_orders = orders.filter(col("ordered_at") < moment(today)).withColumn(
        "day", to_calendar_date("ordered_at")
    )
    first_order_age = F.max("years_since_middle")
    last_order_age = F.min("years_since_end")
    return (
        past_orders.join(
            broadcast(_build_order_volume_calendar(past_orders, today)), "day", "left"
        )
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("past_orders"),
            null_to_zero(first_order_age - last_order_age).alias("years_ordering"),
            coalesce(last_order_age, lit((today - MIN_EVENT_TIME.date()) / YEAR)).alias(
                "years_silent"
            ),
            null_to_zero(F.sum("revenue")).alias("past_revenue"),
            F.count("revenue").alias("valued_orders"),
            avg("revenue").alias("mean_value"),
            var_samp("revenue").alias("value_variance"),
        )
    )


def _build_order_volume_calendar(past_orders: DataFrame, today: date) -> DataFrame:
    """Compute the volume-scaled years elapsed since the middle and end of each ``day`` with orders.

    Inactivity is measured from the end of the day, as half a day is a long gap for a high-frequency customer
    such as the guest account. The result has at most one row per day from ``MIN_EVENT_TIME`` until today.
    """
    daily_counts = (
        past_orders.filter(col("ordered_at") >= moment(MIN_EVENT_TIME))
        .groupBy("day")
        .count()
    )
    orders_by_day = dict(sorted(daily_counts.collect(), reverse=True))
    lookback = min(YEAR, today - min(orders_by_day, default=today - YEAR))
    recent_order_count = sum(
        count for day, count in orders_by_day.items() if day >= today - lookback
    )
    orders_per_year = max(recent_order_count, 1) * (YEAR / lookback)
    rows = [
        {
            "day": day,
            "years_since_middle": (cumulative_orders - orders_by_day[day] / 2)
            / orders_per_year,
            "years_since_end": (cumulative_orders - orders_by_day[day])
            / orders_per_year,
        }
        for day, cumulative_orders in zip(
            orders_by_day, accumulate(orders_by_day.values()), strict=True
        )
    ]
    return create_small_df(
        past_orders.sparkSession,
        rows,
        "day date, years_since_middle double, years_since_end double",
    )


def _sum_over_classes(value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        "types", lit(0.0), lambda acc, latent_class: acc + value_fn(latent_class)
    )


def _expected_order_rate(latent_class: Column, years: Column) -> Column:
    """Return the posterior mean annual order rate, given the class and the repeat orders observed over ``years``."""
    return (CLASS_PRIOR_ORDERS + col("past_orders") - 1) / (
        CLASS_PRIOR_ORDERS / latent_class["ordering"] + years
    )


def _with_class_weights(histories: DataFrame, priors: np.ndarray) -> DataFrame:
    """Add the ``types`` array with each latent class's rates and two unnormalized weights on a common scale.

    ``weight`` is proportional to the joint probability of the class and the observed history;
    ``active_weight`` is the portion in which the customer has not churned.
    """
    class_params = {
        "ordering": LATENT_CLASSES[:, 0],
        "leaving": LATENT_CLASSES[:, 1],
        "share": priors,
    }
    classes = arrays_zip(
        *(
            lit(np.ascontiguousarray(values)).alias(name)
            for name, values in class_params.items()
        )
    )

    def log_weight_at_last_order(latent_class: Column) -> Column:
        repeat_orders = col("past_orders") - 1
        years = col("years_ordering")
        exposure_term = (CLASS_PRIOR_ORDERS + repeat_orders) * log1p(
            latent_class["ordering"] * years / CLASS_PRIOR_ORDERS
        )
        return (
            log(latent_class["share"])
            + repeat_orders * log(latent_class["ordering"])
            - exposure_term
            - latent_class["leaving"] * years
        )

    def add_weights(latent_class: Column) -> Column:
        total_hazard = (
            _expected_order_rate(latent_class, col("years_ordering"))
            + latent_class["leaving"]
        )
        weight_at_last_order = exp(log_weight_at_last_order(latent_class) - col("peak"))
        prob_active_no_orders = exp(-total_hazard * col("years_silent"))
        prob_churned = (
            (1 - prob_active_no_orders) * latent_class["leaving"] / total_hazard
        )
        return latent_class.withField(
            "active_weight", weight_at_last_order * prob_active_no_orders
        ).withField(
            "weight", weight_at_last_order * (prob_active_no_orders + prob_churned)
        )

    max_log_weight = array_max(transform(classes, log_weight_at_last_order))
    return with_columns_computed_once(histories, {"peak": max_log_weight}).withColumn(
        "types", transform(classes, add_weights)
    )


def _fit_class_priors(histories: DataFrame) -> np.ndarray:
    """Fit the prior probabilities of ``LATENT_CLASSES`` by expectation-maximization (EM).

    Spark groups the histories into log-scale bins and computes class weights for each. Only the bins
    are collected to the driver: a few thousand rows, regardless of the number of customers.
    """
    feature_cols = ("past_orders", "years_ordering", "years_silent")
    scaled_features = (
        col(name) * scale
        for name, scale in zip(feature_cols, (1, YEAR.days, YEAR.days))
    )
    bins = histories.groupBy(
        *(floor(log1p(value) * BINS_PER_LOG_UNIT) for value in scaled_features)
    ).agg(
        F.count("*").alias("customers"),
        *(avg(name).alias(name) for name in feature_cols)
    )
    priors = uniform_priors = np.full(len(LATENT_CLASSES), 1 / len(LATENT_CLASSES))
    rows = (
        _with_class_weights(bins, uniform_priors)
        .select("customers", "types.weight")
        .collect()
    )
    customer_counts = np.array([row.customers for row in rows])
    likelihoods = np.array([row.weight for row in rows]).reshape(
        -1, len(LATENT_CLASSES)
    )

    for _ in range(EM_ITERATIONS):
        expected_counts = priors * (
            (customer_counts / (likelihoods @ priors)) @ likelihoods
        )
        # Smooth with one pseudo-count spread over all classes so that no prior reaches zero.
        priors = (expected_counts + uniform_priors) / (customer_counts.sum() + 1)
    return priors


def _expected_order_value(histories: DataFrame) -> Column:
    """Shrink each customer's mean order value towards the global mean, more strongly with fewer orders."""
    moments = histories.agg(
        avg("mean_value"),
        var_samp("mean_value"),
        avg("value_variance"),
        avg(try_divide(lit(1), "valued_orders")),
    )
    global_mean, variance_of_means, within_var, mean_inverse_count = (
        value or 0.0 for value in moments.first()
    )
    between_var = max(variance_of_means - within_var * mean_inverse_count, 0.0)
    credibility = try_divide(
        col("valued_orders") * between_var,
        col("valued_orders") * between_var + within_var,
    )
    return greatest(
        global_mean + null_to_zero(credibility * (col("mean_value") - global_mean)),
        lit(0.0),
    )
