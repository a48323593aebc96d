"""Registry of the warehouse reports and extract queries that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import lifetime_value, segments
from tillhouse.quality import audits, reconciliation
from tillhouse.reports import (
    attribution,
    baskets,
    customers,
    estimates,
    finance,
    identity,
    journeys,
    products,
    sales,
)

type Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "streaming",
    "models",
    "quality",
    "serving",
    "reports",
    "learning",
)

# Report parameters are named after their input models, so ``Models.feed`` can inject them by name.
REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        sales.daily_sales,
        sales.daily_sales_alerts,
        sales.revenue_by_segment,
        sales.channel_performance,
        sales.first_vs_repeat,
        sales.order_trends,
        sales.order_weekday_hour,
        sales.revenue_dashboard_totals,
        finance.net_revenue,
        products.product_performance,
        products.top_products_daily,
        products.category_trends,
        products.product_price_history,
        baskets.basket_pairs,
        baskets.frequent_product_sets,
        customers.customer_category_affinity,
        customers.cohort_retention,
        customers.cohort_lifetime_value,
        customers.rfm_crosstab,
        customers.customer_value_deciles,
        customers.repurchase_intervals,
        customers.customer_profile_changes,
        identity.customer_identity_groups,
        journeys.session_conversion,
        journeys.campaign_performance,
        journeys.conversion_funnel,
        journeys.cart_abandonment,
        journeys.order_lifecycle,
        attribution.channel_attribution,
        estimates.approx_active_customers,
        estimates.approx_order_value_quantiles,
        audits.stray_spellings,
        audits.customer_count_and_sample,
        reconciliation.order_total_issues,
        segments.rfm_clusters,
        lifetime_value.lifetime_value_forecast,
    )
}

# Data profiling functions; each takes the raw table as a DataFrame.
RAW_AUDITS: dict[str, Callable[[DataFrame], DataFrame]] = {
    audit.__name__: audit
    for audit in (
        audits.event_types,
        audits.field_profile,
        audits.repeated_events,
        audits.arrival_delays,
    )
}

# Maps each incrementally merged model to the function that compares a full rebuild with its stored rows.
RECONCILIATIONS = {
    "stg_events": reconciliation.lookback_losses,
    "dim_customers": reconciliation.customer_drift,
}


def discover_extract_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for package in QUERY_PACKAGES
        for name, function in inspect.getmembers(
            import_module(f"tillhouse.{package}.queries"), inspect.isfunction
        )
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
